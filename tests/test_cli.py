"""End-to-end tests for the CLI, from CSV input to console and file output."""

import json
from pathlib import Path

import pandas as pd
import pytest

from larder.cli import main
from tests.tables import DIRTY_CSV, HEADER


@pytest.fixture
def larder(spark, capsys):
    """Run a command, check its exit status, and return stdout (stderr for a nonzero status)."""

    def run(*args, status=0):
        assert main([str(arg) for arg in args], spark) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run


@pytest.fixture
def dataset(tmp_path):
    (tmp_path / "recipes.csv").write_text(DIRTY_CSV)
    return tmp_path / "recipes.csv"


def read_exported_csv(folder) -> pd.DataFrame:
    parts = (
        pd.read_csv(part, keep_default_na=False)
        for part in sorted(folder.glob("*.csv"))
    )
    return pd.concat([part for part in parts if len(part)], ignore_index=True)


def test_analysis(larder, dataset, tmp_path):
    output_dir = tmp_path / "out"
    for _ in range(2):
        stdout = larder("analyze", dataset, output_dir)
    assert "Steak Bowl" in stdout and "nulls_after_fill" in stdout
    enriched = read_exported_csv(output_dir / "enriched_recipes")
    assert ",".join(enriched) == f"{HEADER},Protein_to_Carbs_ratio,Carbs_to_Fat_ratio"
    assert len(enriched) == 8
    assert enriched.iloc[1].tolist() == [
        "keto",
        'Egg, "Deviled"',
        "american",
        30,
        0,
        60,
        3e10,
        0,
    ]
    assert read_exported_csv(output_dir / "avg_macros_by_diet").to_dict("list") == {
        "Diet_type": ["keto", "nan", "paleo", "vegan"],
        "Protein(g)": [60, 12, 40.29, 30],
        "Carbs(g)": [10, 30, 60, 120],
        "Fat(g)": [80, 30, 50, 10],
    }


def test_analysis_passes_unknown_columns_through(larder, tmp_path):
    header = (
        "Serves 2.5`,Diet_type,Cuisine_type,Protein(g),Carbs(g),Fat(g),recipe_count"
    )
    (tmp_path / "extra.csv").write_text(f"{header}\nyes,Keto,Thai,4,2,1,7\n")
    larder("analyze", tmp_path / "extra.csv", tmp_path / "out")
    enriched = read_exported_csv(tmp_path / "out" / "enriched_recipes")
    assert ",".join(enriched).startswith(header)
    assert enriched.iloc[0].tolist() == ["yes", "keto", "thai", 4, 2, 1, 7, 2, 2]


def test_invalid_input_prints_descriptive_error(larder, tmp_path):
    assert "absent.csv" in larder(
        "analyze", tmp_path / "absent.csv", tmp_path / "out", status=1
    )
    (tmp_path / "plain.csv").write_text("Diet_type,Protein(g),Carbs(g),Fat(g)\n")
    stderr = larder(
        "trimmed-report", tmp_path / "plain.csv", tmp_path / "out", status=1
    )
    assert "missing columns: ['cuisine_type']; found: ['diet_type'" in stderr
    stderr = larder("raw-report", tmp_path / "out", "--landing", tmp_path, status=1)
    assert "blob://datasets/recipes.csv" in stderr
    assert "page is not an integer" in larder(
        "search", tmp_path, "--page", "x", status=1
    )
    assert "--upload" in larder("refresh", "--landing", tmp_path, status=1)
    assert not (tmp_path / "out").exists()


def test_trimmed_report(larder, dataset, tmp_path):
    assert "cuisine_frequent" in larder("trimmed-report", dataset, tmp_path)
    assert read_exported_csv(tmp_path / "scatter_plot").record_id.tolist() == [
        0,
        1,
        3,
        5,
    ]
    assert len(read_exported_csv(tmp_path / "bar_chart")) == 6
    heatmap = read_exported_csv(tmp_path / "cuisine_heatmap")
    assert read_exported_csv(tmp_path / "cleaning_audit").rows_removed.tolist() == [
        3,
        0,
        0,
        0,
    ]
    assert set(heatmap.cuisine_type) == {"american", "italian", "mexican"}


def test_raw_report(larder, dataset, tmp_path):
    landing_args = ("--landing", tmp_path / "zone")
    larder("refresh", *landing_args, "--upload", dataset)
    stdout = larder(
        "raw-report", tmp_path, *landing_args, "--run-time", "2024-07-01T02:00+02:00"
    )
    (report_path,) = (tmp_path / "results").glob("*.json")
    report = json.loads(report_path.read_text())
    assert report == json.loads(stdout)
    assert report["generated_at"] == "2024-07-01 00:00:00"
    assert report["total_recipes_processed"] == 8
    paleo = {"Diet_type": "paleo", "Protein(g)": None, "Carbs(g)": 60, "Fat(g)": 50}
    assert report["results"][1] == paleo


def test_upload_to_search_end_to_end(larder, dataset, tmp_path):
    stores = tmp_path / "stores"
    refresh_args = ("refresh", "--landing", tmp_path / "zone", "--stores", stores)
    result = json.loads(larder(*refresh_args, "--upload", dataset, "--run"))
    assert (result["documents_written"], result["recipe_documents_written"]) == (4, 8)
    assert "left_behind" in larder(*refresh_args, "--dry-run")

    def search(*args):
        page = json.loads(larder("search", stores, *args))
        return (
            [recipe["id"] for recipe in page["data"]],
            page["total_count"],
            page["total_pages"],
        )

    assert search("--q", " BOWL ") == (["keto-0", "vegan-3"], 2, 1)
    assert search("--q", "%", "--diet-type", "Vegan") == (["vegan-4"], 1, 1)
    assert search("--q", "nan") == (["vegan-5"], 1, 1)
    assert search("--page", 3, "--page-size", 3) == (["paleo-6", "nan-7"], 8, 3)
    assert search("--page", 4, "--page-size", 3) == ([], 8, 3)

    assert json.loads(larder("recipe", stores, "keto-2"))["protein_g"] == 60
    assert "no recipe" in larder("recipe", stores, "KETO-2", status=1)
    pd.DataFrame({"request_id": [1, 2], "recipe_id": ["nan-7", "x"]}).to_parquet(
        tmp_path / "asked"
    )
    larder("lookups", stores, tmp_path / "asked", tmp_path / "answers")
    assert sorted(pd.read_parquet(tmp_path / "answers").status) == [200, 404]

    diets = json.loads(larder("diets", stores))
    assert [diet["id"] for diet in diets] == ["keto", "nan", "paleo", "vegan"]
    assert json.loads(larder("diets", stores, "--selection", "unknown")) == []
    assert "protein_width" in larder("dashboard", stores)
    assert larder("reconcile", stores).count("counts_agree") == 4
    assert "deleted_count" in larder("purge", stores)


def test_generate_upload_and_watch(larder, tmp_path):
    landing_args = ("--landing", tmp_path / "zone")
    larder("generate", tmp_path / "sample", "--rows-per-diet", 20, "--seed", 1)
    assert (
        ",".join(read_exported_csv(tmp_path / "sample"))
        == f"{HEADER},Extraction_day,Extraction_time"
    )
    larder("refresh", *landing_args, "--upload", tmp_path / "sample")
    larder("watch", tmp_path / "stores", *landing_args)
    assert (
        json.loads(larder("recipe", tmp_path / "stores", "dash-99"))["row_position"]
        == 99
    )


def test_consolidate_and_query(larder, dataset, tmp_path, small_tables):
    assert "40.29" in larder("consolidate", dataset, tmp_path / "out")
    consolidated = pd.read_parquet(tmp_path / "out" / "recipes")
    assert consolidated.source.str.endswith("recipes.csv").sum() == 8
    assert "is_highest_protein" in larder("query", "diet_documents", small_tables)


def test_export_does_not_overwrite_unrelated_files(larder, dataset, tmp_path):
    (tmp_path / "bar_chart").mkdir()
    (tmp_path / "bar_chart" / "notes.txt").write_text("mine")
    assert "no export wrote" in larder("trimmed-report", dataset, tmp_path, status=1)
    assert (tmp_path / "bar_chart" / "notes.txt").read_text() == "mine"


def test_follow_ingests_each_line_once(larder, tmp_path, small_tables):
    (tmp_path / "inbox").mkdir()
    lines = pd.read_parquet(f"{small_tables}/csv_lines.parquet")
    lines.to_parquet(tmp_path / "inbox" / "first.parquet")
    follow_args = ("follow", "csv-ingest", tmp_path / "inbox", tmp_path / "out")
    assert "--tables" in larder(*follow_args, status=1)
    for _ in range(2):
        larder(*follow_args, "--tables", small_tables)
    row_count = sum(
        len(pd.read_parquet(tmp_path / "out" / n)) for n in ("recipes", "quarantine")
    )
    assert row_count == (lines.line_text.str.strip(" \t") != "").sum()


def test_report_prints_untruncated_and_cleans_up_checkpoints(spark, larder, tmp_path):
    diets = [f"diet {i:03} {'x' * 80}" for i in range(150)]
    (tmp_path / "many.csv").write_text(
        "\n".join([HEADER, *(f"{d},a,b,1,2,3" for d in diets)])
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.rglob("stash-*"))
    stdout = larder("trimmed-report", tmp_path / "many.csv", tmp_path / "out")
    assert all(f"diet_share\t{diet}\t" in stdout for diet in diets)
    assert f"150\t6\t{HEADER.replace(',', '|')}\t150" in stdout
    assert set(checkpoint_dir.rglob("stash-*")) == paths_before


def test_diet_typos_are_corrected_transitively(larder, tmp_path):
    counts = {"Végan": 400, "vegan": 20, "vega": 1, "végans": 21, " ": 1, "xvégan": 1}
    lines = [
        f"{diet},a,b,1,2,N/A" for diet, count in counts.items() for _ in range(count)
    ]
    (tmp_path / "typos.csv").write_text("\n".join([HEADER, *lines]))
    larder("correct-diets", tmp_path / "typos.csv", tmp_path)
    corrected = read_exported_csv(tmp_path / "recipes")
    assert corrected.Diet_type.tolist() == ["végan"] * 421 + ["végans"] * 21 + [
        " ",
        "végan",
    ]
    assert set(corrected["Fat(g)"]) == {"N/A"}

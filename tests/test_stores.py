"""Tests for store upserts, refreshes and purges, including recovery from interrupted runs."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from larder.operators.parsing import HeaderError
from larder.plans.backup import export_stores, restore_stores
from larder.plans.refresh import purge_stores, refresh_stores
from larder.sources import files
from larder.sources.csv_dataset import MalformedRecordError
from larder.sources.stores import POSITIONS_PER_BUCKET, Stores
from tests.tables import stored_recipes

MONDAY = datetime(2024, 7, 1)
TUESDAY = datetime(2024, 7, 2)


@pytest.fixture
def stores(spark, tmp_path):
    return Stores(spark, str(tmp_path / "stores"))


@pytest.fixture
def refresh(spark, tmp_path, stores):
    """Refresh the stores from a CSV of (diet, protein) rows with no name or cuisine column."""

    def run_refresh(
        rows, run_time, header="Diet_type,Protein(g),Carbs(g),Fat(g)", **options
    ):
        path = tmp_path / "recipes.csv"
        path.write_text(
            "\n".join(
                [header, *(f"{diet},{protein_g},1,1" for diet, protein_g in rows)]
            )
        )
        return refresh_stores(spark, str(path), stores, run_time, **options)

    return run_refresh


def stop(*_args):
    raise KeyboardInterrupt


def ids(store):
    return sorted(row.id for row in store.read().collect())


def test_upserts_never_delete(stores, refresh):
    refresh([("keto", 90), ("vegan", 20)], MONDAY)
    refresh_result = refresh([("vegan", 40)], TUESDAY)
    assert refresh_result[:7] == (1, 1, 1, "vegan", 2, 3, "2024-07-02T00:00:00+00:00")
    diets_df = stores.diets.read().select("id", "avg_protein_g", "is_highest_protein")
    assert sorted(diets_df.collect()) == [("keto", 90.0, True), ("vegan", 40.0, True)]
    recipes = sorted(stores.recipes.read().collect())
    assert [(r.id, r.recipe_name, r.cuisine_type) for r in recipes] == [
        ("keto-0", "recipe-0", ""),
        ("vegan-0", "recipe-0", ""),
        ("vegan-1", "recipe-1", ""),
    ]
    assert refresh([("vegan", 40)], TUESDAY) == refresh_result
    assert sorted(stores.recipes.read().collect()) == recipes


def test_invalid_or_empty_input_writes_no_documents(stores, refresh):
    with pytest.raises(HeaderError):
        refresh([("keto", 90)], MONDAY, header="Diet type,Protein(g),Carbs(g),Fat(g)")
    for malformed_diet in ('"keto', "keto,extra"):
        with pytest.raises(MalformedRecordError):
            refresh([("vegan", 20), (malformed_diet, 90), ("dash", 5)], MONDAY)
    assert not stores.diets.exists()
    assert refresh([], MONDAY)[:6] == (0, 0, 0, None, 0, 0)
    initial_path = stores.recipes.table.current_path()
    refresh([], TUESDAY)
    assert initial_path and stores.recipes.table.current_path() == initial_path


def test_diets_only_refresh_skips_recipe_store(stores, refresh):
    assert refresh([("keto", 90)], MONDAY, diets_only=True)[:3] == (1, 0, 1)
    assert not stores.recipes.exists()


def test_rerun_completes_refresh_interrupted_between_writes(
    stores, refresh, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(stores.recipes, "upsert", stop)
        refresh([("keto", 90)], MONDAY)
    assert (ids(stores.diets), ids(stores.recipes)) == (["keto"], [])
    refresh([("keto", 90)], MONDAY)
    assert (ids(stores.diets), ids(stores.recipes)) == (["keto"], ["keto-0"])


def test_interrupted_write_preserves_previous_version(stores, refresh, monkeypatch):
    refresh([("keto", 90), ("vegan", 20)], MONDAY)
    refresh([("vegan", 40)], TUESDAY)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "write_text", stop)
        stores.recipes.purge_stale()
    assert ids(stores.recipes) == ["keto-0", "vegan-0", "vegan-1"]

    assert purge_stores(stores).agg(F.sum("deleted_count")).first()[0] == 3
    assert (ids(stores.diets), ids(stores.recipes)) == (["vegan"], ["vegan-0"])
    current_path = stores.recipes.table.current_path()
    assert [path.name for path in Path(current_path).glob("diet=*")] == ["diet=vegan"]
    assert len(stores.recipes.table.superseded_paths()) == 3
    assert purge_stores(stores).agg(F.sum("deleted_count")).first()[0] == 0
    assert stores.recipes.table.current_path() == current_path


def test_arbitrary_diet_labels_round_trip_through_partitioning(spark, stores, capsys):
    labels = [
        "",
        "007",
        "7",
        "a/b=c",
        "végétal",
        "x" * 400,
        "__hive_default_partition__",
        "null",
    ]
    documents_df = stored_recipes(
        spark, *((label, "Stew", "", 1.0, 2.0, None) for label in labels)
    )
    assert stores.recipes.upsert(documents_df) == len(labels)
    assert stores.recipes.upsert(documents_df.limit(0)) == 0
    assert sorted(stores.recipes.read().collect()) == sorted(documents_df.collect())
    for label in labels:
        assert [row.diet_type for row in stores.recipes.read(label).collect()] == [
            label
        ]
    stores.recipes.read("keto").explain("formatted")
    assert "PartitionFilters: [isnotnull(diet" in capsys.readouterr().out


def test_upsert_rewrites_only_affected_bucket(spark, stores):
    documents_df = stored_recipes(spark, *[("keto", "Stew", "", 1.0, 2.0, 3.0)] * 6)
    position = F.col("row_position") * (POSITIONS_PER_BUCKET // 2)
    documents_df = documents_df.withColumn(
        "id", F.concat_ws("-", "diet_type", position)
    )
    stores.recipes.upsert(documents_df)
    stores.recipes.upsert(
        documents_df.filter("row_position = 3").withColumn("fat_g", F.lit(9.0))
    )
    (rewritten_file,) = Path(stores.recipes.table.current_path()).rglob("*.parquet")
    assert rewritten_file.parent.name == "bucket=1"
    assert sorted(row.fat_g for row in stores.recipes.read().collect()) == [3.0] * 5 + [
        9.0
    ]
    assert (
        stores.recipes.read_near(documents_df.filter("row_position = 0")).count() == 2
    )


def test_writer_vacuums_only_its_own_purged_files(spark, stores, tmp_path):
    def upsert_recipe(target_stores, diet, generated_at):
        documents_df = stored_recipes(spark, (diet, "Stew", "", 1.0, 2.0, 3.0))
        target_stores.recipes.upsert(
            documents_df.withColumn("generated_at", F.lit(generated_at.isoformat()))
        )

    upsert_recipe(Stores(spark, str(tmp_path / "stores")), "dash", MONDAY)
    upsert_recipe(stores, "keto", MONDAY)
    upsert_recipe(stores, "vegan", TUESDAY)
    stores.recipes.purge_stale()
    stores.recipes.table.release(kept_versions=1)
    partitions_on_disk = sorted(
        path.parent.parent.name for path in tmp_path.rglob("*.parquet")
    )
    assert partitions_on_disk == ["diet=dash", "diet=vegan"] and ids(
        stores.recipes
    ) == ["vegan-0"]
    assert [Path(p).parent.name for p in stores.recipes.table.superseded_paths()] == [
        "diet=dash"
    ]


def test_restore_requires_complete_and_valid_export(
    spark, stores, tmp_path, monkeypatch
):
    edge_case_row = ("a/b", 'nan "\\\n', None, 0.1 + 0.2, None, 1e-300)
    stores.recipes.upsert(stored_recipes(spark, edge_case_row))
    export_dir = str(tmp_path / "export")
    restored_stores = Stores(spark, str(tmp_path / "rebuilt"))
    assert export_stores(spark, stores, export_dir) == {"diets": 0, "recipes": 1}
    # Deliberately corrupt the export with an extra part file.
    extra_file = tmp_path / "export" / "recipes" / "part-extra.json"
    for line in ("{broken", '{"id": "x"}', '{"id": "x", "diet_type": "y"}'):
        extra_file.write_text(line)
        with pytest.raises(ValueError, match="unreadable|were exported"):
            restore_stores(spark, export_dir, restored_stores)
    assert not restored_stores.diets.exists()

    extra_file.write_text("")
    for _ in range(2):
        assert restore_stores(spark, export_dir, restored_stores) == {
            "diets": 0,
            "recipes": 1,
        }
        assert (
            restored_stores.recipes.read().collect() == stores.recipes.read().collect()
        )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(stores.recipes, "read", stop)
        export_stores(spark, stores, export_dir)
    with pytest.raises(ValueError, match="no finished export"):
        restore_stores(spark, export_dir, restored_stores)

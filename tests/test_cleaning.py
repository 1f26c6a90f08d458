"""Test the three cleaning profiles against hand-computed and brute-force results."""

import math
import random

import numpy as np
import pytest

from larder.operators import documents, imputation, insights, parsing, trimming
from larder.operators.repeated_trimming import trim_until_stable
from larder.plans import curation
from larder.schema import AVG_MACROS, RAW_COLUMNS, MACROS, REPORT_INPUT_COLUMNS
from larder.sources.csv_dataset import CsvDataset
from larder.workspace import create_local_df
from tests.comparison import assert_same_rows
from tests.tables import DIRTY_CSV, recipe_rows


@pytest.fixture
def dirty(spark, tmp_path):
    (tmp_path / "dirty.csv").write_text(DIRTY_CSV)
    return CsvDataset(spark, str(tmp_path / "dirty.csv")).scan()


def make_recipes_from_macros(spark, macros):
    return recipe_rows(spark, *(("keto", "Stew", "thai", *row) for row in macros))


def test_normalizes_header_variants():
    headers = [
        " DIET_TYPE",
        "Protein ( g )",
        "fat_g",
        "Diet type",
        "x",
        "X",
        "",
        "record_id",
    ]
    assert parsing.column_names(headers, reserved={"record_id"}) == [
        "diet_type",
        "protein_g",
        "fat_g",
        "Diet type",
        "x",
        "X_",
        "_",
        "record_id_",
    ]


def test_header_errors_include_column_names(spark):
    with pytest.raises(parsing.HeaderError, match=r"doubled columns: \['fat_g'\]"):
        parsing.column_names(["Fat(g)", "fat_g"])
    df = parsing.normalize_headers(
        create_local_df(spark, [], "`Diet type` string, `Fat (g)` string")
    )
    with pytest.raises(
        parsing.HeaderError, match=r"'diet_type'.*found: \['Diet type', 'fat_g'\]"
    ):
        parsing.require_columns(df, REPORT_INPUT_COLUMNS)


def test_converts_nan_and_infinity_to_null(spark):
    schema = "protein_g double, carbs_g double, fat_g int"
    df = create_local_df(spark, [(math.nan, math.inf, 3)], schema)
    assert tuple(parsing.parse_macros(df).first()) == (None, None, 3.0)


def test_diet_without_values_uses_column_mean_after_per_diet_imputation(dirty):
    diets_df = documents.finalize_means(imputation.diet_means(dirty)).frame
    assert_same_rows(
        diets_df.select(
            "diet_type", *AVG_MACROS, "recipe_count", "is_highest_protein"
        ).collect(),
        [
            ("keto", 60.0, 10.0, 80.0, 3, True),
            ("nan", 12.0, 30.0, 30.0, 1, False),
            ("paleo", 40.29, 60.0, 50.0, 1, False),
            ("vegan", 30.0, 120.0, 10.0, 3, False),
        ],
    )


def test_uncleaned_means_ignore_null_macros_and_diets(dirty):
    assert_same_rows(
        insights.average_macros(parsing.parse(dirty)).collect(),
        [
            ("keto", 3, 60.0, 10.0, 80.0),
            ("paleo", 1, None, 60.0, 50.0),
            ("vegan", 3, 30.0, 120.0, 10.0),
        ],
    )


def test_tracks_origins_of_imputed_values(spark):
    raw_df = recipe_rows(
        spark,
        ("a", "", "", 2, 4, None),
        ("a", "", "", None, 6, None),
        ("b", "", "", 5, "?", None),
    )
    imputed_df = imputation.impute(raw_df, with_origins=True).orderBy("record_id")
    origin_cols = ("protein_origin", "carbs_origin", "fat_origin")
    assert imputed_df.select(*MACROS, *origin_cols).collect()[1:] == [
        (2.0, 6.0, None, "diet_mean", "observed", "none"),
        (5.0, 5.0, None, "observed", "column_mean", "none"),
    ]


def test_rounded_means_do_not_depend_on_row_order(spark):
    rng = random.Random(3)
    rows = [
        (f"d{n // 4}", "", "", rng.randrange(20_000) / 100, 1, 1) for n in range(2000)
    ]
    expected = {
        rows[n][0]: float(np.round(math.fsum(row[3] for row in rows[n : n + 4]) / 4, 2))
        for n in range(0, len(rows), 4)
    }
    for num_partitions in (1, 5):
        rng.shuffle(rows)
        parsed_df = parsing.parse(recipe_rows(spark, *rows).coalesce(num_partitions))
        envelope = documents.build_results_envelope(
            parsed_df, "datasets", "recipes.csv", "now"
        )
        for means_df in (
            insights.average_macros(parsed_df),
            documents.explode_results_envelope(envelope),
        ):
            assert {
                row.diet_type: row.avg_protein_g for row in means_df.collect()
            } == expected


def test_documents_select_highest_protein_diet_after_rounding(spark):
    raw_df = recipe_rows(
        spark, ("dash", "", "", 50.001, 1, 1), ("keto", "", "", 50.004, 1, 1)
    )
    means = imputation.diet_means(raw_df)
    assert insights.highest_protein_diet(means.frame).first().diet_type == "keto"
    summary_df = documents.summarize_run(documents.finalize_means(means).frame)
    assert summary_df.first().highest_protein_diet == "dash"


def test_each_trimming_step_uses_output_of_previous_step(spark):
    raw_df = make_recipes_from_macros(
        spark, [(1000, 1000, 0.1), (10, 100, 0.1), *[(10, 10, 0.1)] * 19]
    )
    assert trimming.trim(raw_df).count() == 19


def test_single_remaining_row_is_trimmed(spark):
    raw_df = make_recipes_from_macros(spark, [(1, 2, 3), (1, None, 3)])
    assert trimming.trim(raw_df).count() == 0
    parsed_df = parsing.parse(raw_df)
    stages = trimming.audit(
        parsed_df, trimming.compute_trim_limits(parsed_df)
    ).collect()
    assert [(s.rows_removed, s.lower_bound) for s in stages] == [(1, None)] * 2 + [
        (0, None)
    ] * 2
    assert (
        trimming.outlier_alerts(
            raw_df, trimming.compute_trim_limits(parsed_df), []
        ).count()
        == 0
    )


def test_quarantine_preserves_raw_values(spark, tmp_path):
    raw_df = make_recipes_from_macros(
        spark, [(" -900 ", 1, 1), (1, "N/A", "x"), (1, 1, "14g"), *[(1, 1, 1)] * 20]
    )
    rejected_df = curation.quarantine_rejects(
        raw_df, str(tmp_path / "rejects")
    ).orderBy("record_id")
    assert rejected_df.select("macro", "reason", "cell_text").collect() == [
        ("protein_g", "too_low", " -900 "),
        ("carbs_g", "missing", "N/A"),
        ("fat_g", "not_numeric", "14g"),
    ]
    assert rejected_df.select("record_id", *RAW_COLUMNS).collect() == raw_df.take(3)


def trim_by_brute_force(values):
    rounds = [(0, 0, len(values), *values.mean(axis=0))]
    while len(rounds) == 1 or rounds[-1][1]:
        for col_index in range(3):
            column = values[:, col_index]
            if len(values) < 2:
                values = values[:0]
            elif column.min() < column.max():
                values = values[abs(column - column.mean()) <= 3 * column.std(ddof=1)]
        means = values.mean(axis=0) if len(values) else [None] * 3
        rounds.append((len(rounds), rounds[-1][2] - len(values), len(values), *means))
    return rounds


@pytest.mark.parametrize(
    "values",
    [
        np.random.default_rng(1).lognormal(3, 1, (2000, 3)).round(2),
        np.random.default_rng(2).standard_cauchy((500, 3)),
        np.array([[10.0**n, 0.1, 5] for n in range(2, 12)] + [[0.1, 0.1, 5]] * 30),
        np.array([[1.0, 2.0, 3.0]]),
    ],
    ids=["skewed", "two_tails", "nested_errors", "lone_row"],
)
def test_repeated_trimming_matches_brute_force(either_spark, values):
    parsed_df = parsing.parse(make_recipes_from_macros(either_spark, values.tolist()))
    rounds, limits = trim_until_stable(parsed_df)
    assert_same_rows(rounds, trim_by_brute_force(values))
    assert (
        trimming.filter_within_limits(parsed_df, limits).count() == rounds[-1].rows_left
    )

"""Tests for invariants of sketches, samples and synthetic data, whose exact rows are unspecified."""

import numpy as np
import pytest

from larder.operators import charts, history, synthetic
from larder.operators.parsing import parse
from larder.plans.backfill import write_diet_history
from larder.queries import distributions
from larder.queries.common import parsed_recipes, trimmed_recipes
from larder.queries.history import approx_distinct_recipes, backfill_diet_history
from larder.schema import MACROS, get_nutrient_name
from larder.sources.tables import read_table
from tests.tables import recipe_rows


@pytest.fixture(params=["odd_tables", "medium_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    recipes = parsed_recipes(spark, data_dir).toPandas()
    melted = recipes.melt("cuisine_type", MACROS, "macro").dropna()
    values = {
        key: np.sort(group.value)
        for key, group in melted.groupby(["cuisine_type", "macro"])
    }
    quantiles = distributions.approx_macro_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 5 * len(values)
    for cuisine, macro, pct, count, grams in quantiles:
        sorted_values = values[cuisine, macro]
        ranks = np.flatnonzero(sorted_values == grams) + 1
        assert count == len(sorted_values)
        assert np.abs(ranks - pct * count / 100).min() <= 0.002 * count + 1


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    events_df = history.filter_notifications(
        read_table(spark, data_dir, "uploads")
    ).distinct()
    recipes = parse(read_table(spark, data_dir, "upload_rows"), group_unknown=True)
    recipes = recipes.join(events_df, "upload_id").toPandas()
    actual = {
        row[:2]: row[2:] for row in approx_distinct_recipes(spark, data_dir).collect()
    }
    for diet, diet_rows in recipes.groupby("diet_type"):
        cumulative_names = set()
        for (_, upload_id), upload in diet_rows.groupby(["landed_at", "upload_id"]):
            names = {name.strip().lower() for name in upload.recipe_name.dropna()} - {
                ""
            }
            cumulative_names |= names
            row_count, *estimates = actual.pop((upload_id, diet))
            assert row_count == len(upload)
            assert estimates == pytest.approx(
                [len(names), len(cumulative_names)], rel=0.03
            )
    assert not actual


def test_history_supports_point_in_time_reads(spark, odd_tables):
    history_df = backfill_diet_history(spark, odd_tables).where("diet_type = 'keto'")
    expected_uploads = {"02:00": [], "03:00": [1], "04:00": [4], "23:00": [3]}
    for time, upload_ids in expected_uploads.items():
        snapshot_df = history.diets_as_of(history_df, f"2024-03-10T{time}:00+00:00")
        assert [row.upload_id for row in snapshot_df.collect()] == upload_ids


def test_scatter_sample_is_uniform_and_deterministic(spark, data_dir):
    trimmed_df = trimmed_recipes(spark, data_dir)
    sample = (
        charts.scatter_sample(trimmed_df).toPandas().set_index("record_id").sort_index()
    )
    repartitioned_sample = charts.scatter_sample(trimmed_df.repartition(5)).toPandas()
    assert sample.index.is_unique and list(sample.index) == sorted(
        repartitioned_sample.record_id
    )
    assert sample.diet_type.notna().all()
    for diet, population in (
        trimmed_df.toPandas().set_index("record_id").groupby("diet_type")
    ):
        diet_sample = sample[sample.diet_type == diet]
        assert len(diet_sample) == min(500, len(population))
        assert diet_sample.weight.sum() == pytest.approx(len(population))
        for macro in ("protein_g", "fat_g"):
            assert diet_sample[macro].equals(population[macro][diet_sample.index])
            error = abs(diet_sample[macro].mean() - population[macro].mean())
            assert error <= 0.2 * population[macro].std(ddof=0) + 1e-9


@pytest.mark.parametrize("size", [5, 600])
def test_null_injection_is_exact_and_deterministic(spark, size):
    raw_df = recipe_rows(spark, *[("keto", "Stew", "thai", " 1 ", None, "junk")] * size)
    rows = synthetic.inject_nulls(raw_df).collect()
    reordered_df = synthetic.inject_nulls(
        raw_df.orderBy(raw_df.record_id.desc()).repartition(3)
    )
    assert rows == reordered_df.orderBy("record_id").collect()
    distinct_masks = set()
    for macro, value in zip(MACROS, (" 1 ", None, "junk")):
        mask = [row[f"{get_nutrient_name(macro)}_blanked"] for row in rows]
        assert sum(mask) == min(12, size)
        assert [row[macro] for row in rows] == [
            None if is_nulled else value for is_nulled in mask
        ]
        distinct_masks.add(tuple(mask))
    assert len(distinct_masks) == (1 if size <= 12 else 3)


def test_generated_recipes_match_configured_distributions(spark):
    size = 4000
    recipes = synthetic.generate_recipes(spark, size).toPandas()
    assert recipes.equals(synthetic.generate_recipes(spark, size).toPandas())
    assert not recipes.equals(
        synthetic.generate_recipes(spark, size, seed=1).toPandas()
    )
    assert recipes.sample_id.tolist() == list(range(5 * size))
    assert (
        recipes.diet_type.tolist()
        == np.repeat(list(synthetic.DIET_MEANS), size).tolist()
    )
    assert set(recipes.cuisine_type) == set(synthetic.CUISINES)

    diet, dish, number = recipes.recipe_name.str.extract(
        r"^(\w+) (.+) (\d+)$"
    ).T.to_numpy()
    assert list(diet) == list(recipes.diet_type.str.capitalize())
    assert set(dish) == set(synthetic.DISHES) and set(map(int, number)) == set(
        range(1, 999)
    )

    grams = recipes[list(MACROS)]
    assert grams.isna().sum().tolist() == [12] * 3
    assert grams.min().tolist() == [0.1] * 3 and grams.round(2).equals(grams)
    for diet_type, diet_grams in grams.groupby(recipes.diet_type):
        expected_means = np.array(synthetic.DIET_MEANS[diet_type])
        assert np.allclose(diet_grams.mean(), expected_means, rtol=0.04)
        assert np.allclose(diet_grams.std(), expected_means / 2, rtol=0.08)
        assert np.abs(diet_grams.corr() - np.eye(3)).max().max() < 0.07


def test_backfill_is_idempotent(spark, odd_tables, tmp_path):
    tables = [
        read_table(spark, odd_tables, name) for name in ("uploads", "upload_rows")
    ]
    first, second = (
        write_diet_history(*tables, str(tmp_path)).collect() for _ in range(2)
    )
    assert first and sorted(first) == sorted(second)

"""Tests that condensing the training set shrinks the solver input without changing predictions."""

import random

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from larder.learning.macros import with_estimates
from larder.operators.parsing import parse
from larder.schema import MACROS
from tests.tables import recipe_rows

NUM_RECIPES = 4000


def generate_recipes(fat: float | None = None) -> list[tuple]:
    """Generate synthetic recipes with nulls and zeros. Every tenth name has a unique token."""
    rng = random.Random(3)
    factors = {word: rng.uniform(0.5, 2) for word in "abcdefghijkl"}
    rows = []
    for i in range(NUM_RECIPES):
        words = rng.sample(sorted(factors), 3)
        grams = [round(20 * factors[word] * rng.uniform(0.7, 1.4), 2) for word in words]
        protein, carbs, random_fat = (
            rng.choices([g, None, 0, -1], [90, 6, 3, 1])[0] for g in grams
        )
        name = " ".join(words if i % 10 else [*words, chr(0x4E00 + i)])
        rows.append(
            (
                "keto",
                name,
                rng.choice(["thai", "greek"]),
                protein,
                carbs,
                fat or random_fat,
            )
        )
    return rows


def collect_predictions(spark, rows: list[tuple], condense_from: int) -> np.ndarray:
    session = spark.newSession()
    session.conf.set("spark.larder.condenseFromRows", condense_from)
    predictions_df = with_estimates(parse(recipe_rows(session, *rows)), F.lit(True))
    sorted_predictions = predictions_df.toPandas().sort_values("record_id")
    return sorted_predictions[[f"predicted_{macro}" for macro in MACROS]].to_numpy(
        float
    )


@pytest.fixture
def solver_rows(monkeypatch) -> list[int]:
    """Record the training row count of each fitted regression."""
    original_fit = LinearRegression.fit
    row_counts = []

    def counting_fit(estimator, train_df):
        model = original_fit(estimator, train_df)
        row_counts.append(model.summary.numInstances)
        return model

    monkeypatch.setattr(LinearRegression, "fit", counting_fit)
    return row_counts


def test_condensed_training_matches_full_training_with_fewer_rows(spark, solver_rows):
    condensed = collect_predictions(spark, generate_recipes(), condense_from=0)
    assert len(solver_rows) == 3 and max(solver_rows) < 0.15 * NUM_RECIPES
    np.testing.assert_allclose(
        condensed,
        collect_predictions(spark, generate_recipes(), NUM_RECIPES + 1),
        rtol=1e-4,
    )


def test_constant_macro_is_not_used_as_feature(spark):
    condensed, full = (
        collect_predictions(spark, generate_recipes(fat=7), threshold)
        for threshold in (0, NUM_RECIPES + 1)
    )
    np.testing.assert_allclose(condensed, full, rtol=1e-4)


def test_all_null_macro_has_no_predictions(spark):
    rows = [(*recipe[:4], None, None) for recipe in generate_recipes()]
    condensed, full = (
        collect_predictions(spark, rows, threshold)
        for threshold in (0, NUM_RECIPES + 1)
    )
    assert np.isnan(condensed[:, 1:]).all()
    np.testing.assert_allclose(condensed, full, rtol=1e-4)

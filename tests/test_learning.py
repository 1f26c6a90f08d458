"""Tests for the ML models using held-out accuracy, injected errors and dense reference solvers."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import DenseVector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from larder.learning import labels, macros
from larder.learning.classifier import TokenClassifier
from larder.learning.clusters import SHARE_COLUMNS, cluster_by_macros
from larder.learning.effects import fit_diet_cuisine_effects
from larder.learning.features import is_held_out
from larder.learning.suspects import find_anomalous_recipes
from larder.operators.parsing import parse
from larder.operators.trimming import trim
from larder.plans.curation import write_model_imputed
from larder.schema import MACROS
from larder.sources.tables import read_table
from tests.comparison import assert_same_rows
from tests.tables import recipe_rows

CENTROID_COLUMNS = ["centre_protein", "centre_carbs", "centre_fat"]


@pytest.mark.parametrize(
    ("predict", "margin"), [(labels.predict_diet, 0.25), (labels.predict_cuisine, 0.3)]
)
def test_classifiers_beat_majority_class_baseline(
    spark, medium_tables, predict, margin
):
    raw_df = read_table(spark, medium_tables, "recipe_rows")
    result = predict(raw_df)
    scored = result.rows.toDF(
        "record_id", "label", "split", "predicted", "confidence"
    ).toPandas()
    train = scored[scored.split == "train"]
    test = scored[scored.split == "test"]
    assert scored.record_id.is_unique and len(scored) == raw_df.count()
    assert (
        set(scored.predicted) <= set(train.label)
        and scored.confidence.between(0, 1).all()
    )
    assert result.accuracy == pytest.approx((test.predicted == test.label).mean())
    assert result.baseline_accuracy == pytest.approx(
        (test.label == train.label.mode()[0]).mean()
    )
    assert result.accuracy > result.baseline_accuracy + margin
    assert test.confidence.mean() == pytest.approx(result.accuracy, abs=0.12)


def test_predictions_ignore_held_out_labels_case_and_partitioning(spark, small_tables):
    raw_df = read_table(spark, small_tables, "recipe_rows")
    modified_df = raw_df.repartition(5).withColumns(
        {
            "diet_type": F.when(is_held_out(), "other").otherwise(F.col("diet_type")),
            "recipe_name": F.replace("recipe_name", F.lit("Bowl"), F.lit("BOWL")),
        }
    )
    prediction_dfs = (
        labels.predict_diet(df).rows.select("record_id", "predicted_diet", "confidence")
        for df in (raw_df, modified_df)
    )
    assert_same_rows(*(df.collect() for df in prediction_dfs))


def test_extreme_class_scores_do_not_overflow(spark):
    # Synthetic names with 1,000 tokens, each of which perfectly predicts the cuisine.
    names = {
        c: " ".join(c + chr(0x4E00 + n) for n in range(1000)) for c in ("thai", "greek")
    }
    raw_df = recipe_rows(
        spark, *[("keto", name, c, 1, 1, 1) for c, name in names.items()] * 40
    )
    predictions_df = labels.predict_cuisine(raw_df).rows.drop("record_id", "split")
    assert set(predictions_df.collect()) == {
        ("thai", "thai", 1.0),
        ("greek", "greek", 1.0),
    }


def test_join_based_scoring_matches_inline_scoring(spark, spark_at_scale, small_tables):
    inline_rows, joined_rows = (
        labels.predict_diet(
            read_table(session, small_tables, "recipe_rows")
        ).rows.collect()
        for session in (spark, spark_at_scale)
    )
    assert_same_rows(inline_rows, joined_rows)


def test_classifier_retains_weights_for_large_vocabulary(spark):
    tokens = F.transform(
        F.sequence(F.lit(0), F.lit(1199)), lambda n: F.concat_ws(":", "label", n)
    )
    train_df = spark.range(500).selectExpr(
        "id AS record_id", "string(id % 100) AS label"
    )
    model = TokenClassifier.fit(train_df.withColumn("tokens", tokens))
    assert model.weights.frame.count() > 120_000
    predictions_df = model.predict(
        train_df.withColumn("tokens", F.slice(tokens, 1000, 1))
    )
    assert predictions_df.where("predicted = label").count() == 500


def test_regression_uses_all_tokens_in_large_vocabulary(spark):
    recipes = [
        ("keto", chr(0x4E00 + n), "thai", 200 if n % 2 else 5, 1, 1) for n in range(900)
    ]
    predictions_df = macros.with_estimates(
        parse(recipe_rows(spark, *recipes * 6)), F.lit(True)
    )
    is_correct = (F.col("predicted_protein_g") > 33) == (F.col("protein_g") > 33)
    assert predictions_df.where(is_correct).count() > 0.9 * 900 * 6


@pytest.fixture
def fitted_coefficients(monkeypatch) -> list:
    """Record each regression's coefficients. Sparse ones need a full scan for every scored row."""
    original_fit = LinearRegression.fit
    coefficients = []

    def recording_fit(estimator, train_df):
        model = original_fit(estimator, train_df)
        coefficients.append(model.coefficients)
        return model

    monkeypatch.setattr(LinearRegression, "fit", recording_fit)
    return coefficients


def test_anomaly_scoring_uses_dense_coefficients(spark, fitted_coefficients):
    recipes = [
        ("keto", chr(0x4E00 + n), "thai", n % 7 + 1, n % 5 + 1, n % 3 + 1)
        for n in range(90)
    ]
    find_anomalous_recipes(recipe_rows(spark, *recipes))
    assert list(map(type, fitted_coefficients)) == [DenseVector] * 3


def test_mostly_null_macro_fits_only_tokens_from_its_training_rows(
    spark, fitted_coefficients
):
    recipes = [
        ("keto", chr(0x4E00 + n), "x", n if n < 9 else None, None, None)
        for n in range(90)
    ]
    predictions_df = macros.with_estimates(
        parse(recipe_rows(spark, *recipes)), F.lit(True)
    )
    num_tokens = 9
    num_categories = 2
    num_macro_features = 6
    assert list(map(len, fitted_coefficients)) == [
        num_tokens + num_categories + num_macro_features
    ]
    assert predictions_df.where("predicted_protein_g >= 0").count() == len(recipes)


def test_no_predictions_without_training_rows(spark):
    raw_df = recipe_rows(
        spark, ("keto", "Stew", "thai", 5, 6, 7), (" ", None, None, -2, "x", None)
    )
    assert sorted(labels.predict_diet(raw_df).rows.collect()) == [
        (0, "keto", "test", None, None),
        (1, None, "unlabelled", None, None),
    ]
    predictions_df = macros.with_estimates(
        parse(raw_df, group_unknown=True), ~is_held_out()
    )
    assert_same_rows(
        macros.held_out_estimates(predictions_df).collect(),
        [
            (0, "protein_g", "test", 5.0, 0.0),
            (0, "carbs_g", "test", 6.0, None),
            (0, "fat_g", "test", 7.0, None),
            (1, "carbs_g", "gap", None, None),
            (1, "fat_g", "gap", None, None),
        ],
    )


def test_imputation_beats_diet_mean_and_fills_only_nulls(
    spark, medium_tables, tmp_path
):
    raw_df = read_table(spark, medium_tables, "recipe_rows")
    predictions = write_model_imputed(raw_df, str(tmp_path)).toPandas()
    recipes = parse(raw_df, group_unknown=True).toPandas().set_index("record_id")
    imputed = pd.read_parquet(tmp_path / "recipes").set_index("record_id")
    metrics = pd.read_parquet(tmp_path / "errors").set_index("macro")
    assert (predictions.predicted_g >= 0).all() and np.isfinite(
        predictions.predicted_g
    ).all()
    for macro in MACROS:
        observed = recipes.dropna(subset=macro)
        train = observed[observed.index % 5 != 0]
        test = observed[observed.index % 5 == 0]
        diet_means = test.diet_type.map(train.groupby("diet_type")[macro].mean())
        baseline_mae = (
            (test[macro] - diet_means.fillna(train[macro].mean())).abs().mean()
        )
        predicted = (
            predictions[predictions.macro == macro].set_index("record_id").predicted_g
        )
        mae = (test[macro] - predicted[test.index]).abs().mean()
        assert sorted(predicted.index) == sorted(recipes.index.difference(train.index))
        assert mae < 0.7 * baseline_mae
        assert metrics.loc[macro].tolist() == pytest.approx(
            [len(test), mae, baseline_mae]
        )
        assert imputed[macro][recipes.index].equals(recipes[macro].fillna(predicted))


def test_held_out_targets_do_not_leak_into_predictions(spark, small_tables):
    parsed_df = parse(
        read_table(spark, small_tables, "recipe_rows"), group_unknown=True
    )
    modified_df = parsed_df.withColumn(
        "fat_g", F.when(is_held_out(), 1e4).otherwise(F.col("fat_g"))
    )
    before, after = (
        macros.with_estimates(df, ~is_held_out())
        .orderBy("record_id")
        .toPandas()
        .predicted_fat_g
        for df in (parsed_df, modified_df)
    )
    assert np.allclose(before, after)


def test_injected_errors_rank_as_top_anomalies(spark):
    # Synthetic recipes; the last four rows have injected errors within the normal global range.
    rng = random.Random(9)
    recipes = [
        ("keto", "Steak Platter", "texan", 200, 8, 150),
        ("vegan", "Fruit Cup", "thai", 4, 60, 2),
        ("dash", "Rice Bowl", "thai", 25, 200, 15),
    ]
    rows = [
        (
            *recipe[:3],
            *(round(grams * rng.uniform(0.8, 1.2), 2) for grams in recipe[3:]),
        )
        for recipe in recipes * 300
    ]
    injected = {
        "protein_too_high": ("vegan", "Fruit Cup", "thai", 40, 60, 2),
        "carbs_too_low": ("dash", "Rice Bowl", "thai", 25, 20, 15),
        "fat_negative": ("dash", "Rice Bowl", "thai", 25, 200, -15),
        "diet_mismatch": ("vegan", "Steak Platter", "texan", 200, 8, 150),
    }
    anomalies = find_anomalous_recipes(
        recipe_rows(spark, *rows, *injected.values(), [None] * 6)
    ).collect()
    assert {row.record_id - len(rows): row.reason for row in anomalies} == dict(
        enumerate(injected)
    )
    assert sorted(row.place for row in anomalies) == [1, 2, 3, 4]


def test_detects_most_errors_injected_into_real_recipes(spark, medium_tables):
    # Inject errors into a few rows: a shifted decimal point, or keto relabelled as vegan.
    bucket = F.col("record_id") % 100
    protein = F.col("protein_g").try_cast("double")
    shifted = F.when(
        protein > 5, F.when(bucket == 1, protein * 10).when(bucket == 2, protein / 10)
    )
    relabelled = F.when((bucket == 3) & (F.col("diet_type") == "keto"), "vegan")
    corrupted_df = read_table(spark, medium_tables, "recipe_rows").withColumns(
        {
            "protein_g": F.coalesce(shifted.cast("string"), "protein_g"),
            "diet_type": F.coalesce(relabelled, "diet_type"),
            "error": F.when(shifted.isNotNull(), "slip").when(
                relabelled.isNotNull(), "label"
            ),
        }
    )
    scored_df = corrupted_df.join(
        find_anomalous_recipes(corrupted_df).select("record_id", "score"),
        "record_id",
        "left",
    )
    flag_rates = dict(
        scored_df.groupBy("error").agg(F.count("score") / F.count("*")).collect()
    )
    assert (
        flag_rates["slip"] > 0.9
        and flag_rates["label"] > 0.6
        and flag_rates[None] < 0.05
    )


def assert_converged(clustered: pd.DataFrame, num_clusters: int) -> None:
    points = clustered[list(SHARE_COLUMNS)].to_numpy()
    centroids = clustered.drop_duplicates(
        ["cluster_no", *CENTROID_COLUMNS]
    ).sort_values("cluster_no")
    assert centroids.cluster_no.tolist() == list(range(num_clusters))
    means = clustered.groupby("cluster_no")[list(SHARE_COLUMNS)].mean()
    assert (
        np.abs(means.to_numpy() - centroids[CENTROID_COLUMNS].to_numpy()).max() < 0.002
    )
    distances = np.linalg.norm(
        points[:, None] - centroids[CENTROID_COLUMNS].to_numpy(), axis=2
    )
    assigned_distances = np.linalg.norm(
        points - clustered[CENTROID_COLUMNS].to_numpy(), axis=1
    )
    assert np.allclose(assigned_distances, distances.min(axis=1), atol=1e-12)


def test_clusters_explain_most_variance(spark, medium_tables):
    clustered = cluster_by_macros(
        trim(read_table(spark, medium_tables, "recipe_rows"))
    ).toPandas()
    assert_converged(clustered, 6)
    points = clustered[list(SHARE_COLUMNS)].to_numpy()
    within_cluster_sse = ((points - clustered[CENTROID_COLUMNS].to_numpy()) ** 2).sum()
    assert within_cluster_sse < 0.2 * ((points - points.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("distinct", [1, 4, 6, 9])
def test_clustering_separates_points_closer_than_grid_resolution(spark, distinct):
    rows = [("keto", "", "", 1000 + n / 100, 700, 500) for n in range(distinct)] * 7
    invalid_rows = [("keto", "", "", 0, 0, 0), ("keto", "", "", -1, 5, 5)]
    clustered = cluster_by_macros(
        parse(recipe_rows(spark, *rows, *invalid_rows))
    ).toPandas()
    assert len(clustered) == len(rows)
    assert_converged(clustered, min(distinct, 6))


def test_clustering_converges_when_shares_differ_only_by_rounding_error(spark):
    rows = [
        ("keto", "", "", 0.1 * scale, 0.2 * scale, 0.7 * scale)
        for scale in range(1, 200)
    ]
    clustered = cluster_by_macros(parse(recipe_rows(spark, *rows))).toPandas()
    assert_converged(
        clustered, min(len(clustered.drop_duplicates(list(SHARE_COLUMNS))), 6)
    )


def test_effects_match_least_squares(either_spark):
    rng = random.Random(10)
    pairs = zip(rng.choices("aaabc", k=200), rng.choices("aawxyz", k=200))
    rows = [(diet, "", cuisine, rng.uniform(0, 99), 1, 1) for diet, cuisine in pairs]
    # Add a diet and cuisine that only occur together, so their effects are not identifiable.
    rows += [("island", "", "remote", 500, 1, 1), ("gap", "", "a", None, 1, 1)]
    parsed_df = parse(recipe_rows(either_spark, *rows), group_unknown=True)
    effects = fit_diet_cuisine_effects(parsed_df).toPandas()
    merged = parsed_df.toPandas().dropna(subset="protein_g").merge(effects, how="outer")

    design = pd.get_dummies(merged[["diet_type", "cuisine_type"]]).to_numpy(float)
    assert np.allclose(
        merged.fitted_protein_g, design @ np.linalg.lstsq(design, merged.protein_g)[0]
    )
    assert np.allclose(
        merged.fitted_protein_g,
        merged.protein_g.mean() + merged.diet_effect + merged.cuisine_effect,
    )
    assert np.allclose([merged.diet_effect.mean(), merged.cuisine_effect.mean()], 0)

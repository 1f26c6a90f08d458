"""Contextual anomaly detection for incorrect values and labels that global thresholds miss."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.learning.classifier import TokenClassifier
from larder.learning.features import macro_balance_token, label_trait, tokens
from larder.learning.macros import log_grams, with_estimates
from larder.operators.ordering import RangePartitionedRows
from larder.operators.parsing import filter_without_pushdown, parse
from larder.operators.summary import Summary
from larder.schema import LABEL_COLUMNS, MACROS, get_nutrient_name
from larder.workspace import materialize

# A macro's score is its distance from the expected value in standard deviations.
MIN_SCORE = 3.5
# A diet label scores MIN_SCORE when the recipe's features make it this many times less likely.
_DOUBTFUL_FACTOR = 50.0

_NEGATIVE_GRAMS_SCORE = 100.0
# Zero often means a trace amount. Undiscounted, its log residual would outrank other errors.
_ZERO_GRAMS_DISCOUNT = 0.5
_MAD_TO_STDDEV = 1.4826
_MIN_STDDEV = 0.05


def find_anomalous_recipes(df: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Rank anomalous recipes by descending score, each with its ``reason`` and expected value.

    A macro is scored by its distance from the value predicted from the name, cuisine and other
    macros. A diet label is scored by how much less likely the name, cuisine and macros make it.
    """
    predictions_df = materialize(
        with_estimates(parse(df), is_training=F.lit(True), labels=["cuisine_type"])
    )
    residuals = {
        macro: log_grams(macro) - log_grams(f"predicted_{macro}") for macro in MACROS
    }
    medians_df = predictions_df.agg(
        *(F.percentile_approx(F.abs(r), 0.5) for r in residuals.values())
    )
    anomaly_cols = [
        _score_macro_anomaly(macro, residuals[macro], median or 0.0)
        for macro, median in zip(MACROS, medians_df.first())
    ]

    features_df = predictions_df.withColumns(
        {
            "label": F.nullif("diet_type", F.lit("")),
            "tokens": tokens(label_trait("cuisine_type"), macro_balance_token()),
        }
    )
    diet_model = TokenClassifier.fit(features_df.filter(F.col("label").isNotNull()))
    scaled_mismatch = F.greatest("label_doubt", F.lit(0.0)) / math.log(_DOUBTFUL_FACTOR)
    diet_score = MIN_SCORE * F.sqrt(scaled_mismatch)
    anomaly_cols.append(
        _anomaly_struct(
            diet_score, F.lit("diet_mismatch"), expected_diet=F.col("predicted")
        )
    )

    scored_df = diet_model.predict(features_df).select(
        "record_id",
        *LABEL_COLUMNS,
        "recipe_name",
        *MACROS,
        F.greatest(*anomaly_cols).alias("worst"),
    )
    anomalies_df = filter_without_pushdown(
        scored_df, F.col("worst.score") >= min_score
    ).select("*", "worst.*")
    ranking = RangePartitionedRows.of(
        Summary.store(anomalies_df.drop("worst")), F.desc("score"), "record_id"
    )
    return ranking.with_place().frame.select("place", *ranking.frame.columns)


def _score_macro_anomaly(macro: str, residual: Column, median_error: float) -> Column:
    # The median is approximate, so round it to keep scores independent of partitioning.
    stddev = max(round(median_error * _MAD_TO_STDDEV, 2), _MIN_STDDEV)
    grams = F.col(macro)
    score = F.abs(residual) / stddev

    def build_anomaly(kind: str, score: Column) -> Column:
        reason = F.lit(f"{get_nutrient_name(macro)}_{kind}")
        return _anomaly_struct(
            score, reason, expected_g=F.round(f"predicted_{macro}", 2)
        )

    return (
        F.when(grams < 0, build_anomaly("negative", F.lit(_NEGATIVE_GRAMS_SCORE)))
        .when(grams == 0, build_anomaly("zero", score * _ZERO_GRAMS_DISCOUNT))
        .when(residual > 0, build_anomaly("too_high", score))
        .otherwise(build_anomaly("too_low", score))
    )


def _anomaly_struct(
    score: Column,
    reason: Column,
    expected_g: Column | None = None,
    expected_diet: Column | None = None,
) -> Column:
    return F.struct(
        F.round(score, 4).alias("score"),
        reason.alias("reason"),
        F.lit(expected_g).cast("double").alias("expected_g"),
        F.lit(expected_diet).cast("string").alias("expected_diet"),
    )

"""Diet and cuisine prediction, so that unlabelled recipes can be included in the statistics."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.learning.classifier import TokenClassifier
from larder.learning.features import (
    macro_balance_token,
    is_held_out,
    label_trait,
    tokens,
)
from larder.operators.parsing import filter_without_pushdown, parse

log = logging.getLogger(__name__)


class LabelPredictions(NamedTuple):
    """Per-recipe predictions, with the test accuracy and a majority-class baseline."""

    rows: DataFrame
    test_rows: int
    accuracy: float | None
    baseline_accuracy: float | None


def predict_diet(rows: DataFrame) -> LabelPredictions:
    """Train a classifier and predict each recipe's diet from its name, cuisine and macro ratios."""
    return _predict_labels(
        rows, "diet_type", tokens(label_trait("cuisine_type"), macro_balance_token())
    )


def predict_cuisine(rows: DataFrame) -> LabelPredictions:
    """Train a classifier and predict each recipe's cuisine from its name."""
    return _predict_labels(rows, "cuisine_type", tokens())


def _predict_labels(rows: DataFrame, target: str, features: Column) -> LabelPredictions:
    label = F.col("label")
    split = (
        F.when(label.isNull(), "unlabelled")
        .when(is_held_out(), "test")
        .otherwise("train")
    )
    recipes_df = parse(rows).select(
        "record_id",
        F.nullif(target, F.lit("")).alias("label"),
        features.alias("tokens"),
    )
    labelled_df = filter_without_pushdown(recipes_df, label.isNotNull())
    model = TokenClassifier.fit(labelled_df.filter(~is_held_out()))

    prediction_cols = (F.col("predicted"), F.lit(model.commonest_label))
    accuracies = (
        F.avg((label == prediction).cast("int")) for prediction in prediction_cols
    )
    metrics = (
        model.predict(labelled_df.filter(is_held_out()))
        .agg(F.count("*"), *accuracies)
        .first()
    )
    log.info("%s on %d test rows: accuracy %s, baseline %s", target, *metrics)
    predictions_df = model.predict(recipes_df).select(
        "record_id",
        label.alias(target),
        split.alias("split"),
        F.col("predicted").alias(f"predicted_{target.removesuffix('_type')}"),
        "confidence",
    )
    return LabelPredictions(predictions_df, *metrics)

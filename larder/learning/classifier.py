"""A sparse naive Bayes classifier over tokens.

The vocabulary and label set are both unbounded, so no dense token-label matrix is built. The model
stores a weight only for token-label pairs that co-occur significantly more or less often than
expected by chance; the token is neutral for all other labels. Training takes one aggregation over
the examples. A model measured as small is shipped to the executors in a UDF, while a larger one is
joined to the input rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.learning.scoring import PREDICTION_SCHEMA, Evidence
from larder.operators.aggregates import argmax_label
from larder.operators.summary import Summary

# Appended to every row, so its counts equal the label counts.
_BIAS_TOKEN = ""

# Labels with at least this prior are scored for every row, so they also get negative evidence.
_COMMON_SHARE = 0.05
# Other labels need this share of a token's rows, which bounds labels per token at any data size.
_NOTABLE_SHARE = 0.02
_SIGNIFICANT_Z_SCORE = 2.5
_PSEUDO_COUNT = 0.5

# Weights are quantized to multiples of this value so that sums do not depend on summation order.
_WEIGHT_UNIT = 2.0**-20


def _tokens_with_bias() -> Column:
    return F.array_append("tokens", _BIAS_TOKEN)


@dataclass(frozen=True)
class TokenClassifier:
    """A fitted model. With no training data, ``weights`` is empty and ``commonest_label`` is None."""

    weights: Summary
    commonest_label: str | None

    @classmethod
    def fit(cls, train_df: DataFrame) -> TokenClassifier:
        """Train on rows with a non-null ``label`` and an array of distinct ``tokens``."""
        count = F.col("count")
        token_count = F.col("uses")
        prior = F.col("prior")
        is_bias_token = F.col("token") == _BIAS_TOKEN
        pairs = train_df.select(F.explode(_tokens_with_bias()), "label").toDF(
            "token", "candidate"
        )
        counts = Summary.store(pairs.groupBy("token", "candidate").count())

        labels = Summary.fetch(counts.frame.filter(is_bias_token).drop("token"))
        labels = labels.with_totals([], examples=F.sum(count)).transform(
            lambda df: df.withColumn("prior", count / F.col("examples")).drop("count")
        )
        is_common = prior >= _COMMON_SHARE
        # Among rare labels, only the most frequent can be predicted without supporting evidence.
        top_rare_label = argmax_label("candidate", F.when(~is_common, prior))
        labels = labels.with_totals([], runner_up=top_rare_label)

        expected = token_count * prior
        z_score = 2 * (F.sqrt(count) - F.sqrt(expected))
        is_selected = (
            F.when(
                is_bias_token,
                is_common | F.col("candidate").eqNullSafe(F.col("runner_up")),
            )
            .when(is_common, F.abs(z_score) >= _SIGNIFICANT_Z_SCORE)
            .otherwise(
                (z_score >= _SIGNIFICANT_Z_SCORE)
                & (count >= _NOTABLE_SHARE * token_count)
            )
        )
        counts = counts.with_totals(["token"], uses=F.sum(count))
        pairs = labels.join_to(counts.frame, ["candidate"])
        selected = Summary.store(pairs.filter(is_selected))
        selected = selected.with_totals(
            ["token"], listed=F.sum(count), listed_due=F.sum(expected)
        )

        def log_lift(observed_count: Column, expected_count: Column) -> Column:
            return F.log(
                (observed_count + _PSEUDO_COUNT) / (expected_count + _PSEUDO_COUNT)
            )

        baseline = log_lift(
            token_count - F.col("listed"), token_count - F.col("listed_due")
        )
        weight = (
            F.rint((log_lift(count, expected) - baseline) / _WEIGHT_UNIT) * _WEIGHT_UNIT
        )
        weights_df = selected.frame.select(
            "token", "candidate", "prior", weight.alias("weight")
        )
        (most_frequent_label,) = labels.frame.agg(
            argmax_label("candidate", prior)
        ).first()
        return cls(Summary.store(weights_df), most_frequent_label)

    def predict(self, df: DataFrame) -> DataFrame:
        """Classify rows with a unique ``record_id``, ``tokens`` and a nullable ``label``.

        Adds ``predicted``, its probability ``confidence``, and ``label_doubt``: the log ratio of
        the input label's prior probability to its posterior given the tokens. The input label does
        not affect the prediction.
        """
        if self.commonest_label is None:
            prediction = F.lit(None).cast(f"struct<{PREDICTION_SCHEMA}>")
        elif self.weights.is_small:
            evidence = Evidence.from_table(self.weights.frame.toArrow())

            @F.arrow_udf(PREDICTION_SCHEMA)
            def classify(token_lists: pa.Array, input_labels: pa.Array) -> pa.Array:
                return evidence.classify(token_lists, input_labels)

            prediction = classify(_tokens_with_bias(), "label")
        else:
            return df.join(self._verdicts_by_join(df), "record_id")
        return df.withColumn("_verdict", prediction).select(*df.columns, "_verdict.*")

    def _verdicts_by_join(self, df: DataFrame) -> DataFrame:
        """Compute the same predictions as ``Evidence.classify`` via a join, for any model size."""
        tokens_df = df.select(
            "record_id", "label", F.explode(_tokens_with_bias()).alias("token")
        )
        weighted_df = self.weights.join_to(tokens_df, ["token"]).repartition(
            "record_id"
        )
        scores_df = weighted_df.groupBy("record_id", "label", "candidate", "prior").sum(
            "weight"
        )
        score = F.col("sum(weight)")
        log_odds = F.log("prior") + score
        max_log_odds = F.max(log_odds).over(Window.partitionBy("record_id"))
        scores_df = scores_df.withColumn("log_best", max_log_odds)
        totals_df = scores_df.groupBy("record_id", "label", "log_best").agg(
            argmax_label("candidate", log_odds).alias("predicted"),
            F.sum(F.exp(log_odds - F.col("log_best"))).alias("scored"),
            F.greatest(F.round(1 - F.sum("prior"), 12), F.lit(0.0)).alias("unscored"),
            F.sum(score * (F.col("candidate") == F.col("label")).cast("int")).alias(
                "stated"
            ),
        )
        log_scored = F.col("log_best") + F.log("scored")
        log_unscored = F.log("unscored")
        mass_ratio = F.zeroifnull(F.exp(-F.abs(log_scored - log_unscored)))
        log_normalizer = F.greatest(log_scored, log_unscored) + F.log1p(mass_ratio)
        return totals_df.select(
            "record_id",
            "predicted",
            F.round(F.exp(F.col("log_best") - log_normalizer), 6).alias("confidence"),
            (log_normalizer - F.col("stated")).alias("label_doubt"),
        )

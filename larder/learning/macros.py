"""Regression models that predict each macro from a recipe's name, labels and other two macros.

Ingredients and portion size affect grams multiplicatively, so each model is a ridge regression in
log space. This also limits the effect of misplaced decimal points and targets the median, which
minimizes absolute error. Words and labels are feature-hashed, and L-BFGS fits the coefficients.

The solver caches its input and scans it on every iteration. For large tables, rows that contain
only frequent tokens are therefore compressed into weighted pseudo-rows first, and only the
remaining rows are passed to the solver individually.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.concurrency import run_concurrently
from larder.functions.text import quoted
from larder.learning.features import is_held_out, label_trait, tokens
from larder.learning.moments import StandIns, compute_gram_matrices
from larder.learning.slots import Slots
from larder.operators.aggregates import explode_macros
from larder.operators.imputation import compute_fill_values, diet_totals
from larder.operators.parsing import is_complete
from larder.schema import LABEL_COLUMNS, MACROS
from larder.workspace import checkpoint, materialize

# The hash space scales with the vocabulary. Once it reaches the upper limit, collisions become
# more frequent, but no token is dropped.
_COEFFICIENTS_PER_TOKEN = 6
_FEWEST_COEFFICIENTS = 2**12
_MOST_COEFFICIENTS = 2**22
_MAX_ITERATIONS = 25

# Ridge penalty, expressed as the equivalent sample size of a zero-mean prior on each coefficient.
_PRIOR_ROWS = 3.0
# Zero and negative grams are mostly placeholders, and are outliers in log space.
_NON_POSITIVE_WEIGHT = 0.02
_MAX_EXPONENT = 700.0

# Below this many training rows, building pseudo-rows costs more than it saves.
CONDENSE_ROWS_SETTING = "spark.larder.condenseFromRows"
DEFAULT_CONDENSE_ROWS = 500_000
_MAX_COMMON_SLOTS = 1500
_PSEUDO_ROWS_PER_TASK = 1024
# Fit the three models concurrently up to this many rows per core. Each caches its own copy.
_SHARED_ROWS_PER_CORE = 1_000_000

_EXAMPLE_SCHEMA = (
    StructType()
    .add("label", "double")
    .add("weight", "double")
    .add("features", VectorUDT())
)


def log_grams(macro: str) -> Column:
    """Return ``log1p`` of a macro, clipping negative grams to zero."""
    return F.log1p(F.when(F.col(macro) < 0, 0.0).otherwise(F.col(macro)))


def with_estimates(
    parsed_df: DataFrame, is_training: Column, labels: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Add ``predicted_<macro>`` for each macro, null only if no training row has a value for it.

    A macro is never used as a feature for its own prediction. The models are fitted eagerly and
    applied lazily, each time the result is evaluated.
    """
    features_df = parsed_df.withColumn("_tokens", tokens(*map(label_trait, labels)))
    hashes = F.transform("_tokens", lambda token: F.hash(token))
    features_df = materialize(features_df.withColumn("_hashes", hashes))
    train_df = features_df.filter(is_training)
    row_counts = train_df.agg(*map(F.count, MACROS)).first()
    # Pseudo-row data is quadratic in the number of common slots and must stay far below the input size.
    slots, common_slots = _find_active_slots(
        train_df, min(math.isqrt(max(row_counts)) // 2, _MAX_COMMON_SLOTS)
    )
    models = _fit_macro_models(
        train_df, dict(zip(MACROS, row_counts)), slots, common_slots
    )
    return features_df.select(
        *map(quoted, parsed_df.columns), *_prediction_columns(models, slots)
    )


def _find_active_slots(
    train_df: DataFrame, num_common: int
) -> tuple[dict[str, Slots], Slots]:
    """Return the active hash slots for each macro, and the most frequent slots overall.

    Only active slots get a coefficient. Spark would store a mostly zero model as a sparse vector,
    and then scan the whole vocabulary for every row that it scores during training.
    """
    tokens_df = train_df.select(F.explode("_tokens").alias("token"), *MACROS)
    is_used = (F.max(F.col(macro).isNotNull()).alias(macro) for macro in MACROS)
    tokens_df = checkpoint(
        tokens_df.groupBy("token").agg(F.count("*").alias("rows"), *is_used)
    )
    (vocab_size,) = tokens_df.agg(F.approx_count_distinct("token")).first()
    num_slots = min(
        max(vocab_size * _COEFFICIENTS_PER_TOKEN, _FEWEST_COEFFICIENTS),
        _MOST_COEFFICIENTS,
    )
    slots = tokens_df.groupBy(F.pmod(F.hash("token"), F.lit(num_slots)).alias("slot"))
    slots = slots.agg(
        F.sum("rows").alias("rows"), *(F.max(m).alias(m) for m in MACROS)
    ).toArrow()
    slots_by_macro = {
        m: Slots.of(num_slots, slots["slot"].filter(slots[m]).to_numpy())
        for m in MACROS
    }
    ranked_slots = slots.sort_by([("rows", "descending"), ("slot", "ascending")])[
        "slot"
    ].to_numpy()
    return slots_by_macro, Slots.of(num_slots, ranked_slots[:num_common])


def _other_macro_features(target: str) -> dict[str, Column]:
    """Build numeric features from the two non-target macros.

    Each gets an extra slope for rows where the other is missing or non-positive.
    """
    other_macros = [macro for macro in MACROS if macro != target]
    features = {}
    for macro, other in (other_macros, reversed(other_macros)):
        value = F.zeroifnull(log_grams(macro))
        features[f"has_{macro}"] = (F.zeroifnull(macro) > 0).cast("double")
        features[f"log_{macro}"] = value
        features[f"{macro}_without_{other}"] = F.when(F.col(other) > 0, 0.0).otherwise(
            value
        )
    return features


def _sample_weight(macro: str) -> Column:
    grams = F.col(macro)
    return F.when(grams > 0, 1.0).when(grams <= 0, _NON_POSITIVE_WEIGHT).otherwise(0.0)


def _fit_macro_models(
    train_df: DataFrame,
    row_counts: dict[str, int],
    slots: dict[str, Slots],
    common_slots: Slots,
) -> dict[str, LinearRegressionModel | None]:
    """Fit one model per macro on all its training rows. A macro with no rows maps to None."""
    spark = train_df.sparkSession
    num_rows = max(row_counts.values())
    pseudo_rows, uncovered_df = {}, train_df.select("_hashes", *MACROS)
    if num_rows >= int(
        spark.conf.get(CONDENSE_ROWS_SETTING, str(DEFAULT_CONDENSE_ROWS))
    ):
        pseudo_rows = _build_pseudo_rows(train_df, common_slots)
        uncovered_df = materialize(
            uncovered_df.filter(~F.arrow_udf(common_slots.covers, "boolean")("_hashes"))
        )
        num_rows = max(
            uncovered_df.count(),
            *(0 if pseudo_rows[m] else row_counts[m] for m in MACROS),
        )

    def fit(macro: str) -> LinearRegressionModel | None:
        if not row_counts[macro]:
            return None
        macro_pseudo_rows = pseudo_rows.get(macro)
        penalty = _PRIOR_ROWS / row_counts[macro]
        if macro_pseudo_rows is None:
            return _fit_regression(
                _build_examples(train_df, macro, slots[macro]), penalty
            )
        examples_df = _build_examples(uncovered_df, macro, slots[macro])
        examples_df = examples_df.union(
            _build_pseudo_examples(spark, macro_pseudo_rows, slots[macro], common_slots)
        )
        return _fit_regression(
            examples_df,
            penalty * _penalty_factor(macro_pseudo_rows, train_df, uncovered_df, macro),
        )

    if num_rows > _SHARED_ROWS_PER_CORE * spark.sparkContext.defaultParallelism:
        return {macro: fit(macro) for macro in MACROS}
    return dict(
        zip(MACROS, run_concurrently(spark, *(partial(fit, macro) for macro in MACROS)))
    )


def _build_pseudo_rows(
    train_df: DataFrame, common_slots: Slots
) -> dict[str, StandIns | None]:
    """Compress each macro's training rows that use only common slots into pseudo-rows."""
    columns = {macro: _sample_weight(macro) for macro in MACROS}
    for macro in MACROS:
        columns |= _other_macro_features(macro)
    features_df = train_df.select(
        "_hashes", *(value.alias(name) for name, value in columns.items())
    )
    regressions = {
        macro: [*_other_macro_features(macro), f"log_{macro}"] for macro in MACROS
    }
    gram_matrices = compute_gram_matrices(
        features_df, "_hashes", common_slots, regressions
    )
    return {macro: StandIns.of(gram_matrices[macro]) for macro in MACROS}


def _build_examples(train_df: DataFrame, macro: str, slots: Slots) -> DataFrame:
    # Avoid ``VectorAssembler``, which would add metadata for every feature to the query plan.
    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label, weight, hashes, *numeric_features = batch.columns
            features = slots.vectors(hashes, numeric_features)
            yield pa.record_batch(
                {"label": label, "weight": weight, "features": features}
            )

    examples_df = train_df.filter(F.col(macro).isNotNull()).select(
        log_grams(macro).alias("label"),
        _sample_weight(macro).alias("weight"),
        "_hashes",
        *(value.alias(name) for name, value in _other_macro_features(macro).items()),
    )
    return examples_df.mapInArrow(assemble, _EXAMPLE_SCHEMA)


def _build_pseudo_examples(
    spark: SparkSession, pseudo_rows: StandIns, slots: Slots, common_slots: Slots
) -> DataFrame:
    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = pseudo_rows.points(batch["id"].to_numpy())
            label = points[:, -1]
            weight = np.full(len(points), pseudo_rows.weight)
            features = slots.widened(points[:, :-1], common_slots)
            yield pa.record_batch(
                {"label": label, "weight": weight, "features": features}
            )

    num_partitions = math.ceil(len(pseudo_rows) / _PSEUDO_ROWS_PER_TASK)
    return spark.range(len(pseudo_rows), numPartitions=num_partitions).mapInArrow(
        assemble, _EXAMPLE_SCHEMA
    )


def _penalty_factor(
    pseudo_rows: StandIns, train_df: DataFrame, uncovered_df: DataFrame, macro: str
) -> float:
    """Return the factor that keeps the effective penalty unchanged when using pseudo-rows.

    Spark divides the penalty by the label's sample standard deviation, which large weights inflate.
    """
    weight = _sample_weight(macro)
    total_weight, sum_sq_before = train_df.agg(
        F.sum(weight), F.sum(weight * weight)
    ).first()
    (sum_sq_uncovered,) = uncovered_df.agg(F.zeroifnull(F.sum(weight * weight))).first()
    sum_sq_after = sum_sq_uncovered + len(pseudo_rows) * pseudo_rows.weight**2
    return math.sqrt(
        (total_weight**2 - sum_sq_before) / (total_weight**2 - sum_sq_after)
    )


def _fit_regression(examples_df: DataFrame, penalty: float) -> LinearRegressionModel:
    regression = LinearRegression(
        weightCol="weight",
        solver="l-bfgs",
        maxIter=_MAX_ITERATIONS,
        standardization=False,
        regParam=penalty,
    )
    return regression.fit(examples_df)


def _prediction_columns(
    models: dict[str, LinearRegressionModel | None], slots: dict[str, Slots]
) -> Iterator[Column]:
    """Yield each ``predicted_<macro>`` column, using one coefficient lookup per token in a row."""
    coefficients = {
        macro: model.coefficients.toArray() for macro, model in models.items() if model
    }

    def sum_coefficients(hashes: pa.Array) -> pa.Array:
        sums = [
            slots[macro].sums(hashes, coefficients[macro]) for macro in coefficients
        ]
        return pa.StructArray.from_arrays(sums, list(coefficients))

    fields = ", ".join(f"{macro}: double" for macro in coefficients)
    token_sums = F.arrow_udf(sum_coefficients, f"struct<{fields}>")("_hashes")
    for macro, model in models.items():
        if model is None:
            exponent = F.lit(None).cast("double")
        else:
            slopes = coefficients[macro][slots[macro].used :].tolist()
            terms = (
                value * slope
                for value, slope in zip(_other_macro_features(macro).values(), slopes)
            )
            log_prediction = sum(terms, token_sums[macro]) + model.intercept
            exponent = F.least(
                F.greatest(log_prediction, F.lit(0.0)), F.lit(_MAX_EXPONENT)
            )
        yield F.expm1(exponent).alias(f"predicted_{macro}")


def held_out_estimates(predictions_df: DataFrame) -> DataFrame:
    """Return one row per record and macro whose value is missing or held out from training."""
    macro_values = explode_macros(
        lambda macro: {
            "split": F.when(F.col(macro).isNull(), "gap").when(is_held_out(), "test"),
            "observed_g": F.col(macro),
            "predicted_g": F.col(f"predicted_{macro}"),
        }
    )
    candidates_df = predictions_df.filter(is_held_out() | ~is_complete())
    return candidates_df.select("record_id", macro_values).filter(
        F.col("split").isNotNull()
    )


def held_out_errors(predictions_df: DataFrame) -> DataFrame:
    """Compute each macro's mean absolute test error for the model and a diet-mean baseline."""
    train_values = {macro: F.when(~is_held_out(), F.col(macro)) for macro in MACROS}
    means = compute_fill_values(
        diet_totals(predictions_df.withColumns(train_values))
    ).with_totals(
        [],
        **{
            f"grams_{m}": F.sum(F.col(f"fill_{m}") * F.col(f"count_{m}"))
            for m in MACROS
        },
        **{f"values_{m}": F.sum(f"count_{m}") for m in MACROS},
    )

    def compute_errors(macro: str) -> dict[str, Column]:
        mean = F.coalesce(
            f"fill_{macro}", F.try_divide(f"grams_{macro}", f"values_{macro}")
        )
        return {
            "error_g": F.abs(F.col(macro) - F.col(f"predicted_{macro}")),
            "baseline_error_g": F.abs(F.col(macro) - mean),
        }

    test_df = means.join_to(predictions_df.filter(is_held_out()), ["diet_type"])
    return (
        test_df.select(explode_macros(compute_errors))
        .groupBy("macro")
        .agg(
            F.count("error_g").alias("test_rows"),
            *(F.avg(name).alias(name) for name in ("error_g", "baseline_error_g")),
        )
    )


def impute_with_estimates(predictions_df: DataFrame) -> DataFrame:
    """Fill missing macros with their predictions, leaving observed values unchanged."""
    imputed_cols = {macro: F.coalesce(macro, f"predicted_{macro}") for macro in MACROS}
    return predictions_df.withColumns(imputed_cols).drop(
        *(f"predicted_{macro}" for macro in MACROS)
    )

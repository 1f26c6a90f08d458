"""Strict cleaning: drop incomplete recipes, then outliers that are likely data entry errors.

Protein, carbs and fat are trimmed in turn to within three sample standard deviations of the mean,
across all diets. Each step computes its statistics from the rows that passed the previous step.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.numbers import parse_decimal
from larder.functions.text import is_missing
from larder.operators.aggregates import explode_macros
from larder.operators.parsing import (
    all_of,
    is_complete,
    filter_without_pushdown,
    parse,
    parse_macros,
)
from larder.schema import MACROS

MAX_STDDEVS = 3.0


@dataclass(frozen=True)
class Limits:
    """Inclusive bounds for one macro. With fewer than two rows they are None and no row passes."""

    macro: str
    lower: float | None
    upper: float | None

    @classmethod
    def around(
        cls,
        macro: str,
        mean: float,
        stddev: float | None,
        min_value: float,
        max_value: float,
    ) -> Limits:
        """Compute the limits from a macro's summary statistics."""
        if stddev is None:
            return cls(macro, None, None)
        if min_value == max_value:
            # The mean of identical values can differ from them due to floating-point error.
            return cls(macro, min_value, max_value)
        return cls(macro, mean - MAX_STDDEVS * stddev, mean + MAX_STDDEVS * stddev)

    def bounds(self) -> dict[str, Column]:
        """Return the limits as ``lower_bound`` and ``upper_bound`` literal columns."""
        return {
            "lower_bound": F.lit(self.lower).cast("double"),
            "upper_bound": F.lit(self.upper).cast("double"),
        }

    def admit(self, grams: Column | None = None) -> Column:
        """Return a predicate that ``grams`` (default: the macro's column) is within the limits."""
        if self.lower is None:
            return F.lit(False)
        return (F.col(self.macro) if grams is None else grams).between(
            self.lower, self.upper
        )


def drop_incomplete(parsed: DataFrame) -> DataFrame:
    """Return the parsed rows that have all three macros."""
    return filter_without_pushdown(parsed, is_complete())


@contextmanager
def cached_macros(parsed: DataFrame) -> Iterator[DataFrame]:
    """Cache the macro columns of complete rows for multiple passes, and unpersist on exit."""
    macros = drop_incomplete(parsed.select(*MACROS)).persist()
    try:
        yield macros
    finally:
        macros.unpersist()


def compute_trim_limits(parsed: DataFrame) -> list[Limits]:
    """Compute each macro's limits in turn. Scans the input once and collects one row per macro."""
    limits = []
    with cached_macros(parsed) as remaining:
        for macro in MACROS:
            statistics = remaining.agg(
                F.avg(macro), F.stddev_samp(macro), F.min(macro), F.max(macro)
            )
            limits.append(Limits.around(macro, *statistics.first()))
            remaining = remaining.filter(limits[-1].admit())
    return limits


def filter_within_limits(parsed: DataFrame, limits: Sequence[Limits]) -> DataFrame:
    """Return the rows that are within all limits."""
    return filter_without_pushdown(parsed, all_of(limit.admit() for limit in limits))


def trim(raw_df: DataFrame) -> DataFrame:
    """Parse raw rows and drop incomplete rows and outliers. Missing labels stay null."""
    parsed = parse(raw_df)
    return filter_within_limits(parsed, compute_trim_limits(parsed))


def audit(parsed: DataFrame, limits: Sequence[Limits]) -> DataFrame:
    """Return the input, removed and remaining row counts and the limits for each cleaning stage."""
    predicates = [F.lit(True), is_complete(), *(limit.admit() for limit in limits)]
    counts = [
        F.count_if(all_of(predicates[: n + 1])).alias(f"left_{n}")
        for n in range(len(predicates))
    ]
    stages = [
        F.struct(
            F.lit(stage_no).alias("stage_no"),
            F.lit(stage.macro).alias("stage"),
            F.col(f"left_{stage_no - 1}").alias("rows_in"),
            (F.col(f"left_{stage_no - 1}") - F.col(f"left_{stage_no}")).alias(
                "rows_removed"
            ),
            F.col(f"left_{stage_no}").alias("rows_left"),
            *(bound.alias(name) for name, bound in stage.bounds().items()),
        )
        for stage_no, stage in enumerate(
            [Limits("incomplete", None, None), *limits], start=1
        )
    ]
    return parsed.agg(*counts).select(F.inline(F.array(*stages)))


def rejected(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that trimming rejects, with ``macro``, ``reason`` and ``cell_text``."""
    grams = {macro: F.col(f"_{macro}") for macro in MACROS}

    def build_rejection(macro: str, reason: Column) -> Column:
        return F.struct(
            F.lit(macro).alias("macro"),
            reason.alias("reason"),
            F.col(macro).alias("cell_text"),
        )

    rejections = []
    for macro in MACROS:
        reason = F.when(is_missing(macro), "missing").otherwise("not_numeric")
        rejections.append(
            F.when(grams[macro].isNull(), F.array(build_rejection(macro, reason)))
        )
    for limit in compute_trim_limits(parse_macros(raw_df)):
        value = grams[limit.macro]
        lower_bound = limit.bounds()["lower_bound"]
        outlier_reason = F.when(value < lower_bound, "too_low").otherwise("too_high")
        reason = F.when(lower_bound.isNull(), "no_limits").otherwise(outlier_reason)
        rejections.append(
            F.when(~limit.admit(value), F.array(build_rejection(limit.macro, reason)))
        )
    parsed = raw_df.withColumns({f"_{macro}": parse_decimal(macro) for macro in MACROS})
    return parsed.select("*", F.inline(F.coalesce(*rejections))).drop(*grams.values())


def outlier_alerts(
    raw_df: DataFrame, limits: Sequence[Limits], keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per macro value that is outside its limits. Supports streaming input."""
    bounds = {limit.macro: limit.bounds() for limit in limits}
    macro_values = explode_macros(
        lambda macro: {"grams": F.col(macro), **bounds[macro]}
    )
    in_bounds = F.col("grams").between(F.col("lower_bound"), F.col("upper_bound"))
    return parse_macros(raw_df).select(*keep_cols, macro_values).filter(~in_bounds)

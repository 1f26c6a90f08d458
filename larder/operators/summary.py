"""Size-aware aggregate DataFrames.

A table of per-diet means usually has a dozen rows, but labels are free text with unbounded
cardinality. A ``Summary`` is materialized once and measured, and is broadcast or coalesced to one
partition only if it is small enough. Every operation has a distributed fallback.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from larder.operators.partitioning import salted_join
from larder.workspace import checkpoint

# Size threshold for a single task. Broadcasts may be ``_BROADCAST_FACTOR`` times as large.
SMALL_BYTES_SETTING = "spark.larder.smallSummaryBytes"
DEFAULT_SMALL_BYTES = 16 * 1024 * 1024
_BROADCAST_FACTOR = 4

MAX_COLLECT_ROWS = 20_000

SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class Summary:
    """A DataFrame that is cheap to reuse, with flags for whether it fits a task or a broadcast."""

    frame: DataFrame
    is_small: bool
    can_broadcast: bool

    @classmethod
    def fetch(cls, df: DataFrame) -> Summary:
        """Collect a DataFrame that is expected to be tiny, such as one row per diet.

        Collects at most ``MAX_COLLECT_ROWS`` rows. Falls back to ``store`` if it is too large.
        """
        spark = df.sparkSession
        arrow_table = df.limit(MAX_COLLECT_ROWS).toArrow()
        if can_collect(spark, arrow_table.num_rows, arrow_table.nbytes):
            return cls(spark.createDataFrame(arrow_table, df.schema), True, True)
        return cls.store(df)

    @classmethod
    def store(cls, df: DataFrame) -> Summary:
        """Checkpoint and measure a DataFrame that grows with the input, such as a vocabulary."""
        row_size_sql = " + ".join(["8L", *map(_field_size_sql, df.schema)])
        observation = Observation()
        checkpointed = checkpoint(
            df.observe(observation, F.expr(f"sum({row_size_sql}) AS bytes"))
        )
        size = observation.get.get("bytes") or 0
        threshold = _get_small_bytes_threshold(df.sparkSession)
        return cls(checkpointed, size < threshold, size < _BROADCAST_FACTOR * threshold)

    @classmethod
    def top(
        cls, df: DataFrame, order_by: Sequence[Column | str], count: int
    ) -> Summary:
        """Return the top ``count`` rows, which are assumed to be small without measuring them."""
        return cls(df.orderBy(*order_by).limit(count), True, True)

    def with_frame(self, df: DataFrame) -> Summary:
        """Wrap a derived DataFrame of similar size, keeping the current size flags."""
        return replace(self, frame=df)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Summary:
        """Apply a transformation that roughly preserves size, such as a projection or filter."""
        return self.with_frame(func(self.frame))

    def with_totals(self, by: Sequence[str], **aggregates: Column) -> Summary:
        """Add per-group aggregates to every row, or global aggregates if ``by`` is empty."""
        if self.is_small:
            window = Window.partitionBy(SLICE_COLUMN, *by)
            totals = {name: expr.over(window) for name, expr in aggregates.items()}
            return self.with_frame(
                to_single_partition(self.frame).withColumns(totals).drop(SLICE_COLUMN)
            )
        if not by:
            totals = {
                name: self.frame.agg(expr).scalar() for name, expr in aggregates.items()
            }
            return self.with_frame(checkpoint(self.frame.withColumns(totals)))
        group_totals = self.frame.groupBy(*by).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        return self.with_frame(Summary.fetch(group_totals).join_to(self.frame, by))

    @property
    def join_side(self) -> DataFrame:
        """The DataFrame with a broadcast hint if it fits, else a merge hint. Not for skewed keys."""
        return (
            F.broadcast(self.frame) if self.can_broadcast else self.frame.hint("merge")
        )

    def join_to(
        self, df: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join to ``df`` with a broadcast join if possible, else a salted join to handle skew."""
        if self.can_broadcast or df.isStreaming:
            return df.join(self.join_side, list(keys), how)
        return salted_join(df, self.frame, keys, how)


def to_single_partition(small_df: DataFrame, name: str = SLICE_COLUMN) -> DataFrame:
    """Coalesce a small DataFrame to one partition so that window functions need no shuffle."""
    return small_df.coalesce(1).withColumn(name, F.spark_partition_id())


def can_collect(spark: SparkSession, num_rows: int, size_in_bytes: int) -> bool:
    """Return whether data of this size is safe to collect to the driver."""
    return num_rows < MAX_COLLECT_ROWS and size_in_bytes < _get_small_bytes_threshold(
        spark
    )


def _get_small_bytes_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(SMALL_BYTES_SETTING, str(DEFAULT_SMALL_BYTES)))


def _field_size_sql(field: StructField) -> str:
    """Return a SQL expression that estimates the field's size in bytes for each row."""
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        return f"8 + zeroifnull(octet_length(to_json(`{field.name}`)))"
    if isinstance(field.dataType, StringType | BinaryType):
        return f"8 + zeroifnull(octet_length(`{field.name}`))"
    return "8"

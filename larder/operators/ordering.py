"""Row numbers, ranks and running aggregates that avoid sorting a whole group in one task.

An ordered window processes each of its partitions in one task, and one diet can hold a third of all
recipes. To handle this skew, rows are range-partitioned into slices. Windows run within each slice,
and the results are offset by the total of the preceding slices. Grouping columns must not be null.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.partitioning import shuffle_partitions, sort_task_count
from larder.operators.summary import SLICE_COLUMN, Summary, to_single_partition
from larder.workspace import checkpoint

# Ids are unique, so a block of 2**13 consecutive ids holds at most that many rows.
_ID_BLOCK_BITS = 13


@dataclass(frozen=True)
class RangePartitionedRows:
    """Rows range-partitioned into slices by a sort order that has no ties within a group.

    ``sliced`` is the input with its slice ids, and ``result`` also has the computed columns.
    """

    sliced: DataFrame
    result: DataFrame
    order: tuple[Column | str, ...]
    is_single_slice: bool

    @classmethod
    def of(
        cls, rows: DataFrame | Summary, *order: Column | str, slices: int | None = None
    ) -> RangePartitionedRows:
        """Partition the rows into even ranges, or into a single partition for a small summary.

        ``slices`` sets the number of ranges and defaults to the number of shuffle partitions.
        """
        if isinstance(rows, Summary):
            if rows.is_small:
                single_partition = to_single_partition(rows.frame)
                return cls(single_partition, single_partition, order, True)
            rows = rows.frame
        slices = slices or shuffle_partitions(rows.sparkSession)
        partitioned = rows.repartitionByRange(slices, *order).withColumn(
            SLICE_COLUMN, F.spark_partition_id()
        )
        # Range bounds are resampled in every job, so checkpoint to keep the slice ids stable.
        sliced = checkpoint(partitioned)
        # Partition by id, as the window's hash partitioning would put several slices in some tasks.
        return cls(sliced, sliced.repartitionById(slices, SLICE_COLUMN), order, False)

    @property
    def frame(self) -> DataFrame:
        """The rows with the columns added so far."""
        return self.result.drop(SLICE_COLUMN)

    def with_place(
        self, name: str = "place", by: Sequence[str] = ()
    ) -> RangePartitionedRows:
        """Add a 1-based row number within each group."""
        return self.with_running_sums(by, **{name: F.lit(1)})

    def with_running_sums(
        self, by: Sequence[str], **values: Column | str
    ) -> RangePartitionedRows:
        """Add the running sum of each value within its group, including the current row."""
        return self._accumulate(
            by,
            values,
            F.sum,
            lambda local_sum, offset: local_sum + F.zeroifnull(offset),
        )

    def with_running_maxima(
        self, by: Sequence[str], **values: Column | str
    ) -> RangePartitionedRows:
        """Add the running maximum of each value within its group, including the current row."""
        return self._accumulate(by, values, F.max, F.greatest)

    def _accumulate(
        self,
        by: Sequence[str],
        values: dict[str, Column | str],
        aggregate: Callable[[Column | str], Column],
        combine: Callable[[Column, Column], Column],
    ) -> RangePartitionedRows:
        keys = [SLICE_COLUMN, *by]
        running_window = Window.partitionBy(*keys).orderBy(*self.order)
        running_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        rows = self.result.withColumns(
            {n: aggregate(v).over(running_window) for n, v in values.items()}
        )
        if self.is_single_slice:
            return replace(self, result=rows)

        # One row per slice and group, so the window size is bounded by the partition count.
        totals = self.sliced.groupBy(*keys).agg(
            *(aggregate(v).alias(n) for n, v in values.items())
        )
        if not by:
            totals = to_single_partition(totals, "_all")
            by = ["_all"]
        offset_window = (
            Window.partitionBy(*by)
            .orderBy(SLICE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offset = F.struct(
            *(aggregate(name).over(offset_window).alias(name) for name in values)
        )
        offsets = Summary.fetch(totals.select(*keys, offset.alias("_before")))
        rows = rows.join(offsets.join_side, keys, "left").select(
            *rows.columns, "_before"
        )
        rows = rows.withColumns(
            {n: combine(F.col(n), F.col("_before")[n]) for n in values}
        )
        return replace(self, result=rows.drop("_before"))


def with_positions(
    rows: DataFrame, id_column: str = "record_id", by: Sequence[str] = ()
) -> DataFrame:
    """Add a contiguous, 0-based ``row_position`` within each group, ordered by a unique integer id.

    Blocks of ids serve as slices, so the rows are shuffled once and need no checkpoint. The number
    of sort tasks scales with the table to keep task size bounded. The same applies to counting and
    ordering the blocks, since sparse ids can produce one block per row.
    """
    keys = [*by, "_block"]
    with_blocks = rows.withColumn("_block", F.shiftright(id_column, _ID_BLOCK_BITS))
    totals = with_blocks.agg(
        F.count("*"), F.approx_count_distinct(F.xxhash64(*keys))
    ).first()
    num_tasks, slices = (sort_task_count(rows.sparkSession, total) for total in totals)
    partitioned = (
        with_blocks.repartition(num_tasks, *keys) if num_tasks else with_blocks
    )
    # With few blocks, it is cheaper to aggregate without repartitioning first.
    block_sizes = Summary.store(
        (partitioned if slices else with_blocks).groupBy(*keys).count()
    )
    offsets = (
        RangePartitionedRows.of(block_sizes, *keys, slices=slices)
        .with_running_sums(by, _end="count")
        .frame
    )
    offsets = offsets.select(*keys, (F.col("_end") - F.col("count")).alias("_start"))
    position_in_block = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(id_column)) - 1
    )
    return (
        partitioned.withColumn("row_position", position_in_block)
        .join(block_sizes.with_frame(offsets).join_side, keys)
        .withColumn("row_position", F.col("_start") + F.col("row_position"))
        .drop("_block", "_start")
    )


def top_per_group(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top ``count`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the limit in every input partition before the shuffle, for counts up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, so skewed groups are reduced map-side.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    top_rows = rows.withColumn("place", row_number).filter(F.col("place") <= count)
    return top_rows.withColumn("place", F.col("place").cast("bigint"))

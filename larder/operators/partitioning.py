"""Partitioning helpers that balance rows across tasks, including for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from larder.sources import files
from larder.workspace import checkpoint

# Approximate maximum number of rows per sort task.
SORT_ROWS_SETTING = "spark.larder.sortedRowsPerTask"
DEFAULT_SORT_ROWS = 250_000

_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(spark: SparkSession, row_count: int, rows_per_task: int) -> int:
    """Return the shuffle partition count, increased if needed to stay within ``rows_per_task``."""
    return max(shuffle_partitions(spark), row_count // rows_per_task + 1)


def sort_task_count(spark: SparkSession, row_count: int) -> int | None:
    """Return the number of tasks needed to sort ``row_count`` rows, or ``None`` if one is enough.

    The count is explicit even when the session has enough partitions. Adaptive execution would
    coalesce those by compressed size, which can put millions of rows in one task's memory.
    """
    rows_per_task = int(spark.conf.get(SORT_ROWS_SETTING, str(DEFAULT_SORT_ROWS)))
    if row_count < rows_per_task:
        return None
    parallelism = min(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))
    return max(parallelism, row_count // rows_per_task + 1)


def sort_in_bounded_partitions(rows: DataFrame, *order: str) -> DataFrame:
    """Sort like ``orderBy``, with bounded partition sizes. Triggers an eager count."""
    if num_tasks := sort_task_count(rows.sparkSession, rows.count()):
        return rows.repartitionByRange(num_tasks, *order).sortWithinPartitions(*order)
    return rows.orderBy(*order)


def repartition_by_key(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by a unique key before a step that fans out the rows.

    The count is explicit because adaptive execution sizes tasks by their input, and would coalesce
    partitions that are small now but expensive later.
    """
    return rows.repartition(shuffle_partitions(rows.sparkSession), *keys)


def repartition_small_scan(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a table by a unique key if it is too small for its scan to use every core.

    A table is small if it has less than one minimum-size split per core. Others are not shuffled.
    """
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    paths = rows.inputFiles()
    if (
        len(paths) >= cores
        or files.total_size(spark, paths) >= cores * _MIN_SPLIT_BYTES
    ):
        return rows
    return rows.repartition(cores, key)


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join skewed ``rows`` to a ``lookup`` that has few rows per key; both can be large.

    Each key too large for one shuffle partition is salted in proportion to its row count, and only
    its lookup rows are replicated. The salt comes from the row's input partition id, so it is stable
    across task retries. ``how`` must be ``inner`` or a left join.
    """
    # Cast the join keys first, because equal values of different types hash differently.
    typed_keys = (F.col(key).try_cast(rows.schema[key].dataType) for key in keys)
    key_hash = F.xxhash64(*typed_keys).alias("_key_hash")
    hot_keys = F.broadcast(_find_hot_keys(rows.select(key_hash)))
    num_salts = F.coalesce("_ways", F.lit(1))

    left = rows.select("*", key_hash).join(hot_keys, "_key_hash", "left")
    left = left.withColumn("_salt", F.pmod(F.spark_partition_id(), num_salts)).drop(
        *hot_keys.columns
    )
    right = lookup.select("*", key_hash).join(hot_keys, "_key_hash", "left")
    right = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return left.join(
        right.drop(*hot_keys.columns).hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def _find_hot_keys(keys: DataFrame) -> DataFrame:
    """Return keys with more rows than an average partition, with their salt count in ``_ways``.

    There are always fewer hot keys than shuffle partitions.
    """
    observation = Observation()
    counts = (
        keys.groupBy(keys.columns)
        .count()
        .observe(observation, F.sum("count").alias("rows"))
    )
    duplicate_keys = checkpoint(counts.filter("count > 1"))
    rows_per_partition = (observation.get.get("rows") or 1) / shuffle_partitions(
        keys.sparkSession
    )
    num_salts = F.ceil(F.col("count") / rows_per_partition).cast("int").alias("_ways")
    return duplicate_keys.select(*keys.columns, num_salts).filter("_ways > 1")

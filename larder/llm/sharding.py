"""A seeded two-pass external shuffle into shards balanced by row count.

The first pass hash-partitions the rows into buckets that fit in memory, and the second applies a
Fisher-Yates shuffle to each bucket. Concatenating the buckets gives a uniformly random permutation,
which is then split into shards. There is no global sort and no task holds more than one bucket.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructType

from larder.llm.arrays import lengths_to_offsets, mix64
from larder.operators.ordering import RangePartitionedRows
from larder.operators.summary import Summary
from larder.sources import files

BUCKET_BYTES = 16 * 1024 * 1024

_FIELD_BYTES = 16


def shuffle_into_shards(
    docs_df: DataFrame, num_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` within it, both zero-based.

    Shard sizes differ by at most one row. The order depends on the rows and the arguments, but not
    on partitioning, so task retries are deterministic. Duplicate texts are shuffled like any others.

    All rows are preserved, including duplicates and rows with nulls or empty or very long text.
    Existing ``shard`` or ``slot`` columns are replaced. Empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    records_df = docs_df.drop("shard", "slot").select(F.struct("*").alias("record"))
    num_rows, total_bytes = records_df.agg(
        F.count("*"), F.sum(_estimate_record_bytes(records_df))
    ).first()
    num_buckets = max(num_shards, math.ceil((total_bytes or 0) / bucket_bytes))
    row_hash = F.xxhash64(F.lit(seed), "record.doc_id", "record.text")
    bucket = F.pmod("draw", F.lit(num_buckets)).cast("int")
    bucketed_df = records_df.withColumn("draw", row_hash).withColumn("bucket", bucket)

    bucket_counts = Summary.store(
        bucketed_df.groupBy(F.col("bucket").alias("counted")).count()
    )
    offsets_df = (
        RangePartitionedRows.of(bucket_counts, "counted")
        .with_running_sums([], end="count")
        .frame
    )
    shard_starts = lengths_to_offsets(
        num_rows // num_shards + (np.arange(num_shards) < num_rows % num_shards)
    )

    def shuffle_bucket(key: tuple, rows: pa.Table, offsets: pa.Table) -> pa.Table:
        order = pc.sort_indices(rows["draw"]).take(
            fisher_yates(len(rows), seed, key[0].as_py())
        )
        positions = offsets["end"][0].as_py() - len(rows) + np.arange(len(rows))
        shard = np.searchsorted(shard_starts, positions, "right") - 1
        slot = positions - shard_starts[shard]
        return pa.table(
            {
                "record": rows["record"].take(order),
                "shard": shard.astype(np.int32),
                "slot": slot,
            }
        )

    schema = (
        StructType(list(records_df.schema)).add("shard", "integer").add("slot", "long")
    )
    return (
        bucketed_df.repartitionById(num_buckets, "bucket")
        .groupBy("bucket")
        .cogroup(offsets_df.repartitionById(num_buckets, "counted").groupBy("counted"))
        .applyInArrow(shuffle_bucket, schema)
        .select("record.*", "shard", "slot")
    )


def write_shards(
    docs_df: DataFrame,
    folder: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Shuffle the rows, write them as Parquet shards to a new directory and read them back.

    Reading the files under ``shard=N`` in filename order yields that shard's rows in slot order.
    """
    shuffled_df = shuffle_into_shards(docs_df, num_shards, seed, bucket_bytes)
    shuffled_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(folder)
    return docs_df.sparkSession.read.schema(shuffled_df.schema).parquet(
        files.escape_glob(folder)
    )


def fisher_yates(size: int, seed: int, bucket: int) -> list[int]:
    """Randomly permute ``range(size)``, using hashes so results are stable across library versions."""
    bucket_seed = mix64(mix64(np.array([seed])) + np.uint64(bucket))
    indices = np.arange(size, dtype=np.uint64)
    swap_indices = (mix64(bucket_seed + indices) % (indices + 1)).tolist()
    order = list(range(size))
    for i in reversed(range(size)):
        j = swap_indices[i]
        order[i], order[j] = order[j], order[i]
    return order


def _estimate_record_bytes(records_df: DataFrame) -> Column:
    fields = records_df.schema["record"].dataType
    varlen_fields = [
        field for field in fields if isinstance(field.dataType, StringType | BinaryType)
    ]
    sizes = (
        F.zeroifnull(F.octet_length(F.col("record")[field.name]))
        for field in varlen_fields
    )
    return sum(sizes, F.lit(_FIELD_BYTES * len(fields)).cast("bigint"))

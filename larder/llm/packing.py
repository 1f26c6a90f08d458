"""Pack document pieces into training sequences using length patterns.

Spark computes a histogram of piece lengths, whose size is bounded by the sequence capacity. The
packing plan is built from that histogram and assigns each pattern a contiguous rank range per
length. Pieces are ranked within each length in parallel, and the rank determines a piece's sequence
and offset.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.patterns import Pattern, plan_patterns
from larder.llm.tokens import tokenize_into_pieces
from larder.operators.ordering import RangePartitionedRows
from larder.operators.summary import Summary
from larder.workspace import create_local_df, materialize

# Target size of a hash bucket (the ``lane`` column). Bucketing avoids skew on common lengths.
_LANE_PIECES = 256

_SLOT_SCHEMA = (
    "slot_length bigint, first_rank bigint, end_rank bigint, per_sequence bigint, "
    "first_sequence bigint, first_offset bigint"
)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize documents with ``tokenize_into_pieces`` and pack the result with ``pack_pieces``."""
    return pack_pieces(
        tokenize_into_pieces(docs, tokenizer_path, capacity, end_id), capacity
    )


def pack_pieces(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` (contiguous from 0) and an ``offset`` in that sequence.

    The input needs ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``; any other
    length raises ``ValueError``. Every row is assigned exactly once, including duplicates and rows
    with null IDs. Existing ``sequence_id`` and ``offset`` columns are replaced, and all others are
    preserved. Empty input returns an empty DataFrame.
    """
    spark = pieces_df.sparkSession
    row = F.struct("*").alias("row")
    pieces_df = pieces_df.drop("sequence_id", "offset").select(
        F.col("length").cast("bigint"), row
    )
    pieces_df = materialize(pieces_df, compression="zstd")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces are not from 1 to {capacity} tokens long"
        )

    slots_df = F.broadcast(
        create_local_df(
            spark, _generate_slots(plan_patterns(histogram, capacity)), _SLOT_SCHEMA
        )
    )
    join_condition = F.expr(
        "length = slot_length AND rank >= first_rank AND rank < end_rank"
    )
    return (
        _with_rank(pieces_df, histogram)
        .join(slots_df, join_condition)
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate pieces by ``sequence_id`` into token ``ids``, ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences_df.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def _with_rank(pieces_df: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Add each piece's zero-based ``rank`` among pieces of the same length."""
    bucket_counts = (
        (length, -(-count // _LANE_PIECES)) for length, count in histogram.items()
    )
    bucket_counts = create_local_df(
        pieces_df.sparkSession, bucket_counts, "length bigint, lanes bigint"
    )
    bucket = F.pmod(F.xxhash64("row.doc_id", "row.piece"), "lanes")
    bucketed_df = pieces_df.join(F.broadcast(bucket_counts), "length").withColumn(
        "lane", bucket
    )

    bucket_sizes = Summary.store(bucketed_df.groupBy("length", "lane").count())
    bucket_ends_df = (
        RangePartitionedRows.of(bucket_sizes, "length", "lane")
        .with_running_sums(["length"], end="count")
        .frame
    )
    window = Window.partitionBy("length", "lane").orderBy(
        "row.doc_id", "row.piece", F.hash("row")
    )
    return (
        bucketed_df.withColumn("place", F.row_number().over(window))
        .join(bucket_sizes.with_frame(bucket_ends_df).join_side, ["length", "lane"])
        .selectExpr("row", "length", "end - count + place - 1 AS rank")
    )


def _generate_slots(plan: Counter[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range, first sequence and offset of each run of equal lengths in a pattern."""
    next_rank: Counter[int] = Counter()
    sequence_id = 0
    for pattern, n_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, run in groupby(pattern):
            per_sequence = len(list(run))
            first_rank = next_rank[length]
            next_rank[length] += per_sequence * n_sequences
            yield length, first_rank, next_rank[
                length
            ], per_sequence, sequence_id, offset
            offset += per_sequence * length
        sequence_id += n_sequences

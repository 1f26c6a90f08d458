"""Corpus partitioning into blocks that fit in memory, with corpus-wide fingerprint counts.

Most strings in a corpus are unique, so the deduplication operators first find the repeated ones:
each block emits its fingerprints, these are counted by hash range, and each block receives the
counts of those that repeat. One row per fingerprint would be many times larger than the text, so
all records from one block to one partition are packed into a single row, a *message*.

Rows are assigned to blocks by content and each block is sorted, so task retries are deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData, Observation
from pyspark.sql import functions as F

from larder.llm.arrays import mix64, run_offsets, segment_sums
from larder.llm.batches import Columns, arrow_schema, to_batch, rows_to_columns
from larder.llm.words import encode_utf8
from larder.operators.partitioning import salted_join, shuffle_partitions
from larder.workspace import materialize

BLOCK_BYTES = 16 * 1024 * 1024
MESSAGE_SCHEMA = "receiver int, sender int, topic string, records binary"

_KEY_COUNT_DTYPE = np.dtype([("key", "u4"), ("count", "u4")])
_LOW_BITS_MASK = 0xFFFFFFFF


@dataclass(frozen=True)
class Block:
    """One block's ``doc_id``, ``text_key`` and ``text``, split into originals and exact duplicates."""

    number: int
    originals: pa.RecordBatch
    copies: pa.RecordBatch


@dataclass(frozen=True)
class Blocks:
    """A corpus partitioned into blocks.

    ``copies`` has one row per document: its ``doc_id`` and ``text_key``, plus the lowest ID
    (``first_id``) and count (``n_copies``) of the documents with the same text.
    """

    rows: DataFrame
    copies: DataFrame
    count: int

    @classmethod
    def of(cls, docs_df: DataFrame, block_bytes: int = BLOCK_BYTES) -> Blocks:
        """Find exact duplicates and partition all documents evenly, without skew from duplicates."""
        texts_df = docs_df.select(F.col("doc_id").cast("bigint"), encode_utf8("text"))
        texts_df = texts_df.withColumn("text_key", F.xxhash64("text"))
        observation = Observation()
        digests_df = texts_df.observe(
            observation, F.sum(F.length("text") + 32).alias("bytes")
        )
        digests_df = materialize(
            digests_df.withColumn("digest", F.unhex(F.sha2("text", 256))).drop("text")
        )
        groups_df = digests_df.groupBy("digest").agg(
            F.min("doc_id").alias("first_id"), F.count("doc_id").alias("n_copies")
        )
        copies_df = materialize(
            salted_join(digests_df, groups_df, ["digest"]).drop("digest")
        )

        # Flag duplicates with null-text marker rows to avoid a join against the full texts.
        markers_df = copies_df.where(~F.col("doc_id").eqNullSafe(F.col("first_id")))
        rows_df = texts_df.unionByName(
            markers_df.select("doc_id", "text_key"), allowMissingColumns=True
        )
        min_blocks = math.ceil((observation.get.get("bytes") or 0) / block_bytes)
        count = max(min_blocks, shuffle_partitions(docs_df.sparkSession))
        rows_df = rows_df.withColumn("row_key", F.xxhash64("doc_id", "text_key"))
        rows_df = rows_df.withColumn(
            "block", F.pmod(F.hash("doc_id", "text_key"), F.lit(count))
        )
        return cls(rows_df, copies_df, count)

    def repeated(self, fingerprint_func: Callable[[Block], np.ndarray]) -> DataFrame:
        """Count 64-bit fingerprints across all blocks. ``Frequencies`` reads the resulting messages."""
        count = self.count
        output_schema = arrow_schema(MESSAGE_SCHEMA)

        def count_fingerprints(key: tuple, table: pa.Table) -> pa.Table:
            block = _build_block(key, table)
            hash_keys, counts = np.unique(
                _cells(fingerprint_func(block), count), return_counts=True
            )
            key_counts = np.rec.fromarrays(
                [hash_keys & _LOW_BITS_MASK, counts], dtype=_KEY_COUNT_DTYPE
            )
            messages = pack_messages("tally", block.number, hash_keys >> 32, key_counts)
            return pa.table(to_batch(rows_to_columns(messages), output_schema))

        partial_counts_df = self._grouped(self.rows, "block").applyInArrow(
            count_fingerprints, MESSAGE_SCHEMA
        )
        return self.answer(partial_counts_df, _aggregate_counts)

    def answer(
        self, messages_df: DataFrame, func: Callable[[int, pa.Table], list]
    ) -> DataFrame:
        """Call ``func(receiver, messages)`` for each receiver and return the messages it produces."""
        output_schema = arrow_schema(MESSAGE_SCHEMA)

        def process_messages(key: tuple, messages: pa.Table) -> pa.Table:
            return pa.table(
                to_batch(rows_to_columns(func(key[0].as_py(), messages)), output_schema)
            )

        return self._grouped(messages_df, "receiver").applyInArrow(
            process_messages, MESSAGE_SCHEMA
        )

    def visit(
        self,
        messages_df: DataFrame,
        func: Callable[[Block, pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block and its messages. Calls in one query plan share a shuffle."""
        output_schema = arrow_schema(schema)

        def process_block(key: tuple, table: pa.Table, messages: pa.Table) -> pa.Table:
            return pa.table(
                to_batch(func(_build_block(key, table), messages), output_schema)
            )

        blocks = self._grouped(self.rows.toDF(*self.rows.columns), "block")
        return blocks.cogroup(self._grouped(messages_df, "receiver")).applyInArrow(
            process_block, schema
        )

    def _grouped(self, df: DataFrame, partition_col: str) -> GroupedData:
        return df.repartitionById(self.count, partition_col).groupBy(partition_col)


class Frequencies:
    """Corpus-wide counts for the fingerprints in one block.

    Truncated fingerprints can collide and inflate a count, but counts are consistent across blocks.
    """

    def __init__(self, messages: pa.Table, block_count: int):
        senders, key_counts = unpack_messages("tally", messages, _KEY_COUNT_DTYPE)
        self._cells = pd.Index(senders.astype(np.uint64) << 32 | key_counts["key"])
        self._counts = np.append(key_counts["count"], 1)
        self._block_count = block_count

    def of(self, fingerprints: np.ndarray) -> np.ndarray:
        """Look up the count of each fingerprint."""
        return self._counts[
            self._cells.get_indexer(_cells(fingerprints, self._block_count))
        ]


def first_occurrence_mask(text_ids: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Return a mask marking the first occurrence of each fingerprint within its text."""
    return ~pd.Index(fingerprints ^ mix64(text_ids)).duplicated()


def pack_messages(
    topic: str, sender: int, receivers: np.ndarray, records: np.ndarray
) -> list[tuple]:
    """Group records by receiver and compress each group into one message."""
    order = np.argsort(receivers, kind="stable")
    receivers, compress = receivers[order], zstandard.ZstdCompressor(level=1).compress
    raw_records = np.asarray(records).view(f"V{records.itemsize}")[order]
    return [
        (
            int(receivers[start]),
            sender,
            topic,
            compress(raw_records[start:end].tobytes()),
        )
        for start, end in pairwise(run_offsets(receivers))
    ]


def unpack_messages(
    topic: str, messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decompress a topic's messages into parallel arrays of senders and records."""
    messages = messages.filter(pc.equal(messages["topic"], topic))
    payloads = list(
        map(zstandard.ZstdDecompressor().decompress, messages["records"].to_pylist())
    )
    counts = np.array(
        [len(payload) // dtype.itemsize for payload in payloads], np.int64
    )
    senders = np.repeat(messages["sender"].to_numpy(), counts)
    return senders, np.frombuffer(b"".join(payloads), dtype)


def _build_block(key: tuple, table: pa.Table) -> Block:
    is_marker = pc.is_null(table["text"])
    duplicate_keys = table["row_key"].filter(is_marker).combine_chunks()
    order = pc.sort_indices(table, [("doc_id", "ascending"), ("text_key", "ascending")])
    order = order.filter(pc.invert(is_marker).take(order).combine_chunks())
    is_duplicate = pc.is_in(
        table["row_key"].take(order).combine_chunks(), duplicate_keys
    )
    batch = pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.schema
    )
    original_idx = order.filter(pc.invert(is_duplicate))
    duplicate_idx = order.filter(is_duplicate)
    return Block(key[0].as_py(), batch.take(original_idx), batch.take(duplicate_idx))


def _cells(fingerprints: np.ndarray, count: int) -> np.ndarray:
    """Pack each fingerprint's hash range above its low 32 bits, which suffice within a range."""
    return ((fingerprints >> 32) * count >> 32) << 32 | fingerprints & _LOW_BITS_MASK


def _aggregate_counts(hash_range: int, messages: pa.Table) -> list[tuple]:
    senders, key_counts = unpack_messages("tally", messages, _KEY_COUNT_DTYPE)
    sort_keys = key_counts["key"].astype(np.uint64) << 32 | np.arange(
        len(key_counts), dtype=np.uint64
    )
    sort_keys.sort()
    order = (sort_keys & _LOW_BITS_MASK).astype(np.int64)
    offsets = run_offsets(sort_keys >> 32)
    totals = np.minimum(
        segment_sums(key_counts["count"][order], offsets), _LOW_BITS_MASK
    )
    global_counts = key_counts.copy()
    global_counts["count"][order] = np.repeat(totals, np.diff(offsets))
    is_repeated = global_counts["count"] > 1
    return pack_messages(
        "tally", hash_range, senders[is_repeated], global_counts[is_repeated]
    )

"""Detect benchmark contamination in a training corpus using suffix arrays.

Each task builds a word-level suffix array for each shard of the documents it reads, and
binary-searches it for every suffix of every benchmark item. This finds the longest exact match of
each suffix, and all occurrences of matches that are long enough. Document text is never shuffled.

The benchmark is broadcast in blocks of bounded size, with one corpus scan per block. Words are
runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm import arrays
from larder.llm.batches import Columns, map_batches
from larder.llm.corpus import filter_documents
from larder.llm.suffixes import SuffixArray
from larder.llm.words import (
    ASCII_NON_ALPHANUMERIC,
    TokenizedTexts,
    split_words,
    slice_text_batches,
    encode_utf8,
)
from larder.operators.ordering import RangePartitionedRows
from larder.operators.summary import Summary
from larder.workspace import materialize

_LOCATE_BATCH_SIZE = 1 << 20

# Count the words covered by possibly overlapping spans, which must be sorted by start offset.
_COVERED_WORDS_SQL = """aggregate(
    matches,
    named_struct('words', 0L, 'reach', 0L),
    (seen, span) -> named_struct(
        'words', seen.words + greatest(span.end - greatest(span.start, seen.reach), 0L),
        'reach', greatest(seen.reach, span.end)),
    seen -> seen.words)"""


@dataclass(frozen=True)
class SearchSizes:
    """Text size limits per corpus shard and per benchmark block (excluding its first item)."""

    shard_bytes: int = 4 * 1024 * 1024
    benchmark_bytes: int = 8 * 1024 * 1024


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    percent: int = 5,
    sizes: SearchSizes = SearchSizes(),
) -> DataFrame:
    """Report each document's overlap with the benchmark, using n-grams of ``window_words`` words.

    Shorter items must match in full. Returns one row per ``doc_id`` with ``n_words``, ``n_hit``
    (the number of matched words), ``matches`` (word offsets ``start`` and ``end``, and
    ``item_id``), ``item_ids`` (sorted distinct strings) and ``contaminated`` (true if there are
    matches and they cover at least ``percent`` of the words).

    Null and empty texts have no words, whether documents or items. Items that share an id count as
    one, and a null item id becomes ''. For duplicate ``doc_id`` values, including null, the most
    contaminated row is reported. Texts are never truncated. An empty corpus produces no rows, and
    an empty benchmark produces no matches.
    """
    search_fn = partial(_locate_windows, width=window_words)
    schema = "doc_id bigint, text_key bigint, n_words bigint, item_id string, start long, end long"
    matches = _search_shards(docs, benchmark, search_fn, schema, sizes)
    span = F.when(F.col("item_id").isNotNull(), F.struct("start", "end", "item_id"))
    texts = matches.groupBy("doc_id", "text_key", "n_words").agg(
        F.sort_array(F.collect_set(span)).alias("matches"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    hits = F.col("n_hit")
    contaminated = ((hits > 0) & (100 * hits >= percent * F.col("n_words"))).alias(
        "contaminated"
    )
    report = F.struct(contaminated, "n_hit", "n_words", "matches", "item_ids")
    texts = texts.withColumn("n_hit", F.expr(_COVERED_WORDS_SQL))
    return (
        texts.groupBy("doc_id")
        .agg(F.max(report).alias("worst"))
        .select("doc_id", "worst.*")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 13, percent: int = 5
) -> DataFrame:
    """Drop contaminated documents. See ``filter_documents`` for null and duplicate id handling."""
    report = find_contamination(docs, benchmark, window_words, percent)
    return filter_documents(docs, report, ~F.col("contaminated"))


def longest_matches(
    docs: DataFrame, benchmark: DataFrame, sizes: SearchSizes = SearchSizes()
) -> DataFrame:
    """Find each item's longest word sequence that occurs in the corpus, with no minimum length.

    Returns ``item_id``, the match's ``n_words`` and ``item_start``, and the ``doc_id`` and
    ``doc_start`` of one occurrence. Items that share no word with the corpus are omitted.
    """
    schema = "item_id string, n_words bigint, item_start bigint, doc_id bigint, doc_start bigint"
    matches = _search_shards(
        docs, benchmark, _find_longest_match_per_item, schema, sizes
    )
    match = F.struct("n_words", "item_start", "doc_id", "doc_start")
    longest = F.min_by(
        match, F.struct(-F.col("n_words"), "item_start", "doc_id", "doc_start")
    )
    return (
        matches.groupBy("item_id")
        .agg(longest.alias("best"))
        .select("item_id", "best.*")
    )


def _search_shards(
    docs: DataFrame,
    benchmark: DataFrame,
    search_fn: Callable[[_ShardIndex], Iterator[Columns]],
    schema: str,
    sizes: SearchSizes,
) -> DataFrame:
    """Apply ``search_fn`` to every (corpus shard, benchmark block) pair and union the results."""
    texts = docs.select(F.col("doc_id").cast("bigint"), encode_utf8("text"))
    texts = texts.withColumn("text_key", F.xxhash64("text"))

    def search_partition(
        batches: Iterator[pa.RecordBatch], items: Broadcast
    ) -> Iterator[Columns]:
        item_ids, item_texts = (
            items.value[name].combine_chunks() for name in ("item_id", "text")
        )
        item_words = split_words(item_texts, ASCII_NON_ALPHANUMERIC, lower=True)
        for rows in slice_text_batches(batches, sizes.shard_bytes):
            yield from search_fn(_ShardIndex(rows, item_ids, item_words))

    results = []
    for block in _split_benchmark(benchmark, sizes.benchmark_bytes):
        items = docs.sparkSession.sparkContext.broadcast(block)
        results.append(
            materialize(
                map_batches(texts, partial(search_partition, items=items), schema)
            )
        )
        items.destroy()
    return reduce(DataFrame.union, results)


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Split the items into blocks by cumulative size. An empty benchmark yields one empty block."""
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    items = Summary.store(benchmark.select(item_id, encode_utf8("text")).distinct())
    item_bytes = F.length("text") + F.octet_length("item_id") + 16
    with_offsets = (
        RangePartitionedRows.of(items, "item_id", "text")
        .with_running_sums([], end=item_bytes)
        .frame
    )
    blocks = with_offsets.withColumn("block", F.expr(f"end div {block_bytes}"))
    for block_id in sorted(
        row.block for row in blocks.select("block").distinct().collect()
    ) or [0]:
        yield blocks.filter(F.col("block") == block_id).toArrow()


class _ShardIndex:
    """A suffix array over one corpus shard, with the longest match of every benchmark suffix."""

    def __init__(self, rows: pa.RecordBatch, item_ids: pa.Array, items: TokenizedTexts):
        words = split_words(rows["text"], ASCII_NON_ALPHANUMERIC, lower=True)
        self.rows = rows
        self.item_ids = item_ids
        self.items = items
        self.n_words = words.counts
        # Terminate each document with a 0 sentinel so matches cannot cross document boundaries.
        self.doc_starts = arrays.lengths_to_offsets(words.counts + 1)
        self.index = SuffixArray(np.insert(words.ids + 1, words.bounds[1:], 0))

        word_ids = pc.index_in(items.vocabulary, words.vocabulary).fill_null(
            len(words.vocabulary)
        )
        self.test_words = word_ids.to_numpy()[items.ids] + 1
        self.item_of = arrays.lengths_to_segment_ids(items.counts)
        suffixes = np.arange(len(items.ids))
        self.longest, self.found_at = self.index.longest_matches(
            self.test_words, suffixes, items.bounds[1:][self.item_of] - suffixes
        )

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map shard positions to row indices and word offsets within those rows."""
        rows = np.searchsorted(self.doc_starts, positions, "right") - 1
        return rows, positions - self.doc_starts[rows]


def _locate_windows(shard: _ShardIndex, width: int) -> Iterator[Columns]:
    """Yield a placeholder row per document, then a row per span covered by an item's n-grams."""
    doc_ids = shard.rows["doc_id"]
    text_keys = shard.rows["text_key"]
    yield doc_ids, text_keys, shard.n_words, *[[None] * len(doc_ids)] * 3

    widths = np.minimum(shard.items.counts, width)
    suffixes = np.flatnonzero(shard.longest >= widths[shard.item_of])
    items = shard.item_of[suffixes]
    first_ranks, counts = shard.index.occurrences(
        shard.test_words, suffixes, widths[items]
    )
    items, first_ranks, counts = np.unique([items, first_ranks, counts], axis=1)
    item_bounds = arrays.run_offsets(items)
    for batch_start, batch_end in arrays.split_by_budget(
        arrays.lengths_to_offsets(counts)[item_bounds], _LOCATE_BATCH_SIZE
    ):
        batch = slice(item_bounds[batch_start], item_bounds[batch_end])
        positions = shard.index.order[
            arrays.concat_ranges(first_ranks[batch], counts[batch])
        ]
        packed_hits = np.sort(np.repeat(items[batch], counts[batch]) << 32 | positions)
        starts, ends = arrays.merge_spans(
            packed_hits, packed_hits + widths[packed_hits >> 32]
        )
        rows, offsets = shard.locate(starts & 0xFFFFFFFF)
        doc_columns = (doc_ids.take(rows), text_keys.take(rows), shard.n_words[rows])
        yield *doc_columns, shard.item_ids.take(
            starts >> 32
        ), offsets, offsets + ends - starts


def _find_longest_match_per_item(shard: _ShardIndex) -> Iterator[Columns]:
    best_suffixes = np.lexsort((-shard.longest, shard.item_of))[
        arrays.run_start_mask(shard.item_of)
    ]
    best_suffixes = best_suffixes[shard.longest[best_suffixes] > 0]
    items = shard.item_of[best_suffixes]
    rows, offsets = shard.locate(shard.found_at[best_suffixes])
    item_columns = (
        shard.item_ids.take(items),
        shard.longest[best_suffixes],
        best_suffixes - shard.items.bounds[items],
    )
    yield *item_columns, shard.rows["doc_id"].take(rows), offsets

"""Multi-pattern substring matching using equi-joins.

A join on ``contains`` would compare every text with every term. Instead, the first few bytes at
each text position are used to look up the lengths of the terms with that prefix, and only
substrings of those lengths are joined. The cost scales with the texts, not with texts times terms.

When the terms are too large to broadcast, substrings are prefiltered with a Bloom filter so that
very few non-matching ones are shuffled.

Substrings are extracted from UTF-8 bytes. This yields the same matches as slicing by character,
but takes constant time at any position.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.bloom import BloomFilter
from larder.operators.parsing import filter_without_pushdown
from larder.operators.summary import Summary

_PREFIX_BYTES = 3
_SHORT_TERM_LENGTHS = list(range(1, _PREFIX_BYTES))


class TermIndex:
    """An index of search terms, built once and reusable across DataFrames."""

    def __init__(self, terms: DataFrame):
        """Index the distinct non-empty values of the ``term`` column."""
        terms = terms.filter(F.col("term") != "").select("term").distinct()
        term_bytes = F.col("term").cast("binary")
        # Joining on a single 64-bit hash is several times faster than joining on bytes.
        self._terms = Summary.fetch(
            terms.withColumn("_piece_hash", F.xxhash64(term_bytes))
        )
        self._cut = (
            _make_prefix_extractor
            if self._terms.can_broadcast
            else _make_bloom_extractor
        )(self._terms)

    def matches(self, df: DataFrame, text_column: str) -> DataFrame:
        """Return each row once per ``term`` that its text contains. Null text never matches."""
        substrings = self._cut(
            df.withColumn("_text", F.col(text_column).cast("binary"))
            .filter("length(_text) > 0")
            .selectExpr("*", "explode(sequence(1, length(_text))) AS _start")
        )

        # Keep only a term's first occurrence to deduplicate without a shuffle. Filter after a
        # broadcast join, when few rows remain, but before a shuffle join, to avoid shuffling text.
        is_first_occurrence = F.expr(
            "NOT contains(substring(_text, 1, _start + _length - 2), _piece)"
        )
        is_match = F.col("_piece") == F.col("term").cast("binary")
        if self._terms.can_broadcast:
            is_match &= is_first_occurrence
        else:
            substrings = substrings.filter(is_first_occurrence)
        matched = filter_without_pushdown(
            self._terms.join_to(substrings, ["_piece_hash"]), is_match
        )
        return matched.select(*df.columns, "term")


def _explode_substrings(positions: DataFrame, lengths: Column) -> DataFrame:
    return (
        positions.withColumn("_length", F.explode(lengths))
        .filter("_start + _length - 1 <= length(_text)")
        .selectExpr("*", "substring(_text, _start, _length) AS _piece")
        .withColumn("_piece_hash", F.xxhash64("_piece"))
    )


def _make_prefix_extractor(terms: Summary) -> Callable[[DataFrame], DataFrame]:
    """Build a substring extractor for broadcastable terms, whose prefix table is then small too."""
    term_bytes = F.col("term").cast("binary")
    lengths = F.concat(F.lit(_SHORT_TERM_LENGTHS), F.collect_set(F.length(term_bytes)))
    prefix_lookup = Summary.fetch(
        terms.frame.filter(F.length(term_bytes) >= _PREFIX_BYTES)
        .groupBy(
            F.xxhash64(F.substring(term_bytes, 1, _PREFIX_BYTES)).alias("_head_hash")
        )
        .agg(lengths.alias("_lengths"))
    )

    def extract_substrings(positions: DataFrame) -> DataFrame:
        prefix_hash = F.expr(f"xxhash64(substring(_text, _start, {_PREFIX_BYTES}))")
        positions = prefix_lookup.join_to(
            positions.withColumn("_head_hash", prefix_hash), ["_head_hash"], "left"
        )
        return _explode_substrings(
            positions, F.coalesce("_lengths", F.lit(_SHORT_TERM_LENGTHS))
        )

    return extract_substrings


def _make_bloom_extractor(terms: Summary) -> Callable[[DataFrame], DataFrame]:
    """Build a substring extractor that uses a Bloom filter to handle any number of terms.

    Each term is indexed by its longest prefix whose length (``_head``) is a power of 2.
    """
    term_bytes = F.col("term").cast("binary")
    with_prefix_length = terms.frame.selectExpr(
        "*", "shiftleft(1, length(bin(octet_length(term))) - 1) _head"
    )
    # Terms of n distinct lengths take at least n * n / 2 bytes, so this single row stays small.
    term_lengths = with_prefix_length.groupBy("_head").agg(
        F.collect_set(F.length(term_bytes)).alias("_lengths")
    )
    term_lengths = Summary.fetch(
        term_lengths.agg(F.collect_list(F.struct("*")).alias("sizes"))
    ).frame
    prefix_hash = F.xxhash64("_head", F.substring(term_bytes, 1, "_head"))
    bloom_filter = BloomFilter(
        with_prefix_length.select(F.explode(F.array("_piece_hash", prefix_hash)))
    )

    def extract_substrings(positions: DataFrame) -> DataFrame:
        prefixes = positions.withColumn("_sizes", term_lengths.scalar())
        prefixes = prefixes.select(*positions.columns, F.inline("_sizes"))
        prefixes = prefixes.selectExpr(
            "*", "xxhash64(_head, substring(_text, _start, _head)) _head_hash"
        )
        prefixes = prefixes.filter(bloom_filter.might_contain(F.col("_head_hash")))
        substrings = _explode_substrings(prefixes, F.col("_lengths"))
        return substrings.filter(bloom_filter.might_contain(F.col("_piece_hash")))

    return extract_substrings

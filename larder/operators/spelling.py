"""Exact search for the closest word within edit distance 2 of each term, without a cross join.

Terms and words emit blocking keys such that any pair within two edits shares at least one key.
The Levenshtein distance is then computed only for those candidate pairs.

* Short terms use symmetric deletion: a term and a matching word become equal after deleting at
  most two characters from each.
* Deletion keys grow quadratically with length, so long terms are split into three segments
  instead. Two edits leave one segment intact, shifted by at most two characters in the word.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.numbers import integer_divide
from larder.operators.parsing import filter_without_pushdown
from larder.operators.partitioning import repartition_by_key
from larder.operators.summary import Summary

MAX_EDITS = 2

_NUM_SEGMENTS = MAX_EDITS + 1
_MAX_SHORT_TERM_LENGTH = 17


def _explode_range(
    df: DataFrame, name: str, start: Column | int, stop: Column | int
) -> DataFrame:
    return df.withColumn(name, F.explode(F.sequence(F.lit(start), F.lit(stop))))


def _deletion_keys(df: DataFrame, text_column: str) -> DataFrame:
    """Emit a key per deletion of up to two characters. A position past the end deletes nothing."""
    past_end = F.length(text_column) + 1
    positions = _explode_range(df, "first", 1, past_end)
    positions = _explode_range(
        positions, "second", F.least(F.col("first") + 1, past_end), past_end
    )
    variant = F.overlay(
        F.overlay(text_column, F.lit(""), "second", 1), F.lit(""), "first", 1
    )
    return positions.select(*df.columns, F.xxhash64(variant).alias("key"))


def _segment_key(
    text_column: str, term_length: Column, shift: Column | int = 0
) -> Column:
    """Hash segment number ``part`` of the text, using the segment bounds for ``term_length``."""
    start, end = (
        integer_divide(term_length * (F.col("part") + n), _NUM_SEGMENTS).cast("int")
        for n in (0, 1)
    )
    segment = F.substring(text_column, start + 1 + shift, end - start)
    return F.xxhash64(term_length, "part", segment).alias("key")


def _term_keys(terms: DataFrame) -> DataFrame:
    is_short = F.length("term") <= _MAX_SHORT_TERM_LENGTH
    segments = _explode_range(terms.filter(~is_short), "part", 0, _NUM_SEGMENTS - 1)
    segments = segments.select("term", _segment_key("term", F.length("term")))
    return _deletion_keys(terms.filter(is_short), "term").union(segments)


def _word_keys(vocabulary: DataFrame) -> DataFrame:
    length = F.length("word")
    segments = _explode_range(
        vocabulary.filter(length + MAX_EDITS > _MAX_SHORT_TERM_LENGTH),
        "part",
        0,
        _NUM_SEGMENTS - 1,
    )
    segments = _explode_range(
        segments, "term_length", length - MAX_EDITS, length + MAX_EDITS
    )
    segments = _explode_range(segments, "shift", -MAX_EDITS, MAX_EDITS)
    key = _segment_key("word", F.col("term_length"), F.col("shift"))
    short_words = vocabulary.filter(length - MAX_EDITS <= _MAX_SHORT_TERM_LENGTH)
    return _deletion_keys(short_words, "word").union(
        segments.select(*vocabulary.columns, key)
    )


def suggest_corrections(terms: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return a ``suggestion`` and its ``edits`` for each ``term`` within ``MAX_EDITS`` of a word.

    ``vocabulary`` has ``word`` and ``count`` columns. Ties are broken by highest count, then
    lexicographically.
    """
    term_keys = Summary.store(_term_keys(terms.select("term")))
    candidates = term_keys.join_to(
        _word_keys(repartition_by_key(vocabulary, "word")), ["key"]
    )
    # A pair can share many keys. Filter short terms before deduplicating and long terms after.
    distance = F.levenshtein("term", "word", MAX_EDITS)
    candidates = candidates.filter(
        (F.length("term") > _MAX_SHORT_TERM_LENGTH) | (distance >= 0)
    )
    matches = filter_without_pushdown(
        candidates.drop("key").distinct().withColumn("edits", distance),
        F.col("edits") >= 0,
    )
    sort_key = F.struct("edits", -F.col("count"), F.col("word").alias("suggestion"))
    best_matches = matches.groupBy("term").agg(F.min(sort_key).alias("best"))
    return best_matches.select("term", "best.suggestion", "best.edits")

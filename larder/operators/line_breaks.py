"""Reassemble CSV records with line breaks in quoted fields, without a sequential scan.

Whether a line ends inside a quoted field depends on whether it began inside one. Each line either
preserves the quote state (as any line without quotes does), toggles it, or resets it to a fixed
value regardless of the initial state. The state after a line is therefore that of the last reset,
inverted once for each toggle since. Both are computed with running aggregates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.csv_cells import ends_inside_quotes
from larder.operators.ordering import RangePartitionedRows
from larder.operators.summary import Summary


def quote_state_columns() -> dict[str, Column]:
    """Return flags for whether ``text`` ends inside quotes, starting outside or inside them."""
    text = F.col("text")
    has_quote = text.contains('"')
    return {
        "opens": has_quote & ends_inside_quotes(text),
        "stays_open": ~has_quote | ends_inside_quotes(F.concat(F.lit('"'), text)),
    }


def merge_multiline_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the single-line records, which are not shuffled, and the merged multiline records.

    The input needs ``file``, a consecutive ``number``, ``text`` and the ``quote_state_columns``.
    A merged record has the joined ``text`` and the ``file`` and ``number`` of its first line.
    Lines with an unterminated quote are not merged.
    """
    line_number = F.explode(F.sequence("first", "last")).alias("number")
    span_lines = Summary.fetch(
        _find_multiline_spans(lines).select("first", line_number)
    ).join_side
    ordered_texts = F.sort_array(F.collect_list(F.struct("number", "text")))["text"]
    records = lines.join(span_lines, "number").groupBy("file", "first")
    records = records.agg(F.array_join(ordered_texts, "\n")).toDF(
        "file", "number", "text"
    )
    return lines.join(span_lines, "number", "left_anti"), Summary.fetch(records).frame


def _find_multiline_spans(lines: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` line numbers of each multiline record."""
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    by = ["file"]
    transitions = lines.filter(opens | ~stays_open).withColumn(
        "file", F.xxhash64("file")
    )
    transitions = Summary.store(transitions.select("file", "number", opens, stays_open))

    toggles = (opens != stays_open).cast("int")
    toggle_counts = (
        RangePartitionedRows.of(transitions, "number")
        .with_running_sums(by, flips=toggles)
        .frame
    )
    is_toggled = F.col("flips") % 2 == 1
    reset = F.when(
        opens == stays_open, F.struct("number", (opens != is_toggled).alias("state"))
    )
    states = RangePartitionedRows.of(transitions.with_frame(toggle_counts), "number")
    states = states.with_running_maxima(by, settled=reset).frame
    is_open = F.coalesce("settled.state", F.lit(False)) != is_toggled

    descending = RangePartitionedRows.of(
        transitions.with_frame(states), F.desc("number")
    )
    span_ends = descending.with_running_maxima(
        by, closed=F.when(~is_open, -F.col("number"))
    ).frame
    continued_lines = span_ends.filter(is_open & F.col("closed").isNotNull())
    return continued_lines.groupBy((-F.col("closed")).alias("last")).agg(
        F.min("number").alias("first")
    )

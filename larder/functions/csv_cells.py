"""Strict parsing of individual CSV lines.

``from_csv`` silently repairs malformed quotes and needs the column count in advance, so it can
neither detect malformed lines nor read files with different headers in one pass.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.text import as_column

# Possessive quantifiers keep matching linear and avoid stack overflows on very long cells.
_CELL_PATTERN = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'


def is_blank(line: Column | str) -> Column:
    """Check whether the line is empty or contains only spaces and tabs."""
    return as_column(line).rlike(r"\A[ \t]*+\z")


def strip_carriage_return(line: Column | str) -> Column:
    """Remove the trailing CR left by splitting CRLF-terminated lines on LF."""
    line = as_column(line)
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def join_cells(cells: Iterable[Column | str]) -> Column:
    """Join cells into a CSV record, quoting each non-null value."""
    quote = F.lit('"')
    quoted_cells = (
        F.concat(quote, F.replace(cell, quote, F.lit('""')), quote) for cell in cells
    )
    return F.array_join(F.array(*quoted_cells), ",", "")


def split_cells(line: Column | str) -> Column:
    """Split a line into cells, preserving quotes. Return null if a quoted cell is malformed."""
    line = as_column(line)
    terminated = F.concat(line, F.lit(","))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated.rlike(rf"\A(?:(?:{_CELL_PATTERN}),)++\z"),
        F.regexp_extract_all(terminated, F.lit(f"({_CELL_PATTERN}),"), 1),
    )


def ends_inside_quotes(line: Column | str) -> Column:
    """Check whether the line ends in an unterminated quoted cell."""
    return as_column(line).rlike(rf'\A(?:(?:{_CELL_PATTERN}),)*+"(?:[^"]++|"")*+\z')


def unquote(cell: Column) -> Column:
    """Strip the enclosing quotes from a ``split_cells`` cell and unescape doubled quotes."""
    content = cell.substr(F.lit(2), F.length(cell) - 2)
    return F.when(
        cell.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(cell)

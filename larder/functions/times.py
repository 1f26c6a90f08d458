"""Date and time helpers. Timestamps are stored as naive UTC, regardless of session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.text import as_column, strip


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """A zoneless time stamp cut to whole seconds, like ``2024-02-19T06:30:12+00:00``."""
    return F.concat(
        _timestamp_prefix(timestamp, "yyyy-MM-ddTHH:mm:ss"), F.lit("+00:00")
    )


def format_iso_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour and format it like ``format_iso_timestamp``."""
    return F.concat(
        _timestamp_prefix(timestamp, "yyyy-MM-ddTHH"), F.lit(":00:00+00:00")
    )


def _timestamp_prefix(timestamp: Column | str, pattern: str) -> Column:
    # Avoid ``date_format``: it converts via the session time zone and shifts times in a DST gap.
    text = F.translate(as_column(timestamp).cast("string"), " ", "T")
    return F.substring(text, 1, len(pattern))


def parse_day(cell: Column | str) -> Column:
    """Parse an MM/DD/YYYY or YYYY-MM-DD date, returning null if invalid or outside 1900-2999."""
    text = F.regexp_replace(strip(cell), r"\A(\d\d)/(\d\d)/(\d{4})\z", "$3-$1-$2")
    return F.when(text.rlike(r"\A(19|2\d)\d\d-\d\d-\d\d\z"), text.try_cast("date"))


def as_utc(timestamp: datetime | None = None) -> datetime:
    """Convert a datetime (default: now) to naive UTC. Naive input is assumed to be UTC."""
    timestamp = timestamp or datetime.now(UTC)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def time_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal in UTC."""
    return F.lit(as_utc(timestamp).isoformat()).cast("timestamp_ntz")

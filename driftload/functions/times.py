"""Parsing, formatting and arithmetic for UTC timestamps stored as ``timestamp_ntz``.

``date_format``, ``date_trunc`` and ``timestampdiff`` convert through the session time zone and
shift timestamps that fall in a daylight-saving gap. These helpers are session-independent.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from driftload.functions.columns import matches, replace

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_INSTANT_PATTERN = _DATE_PATTERN + "T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z"


def epoch() -> Column:
    """Return the Unix epoch as a ``timestamp_ntz``."""
    return F.lit("1970-01-01").cast("timestamp_ntz")


def format_date(timestamp: Column) -> Column:
    """Format a timestamp as an ISO 8601 date, e.g. 2025-03-19."""
    return timestamp.cast("date").cast("string")


def format_instant(timestamp: Column) -> Column:
    """Format a timestamp as ISO 8601, e.g. 2025-03-19T09:15:18Z, truncating fractional seconds."""
    whole_seconds = F.substring_index(timestamp.cast("string"), ".", 1)
    return F.concat(replace(whole_seconds, " ", "T"), F.lit("Z"))


def parse_date(text: Column) -> Column:
    """Parse a date in the format 2025-03-19, returning null if it is invalid."""
    return F.when(matches(text, _DATE_PATTERN), text.try_cast("date"))


def parse_instant(text: Column) -> Column:
    """Parse a timestamp in the format 2025-03-19T09:15:18Z, returning null if it is invalid."""
    return F.when(matches(text, _INSTANT_PATTERN), text.try_cast("timestamp_ntz"))


def from_epoch_millis(millis: Column) -> Column:
    """Convert milliseconds since the Unix epoch to a UTC timestamp."""
    return epoch() + millis * F.expr("INTERVAL 1 MILLISECOND")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(20,6)")

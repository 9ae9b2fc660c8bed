"""Time expressions: batch timestamps, the open-ended validity sentinel, intervals and buckets."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

# Sentinel end timestamp for open-ended validity periods.
OPEN_END = "2999-12-31 23:59:59"


def timestamp_literal(text: str) -> Column:
    """Build a timestamp literal that is independent of the Python process's time zone."""
    return F.lit(text).cast("timestamp")


def open_end() -> Column:
    return timestamp_literal(OPEN_END)


def seconds_interval(seconds: int) -> Column:
    """Build an interval literal for timestamp arithmetic."""
    return F.lit(timedelta(seconds=seconds))


def batch_timestamp(batch_date: Column | str = "batch_date") -> Column:
    """Return midnight at the end of the batch date, so that reruns produce identical rows."""
    return F.date_add(batch_date, 1).cast("timestamp")


def previous_second(time: Column) -> Column:
    """Return `time` minus one second, the inclusive end of the preceding period."""
    return time - seconds_interval(1)


def elapsed_seconds(earlier: Column | str, later: Column | str) -> Column:
    """Return the number of seconds between two timestamps, rounded down."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / MICROS_PER_SECOND)


def follows_within(earlier: Column, later: Column, limit_seconds: int) -> Column:
    """Check whether `later` is strictly after `earlier` by at most `limit_seconds`."""
    return (later > earlier) & (later <= earlier + seconds_interval(limit_seconds))


def time_bucket(time: Column | str, width_seconds: int) -> Column:
    """Return the fixed-width bucket index of a timestamp. Indices sort chronologically."""
    return F.floor(F.unix_seconds(time) / width_seconds)


def time_text(time: Column | str) -> Column:
    """Format a timestamp as a string for consumers such as pandas, where `OPEN_END` overflows."""
    return F.date_format(time, "yyyy-MM-dd HH:mm:ss")


def date_array(dates: Iterable[date]) -> Column:
    """Build an array literal of dates in ascending order."""
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(dates))
    return F.expr(f"CAST(array({date_literals}) AS ARRAY<DATE>)")

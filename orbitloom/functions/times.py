"""Helpers for timestamps in whole epoch seconds. All use UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    lit,
    replace,
    sequence,
    timestamp_add,
    try_divide,
)

HOUR = 3600
DAY = 24 * HOUR
WEEK = 7 * DAY
MICROS_PER_SECOND = 1_000_000


def epoch_seconds_sql(date: str, hour: str, minute: str, second: str) -> str:
    """Build SQL that computes epoch seconds from date, hour, minute and second expressions."""
    return f"bigint(unix_date({date})) * {DAY} + {hour} * {HOUR} + {minute} * 60 + {second}"


def to_period_index(seconds: Column | str, length: int) -> Column:
    """Return the index of the `length`-second period containing a timestamp (negative before 1970)."""
    return floor(try_divide(seconds, lit(length)))


def epoch_day_to_date(day: Column | str) -> Column:
    """Convert days since 1970-01-01 to a date."""
    return date_from_unix_date(day)


def epoch_seconds_to_date(seconds: Column | str) -> Column:
    """Convert epoch seconds to a date."""
    return epoch_day_to_date(to_period_index(seconds, DAY))


def periods_between(start: Column | str, end: Column | str, length: int) -> Column:
    """Return the indices of all `length`-second periods that overlap the inclusive range `start` to `end`."""
    return sequence(to_period_index(start, length), to_period_index(end, length))


def format_utc(seconds: Column | str, date_separator: str = "-") -> Column:
    """Format epoch seconds as a UTC string such as `2024-03-09 07:05:00`."""
    timestamp = timestamp_add(
        "SECOND", seconds, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    return replace(timestamp.cast("string"), lit("-"), lit(date_separator))

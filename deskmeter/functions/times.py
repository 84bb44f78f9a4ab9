"""Arithmetic on UTC timestamps stored as `timestamp_ntz`.

Weeks start on Sunday and fractional seconds are ignored. All functions are independent of the session time zone, which
rules out `date_trunc` and `timestamp_diff`: both convert through that zone, while `unix_timestamp` is a plain division.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_format,
    date_sub,
    dayofweek,
    expr,
    floor,
    lit,
    pmod,
    trunc,
    unix_timestamp,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
MINUTES_PER_WEEK = WEEK // MINUTE

# The epoch is a Sunday so that multiples of WEEK align with calendar weeks.
EPOCH = datetime(1970, 1, 4)
_EPOCH_OFFSET_SECONDS = 3 * DAY


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def to_naive_utc(dt: datetime) -> datetime:
    """Convert `dt` to a naive UTC datetime. Naive input is assumed to be UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def timestamp_literal(dt: datetime) -> Column:
    """Return a `timestamp_ntz` literal for `dt`, normalized with `to_naive_utc`."""
    return expr(f"TIMESTAMP_NTZ '{to_naive_utc(dt).isoformat(sep=' ')}'")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from `start` to `end`; negative if `end` is earlier."""
    return unix_timestamp(end) - unix_timestamp(start)


def elapsed_units(start: Column | str, end: Column | str, unit_seconds: int) -> Column:
    """Return the elapsed time in units of `unit_seconds`, truncated toward zero."""
    return (seconds_between(start, end) / unit_seconds).cast("long")


def rounded_minutes(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed minutes, rounded half up with a minimum of 0; null if either timestamp is null."""
    minutes = _round_to_minutes(seconds_between(start, end))
    return when(minutes < 0, 0).otherwise(minutes)


def _round_to_minutes(seconds: Column) -> Column:
    return floor((seconds + MINUTE // 2) / MINUTE)


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add a number of seconds to `timestamp`."""
    return _to_column(timestamp) + expr("INTERVAL '1' SECOND") * seconds


def add_minutes(timestamp: Column | str, minutes: Column | int) -> Column:
    """Add a number of minutes to `timestamp`."""
    return add_seconds(timestamp, minutes * MINUTE)


def to_seconds(timestamp: Column | str) -> Column:
    """Convert `timestamp` to seconds since `EPOCH`."""
    return unix_timestamp(timestamp) - _EPOCH_OFFSET_SECONDS


def from_seconds(seconds: Column) -> Column:
    """Convert seconds since `EPOCH` to a timestamp. Inverse of `to_seconds`."""
    return add_seconds(timestamp_literal(EPOCH), seconds)


def to_microseconds(timestamp: Column | str) -> Column:
    """Convert `timestamp` to microseconds since `EPOCH`, preserving fractional seconds."""
    return (
        (_to_column(timestamp) - timestamp_literal(EPOCH)).cast("decimal(18, 6)")
        * 1_000_000
    ).cast("long")


def from_microseconds(microseconds: Column) -> Column:
    """Convert microseconds since `EPOCH` to a timestamp. Inverse of `to_microseconds`."""
    return timestamp_literal(EPOCH) + expr("INTERVAL '0.000001' SECOND") * microseconds


def truncate(timestamp: Column | str, unit_seconds: int) -> Column:
    """Truncate `timestamp` to the start of its `HOUR`, `DAY` or `WEEK`."""
    return from_seconds(floor(to_seconds(timestamp) / unit_seconds) * unit_seconds)


def minute_of_week(timestamp: Column | str) -> Column:
    """Return the minutes since Sunday 00:00, rounded half up, so the last seconds of Saturday map to 10080."""
    return _round_to_minutes(pmod(to_seconds(timestamp), lit(WEEK)))


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of `timestamp`."""
    return _to_column(timestamp).cast("date")


def week_start(timestamp: Column | str) -> Column:
    """Return the date of the Sunday on or before `timestamp`."""
    return date_sub(to_utc_date(timestamp), dayofweek(to_utc_date(timestamp)) - 1)


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return trunc(to_utc_date(timestamp), "month")


def month_label(timestamp: Column | str) -> Column:
    """Format the month as 'YYYY-MM'."""
    return date_format(to_utc_date(timestamp), "yyyy-MM")

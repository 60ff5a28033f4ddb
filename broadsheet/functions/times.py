"""Arithmetic on UTC timestamps stored as `timestamp_ntz`.

`date_trunc`, `timestampdiff` and `date_format` convert through the session time zone, so they shift
around DST transitions. Nothing in this module depends on the session time zone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_timestamp,
    format_string,
    hour,
    isnotnull,
    lit,
    minute,
    second,
    timestamp_add,
    to_date,
    trunc,
    unix_millis,
    when,
)

HOUR_MS = 3_600_000


def timestamp_literal(value: date) -> Column:
    """Convert a date (at midnight) or a naive datetime to a `timestamp_ntz` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def day(ts: Column | str) -> Column:
    """Return the calendar date of `ts`."""
    return to_date(ts)


def week_start(ts: Column | str) -> Column:
    """Return the Monday on or before `ts`."""
    return trunc(day(ts), "week")


def hour_start(ts: Column | str) -> Column:
    """Truncate `ts` to the hour."""
    return timestamp_add("HOUR", hour(ts), day(ts).cast("timestamp_ntz"))


def format_time(ts: Column | str) -> Column:
    """Format `ts` as 24-hour HH:MM:SS, truncating fractional seconds and preserving nulls."""
    formatted = format_string("%02d:%02d:%02d", hour(ts), minute(ts), second(ts))
    return when(isnotnull(ts), formatted)


def from_epoch_ms(epoch_ms: Column | str) -> Column:
    """Convert Unix epoch milliseconds to a UTC timestamp."""
    return timestamp_add("MILLISECOND", epoch_ms, timestamp_literal(date(1970, 1, 1)))


def micros_between(start: Column, end: Column) -> Column:
    """Return `end` minus `start` in microseconds."""
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("bigint")


def utc_now() -> Column:
    """Return the query start time in UTC, which is the same for every row."""
    return from_epoch_ms(unix_millis(current_timestamp()))

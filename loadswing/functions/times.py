"""Arithmetic on plant-local timestamps (`timestamp_ntz`), independent of the session time zone.

`timestamp_diff`, `date_trunc` and `date_format` convert through the session time zone and shift
timestamps that fall in a daylight-saving gap. Subtraction and intervals do not.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadswing.functions.values import as_column

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE


def timedelta_to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def interval_literal(duration: timedelta) -> Column:
    """Build an interval literal to add to a timestamp or compare with a timestamp difference."""
    return F.expr(f"INTERVAL {timedelta_to_micros(duration)} MICROSECONDS")


def timestamp_literal(text: str) -> Column:
    """Build a `timestamp_ntz` literal from a date or datetime string."""
    return F.lit(text).cast("timestamp_ntz")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of microseconds from `start` to `end`."""
    return (
        (as_column(end) - as_column(start)).cast("decimal(18,6)") * MICROS_PER_SECOND
    ).cast("long")


def to_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to microseconds since 1970-01-01 in plant-local time."""
    return micros_between(timestamp_literal("1970-01-01"), timestamp)


def from_micros(micros: Column | str) -> Column:
    """Convert epoch microseconds to a timestamp. Inverse of `to_micros`."""
    return timestamp_literal("1970-01-01") + interval_literal(
        timedelta(microseconds=1)
    ) * as_column(micros)


def floor_micros(micros: Column | str, step: int) -> Column:
    """Round `micros` down to a multiple of `step`, including negative (pre-1970) values."""
    return as_column(micros) - F.pmod(as_column(micros), F.lit(step))


def floor_time(timestamp: Column | str, step: timedelta) -> Column:
    """Round `timestamp` down to the start of its time bucket of length `step`."""
    return from_micros(floor_micros(to_micros(timestamp), timedelta_to_micros(step)))


def to_day(timestamp: Column | str) -> Column:
    return as_column(timestamp).cast("date")


def to_week_start(timestamp: Column | str) -> Column:
    return F.trunc(to_day(timestamp), "week")

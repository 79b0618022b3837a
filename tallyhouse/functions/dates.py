"""Date and time expressions. All use UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def time_bucket(timestamp: Column | str, bucket_micros: int) -> Column:
    """Return the index of the ``bucket_micros``-wide bucket containing ``timestamp``, counted from the Unix epoch."""
    return floor_div(F.unix_micros(timestamp), bucket_micros)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(time_bucket(timestamp, MICROS_PER_DAY).cast("int"))


def date_key(date: Column | str) -> Column:
    """Convert a date to a YYYYMMDD integer key."""
    return (
        F.year(date).cast("bigint") * 10_000 + F.month(date) * 100 + F.dayofmonth(date)
    )


def month_start(date: Column | str) -> Column:
    return F.trunc(date, "month")


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def micros_to_seconds(micros: Column) -> Column:
    return floor_div(micros, MICROS_PER_SECOND)

"""Time conversions based on epoch offsets, so results are in UTC regardless of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    date_from_unix_date,
    expr,
    inline,
    lit,
    pmod,
    struct,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
)

# Durations in microseconds.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def parse_instant(text: str) -> datetime:
    """Parse an ISO 8601 string into a timezone-aware datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def timestamp_literal(text: str) -> Column:
    """Return the result of `parse_instant` as a timestamp literal."""
    return lit(parse_instant(text))


def ntz_to_utc_timestamp(timestamp_ntz: Column) -> Column:
    """Convert a TIMESTAMP_NTZ column to a timestamp, interpreting it as UTC."""
    since_epoch = timestamp_ntz - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_seconds(since_epoch.cast("decimal(20,6)"))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity, without casting to double."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def period_number(timestamp: Column | str, period_micros: int) -> Column:
    """Return the number of whole periods between the epoch and `timestamp`."""
    return floor_div(unix_micros(timestamp), period_micros)


def period_start(timestamp: Column | str, period_micros: int) -> Column:
    """Truncate `timestamp` to the start of its epoch-aligned period."""
    return timestamp_micros(period_number(timestamp, period_micros) * period_micros)


def elapsed(start: Column | str, end: Column | str, unit_micros: int) -> Column:
    """Return the time from `start` to `end` in whole units, rounded down."""
    return floor_div(unix_micros(end) - unix_micros(start), unit_micros)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return trunc(utc_date(timestamp), "month")


def calendar_levels(date_col: str) -> Column:
    """Explode a date into one (level, period_start) row per rollup level: day, month and total."""
    starts = {
        "day": col(date_col),
        "month": trunc(date_col, "month"),
        "total": lit(None).cast("date"),
    }
    levels = [
        struct(lit(level).alias("level"), start.alias("period_start"))
        for level, start in starts.items()
    ]
    return inline(array(*levels))

"""Timestamp arithmetic. Windows are aligned to the epoch, and day boundaries are in UTC."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
)

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def shift_time(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift ``timestamp`` by an exact duration. Adding an interval is not exact across DST transitions."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(offset))


def floor_time(timestamp: Column | str, size: timedelta) -> Column:
    """Return the start of the window of length ``size`` that contains ``timestamp``."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(size))))


def elapsed_units(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the number of units from ``start`` to ``end``, rounded down using exact integer arithmetic."""
    elapsed_micros = unix_micros(end) - unix_micros(start)
    unit_micros = lit(to_micros(unit))
    return call_function(
        "div", elapsed_micros - pmod(elapsed_micros, unit_micros), unit_micros
    )


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / DAY.total_seconds()).cast("int")
    )


def epoch_hour(timestamp: Column | str) -> Column:
    """Return the number of whole hours since the epoch."""
    return floor(unix_seconds(timestamp) / HOUR.total_seconds())


def utc_hour(timestamp: Column | str) -> Column:
    """Return the hour of day in UTC, from 0 to 23."""
    return pmod(epoch_hour(timestamp), lit(24)).cast("int")


def week_start(day: Column | str) -> Column:
    """Return the first date of the week that contains ``day``."""
    return trunc(day, "week")

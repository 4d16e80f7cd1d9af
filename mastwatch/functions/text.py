"""Strict conversions between text and typed values, shared by the CSV and JSON formats.

Spark's casts are too permissive for validation: they parse ``yes`` as true, ``1f`` as a number and
a timestamp without a zone as local time. Input is therefore validated against a pattern before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_format,
    expr,
    format_string,
    lit,
    lower,
    regexp_replace,
    substring,
    timestamp_add,
    timestamp_diff,
    timestamp_seconds,
    try_element_at,
    unix_seconds,
    when,
)

TIME_PATTERN = "yyyy-MM-dd HH:mm:ss 'UTC'"

# Fixed UTC offsets in hours for standard time zone abbreviations, in ascending order.
ZONE_OFFSET_HOURS = {
    "HST": -10,
    "AKST": -9,
    "AKDT": -8,
    "PST": -8,
    "PDT": -7,
    "MST": -7,
    "MDT": -6,
    "CST": -6,
    "CDT": -5,
    "EST": -5,
    "EDT": -4,
    "AST": -4,
    "NST": -3.5,
    "ADT": -3,
    "ART": -3,
    "BRT": -3,
    "NDT": -2.5,
    "UTC": 0,
    "GMT": 0,
    "WET": 0,
    "WEST": 1,
    "BST": 1,
    "CET": 1,
    "MET": 1,
    "WAT": 1,
    "CEST": 2,
    "MEST": 2,
    "EET": 2,
    "CAT": 2,
    "SAST": 2,
    "EEST": 3,
    "MSK": 3,
    "EAT": 3,
    "TRT": 3,
    "PKT": 5,
    "IST": 5.5,
    "ICT": 7,
    "WIB": 7,
    "HKT": 8,
    "SGT": 8,
    "AWST": 8,
    "JST": 9,
    "KST": 9,
    "ACST": 9.5,
    "AEST": 10,
    "ACDT": 10.5,
    "AEDT": 11,
    "NZST": 12,
    "NZDT": 13,
}

_INTEGER_REGEX = r"\A[+-]?[0-9]++\z"
_DECIMAL_REGEX = (
    r"\A(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN|-?Infinity)\z"
)
_HOUR_MINUTE_REGEX = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
LOCAL_TIME_REGEX = (
    rf"(?!0000)[0-9]{{4}}-[0-9][0-9]-[0-9][0-9] {_HOUR_MINUTE_REGEX}:[0-5][0-9]"
)
_TIMESTAMP_REGEX = rf"\A{LOCAL_TIME_REGEX} (?:[A-Z]++|GMT[+-]{_HOUR_MINUTE_REGEX})\z"
_LOCAL_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_DEFAULTS = {"bigint": 0, "int": 0, "double": 0.0, "boolean": False, "timestamp": None}


def parse_utc_seconds(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as UTC and return epoch seconds, or null for an invalid date."""
    return timestamp_diff("SECOND", expr(_LOCAL_EPOCH), text.try_cast("timestamp_ntz"))


def parse_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss zone`` into a timestamp, returning null for invalid input."""
    zone = substring(text, 21, 9)
    zone_offsets = expr(
        "map({})".format(
            ", ".join(
                f"'{name}', {int(hours * 3600)}"
                for name, hours in ZONE_OFFSET_HOURS.items()
            )
        )
    )
    explicit_offset = (
        substring(text, 25, 2).try_cast("int") * 3600
        + substring(text, 28, 2).try_cast("int") * 60
    )
    offset = (
        when(text.endswith(" UTC"), 0)
        .when(
            zone.contains(":"),
            when(zone.contains("-"), -1).otherwise(1) * explicit_offset,
        )
        .otherwise(try_element_at(zone_offsets, zone))
    )
    return when(
        text.rlike(_TIMESTAMP_REGEX),
        timestamp_seconds(parse_utc_seconds(substring(text, 1, 19)) - offset),
    )


def parse(text: Column, type_name: str) -> Column:
    """Parse ``text`` as the given SQL type, returning null for null or invalid input."""
    if type_name == "timestamp":
        return parse_time(text)
    if type_name == "boolean":
        return when(lower(text) == "true", True).when(lower(text) == "false", False)
    return when(
        text.rlike(_DECIMAL_REGEX if type_name == "double" else _INTEGER_REGEX),
        text.try_cast(type_name),
    )


def coalesce_default(value: Column | str, type_name: str) -> Column:
    """Fill nulls with the default for an omitted field: 0 for numbers, false for booleans, null for timestamps."""
    return coalesce(value, lit(_DEFAULTS[type_name]))


def format_time(timestamp: Column | str) -> Column:
    """Format a timestamp as a UTC string, truncated to seconds."""
    return date_format(
        timestamp_add("SECOND", unix_seconds(timestamp), expr(_LOCAL_EPOCH)),
        TIME_PATTERN,
    )


def format_decimal(value: Column) -> Column:
    """Format a double using the shortest representation that round-trips.

    Before Java 19 the JVM prints some very large and very small doubles with extra digits, such
    as 2.0E23 as 1.9999999999999998E23. For values in scientific notation, lower precisions are tried first.
    """
    text = value.cast("string")

    def try_format(precision: int) -> Column:
        formatted = format_string(f"%.{precision}E", value)
        return when(formatted.try_cast("double") == value, formatted)

    normalized = regexp_replace(
        coalesce(try_format(14), try_format(15), try_format(16)),
        r"(\.\d+?)0*E\+?(-?)0*",
        "$1E$2",
    )
    return when(text.contains("E"), coalesce(normalized, text)).otherwise(text)

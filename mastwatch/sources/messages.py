"""Strict decoding and canonical encoding of JSON alarm and result messages, for batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    format_string,
    isnotnull,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)

from mastwatch.functions import text
from mastwatch.functions.alarms import is_finite, lookup
from mastwatch.model import ALARM_FIELDS, KEY, KINDS
from mastwatch.sources.json_objects import JsonField, JsonObjectReader

OK = "ok"
MALFORMED = "malformed"
MISSING_TIME = "missing_time"

# Result fields in serialization order. Unlike alarms, results spell "datapointId" with a lowercase p.
RESULT_FIELDS = {
    "window_start": ("windowStart", "timestamp"),
    "window_end": ("windowEnd", "timestamp"),
    "datapoint_id": ("datapointId", "int"),
    "station_id": ("stationId", "bigint"),
    "alarm_id": ("alarmId", "int"),
}

_CANONICAL_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": text.TIME_PATTERN,
    "ignoreNullFields": "false",
}

# Some producers use the CSV column name for the boolean field, so accept both names.
_ALARM_READER = JsonObjectReader(
    [
        JsonField(
            field.column,
            field.type,
            (field.json, field.csv) if field.type == "boolean" else (field.json,),
        )
        for field in ALARM_FIELDS
    ]
)
_RESULT_READER = JsonObjectReader(
    [
        *(
            JsonField(column, sql_type, (name,))
            for column, (name, sql_type) in RESULT_FIELDS.items()
        ),
        JsonField("alarm_count", "bigint", tuple(kind.count_field for kind in KINDS)),
    ]
)


def decode_alarms(messages: DataFrame) -> DataFrame:
    """Add ``status`` and the seven alarm columns, decoded from ``body``.

    Values may be quoted, unknown fields are ignored, and missing fields default to 0, false or a null timestamp.
    ``status`` is ``ok``, ``missing_time`` or ``malformed``. All alarm columns are null for a malformed message.
    """
    is_well_formed = isnotnull("record")
    status = (
        when(isnotnull("record.event_time"), OK)
        .when(is_well_formed, MISSING_TIME)
        .otherwise(MALFORMED)
    )
    columns = (
        when(is_well_formed, text.coalesce_default(f"record.{f.column}", f.type)).alias(
            f.column
        )
        for f in ALARM_FIELDS
    )
    return _ALARM_READER.read(messages).select(
        *messages.columns, status.alias("status"), *columns
    )


def decode_results(messages: DataFrame) -> DataFrame:
    """Add ``status`` and the result columns, decoded from ``body``. Derive ``kind`` from the count field's name.

    A result is ``ok`` if it has its window bounds, its key and exactly one count field, otherwise ``malformed``.
    """
    kind = lookup("record.alarm_count_names", {k.count_field: k.name for k in KINDS})
    field_paths = [f"record.{column}" for column in (*RESULT_FIELDS, "alarm_count")]
    is_complete = kind.isNotNull() & expr(
        " AND ".join(f"{path} IS NOT NULL" for path in field_paths)
    )
    status = when(is_complete, OK).otherwise(MALFORMED)
    return _RESULT_READER.read(messages).select(
        *messages.columns, status.alias("status"), kind.alias("kind"), *field_paths
    )


def clear_valid_bodies(decoded_df: DataFrame) -> DataFrame:
    """Set ``body`` to null for valid messages to reduce cache size. Rows that may be quarantined keep it."""
    return decoded_df.withColumn("body", expr(f"if(status = '{OK}', NULL, body)"))


def filter_accepted(
    decoded_df: DataFrame, accepted_statuses: Sequence[str] = (OK,)
) -> DataFrame:
    """Return the accepted messages without the ``status`` and ``body`` columns."""
    return decoded_df.filter(col("status").isin(*accepted_statuses)).drop(
        "status", "body"
    )


def filter_rejected(
    decoded_df: DataFrame, accepted_statuses: Sequence[str] = (OK,)
) -> DataFrame:
    """Return the rejected messages as quarantine records, with the rejection reason and original body."""
    envelope_columns = [
        name
        for name in ("seq", "message_id", "channel", "received_at")
        if name in decoded_df.columns
    ]
    return decoded_df.filter(~col("status").isin(*accepted_statuses)).selectExpr(
        *envelope_columns, "status AS reason", "body"
    )


def fail_on_rejected(
    decoded_df: DataFrame, accepted_statuses: Sequence[str] = (OK,)
) -> DataFrame:
    """Apply strict mode: evaluating a rejected message fails the job with an error that identifies the message."""
    error = raise_error(
        format_string("Message %s is rejected as %s: %s", "seq", "status", "body")
    )
    return decoded_df.withColumn(
        "status",
        when(col("status").isin(*accepted_statuses), col("status")).otherwise(error),
    )


@cache
def alarm_message() -> Column:
    """Encode the seven alarm columns as a canonical JSON message."""

    def quote(value: Column) -> Column:
        return concat(lit('"'), value, lit('"'))

    parts = []
    for field in ALARM_FIELDS:
        value = col(field.column).cast("string")
        if field.type == "timestamp":
            value = quote(text.format_time(field.column))
        elif field.type == "double":
            value = when(
                is_finite(field.column), text.format_decimal(col(field.column))
            ).otherwise(quote(value))
        parts += [
            lit(f'{"," if parts else "{"}"{field.json}":'),
            coalesce(value, lit("null")),
        ]
    return concat(*parts, lit("}"))


def encode_window_message(keys: Sequence[str], measures: Mapping[str, str]) -> Column:
    """Encode a window result as JSON. ``measures`` maps each aggregate column to its JSON field name."""
    json_names = {
        column: RESULT_FIELDS.get(column, (column,))[0]
        for column in ("window_start", "window_end", *keys)
    }
    fields = (
        col(column).alias(name) for column, name in {**json_names, **measures}.items()
    )
    return to_json(struct(*fields), _CANONICAL_JSON_OPTIONS)


@cache
def result_message() -> Column:
    """Encode a standard result as canonical JSON. ``kind`` selects the count field name; unknown kinds yield null."""
    return lookup(
        "kind",
        {
            kind.name: encode_window_message(KEY, {"alarm_count": kind.count_field})
            for kind in KINDS
        },
    )

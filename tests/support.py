"""Helpers for building test data and comparing DataFrames with reference SQL or Python rows."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from mastwatch.model import EQUIPMENT
from mastwatch.plans import definitions
from mastwatch.sources.tables import TABLES

START = datetime(2024, 2, 5, 10, tzinfo=timezone.utc)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after ``START`` (2024-02-05 10:00 UTC)."""
    return START + timedelta(minutes=minutes)


def make_alarm(
    seq,
    minutes,
    station=1,
    sensor=121,
    code=901,
    value=190.0,
    exchange="alarms",
    active=True,
    received=0,
):
    """Build a row for the alarm table."""
    event_time = None if minutes is None else at(minutes)
    return (
        seq,
        exchange,
        station,
        sensor,
        code,
        event_time,
        value,
        200.0,
        active,
        at(received),
    )


def _format_timestamp(minutes: float | None) -> str | None:
    return None if minutes is None else f"{at(minutes):%Y-%m-%d %H:%M:%S} UTC"


def make_message(seq, minutes, kind=EQUIPMENT, value=190.0, received=0) -> tuple:
    """Build a row for the alarm message table."""
    fields = {
        "stationId": 1,
        "dataPointId": 114,
        "alarmId": 303,
        "eventTime": _format_timestamp(minutes),
    }
    return (
        seq,
        None,
        kind.channel,
        at(received),
        json.dumps({**fields, "value": value, "valueThreshold": 200.0}),
    )


def result(seq, minutes, count, station=1, kind="equipment", length=10) -> tuple:
    """Build a row for the stored results table."""
    return seq, kind, at(minutes), at(minutes + length), 114, station, 303, count, at(0)


def make_result_message(seq, minutes, count, station=1) -> tuple:
    """Build a row for the result message table."""
    window = {
        "windowStart": _format_timestamp(minutes),
        "windowEnd": _format_timestamp(minutes + 10),
    }
    key = {"datapointId": 114, "stationId": station, "alarmId": 303}
    return seq, at(0), json.dumps({**window, **key, EQUIPMENT.count_field: count})


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[type_]) for name, type_ in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(folder, **rows_by_table: Iterable[Sequence]) -> str:
    """Write every table to ``folder`` as Parquet and return the path. Unspecified tables are written empty."""
    for table in TABLES:
        pq.write_table(
            make_arrow_table(rows_by_table.get(table.name, []), table.schema),
            f"{folder}/{table.name}.parquet",
        )
    return str(folder)


def run_query(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.sql(
                f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    return run_query(data_dir, definitions.sql(name))


def to_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, with timestamps converted to UTC."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    utc_columns = (
        c.cast(pa.timestamp("us", "UTC")) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    )
    return list(zip(*(column.to_pylist() for column in utc_columns)))


def _sort_key(row: tuple) -> tuple:
    non_float_values = [str(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        math.inf if math.isnan(value) else min(value, 1e308)
        for value in row
        if isinstance(value, float)
    ]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows_equal(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and comparing doubles with a small tolerance."""
    actual_rows = sorted(to_tuples(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"found {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql_definition(
    actual: DataFrame | pa.Table, name: str, data_dir: str
) -> None:
    """Assert that the columns, types and rows match the output of the SQL definition ``name``."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected_table = run_reference_sql(name, data_dir)

    def get_dtypes(table: pa.Table) -> list[tuple[str, str]]:
        return [(field.name, str(field.type).split("[")[0]) for field in table.schema]

    assert get_dtypes(actual_table) == get_dtypes(
        expected_table
    ), f"found {get_dtypes(actual_table)}, expected {get_dtypes(expected_table)}"
    sort_keys = [(column, "ascending") for column in actual_table.column_names]
    left = actual_table.cast(expected_table.schema).sort_by(sort_keys)
    right = expected_table.sort_by(sort_keys)
    if not left.equals(right):
        assert_rows_equal(actual_table, to_tuples(expected_table))

"""Column expressions for alarm routing, classification and threshold breach detection."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from mastwatch.model import (
    BATTERY,
    BATTERY_SENSOR,
    EQUIPMENT,
    EQUIPMENT_FAILED,
    GRID,
    GRID_SENSOR,
    NO_THRESHOLD,
)


def lookup(column: str, mapping: Mapping, default: object = None) -> Column:
    """Look up each value of ``column`` in a small mapping, falling back to ``default``."""
    case_expr = F
    for key, value in mapping.items():
        case_expr = case_expr.when(col(column) == key, value)
    return case_expr.otherwise(default) if mapping else lit(default)


def is_finite(column: str) -> Column:
    # Spark sorts NaN above infinity, so one comparison rules out both.
    return F.abs(column) < float("inf")


def routing_key() -> Column:
    """Return the routing key: the alarm code for equipment failures, otherwise the sensor id."""
    return expr(f"string(if(alarm_id = {EQUIPMENT_FAILED}, alarm_id, datapoint_id))")


def kind() -> Column:
    """Return the name of the standard job that an alarm is routed to, or null if there is none.

    Sensor ids and alarm codes share a routing key namespace, so sensor 303 is also classified as equipment.
    """
    return expr(f"""
        CASE WHEN alarm_id = {EQUIPMENT_FAILED} OR datapoint_id = {EQUIPMENT_FAILED} THEN '{EQUIPMENT.name}'
             WHEN datapoint_id = {GRID_SENSOR} THEN '{GRID.name}'
             WHEN datapoint_id = {BATTERY_SENSOR} THEN '{BATTERY.name}' END""")


def is_countable_alarm() -> Column:
    """Match alarms that have an event time and a kind. Uses only source columns to allow predicate pushdown."""
    sensors = (EQUIPMENT_FAILED, GRID_SENSOR, BATTERY_SENSOR)
    return expr(
        f"event_time IS NOT NULL AND (alarm_id = {EQUIPMENT_FAILED} OR datapoint_id IN {sensors})"
    )


def is_failure() -> Column:
    """Match "equipment failed" alarms that have an event time, whether active or cleared."""
    return expr(f"alarm_id = {EQUIPMENT_FAILED} AND event_time IS NOT NULL")


def is_grid_reading() -> Column:
    """Match grid sensor voltage alarms that have an event time, excluding failures of the sensor itself."""
    return expr(
        f"datapoint_id = {GRID_SENSOR} AND alarm_id <> {EQUIPMENT_FAILED} AND event_time IS NOT NULL"
    )


def breach_side() -> Column:
    """Return ``low`` or ``high`` if the value is below or above a valid threshold, otherwise null."""
    is_comparable = (
        is_finite("value")
        & is_finite("value_threshold")
        & expr(f"value_threshold <> {NO_THRESHOLD}")
    )
    side = expr(
        "CASE WHEN value < value_threshold THEN 'low' WHEN value > value_threshold THEN 'high' END"
    )
    return when(is_comparable, side)


def grid_breach_side() -> Column:
    """Return ``breach_side`` for grid readings, and null for all other rows."""
    return when(is_grid_reading(), breach_side())

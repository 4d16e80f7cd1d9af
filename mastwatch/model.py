"""Alarm domain model: codes, keys, channels and the three standard counting jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

# Grouping key for the counting jobs: sensor, station and alarm.
KEY = ("datapoint_id", "station_id", "alarm_id")
# Unique key of a result, stable across corrections.
RESULT_ID = ("kind", "window_start", *KEY)
RESULT_COLUMNS = ("kind", "window_start", "window_end", *KEY, "alarm_count")

HUMIDITY_SENSOR = 115
GRID_SENSOR = 121
BATTERY_SENSOR = 141
EQUIPMENT_FAILED = 303
# Sentinel value that a station sends when no threshold is set.
NO_THRESHOLD = 999999

WINDOW = timedelta(minutes=10)
LATENESS = timedelta(minutes=15)
# A window with more alarms than this is critical.
CRITICAL_COUNT = 5
# Equipment with more failures than this in one day counts as failing repeatedly.
REPEAT_FAILURES = 3
# A measurement is reported when it changes by more than this.
DELTA_THRESHOLD = 5.0

DEFAULT_EXCHANGE = "alarms"
HUMIDITY_CHANNEL = "humidity.queue"
SHARED_CHANNEL = "other.alert.messages.queue"
UNROUTED_CHANNEL = "unrouted"
RESULT_CHANNEL = "my.output"
LATE_CHANNEL = "late.events"


@dataclass(frozen=True)
class AlarmKind:
    """An alarm category with a dedicated counting job."""

    name: str
    channel: str
    watermark_events: int
    count_field: str


# Input channels, watermark sizes and count fields, spelled as customers' systems expect them.
EQUIPMENT = AlarmKind(
    "equipment", "equipment.failed.queue", 10, "nrOfTimesEquipmentFailed"
)
GRID = AlarmKind(
    "grid", "power.grid.voltage.queue", 5, "numberOfPowerGridVoltageOutrage"
)
BATTERY = AlarmKind(
    "battery", "total.battery.voltage.queue", 3, "numberOfTotalBatteryVoltageOutrage"
)
KINDS = (EQUIPMENT, GRID, BATTERY)


@dataclass(frozen=True)
class AlarmField:
    """An alarm field's column name, SQL type, JSON key and CSV header."""

    column: str
    type: str
    json: str
    csv: str


ALARM_FIELDS = (
    AlarmField("station_id", "bigint", "stationId", "station_id"),
    AlarmField("datapoint_id", "int", "dataPointId", "datapoint_id"),
    AlarmField("alarm_id", "int", "alarmId", "alarm_id"),
    AlarmField("event_time", "timestamp", "eventTime", "event_time"),
    AlarmField("value", "double", "value", "value"),
    AlarmField("value_threshold", "double", "valueThreshold", "valueThreshold"),
    AlarmField("is_active", "boolean", "active", "isActive"),
)
ALARM_COLUMNS = tuple(field.column for field in ALARM_FIELDS)

"""Generate small tables of edge-case rows. All data, including the malformed messages and files, is synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone
from math import inf, isfinite, nan
from random import Random

from mastwatch.model import HUMIDITY_CHANNEL, KINDS
from tests.support import at

HOT_STATION = 7_300_000_001
EXCHANGES = ["alarms", "alarms", "../b c", "", "Ünï%20"]
CHANNELS = [*(kind.channel for kind in KINDS), HUMIDITY_CHANNEL]
KEYS = [
    (114, 303),
    (116, 303),
    (121, 303),
    (303, 901),
    (121, 901),
    (121, 901),
    (121, 902),
    (141, 903),
    (115, 904),
    (0, 0),
]
VALUES = [
    180.0,
    185.0,
    185.5,
    190.0,
    196.0,
    200.0,
    204.0,
    215.5,
    0.0,
    nan,
    inf,
    -inf,
    2e23,
    -1.5e-7,
]

# Synthetic message bodies that are deliberately malformed.
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "null",
    "12",
    '"text"',
    "[]",
    '[{"stationId":1}]',
    '{"stationId":1',
    '{"stationId":1,}',
    '{"stationId":1} trailing',
    '{"stationId":1}{"stationId":2}',
    '{"stationId":1},{"stationId":2}',
    '{"stationId":1},{"_seal":"0"}]}',
    "{'stationId':1}",
    '{"stationId":01}',
    '{"stationId":1.0}',
    '{"stationId":" 1"}',
    '{"stationId":""}',
    '{"stationId":"١"}',
    '{"stationId":9223372036854775808}',
    '{"dataPointId":2147483648}',
    '{"alarmId":{"id":1}}',
    '{"value":NaN}',
    '{"value":"1f"}',
    '{"value":true}',
    '{"active":1}',
    '{"isActive":"yes"}',
    '{"eventTime":1707127200}',
    '{"eventTime":"2024-02-05 10:00:00"}',
    '{"eventTime":"2024-02-30 10:00:00 UTC"}',
    '{"eventTime":"2024-02-05 24:00:00 UTC"}',
    '{"eventTime":"2024-02-05 10:00:00 XYZ"}',
]

# Synthetic CSV uploads that are deliberately malformed.
EDGE_CASE_FILES = [
    "",
    "\r\n\n",
    "station_id,datapoint_id\n",
    "other,columns\n1,2\n",
    "value\n1\nvalue\n2\nvalue\n",
    '\n \t\n value , "station_id",station_id,isActive\r\n'
    ' 1e2\t,"+7",8,TRUE\r\n\r\n"1,5", " 7" ,9,yes,surplus\r\n,,,\r\n.5',
    'note,value,valueThreshold,alarm_id\n"a, ""b"", c",1.,-Infinity,303\n'
    '"2"V",NaN,nan,12.5\n"open,3,4,5\n"","",1e,2147483648\n',
    "event_time,datapoint_id\n2024-07-05 12:00:00 CET,121\n"
    "2024-02-30 12:00:00 UTC,121\n2024-02-05 12:00:00 GMT-03:30,141",
]


def _generate_alarms(rng: Random, count: int) -> list[tuple]:
    """Generate bursts of alarms, mostly in event-time order, with one hot key that often repeats timestamps."""
    rows, seq, elapsed_seconds = [], -5_000, 0.0
    for index in range(count):
        seq += rng.choice([1, 1, 7, 1_000, 10**9])
        elapsed_seconds += (
            rng.choice([0, 0, 0, 0.5, 0.5, 1, 1, 5])
            if index % 60
            else rng.choice([60, 61, 3_000, 9_000])
        )
        event_time = at(
            elapsed_seconds - rng.choice([0] * 8 + [1, 5, 10, 15, 20, 25, 30, 600])
        )
        station_id, (datapoint_id, alarm_id) = rng.choice(
            [HOT_STATION, 1, 2**63 - 1, 0, -(2**63)]
        ), rng.choice(KEYS)
        if index % 3 == 0:
            station_id = HOT_STATION
            datapoint_id = 121
            alarm_id = 901
            event_time = rng.choice([event_time, at(elapsed_seconds // 30 * 30)])
        if index < 2 or index % 41 == 0:
            event_time = None
        elif index % 97 == 2:
            event_time = datetime(1969, 12, 31, 23, 55, tzinfo=timezone.utc)
        elif index in (count - 25, count - 12):
            event_time = at(6_000_000 + index)
        value = rng.choice(VALUES[:9] if index % 7 else VALUES)
        threshold = rng.choice([200.0] * 6 + [999999.0, nan])
        received_at = at(elapsed_seconds) + timedelta(
            microseconds=rng.randrange(-2_000_000, 9_000_000)
        )
        exchange = rng.choice(EXCHANGES)
        rows.append(
            (
                seq,
                exchange,
                station_id,
                datapoint_id,
                alarm_id,
                event_time,
                value,
                threshold,
                index % 4 > 0,
                received_at,
            )
        )
    return rows


def _format_time_with_zone(timestamp: datetime | None, rng: Random) -> str | None:
    zone, offset_minutes = rng.choice(
        [("UTC", 0), ("UTC", 0), ("GMT", 0), ("EET", 120), ("GMT+05:30", 330)]
    )
    return (
        timestamp
        and f"{timestamp + timedelta(minutes=offset_minutes):%Y-%m-%d %H:%M:%S} {zone}"
    )


def _to_json_number(value: float) -> float | str:
    return value if isfinite(value) else json.dumps(value)


def _generate_messages(rng: Random, count: int) -> list[tuple]:
    rows = []
    for index, row in enumerate(_generate_alarms(rng, count)):
        (
            seq,
            _,
            station_id,
            datapoint_id,
            alarm_id,
            event_time,
            value,
            threshold,
            is_active,
            received_at,
        ) = row
        fields = {
            "stationId": rng.choice([station_id, str(station_id)]),
            "dataPointId": datapoint_id or None,
            "alarmId": alarm_id,
            "eventTime": _format_time_with_zone(event_time, rng),
            "value": _to_json_number(value),
            "valueThreshold": _to_json_number(threshold),
            rng.choice(["active", "isActive"]): rng.choice([is_active, str(is_active)]),
            "note": {"stationId": "⚡"},
        }
        body = json.dumps(fields, indent=rng.choice([None, 1]), ensure_ascii=False)
        if index % 13 == 5:
            body = MALFORMED_BODIES[index // 13 % len(MALFORMED_BODIES)]
        message_id = rng.choice([index, index, index, index // 2, 0, None])
        channel = rng.choice(CHANNELS * 4 + CHANNELS[:1] * 6 + ["", "a/b=0115"])
        rows.append((seq, message_id, channel, received_at, body))
    return rows


def _generate_files(rng: Random) -> list[tuple]:
    lines = [
        f"{is_active},{_format_time_with_zone(event_time, rng) or ''},{station_id},{datapoint_id},{alarm_id},{_to_json_number(value)},{_to_json_number(threshold)}"
        for _, _, station_id, datapoint_id, alarm_id, event_time, value, threshold, is_active, _ in _generate_alarms(
            rng, 90
        )
    ]
    csv_export = "\n".join(
        [
            "isActive,event_time,station_id,datapoint_id,alarm_id,value,valueThreshold",
            *lines,
        ]
    )
    contents = [csv_export, *EDGE_CASE_FILES, csv_export]
    return [
        (index, "export.csv", at(index * 500), content)
        for index, content in enumerate(contents)
    ]


def _generate_results(rng: Random, count: int) -> list[tuple]:
    rows = []
    for index in range(count):
        kind = rng.choice(["equipment", "equipment", "grid", "battery", "unknown"])
        window_start = rng.randrange(70, 110) * 10
        station_id = rng.choice([HOT_STATION, HOT_STATION, 1])
        alarm_count = rng.choice([0, 1, 1, 2, 3, 5, 6, 6, 9])
        if index % 3 == 0:
            kind = "battery"
            window_start = 840
            station_id = HOT_STATION
        datapoint_id, alarm_id = {"equipment": (114, 303), "grid": (121, 901)}.get(
            kind, (141, 903)
        )
        alarm_count = min(alarm_count, 1) if kind == "grid" else alarm_count
        rows.append(
            (
                index * 11 - 50,
                kind,
                at(window_start),
                at(window_start + 10),
                datapoint_id,
                station_id,
                alarm_id,
                alarm_count,
                at(-index),
            )
        )
    return rows


def _generate_result_messages(rng: Random, count: int) -> list[tuple]:
    count_fields = {kind.name: kind.count_field for kind in KINDS}
    rows = []
    edge_case_overrides = [
        {"alarmId": None},
        {count_fields["grid"]: None},
        {count_fields["grid"]: 7},
        {"stationId": "x"},
    ]
    for index, (
        seq,
        kind,
        window_start,
        window_end,
        datapoint_id,
        station_id,
        alarm_id,
        _,
        stored_at,
    ) in enumerate(_generate_results(rng, count)):
        fields = {
            "windowStart": _format_time_with_zone(window_start, rng),
            "windowEnd": _format_time_with_zone(window_end, rng),
            "datapointId": datapoint_id,
            "stationId": str(station_id),
            "alarmId": alarm_id,
            count_fields.get(kind, "count"): rng.randrange(9),
            **rng.choice([{}] * 12 + edge_case_overrides),
        }
        rows.append(
            (
                seq,
                stored_at,
                json.dumps(fields) if index % 17 else rng.choice(MALFORMED_BODIES),
            )
        )
    return rows


def _generate_bindings() -> list[tuple]:
    standard_bindings = [
        (exchange, *binding)
        for exchange in EXCHANGES[:4]
        for binding in zip(CHANNELS, ["303", "121", "141"])
    ]
    edge_case_bindings = [
        ("alarms", KINDS[2].channel, "121"),
        ("", "", "115"),
        ("../b c", "unrouted", "0"),
        ("idle", "x", "1"),
    ]
    return [
        *standard_bindings,
        *edge_case_bindings,
        *(("alarms", HUMIDITY_CHANNEL, key) for key in [" 115", "0115", "#"]),
    ]


def generate_edge_case_rows(seed: int = 1) -> dict[str, list[tuple]]:
    rng = Random(seed)
    tables = {
        "alarm_records": _generate_alarms(rng, 700),
        "alarm_messages": _generate_messages(rng, 700),
        "alarm_files": _generate_files(rng),
        "channel_bindings": _generate_bindings(),
        "stored_results": _generate_results(rng, 450),
        "result_messages": _generate_result_messages(rng, 150),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}

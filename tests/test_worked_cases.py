"""Boundary cases for plans, with hand-computed expected results. All rows are synthetic test data."""

from datetime import date

import pytest

from mastwatch.model import EQUIPMENT, GRID
from mastwatch.plans.catalog import PLANS
from tests.support import (
    make_alarm,
    assert_rows_equal,
    at,
    make_message,
    result,
    make_result_message,
    write_tables,
)

ONE_SECOND_IN_MINUTES = 1 / 60
FAILURE = (114, 1, 303)
MONDAY = date(2024, 2, 5)
TUESDAY = date(2024, 2, 6)


def make_failure_alarm(seq, minutes, station=1, sensor=114, **kwargs):
    return make_alarm(seq, minutes, station, sensor, 303, **kwargs)


def make_failure_alarms(*minute_offsets):
    return [
        make_failure_alarm(100 + i, minutes) for i, minutes in enumerate(minute_offsets)
    ]


CASES = {
    "voltage_failure_relation": (
        {
            "alarm_records": [
                make_alarm(1, 0),
                make_alarm(2, 30, value=210.0),
                make_alarm(3, 100, value=200.0),
                *make_failure_alarms(0, 60, 60 + ONE_SECOND_IN_MINUTES, 100),
            ]
        },
        [(1, 4, 2, 2, 3, 0.75)],
    ),
    "voltage_failure_correlation": (
        {
            "alarm_records": [
                make_alarm(1, 59),
                make_alarm(2, 120, station=2),
                *make_failure_alarms(0, 60),
            ]
        },
        [(1, 3, 0.5, None), (2, 3, None, None)],
    ),
    "stream_voltage_failure_match": (
        {
            "alarm_messages": [
                make_message(1, 60),
                make_message(2, 0, GRID),
                make_message(3, 0, GRID, value=210.0),
                make_message(4, 60 + ONE_SECOND_IN_MINUTES),
            ]
        },
        [
            (1, 1, at(60), 3, at(0), "high"),
            (4, 1, at(60 + ONE_SECOND_IN_MINUTES), None, None, None),
        ],
    ),
    "stream_failure_bursts": (
        {
            "alarm_records": [
                *make_failure_alarms(0, 20, 30 + ONE_SECOND_IN_MINUTES),
                make_failure_alarm(200, 10, sensor=2),
            ]
        },
        [
            (1, at(0), at(20), 3, 2),
            (1, at(30 + ONE_SECOND_IN_MINUTES), at(30 + ONE_SECOND_IN_MINUTES), 1, 1),
        ],
    ),
    "stream_sliding_alert": (
        {
            "alarm_messages": [
                make_message(i, minutes)
                for i, minutes in enumerate([11, 9, 1, 1, 1, 1, 1])
            ]
        },
        [(at(0), at(10), *FAILURE, 6), (at(1), at(11), *FAILURE, 6)],
    ),
    "sliding_alert": (
        {"alarm_records": make_failure_alarms(0, 0, 0, 0, 59, 60)},
        [(at(0), at(60), *FAILURE, 5)],
    ),
    "alarm_episodes": (
        {
            "alarm_records": [
                make_failure_alarm(seq, minutes, active=seq not in (5, 6, 8))
                for seq, minutes in [
                    (5, 0),
                    (4, 1),
                    (3, 2),
                    (6, 2),
                    (7, 3),
                    (8, 3),
                    (1, 4),
                ]
            ]
        },
        [
            (4, *FAILURE, at(1), at(2), 60, 2),
            (7, *FAILURE, at(3), at(3), 0, 1),
            (1, *FAILURE, at(4), None, None, 1),
        ],
    ),
    "station_clock_offset": (
        {
            "alarm_records": [
                *make_failure_alarms(-10, -11, 1, -30),
                make_alarm(1, 10 + ONE_SECOND_IN_MINUTES, station=2),
            ]
        },
        [
            (1, 4, -60_000, 600_000, 1_800_000, False),
            (2, 1, -601_000, -601_000, -601_000, True),
        ],
    ),
    "daypart_peak": (
        {
            "alarm_records": [
                make_alarm(1, -240 - ONE_SECOND_IN_MINUTES),
                make_alarm(2, -240, value=210.0),
                make_alarm(3, 120, value=200.0),
            ]
        },
        [
            ("night", 1, 0, 1, 1),
            ("morning", 0, 1, 1, 1),
            ("noon", 0, 0, 0, 3),
            ("evening", 0, 0, 0, 3),
        ],
    ),
    "top_failing_stations": (
        {
            "alarm_records": [
                *(make_failure_alarm(i, -600, i) for i in range(1, 12)),
                make_failure_alarm(12, 0, 11, 2),
                make_failure_alarm(13, -600 - ONE_SECOND_IN_MINUTES),
            ]
        },
        [
            ("alarms", date(2024, 1, 29), 1, 1, 1, 1, 1.0),
            ("alarms", MONDAY, 1, 11, 2, 2, 2 / 12),
            *(
                ("alarms", MONDAY, station + 1, station, 1, 1, 1 / 12)
                for station in range(1, 10)
            ),
        ],
    ),
    "lateness_sweep": (
        {"alarm_records": make_failure_alarms(25, 0)},
        [
            *(("equipment", minutes, 2, 1, 0.5, 1) for minutes in (0, 5, 15)),
            *(("equipment", minutes, 2, 0, 0.0, 0) for minutes in (30, 60, 240, 1440)),
        ],
    ),
    "watermark_size_sweep": (
        {"alarm_records": make_failure_alarms(0, 25, 26, 27, 1)},
        [(3, 4, 0, 1, 2), (5, 5, 0, 0, 2), (10, 5, 0, 0, 2)],
    ),
    "learned_alert_limits": (
        {
            "stored_results": [
                result(0, 10, 50),
                *(result(i, 10 * i, 2, 1 if i <= 20 else 2) for i in range(1, 40)),
            ],
            "alarm_records": [
                *make_failure_alarms(0, 0, 0, 10, 10),
                *(make_failure_alarm(i, 0, 2) for i in range(3)),
            ],
        },
        [
            ("equipment", at(0), at(10), *FAILURE, 3, 2.0, "key"),
            ("equipment", at(0), at(10), 114, 2, 303, 3, 2.0, "kind"),
        ],
    ),
    "critical_alerts": (
        {
            "stored_results": [
                result(1, 0, 5),
                result(2, 50, 6),
                result(3, 0, 9),
                result(4, 50, 1),
                result(5, 60, 6),
            ]
        },
        [
            ("equipment", *FAILURE, at(0), 2, at(50), 6),
            ("equipment", *FAILURE, at(60), 5, at(60), 6),
        ],
    ),
    "on_demand_batch": (
        {
            "stored_results": [
                result(1, 0, 2),
                result(2, 830, 2),
                result(3, 840, 9),
                result(4, 840, 3),
                result(5, 0, 9, 2),
            ],
            "result_messages": [
                make_result_message(1, 9000, 6),
                make_result_message(2, 9000, 7),
                make_result_message(3, 9000, 5, 2),
            ],
        },
        [("equipment", *FAILURE, "repeat_days", at(-600), 4)],
    ),
    "result_change_feed": (
        {
            "stored_results": [result(1, 0, 9), result(2, 0, 4), result(3, 10, 1)],
            "result_messages": [
                make_result_message(1, 0, 4),
                make_result_message(2, 0, 3),
                make_result_message(3, 840, 2),
            ],
        },
        [
            (2, "equipment", at(0), *FAILURE, 4, 3, -1, MONDAY, 4),
            (3, "equipment", at(840), *FAILURE, 0, 2, 2, TUESDAY, 2),
        ],
    ),
    "result_gap_audit": (
        {
            "stored_results": [
                result(1, 0, 1, length=30),
                result(2, 10, 1),
                result(3, 30, 1),
                result(4, 50, 1, length=0),
                result(5, 70, 1),
                result(6, 60, 1, length=-5),
                *(result(i, i, 1, kind="grid") for i in (40, 60, 70)),
            ]
        },
        [("equipment", at(40), at(70), 1800, 2), ("grid", at(50), at(60), 600, 1)],
    ),
    "station_downtime": (
        {
            "alarm_records": [
                make_failure_alarm(1, 0),
                make_failure_alarm(2, 10, active=False),
                make_failure_alarm(3, 10, sensor=2),
                make_failure_alarm(4, 30, sensor=2, active=False),
                make_failure_alarm(5, 50),
                make_failure_alarm(6, 50, active=False),
                make_failure_alarm(7, 839),
                make_alarm(8, None, station=2, received=840),
            ]
        },
        [
            (1, MONDAY, 1860, 2, 1800, 1 - 1860 / 86400),
            (1, TUESDAY, 86400, 1, 86400, 0.0),
            (2, MONDAY, 0, 0, 0, 1.0),
            (2, TUESDAY, 0, 0, 0, 1.0),
        ],
    ),
    "customer_functions_job": (
        {
            "alarm_messages": [
                make_message(seq, seconds * ONE_SECOND_IN_MINUTES, GRID, value=value)
                for seq, (seconds, value) in enumerate(
                    [(0, 200.0), (10, 201.0), (20, 205.0), (20, 206.0), (600, 0.0)]
                )
            ]
        },
        [(2, at(0), *FAILURE, 0.25, 3, 202.0), (3, at(0), *FAILURE, 1.0, 4, 203.0)],
    ),
    "counting_job_ledger": (
        {
            "alarm_messages": [
                make_message(1, None, received=-1),
                make_message(2, 25),
                make_message(3, 0),
                make_message(4, 10, received=60),
                make_message(5, 30),
            ]
        },
        [
            (EQUIPMENT.channel, at(-60), 1, 1 / 3600, 0, 0, 0, 1, 0, None, 0),
            (EQUIPMENT.channel, at(0), 3, 3 / 3600, 2, 0, 1, 0, 0, at(25), 3),
            (EQUIPMENT.channel, at(60), 1, 1 / 3600, 0, 1, 0, 0, 0, at(25), 2),
        ],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_plan_matches_hand_computed_result(request, overlapped, spark, tmp_path, name):
    def check(name):
        (tmp_path / name).mkdir()
        tables, expected = CASES[name]
        assert_rows_equal(
            PLANS[name](spark, write_tables(tmp_path / name, **tables)), expected
        )

    overlapped(request, check)

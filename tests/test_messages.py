"""Tests for JSON message encoding and decoding. The malformed messages are synthetic."""

import json
import re
import struct
from datetime import datetime, timezone
from math import inf, isfinite, nan
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException

from mastwatch.jobs.ingest import decode_log
from mastwatch.model import ALARM_COLUMNS, RESULT_COLUMNS
from mastwatch.sources import files
from mastwatch.sources.messages import (
    alarm_message,
    decode_alarms,
    decode_results,
    result_message,
)
from mastwatch.sources.tables import ALARM_MESSAGES, ALARMS, STORED_RESULTS
from tests.odd_data import MALFORMED_BODIES
from tests.support import make_alarm, assert_rows_equal, at, make_dataframe, to_tuples

ALARM_JSON = (
    '{"stationId":7300000001,"dataPointId":121,"alarmId":901,"eventTime":"2024-02-05 10:15:00 UTC",'
    '"value":188.4,"valueThreshold":200.0,"active":true}'
)
RESULT_JSON = (
    '{"windowStart":"2024-02-05 10:10:00 UTC","windowEnd":"2024-02-05 10:20:00 UTC",'
    '"datapointId":121,"stationId":7300000001,"alarmId":901,"numberOfPowerGridVoltageOutrage":4}'
)


def decode_messages(spark, bodies, decode=decode_alarms):
    return to_tuples(
        decode(make_dataframe(spark, enumerate(bodies), "seq bigint, body string"))
        .orderBy("seq")
        .drop("seq", "body")
    )


def test_invalid_bodies_decode_as_malformed_with_null_fields(spark):
    nearly_canonical = [
        ALARM_JSON.replace("02-05", "02-30"),
        ALARM_JSON.replace(":121", ":9999999999"),
        ALARM_JSON + "}",
        ALARM_JSON[:-1],
    ]
    bodies = [*MALFORMED_BODIES, *nearly_canonical]
    assert decode_messages(spark, bodies) == [("malformed", *[None] * 7)] * len(bodies)


def read_plainly(body):
    """Decode an alarm message with Python's JSON parser, as a reference implementation."""

    def reject(text):
        raise ValueError(text)

    def require_match(pattern, text):
        return (
            isinstance(text, str) and re.fullmatch(pattern, text, re.ASCII)
        ) or reject(text)

    def parse_integer(text, bits):
        value = int(require_match(r"[+-]?\d+", text)[0])
        return value if -(2**bits) <= value < 2 ** bits else reject(text)

    def parse_double(text):
        return float(
            require_match(
                r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity", text
            )[0]
        )

    def parse_timestamp(text):
        parts = require_match(
            r"(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d) (?:UTC|GMT([+-]\d\d:[0-5]\d)?)", text
        )
        return datetime.strptime(
            parts[1] + (parts[2] or "Z"), "%Y-%m-%d %H:%M:%S%z"
        ).astimezone(timezone.utc)

    try:
        parsed = json.loads(body, parse_int=str, parse_float=str, parse_constant=reject)
        fields = {name: value for name, value in parsed.items() if value is not None}
        ids = [
            parse_integer(fields.get(name, "0"), bits)
            for name, bits in (("stationId", 63), ("dataPointId", 31))
        ]
        ids.append(parse_integer(fields.get("alarmId", "0"), 31))
        event_time = (
            parse_timestamp(fields["eventTime"]) if "eventTime" in fields else None
        )
        numbers = [
            parse_double(fields.get(name, "0")) for name in ("value", "valueThreshold")
        ]
        is_active = (
            require_match(
                "true|false",
                str(fields.get("active", fields.get("isActive", False))).lower(),
            )[0]
            == "true"
        )
    except (ValueError, AttributeError):
        return "malformed", *[None] * 7
    return "ok" if event_time else "missing_time", *ids, event_time, *numbers, is_active


def test_decoder_matches_reference_on_fuzzed_messages(spark):
    rng, bodies = Random(8), []
    quoted_json = json.dumps(
        {name: str(value) for name, value in json.loads(ALARM_JSON).items()}
    ).replace("UTC", "GMT-03:30")
    fuzz_tokens = [
        *'0129-+.eE:,"\\{}[] \t\n\x00é',
        "",
        "",
        "null",
        "true",
        "\\u0031",
        '"x":1,',
        "/**/",
    ]
    for _ in range(30_000):
        body = rng.choice([ALARM_JSON, quoted_json])
        for _ in range(rng.choice([1, 1, 2])):
            position = rng.randrange(len(body) + 1)
            body = (
                body[:position]
                + rng.choice(fuzz_tokens)
                + body[position + rng.choice([0, 1, 1, 3, 5]) :]
            )
        bodies.append(body)
    decoded_df = decode_alarms(
        make_dataframe(spark, enumerate(bodies), "seq bigint, body string")
    )
    assert_rows_equal(
        decoded_df,
        [(seq, body, *read_plainly(body)) for seq, body in enumerate(bodies)],
    )


def test_parses_arbitrarily_long_numbers_and_does_not_strip_embedded_quotes(spark):
    bodies = [
        r'{"value":"\"Infinity\""}',
        '{"value":-1e999}',
        f'{{"x":[{"7" * 1200}],"value":0.{"5" * 1200}}}',
    ]
    assert decode_messages(spark, bodies) == list(map(read_plainly, bodies))


def test_deep_nesting_is_ignored_only_in_unknown_fields(spark):
    nested_values = ["[" * 1100 + "]" * 1100, '{"a":[' * 50_000 + "1" + "]}" * 50_000]
    valid_bodies = [f'{{"x":{value},{ALARM_JSON[1:]}' for value in nested_values]
    malformed_bodies = [
        body
        for value in nested_values
        for body in (f'{{"value":{value}}}', f'{{"x":{value[:-1]}}}', f"[{value}]")
    ]
    assert [
        row[0] for row in decode_messages(spark, valid_bodies + malformed_bodies)
    ] == ["ok"] * 2 + ["malformed"] * 6


def test_decoder_ignores_formatting_quoting_and_unknown_fields(spark):
    fields = json.loads(ALARM_JSON)
    bodies = [
        ALARM_JSON,
        json.dumps(dict(reversed(fields.items())), indent=2) + "\n",
        json.dumps({name: str(value) for name, value in fields.items()}),
        json.dumps(
            {
                **fields,
                "StationId": "x",
                "nested": {"value": [1]},
                "isActive": "never read",
            }
        ),
        json.dumps({**fields, "active": None, "isActive": "TRUE"}),
        '{"value":"replaced below",' + ALARM_JSON[1:],
    ]
    assert decode_messages(spark, bodies) == [
        ("ok", 7300000001, 121, 901, at(15), 188.4, 200.0, True)
    ] * len(bodies)


def test_missing_and_null_fields_use_defaults(spark):
    bodies = ["{}", json.dumps(dict.fromkeys(json.loads(ALARM_JSON)))]
    assert (
        decode_messages(spark, bodies)
        == [("missing_time", 0, 0, 0, None, 0.0, 0.0, False)] * 2
    )


def test_quoted_and_unquoted_doubles_overflow_to_infinity(spark):
    assert decode_messages(spark, ['{"value":1e999,"valueThreshold":"-1e999"}'])[0][
        5:7
    ] == (inf, -inf)


def test_time_zones_use_fixed_offsets_regardless_of_dst(spark):
    local_times = [
        "12:00:00 GMT",
        "13:00:00 CET",
        "14:00:00 EET",
        "15:00:00 EEST",
        "04:00:00 PST",
        "11:30:00 GMT-00:30",
    ]
    event_times = [
        row[4]
        for row in decode_messages(
            spark, [f'{{"eventTime":"2024-07-01 {text}"}}' for text in local_times]
        )
    ]
    assert event_times == [datetime(2024, 7, 1, 12, tzinfo=timezone.utc)] * len(
        local_times
    )


def test_messages_encode_to_canonical_json(spark):
    alarm_df = make_dataframe(
        spark, [make_alarm(1, 15, 7300000001, 121, 901, 188.4)], ALARMS.schema
    )
    result_df = make_dataframe(
        spark,
        [(1, "grid", at(10), at(20), 121, 7300000001, 901, 4, at(0))],
        STORED_RESULTS.schema,
    )
    assert alarm_df.select(alarm_message()).first()[0] == ALARM_JSON
    assert result_df.select(result_message()).first()[0] == RESULT_JSON


def test_doubles_use_shortest_round_trip_representation(spark):
    rng = Random(4)
    random_doubles = (struct.unpack("d", rng.randbytes(8))[0] for _ in range(3000))
    short_decimals = (
        float(f"{rng.randrange(1, 10**n)}e{rng.randint(-25, 25)}")
        for n in [*range(1, 16)] * 100
    )
    values = [*filter(isfinite, random_doubles), *short_decimals]
    expected_encodings = {
        2e23: "2.0E23",
        1e7: "1.0E7",
        9999999.0: "9999999.0",
        0.001: "0.001",
        -9.5e-4: "-9.5E-4",
    }
    expected_encodings[-inf] = '"-Infinity"'
    rows = [
        make_alarm(seq, 0, value=value)
        for seq, value in enumerate([*expected_encodings, *values])
    ]
    encoded_rows = (
        make_dataframe(spark, rows, ALARMS.schema)
        .orderBy("seq")
        .select(alarm_message())
        .collect()
    )
    encoded_values = [row[0].split('"value":')[1].split(",")[0] for row in encoded_rows]

    def count_significant_digits(text):
        return len(text.lower().split("e")[0].replace(".", "").strip("-0"))

    assert encoded_values[: len(expected_encodings)] == list(
        expected_encodings.values()
    )
    assert [
        (float(text), count_significant_digits(text))
        for text in encoded_values[len(expected_encodings) :]
    ] == [(v, count_significant_digits(repr(v))) for v in values]


def test_encode_decode_round_trip(spark, odd_dir):
    alarms_df = ALARMS.read(spark, odd_dir).union(
        make_dataframe(spark, [make_alarm(0, None, -(2**63), value=nan)], ALARMS.schema)
    )
    decoded_df = decode_alarms(alarms_df.select("seq", alarm_message().alias("body")))
    assert_rows_equal(
        decoded_df.select("seq", *ALARM_COLUMNS),
        to_tuples(alarms_df.select("seq", *ALARM_COLUMNS)),
    )
    results_df = STORED_RESULTS.read(spark, odd_dir).filter("kind <> 'unknown'")
    decoded_df = decode_results(
        results_df.select("seq", result_message().alias("body"))
    )
    assert_rows_equal(
        decoded_df.select("seq", *RESULT_COLUMNS),
        to_tuples(results_df.select("seq", *RESULT_COLUMNS)),
    )


def test_result_requires_window_key_and_exactly_one_count(spark):
    fields = json.loads(RESULT_JSON)
    valid_overrides = [
        {},
        {"nrOfTimesEquipmentFailed": None},
        {"stationId": "7300000001", "attempt": 2},
    ]
    invalid_overrides = [
        {"nrOfTimesEquipmentFailed": 1},
        {"numberOfPowerGridVoltageOutrage": None},
    ]
    invalid_overrides += [{"windowEnd": None}, {"alarmId": 1.5}]
    rows = decode_messages(
        spark,
        [
            json.dumps(fields | override)
            for override in valid_overrides + invalid_overrides
        ],
        decode_results,
    )
    assert rows[: len(valid_overrides)] == [
        ("ok", "grid", at(10), at(20), 121, 7300000001, 901, 4)
    ] * len(valid_overrides)
    assert [row[0] for row in rows[len(valid_overrides) :]] == ["malformed"] * len(
        invalid_overrides
    )


def test_malformed_messages_are_quarantined_with_body_or_fail_in_strict_mode(
    spark, tmp_path
):
    log_df = make_dataframe(
        spark,
        [(1, None, "a", at(0), ALARM_JSON), (42, None, "a", at(0), "{oops")],
        ALARM_MESSAGES.schema,
    )
    decode_log(log_df, str(tmp_path))
    with pytest.raises(
        SparkRuntimeException, match="Message 42 is rejected as malformed: .oops"
    ):
        decode_log(log_df, str(tmp_path), strict=True)
    decoded_df = files.read_table(spark, f"{tmp_path}/decoded-alarms").select(
        "seq", "status", "body", "value"
    )
    assert_rows_equal(
        decoded_df, [(1, "ok", None, 188.4), (42, "malformed", "{oops", None)]
    )

"""Tests for the counting job that reads and writes files of raw message bodies, using synthetic data."""

import json
import os

import pytest

from mastwatch.model import BATTERY, LATE_CHANNEL, RESULT_CHANNEL
from mastwatch.sources.files import PARQUET, FileFormat
from mastwatch.streaming.bare_lines import TEXT_LINES, PlainTextCountingJob
from tests.support import assert_rows_equal, at, make_dataframe, make_message

# Alarm event times per delivery, in minutes. The watermarks in effect are none, 40, 12 (it regresses), 13 and 50.
DELIVERIES = {
    "b": [40],
    "c": [12, 12, None],
    "d": [13, 20],
    "a": [1, 2, 50, 51, 52],
    "e": [21, 39],
}


@pytest.mark.parametrize(
    ("source", "sink", "stops"),
    [
        (TEXT_LINES, FileFormat("text", {"compression": "gzip"}), "de"),
        (PARQUET, FileFormat("json"), "bdae"),
    ],
)
def test_each_delivery_uses_watermark_from_previous_deliveries(
    spark, tmp_path, source, sink, stops
):
    input_dir = tmp_path / "my inputs" / BATTERY.channel
    for index, (name, event_minutes) in enumerate(DELIVERIES.items()):
        lines_df = make_dataframe(
            spark,
            [make_message(0, minutes)[-1:] for minutes in event_minutes],
            "value string",
        )
        lines_df.repartition(2).write.save(str(input_dir / name), source.name)
        for path in (input_dir / name).iterdir():
            os.utime(path, (1.7e9 - index * 1e8,) * 2)
        if name in stops:
            job = PlainTextCountingJob(
                spark, str(input_dir.parent), f"{tmp_path}/out", BATTERY, source, sink
            )
            job.drain(job.feed)
    job.finish()

    expected_counts = [(0, 2), (10, 1), (20, 1), (30, 1), (40, 1), (50, 3)]
    assert_rows_equal(
        job.result().select("window_start", "alarm_count"),
        [(at(start), count) for start, count in expected_counts],
    )
    assert job.delivered(RESULT_CHANNEL).count() == len(expected_counts)
    late_event_times = sorted(
        json.loads(row.body)["eventTime"][11:16]
        for row in job.delivered(LATE_CHANNEL).collect()
    )
    assert late_event_times == ["10:12", "10:12", "10:21"]
    assert_rows_equal(job.appended("quarantine", "reason string"), [("missing_time",)])

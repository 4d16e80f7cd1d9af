"""Check watermarks and window results against sequential reference models and hand-computed cases."""

from datetime import timedelta
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from mastwatch.operators import last_n_scan
from mastwatch.operators.firings import Windowing
from mastwatch.operators.watermarks import (
    BoundedDelay,
    LastN,
    RollingMin,
    track_watermark,
    with_watermark,
)
from mastwatch.reports.lateness import arrival_status, firing_log
from mastwatch.session import materialize
from mastwatch.sources import files
from mastwatch.sources.tables import ALARMS
from mastwatch.streaming.counting import PublishingJob
from tests.support import make_alarm, assert_rows_equal, at, make_dataframe, to_tuples

SCHEMA = "stream int, seq bigint, event_time timestamp"


def make_last_n_model(num_events):
    return lambda previous_times, time: min(
        [time, *sorted(set(previous_times), reverse=True)[: num_events - 1]]
    )


WATERMARK_MODELS = {
    "bounded": (
        BoundedDelay(timedelta(minutes=2)),
        lambda previous_times, time: time - 2,
    ),
    "last 1": (LastN(1), make_last_n_model(1)),
    "last 4": (LastN(4), make_last_n_model(4)),
    "rolling 1": (RollingMin(1), lambda previous_times, time: time),
    "rolling 3": (
        RollingMin(3),
        lambda previous_times, time: min([*previous_times[-2:], time]),
    ),
}


def compute_expected_watermarks(times, reference_model):
    candidates = [
        reference_model(times[:index], time) for index, time in enumerate(times)
    ]
    return [
        at(max(candidates[:index])) if index else None for index in range(len(times))
    ]


@pytest.mark.parametrize("name", WATERMARK_MODELS)
def test_watermarks_match_reference_model_across_blocks_and_batches(
    request, overlapped, small_blocks, name
):
    def check(name):
        rule, reference_model = WATERMARK_MODELS[name]
        rng = Random(name)
        rows_by_stream = []
        expected = []
        for stream_id in range(40):
            times = [
                index // 3 + rng.randint(-4, 4)
                for index in range(rng.choice([1, 3, 12, 60]))
            ]
            # Half the streams are interleaved, so their blocks contain only one or two rows; the rest have full blocks.
            seqs = [
                (
                    index * 40 + stream_id
                    if stream_id % 2
                    else 10_000 * (stream_id + 1) + index
                )
                for index in range(len(times))
            ]
            rows_by_stream.append(
                [(stream_id, seq, at(time)) for seq, time in zip(seqs, times)]
            )
            expected += [
                (*row, watermark)
                for row, watermark in zip(
                    rows_by_stream[-1],
                    compute_expected_watermarks(times, reference_model),
                )
            ]

        state, actual = None, []
        for batch_slice in (slice(0, 2), slice(2, 30), slice(30, None)):
            batch_df = make_dataframe(
                small_blocks,
                [
                    row
                    for stream_rows in rows_by_stream
                    for row in stream_rows[batch_slice]
                ],
                SCHEMA,
            )
            watermarked_df, state = track_watermark(
                batch_df, rule, ["stream"], state, keep=materialize
            )
            actual += to_tuples(watermarked_df)
        assert sorted(actual) == sorted(expected)

    overlapped(request, check)


@given(
    st.lists(st.integers(-9, 9), min_size=1, max_size=40),
    st.integers(1, 6),
    st.integers(0, 40),
)
def test_last_n_candidates_are_independent_of_batch_boundaries(
    times, num_events, split_index
):
    latest_times = [last_n_scan.NO_TIME] * (num_events - 1)
    actual = []
    for batch in (times[:split_index], times[split_index:]):
        candidates, latest_times = last_n_scan.propose_watermarks(
            np.array(batch, dtype="int64"), latest_times
        )
        actual += candidates.tolist()
    assert actual == [
        make_last_n_model(num_events)(times[:index], time)
        for index, time in enumerate(times)
    ]


@pytest.mark.parametrize(
    "rule, after_each",
    [
        (LastN(3), [10, 10, 10, 20, 20, 20, 30, 40, 50]),
        (RollingMin(3), [10, 10, 10, 20, 20, 20, 20, 20, 40]),
    ],
)
def test_duplicate_timestamp_advances_both_watermarks_but_late_event_delays_only_rolling_min(
    spark, rule, after_each
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    rows = [
        (0, seq, at(time))
        for seq, time in enumerate([10, 30, 20, 20, 50, 5, 40, 60, 70, 0])
    ]
    watermarked_df = with_watermark(make_dataframe(session, rows, SCHEMA), rule).select(
        "seq", "watermark"
    )
    assert_rows_equal(watermarked_df, enumerate([None, *map(at, after_each)]))


BOUNDARY_MINUTES = [1, 10 - 1 / 60, 10, 5, 25 - 1 / 60, 2, 25, 3, 4, 12]
BOUNDARY_ALARMS = [
    make_alarm(seq, minutes) for seq, minutes in enumerate(BOUNDARY_MINUTES, start=1)
]


def test_classifies_lateness_at_exact_boundaries(spark):
    statuses = (
        arrival_status(
            make_dataframe(spark, BOUNDARY_ALARMS, ALARMS.schema), BoundedDelay()
        )
        .orderBy("seq")
        .collect()
    )
    on_time = "on_time"
    late = "late_allowed"
    too_late = "too_late"
    expected = [
        on_time,
        on_time,
        on_time,
        late,
        on_time,
        late,
        on_time,
        too_late,
        too_late,
        late,
    ]
    assert [row.status for row in statuses] == expected


def test_firing_log_records_triggering_event_for_each_result(spark):
    firings_df = firing_log(make_dataframe(spark, BOUNDARY_ALARMS, ALARMS.schema))
    assert_rows_equal(
        firings_df.select(
            "window_start", "firing_no", "reason", "fired_at_seq", "alarm_count"
        ),
        [
            (at(0), 1, "closed", 3, 2),
            (at(0), 2, "late", 4, 3),
            (at(0), 3, "late", 6, 4),
            (at(10), 1, "closed", 5, 1),
            (at(10), 2, "late", 10, 2),
            (at(20), 1, "flushed", None, 2),
        ],
    )


def test_stop_does_not_emit_open_windows_and_flush_persists_across_restarts(
    spark, tmp_path
):
    def run_batch(batch_name, alarms):
        files.write_once(
            make_dataframe(spark, alarms, ALARMS.schema),
            f"{tmp_path}/input",
            batch_name,
        )
        job = PublishingJob(spark, f"{tmp_path}/output", Windowing(BoundedDelay()))
        job.drain(spark.readStream.schema(ALARMS.schema).parquet(f"{tmp_path}/input/*"))
        return job

    def get_last_window_firings(job):
        return (
            job.published()
            .filter(f"window_start = '{at(20)}'")
            .select("firing_no", "alarm_count")
        )

    job = run_batch("first", BOUNDARY_ALARMS)
    assert_rows_equal(get_last_window_firings(job), [])
    assert_rows_equal(
        job.open_windows.read().select("window_start"), [(at(10),), (at(20),)]
    )
    job.finish()
    job.finish()
    assert_rows_equal(get_last_window_firings(job), [(1, 2)])
    assert_rows_equal(
        get_last_window_firings(
            run_batch("second", [make_alarm(11, 26), make_alarm(12, 31)])
        ),
        [(1, 2), (2, 3)],
    )

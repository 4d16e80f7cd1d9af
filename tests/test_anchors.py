"""Tests for the delta trigger and alert cooldown, with and without splitting series into blocks."""

from datetime import datetime, timezone
from itertools import accumulate
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from mastwatch.operators.anchor_scan import compute_exit_anchors
from mastwatch.operators.anchors import compute_delta_steps
from mastwatch.reports.results import throttle_alerts
from mastwatch.sources.tables import STORED_RESULTS
from tests.support import assert_rows_equal, at, make_dataframe

SCHEMA = "series int, seq bigint, value double"


def compute_expected_anchors(values, threshold):
    return list(
        accumulate(
            values,
            lambda anchor, value: value if abs(value - anchor) > threshold else anchor,
        )
    )


def test_trigger_fires_only_when_delta_from_anchor_exceeds_threshold(spark):
    rows = [
        (0, seq, float(value))
        for seq, value in enumerate([10, 12, 15, 16, 20, 9, 9], start=1)
    ]
    triggered_df = compute_delta_steps(
        make_dataframe(spark, rows, SCHEMA), ["series"], 5
    ).filter("moved")
    assert_rows_equal(
        triggered_df.select("seq", "alarm_count", "value_sum"),
        [(4, 4, 53.0), (6, 6, 82.0)],
    )


def test_log_measure_triggers_on_ratios(spark):
    rows = [
        (0, seq, value) for seq, value in enumerate([1.0, 1.9, 2.1, 100.0, 60.0, 45.0])
    ]
    triggered_df = compute_delta_steps(
        make_dataframe(spark, rows, SCHEMA), ["series"], 1, measure="log2(value)"
    ).filter("moved")
    assert_rows_equal(triggered_df.select("value"), [(2.1,), (100.0,), (45.0,)])


@given(
    st.lists(st.integers(-3, 3), min_size=1, max_size=60),
    st.integers(-12, 12),
    st.sampled_from([0, 1, 2.5, 5]),
)
def test_block_exit_anchor_is_correct_for_any_entry_anchor(
    deltas, entry_anchor, threshold
):
    values = list(accumulate(deltas))
    exit_anchors = (
        last
        for first, last in compute_exit_anchors(values, threshold)
        if abs(first - entry_anchor) > threshold
    )
    assert (
        next(exit_anchors, entry_anchor)
        == compute_expected_anchors([entry_anchor, *values], threshold)[-1]
    )


def test_blockwise_scan_matches_sequential_scan(small_blocks):
    rng = Random(3)
    series = [
        [7.0] * 90,
        [step * 0.3 for step in range(90)],
        list(accumulate(rng.uniform(-2, 2) for _ in range(200))),
        [rng.uniform(0, 11) for _ in range(200)],
        [1.0, 9.0],
    ]
    rows = [
        (key, 1000 * key + i, value)
        for key, values in enumerate(series)
        for i, value in enumerate(values)
    ]
    expected = [
        anchor for values in series for anchor in compute_expected_anchors(values, 5)
    ]
    steps_df = compute_delta_steps(
        make_dataframe(small_blocks, rows, SCHEMA), ["series"], 5
    )
    assert steps_df.select("block").distinct().count() > 20
    assert_rows_equal(
        steps_df.select("seq", "anchor"),
        [(row[1], anchor) for row, anchor in zip(rows, expected)],
    )


def test_blockwise_scan_handles_dst_overlap_and_far_future_windows(small_blocks):
    datetime_parts = [(2024, 11, 3, 4), (2024, 11, 3, 5), (9999, 1, 1, 0)]
    window_starts = [datetime(*parts, tzinfo=timezone.utc) for parts in datetime_parts]
    rows = [(start, seq, float(seq)) for start in window_starts for seq in range(40)]
    steps_df = compute_delta_steps(
        make_dataframe(small_blocks, rows, "start timestamp, seq bigint, value double"),
        ["start"],
        5,
    )
    expected = [(start, seq) for start in window_starts for seq in range(6, 40, 6)]
    assert_rows_equal(steps_df.filter("moved").select("start", "seq"), expected)


def test_suppressed_window_does_not_extend_cooldown(spark):
    rows = [
        (m, "grid", at(m), at(m + 10), 121, 1, 901, 6 + m, at(0))
        for m in (0, 30, 50, 60, 110, 200)
    ]
    alerts_df = throttle_alerts(make_dataframe(spark, rows, STORED_RESULTS.schema))
    expected = [(at(0), 6, 2), (at(60), 66, 1), (at(200), 206, 0)]
    assert_rows_equal(
        alerts_df.select("window_start", "alarm_count", "suppressed"), expected
    )


def test_rejects_negative_threshold(spark):
    with pytest.raises(ValueError, match="negative"):
        compute_delta_steps(make_dataframe(spark, [], SCHEMA), ["series"], -1)

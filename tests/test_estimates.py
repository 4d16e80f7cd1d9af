"""Tests that approximate aggregates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from mastwatch.plans import definitions, monitoring
from mastwatch.reports import estimates
from tests.support import run_query, to_tuples

pytestmark = pytest.mark.parametrize("data", ["sample", "odd", "empty"])


def query_exact_aggregates(
    data_dir, agg_expr, group_by, where="event_time IS NOT NULL"
):
    sql = f"SELECT {group_by}, {agg_expr} FROM ({definitions.sql('shared/alarms')}) WHERE {where} GROUP BY ALL"
    return {row[:-1]: row[-1] for row in to_tuples(run_query(data_dir, sql))}


def assert_percentiles(rows, values_by_group, quantiles, rank_error):
    assert {row[:-4] for row in rows} == values_by_group.keys()
    for *group_key, count, low, middle, high in rows:
        values = values_by_group[tuple(group_key)]
        assert count == len(values) and low <= middle <= high
        for quantile, estimate in zip(quantiles, (low, middle, high)):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + rank_error) * count
            assert bisect_right(values, estimate) >= (quantile - rank_error) * count


def test_voltage_percentiles(data_sets, data):
    session, data_dir = data_sets[data]
    voltage_filter = (
        "event_time IS NOT NULL AND kind IN ('grid', 'battery') AND isfinite(value)"
    )
    values_by_group = query_exact_aggregates(
        data_dir,
        "list(value ORDER BY value)",
        "event_time::DATE, datapoint_id, alarm_id",
        voltage_filter,
    )
    assert_percentiles(
        to_tuples(monitoring.approx_voltage_percentiles(session, data_dir)),
        values_by_group,
        (0.05, 0.5, 0.95),
        0.01,
    )


def test_delay_percentiles(data_sets, data):
    session, data_dir = data_sets[data]
    delay_expr = "floor((epoch_us(received_at) - epoch_us(event_time)) / 1000)::BIGINT"
    values_by_group = query_exact_aggregates(
        data_dir, f"list_sort(list({delay_expr}))", "datapoint_id"
    )
    assert_percentiles(
        to_tuples(monitoring.approx_delay_percentiles(session, data_dir)),
        values_by_group,
        (0.5, 0.9, 0.99),
        0.002,
    )


def test_distinct_stations(data_sets, data):
    session, data_dir = data_sets[data]
    expected = {}
    for grain in ("day", "week"):
        group_key = f"'{grain}', date_trunc('{grain}', event_time)::DATE, alarm_id"
        expected |= query_exact_aggregates(
            data_dir, "[count(*), count(DISTINCT station_id)]", group_key
        )
    actual = {
        row[:3]: row[3:]
        for row in to_tuples(monitoring.approx_distinct_stations(session, data_dir))
    }
    assert actual.keys() == expected.keys()
    for group_key, (record_count, station_count) in expected.items():
        assert actual[group_key] == (
            record_count,
            pytest.approx(station_count, rel=0.05),
        )


@pytest.mark.parametrize("share", [0.0015, 0.1])
def test_heavy_hitters_are_exactly_the_keys_above_share_threshold(
    data_sets, data, share
):
    session, data_dir = data_sets[data]
    counts = query_exact_aggregates(
        data_dir, "count(*)", "datapoint_id, station_id, alarm_id", "true"
    )
    heavy_hitters_df = estimates.find_heavy_hitters(
        session.read.parquet(f"{data_dir}/alarm_records.parquet").repartition(5), share
    )
    total = sum(counts.values())
    assert sorted(to_tuples(heavy_hitters_df)) == sorted(
        (*key, count) for key, count in counts.items() if count > share * total
    )

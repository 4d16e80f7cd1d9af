"""Tests for retention, overwrites and cleanup of tables, channels and working directories."""

from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest

from mastwatch.jobs.store import BackfilledCounts, compact_results, write_daily_report
from mastwatch.operators.aggregates import Aggregate, make_merger
from mastwatch.session import MaterializationScope, materialize, get_checkpoint_dir
from mastwatch.sources import files
from mastwatch.sources.channels import Channel, publish_routed
from mastwatch.sources.tables import ALARMS, STORED_RESULTS
from mastwatch.streaming.state import MergeTable, SnapshotStore
from tests.support import (
    assert_matches_sql_definition,
    assert_rows_equal,
    at,
    make_dataframe,
)

COUNTS_SCHEMA = "slot timestamp, n bigint"


def make_counts_table(spark, table_dir):
    return MergeTable(
        spark,
        str(table_dir),
        COUNTS_SCHEMA,
        make_merger(["slot"], [Aggregate("n")]),
        "slot",
        retention=timedelta(0),
    )


def test_merge_table_compacts_segments_and_ignores_duplicate_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(MergeTable, "FAN_IN", 3)
    table = make_counts_table(spark, tmp_path)
    updates_df = make_dataframe(
        spark, [(at(0), 1), (at(0), 1), (at(5000), 1)], COUNTS_SCHEMA
    )
    assert_rows_equal(table.read(), [])
    for version in range(11):
        table.upsert(updates_df, version)
        table.upsert(updates_df, version)
        if version in (2, 8):
            lookup_keys_df = make_dataframe(spark, [(at(0),)], "slot timestamp")
            assert_rows_equal(
                table.lookup(lookup_keys_df, before=version), [(at(0), 2 * version)]
            )
    assert_rows_equal(table.read(), [(at(0), 22), (at(5000), 11)])
    assert files.list_versions(spark, str(tmp_path), files.SEGMENT_PREFIX) == [8, 9, 10]
    with pytest.raises(ValueError, match="must be merged"):
        files.read_table(spark, str(tmp_path))


def test_merge_table_preserves_segments_from_previous_run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(MergeTable, "FAN_IN", 2)
    updates_df = make_dataframe(spark, [(at(0), 1)], COUNTS_SCHEMA)
    make_counts_table(spark, tmp_path).upsert(updates_df, 0)
    reopened_table = make_counts_table(spark, tmp_path)
    for version in range(1, 5):
        reopened_table.upsert(updates_df, version)
    assert_rows_equal(reopened_table.read(), [(at(0), 5)])
    assert files.list_versions(spark, str(tmp_path), files.SEGMENT_PREFIX) == [0, 3, 4]


def test_snapshot_store_retains_versions_needed_for_replay(spark, tmp_path):
    snapshots = SnapshotStore(spark, str(tmp_path))
    assert snapshots.read() is None
    for batch_id in range(4):
        snapshots.save(spark.range(batch_id, batch_id + 1), batch_id)
    assert files.list_versions(spark, str(tmp_path)) == [2, 3]
    assert_rows_equal(snapshots.read(before=3), [(2,)])


def test_channel_names_from_data_cannot_escape_root_directory(spark, tmp_path):
    names = ["../escape", "", "_hidden", "a*[b]", "päivä"]
    routed_df = make_dataframe(
        spark, enumerate(names), "seq bigint, channel string"
    ).selectExpr("*", "channel AS body")
    publish_routed(routed_df, f"{tmp_path}/root", "only")
    assert [path.name for path in tmp_path.iterdir()] == ["root"]
    for name in names:
        assert_rows_equal(
            Channel(spark, f"{tmp_path}/root", name).read().select("channel", "body"),
            [(name, name)],
        )


def test_materialized_tables_use_checkpoint_dir_and_scoped_tables_are_deleted(spark):
    materialized_path = Path(
        materialize(spark.range(1)).inputFiles()[0].removeprefix("file:")
    ).resolve()
    with MaterializationScope(spark) as scope:
        scoped_path = Path(
            scope.table(spark.range(1)).inputFiles()[0].removeprefix("file:")
        )
        assert scoped_path.exists()
    assert materialized_path.is_relative_to(
        Path(get_checkpoint_dir(spark).removeprefix("file:")).resolve()
    )
    assert materialized_path.exists() and not scoped_path.exists()


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_repeated_compaction_adds_no_rows(spark, odd_dir, tmp_path):
    initial_count = compact_results(
        STORED_RESULTS.read(spark, odd_dir), str(tmp_path)
    ).count()
    compact_results(STORED_RESULTS.read(spark, odd_dir), str(tmp_path))
    assert (
        files.read_table(spark, f"{tmp_path}/compacted-results").count()
        == initial_count
    )


def test_daily_report_overwrites_only_requested_date_range(spark, tmp_path):
    def run_report(alarm_count, *date_range, num_input_days=3):
        rows = [
            (
                day,
                "grid",
                at(day * 1440),
                at(day * 1440 + 10),
                121,
                1,
                901,
                alarm_count,
                at(0),
            )
            for day in range(num_input_days)
        ]
        report_df = write_daily_report(
            make_dataframe(spark, rows, STORED_RESULTS.schema),
            str(tmp_path),
            *date_range,
        )
        return [row.grid_alarms for row in report_df.orderBy("day").collect()]

    assert run_report(1) == [1, 1, 1]
    assert run_report(2, date(2024, 2, 6), date(2024, 2, 6)) == [1, 2, 1]
    assert run_report(3, date(2024, 2, 5), date(2024, 2, 6), num_input_days=1) == [3, 1]


def test_merging_late_alarms_is_idempotent(spark, odd_dir, tmp_path):
    counts = BackfilledCounts(spark, str(tmp_path))
    counts.store_live(ALARMS.read(spark, odd_dir))
    assert counts.read().filter("backfilled_count > 0").isEmpty()
    counts.merge_late()
    counts.merge_late()
    assert_matches_sql_definition(counts.read(), "late_event_backfill", odd_dir)

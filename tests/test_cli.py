"""End-to-end CLI tests that run typical operator workflows on synthetic input files."""

import json
import os
from datetime import datetime, timezone

import pytest
from pyspark.errors import StreamingQueryException

from mastwatch.cli import main
from mastwatch.model import BATTERY
from mastwatch.plans.monitoring import live_job_metrics
from mastwatch.sources import files
from mastwatch.sources.channels import Channel, channel_root
from mastwatch.sources.messages import decode_results
from mastwatch.sources.tables import ALARM_MESSAGES
from mastwatch.streaming.accounting import LedgerCountingJob
from mastwatch.streaming.chain import AlertChain
from mastwatch.streaming.changes import ChangeFeedJob
from mastwatch.streaming.loading import UploadLoaderJob
from mastwatch.streaming.monitoring import ThroughputJob
from mastwatch.streaming.results import OnDemandAnalysisJob
from mastwatch.streaming.tenants import RoutedSinkJob
from tests.support import (
    assert_matches_sql_definition,
    assert_rows_equal,
    at,
    make_message,
    to_tuples,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda command: main([*command.split(), "--output", f"{tmp_path}/out"])


@pytest.fixture
def channel(spark, tmp_path):
    return (
        lambda name: Channel(spark, channel_root(f"{tmp_path}/out"), name)
        .read()
        .orderBy("seq")
    )


def write_battery_export(path, *minutes):
    lines = (
        f"7,141,903,2024-02-05 10:{minute:02d}:00 UTC,{minute}" for minute in minutes
    )
    path.parent.mkdir(exist_ok=True)
    path.write_text(
        "\n".join(["station_id,datapoint_id,alarm_id,event_time,value", *lines])
    )
    return path


def test_csv_to_daily_report_with_restart(spark, run, channel, tmp_path):
    run(f"publish-csv {write_battery_export(tmp_path / 'first.csv', 1, 2, 11, 12, 13)}")
    run("count --job battery --event-time --checkpointing")
    run(
        f"publish-csv {write_battery_export(tmp_path / 'second.csv', 3, 31, 32, 33, 4)}"
    )
    run("count --job battery --event-time --checkpointing --flush")

    results = [json.loads(row.body) for row in channel("my.output").collect()]
    counts = [
        (result["windowStart"][11:16], result["numberOfTotalBatteryVoltageOutrage"])
        for result in results
    ]
    assert counts == [("10:00", 2), ("10:10", 3), ("10:00", 3), ("10:30", 3)]
    assert [
        json.loads(row.body)["value"] for row in channel("late.events").collect()
    ] == [4.0]
    job = LedgerCountingJob.standard(spark, f"{tmp_path}/out", BATTERY)
    assert_rows_equal(
        job.ledger().groupBy().sum("messages", "late_allowed", "too_late"), [(10, 1, 1)]
    )
    assert job.metrics().filter("messages = 5 AND messages_per_second > 0").count() == 2

    run("result-changes")
    assert_rows_equal(
        ChangeFeedJob(spark, f"{tmp_path}/out").totals.read().select("day_total"),
        [(9,)],
    )
    run("store-results")
    run("daily-report --first-day 2024-02-05")
    assert (
        files.read_table(spark, f"{tmp_path}/out/daily-report/day=2024-02-05")
        .first()
        .battery_alarms
        == 9
    )


def test_findings_reflect_stored_results_after_chain_resumes(
    spark, run, channel, tmp_path
):
    def read_findings():
        analysis_job = AlertChain(spark, f"{tmp_path}/out").analyst
        return analysis_job.result().select(
            "period_start", "alarm_count", "too_late_count", "alerts"
        )

    upload_dir = write_battery_export(
        tmp_path / "uploads" / "first.csv", *[1] * 6, 31, 32, 33
    ).parent
    run(f"chain {upload_dir}")
    assert_rows_equal(read_findings(), [(at(0), 6, 0, 1)])
    write_battery_export(upload_dir / "second.csv", 2, 34, 35, 36, 41)
    run(f"chain {upload_dir} --flush")
    assert_rows_equal(read_findings(), [(at(0), 7, 1, 1), (at(30), 6, 0, 1)])
    assert [
        channel(name).count()
        for name in ("my.output", "notify", "late.events", "critical.alerts")
    ] == [3, 3, 1, 1]

    run("stream findings critical-alerts")
    findings_df = OnDemandAnalysisJob(spark, f"{tmp_path}/out").result()
    assert_rows_equal(
        findings_df.select("period_start", "alarm_count"), [(at(0), 6), (at(30), 6)]
    )
    assert channel("critical.alerts").count() == 1


def test_count_lines_reads_and_writes_plain_text(run, tmp_path):
    (input_dir := tmp_path / "inputs" / BATTERY.channel).mkdir(parents=True)
    (input_dir / "monday.jsonl").write_text(
        "\r\n".join(make_message(0, minutes)[-1] for minutes in (1, 2))
    )
    run(
        f"count-lines {input_dir.parent} --source text --sink text,compression=none --flush"
    )
    [output_file] = (tmp_path / "out" / "my.output").glob("*/part-*.txt")
    assert output_file.read_text() == (
        '{"windowStart":"2024-02-05 10:00:00 UTC","windowEnd":"2024-02-05 10:10:00 UTC",'
        '"datapointId":114,"stationId":1,"alarmId":303,"numberOfTotalBatteryVoltageOutrage":2}\n'
    )


def test_alternating_producers_assign_increasing_seqs(run, channel, tmp_path):
    (tmp_path / "inbox").mkdir()
    for value in (1, 3):
        (tmp_path / "inbox" / f"{value}.txt").write_text(f'{{"value":{value}}}')
        run(f"watch-json {tmp_path}/inbox --channel {BATTERY.channel}")
        run(f"publish-csv {write_battery_export(tmp_path / 'export.csv', value + 1)}")
    published_rows = channel(BATTERY.channel).collect()
    assert [json.loads(row.body)["value"] for row in published_rows] == [1, 2, 3, 4]
    assert len({row.seq for row in published_rows}) == 4


def test_windows_default_to_processing_time(run, channel, tmp_path):
    (tmp_path / "inbox").mkdir()
    for name, lines in (
        ("b.txt", '{"stationId":7}\n\nnot json\n'),
        ("a.txt", '{"stationId":"7"}'),
    ):
        (tmp_path / "inbox" / name).write_text(lines)
        run(f"watch-json {tmp_path}/inbox --channel equipment.failed.queue")
    published_rows = (
        channel("equipment.failed.queue")
        .dropDuplicates(["seq"])
        .orderBy("seq")
        .collect()
    )
    assert [row.body for row in published_rows] == [
        '{"stationId":7}',
        "not json",
        '{"stationId":"7"}',
    ]

    started_at = datetime.now(timezone.utc)
    run("count --job equipment --flush")
    results_df = decode_results(channel("my.output"))
    [(start, end, count)] = to_tuples(
        results_df.select("window_start", "window_end", "alarm_count")
    )
    assert count == 2 and started_at < end and start <= datetime.now(timezone.utc)

    run("count --job equipment --flush")
    assert (
        channel("my.output").count() == 2
    ), "a job without --checkpointing starts from the beginning"
    with pytest.raises(
        StreamingQueryException, match="is rejected as (missing_time|malformed)"
    ):
        run("count --job equipment --event-time --strict")


def test_custom_job_is_configured_from_cli_options(run, channel, tmp_path):
    run(f"publish-csv {write_battery_export(tmp_path / 'export.csv', 5, 20, 40, 9)}")
    run(
        "custom --channel total.battery.voltage.queue --key station_id --window 30m "
        "--watermark bounded:5m --lateness 5m --aggregate n=count(1) --aggregate low=min(value) "
        "--aggregate usual=mean(value) --result-channel mine --late-channel dropped --flush"
    )
    results = [json.loads(row.body) for row in channel("mine").collect()]
    assert [
        (result["stationId"], result["n"], result["low"]) for result in results
    ] == [(7, 2, 5.0), (7, 1, 40.0)]
    assert [result["usual"] for result in results] == [12.5, 40.0]
    assert channel("dropped").count() == 1


def test_watch_csv_loads_each_file_once(spark, run, tmp_path):
    for name, modified_at in (
        ("recent.csv", at(0)),
        ("from-the-archive.csv", at(-500_000)),
    ):
        upload_path = write_battery_export(tmp_path / "uploads" / name, 1, 2)
        os.utime(upload_path, (modified_at.timestamp(), modified_at.timestamp()))
        run(f"watch-csv {upload_path.parent}")
    assert_rows_equal(
        UploadLoaderJob(spark, f"{tmp_path}/out").result().select("records"),
        [(2,), (2,)],
    )


def test_runs_plan_by_name(spark, run, odd_dir, tmp_path):
    run(f"run window_count --data {odd_dir}")
    assert_matches_sql_definition(
        files.read_table(spark, f"{tmp_path}/out/window_count/result"),
        "window_count",
        odd_dir,
    )
    assert files.read_table(spark, f"{tmp_path}/out/window_count/untimed").count() > 0


def test_streaming_jobs_can_share_output_directory(spark, run, odd_dir, tmp_path):
    run(f"stream throughput routed --data {odd_dir}")
    assert_matches_sql_definition(
        ThroughputJob(spark, f"{tmp_path}/out").result(), "stream_throughput", odd_dir
    )
    assert_matches_sql_definition(
        RoutedSinkJob(spark, f"{tmp_path}/out", None).result(), "routed_sink", odd_dir
    )


@pytest.mark.parametrize(
    "option",
    [
        "--window 10",
        "--window 0m",
        "--watermark newest",
        "--aggregate m=avg(value)",
        "--aggregate seq=max(1)",
    ],
)
def test_rejects_invalid_options(run, option):
    with pytest.raises((SystemExit, ValueError)):
        run(f"custom --channel any {option}")


def test_live_metrics_account_for_every_message(spark, odd_dir):
    remaining = (
        ALARM_MESSAGES.read(spark, odd_dir)
        .filter("channel = 'equipment.failed.queue'")
        .count()
    )
    batches = live_job_metrics(spark, odd_dir).orderBy("batch_id").collect()
    assert (
        sum(batch.messages for batch in batches) == remaining
        and batches[-1].backlog == 0
    )
    for batch in batches:
        remaining -= batch.messages
        assert 0 <= batch.backlog <= remaining
        assert batch.messages_per_second == pytest.approx(
            batch.messages / batch.seconds
        )
        assert (
            batch.seconds <= batch.mean_delay_seconds <= batch.max_delay_seconds + 1e-6
        )

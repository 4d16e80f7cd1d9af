"""Streaming jobs produce the same results regardless of batch boundaries, restarts and replays."""

import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from mastwatch.model import BATTERY, EQUIPMENT, GRID, KEY, KINDS
from mastwatch.plans.counting import VOLTAGE_SWINGS, checkpoint_resume
from mastwatch.sources import messages
from mastwatch.sources.feeds import BATCH_BYTES_SETTING
from mastwatch.sources.tables import (
    ALARM_FILES,
    ALARM_MESSAGES,
    ALARMS,
    BINDINGS,
    RESULT_MESSAGES,
    STORED_RESULTS,
)
from mastwatch.streaming.accounting import LedgerCountingJob
from mastwatch.streaming.alerts import BreachMatchJob, DeltaTriggerJob, SlidingAlertJob
from mastwatch.streaming.chain import AlertChain
from mastwatch.streaming.changes import ChangeFeedJob
from mastwatch.streaming.counting import (
    CountingJob,
    ProcessingTimeJob,
    RedeliverySafeJob,
    bounded_sum_job,
)
from mastwatch.streaming.loading import ArchiveJob, UploadLoaderJob
from mastwatch.streaming.monitoring import HealthJob, ThroughputJob
from mastwatch.streaming.replay import ReplaySource
from mastwatch.streaming.results import (
    CriticalAlertJob,
    OnDemandAnalysisJob,
    ResultStoreJob,
    ResultTeeJob,
    table_history,
)
from mastwatch.streaming.tables import (
    AlarmStateJob,
    FailureBurstJob,
    HourlyBreachJob,
    IngestionTimeJob,
    LiveCountJob,
)
from mastwatch.streaming.tenants import RoutedSinkJob, TenantCountingJob
from mastwatch.streaming.triggers import TriggerJob
from tests.support import (
    assert_matches_sql_definition,
    assert_rows_equal,
    run_reference_sql,
    result,
    make_result_message,
    to_tuples,
    write_tables,
)


def delete_last_commit(job) -> None:
    """Delete the latest checkpoint commit to simulate a crash between a batch's writes and its commit."""
    commits_dir = Path(job.checkpoint, "query", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_in_slices(input_df, base_dir, job_factory, slices=3):
    """Process ``input_df`` with a new job per slice, in reverse order if supported, replaying the second slice."""
    replay = ReplaySource(input_df, f"{base_dir}/input", slices)
    job = job_factory(f"{base_dir}/output")
    for step, slice_index in enumerate(
        sorted(range(len(replay.slices)), reverse=job.any_order)
    ):
        replay.deliver(slice_index)
        job = job_factory(f"{base_dir}/output")
        job.drain(replay.feed())
        if step == 1:
            delete_last_commit(job)
    job.finish()
    return job


def make_job_factory(job_class, *tables, **options):
    def create_job(spark, data_dir, output_dir):
        return job_class(
            spark,
            output_dir,
            *(table.read(spark, data_dir) for table in tables),
            **options,
        )

    return create_job


JOB_FACTORIES = {
    "equipment_failed_count": make_job_factory(CountingJob.standard, kind=EQUIPMENT),
    "tenant_routing": make_job_factory(TenantCountingJob, BINDINGS),
    "stream_bounded_window_sum": make_job_factory(bounded_sum_job),
    "stream_delta_trigger": make_job_factory(DeltaTriggerJob),
    "stream_voltage_failure_match": make_job_factory(BreachMatchJob),
    "stream_health": make_job_factory(HealthJob),
    "processing_time_count": make_job_factory(ProcessingTimeJob, clock="received_at"),
    "redelivery_safe_count": make_job_factory(RedeliverySafeJob),
    "stream_sliding_alert": make_job_factory(SlidingAlertJob),
    "message_archive": make_job_factory(ArchiveJob),
    "stream_throughput": make_job_factory(ThroughputJob),
    "routed_sink": make_job_factory(RoutedSinkJob, BINDINGS),
    "ingestion_time_window": make_job_factory(IngestionTimeJob),
    "stream_alarm_state": make_job_factory(AlarmStateJob),
    "stream_failure_bursts": make_job_factory(FailureBurstJob),
    "breach_average": make_job_factory(HourlyBreachJob),
    "result_store": lambda spark, data_dir, output_dir: ResultStoreJob(
        spark, output_dir
    ).load(STORED_RESULTS.read(spark, data_dir)),
    "result_tee": make_job_factory(ResultTeeJob),
    "critical_alerts": make_job_factory(CriticalAlertJob),
    "on_demand_batch": lambda spark, data_dir, output_dir: OnDemandAnalysisJob(
        spark, output_dir, table_history(spark, data_dir)
    ),
    "result_change_feed": lambda spark, data_dir, output_dir: ChangeFeedJob(
        spark, output_dir
    ).load(STORED_RESULTS.read(spark, data_dir)),
    "customer_functions_job": make_job_factory(
        TriggerJob, source=GRID.channel, trigger=VOLTAGE_SWINGS, channel="swings"
    ),
    "stream_csv_ingest": make_job_factory(UploadLoaderJob),
}
OTHER_VIEWS = {
    "equipment_failed_count": CountingJob.published,
    "breach_average": lambda job: job.result().drop("low_count", "high_count"),
}


@pytest.mark.parametrize("name", JOB_FACTORIES)
def test_results_are_unaffected_by_batching_restarts_and_replays(
    request, overlapped, small_blocks, odd_dir, tmp_path, name
):
    def check(name):
        job_factory = partial(JOB_FACTORIES[name], small_blocks, odd_dir)
        input_df = job_factory(None).reads.read(small_blocks, odd_dir)
        job = run_in_slices(
            input_df.withColumn("seq", input_df[0]), tmp_path / name, job_factory
        )
        assert_matches_sql_definition(
            OTHER_VIEWS[name](job) if name in OTHER_VIEWS else job.result(),
            name,
            odd_dir,
        )

    overlapped(request, check)


def test_unordered_files_are_split_into_batches_only_for_order_independent_jobs(
    spark, odd_dir, tmp_path
):
    spark = spark.newSession()
    spark.conf.set(BATCH_BYTES_SETTING, "1")
    ALARMS.read(spark, odd_dir).repartition(3).write.parquet(
        f"{tmp_path}/{ALARMS.name}.parquet"
    )
    for job_class, name, expected_batches in [
        (FailureBurstJob, "stream_failure_bursts", 3),
        (HealthJob, "stream_health", 1),
    ]:
        job = job_class(spark, None)
        assert_matches_sql_definition(job.run_on(str(tmp_path)), name, odd_dir)
        assert job.table.newest() == expected_batches - 1


def test_restart_fails_when_checkpoint_is_missing(spark, odd_dir, tmp_path):
    job = ThroughputJob(spark, str(tmp_path))
    job.run_on(odd_dir)
    job.checkpoint = f"{tmp_path}/elsewhere"
    with pytest.raises(RuntimeError, match="is gone"):
        job.run_on(odd_dir)


def test_every_message_is_counted_late_or_quarantined_exactly_once(
    spark, odd_dir, tmp_path
):
    input_df = ALARM_MESSAGES.read(spark, odd_dir).filter(
        f"channel = '{BATTERY.channel}'"
    )
    job = run_in_slices(
        input_df,
        tmp_path,
        lambda output_dir: LedgerCountingJob.standard(spark, output_dir, BATTERY),
        slices=5,
    )
    ledger_rows = to_tuples(run_reference_sql("counting_job_ledger", odd_dir))
    assert_rows_equal(
        job.ledger(), [row for row in ledger_rows if row[0] == BATTERY.channel]
    )
    assert_matches_sql_definition(job.published(), "battery_voltage_count", odd_dir)

    late_rows = [
        row
        for row in to_tuples(run_reference_sql("late_events", odd_dir))
        if row[1] == BATTERY.channel
    ]
    assert_rows_equal(
        job.late.read("job string, watermark timestamp").select(
            "seq", "job", "watermark", "body"
        ),
        late_rows,
    )
    status_by_seq = {
        seq: status
        for seq, status, *_ in to_tuples(run_reference_sql("json_decode", odd_dir))
    }
    rejected_rows = [
        (seq, status_by_seq[seq], body)
        for seq, body in to_tuples(input_df.select("seq", "body"))
        if status_by_seq[seq] != "ok"
    ]
    assert_rows_equal(
        job.appended("quarantine", "seq bigint, reason string, body string"),
        rejected_rows,
    )
    total_counted = sum(row.alarm_count for row in job.result().collect())
    assert (
        late_rows
        and rejected_rows
        and total_counted + len(late_rows) + len(rejected_rows) == input_df.count()
    )


def test_checkpoint_resume_is_independent_of_stop_points(spark, odd_dir):
    assert_matches_sql_definition(
        checkpoint_resume(spark, odd_dir, stops=3), "checkpoint_resume", odd_dir
    )


def test_alert_chain_recovers_after_all_stages_are_stopped_mid_run(
    spark, sample_dir, tmp_path
):
    session = spark.newSession()
    replay = ReplaySource(
        ALARM_FILES.read(session, sample_dir).selectExpr("*", "file_id AS seq"),
        f"{tmp_path}/input",
        2,
    )
    replay.deliver(0)
    chain = AlertChain(session, str(tmp_path))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(chain.follow, replay.feed(), timedelta(seconds=1))
        while not future.done() and chain.counters[0].results.last_seq() is None:
            time.sleep(0.1)
        for query in session.streams.active:
            query.stop()
    replay.deliver(1)
    findings_df = AlertChain(session, str(tmp_path)).drain(replay.feed(), flush=True)
    assert_matches_sql_definition(findings_df, "live_alert_chain", sample_dir)
    assert_rows_equal(
        chain.notifier.target.read().select("body"),
        to_tuples(chain.counters[0].results.read().select("body")),
    )


def test_analysis_reads_history_stored_after_job_creation(spark, tmp_path):
    data_dir = write_tables(tmp_path, stored_results=[result(1, 0, 4)])
    job = OnDemandAnalysisJob(spark, None, table_history(spark, data_dir))
    write_tables(
        tmp_path,
        stored_results=[result(1, 0, 4), result(2, 0, 7)],
        result_messages=[make_result_message(1, 0, 6)],
    )
    assert_rows_equal(job.run_on(data_dir).select("alarm_count"), [(7,)])


def test_failure_between_sink_writes_causes_no_data_loss_or_duplicates(
    spark, odd_dir, tmp_path
):
    class FailingStoreJob(ResultTeeJob):
        def append(self, df, table, batch_id):
            raise OSError("the store is down")

    stream = RESULT_MESSAGES.stream(spark, odd_dir)
    failing_job = FailingStoreJob(spark, str(tmp_path))
    with pytest.raises(StreamingQueryException, match="the store is down"):
        failing_job.drain(stream)
    assert {row.output_name for row in failing_job.result().collect()} == {"notify"}
    assert_matches_sql_definition(
        ResultTeeJob(spark, str(tmp_path)).run(stream), "result_tee", odd_dir
    )


def test_last_message_per_processing_time_window_contains_total_count(
    spark, odd_dir, tmp_path
):
    input_df = ALARM_MESSAGES.read(spark, odd_dir)
    job = run_in_slices(
        input_df,
        tmp_path,
        lambda output_dir: ProcessingTimeJob(spark, output_dir, clock="received_at"),
    )
    published_df = messages.decode_results(job.results.read()).orderBy("seq")
    channel_by_kind = {kind.name: kind.channel for kind in KINDS}
    rows = to_tuples(
        published_df.select("kind", "window_start", "window_end", *KEY, "alarm_count")
    )
    latest_counts = {
        (channel_by_kind[kind], *window): count for kind, *window, count in rows
    }
    assert max(Counter(rows).values()) == 1
    assert_rows_equal(
        run_reference_sql("processing_time_count", odd_dir),
        [(*window, count) for window, count in latest_counts.items()],
    )


def test_wall_clock_closes_window_once_on_idle_channel(spark, tmp_path):
    job = ProcessingTimeJob(spark, str(tmp_path), size=timedelta(seconds=3))
    channel = job.channel(EQUIPMENT.channel)
    channel.publish(spark.range(2).selectExpr("id AS seq", "'{}' AS body"), "only")
    job.drain(channel.stream())
    assert job.results.read().isEmpty()
    time.sleep(3)
    for _ in range(2):
        job.drain(channel.stream())
        assert_rows_equal(
            messages.decode_results(job.results.read()).select("alarm_count"), [(2,)]
        )


def test_interrupted_flush_completes_before_new_input_is_processed(
    spark, odd_dir, tmp_path
):
    class InterruptedFlushJob(ProcessingTimeJob):
        def _complete_flush(self, step):
            pass

    replay = ReplaySource(ALARM_MESSAGES.read(spark, odd_dir), f"{tmp_path}/input", 2)
    replay.deliver(0)
    InterruptedFlushJob(spark, str(tmp_path), clock="received_at").run(replay.feed())
    replay.deliver(1)
    job = ProcessingTimeJob(spark, str(tmp_path), clock="received_at")
    job.run(replay.feed())
    assert_matches_sql_definition(
        job.run(replay.feed()), "processing_time_count", odd_dir
    )


def test_live_counts_stay_within_bounds_and_report_dropped_alarms(
    spark, odd_dir, tmp_path
):
    alarms_df = ALARMS.read(spark, odd_dir)
    job = run_in_slices(
        alarms_df, tmp_path, lambda output_dir: LiveCountJob(spark, output_dir)
    )
    counts = {row[:-1]: row[-1] for row in to_tuples(job.result())}
    bounds = {
        row[:-2]: row[-2:]
        for row in to_tuples(run_reference_sql("live_count_bounds", odd_dir))
    }
    assert counts.keys() <= bounds.keys() and min(counts.values()) >= 1
    assert all(
        low <= counts.get(window, 0) <= high for window, (low, high) in bounds.items()
    )
    expected_dropped = sum(high for _, high in bounds.values()) - sum(counts.values())
    assert job.dropped() == expected_dropped > 0

"""Tests that no input file is skipped, ordering is enforced and ordered backlogs run in bounded batches."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from mastwatch.model import EQUIPMENT
from mastwatch.sources import files
from mastwatch.sources.channels import Channel, OutOfOrderError
from mastwatch.sources.feeds import (
    BATCH_BYTES_SETTING,
    FileSpan,
    group_files_into_steps,
)
from mastwatch.sources.tables import ALARM_MESSAGES, ALARMS
from mastwatch.streaming.counting import CountingJob, RedeliverySafeJob
from mastwatch.streaming.monitoring import ThroughputJob
from mastwatch.streaming.tables import LiveCountJob
from tests.support import (
    assert_matches_sql_definition,
    assert_rows_equal,
    make_dataframe,
    make_message,
)


@pytest.fixture(scope="module")
def tiny_steps(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "1")
    return session


def messages(spark, *seqs):
    return make_dataframe(
        spark, [make_message(seq, 0) for seq in seqs], ALARM_MESSAGES.schema
    ).coalesce(1)


def test_only_overlapping_files_exceed_step_size_limit():
    spans = [
        (1, 2, "a", 4),
        (3, 4, "b", 4),
        (5, 9, "c", 4),
        (6, 7, "d", 9),
        (9, 9, "e", 1),
        (10, 11, "f", 1),
    ]
    assert group_files_into_steps([FileSpan(*span) for span in spans], 8) == [
        ["a", "b"],
        ["c", "d", "e"],
        ["f"],
    ]


@pytest.mark.parametrize("source", ["table", "channel"])
def test_file_with_old_mtime_is_processed_after_restart(spark, tmp_path, source):
    channel = Channel(spark, f"{tmp_path}/in", EQUIPMENT.channel)
    seen_paths = set()
    for seq, mtime in ((1, 1.7e9), (2, 1e9)):
        if source == "table":
            messages(spark, seq).write.parquet(
                f"{tmp_path}/in/{ALARM_MESSAGES.name}.parquet", "append"
            )
        else:
            channel.publish(messages(spark, seq), str(seq))
        for path in set((tmp_path / "in").rglob("part-*")) - seen_paths:
            os.utime(path, (mtime, mtime))
            seen_paths.add(path)
        job = ThroughputJob(spark, f"{tmp_path}/out")
        job.drain(
            job.input_from(f"{tmp_path}/in") if source == "table" else channel.feed()
        )
    assert_rows_equal(job.result().groupBy().sum("messages"), [(2,)])


@pytest.mark.parametrize("as_stream", [False, True])
def test_batch_below_high_water_mark_fails_and_reports_seq(spark, tmp_path, as_stream):
    job = CountingJob.standard(spark, str(tmp_path), EQUIPMENT)
    channel = job.channel(EQUIPMENT.channel)
    source = channel.stream() if as_stream else channel.feed()
    channel.publish(messages(spark, 5, 9), "first")
    job.drain(source)
    channel.publish(messages(spark, 7, 12), "second")
    with pytest.raises(StreamingQueryException, match="got seq 7 after seq 9"):
        job.drain(source)
    for output_path in (job.results.path, job.late.path, f"{tmp_path}/quarantine"):
        assert files.list_names(spark, output_path) == []


def test_out_of_order_publish_writes_nothing(spark, tmp_path):
    channel = Channel(spark, str(tmp_path), "any")
    channel.publish(messages(spark, -3, 8), "first", in_order=True)
    with pytest.raises(OutOfOrderError):
        channel.publish(messages(spark, 8, 9), "second", in_order=True)
    assert (channel.last_seq(), channel.read().count()) == (8, 2)
    copied_channel = Channel(spark, f"{tmp_path}/copied without its mark", "any")
    channel.read().write.parquet(f"{copied_channel.path}/all")
    assert copied_channel.last_seq() == 8


def test_ordered_backlog_commits_incrementally_and_resumes_from_failed_batch(
    tiny_steps, odd_dir, tmp_path
):
    batch_ids = []

    class FailOnceJob(CountingJob):
        def process(self, batch, batch_id, scratch):
            batch_ids.append(batch_id)
            if batch_ids == [0, 1]:
                raise OSError("the cluster is gone")
            super().process(batch, batch_id, scratch)

    equipment_df = ALARM_MESSAGES.read(tiny_steps, odd_dir).filter(
        f"channel = '{EQUIPMENT.channel}'"
    )
    log_df = equipment_df.repartitionByRange(3, "seq")
    log_df.write.partitionBy("channel").parquet(
        f"{tmp_path}/my data/{ALARM_MESSAGES.name}.parquet"
    )
    with pytest.raises(StreamingQueryException, match="the cluster is gone"):
        FailOnceJob.standard(tiny_steps, str(tmp_path), EQUIPMENT).run_on(
            f"{tmp_path}/my data"
        )
    job = FailOnceJob.standard(tiny_steps, str(tmp_path), EQUIPMENT)
    job.run_on(f"{tmp_path}/my data")
    assert batch_ids == [0, 1, 1, 2]
    assert_matches_sql_definition(job.published(), "equipment_failed_count", odd_dir)


def test_live_count_state_stays_small_while_processing_backlog(
    tiny_steps, sample_dir, tmp_path
):
    ALARMS.read(tiny_steps, sample_dir).repartitionByRange(2, "seq").write.parquet(
        f"{tmp_path}/{ALARMS.name}.parquet"
    )
    job = LiveCountJob(tiny_steps, str(tmp_path))
    window_count = job.run_on(str(tmp_path)).count()
    assert all(
        0 < job.recent.read(before=batch_id).count() < window_count / 100
        for batch_id in (1, 2)
    )
    assert job.dropped() > 0


def test_deduplication_state_has_one_row_per_message_id(spark, odd_dir):
    job = RedeliverySafeJob(spark, None)
    query = job.start(job.input_from(odd_dir))
    query.awaitTermination()
    distinct_ids_df = (
        ALARM_MESSAGES.read(spark, odd_dir)
        .filter(job.wanted())
        .select("channel", "message_id")
        .dropna()
        .distinct()
    )
    assert query.lastProgress.stateOperators[0].numRowsTotal == distinct_ids_df.count()

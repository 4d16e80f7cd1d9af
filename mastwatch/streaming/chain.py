"""The streaming pipeline from CSV uploads to findings, where each stage reads the previous stage's output.

    uploads -> input channels -> counting jobs -> my.output   -> notify, the result store, critical.alerts
                                               -> late.events -> the store's late counts
    critical.alerts and store.changes -> findings

Each stage has its own checkpoint, so the pipeline can stop at any point and resume.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, struct, to_json

from mastwatch.functions import alarms
from mastwatch.model import KEY, KINDS, LATE_CHANNEL, RESULT_CHANNEL, RESULT_ID
from mastwatch.operators.aggregates import MAX_SEQ, Aggregate, make_merger
from mastwatch.operators.versions import newest
from mastwatch.operators.windows import aggregate_tumbling
from mastwatch.reports.results import is_finding, period_totals
from mastwatch.session import MaterializationScope, work_folder
from mastwatch.sources import messages
from mastwatch.sources.channels import Channel
from mastwatch.sources.tables import ALARM_MESSAGES, KEY_SCHEMA
from mastwatch.streaming.counting import CountingJob
from mastwatch.streaming.job import (
    MicroBatchJob,
    Source,
    StreamJob,
    finish_all,
    run_jobs_concurrently,
)
from mastwatch.streaming.loading import ForwardJob, UploadPublisherJob
from mastwatch.streaming.results import (
    CRITICAL_CHANNEL,
    NOTIFY_CHANNEL,
    MessageAlertJob,
    ResultStoreJob,
)
from mastwatch.streaming.state import MergeTable

CHANGES_CHANNEL = "store.changes"

_ALERT_KEY = ("kind", *KEY)
_ALERT_KEY_SCHEMA = f"kind string, {KEY_SCHEMA}"


def _publish_changed_keys(
    changed_df: DataFrame, channel: Channel, delivery_id: str
) -> None:
    """Publish each distinct kind and key. Call after writing to the store, so consumers see the updated data."""
    keys = make_merger(_ALERT_KEY, [MAX_SEQ])(changed_df)
    channel.publish(keys.withColumn("body", to_json(struct(*_ALERT_KEY))), delivery_id)


class ChangePublishingStoreJob(ResultStoreJob):
    """A ``ResultStoreJob`` that also publishes the keys affected by each batch to ``store.changes``."""

    def process(
        self, batch: DataFrame, batch_id: int, scope: MaterializationScope
    ) -> None:
        super().process(batch, batch_id, scope)
        _publish_changed_keys(
            messages.filter_accepted(batch),
            self.channel(CHANGES_CHANNEL),
            self.delivery(batch_id),
        )


class LateCountJob(MicroBatchJob):
    """Counts alarms from the late channel per kind, key and window, and adds the counts to the store."""

    name = "late-counts"
    reads = ALARM_MESSAGES
    any_order = True
    _COUNT = Aggregate("too_late_count")

    def __init__(self, spark: SparkSession, output: str | None):
        super().__init__(spark, output)
        schema = f"{_ALERT_KEY_SCHEMA}, window_start timestamp, too_late_count bigint"
        merge_counts = make_merger(RESULT_ID, [self._COUNT])
        self.table = MergeTable(
            spark, f"{self.output}/{self.name}", schema, merge_counts, "station_id"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        late_alarms = messages.filter_accepted(messages.decode_alarms(stream))
        return late_alarms.filter(alarms.is_countable_alarm()).withColumn(
            "kind", alarms.kind()
        )

    def process(
        self, batch: DataFrame, batch_id: int, scope: MaterializationScope
    ) -> None:
        counts = scope.cache(
            aggregate_tumbling(batch, [self._COUNT, MAX_SEQ], _ALERT_KEY)
        )
        self.table.upsert(counts, batch_id)
        _publish_changed_keys(
            counts, self.channel(CHANGES_CHANNEL), self.delivery(batch_id)
        )

    def result(self) -> DataFrame:
        return self.table.read()


class FindingsJob(MicroBatchJob):
    """Recomputes a key's findings from the current store when it alerts, and on every later change to its counts."""

    name = "live-findings"
    any_order = True
    _COUNTS = ("alarm_count", "too_late_count")

    def __init__(
        self,
        spark: SparkSession,
        output: str | None,
        store: MergeTable,
        late_counts: MergeTable,
    ):
        super().__init__(spark, output)
        self.store, self.late_counts = store, late_counts
        merge_counts = make_merger(_ALERT_KEY, [Aggregate("alerts")])
        schema = f"{_ALERT_KEY_SCHEMA}, alerts bigint"
        self.alerted = MergeTable(
            spark, f"{self.checkpoint}/alerted", schema, merge_counts, "station_id"
        )
        counts_schema = ", ".join(f"{name} bigint" for name in self._COUNTS)
        schema = f"{_ALERT_KEY_SCHEMA}, analysis string, period_start timestamp, {counts_schema}"
        keep_latest = partial(
            newest, identity=(*_ALERT_KEY, "analysis", "period_start")
        )
        self.periods = MergeTable(
            spark, f"{self.output}/{self.name}", f"{schema}, seq bigint", keep_latest
        )

    def news(self) -> DataFrame:
        """Return the job's input stream: the union of critical alerts and store changes."""
        sources = (
            self.channel(name).feed(_ALERT_KEY_SCHEMA)
            for name in (CRITICAL_CHANNEL, CHANGES_CHANNEL)
        )
        return DataFrame.union(*(source.stream(bounded=True) for source in sources))

    def process(
        self, batch: DataFrame, batch_id: int, scope: MaterializationScope
    ) -> None:
        alert_count = count_if(col("channel") == CRITICAL_CHANNEL).alias("alerts")
        affected_keys = scope.cache(batch.groupBy(*_ALERT_KEY).agg(alert_count))
        self.alerted.upsert(affected_keys.filter("alerts > 0"), batch_id)
        alerted_keys = scope.cache(
            self.alerted.lookup(affected_keys.select(*_ALERT_KEY)).select(*_ALERT_KEY)
        )
        late_counts = self.late_counts.lookup(alerted_keys).withColumn(
            "alarm_count", col("too_late_count")
        )
        windows = (
            self.store.lookup(alerted_keys)
            .unionByName(late_counts, allowMissingColumns=True)
            .fillna(0, "too_late_count")
        )
        self.periods.upsert(
            period_totals(windows, self._COUNTS).withColumn("seq", lit(batch_id)),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return the periods that currently qualify as findings, with each key's ``alerts`` count."""
        return (
            self.periods.read()
            .filter(is_finding())
            .drop("seq")
            .join(self.alerted.read(), list(_ALERT_KEY))
        )


class AlertChain:
    """Runs all pipeline stages under one ``output`` folder. ``from_folder`` is passed to ``UploadPublisherJob``."""

    def __init__(
        self, spark: SparkSession, output: str | None = None, from_folder: bool = False
    ):
        output = output or work_folder(spark)
        self.publisher = UploadPublisherJob(spark, output, from_folder)
        self.counters = [CountingJob.standard(spark, output, kind) for kind in KINDS]
        self.notifier = ForwardJob(spark, output, NOTIFY_CHANNEL, any_order=True)
        self.storer = ChangePublishingStoreJob(spark, output)
        self.backfiller = LateCountJob(spark, output)
        self.alerter = MessageAlertJob(spark, output)
        self.analyst = FindingsJob(
            spark, output, self.storer.store, self.backfiller.table
        )

    def _stages(self, uploads: Source) -> list[dict[StreamJob, Source]]:
        channel = self.publisher.channel
        consumers = dict.fromkeys(
            (self.notifier, self.storer, self.alerter), channel(RESULT_CHANNEL).feed()
        )
        return [
            {self.publisher: uploads},
            {job: channel(job.source).feed() for job in self.counters},
            {**consumers, self.backfiller: channel(LATE_CHANNEL).feed()},
            {self.analyst: self.analyst.news()},
        ]

    def drain(self, uploads: Source, flush: bool = False) -> DataFrame:
        """Run all pending input through the pipeline and return the findings. ``flush`` signals end of input."""
        for stage in self._stages(uploads):
            run_jobs_concurrently(list(stage), list(stage.values()))
            if flush:
                finish_all(list(stage))
        return self.analyst.result()

    def follow(self, uploads: Source, trigger_interval: timedelta) -> None:
        """Run all stages concurrently until one fails."""
        sources_by_job = {
            job: source
            for stage in self._stages(uploads)
            for job, source in stage.items()
        }
        run_jobs_concurrently(
            list(sources_by_job), list(sources_by_job.values()), trigger_interval
        )

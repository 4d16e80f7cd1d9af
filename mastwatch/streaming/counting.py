"""Counting jobs that read alarm messages from a channel and publish results and late alarms."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, unix_micros

from mastwatch.functions.alarms import lookup
from mastwatch.model import (
    ALARM_COLUMNS,
    KEY,
    KINDS,
    LATE_CHANNEL,
    RESULT_CHANNEL,
    WINDOW,
    AlarmKind,
)
from mastwatch.operators.aggregates import ALARM_COUNT, MAX_SEQ, VALUE_SUM, make_merger
from mastwatch.operators.firings import Windowing, get_final_results
from mastwatch.operators.watermarks import BoundedDelay, LastN
from mastwatch.operators.windows import aggregate_tumbling
from mastwatch.session import MaterializationScope, run_concurrently
from mastwatch.sources import files, messages
from mastwatch.sources.tables import ALARM_MESSAGES, ALARMS, KEY_SCHEMA, WINDOW_SCHEMA
from mastwatch.streaming.job import MicroBatchJob
from mastwatch.streaming.state import MergeTable, SnapshotStore
from mastwatch.streaming.windowed import WindowJob

_CHANNEL_WINDOW = ("channel", "window_start", "window_end", *KEY)
_CHANNEL_COUNTS_SCHEMA = (
    f"channel string, {WINDOW_SCHEMA}, {KEY_SCHEMA}, alarm_count bigint"
)


def decode_channels(stream: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Filter the stream to ``channels`` and decode their alarm messages."""
    return messages.clear_valid_bodies(
        messages.decode_alarms(stream.filter(col("channel").isin(*channels)))
    )


class PublishingJob(WindowJob):
    """Aggregates typed alarms by window and publishes JSON to a result channel and a late channel.

    ``fields`` maps aggregate names to JSON field names. Messages also include their values as typed headers.
    """

    name = "windows"

    def __init__(
        self,
        spark: SparkSession,
        output: str | None,
        spec: Windowing,
        name: str | None = None,
        fields: Mapping[str, str] | None = None,
        result_channel: str = RESULT_CHANNEL,
        late_channel: str = LATE_CHANNEL,
    ):
        super().__init__(spark, output, spec, name)
        self.fields = {
            measure: (fields or {}).get(measure, measure) for measure in spec.measures
        }
        self.results, self.late = self.channel(result_channel), self.channel(
            late_channel
        )

    def publish(self, results: DataFrame, delivery_id: str) -> None:
        body = messages.encode_window_message(self.spec.keys, self.fields).alias("body")
        headers = (
            "window_start",
            "window_end",
            *self.spec.keys,
            "firing_no",
            *self.fields,
        )
        self.results.publish(
            results.select("seq", body, lit(self.name).alias("job"), *headers),
            delivery_id,
        )

    def publish_late(self, alarms: DataFrame, delivery_id: str) -> None:
        body = messages.alarm_message().alias("body")
        self.late.publish(
            alarms.select("seq", body, lit(self.name).alias("job"), "watermark"),
            delivery_id,
        )

    def published(self) -> DataFrame:
        """Return all results this job has published to the result channel, including corrections."""
        spec = self.spec
        empty_windows = aggregate_tumbling(
            files.empty_dataframe(self.spark, ALARMS.schema), spec.parts, spec.keys
        )
        dtypes = empty_windows.select(
            "window_start", "window_end", *spec.keys, *spec.results()
        ).dtypes
        header_schema = ", ".join(
            [
                "job string",
                "firing_no bigint",
                *(f"`{name}` {dtype}" for name, dtype in dtypes),
            ]
        )
        job_results = self.results.read(header_schema).filter(col("job") == self.name)
        return job_results.select(
            "window_start", "window_end", *spec.keys, "firing_no", *spec.measures
        )

    def result(self) -> DataFrame:
        """Return the latest result for each key and window."""
        return get_final_results(
            self.published(),
            ["window_start", "window_end", *self.spec.keys],
            self.spec.measures,
        )


class CountingJob(PublishingJob):
    """A ``PublishingJob`` that reads alarm messages from the channel ``source``.

    Messages that are malformed or lack an event time are quarantined. With ``strict``, the first one fails the job.
    """

    reads = ALARM_MESSAGES

    def __init__(
        self,
        spark: SparkSession,
        output: str | None,
        source: str,
        spec: Windowing,
        name: str | None = None,
        strict: bool = False,
        **publish_options,
    ):
        super().__init__(spark, output, spec, name or source, **publish_options)
        self.source, self.strict = source, strict

    @classmethod
    def standard(
        cls, spark: SparkSession, output: str | None, kind: AlarmKind, **options
    ):
        """Create the standard job for ``kind``: counts per sensor, station and alarm in 10-minute windows."""
        spec = Windowing(LastN(kind.watermark_events))
        return cls(
            spark,
            output,
            kind.channel,
            spec,
            fields={"alarm_count": kind.count_field},
            **options,
        )

    def wanted(self) -> Column:
        return col("channel") == self.source

    def prepare(self, stream: DataFrame) -> DataFrame:
        decoded = messages.clear_valid_bodies(messages.decode_alarms(stream))
        return messages.fail_on_rejected(decoded) if self.strict else decoded

    def usable(self, batch: DataFrame) -> DataFrame:
        return messages.filter_accepted(batch).select("seq", *ALARM_COLUMNS)

    def set_aside(self, batch: DataFrame, batch_id: int) -> None:
        self.quarantine(messages.filter_rejected(batch), batch_id)


def bounded_sum_job(
    spark: SparkSession, output: str | None, bound: timedelta = timedelta(minutes=5)
) -> PublishingJob:
    """Create a job that counts and sums typed alarms per window, with a watermark delay of ``bound``."""
    return PublishingJob(
        spark,
        output,
        Windowing(BoundedDelay(bound), aggregates=(ALARM_COUNT, VALUE_SUM)),
        "window-sums",
    )


class ProcessingTimeJob(MicroBatchJob):
    """Computes the standard counts in processing-time windows, so alarms need no event time and are never late.

    A window is published when processing time passes its end. By default this is the batch start time,
    which is preserved on replay. ``clock`` names a timestamp column to use instead; if it moves back
    into a published window, that window is republished with its updated total.
    """

    name = "processing-time"
    reads = ALARM_MESSAGES
    _WELL_FORMED = (messages.OK, messages.MISSING_TIME)

    def __init__(
        self,
        spark: SparkSession,
        output: str | None,
        kinds: Sequence[AlarmKind] = KINDS,
        clock: str | None = None,
        name: str | None = None,
        size: timedelta = WINDOW,
    ):
        super().__init__(spark, output, name)
        self.kinds, self.clock, self.size, self.results = (
            kinds,
            clock,
            size,
            self.channel(RESULT_CHANNEL),
        )
        self.any_order = clock is None
        self._add_up = make_merger(_CHANNEL_WINDOW, [ALARM_COUNT, MAX_SEQ])
        schema = f"{_CHANNEL_COUNTS_SCHEMA}, seq bigint"
        self.totals = MergeTable(
            spark, f"{self.checkpoint}/totals", schema, self._add_up, "window_start"
        )
        self.open_windows = SnapshotStore(spark, f"{self.checkpoint}/windows")

    def prepare(self, stream: DataFrame) -> DataFrame:
        decoded = decode_channels(stream, [kind.channel for kind in self.kinds])
        if self.clock:
            return decoded.withColumn("clock", col(self.clock))
        # Spark runs no batch without input. One heartbeat row per trigger lets an idle channel's windows close.
        heartbeats = (
            self.spark.readStream.format("rate-micro-batch")
            .load(rowsPerBatch=1, numPartitions=1)
            .select()
        )
        return decoded.unionByName(heartbeats, allowMissingColumns=True).withColumn(
            "clock", current_timestamp()
        )

    def process(
        self, batch: DataFrame, batch_id: int, scope: MaterializationScope
    ) -> None:
        # Batches use odd state versions, reserving the following even version for a flush.
        version, batch = 2 * batch_id + 1, scope.cache(batch)
        self._complete_flush(version - 1)
        now_micros = batch.agg(F.max(unix_micros("clock"))).first()[0]
        alarms = messages.filter_accepted(batch, self._WELL_FORMED)
        windows = aggregate_tumbling(
            alarms, [ALARM_COUNT, MAX_SEQ], ["channel", *KEY], self.size, time="clock"
        )
        previous_state = self.open_windows.read(before=version)
        windows = scope.cache(
            windows
            if previous_state is None
            else self._add_up(windows.unionByName(previous_state))
        )
        is_closed = (
            lit(False)
            if now_micros is None
            else unix_micros("window_end") <= now_micros
        )
        run_concurrently(
            self.spark,
            lambda: self._publish(windows.filter(is_closed), version),
            lambda: self.totals.upsert(windows.filter(is_closed), version),
            lambda: self.open_windows.save(windows.filter(~is_closed), version),
            lambda: self.quarantine(
                messages.filter_rejected(batch, self._WELL_FORMED), batch_id
            ),
        )

    def finish(self) -> None:
        latest_version = self.open_windows.newest()
        if latest_version is not None:
            flush_version = latest_version + latest_version % 2
            self.open_windows.save(
                self.open_windows.read().filter("false"), flush_version
            )
            self._complete_flush(flush_version)

    def _complete_flush(self, version: int) -> None:
        """Complete the flush at ``version`` if it has cleared the open windows but not yet committed its totals."""
        if (
            self.open_windows.newest()
            == version
            != self.totals.newest(before=version + 1)
        ):
            closed_windows = self.open_windows.read(before=version)
            self._publish(closed_windows, version)
            self.totals.upsert(closed_windows, version)

    def _publish(self, closed_windows: DataFrame, version: int) -> None:
        if closed_windows.isEmpty():
            return
        previous_totals = self.totals.lookup(
            closed_windows.select(*_CHANNEL_WINDOW), before=version
        )
        kind_name = lookup("channel", {kind.channel: kind.name for kind in self.kinds})
        results = self._add_up(closed_windows.unionByName(previous_totals)).withColumn(
            "kind", kind_name
        )
        self.results.publish(
            results.select("seq", messages.result_message().alias("body")),
            self.delivery(version),
        )

    def result(self) -> DataFrame:
        """Return the published total for each channel, key and window."""
        return self.totals.read().drop("seq")


class RedeliverySafeJob(MicroBatchJob):
    """Counts alarms, deduplicating redelivered messages by channel and message ID with no time limit.

    The state store holds only the first ``seq`` per ID; messages without an ID are not deduplicated.
    Counts are stored in a table, where windows never expire.
    """

    name = "redelivery-safe-counts"
    reads = ALARM_MESSAGES
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        output: str | None,
        kinds: Sequence[AlarmKind] = KINDS,
    ):
        super().__init__(spark, output)
        self.kinds = kinds
        merge_counts = make_merger(_CHANNEL_WINDOW, [ALARM_COUNT])
        self.counts = MergeTable(
            spark, f"{self.output}/{self.name}", _CHANNEL_COUNTS_SCHEMA, merge_counts
        )

    def wanted(self) -> Column:
        return col("channel").isin([kind.channel for kind in self.kinds])

    def prepare(self, stream: DataFrame) -> DataFrame:
        decoded = messages.clear_valid_bodies(messages.decode_alarms(stream))
        deliveries = decoded.select(
            "channel", "message_id", "seq", "status", "body", "event_time", *KEY
        )
        messages_with_id = stream.filter("message_id IS NOT NULL")
        first_seqs = messages_with_id.groupBy("channel", "message_id").agg(
            F.min("seq").alias("first")
        )
        return deliveries.unionByName(
            first_seqs.select("first"), allowMissingColumns=True
        )

    def process(
        self, batch: DataFrame, batch_id: int, scope: MaterializationScope
    ) -> None:
        first_seqs = batch.filter("first IS NOT NULL").selectExpr("first AS seq")
        deliveries = batch.filter("first IS NULL")
        batch = deliveries.join(first_seqs, "seq", "semi").unionByName(
            deliveries.filter("message_id IS NULL")
        )
        run_concurrently(
            self.spark,
            lambda: self.counts.upsert(
                aggregate_tumbling(
                    messages.filter_accepted(batch), keys=["channel", *KEY]
                ),
                batch_id,
            ),
            lambda: self.quarantine(messages.filter_rejected(batch), batch_id),
        )

    def result(self) -> DataFrame:
        return self.counts.read()

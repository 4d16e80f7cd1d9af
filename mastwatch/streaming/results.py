"""Jobs that consume count results: storage, fan-out, and alerting on and analysis of critical results."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, max_by, when

from mastwatch.functions.times import HOUR, floor_time
from mastwatch.model import CRITICAL_COUNT, KEY, RESULT_COLUMNS, RESULT_ID
from mastwatch.operators.versions import deduplicate_stream, get_earliest_records
from mastwatch.reports.results import analyze_history
from mastwatch.session import MaterializationScope, run_concurrently
from mastwatch.sources import messages
from mastwatch.sources.tables import (
    KEY_SCHEMA,
    RESULT_MESSAGES,
    RESULT_SCHEMA,
    STORED_RESULTS,
)
from mastwatch.streaming.job import MicroBatchJob
from mastwatch.streaming.state import MergeTable

CRITICAL_CHANNEL = "critical.alerts"
NOTIFY_CHANNEL = "notify"

# Returns the current stored results for a DataFrame of kind and key columns.
HistoryLoader = Callable[[DataFrame], DataFrame]


def _keep_latest(versions: DataFrame) -> DataFrame:
    """Keep the latest version of each result, preferring messages over loaded rows, then the highest ``seq``."""
    latest_cols = (
        coalesce(max_by(name, "message_seq"), max_by(name, "loaded_seq")).alias(name)
        for name in ("window_end", "alarm_count")
    )
    return versions.groupBy(*RESULT_ID).agg(
        *latest_cols, *(F.max(c).alias(c) for c in ("loaded_seq", "message_seq"))
    )


class ResultStoreJob(MicroBatchJob):
    """Upserts result messages into the store that batch jobs read for each window's latest count."""

    name = "result-store"
    reads = RESULT_MESSAGES
    any_order = True

    def __init__(self, spark: SparkSession, output: str | None):
        super().__init__(spark, output)
        schema = f"{RESULT_SCHEMA}, loaded_seq bigint, message_seq bigint"
        self.store = MergeTable(
            spark, f"{self.output}/{self.name}", schema, _keep_latest, "station_id"
        )

    def load(self, stored_results: DataFrame) -> ResultStoreJob:
        """Bootstrap the store from historical results, before processing any messages. Repeat calls are no-ops."""
        self.store.upsert(
            stored_results.selectExpr("*", "seq AS loaded_seq", "NULL AS message_seq"),
            version=0,
        )
        return self

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return messages.clear_valid_bodies(messages.decode_results(stream_df))

    def process(
        self, batch_df: DataFrame, batch_id: int, scope: MaterializationScope
    ) -> None:
        batch_df = scope.cache(batch_df)
        results_df = messages.filter_accepted(batch_df).selectExpr(
            "*", "NULL AS loaded_seq", "seq AS message_seq"
        )
        run_concurrently(
            self.spark,
            lambda: self.store.upsert(results_df, version=batch_id + 1),
            lambda: self.quarantine(messages.filter_rejected(batch_df), batch_id),
        )

    def for_reports(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the stored results in the schema that reports expect, optionally filtered to ``keys_df``."""
        stored_df = self.store.read() if keys_df is None else self.store.lookup(keys_df)
        return stored_df.selectExpr(
            "coalesce(message_seq, loaded_seq) AS seq", *RESULT_COLUMNS
        )

    def result(self) -> DataFrame:
        """Return each stored result with its ``origin``: ``kept`` as loaded, ``inserted``, or ``updated``."""
        origin = (
            when(isnull("message_seq"), "kept")
            .when(isnull("loaded_seq"), "inserted")
            .otherwise("updated")
        )
        return self.store.read().select(*RESULT_COLUMNS, origin.alias("origin"))


class ResultTeeJob(MicroBatchJob):
    """Fans out each result to the customer's channel as JSON and to a table as a typed row."""

    name = "result-tee"
    reads = RESULT_MESSAGES
    any_order = True

    def __init__(
        self,
        spark: SparkSession,
        output: str | None,
        channel: str = NOTIFY_CHANNEL,
        table: str = "store",
    ):
        super().__init__(spark, output)
        self.notify = self.channel(channel)
        self.table = table

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return messages.clear_valid_bodies(messages.decode_results(stream_df))

    def process(
        self, batch_df: DataFrame, batch_id: int, scope: MaterializationScope
    ) -> None:
        batch_df = scope.cache(batch_df)
        results_df = messages.filter_accepted(batch_df).select("seq", *RESULT_COLUMNS)
        encoded_df = results_df.select("seq", messages.result_message().alias("body"))
        run_concurrently(
            self.spark,
            lambda: self.notify.publish(encoded_df, self.delivery(batch_id)),
            lambda: self.append(results_df, self.table, batch_id),
            lambda: self.quarantine(messages.filter_rejected(batch_df), batch_id),
        )

    def result(self) -> DataFrame:
        """Return the union of both outputs, labeled by ``output_name``."""
        channel_df = messages.decode_results(self.notify.read()).withColumnRenamed(
            "channel", "output_name"
        )
        table_df = self.appended(self.table, f"seq bigint, {RESULT_SCHEMA}").withColumn(
            "output_name", lit(self.table)
        )
        columns = ("output_name", "seq", *RESULT_COLUMNS)
        return channel_df.select(*columns).union(table_df.select(*columns))


class CriticalAlertJob(MicroBatchJob):
    """Publishes only the first result above ``threshold`` for each kind, key and ``cooldown`` bucket.

    A state table tracks the buckets that have already alerted. Each batch reads only the hours it touches.
    """

    name = "critical-alerts"
    reads = STORED_RESULTS
    _BUCKET = ("kind", *KEY, "bucket_start")

    def __init__(
        self,
        spark: SparkSession,
        output: str | None,
        threshold: int = CRITICAL_COUNT,
        cooldown: timedelta = HOUR,
    ):
        super().__init__(spark, output)
        self.limit, self.cooldown, self.alerts = (
            threshold,
            cooldown,
            self.channel(CRITICAL_CHANNEL),
        )
        schema = f"kind string, {KEY_SCHEMA}, bucket_start timestamp"
        self.alerted = MergeTable(
            spark,
            f"{self.checkpoint}/alerted",
            schema,
            DataFrame.distinct,
            "bucket_start",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        bucket_start = floor_time("window_start", self.cooldown).alias("bucket_start")
        return stream_df.filter(col("alarm_count") > self.limit).select(
            "seq", *RESULT_COLUMNS, bucket_start
        )

    def process(
        self, batch_df: DataFrame, batch_id: int, scope: MaterializationScope
    ) -> None:
        candidates_df = scope.cache(get_earliest_records(batch_df, self._BUCKET))
        alerted_df = self.alerted.lookup(
            candidates_df.select(*self._BUCKET), before=batch_id
        )
        new_df = scope.cache(candidates_df.join(alerted_df, list(self._BUCKET), "anti"))
        run_concurrently(
            self.spark,
            lambda: self.alerts.publish(
                new_df.withColumn("body", messages.result_message()),
                self.delivery(batch_id),
            ),
            lambda: self.alerted.upsert(new_df, batch_id),
        )

    def result(self) -> DataFrame:
        alerts_df = self.alerts.read(f"{RESULT_SCHEMA}, bucket_start timestamp")
        return alerts_df.select(*self._BUCKET, "seq", "window_start", "alarm_count")


class MessageAlertJob(CriticalAlertJob):
    """Publishes critical alerts from the result channel.

    The channel has multiple producers, so the first critical result to arrive triggers the alert.
    """

    name = "critical-result-alerts"
    reads = RESULT_MESSAGES
    any_order = True

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return super().prepare(
            messages.filter_accepted(messages.decode_results(stream_df))
        )


def table_history(spark: SparkSession, data_dir: str) -> HistoryLoader:
    """Return a loader for the stored results in ``data_dir``.

    Each call refreshes the file listing and scans only the ``station_id`` range of the requested keys.
    """

    def load_history(keys_df: DataFrame) -> DataFrame:
        station_filter = col("station_id").between(
            *keys_df.agg(F.min("station_id"), F.max("station_id")).first()
        )
        return (
            STORED_RESULTS.read(spark, data_dir)
            .filter(station_filter)
            .join(keys_df, keys_df.columns, "semi")
        )

    return load_history


class OnDemandAnalysisJob(MicroBatchJob):
    """Runs the batch analysis for a kind and key over its ``history`` when its first critical result arrives.

    The state holds one entry per alerted kind and key. By default, history is read from the result store
    in the same output folder, which is clustered by station.
    """

    name = "findings"
    reads = RESULT_MESSAGES
    any_order = True
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        output: str | None,
        history: HistoryLoader | None = None,
        threshold: int = CRITICAL_COUNT,
    ):
        super().__init__(spark, output)
        self.history = history or ResultStoreJob(spark, self.output).for_reports
        self.limit = threshold

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        alerts_df = messages.filter_accepted(messages.decode_results(stream_df)).filter(
            col("alarm_count") > self.limit
        )
        # Unlike dropDuplicates, an aggregation reduces a hot key's alerts before the shuffle.
        return deduplicate_stream(alerts_df.select("kind", *KEY, "seq"), ["kind", *KEY])

    def process(
        self, batch_df: DataFrame, batch_id: int, scope: MaterializationScope
    ) -> None:
        self.append(
            analyze_history(self.history(batch_df.select("kind", *KEY))),
            self.name,
            batch_id,
        )

    def result(self) -> DataFrame:
        schema = f"kind string, {KEY_SCHEMA}, analysis string, period_start timestamp, alarm_count bigint"
        return self.appended(self.name, schema)

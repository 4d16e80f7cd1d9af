"""Multi-tenant streaming jobs that route and isolate alarms by exchange."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit
from pyspark.sql.streaming import DataStreamWriter

from mastwatch.model import ALARM_COLUMNS, KINDS
from mastwatch.operators.aggregates import Aggregate, make_merger
from mastwatch.operators.firings import Windowing
from mastwatch.operators.routing import route_alarms, route_with_fallback
from mastwatch.operators.watermarks import LastN
from mastwatch.operators.windows import with_window_end
from mastwatch.session import MaterializationScope
from mastwatch.sources import files
from mastwatch.sources.messages import alarm_message
from mastwatch.sources.tables import KEY_SCHEMA
from mastwatch.streaming.job import FolderSinkJob, Source
from mastwatch.streaming.windowed import WindowJob

DEFAULT_WATERMARK_EVENTS = 5


class TenantCountingJob(WindowJob):
    """Routes and counts alarms for all tenants in a single query.

    Each exchange and channel has its own watermark and, within each delivery, its own output partition:
    ``tenant-results/delivery=.../for_exchange=.../for_channel=...``. Too-late alarms, and those without an event time
    or a binding, are written to per-tenant partitions. A single rename publishes a delivery for all tenants.
    """

    name = "tenant-counts"

    def __init__(self, spark: SparkSession, output: str | None, bindings: DataFrame):
        watermark_rule = LastN(
            DEFAULT_WATERMARK_EVENTS,
            "channel",
            {kind.channel: kind.watermark_events for kind in KINDS},
        )
        super().__init__(
            spark, output, Windowing(watermark_rule, streams=("exchange", "channel"))
        )
        self.bindings = bindings

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("seq", "exchange", *ALARM_COLUMNS)

    def process(
        self, batch_df: DataFrame, batch_id: int, scope: MaterializationScope
    ) -> None:
        super().process(
            route_alarms(batch_df, self.bindings).drop("routing_key"), batch_id, scope
        )

    def usable(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.filter("channel IS NOT NULL AND event_time IS NOT NULL")

    def set_aside(self, batch_df: DataFrame, batch_id: int) -> None:
        reason = expr(
            "CASE WHEN channel IS NULL THEN 'unrouted' WHEN event_time IS NULL THEN 'missing_time' END"
        )
        rejected_df = batch_df.withColumn("reason", reason).filter("reason IS NOT NULL")
        self._write(
            rejected_df, "tenant-quarantine", ["exchange"], self.delivery(batch_id)
        )

    def publish(self, results_df: DataFrame, delivery_id: str) -> None:
        self._write(results_df, "tenant-results", ["exchange", "channel"], delivery_id)

    def publish_late(self, late_df: DataFrame, delivery_id: str) -> None:
        self._write(late_df, "tenant-late", ["exchange"], delivery_id)

    def _write(
        self, df: DataFrame, table: str, partition_keys: list[str], delivery_id: str
    ) -> None:
        # Rebalancing writes a single file for a small tenant and spreads a large tenant across many tasks.
        partition_cols = {f"for_{key}": col(key) for key in partition_keys}
        rebalanced_df = df.hint("rebalance", *partition_keys).withColumns(
            partition_cols
        )
        files.append_once(
            rebalanced_df,
            f"{self.output}/{table}",
            f"delivery={delivery_id}",
            list(partition_cols),
        )

    def result(self) -> DataFrame:
        """Return the final ``alarm_count`` and the ``too_late_count`` per tenant, channel, key and window."""
        window_schema = (
            f"exchange string, channel string, window_start timestamp, {KEY_SCHEMA}"
        )
        counts_df = self.appended(
            "tenant-results", f"{window_schema}, alarm_count bigint"
        )
        late_df = self.appended("tenant-late", window_schema).withColumn(
            "too_late_count", lit(1)
        )
        merge_totals = make_merger(
            self.spec.window_id,
            [Aggregate("alarm_count", "max"), Aggregate("too_late_count")],
        )
        return with_window_end(
            merge_totals(
                counts_df.unionByName(late_df, allowMissingColumns=True)
            ).fillna(0)
        )


class RoutedSinkJob(FolderSinkJob):
    """Writes each alarm as JSON, partitioned by exchange and channel, with ``unrouted`` as the fallback."""

    name = "routed"

    def __init__(self, spark: SparkSession, output: str | None, bindings: DataFrame):
        super().__init__(spark, output)
        self.bindings, self.path = bindings, f"{self.output}/{self.name}"

    def writer(self, source: Source) -> DataStreamWriter:
        routed_df = route_with_fallback(self.stream_of(source), self.bindings)
        body = alarm_message().alias("body")
        return self.to_folders(
            routed_df, ["exchange", "channel"], "seq", "received_at", "station_id", body
        )

    def written(self) -> DataFrame:
        schema = "seq bigint, received_at timestamp, station_id bigint, body string, exchange string, channel string"
        # Spark reads an empty partition value back as null.
        return (
            self.spark.read.schema(schema)
            .parquet(self.path)
            .fillna("", ["exchange", "channel"])
        )

    def result(self) -> DataFrame:
        """Summarize the records written to each exchange and channel."""
        return (
            self.written()
            .groupBy("exchange", "channel")
            .agg(
                count("*").alias("records"),
                count_distinct("station_id").alias("stations"),
                F.min("seq").alias("first_seq"),
                F.max("seq").alias("last_seq"),
            )
        )

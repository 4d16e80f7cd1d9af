"""Streaming jobs that incrementally maintain a result table.

When late rows must never be dropped, windows never expire, and a state store would only grow into
a second copy of the table. Those jobs are therefore stateless: each micro-batch is aggregated
independently and upserted into the table.
"""

from __future__ import annotations

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, unix_micros, when

from mastwatch.functions.alarms import breach_side, is_failure, is_grid_reading
from mastwatch.functions.times import HOUR, floor_time, to_micros
from mastwatch.model import KEY, LATENESS, WINDOW
from mastwatch.operators.aggregates import (
    ALARM_COUNT,
    Aggregate,
    to_partials,
    make_merger,
)
from mastwatch.operators.windows import (
    build_partial_bursts,
    merge_bursts,
    aggregate_tumbling,
    with_window_end,
)
from mastwatch.session import MaterializationScope, run_concurrently
from mastwatch.sources.tables import KEY_SCHEMA
from mastwatch.streaming.job import MicroBatchJob
from mastwatch.streaming.state import MergeTable, SnapshotStore


class TableJob(MicroBatchJob):
    """Upserts every micro-batch into the table ``output/name``, whose columns are given by ``schema``."""

    schema: str
    any_order = True

    def __init__(self, spark: SparkSession, output: str | None):
        super().__init__(spark, output)
        self.table = MergeTable(
            spark, f"{self.output}/{self.name}", self.schema, self.merge
        )

    @abstractmethod
    def merge(self, df: DataFrame) -> DataFrame:
        """Reduce rows of the table to one per key."""

    def process(
        self, batch_df: DataFrame, batch_id: int, scope: MaterializationScope
    ) -> None:
        self.table.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class HourlyBreachJob(TableJob):
    """Computes the count and mean voltage of low and high grid voltage breaches per station and hour."""

    name = "hourly-breaches"
    schema = (
        "window_start timestamp, station_id bigint, "
        "low_count bigint, high_count bigint, low_sum double, high_sum double"
    )
    _TOTALS = [
        Aggregate(f"{side}_{function}", function, f"if(side = '{side}', value, NULL)")
        for function in ("count", "sum")
        for side in ("low", "high")
    ]

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        breaches_df = (
            stream_df.filter(is_grid_reading())
            .withColumn("side", breach_side())
            .filter("side IS NOT NULL")
        )
        return to_partials(
            breaches_df,
            [floor_time("event_time", HOUR).alias("window_start"), "station_id"],
            self._TOTALS,
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return make_merger(["window_start", "station_id"], self._TOTALS)(df)

    def result(self) -> DataFrame:
        mean_exprs = (
            "try_divide(low_sum, low_count) AS low_mean",
            "try_divide(high_sum, high_count) AS high_mean",
        )
        hourly_df = self.table.read().selectExpr(
            "window_start", "station_id", "low_count", "high_count", *mean_exprs
        )
        return with_window_end(hourly_df, HOUR)


class IngestionTimeJob(TableJob):
    """Counts alarms per window, falling back to ingestion time when the event time is missing."""

    name = "ingestion-time-counts"
    schema = f"window_start timestamp, {KEY_SCHEMA}, alarm_count bigint, stamped_count bigint"
    _TOTALS = (
        ALARM_COUNT,
        Aggregate("stamped_count", "sum", "bigint(event_time IS NULL)"),
    )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        window_start = floor_time(coalesce("event_time", "received_at"), WINDOW).alias(
            "window_start"
        )
        return to_partials(stream_df, [window_start, *KEY], self._TOTALS)

    def merge(self, df: DataFrame) -> DataFrame:
        return make_merger(["window_start", *KEY], self._TOTALS)(df)

    def result(self) -> DataFrame:
        return with_window_end(self.table.read())


class FailureBurstJob(TableJob):
    """Sessionizes each station's failures into bursts. A late failure extends or merges bursts, replacing them."""

    name = "failure-bursts"
    schema = "station_id bigint, burst_start timestamp, burst_end timestamp, events bigint, members array<int>"

    def __init__(
        self,
        spark: SparkSession,
        output: str | None,
        gap: timedelta = timedelta(minutes=10),
    ):
        super().__init__(spark, output)
        self.gap = gap

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(is_failure()).select(
            "station_id", "datapoint_id", "event_time"
        )

    def process(
        self, batch_df: DataFrame, batch_id: int, scope: MaterializationScope
    ) -> None:
        self.table.upsert(
            build_partial_bursts(batch_df, ["station_id"], "datapoint_id", self.gap),
            batch_id,
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return merge_bursts(df, ["station_id"], self.gap)

    def result(self) -> DataFrame:
        count_exprs = ("events AS failures", "bigint(size(members)) AS sensors")
        return self.table.read().selectExpr(
            "station_id", "burst_start", "burst_end", *count_exprs
        )


class AlarmStateJob(TableJob):
    """Tracks active alarms by keeping the latest alarm per key by event time, regardless of arrival order."""

    name = "alarm-state"
    schema = f"{KEY_SCHEMA}, seq bigint, event_time timestamp, is_active boolean, last_active_time timestamp"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        last_active = "if(is_active, event_time, NULL) AS last_active_time"
        return stream_df.filter("event_time IS NOT NULL").selectExpr(
            *KEY, "seq", "event_time", "is_active", last_active
        )

    def merge(self, df: DataFrame) -> DataFrame:
        latest = F.max(struct("event_time", "seq", "is_active")).alias("latest")
        states_df = df.groupBy(*KEY).agg(
            latest, F.max("last_active_time").alias("last_active_time")
        )
        return states_df.select(*KEY, "latest.*", "last_active_time")


class LiveCountJob(TableJob):
    """Computes live window counts at minimal cost: one aggregation per batch, and state for recent windows only.

    The watermark is the maximum event time of previous batches. Some alarms that the exact jobs
    classify as too late are therefore still counted, but no alarm they count is dropped. Spark's built-in
    watermark would keep every window of a batch in state until the next batch, and does not count dropped rows.
    """

    name = "live-counts"
    any_order = False
    schema = f"window_start timestamp, {KEY_SCHEMA}, alarm_count bigint"
    _TOTALS = (ALARM_COUNT, Aggregate("latest", "max", "unix_micros(event_time)"))
    _DROPPED = "live-counts-dropped"

    def __init__(
        self,
        spark: SparkSession,
        output: str | None,
        allowed_lateness: timedelta = LATENESS,
    ):
        super().__init__(spark, output)
        self.slack, self.recent = allowed_lateness, SnapshotStore(
            spark, f"{self.checkpoint}/windows"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter("event_time IS NOT NULL").select(
            "seq", "event_time", *KEY
        )

    def _is_expired(self, windows_df: DataFrame) -> Column:
        """Return a predicate for windows that have expired as of the latest event time in ``windows_df``."""
        watermark = windows_df.agg(F.max("latest")).first()[0]
        return lit(watermark is not None) & (
            unix_micros("window_start") + to_micros(WINDOW + self.slack) <= watermark
        )

    def process(
        self, batch_df: DataFrame, batch_id: int, scope: MaterializationScope
    ) -> None:
        new_df = scope.cache(
            aggregate_tumbling(batch_df, self._TOTALS).drop("window_end")
        )
        recent_df = self.recent.read(before=batch_id) or new_df.filter("false")
        is_dropped = self._is_expired(recent_df)
        windows_df = scope.cache(
            make_merger(["window_start", *KEY], self._TOTALS)(
                new_df.filter(~is_dropped).union(recent_df)
            )
        )
        dropped_count = F.sum(when(is_dropped, col("alarm_count"))).alias("dropped")
        metrics_df = new_df.agg(F.sum("alarm_count").alias("timed"), dropped_count)
        run_concurrently(
            self.spark,
            lambda: self.table.upsert(windows_df, batch_id),
            lambda: self.recent.save(
                windows_df.filter(~self._is_expired(windows_df)), batch_id
            ),
            lambda: self.append(
                metrics_df.fillna(0).withColumn("batch_id", lit(batch_id)),
                self._DROPPED,
                batch_id,
            ),
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy("window_start", *KEY).agg(
            F.max("alarm_count").alias("alarm_count")
        )

    def result(self) -> DataFrame:
        return with_window_end(self.table.read())

    def dropped(self) -> int:
        """Return the number of alarms dropped as late. Each batch appends its count to a table as it runs."""
        return (
            self.appended(self._DROPPED, "dropped bigint")
            .agg(F.sum("dropped"))
            .first()[0]
            or 0
        )

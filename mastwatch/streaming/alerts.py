"""Streaming alert jobs for alarm bursts, value changes, and equipment failures after a grid breach."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from mastwatch.functions.alarms import breach_side, is_finite
from mastwatch.functions.times import HOUR, MINUTE, floor_time
from mastwatch.model import (
    CRITICAL_COUNT,
    DELTA_THRESHOLD,
    EQUIPMENT,
    GRID,
    KEY,
    WINDOW,
    AlarmKind,
)
from mastwatch.operators import anchors
from mastwatch.operators.aggregates import ALARM_COUNT, MAX_SEQ, Aggregate, make_merger
from mastwatch.operators.firings import Windowing
from mastwatch.operators.selection import as_of_join
from mastwatch.operators.versions import newest
from mastwatch.operators.watermarks import TOO_LATE, BoundedDelay
from mastwatch.operators.windows import (
    merge_panes,
    explode_time_steps,
    aggregate_tumbling,
)
from mastwatch.session import MaterializationScope, run_concurrently
from mastwatch.sources import messages
from mastwatch.sources.tables import ALARM_MESSAGES, KEY_SCHEMA, WINDOW_SCHEMA
from mastwatch.streaming.counting import decode_channels
from mastwatch.streaming.job import MicroBatchJob
from mastwatch.streaming.state import MergeTable, SnapshotStore
from mastwatch.streaming.windowed import WatermarkedJob

BURST_CHANNEL = "burst.alerts"


class SlidingAlertJob(MicroBatchJob):
    """Publishes an alert whenever a sliding window's updated count exceeds ``limit``, regardless of lateness.

    State holds only counts per pane (one slide interval). Each batch looks up the panes around those
    it updates and recomputes the affected windows.
    """

    name = "sliding-alerts"
    reads = ALARM_MESSAGES
    any_order = True

    def __init__(
        self,
        spark: SparkSession,
        output: str | None,
        kind: AlarmKind = EQUIPMENT,
        size: timedelta = WINDOW,
        slide: timedelta = MINUTE,
        limit: int = CRITICAL_COUNT,
    ):
        super().__init__(spark, output)
        self.kind = kind
        self.size = size
        self.slide = slide
        self.limit = limit
        self.alerts = self.channel(BURST_CHANNEL)
        schema = f"window_start timestamp, {KEY_SCHEMA}, alarm_count bigint"
        merge_counts = make_merger(["window_start", *KEY], [ALARM_COUNT])
        self.panes = MergeTable(
            spark, f"{self.checkpoint}/panes", schema, merge_counts, "window_start"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return decode_channels(stream, [self.kind.channel])

    def process(
        self, batch: DataFrame, batch_id: int, scope: MaterializationScope
    ) -> None:
        batch, aggregates, max_offset = (
            scope.cache(batch),
            [ALARM_COUNT, MAX_SEQ],
            self.size // self.slide - 1,
        )
        new_panes = aggregate_tumbling(
            messages.filter_accepted(batch), aggregates, size=self.slide
        )
        pane_keys = new_panes.select(
            explode_time_steps(
                "window_start", self.slide, -max_offset, max_offset
            ).alias("window_start"),
            *KEY,
        )
        panes = new_panes.unionByName(
            self.panes.lookup(pane_keys, before=batch_id), allowMissingColumns=True
        )
        # Stored panes have no seq, so it is non-null only for windows updated by this batch.
        windows = merge_panes(panes, aggregates, KEY, self.size, self.slide)
        alerts = windows.filter(f"seq IS NOT NULL AND alarm_count > {self.limit}")
        body = messages.encode_window_message(
            KEY, {"alarm_count": self.kind.count_field}
        )
        run_concurrently(
            self.spark,
            lambda: self.alerts.publish(
                alerts.withColumn("body", body), self.delivery(batch_id)
            ),
            lambda: self.panes.upsert(new_panes, batch_id),
            lambda: self.quarantine(messages.filter_rejected(batch), batch_id),
        )

    def result(self) -> DataFrame:
        """Return the latest count for each window that triggered an alert."""
        alerts = self.alerts.read(f"{WINDOW_SCHEMA}, {KEY_SCHEMA}, alarm_count bigint")
        return alerts.groupBy("window_start", "window_end", *KEY).agg(
            F.max("alarm_count").alias("alarm_count")
        )


class DeltaTriggerJob(WatermarkedJob):
    """Appends a window's running count and sum when the delta from the last emitted value passes ``threshold``.

    Window state is retained until the watermark expires it; later rows for that window are dropped.
    """

    name = "delta-firings"

    def __init__(
        self,
        spark: SparkSession,
        output: str | None,
        threshold: float = DELTA_THRESHOLD,
        measure: str = "value",
    ):
        super().__init__(spark, output, Windowing(BoundedDelay()))
        self.threshold, self.measure = threshold, measure
        self.remembered = SnapshotStore(spark, f"{self.checkpoint}/windows")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(isnotnull("event_time") & is_finite("value")).select(
            "seq", "event_time", *KEY, "value"
        )

    def process(
        self, batch: DataFrame, batch_id: int, scope: MaterializationScope
    ) -> None:
        window_id = self.spec.window_id
        classified = self.classified(scope.cache(batch), batch_id, scope)
        accepted = classified.filter(f"status <> '{TOO_LATE}'")
        previous_state = self.remembered.read(before=batch_id)
        steps = scope.cache(
            anchors.compute_delta_steps(
                accepted, window_id, self.threshold, self.measure, previous_state
            )
        )
        unexpired_steps = self.after_batch(steps, batch_id).filter(
            ~self.spec.is_expired()
        )
        run_concurrently(
            self.spark,
            lambda: self.append(
                anchors.get_delta_firings(steps, KEY), self.name, batch_id
            ),
            lambda: self.remembered.save(
                anchors.get_delta_state(unexpired_steps, window_id), batch_id
            ),
        )

    def result(self) -> DataFrame:
        schema = f"seq bigint, window_start timestamp, {KEY_SCHEMA}, value double, alarm_count bigint, value_sum double"
        return self.appended(self.name, schema)


class BreachMatchJob(MicroBatchJob):
    """As-of joins each equipment failure to its station's latest grid breach in the preceding ``horizon``.

    Either side may arrive arbitrarily late, so both are stored in tables, keyed by station and a
    time bucket (``slot``) of length ``horizon``. A batch reads only its own and adjacent buckets: stored
    breaches for its new failures, and stored failures whose match its new breaches may supersede.
    """

    name = "breach-matches"
    reads = ALARM_MESSAGES
    any_order = True

    def __init__(
        self, spark: SparkSession, output: str | None, horizon: timedelta = HOUR
    ):
        super().__init__(spark, output)
        self.horizon = horizon
        key_columns = ["station_id", "slot", "event_time"]
        base_schema = (
            "station_id bigint, slot timestamp, event_time timestamp, seq bigint"
        )
        self.breaches = MergeTable(
            spark,
            f"{self.checkpoint}/breaches",
            f"{base_schema}, side string",
            lambda df: newest(df, key_columns),
            "slot",
        )
        self.matches = MergeTable(
            spark,
            f"{self.output}/{self.name}",
            f"{base_schema}, mark struct<event_time: timestamp, seq: bigint, side: string>",
            make_merger([*key_columns, "seq"], [Aggregate("mark", "max")]),
            "slot",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        decoded = decode_channels(stream, [EQUIPMENT.channel, GRID.channel])
        return decoded.withColumns(
            {"slot": floor_time("event_time", self.horizon), "side": breach_side()}
        )

    def _slots(self, df: DataFrame, start_offset: int, end_offset: int) -> DataFrame:
        return df.select(
            "station_id",
            explode_time_steps("slot", self.horizon, start_offset, end_offset).alias(
                "slot"
            ),
        )

    def process(
        self, batch: DataFrame, batch_id: int, scope: MaterializationScope
    ) -> None:
        batch, base_columns = scope.cache(batch), [
            "station_id",
            "slot",
            "event_time",
            "seq",
        ]
        alarms = messages.filter_accepted(batch)
        failures = alarms.filter(col("channel") == EQUIPMENT.channel).select(
            *base_columns
        )
        breaches = alarms.filter(
            (col("channel") == GRID.channel) & isnotnull("side")
        ).select(*base_columns, "side")
        stored_failures = self.matches.lookup(
            self._slots(breaches, 0, 1), before=batch_id
        )
        stored_breaches = self.breaches.lookup(
            self._slots(failures, -1, 0), before=batch_id
        )
        failures_to_rematch = stored_failures.selectExpr(
            *base_columns, "struct(mark) AS stored"
        )
        candidate_failures = scope.cache(
            failures.unionByName(failures_to_rematch, allowMissingColumns=True)
        )
        candidate_breaches = scope.cache(
            breaches.unionByName(stored_breaches).drop("slot")
        )
        needs_upsert = (
            "stored IS NULL OR greatest(mark, stored.mark) IS DISTINCT FROM stored.mark"
        )
        matched = as_of_join(
            candidate_failures, candidate_breaches, ["station_id"], self.horizon
        ).filter(needs_upsert)
        run_concurrently(
            self.spark,
            lambda: self.matches.upsert(matched, batch_id),
            lambda: self.breaches.upsert(breaches, batch_id),
            lambda: self.quarantine(messages.filter_rejected(batch), batch_id),
        )

    def result(self) -> DataFrame:
        breach_columns = (
            "mark.seq AS breach_seq",
            "mark.event_time AS breach_time",
            "mark.side AS breach_side",
        )
        return self.matches.read().selectExpr(
            "seq", "station_id", "event_time AS failure_time", *breach_columns
        )

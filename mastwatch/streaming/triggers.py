"""Streaming job with user-defined aggregates and a user-defined trigger that decides when to emit them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    max_by,
    row_number,
    struct,
    unix_seconds,
)

from mastwatch.functions.alarms import is_finite
from mastwatch.functions.times import floor_time
from mastwatch.model import ALARM_COLUMNS, KEY, WINDOW
from mastwatch.operators import delta_scan
from mastwatch.operators.aggregates import (
    Accumulator,
    Aggregate,
    to_partials,
    get_partial_aggregates,
)
from mastwatch.operators.ordered import cumulative_frame
from mastwatch.operators.versions import newest
from mastwatch.operators.windows import with_window_end
from mastwatch.session import MaterializationScope, run_concurrently
from mastwatch.sources import files, messages
from mastwatch.sources.tables import ALARM_MESSAGES, ALARMS
from mastwatch.streaming.job import MicroBatchJob
from mastwatch.streaming.state import MergeTable

# Pickle the scan module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(delta_scan)

_WINDOW_KEY = ("window_start", *KEY)


@dataclass(frozen=True)
class Trigger:
    """Emits a window's ``aggregates`` when ``delta`` between its reference alarm and a new one exceeds ``threshold``.

    The first alarm of a key and window is the initial reference; each alarm that fires replaces it.
    """

    delta: delta_scan.Delta
    threshold: float
    aggregates: Sequence[Aggregate | Accumulator]
    size: timedelta = WINDOW


class TriggerJob(MicroBatchJob):
    """Publishes a ``Trigger``'s firings for the alarms on the channel ``source`` that have a finite value.

    No alarm is treated as late, so each window's aggregates and reference alarm are stored in a table, and a batch
    reads only the hours it affects. Because ``delta`` is arbitrary, a single task sequentially scans a batch's
    alarms for each key and window. ``DeltaTriggerJob`` parallelizes that scan too, for a fixed kind of delta.
    """

    reads = ALARM_MESSAGES

    def __init__(
        self,
        spark: SparkSession,
        output: str | None,
        source: str,
        trigger: Trigger,
        channel: str,
    ):
        super().__init__(spark, output, f"trigger-{channel}")
        self.source, self.trigger, self.firings = source, trigger, self.channel(channel)
        self._parts = get_partial_aggregates(trigger.aggregates)
        self._no_windows = self._as_windows(files.empty_dataframe(spark, ALARMS.schema))
        schema = ", ".join(
            f"{name} {dtype}"
            for name, dtype in self._running(self._no_windows).drop("is_first").dtypes
        )
        keep_latest = partial(newest, identity=_WINDOW_KEY)
        self.windows = MergeTable(
            spark, f"{self.checkpoint}/windows", schema, keep_latest, "window_start"
        )

    def wanted(self) -> Column:
        return col("channel") == self.source

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return messages.clear_valid_bodies(messages.decode_alarms(stream_df))

    def _as_windows(self, alarms_df: DataFrame) -> DataFrame:
        """Convert each alarm to a single-event partial aggregate of its window."""
        window_start = floor_time("event_time", self.trigger.size).alias("window_start")
        alarm = (
            struct(*ALARM_COLUMNS)
            .withField("event_time", unix_seconds("event_time"))
            .alias("alarm")
        )
        return to_partials(alarms_df, [window_start, *KEY, "seq", alarm], self._parts)

    def _running(self, df: DataFrame) -> DataFrame:
        arrival_window = Window.partitionBy(*_WINDOW_KEY).orderBy("seq")
        running_aggs = {
            agg.name: agg.of_parts().over(cumulative_frame(arrival_window))
            for agg in self._parts
        }
        return df.withColumns(
            {**running_aggs, "is_first": row_number().over(arrival_window) == 1}
        )

    def _reported(self, scanned_df: DataFrame) -> DataFrame:
        return scanned_df.select(
            "seq",
            *_WINDOW_KEY,
            "delta",
            *(agg.result() for agg in self.trigger.aggregates),
        )

    def process(
        self, batch_df: DataFrame, batch_id: int, scope: MaterializationScope
    ) -> None:
        batch_df = scope.cache(batch_df)
        new_df = self._as_windows(
            messages.filter_accepted(batch_df).filter(is_finite("value"))
        )
        running_df = self._running(
            new_df.unionByName(
                self.windows.lookup(new_df.select(*_WINDOW_KEY), before=batch_id)
            )
        )
        scan = partial(
            delta_scan.scan, delta=self.trigger.delta, threshold=self.trigger.threshold
        )
        schema = running_df.selectExpr("*", "double(NULL) AS delta").schema
        scanned_df = scope.table(
            running_df.sortWithinPartitions(*_WINDOW_KEY, "seq").mapInArrow(
                scan, schema
            )
        )

        fired_df = with_window_end(
            self._reported(scanned_df.filter("delta IS NOT NULL")), self.trigger.size
        )
        measures = ("delta", *(agg.name for agg in self.trigger.aggregates))
        body = messages.encode_window_message(KEY, {name: name for name in measures})
        windows_df = scanned_df.groupBy(*_WINDOW_KEY).agg(
            F.max("seq").alias("seq"),
            expr(
                "max_by(alarm, if(is_first OR delta IS NOT NULL, seq, NULL)) AS alarm"
            ),
            *(max_by(agg.name, "seq").alias(agg.name) for agg in self._parts),
        )
        run_concurrently(
            self.spark,
            lambda: self.firings.publish(
                fired_df.withColumn("body", body), self.delivery(batch_id)
            ),
            lambda: self.windows.upsert(windows_df, batch_id),
            lambda: self.quarantine(messages.filter_rejected(batch_df), batch_id),
        )

    def result(self) -> DataFrame:
        """Return every firing, with the ``seq`` of the alarm that triggered it."""
        template_df = self._reported(
            self._running(self._no_windows).withColumn("delta", lit(0.0))
        )
        header_schema = ", ".join(
            f"{name} {dtype}" for name, dtype in template_df.drop("seq").dtypes
        )
        return self.firings.read(header_schema).select(*template_df.columns)

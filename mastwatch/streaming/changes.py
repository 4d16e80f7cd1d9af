"""Converts cumulative results to signed deltas for consumers that only support additive updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from mastwatch.functions.times import DAY, floor_time, utc_day
from mastwatch.model import RESULT_ID
from mastwatch.operators.aggregates import Aggregate, make_merger
from mastwatch.operators.ordered import (
    MIN_ORDER_VALUE,
    BLOCK_COLUMN,
    split_into_ordered_blocks,
)
from mastwatch.operators.versions import newest
from mastwatch.session import MaterializationScope, run_concurrently
from mastwatch.sources import messages
from mastwatch.sources.tables import KEY_SCHEMA, RESULT_MESSAGES
from mastwatch.streaming.job import MicroBatchJob
from mastwatch.streaming.state import MergeTable

_STATION_DAY = ("kind", "station_id", "day_start")
_RESULT_SCHEMA = f"seq bigint, kind string, window_start timestamp, {KEY_SCHEMA}"


def _with_day(results: DataFrame) -> DataFrame:
    return results.withColumn("day_start", floor_time("window_start", DAY))


class ChangeFeedJob(MicroBatchJob):
    """Appends each result message's count delta to a change feed and maintains daily ``totals`` per station.

    A batch reads stored counts and totals only for the hours and days it affects.
    """

    name = "result-changes"
    reads = RESULT_MESSAGES

    def __init__(self, spark: SparkSession, output: str | None):
        super().__init__(spark, output)
        schema = f"{_RESULT_SCHEMA}, alarm_count bigint"
        self.counts = MergeTable(
            spark, f"{self.checkpoint}/counts", schema, newest, "window_start"
        )
        schema = "kind string, station_id bigint, day_start timestamp, day_total bigint"
        merge_totals = make_merger(_STATION_DAY, [Aggregate("day_total", "sum")])
        self.totals = MergeTable(
            spark, f"{self.output}/daily-totals", schema, merge_totals, "day_start"
        )

    def load(self, stored_results: DataFrame) -> ChangeFeedJob:
        """Bootstrap state from a log of historical results before processing any messages. Idempotent."""
        self.counts.upsert(
            newest(stored_results).withColumn("seq", lit(MIN_ORDER_VALUE)), version=0
        )
        self.totals.upsert(
            _with_day(self.counts.read()).withColumnRenamed("alarm_count", "day_total"),
            version=0,
        )
        return self

    def prepare(self, stream: DataFrame) -> DataFrame:
        return messages.clear_valid_bodies(messages.decode_results(stream))

    def process(
        self, batch: DataFrame, batch_id: int, scope: MaterializationScope
    ) -> None:
        batch, version = scope.cache(batch), batch_id + 1
        results = messages.filter_accepted(batch).select(
            "seq", *RESULT_ID, "alarm_count", lit(True).alias("is_new")
        )
        counts = results.unionByName(
            self.counts.lookup(results.select(*RESULT_ID), version),
            allowMissingColumns=True,
        )
        with_old_count = split_into_ordered_blocks(
            counts, RESULT_ID, ["seq"], like=results
        ).last_before("alarm_count", "old_count")
        changed_df = _with_day(
            with_old_count.fillna(0, "old_count").filter(
                "is_new AND alarm_count <> old_count"
            )
        )
        changes = scope.table(
            changed_df.withColumn("count_change", expr("alarm_count - old_count")).drop(
                BLOCK_COLUMN
            )
        )
        run_concurrently(
            self.spark,
            lambda: self.append(
                self._with_day_totals(changes, version), self.name, batch_id
            ),
            lambda: self.counts.upsert(changes, version),
            lambda: self.totals.upsert(
                changes.withColumnRenamed("count_change", "day_total"), version
            ),
            lambda: self.quarantine(messages.filter_rejected(batch), batch_id),
        )

    def _with_day_totals(self, changes: DataFrame, version: int) -> DataFrame:
        totals = self.totals.lookup(changes.select(*_STATION_DAY), version)
        initial_totals = totals.selectExpr(
            *_STATION_DAY, "day_total AS count_change", f"{MIN_ORDER_VALUE}L AS seq"
        )
        by_day = split_into_ordered_blocks(
            changes.unionByName(initial_totals, allowMissingColumns=True),
            _STATION_DAY,
            ["seq"],
            like=changes,
        )
        running_totals = by_day.running(
            [Aggregate("day_total", "sum", "count_change")]
        ).filter("is_new")
        count_columns = (
            "old_count",
            col("alarm_count").alias("new_count"),
            "count_change",
        )
        return running_totals.select(
            "seq",
            *RESULT_ID,
            *count_columns,
            utc_day("day_start").alias("day"),
            "day_total",
        )

    def result(self) -> DataFrame:
        """Return the change feed, with the running total per kind, station and day after each change."""
        counts_schema = "old_count bigint, new_count bigint, count_change bigint"
        return self.appended(
            self.name, f"{_RESULT_SCHEMA}, {counts_schema}, day date, day_total bigint"
        )

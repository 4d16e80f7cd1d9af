"""Instrumented counting jobs that record per-batch metrics and an hourly audit ledger covering every message."""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    max_by,
    nullif,
    timestamp_micros,
    unix_micros,
)

from mastwatch.functions.times import HOUR, floor_time, shift_time
from mastwatch.operators.aggregates import Aggregate
from mastwatch.operators.ordered import (
    MIN_ORDER_VALUE,
    BLOCK_COLUMN,
    split_into_ordered_blocks,
)
from mastwatch.operators.watermarks import LATE_ALLOWED, ON_TIME, TOO_LATE
from mastwatch.session import MaterializationScope
from mastwatch.sources import files, messages
from mastwatch.streaming.counting import CountingJob
from mastwatch.streaming.state import MergeTable

_STATUSES = (ON_TIME, LATE_ALLOWED, TOO_LATE, messages.MISSING_TIME, messages.MALFORMED)
_AFTER_ALL = ~MIN_ORDER_VALUE


class MeteredCountingJob(CountingJob):
    """A counting job that records throughput, remaining backlog and message latency for each micro-batch.

    The backlog is measured on the ``source`` channel in the job's own output folder. Latency is measured
    from a message's arrival until all output of its batch has been published.
    """

    def process(
        self, batch_df: DataFrame, batch_id: int, scope: MaterializationScope
    ) -> None:
        start_time = time.time()
        super().process(batch_df, batch_id, scope)
        end_time = time.time()
        last_seq = batch_df.agg(F.max("seq")).first()[0]
        channel = self.channel(self.source)
        is_caught_up = channel.last_seq() in (None, last_seq)
        backlog = (
            0 if is_caught_up else channel.read().filter(col("seq") > last_seq).count()
        )
        metrics_df = batch_df.selectExpr(
            f"{batch_id}L AS batch_id",
            f"timestamp_seconds({start_time}D) AS started_at",
            f"{end_time - start_time}D AS seconds",
            "count(*) AS messages",
            f"count(*) / {end_time - start_time}D AS messages_per_second",
            f"{backlog}L AS backlog",
            f"avg({end_time}D - double(received_at)) AS mean_delay_seconds",
            f"max({end_time}D - double(received_at)) AS max_delay_seconds",
        )
        self.append(metrics_df.withColumn("job", lit(self.name)), "metrics", batch_id)

    def metrics(self) -> DataFrame:
        metrics_df = self.appended(
            "metrics",
            "job string, batch_id bigint, started_at timestamp, seconds double, messages bigint, "
            "messages_per_second double, backlog bigint, mean_delay_seconds double, max_delay_seconds double",
        )
        return metrics_df.filter(col("job") == self.name).drop("job")


def _union_all(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _merge_hours(entries: DataFrame) -> DataFrame:
    return entries.groupBy("hour_start").agg(
        *(F.sum(status).alias(status) for status in _STATUSES),
        *(
            max_by(name, "seq").alias(name)
            for name in ("seq", "watermark", "held_windows")
        ),
    )


class LedgerCountingJob(MeteredCountingJob):
    """A metered job that also keeps a ledger of message counts by status, watermark and state size per arrival hour."""

    def __init__(self, *args, **kwargs):
        super().__init__(*args, **kwargs)
        counts_ddl = ", ".join(f"{status} bigint" for status in _STATUSES)
        schema = f"hour_start timestamp, {counts_ddl}, seq bigint, watermark timestamp, held_windows bigint"
        ledger_path = files.partition_path(f"{self.output}/ledger", "job", self.name)
        self._hours = MergeTable(self.spark, ledger_path, schema, _merge_hours)

    def usable(self, batch_df: DataFrame) -> DataFrame:
        return messages.filter_accepted(batch_df).drop("channel", "message_id")

    def account(
        self,
        batch_df: DataFrame,
        classified_df: DataFrame,
        batch_id: int,
        scope: MaterializationScope,
    ) -> None:
        statuses_df = classified_df.select("seq", "received_at", "status").union(
            messages.filter_rejected(batch_df).select("seq", "received_at", "reason")
        )
        status_counts = (
            count_if(col("status") == status).alias(status) for status in _STATUSES
        )
        hour_start = floor_time("received_at", HOUR).alias("hour_start")
        hourly_df = statuses_df.groupBy(hour_start).agg(
            F.max("seq").alias("seq"), *status_counts
        )
        self._hours.upsert(
            self._with_state(hourly_df, classified_df, batch_id, scope), batch_id
        )

    def _openings(self, classified_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the opening ``seq`` and the ``expiry`` of each window held in state at any point in the batch."""
        spec = self.spec
        previous_windows_df = self.open_windows.read(before=batch_id)
        counted_df = classified_df.filter(col("status") != TOO_LATE).select(
            *spec.window_id, "seq"
        )
        if previous_windows_df is not None:
            counted_df = counted_df.union(
                previous_windows_df.select(*spec.window_id, lit(MIN_ORDER_VALUE))
            )
        windows_df = counted_df.groupBy(*spec.window_id).agg(F.min("seq").alias("seq"))
        return windows_df.select(
            "seq", shift_time("window_start", spec.size + spec.lateness).alias("expiry")
        )

    def _with_state(
        self,
        hourly_df: DataFrame,
        classified_df: DataFrame,
        batch_id: int,
        scope: MaterializationScope,
    ) -> DataFrame:
        """Add ``watermark`` and ``held_windows`` to each row of ``hourly_df``, as of just after its ``seq``.

        A watermark takes effect just after the last alarm evaluated against the previous one. ``held_windows`` is
        the difference of two running sums: windows opened up to a ``seq``, minus windows expired by its watermark.
        """
        openings_df = scope.cache(self._openings(classified_df, batch_id))
        watermark_micros = coalesce(
            unix_micros("watermark"), lit(MIN_ORDER_VALUE)
        ).alias("met")
        final_watermark_df = self.watermarks.read(before=batch_id + 1).select(
            watermark_micros, lit(_AFTER_ALL)
        )
        watermarks_df = (
            classified_df.groupBy(watermark_micros)
            .agg(F.max("seq").alias("seq"))
            .union(final_watermark_df)
        )
        events_df = _union_all(watermarks_df, openings_df, hourly_df).selectExpr(
            "*", "~seq AS backwards", "int(hour_start IS NULL) AS tie"
        )
        lookahead_aggs = [
            Aggregate("instant", "min", "met"),
            Aggregate("opened_later", "count", "expiry"),
        ]
        hourly_state_df = (
            split_into_ordered_blocks(scope.cache(events_df), [], ["backwards", "tie"])
            .running(lookahead_aggs)
            .filter("hour_start IS NOT NULL")
        )

        expiries_df = (
            openings_df.groupBy("expiry")
            .count()
            .selectExpr("unix_micros(expiry) AS instant", "-1 AS tie", "count")
        )
        timeline_df = scope.table(
            _union_all(hourly_state_df.drop(BLOCK_COLUMN), expiries_df)
        )
        cumulative_df = split_into_ordered_blocks(
            timeline_df, [], ["instant", "tie"]
        ).running([Aggregate("expired", "sum", "coalesce(count, 0)")])
        return cumulative_df.filter("hour_start IS NOT NULL").withColumns(
            {
                "watermark": timestamp_micros(nullif("instant", lit(MIN_ORDER_VALUE))),
                "held_windows": openings_df.count()
                - col("opened_later")
                - col("expired"),
            }
        )

    def ledger(self) -> DataFrame:
        total = sum(col(status) for status in _STATUSES)
        throughput_columns = (
            total.alias("messages"),
            (total / HOUR.total_seconds()).alias("per_second"),
        )
        channel = lit(self.source).alias("channel")
        return self._hours.read().select(
            channel,
            "hour_start",
            *throughput_columns,
            *_STATUSES,
            "watermark",
            "held_windows",
        )

"""Streaming jobs that monitor the platform: message throughput and per-sensor lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from mastwatch.functions.times import MINUTE, SECOND, floor_time
from mastwatch.operators.aggregates import Aggregate, to_partials, make_merger
from mastwatch.operators.firings import Windowing
from mastwatch.operators.watermarks import (
    LATE_ALLOWED,
    ON_TIME,
    TOO_LATE,
    LastN,
    Watermark,
)
from mastwatch.session import MaterializationScope
from mastwatch.sources.messages import MISSING_TIME
from mastwatch.sources.tables import ALARM_MESSAGES
from mastwatch.streaming.state import MergeTable
from mastwatch.streaming.tables import TableJob
from mastwatch.streaming.windowed import WatermarkedJob


class ThroughputJob(TableJob):
    """Counts messages per channel and minute, with the mean and peak rate per second."""

    name = "throughput"
    reads = ALARM_MESSAGES
    schema = "channel string, second timestamp, messages bigint"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            "channel",
            floor_time("received_at", SECOND).alias("second"),
            lit(1).alias("messages"),
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy("channel", "second").agg(F.sum("messages").alias("messages"))

    def result(self) -> DataFrame:
        return (
            self.table.read()
            .groupBy("channel", floor_time("second", MINUTE).alias("minute_start"))
            .agg(
                F.sum("messages").alias("messages"),
                (F.sum("messages") / MINUTE.total_seconds()).alias("per_second"),
                F.max("messages").alias("peak_per_second"),
            )
        )


class HealthJob(WatermarkedJob):
    """Counts the alarms per sensor that were on time, late, too late or missing an event time."""

    name = "sensor-health"
    _TALLIES = [
        Aggregate("records"),
        *(
            Aggregate(s, "sum", f"bigint(status = '{s}')")
            for s in (ON_TIME, LATE_ALLOWED, TOO_LATE, MISSING_TIME)
        ),
    ]

    def __init__(
        self, spark: SparkSession, output: str | None, watermark: Watermark = LastN(5)
    ):
        super().__init__(spark, output, Windowing(watermark))
        schema = ", ".join(
            ["datapoint_id int", *(f"{agg.name} bigint" for agg in self._TALLIES)]
        )
        self.table = MergeTable(
            spark,
            f"{self.output}/{self.name}",
            schema,
            make_merger(["datapoint_id"], self._TALLIES),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("seq", "datapoint_id", "event_time")

    def process(
        self, batch_df: DataFrame, batch_id: int, scope: MaterializationScope
    ) -> None:
        batch_df = scope.cache(batch_df)
        classified_df = self.classified(
            batch_df.filter("event_time IS NOT NULL"), batch_id, scope, read_once=True
        )
        missing_time_df = batch_df.filter("event_time IS NULL").select(
            "datapoint_id", lit(MISSING_TIME).alias("status")
        )
        status_df = classified_df.select("datapoint_id", "status").union(
            missing_time_df
        )
        self.table.upsert(
            to_partials(status_df, ["datapoint_id"], self._TALLIES), batch_id
        )

    def result(self) -> DataFrame:
        return self.table.read().selectExpr(
            "*", "try_divide(too_late, records - missing_time) AS too_late_share"
        )

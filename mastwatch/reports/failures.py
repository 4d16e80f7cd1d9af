"""Reports on the location, frequency and duration of failures."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    row_number,
)

from mastwatch.functions.alarms import is_failure
from mastwatch.functions.times import HOUR, SECOND, elapsed_units, week_start, utc_day
from mastwatch.model import KEY, REPEAT_FAILURES, WINDOW
from mastwatch.operators.aggregates import Aggregate
from mastwatch.operators.ordered import split_into_ordered_blocks
from mastwatch.operators.windows import aggregate_sliding


def key_summary(alarms: DataFrame) -> DataFrame:
    """Return total and active counts and the first and last event time per sensor, station and alarm."""
    return alarms.groupBy(*KEY).agg(
        count("*").alias("alarm_count"),
        count_if("is_active").alias("active_count"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )


def failure_frequency(alarms: DataFrame) -> DataFrame:
    """Compute the failure count and mean time between failures per station and sensor.

    The gaps sum to the time between the first and last failure, so no sort is needed.
    """
    mean_gap = "try_divide((unix_micros(last_failure) - unix_micros(first_failure)) / 1e6, failures - 1)"
    return (
        alarms.filter(is_failure())
        .groupBy("station_id", "datapoint_id")
        .agg(
            count("*").alias("failures"),
            F.min("event_time").alias("first_failure"),
            F.max("event_time").alias("last_failure"),
        )
        .withColumn("mean_gap_seconds", expr(mean_gap))
    )


def daily_failures(alarms: DataFrame, threshold: int = REPEAT_FAILURES) -> DataFrame:
    """Count failures per day, station and sensor, flagging counts above ``threshold`` as ``repeated``."""
    return (
        alarms.filter(is_failure())
        .groupBy(utc_day("event_time").alias("day"), "station_id", "datapoint_id")
        .agg(count("*").alias("failures"))
        .withColumn("repeated", col("failures") > threshold)
    )


def failure_alerts(
    alarms: DataFrame,
    size: timedelta = HOUR,
    slide: timedelta = WINDOW,
    min_failures: int = 5,
) -> DataFrame:
    """Return the sliding windows in which a key has at least ``min_failures`` failures."""
    return aggregate_sliding(alarms.filter(is_failure()), size, slide).filter(
        col("alarm_count") >= min_failures
    )


def top_failing_stations(alarms: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` stations by failure count per customer and week, with their share of the total.

    Each task keeps only its local top N before the ranking shuffle.
    """
    keys = ["exchange", "week_start"]
    failures = alarms.filter(is_failure()).withColumn(
        "week_start", week_start(utc_day("event_time"))
    )
    rank_window = Window.partitionBy(*keys).orderBy(desc("failures"), "station_id")
    top_stations = (
        failures.groupBy(*keys, "station_id")
        .agg(
            count("*").alias("failures"),
            count_distinct("datapoint_id").alias("sensors"),
        )
        .withColumn("station_rank", row_number().over(rank_window))
        .filter(col("station_rank") <= top_n)
    )
    totals = failures.groupBy(*keys).agg(count("*").alias("all_failures"))
    return top_stations.join(totals, keys).selectExpr(
        *keys,
        "station_rank",
        "station_id",
        "failures",
        "sensors",
        "failures / all_failures AS share",
    )


def build_episodes(alarms: DataFrame) -> DataFrame:
    """Sessionize alarms into episodes from activation to deactivation; open episodes have a null end time.

    Rows belong to the same episode if they have the same number of preceding deactivations.
    """
    events = alarms.filter("event_time IS NOT NULL").select(
        *KEY, "event_time", "seq", "is_active"
    )
    return (
        split_into_ordered_blocks(events, KEY, ["event_time", "seq"])
        .running(
            [
                Aggregate("place"),
                Aggregate("switch_offs", "sum", "bigint(NOT is_active)"),
            ]
        )
        .groupBy(*KEY, expr("switch_offs - bigint(NOT is_active)"))
        .agg(
            expr("min_by(seq, place) AS start_seq"),
            expr("min(event_time) AS start_time"),
            expr("max(if(is_active, NULL, event_time)) AS end_time"),
            expr("count_if(is_active) AS active_rows"),
        )
        .filter("active_rows > 0")
        .withColumn("duration_seconds", elapsed_units("start_time", "end_time", SECOND))
        .select(
            "start_seq",
            *KEY,
            "start_time",
            "end_time",
            "duration_seconds",
            "active_rows",
        )
    )

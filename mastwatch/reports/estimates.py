"""Approximate statistics from mergeable sketches, whose size does not grow with the number of alarms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    create_map,
    explode,
    expr,
    from_csv,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
)

from mastwatch.functions.alarms import is_finite
from mastwatch.functions.times import week_start, utc_day
from mastwatch.model import BATTERY_SENSOR, EQUIPMENT_FAILED, GRID_SENSOR, KEY
from mastwatch.reports.lateness import delay_ms
from mastwatch.sources.tables import KEY_SCHEMA

# 2**14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14
# This many counters keep the error of a frequent-items sketch below 0.035% of the total row count.
_TRACKED_KEYS = 10_000
# A single task merges all sketches of a group, so merge in two stages, starting with this many partitions at a time.
_PARTITIONS_PER_GROUP = 512


def _partition_group_id() -> Column:
    return expr(f"spark_partition_id() div {_PARTITIONS_PER_GROUP}")


def _approx_percentiles(
    df: DataFrame, count_col: str, quantiles: dict[str, float], sketch_size: int
) -> DataFrame:
    """Compute the row count and KLL sketch percentiles of ``value``, grouped by all other columns.

    The rank error is about 3 / ``sketch_size``.
    """
    keys = df.drop("value").columns
    value_type = dict(df.dtypes)["value"]
    return (
        df.withColumn("lot", _partition_group_id())
        .groupBy(*keys, "lot")
        .agg(expr(f"kll_sketch_agg_{value_type}(value, {sketch_size}) AS sketch"))
        .groupBy(*keys)
        .agg(expr(f"kll_merge_agg_{value_type}(sketch) AS sketch"))
        .selectExpr(
            *keys,
            f"kll_sketch_get_n_{value_type}(sketch) AS {count_col}",
            *(
                f"kll_sketch_get_quantile_{value_type}(sketch, {q}D) AS {name}"
                for name, q in quantiles.items()
            ),
        )
    )


def voltage_percentiles(alarms: DataFrame, sketch_size: int = 2048) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of grid and battery voltage per day, sensor and alarm."""
    is_voltage = expr(
        f"datapoint_id IN ({GRID_SENSOR}, {BATTERY_SENSOR}) AND alarm_id <> {EQUIPMENT_FAILED}"
    )
    readings = alarms.filter(is_voltage & isnotnull("event_time") & is_finite("value"))
    voltages = readings.select(
        utc_day("event_time").alias("day"), "datapoint_id", "alarm_id", "value"
    )
    return _approx_percentiles(
        voltages, "readings", {"p05": 0.05, "p50": 0.5, "p95": 0.95}, sketch_size
    )


def delay_percentiles(alarms: DataFrame, sketch_size: int = 8192) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of alarm arrival delay per sensor."""
    delays = alarms.filter("event_time IS NOT NULL").select(
        "datapoint_id", delay_ms().alias("value")
    )
    return _approx_percentiles(
        delays, "records", {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}, sketch_size
    )


def daily_station_sketches(alarms: DataFrame) -> DataFrame:
    """Compute the record count and a HyperLogLog sketch of station IDs per day and alarm."""
    return (
        alarms.filter("event_time IS NOT NULL")
        .select(
            utc_day("event_time").alias("day"),
            "alarm_id",
            "station_id",
            _partition_group_id().alias("lot"),
        )
        .groupBy("day", "alarm_id", "lot")
        .agg(
            count("*").alias("records"),
            hll_sketch_agg("station_id", _SKETCH_BITS).alias("sketch"),
        )
        .groupBy("day", "alarm_id")
        .agg(F.sum("records").alias("records"), hll_union_agg("sketch").alias("sketch"))
    )


def distinct_stations(sketches: DataFrame) -> DataFrame:
    """Estimate daily and weekly distinct station counts per alarm, using only the daily sketches."""
    periods = create_map(lit("day"), col("day"), lit("week"), week_start("day"))
    return (
        sketches.select("*", explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start", "alarm_id")
        .agg(
            F.sum("records").alias("records"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("stations"),
        )
    )


def find_heavy_hitters(alarms: DataFrame, share: float = 0.0015) -> DataFrame:
    """Find keys with more than about ``share`` of all alarms, in a single pass that shuffles only sketches."""
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {_TRACKED_KEYS}), {int(2 / share)}) AS top"
    )
    return (
        alarms.select(
            concat_ws(",", *KEY).alias("key"), _partition_group_id().alias("lot")
        )
        .groupBy("lot")
        .agg(
            count("*").alias("alarms"),
            expr(f"approx_top_k_accumulate(key, {_TRACKED_KEYS}) AS sketch"),
        )
        .groupBy(lit("all"))
        .agg(F.sum("alarms").alias("alarms"), top_k)
        .select("alarms", inline("top"))
        .filter(col("count") > share * col("alarms"))
        .select(
            from_csv("item", KEY_SCHEMA).alias("key"),
            col("count").alias("estimated_count"),
        )
        .select("key.*", "estimated_count")
    )

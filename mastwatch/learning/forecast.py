"""Forecast next week's hourly alarm volume for each counting job."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    timestamp_seconds,
    try_divide,
    weekday,
    when,
)

from mastwatch.functions.times import HOUR, WEEK, floor_time, utc_day, utc_hour
from mastwatch.model import KINDS
from mastwatch.reports.lateness import filter_counted_alarms

_DAILY_HARMONICS = 2


def hourly_volume(alarms: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return the ``actual`` alarm count per kind and hour from ``start`` to ``end``, zero-filling missing hours."""
    epoch_seconds = alarms.sparkSession.range(
        int(start.timestamp()), int(end.timestamp()), int(HOUR.total_seconds()), 1
    )
    kinds = explode(lit([kind.name for kind in KINDS])).alias("kind")
    time_spine = epoch_seconds.select(
        kinds, timestamp_seconds("id").alias("hour_start"), lit(0).alias("alarms")
    )
    alarms_in_range = filter_counted_alarms(alarms).filter(
        (col("event_time") >= start) & (col("event_time") < end)
    )
    zero_filled = time_spine.union(
        alarms_in_range.select("kind", floor_time("event_time", HOUR), lit(1))
    )
    return zero_filled.groupBy("kind", "hour_start").agg(
        F.sum("alarms").alias("actual")
    )


def forecast_week(
    alarms: DataFrame, start: datetime, history_weeks: int = 3
) -> DataFrame:
    """Return ``forecast`` and ``actual`` counts per kind and hour for the week from an hour-aligned ``start``.

    The forecast is the kind's weekday or weekend mean multiplied by its daily seasonality. Seasonality
    uses only the first Fourier harmonics, to avoid overfitting to a one-off spike. The model is fitted
    only on the weeks before ``start``, and each window partition holds one row per hour.
    """
    kind_window = Window.partitionBy("kind")
    day_type_window = Window.partitionBy("kind", "is_weekend")
    history = when(col("hour_start") < start, col("actual"))
    seasonality = lit(1.0)
    for harmonic in range(1, _DAILY_HARMONICS + 1):
        for trig_func in ("sin", "cos"):
            fourier_term = expr(f"{trig_func}({harmonic} * 2 * pi() * hour / 24)")
            coefficient = try_divide(
                2 * F.sum(history * fourier_term).over(kind_window),
                F.sum(history).over(kind_window),
            )
            seasonality += coalesce(coefficient, lit(0.0)) * fourier_term
    return (
        hourly_volume(alarms, start - history_weeks * WEEK, start + WEEK)
        .withColumns(
            {
                "hour": utc_hour("hour_start"),
                "is_weekend": weekday(utc_day("hour_start")) >= 5,
            }
        )
        .withColumn(
            "forecast",
            greatest(seasonality, lit(0.0)) * avg(history).over(day_type_window),
        )
        .filter(col("hour_start") >= start)
        .select("kind", "hour_start", "actual", "forecast")
    )

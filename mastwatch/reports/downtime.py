"""Daily station downtime, derived from the alarms that raise and clear equipment faults."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lead,
    lit,
    pmod,
    timestamp_seconds,
    unix_date,
    when,
)

from mastwatch.functions.alarms import is_failure
from mastwatch.functions.times import DAY, SECOND, utc_day
from mastwatch.operators.ordered import (
    preceding_frame,
    split_into_ordered_blocks,
    cumulative_frame,
)
from mastwatch.session import materialize

_DAY_SECONDS = DAY // SECOND
_STATION_DAY = ("station_id", "day")


def _fault_changes(alarms_df: DataFrame) -> DataFrame:
    """Compute the net ``change`` in each station's faulty sensor count per ``day`` and ``second``."""
    states_df = alarms_df.filter(is_failure()).selectExpr(
        "station_id",
        "datapoint_id",
        "unix_seconds(event_time) AS instant",
        "seq",
        "int(is_active) AS down",
    )
    lagged_df = split_into_ordered_blocks(
        states_df, ["station_id", "datapoint_id"], ["instant", "seq"]
    ).last_before("down", "was_down")
    day = utc_day(timestamp_seconds("instant")).alias("day")
    time_cols = (day, pmod("instant", lit(_DAY_SECONDS)).alias("second"))
    transitions_df = lagged_df.fillna(0, "was_down").filter("down <> was_down")
    return transitions_df.groupBy("station_id", *time_cols).agg(
        expr("sum(down - was_down) AS change")
    )


def _day_start_faults(alarms_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return each station's open fault count at the start of each reporting day, as a change at second 0."""
    # Safe to collect: the days on which alarms were received number only a few hundred per year.
    epoch_days = [
        row[0]
        for row in alarms_df.select(unix_date(utc_day("received_at")))
        .distinct()
        .collect()
    ]
    station_days_df = (
        alarms_df.select("station_id")
        .distinct()
        .withColumn("day", explode(lit(epoch_days).cast("array<int>")))
    )
    report_days_df = station_days_df.selectExpr(
        "station_id", "date_from_unix_date(day) AS day", "true AS is_reported"
    )
    open_faults = F.sum("change").over(
        preceding_frame(Window.partitionBy("station_id").orderBy("day"))
    )
    return (
        report_days_df.unionByName(changes_df, allowMissingColumns=True)
        .groupBy(*_STATION_DAY)
        .agg(F.sum("change").alias("change"), F.max("is_reported").alias("is_reported"))
        .withColumns({"change": coalesce(open_faults, lit(0)), "second": lit(0)})
        .filter("is_reported")
    )


def daily_downtime(alarms_df: DataFrame) -> DataFrame:
    """Compute downtime, outages and availability per station for each day on which any alarm was received.

    A sensor is down from an active failure alarm until its next alarm, and a station is down while any of its
    sensors is. Alarms are pre-aggregated to changes per second, so each station-day has at most 86,400 rows.
    """
    changes_df = materialize(_fault_changes(alarms_df))
    day_window = Window.partitionBy(*_STATION_DAY).orderBy("second")
    duration_seconds = lead("second", default=_DAY_SECONDS).over(day_window) - col(
        "second"
    )
    return (
        _day_start_faults(alarms_df, changes_df)
        .unionByName(changes_df, allowMissingColumns=True)
        .groupBy(*_STATION_DAY, "second")
        .agg(F.sum("change").alias("change"), F.max("is_reported").alias("is_reported"))
        .withColumn("faults", F.sum("change").over(cumulative_frame(day_window)))
        .filter("second = 0 OR (faults > 0) <> (faults - change > 0)")
        .withColumn("down", when(col("faults") > 0, duration_seconds).otherwise(0))
        .groupBy(*_STATION_DAY)
        .agg(
            F.sum("down").alias("down_seconds"),
            count_if(col("down") > 0).alias("outages"),
            F.max("down").alias("longest_seconds"),
            ((_DAY_SECONDS - F.sum("down")) / _DAY_SECONDS).alias("availability"),
            F.max("is_reported").alias("is_reported"),
        )
        .filter("is_reported")
        .drop("is_reported")
    )

"""Grid voltage breaches: when they happen, which stations share them, and how they relate to failures."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    desc,
    expr,
    floor,
    inline,
    lit,
    rank,
    sqrt,
    struct,
    try_divide,
)

from mastwatch.functions.alarms import (
    breach_side,
    grid_breach_side,
    is_failure,
    is_grid_reading,
)
from mastwatch.functions.times import HOUR, floor_time, shift_time, utc_hour
from mastwatch.operators.graphs import connected_components, link_by_overlap
from mastwatch.operators.windows import build_partial_bursts, is_burst_start
from mastwatch.session import materialize

# Six-hour parts of the UTC day, starting at midnight.
DAYPARTS = ("night", "morning", "noon", "evening")
_SIDES = ("low", "high")


def daypart_ranking(alarms: DataFrame) -> DataFrame:
    """Rank the four dayparts by breach count across all days and stations."""
    daypart_index = floor(utc_hour("event_time") / (24 // len(DAYPARTS))).alias("part")
    readings = alarms.filter(is_grid_reading()).select(
        daypart_index, breach_side().alias("side")
    )
    all_dayparts = alarms.sparkSession.range(0, len(DAYPARTS), numPartitions=1).toDF(
        "part"
    )
    return (
        readings.unionByName(all_dayparts, allowMissingColumns=True)
        .groupBy("part")
        .agg(*(count_if(col("side") == side).alias(f"{side}_count") for side in _SIDES))
        .selectExpr(f"array{DAYPARTS}[part] AS daypart", "low_count", "high_count")
        .withColumn("breaches", expr("low_count + high_count"))
        .withColumn("daypart_rank", rank().over(Window.orderBy(desc("breaches"))))
    )


def failures_after_breaches(alarms: DataFrame, horizon: timedelta = HOUR) -> DataFrame:
    """Count the failures per station that occur within ``horizon`` after a low, high or any breach.

    Events are bucketed into slots of length ``horizon``. A failure matches if and only if it is at or after
    its slot's first breach, or within ``horizon`` of the previous slot's last breach. Both sides of the join
    can therefore be pre-aggregated: breaches to two timestamps per slot, failures to a count per timestamp.
    """
    slot = floor_time("event_time", horizon)
    failures = (
        alarms.filter(is_failure())
        .groupBy("station_id", "event_time")
        .count()
        .withColumn("slot", slot)
    )
    null_ts = lit(None).cast("timestamp")
    current_slot = struct(
        slot.alias("slot"), col("event_time").alias("since"), null_ts.alias("until")
    )
    next_slot = struct(
        shift_time(slot, horizon).alias("slot"),
        null_ts.alias("since"),
        shift_time("event_time", horizon).alias("until"),
    )
    breach_bounds = (
        alarms.filter(is_grid_reading())
        .select(
            "station_id",
            breach_side().alias("side"),
            inline(array(current_slot, next_slot)),
        )
        .groupBy("station_id", "slot")
        .agg(
            *(
                expr(f"min(if(side = '{side}', since, NULL)) AS {side}_since")
                for side in _SIDES
            ),
            *(
                expr(f"max(if(side = '{side}', until, NULL)) AS {side}_until")
                for side in _SIDES
            ),
        )
    )
    conditions = {
        side: f"event_time >= {side}_since OR event_time <= {side}_until"
        for side in _SIDES
    }
    conditions["any"] = " OR ".join(conditions.values())
    return (
        failures.join(breach_bounds, ["station_id", "slot"], "left")
        .groupBy("station_id")
        .agg(
            F.sum("count").alias("failures"),
            *(
                expr(f"sum(if({condition}, count, 0)) AS after_{name}")
                for name, condition in conditions.items()
            ),
        )
        .withColumn("preceded_share", expr("after_any / failures"))
    )


def breach_failure_correlation(alarms: DataFrame) -> DataFrame:
    """Compute each station's Pearson correlation of hourly failures with hourly low and high breaches separately.

    The series cover every hour in which any station reported. Hours without events add nothing to the
    sums, so only the number of hours is needed, not a row for each station and hour.
    """
    events = alarms.filter("event_time IS NOT NULL").withColumn(
        "hour", floor_time("event_time", HOUR)
    )
    hourly_counts = events.groupBy("station_id", "hour").agg(
        *(count_if(grid_breach_side() == side).alias(side) for side in _SIDES),
        count_if(is_failure()).alias("failed"),
    )
    series = (*_SIDES, "failed")
    pairs = [*((name, name) for name in series), *((side, "failed") for side in _SIDES)]
    # Decimals keep the sums exact, so that a constant series has a variance of exactly 0.
    sums = hourly_counts.groupBy("station_id").agg(
        *(expr(f"CAST(sum({name}) AS decimal(18, 0)) AS {name}") for name in series),
        *(expr(f"sum(CAST({x} AS decimal(18, 0)) * {y}) AS {x}_{y}") for x, y in pairs),
    )

    def scaled_cov(x: str, y: str) -> Column:
        return expr(f"double(hours * {x}_{y} - {x} * {y})")

    def correlation(side: str) -> Column:
        return try_divide(
            scaled_cov(side, "failed"),
            sqrt(scaled_cov(side, side) * scaled_cov("failed", "failed")),
        )

    num_hours = events.agg(count_distinct("hour")).first()[0]
    return sums.withColumn("hours", lit(num_hours).cast("long")).select(
        "station_id",
        "hours",
        *(correlation(side).alias(f"{side}_correlation") for side in _SIDES),
    )


def outage_groups(
    alarms: DataFrame, min_shared: int = 3, gap: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Group stations with simultaneous voltage drops, which suggest a shared power supply.

    A drop starts with a low breach more than ``gap`` after the previous one. Stations with at least
    ``min_shared`` identical start times are linked by an edge, and each connected component is a group.
    """
    low_breaches = alarms.filter(is_grid_reading() & (breach_side() == "low"))
    drop_starts = materialize(
        build_partial_bursts(low_breaches, ["station_id"], "datapoint_id", gap)
        .withColumn("opens", is_burst_start(["station_id"], gap))
        .filter("opens")
        .selectExpr("station_id AS node", "burst_start AS item")
    )
    edges = materialize(link_by_overlap(drop_starts, min_shared))
    node_stats = (
        drop_starts.selectExpr(
            "node", "0L AS links", "node AS group_id", "1L AS group_size"
        )
        .unionByName(edges.drop("other"), allowMissingColumns=True)
        .unionByName(connected_components(edges), allowMissingColumns=True)
    )
    return node_stats.groupBy(col("node").alias("station_id")).agg(
        F.sum("links").alias("links"),
        F.min("group_id").alias("group_id"),
        F.max("group_size").alias("group_size"),
    )

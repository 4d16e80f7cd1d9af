"""Route alarms to channels using the bindings of their exchange.

Bindings are joined without a hint: Spark broadcasts them while they are under the broadcast
threshold, and otherwise uses a shuffle join with skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    format_string,
    lit,
    row_number,
    when,
)

from mastwatch.functions.alarms import lookup, routing_key
from mastwatch.model import (
    BATTERY,
    BATTERY_SENSOR,
    EQUIPMENT,
    EQUIPMENT_FAILED,
    GRID,
    GRID_SENSOR,
    HUMIDITY_CHANNEL,
    HUMIDITY_SENSOR,
    SHARED_CHANNEL,
    UNROUTED_CHANNEL,
)
from mastwatch.operators.ordered import unbounded_frame

_ROUTE = ["exchange", "routing_key"]
_SENSOR_CHANNELS = {
    HUMIDITY_SENSOR: HUMIDITY_CHANNEL,
    GRID_SENSOR: GRID.channel,
    BATTERY_SENSOR: BATTERY.channel,
}


def build_standard_bindings(spark: SparkSession, exchange: str) -> DataFrame:
    """Build the bindings for the three standard jobs."""
    routing_keys = {
        EQUIPMENT.channel: EQUIPMENT_FAILED,
        GRID.channel: GRID_SENSOR,
        BATTERY.channel: BATTERY_SENSOR,
    }
    values_sql = ", ".join(
        f"('{channel}', '{key}')" for channel, key in routing_keys.items()
    )
    return spark.sql(
        f"SELECT ? AS exchange, * FROM VALUES {values_sql} AS bindings(channel, routing_key)",
        [exchange],
    )


def route_alarms(alarms: DataFrame, bindings: DataFrame) -> DataFrame:
    """Return one row per alarm and distinct ``channel`` bound to its exchange and ``routing_key``.

    An alarm without a binding is kept, with a null channel.
    """
    routes = bindings.select(*_ROUTE, "channel").distinct()
    return alarms.withColumn("routing_key", routing_key()).join(routes, _ROUTE, "left")


def route_with_fallback(alarms: DataFrame, bindings: DataFrame) -> DataFrame:
    """Like ``route_alarms``, but send alarms without a binding to the ``unrouted`` channel."""
    return route_alarms(alarms, bindings).fillna(UNROUTED_CHANNEL, "channel")


def compute_coverage(alarms: DataFrame, bindings: DataFrame) -> DataFrame:
    """Count ``records`` and ``channels`` per exchange and routing key; ``status`` flags when either is zero."""
    record_counts = alarms.groupBy("exchange", routing_key().alias("routing_key")).agg(
        count("*").alias("records")
    )
    channel_counts = bindings.groupBy(*_ROUTE).agg(
        count_distinct("channel").alias("channels")
    )
    status = expr(
        "CASE WHEN channels = 0 THEN 'unrouted' WHEN records = 0 THEN 'idle' ELSE 'routed' END"
    )
    return (
        record_counts.join(channel_counts, _ROUTE, "full")
        .fillna(0)
        .withColumn("status", status)
    )


def plan_channels(alarms: DataFrame, num_dedicated: int = 3) -> DataFrame:
    """Rank sensors by record count. The top ``num_dedicated`` get a channel each, and the rest share one."""
    # The unpartitioned window ranks only one row per sensor code, regardless of alarm volume.
    rank_window = Window.orderBy(desc("records"), "datapoint_id")
    dedicated_channel = lookup(
        "datapoint_id",
        _SENSOR_CHANNELS,
        format_string("sensor.%s.queue", "datapoint_id"),
    )
    return (
        alarms.groupBy("datapoint_id")
        .agg(count("*").alias("records"))
        .withColumn(
            "share",
            col("records") / F.sum("records").over(unbounded_frame(rank_window)),
        )
        .withColumn("sensor_rank", row_number().over(rank_window))
        .withColumn(
            "channel",
            when(col("sensor_rank") <= num_dedicated, dedicated_channel).otherwise(
                SHARED_CHANNEL
            ),
        )
    )


def plan_to_bindings(plan: DataFrame, exchange: str) -> DataFrame:
    """Convert a channel plan to bindings for ``route_alarms``. Equipment failures always keep a dedicated channel."""
    sensor_bindings = plan.select(
        lit(exchange),
        "channel",
        col("datapoint_id").cast("string").alias("routing_key"),
    )
    is_failure = col("routing_key") == str(EQUIPMENT_FAILED)
    return (
        build_standard_bindings(plan.sparkSession, exchange)
        .filter(is_failure)
        .union(sensor_bindings.filter(~is_failure))
    )

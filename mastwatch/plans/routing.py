"""Plans for routing alarms to channels and for generating and auditing bindings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mastwatch.functions import alarms
from mastwatch.model import DEFAULT_EXCHANGE, EQUIPMENT
from mastwatch.operators import routing
from mastwatch.session import work_folder
from mastwatch.sources.files import save_table
from mastwatch.sources.messages import alarm_message
from mastwatch.sources.tables import ALARM_MESSAGES, ALARMS, BINDINGS
from mastwatch.streaming.loading import ForwardJob
from mastwatch.streaming.tenants import RoutedSinkJob


def message_source(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    channel: str = EQUIPMENT.channel,
) -> DataFrame:
    """Consume one channel's messages as text from the shared log and forward them to a dedicated channel."""
    job = ForwardJob(
        spark, output, channel, lambda df: df.filter(col("channel") == channel)
    )
    return job.run(ALARM_MESSAGES.feed(spark, data_dir))


def message_sink(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    channel: str = "all.alarms",
) -> DataFrame:
    """Publish the alarm stream as JSON to a channel, creating it if needed, and return its contents."""
    job = ForwardJob(
        spark,
        output,
        channel,
        lambda df: df.select("seq", alarm_message().alias("body")),
    )
    return job.run(ALARMS.feed(spark, data_dir))


def routing_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alarm's exchange and routing key, whether or not a matching binding exists."""
    return ALARMS.read(spark, data_dir).select(
        "seq", "exchange", alarms.routing_key().alias("routing_key")
    )


def route_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per alarm and destination channel. See ``unrouted_alarms`` for unmatched alarms."""
    routed_df = routing.route_alarms(
        ALARMS.read(spark, data_dir), BINDINGS.read(spark, data_dir)
    )
    return routed_df.filter("channel IS NOT NULL").select(
        "seq", "exchange", "routing_key", "channel"
    )


def unrouted_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full records of alarms with no matching binding so they can be replayed once one exists."""
    routed_df = routing.route_alarms(
        ALARMS.read(spark, data_dir), BINDINGS.read(spark, data_dir)
    )
    return routed_df.filter("channel IS NULL").drop("channel")


def routed_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Route the alarm stream to its destinations and report the contents of each exchange and channel."""
    return RoutedSinkJob(spark, output, BINDINGS.read(spark, data_dir)).run_on(data_dir)


def routing_plan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign each sensor to a channel based on traffic. The plan is also saved as a bindings table."""
    output = output or work_folder(spark)
    plan_df = save_table(
        routing.plan_channels(ALARMS.read(spark, data_dir)), f"{output}/channel-plan"
    )
    save_table(
        routing.plan_to_bindings(plan_df, DEFAULT_EXCHANGE),
        f"{output}/planned-bindings",
    )
    return plan_df


def binding_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unbound routing keys, whose alarms would be dropped, and unused bindings."""
    return routing.compute_coverage(
        ALARMS.read(spark, data_dir), BINDINGS.read(spark, data_dir)
    )

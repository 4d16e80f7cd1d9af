"""Plans for grid voltage breaches and their relationship to failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mastwatch.reports import voltage
from mastwatch.sources.tables import ALARMS
from mastwatch.streaming.alerts import BreachMatchJob
from mastwatch.streaming.tables import HourlyBreachJob


def hourly_breach_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain streaming counts of low and high grid voltage breaches per station and hour."""
    hourly_df = HourlyBreachJob(spark, output).run_on(data_dir)
    return hourly_df.drop("low_mean", "high_mean")


def breach_average(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the streaming mean grid voltage of low and high breaches per station and hour."""
    hourly_df = HourlyBreachJob(spark, output).run_on(data_dir)
    return hourly_df.drop("low_count", "high_count")


def daypart_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank dayparts by grid voltage breaches."""
    return voltage.daypart_ranking(ALARMS.read(spark, data_dir))


def voltage_failure_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each station's failures that occur within an hour after a low or high breach."""
    return voltage.failures_after_breaches(ALARMS.read(spark, data_dir))


def voltage_failure_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between hourly breaches and hourly failures per station."""
    return voltage.breach_failure_correlation(ALARMS.read(spark, data_dir))


def stream_voltage_failure_match(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enrich each failure streamed from the equipment channel with the latest preceding grid breach."""
    return BreachMatchJob(spark, output).run_on(data_dir)


def grid_outage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations with simultaneous voltage drops."""
    return voltage.outage_groups(ALARMS.read(spark, data_dir))

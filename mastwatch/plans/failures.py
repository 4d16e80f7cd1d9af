"""Plans for equipment failures and alarm states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mastwatch.reports import downtime, failures
from mastwatch.sources.tables import ALARMS
from mastwatch.streaming.alerts import SlidingAlertJob
from mastwatch.streaming.tables import AlarmStateJob, FailureBurstJob


def key_grouping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize alarms by key (sensor, station and alarm)."""
    return failures.key_summary(ALARMS.read(spark, data_dir))


def failure_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the failure count and mean time between failures for each piece of equipment."""
    return failures.failure_frequency(ALARMS.read(spark, data_dir))


def daily_repeat_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the equipment that failed each day, flagging any with more than three failures."""
    return failures.daily_failures(ALARMS.read(spark, data_dir))


def top_failing_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stations by inspection priority for each customer and week."""
    return failures.top_failing_stations(ALARMS.read(spark, data_dir))


def alarm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fault episode with its duration and whether it is still open."""
    return failures.build_episodes(ALARMS.read(spark, data_dir))


def sliding_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find one-hour sliding windows in which a sensor reports at least five failures."""
    return failures.failure_alerts(ALARMS.read(spark, data_dir))


def stream_sliding_alert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the alerts emitted when the equipment channel exceeds five failures in a 10-minute sliding window."""
    return SlidingAlertJob(spark, output).run_on(data_dir)


def stream_failure_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each station's failure stream into bursts so that each incident is reported once."""
    return FailureBurstJob(spark, output).run_on(data_dir)


def stream_alarm_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a live table of which alarms are active for each station and sensor."""
    return AlarmStateJob(spark, output).run_on(data_dir)


def station_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily station downtime and availability, merging overlapping faults and carrying open ones forward."""
    return downtime.daily_downtime(ALARMS.read(spark, data_dir))

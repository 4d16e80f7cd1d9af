"""Plans for monitoring and tuning the platform: throughput, lateness, clock skew and hot keys."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mastwatch.model import EQUIPMENT
from mastwatch.reports import estimates, lateness
from mastwatch.session import work_folder
from mastwatch.sources.files import save_table
from mastwatch.sources.tables import ALARM_MESSAGES, ALARMS
from mastwatch.streaming.accounting import MeteredCountingJob
from mastwatch.streaming.monitoring import HealthJob, ThroughputJob
from mastwatch.streaming.replay import slices


def stream_throughput(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute messages per second for each channel and minute."""
    return ThroughputJob(spark, output).run_on(data_dir)


def stream_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report late and dropped alarms per sensor to identify undercounted sensors."""
    return HealthJob(spark, output).run_on(data_dir)


def live_job_metrics(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Load-test the equipment job and return its throughput, backlog and latency per micro-batch.

    The logged messages are published to the job's channel as fast as they can be written.
    """
    job = MeteredCountingJob.standard(spark, work_folder(spark), EQUIPMENT)
    log_df = ALARM_MESSAGES.read(spark, data_dir).filter(col("channel") == job.source)
    channel = job.channel(job.source)
    query = job.start(channel.feed(), every=timedelta(0))
    try:
        for index, batch in enumerate(slices(log_df, deliveries)):
            channel.publish(batch, f"replay-{index:06d}")
        query.processAllAvailable()
    finally:
        query.stop()
    return job.metrics()


def lateness_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each counting job's data loss across several allowed lateness settings."""
    return lateness.lateness_sweep(ALARMS.read(spark, data_dir))


def watermark_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the equipment job's dropped alarms and published results for watermarks of 3, 5 and 10 events."""
    return lateness.watermark_size_sweep(ALARMS.read(spark, data_dir))


def station_clock_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's delay, flagging clock skew or link latency of more than one window."""
    return lateness.clock_offsets(ALARMS.read(spark, data_dir))


def approx_voltage_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily grid and battery voltage percentiles for setting alarm thresholds."""
    return estimates.voltage_percentiles(ALARMS.read(spark, data_dir))


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delay percentiles per sensor for tuning the watermark bound and allowed lateness."""
    return estimates.delay_percentiles(ALARMS.read(spark, data_dir))


def approx_distinct_stations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate daily and weekly distinct station counts for each alarm from stored daily sketches."""
    sketches_df = estimates.daily_station_sketches(ALARMS.read(spark, data_dir))
    return estimates.distinct_stations(
        save_table(sketches_df, f"{output or work_folder(spark)}/station-sketches")
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter keys that dominate channel traffic."""
    return estimates.find_heavy_hitters(ALARMS.read(spark, data_dir))

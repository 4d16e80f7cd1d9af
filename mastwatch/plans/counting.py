"""Plans that run the counting jobs, from input channels to published results."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from mastwatch.functions.times import HOUR
from mastwatch.model import (
    BATTERY,
    EQUIPMENT,
    GRID,
    HUMIDITY_CHANNEL,
    KEY,
    KINDS,
    AlarmKind,
)
from mastwatch.operators.aggregates import ALARM_COUNT, Accumulator, Aggregate
from mastwatch.operators.firings import Windowing
from mastwatch.operators.watermarks import LastN
from mastwatch.session import work_folder
from mastwatch.sources.tables import ALARM_MESSAGES, BINDINGS, KEY_SCHEMA, WINDOW_SCHEMA
from mastwatch.streaming.accounting import LedgerCountingJob
from mastwatch.streaming.counting import (
    CountingJob,
    ProcessingTimeJob,
    RedeliverySafeJob,
)
from mastwatch.streaming.job import Source, finish_all, run_jobs_concurrently
from mastwatch.streaming.replay import ReplaySource
from mastwatch.streaming.tenants import TenantCountingJob
from mastwatch.streaming.triggers import Trigger, TriggerJob

MEAN_VALUE = Accumulator(
    "mean_value",
    start={"total": 0.0, "alarms": 0},
    add=lambda state, alarm: {
        "total": state["total"] + alarm["value"],
        "alarms": state["alarms"] + 1,
    },
    merge={"total": "sum", "alarms": "sum"},
    finish=lambda state: state["total"] / state["alarms"],
)
VOLTAGE_SWINGS = Trigger(
    delta=lambda old, new: abs(new["value"] - old["value"])
    / max(abs(new["event_time"] - old["event_time"]), 1),
    threshold=0.1,
    aggregates=(ALARM_COUNT, MEAN_VALUE),
)


def _count(
    spark: SparkSession, data_dir: str, output: str | None, kind: AlarmKind
) -> DataFrame:
    job = CountingJob.standard(spark, output, kind)
    job.drain(job.input_from(data_dir))
    job.finish()
    return job.published()


def _run_counting_jobs(
    spark: SparkSession,
    source: Source,
    output: str,
    job_class: type[CountingJob] = CountingJob,
) -> list:
    jobs = [job_class.standard(spark, output, kind) for kind in KINDS]
    run_jobs_concurrently(jobs, [source] * len(jobs))
    return jobs


def equipment_failed_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return all equipment failure counts published by the streaming job, including late corrections."""
    return _count(spark, data_dir, output, EQUIPMENT)


def power_grid_voltage_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return all grid voltage alarm counts published by the streaming job, including late corrections."""
    return _count(spark, data_dir, output, GRID)


def battery_voltage_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return all battery voltage alarm counts published by the streaming job, including late corrections."""
    return _count(spark, data_dir, output, BATTERY)


def shared_result_channel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the messages a customer receives when the three counting jobs share one result channel."""
    jobs = _run_counting_jobs(
        spark, ALARM_MESSAGES.feed(spark, data_dir), output or work_folder(spark)
    )
    finish_all(jobs)
    return (
        jobs[0]
        .results.read("job string")
        .selectExpr("job AS channel", "body AS message")
    )


def late_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the alarms that the three counting jobs send to the late channel because their window has expired."""
    jobs = _run_counting_jobs(
        spark, ALARM_MESSAGES.feed(spark, data_dir), output or work_folder(spark)
    )
    late_df = jobs[0].late.read("job string, watermark timestamp")
    return late_df.selectExpr("seq", "job AS channel", "watermark", "body AS message")


def checkpoint_resume(spark: SparkSession, data_dir: str, stops: int = 1) -> DataFrame:
    """Test checkpoint recovery by stopping the counting jobs partway through the log and resuming with new instances.

    Returns the number of ``results`` published to the result channel and the final count for each window.
    """
    output = work_folder(spark)
    log_df = ALARM_MESSAGES.read(spark, data_dir).filter(
        col("channel").isin([kind.channel for kind in KINDS])
    )
    replay = ReplaySource(log_df, f"{output}/replay", stops + 1)
    for index in range(len(replay.slices)):
        replay.deliver(index)
        jobs = _run_counting_jobs(spark, replay.feed(), output)
    finish_all(jobs)
    published_df = jobs[0].results.read(
        f"job string, {WINDOW_SCHEMA}, {KEY_SCHEMA}, alarm_count bigint"
    )
    return published_df.groupBy(
        col("job").alias("channel"), "window_start", "window_end", *KEY
    ).agg(count("*").alias("results"), F.max("alarm_count").alias("alarm_count"))


def processing_time_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the three alarm kinds in processing-time windows, using delivery time as the job's clock."""
    return ProcessingTimeJob(spark, output, clock="received_at").run_on(data_dir)


def customer_defined_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a customer-defined counting job: humidity alarm count and maximum value per station and hour."""
    window_config = Windowing(
        LastN(5),
        keys=("station_id",),
        aggregates=(
            ALARM_COUNT,
            Aggregate(
                "max_value", "max", "if(abs(value) < double('inf'), value, NULL)"
            ),
        ),
        size=HOUR,
        lateness=timedelta(minutes=30),
    )
    channels = {"result_channel": "humidity.results", "late_channel": "humidity.late"}
    return CountingJob(
        spark, output, HUMIDITY_CHANNEL, window_config, **channels
    ).run_on(data_dir)


def customer_functions_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Use customer-defined functions to emit the running mean grid voltage when voltage changes by over 0.1 V/s."""
    return TriggerJob(
        spark, output, GRID.channel, VOLTAGE_SWINGS, "voltage.swings"
    ).run_on(data_dir)


def counting_job_ledger(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the counting jobs' audit ledger per channel and hour: message outcomes, watermark and windows in state."""
    jobs = _run_counting_jobs(
        spark,
        ALARM_MESSAGES.feed(spark, data_dir),
        output or work_folder(spark),
        LedgerCountingJob,
    )
    finish_all(jobs)
    return reduce(DataFrame.union, (job.ledger() for job in jobs))


def redelivery_safe_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count alarms per window, deduplicating messages redelivered by their channel."""
    return RedeliverySafeJob(spark, output).run_on(data_dir)


def tenant_routing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count accepted and too-late alarms per tenant, channel, key and window, with tenant isolation."""
    return TenantCountingJob(spark, output, BINDINGS.read(spark, data_dir)).run_on(
        data_dir
    )

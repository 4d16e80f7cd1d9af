"""Batch and streaming plans for windows, watermarks and triggers over typed alarms."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from mastwatch.functions.alarms import is_finite
from mastwatch.functions.times import floor_time
from mastwatch.model import DELTA_THRESHOLD, KEY, RESULT_COLUMNS, WINDOW
from mastwatch.operators.aggregates import VALUE_SUM
from mastwatch.operators.anchors import get_delta_firings, compute_delta_steps
from mastwatch.operators.event_time import get_untimed_alarms
from mastwatch.operators.watermarks import BoundedDelay, LastN, RollingMin
from mastwatch.operators.windows import aggregate_tumbling, with_window_end
from mastwatch.reports.lateness import arrival_status, filter_counted_alarms, firing_log
from mastwatch.session import work_folder
from mastwatch.sources.files import save_table
from mastwatch.sources.tables import ALARMS
from mastwatch.streaming.alerts import DeltaTriggerJob
from mastwatch.streaming.counting import bounded_sum_job
from mastwatch.streaming.tables import IngestionTimeJob, LiveCountJob


def tumbling_event_time(
    spark: SparkSession, data_dir: str, size: timedelta = WINDOW
) -> DataFrame:
    """Assign each timestamped alarm to its event-time window so counts can be traced back to their alarms."""
    timestamped_df = ALARMS.read(spark, data_dir).filter("event_time IS NOT NULL")
    return with_window_end(
        timestamped_df.select(
            "seq", floor_time("event_time", size).alias("window_start"), *KEY
        ),
        size,
    )


def tumbling_processing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alarms per key in 10-minute arrival-time windows in batch, including alarms with no event time."""
    return aggregate_tumbling(ALARMS.read(spark, data_dir), time="received_at")


def window_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three counting jobs' complete results in batch, with no lateness cutoff."""
    return aggregate_tumbling(
        filter_counted_alarms(ALARMS.read(spark, data_dir)), keys=["kind", *KEY]
    ).select(*RESULT_COLUMNS)


def window_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count alarms per key in 10-minute windows with no lateness cutoff, quarantining those with no event time."""
    alarms_df = ALARMS.read(spark, data_dir)
    save_table(get_untimed_alarms(alarms_df), f"{output or work_folder(spark)}/untimed")
    return aggregate_tumbling(alarms_df)


def window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the measured values per key in 10-minute windows."""
    return aggregate_tumbling(ALARMS.read(spark, data_dir), [VALUE_SUM])


def ingestion_time_window(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute streaming window counts, falling back to ingestion time for alarms with no event time."""
    return IngestionTimeJob(spark, output).run_on(data_dir)


def watermark_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each alarm's lateness using a watermark five minutes behind the latest event time."""
    return arrival_status(
        ALARMS.read(spark, data_dir), BoundedDelay(timedelta(minutes=5))
    )


def watermark_last_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each alarm's lateness using a watermark that lags by ten distinct event times."""
    return arrival_status(ALARMS.read(spark, data_dir), LastN(10))


def watermark_rolling_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each alarm's lateness using a watermark at the minimum event time of the last five alarms."""
    return arrival_status(ALARMS.read(spark, data_dir), RollingMin(5))


def allowed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the log of initial results and late corrections in batch, with the arrival that triggered each."""
    return firing_log(ALARMS.read(spark, data_dir))


def delta_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a window's running count and sum whenever the delta from the last reported value exceeds the threshold."""
    valid_df = ALARMS.read(spark, data_dir).filter(
        isnotnull("event_time") & is_finite("value")
    )
    windowed_df = valid_df.withColumn("window_start", floor_time("event_time", WINDOW))
    return get_delta_firings(
        compute_delta_steps(windowed_df, ["window_start", *KEY], DELTA_THRESHOLD), KEY
    )


def stream_delta_trigger(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the delta trigger on a stream, evicting state for expired windows."""
    return DeltaTriggerJob(spark, output).run_on(data_dir)


def stream_live_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain live window counts, keeping state only for recent windows, and save the dropped alarm count."""
    return LiveCountJob(spark, output).run_on(data_dir)


def stream_bounded_window_sum(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute final streaming counts and sums per window with a five-minute out-of-order bound."""
    return bounded_sum_job(spark, output).run_on(data_dir)

"""Plans for storing, reporting on and alerting on published results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mastwatch.jobs.store import BackfilledCounts, compact_results, write_daily_report
from mastwatch.model import KEY, RESULT_COLUMNS
from mastwatch.operators.versions import get_earliest_records
from mastwatch.reports import results
from mastwatch.session import work_folder
from mastwatch.sources import messages
from mastwatch.sources.tables import (
    ALARM_FILES,
    ALARMS,
    RESULT_MESSAGES,
    STORED_RESULTS,
)
from mastwatch.streaming.chain import AlertChain
from mastwatch.streaming.changes import ChangeFeedJob
from mastwatch.streaming.results import (
    CriticalAlertJob,
    OnDemandAnalysisJob,
    ResultStoreJob,
    ResultTeeJob,
    table_history,
)


def result_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert messages from the result channel into the stored results and return the updated store."""
    return (
        ResultStoreJob(spark, output)
        .load(STORED_RESULTS.read(spark, data_dir))
        .run_on(data_dir)
    )


def result_store_compact(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the result log to the latest record per key and window."""
    compacted_df = compact_results(
        STORED_RESULTS.read(spark, data_dir), output or work_folder(spark)
    )
    return compacted_df.select(*RESULT_COLUMNS, "seq", "stored_at", "versions")


def result_tee(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fan out the result stream to the customer's channel and the store, and return both outputs."""
    return ResultTeeJob(spark, output).run_on(data_dir)


def late_event_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill stored counts with alarms that arrived too late for the streaming jobs."""
    counts = BackfilledCounts(spark, output or work_folder(spark))
    counts.store_live(ALARMS.read(spark, data_dir))
    counts.merge_late()
    return counts.read()


def scheduled_daily_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the daily summary per station, partitioned by day."""
    return write_daily_report(
        STORED_RESULTS.read(spark, data_dir), output or work_folder(spark)
    )


def first_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first published result per key and window, excluding duplicates and corrections."""
    earliest_df = get_earliest_records(STORED_RESULTS.read(spark, data_dir))
    return earliest_df.select(
        "kind", "window_start", "window_end", *KEY, "seq", "alarm_count"
    )


def hot_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored windows with more than five equipment or battery alarms."""
    return results.hot_windows(STORED_RESULTS.read(spark, data_dir))


def window_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stored 10-minute results into daily totals without double-counting corrections."""
    return results.daily_rollup(STORED_RESULTS.read(spark, data_dir))


def result_revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows that were republished with an unchanged or lower count."""
    return results.revision_audit(STORED_RESULTS.read(spark, data_dir))


def alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return critical windows, throttled by a one-hour cooldown per key after each alert."""
    return results.throttle_alerts(STORED_RESULTS.read(spark, data_dir))


def critical_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Throttle the result stream to one alert per key and hour, and return the critical channel's contents."""
    return CriticalAlertJob(spark, output).run_on(data_dir)


def on_demand_batch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Trigger batch analyses for the keys of critical results and return the findings."""
    return OnDemandAnalysisJob(spark, output, table_history(spark, data_dir)).run_on(
        data_dir
    )


def result_change_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each result message's signed count delta and its station's updated daily total."""
    return (
        ChangeFeedJob(spark, output)
        .load(STORED_RESULTS.read(spark, data_dir))
        .run_on(data_dir)
    )


def result_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event-time gaps in each counting job's results and report whether the other jobs have results for them."""
    published_df = messages.filter_accepted(
        messages.decode_results(RESULT_MESSAGES.read(spark, data_dir))
    )
    return results.gap_audit(
        STORED_RESULTS.read(spark, data_dir).unionByName(
            published_df, allowMissingColumns=True
        )
    )


def live_alert_chain(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run CSV uploads through counting, storage and alerting, and return the findings for alerted keys."""
    return AlertChain(spark, output).drain(
        ALARM_FILES.feed(spark, data_dir), flush=True
    )

"""Result store maintenance: compaction, daily reporting and backfill of late-arriving alarms."""

from __future__ import annotations

from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from mastwatch.functions.times import DAY
from mastwatch.model import ALARM_COLUMNS, RESULT_ID
from mastwatch.operators.aggregates import Aggregate, make_merger
from mastwatch.operators.versions import newest
from mastwatch.operators.watermarks import (
    TOO_LATE,
    BoundedDelay,
    classify_lateness,
    with_watermark,
)
from mastwatch.operators.windows import with_window_end
from mastwatch.reports.lateness import filter_counted_alarms
from mastwatch.reports.results import daily_overview
from mastwatch.session import MaterializationScope, run_concurrently
from mastwatch.sources import files
from mastwatch.sources.tables import KEY_SCHEMA, STORED_RESULTS
from mastwatch.streaming.state import MergeTable

_DAILY_REPORT = "daily-report"


def compact_results(results: DataFrame, output: str) -> DataFrame:
    """Overwrite the compacted table with each window's latest result and its number of ``versions``."""
    return files.save_table(
        newest(results, extras=[count("*").alias("versions")]),
        f"{output}/compacted-results",
    )


def _utc_midnight(day: date) -> datetime:
    return datetime.combine(day, time(), timezone.utc)


def _empty_report(spark: SparkSession) -> DataFrame:
    return daily_overview(files.empty_dataframe(spark, STORED_RESULTS.schema))


def write_daily_report(
    results: DataFrame,
    output: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Write the overview from ``first_day`` through ``last_day``, partitioned by day, and return the full report.

    Every partition in the range is replaced, with an empty report if it no longer has results. Others are unchanged.
    """
    if first_day:
        results = results.filter(col("window_start") >= _utc_midnight(first_day))
    if last_day:
        results = results.filter(col("window_start") < _utc_midnight(last_day) + DAY)
    spark = results.sparkSession
    report_dir = f"{output}/{_DAILY_REPORT}"
    # Marker directories track run numbers so that all partitions written by a run share one new version.
    run_version = files.next_version(spark, f"{report_dir}/_runs")
    files.make_folder(spark, f"{report_dir}/_runs/{run_version}")
    files.write_partitions_once(
        daily_overview(results).hint("rebalance", "day"),
        report_dir,
        ["day"],
        run_version,
    )
    empty_report = _empty_report(spark)
    for partition in files.list_names(spark, report_dir, "day="):
        if f"day={first_day or date.min}" <= partition <= f"day={last_day or date.max}":
            files.write_once(empty_report, f"{report_dir}/{partition}", run_version)
    return read_daily_report(spark, output)


def read_daily_report(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest version of each day's report."""
    report_dir = f"{output}/{_DAILY_REPORT}"
    paths = [
        files.current_path(spark, f"{report_dir}/{day}")
        for day in files.list_names(spark, report_dir, "day=")
    ]
    return files.read_folders(spark, paths, _empty_report(spark).schema)


class BackfilledCounts:
    """A table of window counts that can be backfilled with alarms that exceeded the allowed lateness."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self._late_folder = f"{output}/late-alarms"
        self._window = f"kind string, window_start timestamp, {KEY_SCHEMA}"
        merge_max_counts = make_merger(
            RESULT_ID,
            [Aggregate("live_count", "max"), Aggregate("backfilled_count", "max")],
        )
        schema = f"{self._window}, live_count bigint, backfilled_count bigint"
        self._table = MergeTable(
            spark, f"{output}/backfilled-counts", schema, merge_max_counts
        )

    def store_live(self, alarms: DataFrame) -> None:
        """Initialize the table with the counts streaming jobs would produce. Too-late alarms go to the late output."""
        countable_alarms = filter_counted_alarms(alarms).select(
            "kind", "seq", *ALARM_COLUMNS
        )
        with MaterializationScope(self.spark) as scope:
            classified = scope.cache(
                classify_lateness(
                    with_watermark(countable_alarms, BoundedDelay(), ["kind"])
                )
            )
            is_late = col("status") == TOO_LATE
            live_counts = (
                classified.filter(~is_late)
                .groupBy(*RESULT_ID)
                .agg(count("*").alias("live_count"))
            )
            run_concurrently(
                self.spark,
                lambda: self._table.upsert(
                    live_counts.withColumn("backfilled_count", lit(0)), version=0
                ),
                lambda: self.set_aside(classified.filter(is_late), "live"),
            )

    def set_aside(self, late_alarms: DataFrame, delivery: str) -> None:
        """Append alarms to the late output. They must include ``kind`` and ``window_start``."""
        files.write_once(
            late_alarms, self._late_folder, files.escape_path_name(delivery)
        )

    def merge_late(self) -> None:
        """Merge the late output into the table. Idempotent, because counts are recomputed rather than incremented."""
        late_alarms = files.read_appended(
            self.spark, self._late_folder, f"{self._window}, seq bigint"
        )
        counts = late_alarms.groupBy(*RESULT_ID).agg(
            count_distinct("seq").alias("backfilled_count")
        )
        self._table.upsert(
            counts.withColumn("live_count", lit(0)),
            version=(self._table.newest() or 0) + 1,
        )

    def read(self) -> DataFrame:
        return with_window_end(
            self._table.read().selectExpr(
                "*", "live_count + backfilled_count AS alarm_count"
            )
        )

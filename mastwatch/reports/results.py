"""Reports over the log of published results.

Counts are cumulative and a window may be published many times, so most reports first deduplicate
the log to each window's latest version. Summing all versions would double-count alarms.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, unix_micros

from mastwatch.functions.alarms import lookup
from mastwatch.functions.times import (
    DAY,
    HOUR,
    SECOND,
    elapsed_units,
    floor_time,
    to_micros,
    utc_day,
)
from mastwatch.model import (
    BATTERY,
    CRITICAL_COUNT,
    EQUIPMENT,
    GRID,
    KEY,
    KINDS,
    REPEAT_FAILURES,
    RESULT_COLUMNS,
    RESULT_ID,
)
from mastwatch.operators.aggregates import Aggregate
from mastwatch.operators.anchors import with_anchor
from mastwatch.operators.ordered import split_into_ordered_blocks
from mastwatch.operators.versions import newest
from mastwatch.session import materialize


def _is_critical(threshold: int) -> str:
    return (
        f"kind IN ('{EQUIPMENT.name}', '{BATTERY.name}') AND alarm_count > {threshold}"
    )


def hot_windows(results: DataFrame, threshold: int = CRITICAL_COUNT) -> DataFrame:
    """Return the equipment and battery windows whose latest count exceeds ``threshold``."""
    return newest(results).filter(_is_critical(threshold)).select(*RESULT_COLUMNS)


def daily_rollup(results: DataFrame) -> DataFrame:
    """Compute the total alarm count, number of windows and peak count per kind, key and day."""
    return (
        newest(results)
        .groupBy("kind", utc_day("window_start").alias("day"), *KEY)
        .agg(
            F.sum("alarm_count").alias("alarm_count"),
            count("*").alias("windows"),
            F.max("alarm_count").alias("peak_count"),
        )
    )


def daily_overview(results: DataFrame) -> DataFrame:
    """Count alarms of each kind, critical windows and repeatedly failing sensors per day and station."""
    agg_exprs = {
        f"{kind.name}_alarms": f"sum(if(kind = '{kind.name}', alarm_count, 0))"
        for kind in KINDS
    }
    agg_exprs["hot_windows"] = f"count_if({_is_critical(CRITICAL_COUNT)})"
    return (
        newest(results)
        .groupBy(utc_day("window_start").alias("day"), "station_id", "datapoint_id")
        .agg(*(F.expr(expr).alias(name) for name, expr in agg_exprs.items()))
        .groupBy("day", "station_id")
        .agg(
            *(F.sum(name).alias(name) for name in agg_exprs),
            count_if(col("equipment_alarms") > REPEAT_FAILURES).alias("repeat_sensors"),
        )
    )


def revision_audit(results: DataFrame) -> DataFrame:
    """Find windows republished with an unchanged or lower count, which violates exactly-once delivery."""
    versions = split_into_ordered_blocks(
        results.select(*RESULT_ID, "seq", "alarm_count"), RESULT_ID, ["seq"]
    )
    return (
        versions.last_before("alarm_count", "previous")
        .groupBy(*RESULT_ID)
        .agg(
            F.expr("count(*) AS versions"),
            F.expr("count_if(alarm_count > previous) AS raised"),
            F.expr("count_if(alarm_count = previous) AS repeated"),
            F.expr("count_if(alarm_count < previous) AS lowered"),
            F.expr("max_by(alarm_count, seq) AS newest_count"),
            F.expr("max(alarm_count) AS max_count"),
        )
        .filter("repeated + lowered > 0")
    )


def gap_audit(results: DataFrame) -> DataFrame:
    """Find the gaps in each kind's window coverage and count the ``other_windows`` that start in each gap.

    Results are first aggregated to one row per kind and window start. The number of starts in a gap is
    the difference between the running counts at its boundaries, which avoids a range join.
    """
    coverage_end = F.expr(
        "max(if(window_end > window_start, window_end, NULL)) AS covers_to"
    )
    windows = materialize(results.groupBy("kind", "window_start").agg(coverage_end))
    start_counts = windows.groupBy("window_start").agg(count("*").alias("kinds"))
    # Emit two rows per window: the first reads the running max end of earlier windows, the second adds its own end.
    exploded = windows.join(start_counts, "window_start").selectExpr(
        "*", "explode(array(0, 1)) AS turn"
    )
    max_end = Aggregate("gap_start", "max", "if(turn = 1, covers_to, NULL)")
    gaps = (
        split_into_ordered_blocks(exploded, ["kind"], ["window_start", "turn"])
        .running([max_end])
        .filter("turn = 0 AND window_start >= gap_start")
        .groupBy("kind", "gap_start")
        .agg(
            F.expr("min(if(covers_to IS NULL, NULL, window_start)) AS gap_end"),
            F.expr("count_if(covers_to IS NULL AND kinds = 1) AS own_starts"),
        )
        .filter("gap_end > gap_start")
    )
    bounds = gaps.selectExpr(
        "*", "stack(2, gap_start, -1, gap_end, 1) AS (window_start, sign)"
    )
    timeline = materialize(
        bounds.unionByName(
            start_counts.withColumn("sign", lit(2)), allowMissingColumns=True
        )
    )
    running_counts = split_into_ordered_blocks(
        timeline, [], ["window_start", "sign"]
    ).running([Aggregate("starts_before", "count", "kinds")])
    gap_seconds = elapsed_units("gap_start", "gap_end", SECOND).alias("gap_seconds")
    by_gap = running_counts.filter("kind IS NOT NULL").groupBy(
        "kind", "gap_start", "gap_end", gap_seconds
    )
    return by_gap.agg(
        F.expr("sum(sign * starts_before) - max(own_starts) AS other_windows")
    )


def throttle_alerts(
    results: DataFrame, threshold: int = CRITICAL_COUNT, cooldown: timedelta = HOUR
) -> DataFrame:
    """Return alerts for critical windows, suppressing further alerts for the same kind and key during ``cooldown``.

    ``suppressed`` counts the critical windows suppressed by each alert; they do not extend the cooldown.
    """
    keys = ["kind", *KEY]
    max_offset_micros = to_micros(cooldown) - 1
    df = results.withColumn("instant", unix_micros("window_start").cast("double"))
    is_critical = col("alarm_count") > threshold
    critical = split_into_ordered_blocks(
        newest(df).filter(is_critical), keys, ["instant"], like=df.filter(is_critical)
    )
    return (
        with_anchor(critical, "instant", max_offset_micros)
        .groupBy(*keys, "anchor")
        .agg(
            F.expr("min(window_start) AS window_start"),
            F.expr("min_by(alarm_count, window_start) AS alarm_count"),
            F.expr("count(*) - 1 AS suppressed"),
        )
        .drop("anchor")
    )


@dataclass(frozen=True)
class Analysis:
    """A rule that flags periods whose total count exceeds ``above``. Applies per window if ``period`` is None."""

    name: str
    period: timedelta | None
    above: int | None


ANALYSES = {
    EQUIPMENT.name: Analysis("repeat_days", DAY, REPEAT_FAILURES),
    BATTERY.name: Analysis("hot_windows", None, CRITICAL_COUNT),
    GRID.name: Analysis("hourly_totals", HOUR, None),
}


def period_totals(
    windows: DataFrame, count_cols: Sequence[str] = ("alarm_count",)
) -> DataFrame:
    """Sum ``count_cols`` per key over the analysis period configured for each kind."""
    period_starts = {
        kind: (
            floor_time("window_start", analysis.period)
            if analysis.period
            else col("window_start")
        )
        for kind, analysis in ANALYSES.items()
    }
    analysis_name = lookup(
        "kind", {kind: analysis.name for kind, analysis in ANALYSES.items()}
    )
    return (
        windows.filter(col("kind").isin(*ANALYSES))
        .groupBy(
            "kind",
            *KEY,
            analysis_name.alias("analysis"),
            lookup("kind", period_starts).alias("period_start"),
        )
        .agg(*(F.sum(column).alias(column) for column in count_cols))
    )


def is_finding() -> Column:
    """Return a predicate for ``period_totals`` rows that exceed their analysis threshold or have none."""
    threshold = lookup(
        "kind", {kind: analysis.above for kind, analysis in ANALYSES.items()}
    )
    return threshold.isNull() | (col("alarm_count") > threshold)


def analyze_history(results: DataFrame) -> DataFrame:
    """Run each kind's analysis on the latest version of every window and return the findings."""
    return period_totals(newest(results)).filter(is_finding())

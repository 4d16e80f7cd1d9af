"""Per-key alert thresholds learned from historical counts, instead of a single fixed threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    grouping,
    lit,
    stddev_samp,
    when,
)

from mastwatch.functions.alarms import lookup
from mastwatch.model import KEY, KINDS, RESULT_COLUMNS
from mastwatch.operators.versions import newest
from mastwatch.operators.windows import aggregate_tumbling
from mastwatch.reports.lateness import filter_counted_alarms

# Tolerance that stops floating-point error from triggering an alert when a count equals its threshold.
_MARGIN = 1e-6


def learn_limits(
    results: DataFrame, num_stddevs: float = 3, min_windows: int = 20
) -> DataFrame:
    """Compute ``mean + num_stddevs * stddev`` thresholds per key with enough windows, and per kind as a fallback.

    ``basis`` is ``key`` or ``kind``; kind-level rows have null key columns.
    """
    is_kind_level = grouping(KEY[0]) == 1
    return (
        newest(results)
        .groupingSets([["kind", *KEY], ["kind"]], "kind", *KEY)
        .agg(
            when(is_kind_level, "kind").otherwise("key").alias("basis"),
            count("*").alias("windows"),
            (avg("alarm_count") + num_stddevs * stddev_samp("alarm_count")).alias(
                "alert_limit"
            ),
        )
        .filter(f"windows >= if(basis = 'key', {min_windows}, 2)")
    )


def find_windows_over_limit(alarms: DataFrame, limits: DataFrame) -> DataFrame:
    """Return windows whose alarm count exceeds the per-key threshold, falling back to the per-kind threshold."""
    fallback_limits = dict.fromkeys(kind.name for kind in KINDS)
    kind_limits = limits.filter(
        (col("basis") == "kind") & col("kind").isin(*fallback_limits)
    )
    fallback_limits.update(kind_limits.select("kind", "alert_limit").collect())
    return (
        aggregate_tumbling(filter_counted_alarms(alarms), keys=["kind", *KEY])
        .join(limits.filter("basis = 'key'"), ["kind", *KEY], "left")
        .select(
            *RESULT_COLUMNS,
            coalesce("alert_limit", lookup("kind", fallback_limits)).alias(
                "alert_limit"
            ),
            coalesce("basis", lit("kind")).alias("basis"),
        )
        .filter(col("alarm_count") - col("alert_limit") > _MARGIN)
    )

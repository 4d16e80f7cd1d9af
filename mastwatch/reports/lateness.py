"""Reports on late and out-of-order alarms, their effect on the counting jobs, and watermark tuning."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, inline, lit, when

from mastwatch.functions.alarms import is_countable_alarm, kind
from mastwatch.functions.times import MINUTE, elapsed_units, floor_time, shift_time
from mastwatch.model import EQUIPMENT, KEY, KINDS, WINDOW, AlarmKind
from mastwatch.operators.firings import Windowing, firings, build_window_partials
from mastwatch.operators.selection import exact_median
from mastwatch.operators.watermarks import (
    LATE_ALLOWED,
    ON_TIME,
    TOO_LATE,
    BoundedDelay,
    LastN,
    Watermark,
    classify_lateness,
    with_watermark,
)
from mastwatch.session import materialize

_MILLISECOND = timedelta(milliseconds=1)


def delay_ms() -> Column:
    """Return the milliseconds from event time to arrival; negative if the source clock is ahead."""
    return elapsed_units("event_time", "received_at", _MILLISECOND)


def filter_counted_alarms(alarms: DataFrame) -> DataFrame:
    """Keep the alarms counted by a standard job and add that job's ``kind``."""
    return alarms.filter(is_countable_alarm()).withColumn("kind", kind())


def arrival_status(alarms: DataFrame, strategy: Watermark) -> DataFrame:
    """Return each timestamped alarm's ``watermark`` and ``status``, treating all alarms as one stream."""
    events = alarms.filter("event_time IS NOT NULL").select("seq", "event_time")
    return classify_lateness(with_watermark(events, strategy)).select(
        "seq", "watermark", "status"
    )


def firing_log(alarms: DataFrame) -> DataFrame:
    """Return every window firing and the event that triggered it, using the latest event time as the watermark.

    ``reason`` is ``closed`` when an event passed the window's end, ``late`` for a late update, and
    ``flushed`` when the input ended before the window closed.
    """
    config = Windowing(BoundedDelay())
    events = alarms.filter("event_time IS NOT NULL").select("seq", "event_time", *KEY)
    # The watermark falls in one window at a time, and the first event past that window closes it.
    closes = when(
        col("watermark") < col("window_start"), floor_time("watermark", config.size)
    ).alias("closes")
    classified = materialize(
        classify_lateness(with_watermark(events, config.watermark))
        .filter(f"status <> '{TOO_LATE}'")
        .select("seq", *config.window_id, "status", closes)
    )
    triggers = classified.filter("closes IS NOT NULL").selectExpr(
        "closes AS window_start", "seq AS closed_by"
    )
    return (
        firings(build_window_partials(classified, config), config)
        .join(triggers, "window_start", "left")
        .selectExpr(
            "window_start",
            "window_end",
            *KEY,
            "firing_no",
            "CASE WHEN is_late THEN 'late' WHEN closed_by IS NULL THEN 'flushed' ELSE 'closed' END AS reason",
            "if(is_late, seq, closed_by) AS fired_at_seq",
            "alarm_count",
        )
    )


def lateness_sweep(
    alarms: DataFrame, minutes: Sequence[int] = (0, 5, 15, 30, 60, 240, 1440)
) -> DataFrame:
    """Count dropped alarms and incomplete windows per standard job and allowed lateness, in a single pass."""
    strategy = LastN(
        1,
        "kind",
        {alarm_kind.name: alarm_kind.watermark_events for alarm_kind in KINDS},
    )
    events = with_watermark(
        filter_counted_alarms(alarms).select("kind", "seq", "event_time", *KEY),
        strategy,
        ["kind"],
    )
    window_start = floor_time("event_time", WINDOW)
    metric_structs = ", ".join(
        f"struct({m} AS lateness_minutes, sum(lost_{m}) AS too_late, count_if(lost_{m} > 0) AS incomplete_windows)"
        for m in minutes
    )
    return (
        events.withColumn(
            "overdue",
            elapsed_units(shift_time(window_start, WINDOW), "watermark", MINUTE),
        )
        .groupBy("kind", window_start, *KEY)
        .agg(
            count("*").alias("records"),
            *(expr(f"count_if(overdue >= {m}) AS lost_{m}") for m in minutes),
        )
        .groupBy("kind")
        .agg(
            F.sum("records").alias("records"),
            expr(f"array({metric_structs}) AS settings"),
        )
        .select("kind", "records", inline("settings"))
        .withColumn("too_late_share", expr("too_late / records"))
        .select(
            "kind",
            "lateness_minutes",
            "records",
            "too_late",
            "too_late_share",
            "incomplete_windows",
        )
    )


def watermark_size_sweep(
    alarms: DataFrame, job: AlarmKind = EQUIPMENT, sizes: Sequence[int] = (3, 5, 10)
) -> DataFrame:
    """Count a job's alarms by lateness status, and the results it would publish, for each last-N watermark size."""
    size_col = explode(lit(list(sizes))).alias("last_n")
    events = (
        filter_counted_alarms(alarms)
        .filter(col("kind") == job.name)
        .select("seq", "event_time", *KEY, size_col)
    )
    strategy = LastN(1, "last_n", {size: size for size in sizes})
    statuses = (ON_TIME, LATE_ALLOWED, TOO_LATE)
    window_counts = (
        classify_lateness(with_watermark(events, strategy, ["last_n"]))
        .groupBy("last_n", "window_start", *KEY)
        .agg(
            *(expr(f"count_if(status = '{status}') AS {status}") for status in statuses)
        )
        .select("last_n", *statuses)
    )
    zero_counts = alarms.sparkSession.range(1).select(
        size_col, *(lit(0) for _ in statuses)
    )
    return (
        window_counts.union(zero_counts)
        .groupBy("last_n")
        .agg(
            *(F.sum(status).alias(status) for status in statuses),
            expr(f"count_if({ON_TIME} > 0) + sum({LATE_ALLOWED}) AS results"),
        )
    )


def clock_offsets(alarms: DataFrame, tolerance: timedelta = WINDOW) -> DataFrame:
    """Compute the min, median and max delay per station, and flag an absolute median above ``tolerance``."""
    offsets = alarms.filter("event_time IS NOT NULL").select(
        "station_id", "seq", delay_ms().alias("offset")
    )
    return exact_median(offsets, ["station_id"], "offset").selectExpr(
        "station_id",
        "records",
        "lowest AS min_offset_ms",
        "median AS median_offset_ms",
        "highest AS max_offset_ms",
        f"abs(median) > {tolerance // _MILLISECOND} AS suspect",
    )

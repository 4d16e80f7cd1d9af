"""Keyed tumbling, sliding and session (burst) windows, with no lateness cutoff."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    flatten,
    isnotnull,
    lit,
)

from mastwatch.functions.times import floor_time, to_micros, shift_time
from mastwatch.model import KEY, WINDOW
from mastwatch.operators.aggregates import ALARM_COUNT, Aggregate, make_merger
from mastwatch.operators.ordered import preceding_frame, cumulative_frame


def with_window_end(df: DataFrame, size: timedelta = WINDOW) -> DataFrame:
    """Add ``window_end`` right after ``window_start``."""
    columns = list(df.columns)
    columns.insert(
        columns.index("window_start") + 1,
        shift_time("window_start", size).alias("window_end"),
    )
    return df.select(*columns)


def aggregate_tumbling(
    df: DataFrame,
    aggregates: Sequence[Aggregate] = (ALARM_COUNT,),
    keys: Sequence[str] = KEY,
    size: timedelta = WINDOW,
    time: str = "event_time",
) -> DataFrame:
    """Aggregate to one row per key and non-empty tumbling window. Rows with a null timestamp are excluded."""
    grouped = df.filter(isnotnull(time)).groupBy(
        floor_time(time, size).alias("window_start"), *keys
    )
    return with_window_end(
        grouped.agg(*(agg.of_rows().alias(agg.name) for agg in aggregates)), size
    )


def explode_time_steps(time: str, step: timedelta, first: int, last: int) -> Column:
    """Explode into one row per timestamp from ``first`` to ``last`` steps after ``time``, inclusive."""
    timestamp_expr = (
        f"timestamp_micros(unix_micros({time}) + steps * {to_micros(step)})"
    )
    return explode(
        expr(f"transform(sequence({first}L, {last}L), steps -> {timestamp_expr})")
    )


def merge_panes(
    panes_df: DataFrame,
    aggregates: Sequence[Aggregate],
    keys: Sequence[str],
    size: timedelta,
    slide: timedelta,
) -> DataFrame:
    """Merge partial aggregates of length ``slide``, keyed by ``window_start``, into windows of length ``size``."""
    if size % slide:
        raise ValueError("The window size must be a multiple of the slide")
    window_starts = explode_time_steps("window_start", slide, 1 - size // slide, 0)
    windows_df = make_merger(["window_start", *keys], aggregates)(
        panes_df.withColumn("window_start", window_starts)
    )
    return with_window_end(windows_df, size)


def aggregate_sliding(
    df: DataFrame,
    size: timedelta,
    slide: timedelta,
    aggregates: Sequence[Aggregate] = (ALARM_COUNT,),
    keys: Sequence[str] = KEY,
) -> DataFrame:
    """Aggregate over sliding windows. Rows are pre-aggregated per slide, so only partial aggregates are exploded."""
    return merge_panes(
        aggregate_tumbling(df, aggregates, keys, slide), aggregates, keys, size, slide
    )


def build_partial_bursts(
    df: DataFrame, keys: Sequence[str], member_col: str, gap: timedelta
) -> DataFrame:
    """Build partial bursts for ``merge_bursts``: ``burst_start``, ``burst_end``, ``events`` and distinct ``members``.

    Rows in the same time bucket of length ``gap`` always belong to the same burst, so each key is
    reduced to at most one partial burst per bucket, regardless of its row count.
    """
    return (
        df.groupBy(*keys, floor_time("event_time", gap).alias("slot"))
        .agg(
            F.min("event_time").alias("burst_start"),
            F.max("event_time").alias("burst_end"),
            count("*").alias("events"),
            collect_set(member_col).alias("members"),
        )
        .drop("slot")
    )


def is_burst_start(keys: Sequence[str], gap: timedelta) -> Column:
    """Check whether a partial burst starts more than ``gap`` after all earlier ones for its key have ended."""
    previous_end = F.max("burst_end").over(
        preceding_frame(Window.partitionBy(*keys).orderBy("burst_start"))
    )
    return coalesce(col("burst_start") > shift_time(previous_end, gap), lit(True))


def merge_bursts(
    bursts_df: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Merge each key's partial or complete bursts that overlap or are at most ``gap`` apart."""
    cumulative_window = cumulative_frame(
        Window.partitionBy(*keys).orderBy("burst_start", desc("opens"))
    )
    return (
        bursts_df.withColumn("opens", is_burst_start(keys, gap))
        .withColumn("burst", count_if("opens").over(cumulative_window))
        .groupBy(*keys, "burst")
        .agg(
            F.min("burst_start").alias("burst_start"),
            F.max("burst_end").alias("burst_end"),
            F.sum("events").alias("events"),
            array_distinct(flatten(collect_set("members"))).alias("members"),
        )
        .drop("burst")
    )

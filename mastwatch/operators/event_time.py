"""Policies for handling alarms with a missing event time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, format_string, lit, raise_error

from mastwatch.operators.ordered import split_into_ordered_blocks

MISSING_TIME_POLICIES = ("quarantine", "previous", "fail")


def assign_event_time(alarms: DataFrame, on_missing: str = "quarantine") -> DataFrame:
    """Add ``assigned_time`` and its ``time_source``: ``own``, ``previous`` or ``none``.

    When the event time is missing, ``quarantine`` leaves it null, ``previous`` forward-fills it
    in arrival order, and ``fail`` aborts the job with an error identifying the alarm.
    """
    if on_missing not in MISSING_TIME_POLICIES:
        raise ValueError(
            f"on_missing must be one of {', '.join(MISSING_TIME_POLICIES)}"
        )
    df, fallback = alarms, lit(None)
    if on_missing == "previous":
        df = split_into_ordered_blocks(alarms, [], ["seq"]).last_before(
            "event_time", "previous_time"
        )
        fallback = col("previous_time")
    elif on_missing == "fail":
        fallback = raise_error(format_string("Alarm %s has no event time", "seq"))
    source_expr = "CASE WHEN event_time IS NOT NULL THEN 'own' WHEN assigned_time IS NULL THEN 'none' ELSE 'previous' END"
    assigned = df.select(
        *alarms.columns, coalesce("event_time", fallback).alias("assigned_time")
    )
    return assigned.withColumn("time_source", expr(source_expr))


def get_untimed_alarms(alarms: DataFrame) -> DataFrame:
    """Return alarms with a null event time, tagged with a quarantine ``reason``."""
    return alarms.filter("event_time IS NULL").withColumn("reason", lit("missing_time"))


def get_unassigned_alarms(alarms: DataFrame, on_missing: str) -> DataFrame:
    """Return alarms that ``assign_event_time`` cannot assign a time to, without sorting the table."""
    if on_missing != "previous":
        return get_untimed_alarms(alarms)
    first_timed_seq = alarms.filter("event_time IS NOT NULL").agg(F.min("seq")).scalar()
    return get_untimed_alarms(alarms).filter(
        coalesce(col("seq") < first_timed_seq, lit(True))
    )

"""Deduplicate records by arrival order.

These functions use aggregates rather than ranking windows, so hot keys are reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp, expr, max_by, min_by, struct

from mastwatch.model import RESULT_ID


def _select_per_key(
    rows: DataFrame,
    identity: Sequence[str],
    agg_func: Callable,
    extras: Sequence[Column],
) -> DataFrame:
    agg_exprs = (
        agg_func(name, "seq").alias(name)
        for name in rows.columns
        if name not in identity
    )
    return rows.groupBy(*identity).agg(*agg_exprs, *extras)


def newest(
    rows: DataFrame, identity: Sequence[str] = RESULT_ID, extras: Sequence[Column] = ()
) -> DataFrame:
    """Return the row with the largest ``seq`` per ``identity`` key, with ``extras`` aggregated over the key's rows."""
    return _select_per_key(rows, identity, max_by, extras)


def get_earliest_records(
    rows: DataFrame, identity: Sequence[str] = RESULT_ID, extras: Sequence[Column] = ()
) -> DataFrame:
    """Return the row with the smallest ``seq`` per ``identity`` key, with ``extras`` aggregated over the key's rows."""
    return _select_per_key(rows, identity, min_by, extras)


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Return the first delivery of each message, with its number of ``deliveries`` and ``last_received_at``."""
    extras = [
        count("*").alias("deliveries"),
        F.max("received_at").alias("last_received_at"),
    ]
    # Redeliveries share a channel and message ID. Rows without an ID are never treated as duplicates.
    keyed = messages.withColumn("alone", expr("if(message_id IS NULL, seq, NULL)"))
    return get_earliest_records(keyed, ("channel", "message_id", "alone"), extras).drop(
        "alone"
    )


def deduplicate_stream(stream: DataFrame, identity: Sequence[str]) -> DataFrame:
    """Emit the first row per ``identity`` key once, in the micro-batch in which it arrives.

    This is the equivalent of ``get_earliest_records`` for a stream in update mode. ``dropDuplicates``
    would keep an arbitrary row of that batch. Instead, the state store holds the first row and the
    timestamps of the first and last batch containing the key; a duplicate in a later batch makes them differ.
    """
    value_cols = [name for name in stream.columns if name not in (*identity, "seq")]
    return (
        stream.withColumn("batch_time", current_timestamp())
        .groupBy(*identity)
        .agg(
            F.min(struct("batch_time", "seq", *value_cols)).alias("first"),
            F.max("batch_time").alias("last_seen"),
        )
        .filter("first.batch_time = last_seen")
        .select(
            *(name if name in identity else f"first.{name}" for name in stream.columns)
        )
    )

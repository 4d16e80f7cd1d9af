"""Data quality checks on raw message logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from mastwatch.session import materialize
from mastwatch.sources.messages import MALFORMED, MISSING_TIME, OK, decode_alarms


def poison_report(messages: DataFrame) -> DataFrame:
    """Report poison messages per channel: their count, the first one, and how many messages precede it.

    A strict job would process only those preceding messages. Bodies are decoded once. The second pass reads only
    ``channel`` and ``seq``, and joins a table with one row per channel, materialized so that Spark knows its size.
    """
    bad_seq = f"if(status = '{OK}', NULL, seq)"
    channel_stats = materialize(
        decode_alarms(messages)
        .groupBy("channel")
        .agg(
            expr("count(*) AS messages"),
            expr(f"count({bad_seq}) AS bad_messages"),
            expr(f"min({bad_seq}) AS first_bad_seq"),
            expr(f"min(if(status = '{MALFORMED}', seq, NULL)) AS first_malformed_seq"),
        )
    )
    first_is_malformed = col("first_bad_seq") == col("first_malformed_seq")
    reason = when(first_is_malformed, MALFORMED).when(
        col("bad_messages") > 0, MISSING_TIME
    )
    return (
        messages.select("channel", "seq")
        .join(channel_stats, "channel")
        .groupBy(
            "channel",
            "messages",
            "bad_messages",
            "first_bad_seq",
            reason.alias("reason"),
        )
        .agg(expr("count_if(first_bad_seq IS NULL OR seq < first_bad_seq) AS passed"))
    )

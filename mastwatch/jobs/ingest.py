"""Batch ingestion of CSV uploads and message logs into tables, channels and window counts."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from mastwatch.functions.alarms import lookup
from mastwatch.model import ALARM_COLUMNS, DEFAULT_EXCHANGE, KEY, KINDS, RESULT_CHANNEL
from mastwatch.operators.event_time import get_untimed_alarms
from mastwatch.operators.routing import route_alarms, route_with_fallback
from mastwatch.operators.windows import aggregate_tumbling
from mastwatch.session import MaterializationScope, run_concurrently
from mastwatch.sources import messages, uploads
from mastwatch.sources.channels import (
    Channel,
    channel_root,
    get_last_seq,
    publish_routed,
    read_messages,
)
from mastwatch.sources.files import append_once, escape_path_name, save_table


def publish_records(
    records: DataFrame,
    bindings: DataFrame,
    output: str,
    exchange: str,
    delivery: str,
    file_order: Sequence[str] = uploads.LANDING_ORDER,
) -> None:
    """Publish each CSV record as JSON to its bound channels, or to ``unrouted``. Idempotent per ``delivery``.

    Sequence numbers follow ``file_order``, then line number. Invalid cells are logged, but their records are kept.
    """
    spark = records.sparkSession
    root = channel_root(output)
    with MaterializationScope(spark) as scope:
        cells = scope.cache(uploads.extract_raw_cells(records))
        alarms = uploads.cast_records(
            uploads.assign_seq(
                cells, get_last_seq(spark, root), scope.table, file_order
            )
        )
        routed = route_with_fallback(
            alarms.withColumn("exchange", lit(exchange)), bindings
        )
        encoded = routed.select(
            "seq",
            "channel",
            messages.alarm_message().alias("body"),
            "file_id",
            "routing_key",
        )
        run_concurrently(
            spark,
            lambda: publish_routed(encoded, root, delivery),
            lambda: append_once(
                uploads.bad_cells(cells), f"{output}/bad-cells", delivery
            ),
        )


def publish_uploads(
    records: DataFrame,
    bindings: DataFrame,
    output: str,
    exchange: str = DEFAULT_EXCHANGE,
    delivery: str | None = None,
) -> DataFrame:
    """Publish records in file arrival order and return all messages. Republishing a ``delivery`` is a no-op."""
    publish_records(
        records,
        bindings,
        output,
        exchange,
        f"upload-{escape_path_name(delivery or uuid.uuid4().hex)}",
    )
    return read_messages(
        records.sparkSession, channel_root(output), "file_id bigint, routing_key string"
    )


def count_uploads(
    records: DataFrame,
    bindings: DataFrame,
    output: str,
    exchange: str = DEFAULT_EXCHANGE,
) -> DataFrame:
    """Compute complete window counts for the three standard jobs over historical CSV data, with no lateness cutoff.

    The counts are saved and published as JSON. Records without an event time or a route go to separate tables.
    """
    spark = records.sparkSession
    with MaterializationScope(spark) as scope:
        alarms = scope.cache(uploads.cast_records(uploads.extract_raw_cells(records)))
        routed = route_alarms(alarms.withColumn("exchange", lit(exchange)), bindings)
        countable_alarms = routed.filter(
            col("channel").isin([kind.channel for kind in KINDS])
        )
        counts, *_ = run_concurrently(
            spark,
            lambda: save_table(
                aggregate_tumbling(countable_alarms, keys=["channel", *KEY]),
                f"{output}/counts",
            ),
            lambda: save_table(get_untimed_alarms(alarms), f"{output}/untimed"),
            lambda: save_table(
                routed.filter("channel IS NULL").drop("channel"), f"{output}/unrouted"
            ),
        )
    result_channel = Channel(spark, channel_root(output), RESULT_CHANNEL)
    counts_with_kind = counts.withColumn(
        "kind", lookup("channel", {kind.channel: kind.name for kind in KINDS})
    )
    seq = (monotonically_increasing_id() + (result_channel.last_seq() or 0) + 1).alias(
        "seq"
    )
    result_channel.publish(
        counts_with_kind.select(seq, messages.result_message().alias("body")),
        f"history-{uuid.uuid4().hex}",
    )
    return counts.select("channel", "window_start", "window_end", *KEY, "alarm_count")


def decode_log(message_log: DataFrame, output: str, strict: bool = False) -> DataFrame:
    """Decode a message log in one pass into a table partitioned by ``status``, and return the table.

    The ``status=ok`` partition holds the typed alarms. The others quarantine invalid messages with their
    raw body. With ``strict``, an invalid message fails the job instead and is identified in the error.
    """
    decoded = messages.decode_alarms(message_log)
    validated = messages.fail_on_rejected(decoded) if strict else decoded
    output_df = messages.clear_valid_bodies(validated).select(
        "seq", "channel", "received_at", *ALARM_COLUMNS, "body", "status"
    )
    return save_table(output_df, f"{output}/decoded-alarms", partition_by=["status"])

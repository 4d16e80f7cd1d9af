"""Streaming jobs that ingest raw input into durable tables and channels."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, isnull
from pyspark.sql.streaming import DataStreamWriter

from mastwatch.functions.times import utc_day
from mastwatch.jobs.ingest import publish_records
from mastwatch.model import DEFAULT_EXCHANGE
from mastwatch.operators.routing import build_standard_bindings
from mastwatch.session import MaterializationScope
from mastwatch.sources import uploads
from mastwatch.sources.tables import ALARM_FILES, ALARM_MESSAGES, ALARM_SCHEMA
from mastwatch.streaming.job import FolderSinkJob, MicroBatchJob, Source


class ForwardJob(MicroBatchJob):
    """Publishes a stream to a named channel exactly once. ``to_messages`` must return ``seq`` and ``body`` columns."""

    def __init__(
        self,
        spark: SparkSession,
        output: str | None,
        channel: str,
        to_messages: Callable[[DataFrame], DataFrame] = lambda df: df,
        any_order: bool = False,
    ):
        super().__init__(spark, output, f"to-{channel}")
        self.target = self.channel(channel)
        self.to_messages = to_messages
        self.any_order = any_order

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return self.to_messages(stream_df)

    def process(
        self, batch_df: DataFrame, batch_id: int, scope: MaterializationScope
    ) -> None:
        self.target.publish(batch_df, self.delivery(batch_id))

    def result(self) -> DataFrame:
        return self.target.read().select("seq", "channel", "body")


class TextIngestJob(ForwardJob):
    """Publishes text files with one raw message per line, as read by ``uploads.read_folder_lines``, to a channel.

    These messages have no ``seq``, so one is assigned in arrival order, continuing from the channel's high-water
    mark. If another producer publishes concurrently, the batch fails and ``seq`` is reassigned on replay.
    """

    def __init__(self, spark: SparkSession, output: str | None, channel: str):
        super().__init__(spark, output, channel, any_order=True)

    def process(
        self, batch_df: DataFrame, batch_id: int, scope: MaterializationScope
    ) -> None:
        lines_df = uploads.with_line_positions(batch_df, scope.table)
        sequenced_df = uploads.assign_seq(
            lines_df, self.target.last_seq() or 0, scope.table
        )
        self.target.publish(
            sequenced_df.selectExpr("seq", "line AS body"),
            self.delivery(batch_id),
            in_order=True,
        )


def _extract_records(df: DataFrame, scope: MaterializationScope) -> DataFrame:
    return (
        uploads.extract_table_records(df)
        if "content" in df.columns
        else uploads.extract_line_records(df, scope.table)
    )


class UploadPublisherJob(MicroBatchJob):
    """Publishes the records of each new CSV file to the channels of the standard counting jobs.

    Rows from the upload table are ordered by ``file_id``. With ``from_folder``, the input comes from
    ``uploads.read_folder_lines`` instead and is ordered by arrival.
    """

    name = "upload-publisher"
    reads = ALARM_FILES
    order = "file_id"

    def __init__(
        self, spark: SparkSession, output: str | None, from_folder: bool = False
    ):
        super().__init__(spark, output)
        self.any_order = from_folder

    def process(
        self, batch_df: DataFrame, batch_id: int, scope: MaterializationScope
    ) -> None:
        bindings = build_standard_bindings(self.spark, DEFAULT_EXCHANGE)
        order_cols = uploads.LANDING_ORDER if self.any_order else [self.order]
        records_df = _extract_records(batch_df, scope)
        delivery_id = self.delivery(batch_id)
        publish_records(
            records_df, bindings, self.output, DEFAULT_EXCHANGE, delivery_id, order_cols
        )

    def result(self) -> DataFrame:
        """Return the invalid cells that were replaced with a default value."""
        return self.appended(
            "bad-cells", "file_id bigint, column_name string, text string"
        )


class ArchiveJob(FolderSinkJob):
    """Archives every consumed message unchanged for replay, partitioned by channel and day."""

    name = "archive"
    reads = ALARM_MESSAGES

    def writer(self, source: Source) -> DataStreamWriter:
        messages_df = self.stream_of(source).withColumn("day", utc_day("received_at"))
        return self.to_folders(messages_df, ["channel", "day"])

    def result(self) -> DataFrame:
        archive_df = self.spark.read.schema(
            f"{ALARM_MESSAGES.schema}, day date"
        ).parquet(f"{self.output}/{self.name}")
        # Spark reads an empty partition value back as null.
        return archive_df.fillna("", "channel").select(
            "seq", "message_id", "channel", "day", "received_at", "body"
        )


class UploadLoaderJob(MicroBatchJob):
    """Loads each new CSV file exactly once into a typed alarm table, with its arrival time as ``ingested_at``.

    The input is either whole files, as in the upload table, or lines from ``uploads.read_folder_lines``.
    """

    name = "uploaded-alarms"
    reads = ALARM_FILES
    any_order = True

    def process(
        self, batch_df: DataFrame, batch_id: int, scope: MaterializationScope
    ) -> None:
        raw_df = uploads.extract_raw_cells(_extract_records(batch_df, scope)).drop(
            "position"
        )
        alarms_df = uploads.cast_records(raw_df).withColumnRenamed(
            "modified_at", "ingested_at"
        )
        self.append(
            alarms_df.withColumn("day", utc_day(coalesce("event_time", "ingested_at"))),
            self.name,
            batch_id,
        )

    def alarms(self) -> DataFrame:
        return self.appended(
            self.name,
            f"file_id bigint, {ALARM_SCHEMA}, ingested_at timestamp, day date",
        )

    def result(self) -> DataFrame:
        """Count the loaded records, and those with no event time, per file and day."""
        return (
            self.alarms()
            .groupBy("file_id", "day")
            .agg(
                count("*").alias("records"),
                count_if(isnull("event_time")).alias("stamped_records"),
                F.max("ingested_at").alias("ingested_at"),
            )
        )

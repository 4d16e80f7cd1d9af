"""Channels: named, durable, append-only logs of JSON messages.

A channel is a directory of Parquet batches called *deliveries*. A message has a sequence number ``seq``,
``channel``, ``received_at``, a JSON ``body`` and optional header columns. Jobs accept any
DataFrame with this schema, so another Spark source can replace a channel.

Each channel stores its high-water mark (highest ``seq``) in a marker's name. All producers number from that mark.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, lit

from mastwatch.sources import files
from mastwatch.sources.feeds import FileSource
from mastwatch.sources.files import PARQUET
from mastwatch.sources.tables import ALARM_MESSAGES


class OutOfOrderError(RuntimeError):
    """Raised when rows arrive out of sequence."""


def _schema(header_schema: str) -> str:
    return ", ".join(filter(None, [ALARM_MESSAGES.schema, header_schema]))


def read_messages(spark: SparkSession, path: str, header_schema: str = "") -> DataFrame:
    """Read messages from all channels under ``path``, including the columns in the DDL string ``header_schema``."""
    return files.read_appended(spark, path, _schema(header_schema))


def get_last_seq(spark: SparkSession, root: str) -> int:
    """Return the highest ``seq`` across all channels under ``root``, or 0 if there is none."""
    names = (
        unquote(name.removeprefix("channel="))
        for name in files.list_names(spark, root, "channel=")
    )
    return max(
        (Channel(spark, root, name).last_seq() or 0 for name in names), default=0
    )


def publish_routed(messages: DataFrame, root: str, delivery_id: str) -> None:
    """Append each message, in order, to the channel in its ``channel`` column, creating channels as needed."""

    def advance_high_water_marks(staging_path: str) -> None:
        ranges = (
            read_messages(messages.sparkSession, staging_path)
            .groupBy("channel")
            .agg(F.min("seq"), F.max("seq"))
        )
        for name, min_seq, max_seq in ranges.collect():
            Channel(messages.sparkSession, root, name).raise_mark(
                max_seq, above=min_seq
            )

    timestamped = messages.withColumn("received_at", current_timestamp())
    files.write_partitions_once(
        timestamped, root, ["channel"], delivery_id, advance_high_water_marks
    )


@dataclass(frozen=True)
class Channel:
    spark: SparkSession
    root: str
    name: str

    @property
    def path(self) -> str:
        return files.partition_path(self.root, "channel", self.name)

    def create(self) -> Channel:
        """Create the channel if it does not exist."""
        files.make_folder(self.spark, self.path)
        return self

    def _mark(self) -> int | None:
        return max(
            map(int, files.list_names(self.spark, f"{self.path}/_mark")), default=None
        )

    def last_seq(self) -> int | None:
        """Return the highest published ``seq``, scanning the channel only if its high-water mark is missing."""
        if (mark := self._mark()) is None and files.has_glob_match(
            self.spark, f"{self.path}/[!_.]*"
        ):
            return self.read().agg(F.max("seq")).first()[0]
        return mark

    def raise_mark(self, seq: int, above: int | None = None) -> None:
        """Advance the high-water mark to ``seq``, using a rename as a compare-and-swap between producers.

        Raises ``OutOfOrderError`` if the mark has already reached ``above``.
        """
        while (mark := self._mark()) is not None:
            if above is not None and above <= mark:
                raise OutOfOrderError(
                    f"Channel {self.name} has reached seq {mark}, so seq {above} cannot follow."
                )
            if seq <= mark or files.rename(
                self.spark, f"{self.path}/_mark/{mark}", f"{self.path}/_mark/{seq}"
            ):
                return
        files.make_folder(self.spark, f"{self.path}/_mark/{seq}")

    def publish(
        self, messages: DataFrame, delivery_id: str, in_order: bool = False
    ) -> None:
        """Atomically append rows with ``seq`` and ``body``. Empty input or a repeated ``delivery_id`` adds nothing.

        With ``in_order``, the delivery is rejected if another producer has already reached its first ``seq``.
        """

        def advance_high_water_mark(staging_path: str) -> None:
            min_seq, max_seq = (
                read_messages(self.spark, staging_path)
                .agg(F.min("seq"), F.max("seq"))
                .first()
            )
            self.raise_mark(max_seq, min_seq if in_order else None)

        timestamped = messages.withColumns(
            {"channel": lit(self.name), "received_at": current_timestamp()}
        )
        files.append_once(
            timestamped, self.path, delivery_id, when_staged=advance_high_water_mark
        )

    def read(self, header_schema: str = "") -> DataFrame:
        return read_messages(self.spark, self.path, header_schema)

    def feed(self, header_schema: str = "") -> FileSource:
        return FileSource(
            self.spark, self.create().path, _schema(header_schema), PARQUET.recursive()
        )

    def stream(self) -> DataFrame:
        """Read the messages as a stream. A delivery is never split across micro-batches."""
        return self.feed().stream()


def channel_root(output_dir: str) -> str:
    """Return the channel root directory for jobs that write to ``output_dir``."""
    return f"{output_dir}/channels"

"""Counting jobs for external producers and consumers, whose files contain raw JSON messages without a ``seq``.

Input is ordered by *delivery*: a file or folder that lands atomically at the top level of the input folder.
Deliveries pending at the same time are processed in name order. Lines within a delivery are unordered, so
they share one watermark: the minimum of the N latest distinct event times in previous deliveries.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    expr,
    lit,
    row_number,
    split_part,
    timestamp_micros,
    unix_micros,
)

from mastwatch.model import (
    ALARM_COLUMNS,
    KEY,
    KINDS,
    LATE_CHANNEL,
    RESULT_CHANNEL,
    RESULT_COLUMNS,
    AlarmKind,
)
from mastwatch.operators.firings import Windowing
from mastwatch.operators.watermarks import (
    LATE_ALLOWED,
    ON_TIME,
    LastN,
    classify_lateness,
)
from mastwatch.session import MaterializationScope
from mastwatch.sources import files, messages
from mastwatch.sources.feeds import FileSource
from mastwatch.sources.files import FileFormat
from mastwatch.sources.uploads import report_skipped
from mastwatch.streaming.windowed import SINGLE_STREAM_COLUMN, WindowJob

TEXT_LINES = FileFormat("text", {"lineSep": "\n"})

_LINE_SCHEMA = "value string"


class PlainTextCountingJob(WindowJob):
    """The standard counting job for an alarm kind, over files of any format with one string column, ``value``.

    Reads ``inputs/<kind.channel>`` and writes one message per row to ``my.output`` and ``late.events``
    under ``output``. Late alarms produce one correction per window and delivery.
    """

    def __init__(
        self,
        spark: SparkSession,
        inputs: str,
        output: str | None,
        kind: AlarmKind,
        source: FileFormat = TEXT_LINES,
        sink: FileFormat = TEXT_LINES,
    ):
        super().__init__(
            spark, output, Windowing(LastN(kind.watermark_events)), f"{kind.name}-lines"
        )
        self.kind, self.sink = kind, sink
        self.feed = FileSource(
            spark, f"{inputs}/{kind.channel}", _LINE_SCHEMA, source.recursive()
        )
        files.make_folder(spark, self.feed.path)

    def place_in(self, source: FileSource) -> Column:
        depth = files.qualify_path(self.spark, source.path).count("/") + 2
        return split_part("_metadata.file_path", lit("/"), lit(depth))

    def check_order(self, first_position: Any, last_processed: Any) -> None:
        """Skip order validation: a new delivery follows those already processed, regardless of name or date."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        lines = stream.select(
            self.place_in(self.feed).alias("delivery"), col("value").alias("body")
        )
        return messages.clear_valid_bodies(
            messages.decode_alarms(lines.withColumn("channel", lit(self.kind.channel)))
        )

    def usable(self, batch: DataFrame) -> DataFrame:
        return messages.filter_accepted(batch).select("delivery", *ALARM_COLUMNS)

    def set_aside(self, batch: DataFrame, batch_id: int) -> None:
        report_skipped(self.spark, self.feed.path)
        self.quarantine(messages.filter_rejected(batch), batch_id)

    def _latest_times(self, df: DataFrame) -> list[tuple[str, list[int]]]:
        """Return the latest ``watermark_events`` distinct event times per delivery, sorted by delivery name."""
        event_times = df.select(
            "delivery", unix_micros("event_time").alias("time")
        ).distinct()
        ranked = event_times.withColumn(
            "place",
            row_number().over(Window.partitionBy("delivery").orderBy(desc("time"))),
        )
        latest = ranked.filter(col("place") <= self.kind.watermark_events)
        return sorted(latest.groupBy("delivery").agg(collect_list("time")).collect())

    def classified(
        self,
        df: DataFrame,
        batch_id: int,
        scope: MaterializationScope,
        read_once: bool = False,
    ) -> DataFrame:
        """Classify rows by lateness, using the delivery's sequence number as each row's ``seq``."""
        buffer_size = self.kind.watermark_events
        state = self.watermarks.read(before=batch_id)
        seq, latest_times = (
            (0, []) if state is None else state.select("seq", "memory").first()
        )
        watermark_rows = []
        for delivery, event_times in self._latest_times(df):
            seq += 1
            watermark_rows.append(
                (
                    delivery,
                    seq,
                    min(latest_times, default=None),
                    len(latest_times) == buffer_size,
                )
            )
            latest_times = sorted({*latest_times, *event_times})[-buffer_size:]

        # Until the buffer is full, the watermark can still move backwards, so it must not close any window.
        watermark = timestamp_micros(
            lit(latest_times[0] if len(latest_times) == buffer_size else None).cast(
                "long"
            )
        )
        state_columns = {
            SINGLE_STREAM_COLUMN: lit(0),
            "watermark": watermark,
            "memory": lit(latest_times).cast("array<bigint>"),
        }
        seq_df = self.spark.range(1, numPartitions=1).select(lit(seq).alias("seq"))
        self.watermarks.save(seq_df.withColumns(state_columns), batch_id)

        timestamp_type = pa.timestamp("us", "UTC")
        row_type = pa.struct(
            {
                "delivery": pa.string(),
                "seq": pa.int64(),
                "watermark": timestamp_type,
                "is_firm": pa.bool_(),
            }
        )
        deliveries = df.sparkSession.createDataFrame(
            pa.Table.from_struct_array(pa.array(watermark_rows, row_type))
        )
        watermarked = df.join(broadcast(deliveries), "delivery").withColumn(
            SINGLE_STREAM_COLUMN, lit(0)
        )
        status = expr(
            f"if(status = '{LATE_ALLOWED}' AND NOT is_firm, '{ON_TIME}', status)"
        )
        return classify_lateness(
            watermarked, self.spec.size, self.spec.lateness
        ).withColumn("status", status)

    def _deliver(
        self, df: DataFrame, body: Column, channel: str, delivery_id: str
    ) -> None:
        files.append_once(
            df.select(body.alias("value")),
            f"{self.output}/{channel}",
            delivery_id,
            file_format=self.sink,
        )

    def publish(self, results: DataFrame, delivery_id: str) -> None:
        body = messages.encode_window_message(
            KEY, {"alarm_count": self.kind.count_field}
        )
        self._deliver(results, body, RESULT_CHANNEL, delivery_id)

    def publish_late(self, alarms: DataFrame, delivery_id: str) -> None:
        self._deliver(alarms, messages.alarm_message(), LATE_CHANNEL, delivery_id)

    def delivered(self, channel: str) -> DataFrame:
        """Return the ``body`` of every message written to ``channel`` by any job."""
        path = f"{self.output}/{channel}"
        read_format = self.sink.recursive()
        files.make_folder(self.spark, path)
        return self.spark.read.load(
            path, read_format.name, _LINE_SCHEMA, **read_format.options
        ).toDF("body")

    def result(self) -> DataFrame:
        """Return the maximum count published by any job for each kind, key and window."""
        results = messages.decode_results(self.delivered(RESULT_CHANNEL))
        return results.groupBy(*RESULT_COLUMNS[:-1]).agg(
            F.max("alarm_count").alias("alarm_count")
        )


def build_plain_text_jobs(
    spark: SparkSession,
    inputs: str,
    output: str,
    source: FileFormat = TEXT_LINES,
    sink: FileFormat = TEXT_LINES,
    kinds: Sequence[AlarmKind] = KINDS,
) -> list[PlainTextCountingJob]:
    """Build one counting job per alarm kind for the folders under ``inputs``. Run each on its own ``feed``."""
    return [
        PlainTextCountingJob(spark, inputs, output, kind, source, sink)
        for kind in kinds
    ]

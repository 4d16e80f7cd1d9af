"""Streaming event-time windows with exact lateness classification, late updates and a late-data side output.

Batches are ordered by ``seq``: each contains rows that arrived after those of the previous batch.
The state between batches consists of one watermark row per stream and the unexpired windows.
Both are stored as Parquet snapshots in the job's checkpoint, so they survive executor loss.
"""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit

from mastwatch.operators import firings
from mastwatch.operators.event_time import get_untimed_alarms
from mastwatch.operators.firings import Windowing
from mastwatch.operators.watermarks import TOO_LATE, classify_lateness, track_watermark
from mastwatch.session import MaterializationScope, run_concurrently
from mastwatch.sources import files
from mastwatch.streaming.job import MicroBatchJob
from mastwatch.streaming.state import SnapshotStore

SINGLE_STREAM_COLUMN = "stream"


class WatermarkedJob(MicroBatchJob):
    """Classifies rows as on time, late or too late, with the same results as on a static table."""

    def __init__(
        self,
        spark: SparkSession,
        output: str | None,
        spec: Windowing,
        name: str | None = None,
    ):
        super().__init__(spark, output, name)
        self.spec = replace(spec, streams=spec.streams or (SINGLE_STREAM_COLUMN,))
        self.watermarks = SnapshotStore(spark, f"{self.checkpoint}/watermarks")

    def classified(
        self,
        df: DataFrame,
        batch_id: int,
        scope: MaterializationScope,
        read_once: bool = False,
    ) -> DataFrame:
        """Add ``watermark``, ``window_start`` and ``status`` to timestamped rows, and save the updated watermarks."""
        spec = self.spec
        if spec.streams == (SINGLE_STREAM_COLUMN,):
            df = df.withColumn(SINGLE_STREAM_COLUMN, lit(0))
        state_df = self.watermarks.read(before=batch_id)
        watermarked_df, state_df = track_watermark(
            df, spec.watermark, spec.streams, state_df, scope.table, read_once
        )
        self.watermarks.save(state_df, batch_id)
        return classify_lateness(watermarked_df, spec.size, spec.lateness)

    def after_batch(self, windows_df: DataFrame, batch_id: int) -> DataFrame:
        """Join each row of ``windows_df`` to its stream's ``watermark`` as of the end of the batch."""
        join_keys = list(self.spec.streams)
        watermarks_df = self.watermarks.read(before=batch_id + 1).select(
            *join_keys, "watermark"
        )
        # Broadcast a single stream's only row: a shuffle join would send every window to one task.
        return windows_df.join(
            (
                broadcast(watermarks_df)
                if join_keys == [SINGLE_STREAM_COLUMN]
                else watermarks_df
            ),
            join_keys,
        )


class WindowJob(WatermarkedJob):
    """Publishes each window when the watermark closes it, and again for every late row within the allowed lateness."""

    def __init__(
        self,
        spark: SparkSession,
        output: str | None,
        spec: Windowing,
        name: str | None = None,
    ):
        super().__init__(spark, output, spec, name)
        self.open_windows = SnapshotStore(spark, f"{self.checkpoint}/windows")

    def usable(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows that are valid for windowing."""
        return batch_df.filter("event_time IS NOT NULL")

    def set_aside(self, batch_df: DataFrame, batch_id: int) -> None:
        """Quarantine the rows that are not valid for windowing."""
        self.quarantine(get_untimed_alarms(batch_df), batch_id)

    @abstractmethod
    def publish(self, results_df: DataFrame, delivery_id: str) -> None:
        """Write results, once per ``delivery_id``."""

    @abstractmethod
    def publish_late(self, late_df: DataFrame, delivery_id: str) -> None:
        """Write alarms whose window had expired, once per ``delivery_id``."""

    def account(
        self,
        batch_df: DataFrame,
        classified_df: DataFrame,
        batch_id: int,
        scope: MaterializationScope,
    ) -> None:
        """Record batch metrics. No-op by default."""

    def process(
        self, batch_df: DataFrame, batch_id: int, scope: MaterializationScope
    ) -> None:
        spec, delivery_id, batch_df = (
            self.spec,
            self.delivery(batch_id),
            scope.cache(batch_df),
        )
        classified_df = self.classified(self.usable(batch_df), batch_id, scope)
        partials_df = scope.cache(
            firings.build_window_partials(
                classified_df, spec, self._left_open(batch_id)
            )
        )
        run_concurrently(
            self.spark,
            lambda: self.publish(
                self._closed(firings.firings(partials_df, spec), batch_id), delivery_id
            ),
            lambda: self.publish_late(
                classified_df.filter(f"status = '{TOO_LATE}'"), delivery_id
            ),
            lambda: self.set_aside(batch_df, batch_id),
            lambda: self.open_windows.save(
                firings.get_open_windows(self.after_batch(partials_df, batch_id), spec),
                batch_id,
            ),
            lambda: self.account(batch_df, classified_df, batch_id, scope),
        )

    def _closed(self, results_df: DataFrame, batch_id: int) -> DataFrame:
        return (
            self.after_batch(results_df, batch_id)
            .filter(self.spec.is_closed())
            .drop("watermark")
        )

    def finish(self) -> None:
        last_batch_id = self.open_windows.newest()
        if last_batch_id is not None:
            files.make_folder(self.spark, self._flush_marker(last_batch_id))
            self._flush(last_batch_id)

    def _flush_marker(self, batch_id: int) -> str:
        return f"{self.checkpoint}/flushed/{batch_id}"

    def _flush(self, batch_id: int) -> DataFrame:
        """Publish the results still pending after a batch, and return the windows marked as flushed."""
        windows_df = self.open_windows.read(before=batch_id + 1)
        self.publish(
            firings.flush(windows_df, self.spec), f"{self.delivery(batch_id)}-flush"
        )
        return firings.mark_flushed(windows_df)

    def _left_open(self, batch_id: int) -> DataFrame | None:
        # If input resumes after ``finish``, treat the results it flushed as already published.
        last_batch_id = self.open_windows.newest(before=batch_id)
        if last_batch_id is not None and files.exists(
            self.spark, self._flush_marker(last_batch_id)
        ):
            return self._flush(last_batch_id)
        return self.open_windows.read(before=batch_id)

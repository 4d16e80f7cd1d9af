"""Base classes for streaming jobs: output folder layout, checkpointing, and idempotent writes."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import timedelta
from functools import cached_property, partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from mastwatch.functions.times import format_interval
from mastwatch.session import (
    MaterializationScope,
    parallelism,
    run_concurrently,
    work_folder,
)
from mastwatch.sources import files
from mastwatch.sources.channels import Channel, OutOfOrderError, channel_root
from mastwatch.sources.feeds import (
    FileSource,
    batch_bytes,
    group_files_into_steps,
    file_spans,
)
from mastwatch.sources.tables import ALARMS, Table
from mastwatch.streaming.progress import BatchPlan, ProgressTracker

# Either a file source, whose backlog is processed in bounded batches, or any streaming DataFrame.
Source = FileSource | DataFrame

_STREAM_DEFAULTS = {
    # State may outgrow the heap, so keep it on disk in RocksDB and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Let AQE coalesce the partitions of a small cached micro-batch so that it writes fewer files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
_QUERY_START_LOCK = threading.Lock()
# Number of salt buckets per output partition. Higher values allow smaller tasks but produce more files.
_LANES = 8


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are unset on the session. A query copies them when it starts."""
    with _QUERY_START_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


class StreamJob(ABC):
    """A streaming query that stores its outputs and checkpoint under one ``output`` folder.

    A new job with the same folder and ``name`` resumes from the existing checkpoint. Jobs with
    different names can share a folder, in which case they also share its channels.
    """

    name: str
    # The input table, and whether batches may arrive in any order rather than in ``seq`` order.
    reads: Table = ALARMS
    any_order = False
    # Default Spark settings for this job's query. Values set on the session take precedence.
    settings: Mapping[str, str] = {}

    def __init__(
        self, spark: SparkSession, output: str | None = None, name: str | None = None
    ):
        self.spark, self.output, self.name = (
            spark,
            output or work_folder(spark),
            name or self.name,
        )
        self.checkpoint = files.partition_path(
            f"{self.output}/checkpoints", "job", self.name
        )

    @abstractmethod
    def writer(self, source: Source) -> DataStreamWriter:
        """Build the query from ``source`` to the sink, without a trigger or checkpoint location."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the output that the job has written so far."""

    def finish(self) -> None:
        """Flush output that is waiting on later rows. Call this at the end of the input, not on a regular stop."""

    def stream_of(self, source: Source) -> DataFrame:
        return (
            source.stream(bounded=self.any_order)
            if isinstance(source, FileSource)
            else source
        )

    def start(self, source: Source, every: timedelta | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``. By default, process the available data and stop."""
        self._claim_name()
        trigger = (
            {"availableNow": True}
            if every is None
            else {"processingTime": format_interval(every)}
        )
        writer = (
            self.writer(source)
            .option("checkpointLocation", f"{self.checkpoint}/query")
            .trigger(**trigger)
        )
        shuffle_conf = {"spark.sql.shuffle.partitions": str(parallelism(self.spark))}
        with _temporary_defaults(
            self.spark, {**_STREAM_DEFAULTS, **shuffle_conf, **self.settings}
        ):
            return writer.start()

    def _claim_name(self) -> None:
        # If the checkpoint were lost, batch IDs would restart and new batches would be skipped as already written.
        marker_path = files.partition_path(f"{self.output}/_started", "job", self.name)
        if files.exists(self.spark, marker_path) and not files.exists(
            self.spark, self.checkpoint
        ):
            raise RuntimeError(
                f"The checkpoint {self.checkpoint} is gone; use a new job name or output folder."
            )
        files.make_folder(self.spark, self.checkpoint)
        files.make_folder(self.spark, marker_path)

    def input_from(self, data_dir: str) -> FileSource:
        """Return a file source for the job's input table in ``data_dir``."""
        return self.reads.feed(self.spark, data_dir)

    def drain(self, source: Source) -> None:
        """Process all available data, then stop."""
        self.start(source).awaitTermination()

    def run(self, source: Source) -> DataFrame:
        """Process a complete input, flush pending output, and return the result."""
        self.drain(source)
        self.finish()
        return self.result()

    def run_on(self, data_dir: str) -> DataFrame:
        return self.run(self.input_from(data_dir))


class FolderSinkJob(StreamJob):
    """A job that appends rows to a partitioned Parquet table using Spark's file sink.

    The sink sorts each task's rows in memory, where an input split takes many times its on-disk size.
    Rows are therefore shuffled into small partitions first, with the partition count scaling with batch size.
    """

    any_order = True
    settings = {
        # Rows buffered for the write take about eight times their shuffle size.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
        # Without this, shuffle files from completed batches accumulate until the next garbage collection.
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    }

    def to_folders(
        self, df: DataFrame, partition_cols: Sequence[str], *data_cols: Column | str
    ) -> DataStreamWriter:
        """Build a partitioned Parquet writer for ``df``, which must have a ``seq`` column.

        If ``data_cols`` are given, they are evaluated after the shuffle and replace the non-partition columns.
        """
        # Salt the key: rebalancing never splits one map task's output for a key, which under skew can be a whole split.
        salted_df = df.withColumn("_lane", pmod(xxhash64("seq"), lit(_LANES)))
        rebalanced_df = salted_df.hint("rebalance", *partition_cols, "_lane").drop(
            "_lane"
        )
        output_df = (
            rebalanced_df.select(*partition_cols, *data_cols)
            if data_cols
            else rebalanced_df
        )
        return (
            output_df.writeStream.format("parquet")
            .partitionBy(*partition_cols)
            .option("path", f"{self.output}/{self.name}")
        )


class MicroBatchJob(StreamJob):
    """A job that applies batch operators through ``foreachBatch`` so that it can write multiple outputs.

    Spark replays interrupted batches. Writes are therefore keyed by batch ID to make them
    idempotent, and state is read as of the start of the batch.

    Unless ``any_order`` is set, the job fails on rows that are out of order relative to earlier batches.
    Spark cannot split a backlog by ``seq``, so for a ``FileSource`` the job streams only row positions
    and then reads the new files in bounded steps, each processed and committed as its own batch.
    """

    output_mode = "append"
    # The column that orders the rows.
    order = "seq"

    def wanted(self) -> Column:
        """Return the predicate that selects the source rows for this job."""
        return lit(True)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the initial transformations. Pushdown is only guaranteed for filters and projections made here."""
        return stream_df

    @abstractmethod
    def process(
        self, batch_df: DataFrame, batch_id: int, scope: MaterializationScope
    ) -> None:
        """Write the outputs of one batch."""

    def writer(self, source: Source) -> DataStreamWriter:
        # Update mode implies Spark's state store, which operates on the stream itself and cannot run in steps.
        if (
            isinstance(source, FileSource)
            and not self.any_order
            and self.output_mode == "append"
        ):
            positions_df = source.places(self.place_in(source), self.wanted())
            return positions_df.writeStream.foreachBatch(
                partial(self._on_files, source)
            )
        prepared_df = self.prepare(self.stream_of(source).filter(self.wanted()))
        return prepared_df.writeStream.outputMode(self.output_mode).foreachBatch(
            self._on_batch
        )

    def place_in(self, source: FileSource) -> Column:
        return col(self.order)

    def check_order(self, min_position: Any, high_water_mark: Any) -> None:
        if (
            min_position is not None
            and high_water_mark is not None
            and min_position <= high_water_mark
        ):
            raise OutOfOrderError(
                f"Job {self.name} got {self.order} {min_position} after {self.order} {high_water_mark}. "
                "Its results depend on the order, so run it anew, under another name, on the complete input."
            )

    @cached_property
    def _progress(self) -> ProgressTracker:
        return ProgressTracker(self.spark, f"{self.checkpoint}/steps")

    def _on_files(
        self, source: FileSource, positions_df: DataFrame, batch_id: int
    ) -> None:
        def build_plan(previous_plan: BatchPlan) -> BatchPlan:
            spans = file_spans(positions_df)
            self.check_order(spans[0].first if spans else None, previous_plan.reached)
            max_position = max((span.last for span in spans), default=None)
            return previous_plan.followed_by(
                group_files_into_steps(spans, batch_bytes(self.spark)), max_position
            )

        query_source = replace(source, spark=positions_df.sparkSession)
        for step_id, paths in self._progress.steps_to_do(batch_id, build_plan):
            with MaterializationScope(self.spark) as scope:
                self.process(
                    self.prepare(query_source.read(paths).filter(self.wanted())),
                    step_id,
                    scope,
                )

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        def build_plan(previous_plan: BatchPlan) -> BatchPlan:
            min_position, max_position = batch_df.agg(
                F.min(self.order), F.max(self.order)
            ).first()
            self.check_order(min_position, previous_plan.reached)
            return previous_plan.followed_by([[]], max_position)

        with MaterializationScope(self.spark) as scope:
            if self.output_mode == "update":
                # Reading the batch commits its state, so read it exactly once, even on a replay.
                batch_df = scope.table(batch_df)
            elif not self.any_order:
                batch_df = scope.cache(batch_df)
            for step_id, _ in (
                [(batch_id, [])]
                if self.any_order
                else self._progress.steps_to_do(batch_id, build_plan)
            ):
                self.process(batch_df, step_id, scope)

    def delivery(self, batch_id: int) -> str:
        """Return the idempotency key that identifies this job's batch in shared outputs."""
        return f"{files.escape_path_name(self.name)}-{batch_id:09d}"

    def channel(self, name: str) -> Channel:
        """Return the named output channel, creating it if it does not exist."""
        return Channel(self.spark, channel_root(self.output), name).create()

    def append(self, df: DataFrame, table: str, batch_id: int) -> None:
        files.append_once(df, f"{self.output}/{table}", self.delivery(batch_id))

    def appended(self, table: str, schema: str) -> DataFrame:
        return files.read_appended(self.spark, f"{self.output}/{table}", schema)

    def quarantine(self, rejected_df: DataFrame, batch_id: int) -> None:
        """Append rejected rows, which have a ``reason`` column, to the quarantine table."""
        self.append(rejected_df, "quarantine", batch_id)


def run_jobs_concurrently(
    jobs: Sequence[StreamJob], sources: Sequence[Source], every: timedelta | None = None
) -> None:
    """Run each job on its source until all queries terminate. If one fails, stop the others."""
    queries: list[StreamingQuery] = []
    try:
        queries.extend(
            job.start(source, every) for job, source in zip(jobs, sources, strict=True)
        )
        active_queries = queries
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()


def finish_all(jobs: Sequence[StreamJob]) -> None:
    run_concurrently(jobs[0].spark, *(job.finish for job in jobs))

"""Helpers for Spark session setup, the checkpoint directory, materialization and concurrent actions."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct

from mastwatch.sources import files

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # A micro-batch runs several plans; the default of 100 entries would recompile them every time.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording a Python call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Temporary tables written by ``materialize``. Safe to delete at exit, as nothing outside this process refers to them.
_materialized: list[tuple[SparkSession, str]] = []


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for this library. Results do not depend on these defaults."""
    builder = SparkSession.builder.appName("mastwatch").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def parallelism(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, or one per core (at least Spark's default on a cluster)."""
    conf_key = "spark.sql.shuffle.partitions"
    context = spark.sparkContext
    if configured := spark.conf.get(conf_key, None):
        return int(configured)
    return max(
        context.defaultParallelism,
        1 if context.master.startswith("local") else int(spark.conf.get(conf_key)),
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="mastwatch-"))
    return context.getCheckpointDir()


def work_folder(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/mastwatch-{uuid.uuid4().hex}"


def _materialize_to_parquet(
    spark: SparkSession, rows: DataFrame, path: str
) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to Parquet to truncate its lineage. The files survive executor loss but not process exit."""
    spark = rows.sparkSession
    path = work_folder(rows.sparkSession)
    _materialized.append((spark, path))
    return _materialize_to_parquet(spark, rows, path)


@atexit.register
def _release_materialized() -> None:
    # If the JVM has already shut down, the tables are left behind, as they are after a crash.
    with suppress(Py4JError, ConnectionError):
        while _materialized:
            files.remove(*_materialized.pop())


def hide_partitioning(aggregated: DataFrame) -> DataFrame:
    """Hide an aggregate's partitioning from the optimizer before joining it back to rows with a hot key.

    Spark only optimizes a skewed join if both sides were shuffled specifically for that join.
    """
    return aggregated.select(inline(array(struct("*"))))


class MaterializationScope:
    """Context manager that releases cached and materialized intermediate results on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._cached: list[DataFrame] = []
        self._written: list[str] = []

    def cache(self, rows: DataFrame) -> DataFrame:
        """Persist ``rows`` on the executors; lost blocks are recomputed."""
        if not rows.is_cached:
            self._cached.append(rows.persist())
        return rows

    def table(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows`` like ``materialize``, but delete the table when the scope exits."""
        path = work_folder(self._spark)
        self._written.append(path)
        return _materialize_to_parquet(self._spark, rows, path)

    def __enter__(self) -> MaterializationScope:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for rows in reversed(self._cached):
            rows.unpersist()
        for path in self._written:
            files.remove(self._spark, path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

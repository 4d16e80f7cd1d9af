"""Streaming file sources and helpers for splitting their backlog into size-bounded steps."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from mastwatch.sources import files
from mastwatch.sources.files import PARQUET, FileFormat

# Session config key for the number of input bytes a job processes per commit.
BATCH_BYTES_SETTING = "spark.mastwatch.batchBytes"
_BATCH_BYTES_PER_CORE = 128 * 2**20


def batch_bytes(spark: SparkSession) -> int:
    configured = spark.conf.get(BATCH_BYTES_SETTING, None)
    return int(
        configured or spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    )


def file_stream(spark: SparkSession, bounded: bool = False) -> DataStreamReader:
    """Build the reader used by all file streams. ``bounded`` batches select whole files by age, not by ``seq``."""
    # By default Spark ignores new files over a week older than the latest one, which could skip restored files.
    reader = spark.readStream.option("maxFileAge", "365000d")
    return (
        reader.option("maxBytesPerTrigger", batch_bytes(spark)) if bounded else reader
    )


class FileSpan(NamedTuple):
    """A file and the ``first`` and ``last`` positions of its rows in arrival order."""

    first: Any
    last: Any
    path: str
    size: int


def file_spans(positions: DataFrame) -> list[FileSpan]:
    """Collect one span per file from ``FileSource.places`` rows; no more entries than Spark's own file listing."""
    spans = positions.groupBy("path", "size").agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    return sorted(map(FileSpan._make, spans.select(*FileSpan._fields).collect()))


def group_files_into_steps(
    spans: Sequence[FileSpan], max_bytes: int
) -> list[list[str]]:
    """Group sorted files into consecutive steps of up to ``max_bytes``; overlapping files stay together regardless."""
    steps: list[list[str]] = []
    step_bytes, max_position = 0, None
    for first, last, path, size in spans:
        if not steps or (first > max_position and step_bytes + size > max_bytes):
            steps.append([])
            step_bytes, max_position = 0, last
        steps[-1].append(path)
        step_bytes = step_bytes + size
        max_position = max(max_position, last)
    return steps


@dataclass(frozen=True)
class FileSource:
    """A file or directory that supports streaming reads as well as batch reads of individual files."""

    spark: SparkSession
    path: str
    schema: str
    format: FileFormat = PARQUET

    def stream(self, bounded: bool = False) -> DataFrame:
        """Stream existing files first, then new files as they arrive."""
        parent_dir, _, name = self.path.rpartition("/")
        # A file stream accepts a directory or a glob pattern, but not a plain file path.
        pattern = (
            f"{parent_dir}/{{{name}}}"
            if files.is_file(self.spark, self.path)
            else self.path
        )
        return file_stream(self.spark, bounded).load(
            pattern, self.format.name, self.schema, **self.format.options
        )

    def places(self, position: Column, predicate: Column) -> DataFrame:
        """Stream only the position (``place``), file ``path`` and file ``size`` of rows matching ``predicate``."""
        metadata_cols = (
            col(f"_metadata.file_{name}").alias(name) for name in ("path", "size")
        )
        return (
            self.stream()
            .filter(predicate)
            .select(position.alias("place"), *metadata_cols)
        )

    def read(self, paths: Sequence[str]) -> DataFrame:
        """Read files by their URL-encoded paths, as returned by ``places``."""
        escaped_paths = [
            re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(path)) for path in paths
        ]
        path_options = (
            {} if files.is_file(self.spark, self.path) else {"basePath": self.path}
        )
        return self.spark.read.load(
            escaped_paths,
            self.format.name,
            self.schema,
            **path_options,
            **self.format.options,
        )

"""Parquet-backed state for micro-batch jobs: small snapshots and large merge-on-read tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from time import monotonic

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType, TimestampType

from mastwatch.functions.times import HOUR, epoch_hour
from mastwatch.sources import files


class _VersionedStore:
    """Stores each version in a write-once folder. An instance only deletes versions that it wrote itself."""

    _prefix = files.VERSION_PREFIX

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._written: set[int] = set()

    def _path(self, version: int) -> str:
        return f"{self.folder}/{files.version_name(version, self._prefix)}"

    def _versions(self, before: int | None) -> list[int]:
        versions = files.list_versions(self.spark, self.folder, self._prefix)
        return [version for version in versions if before is None or version < before]

    def newest(self, before: int | None = None) -> int | None:
        return max(self._versions(before), default=None)

    def _write(self, df: DataFrame, version: int) -> None:
        if files.write_once(df, self.folder, files.version_name(version, self._prefix)):
            self._written.add(version)

    def _discard(self, version: int) -> None:
        self._written.remove(version)
        files.remove(self.spark, self._path(version))


class SnapshotStore(_VersionedStore):
    """Stores a full state snapshot per micro-batch. Intended for small state that is bounded by a watermark."""

    _schema: StructType | None = None

    def read(self, before: int | None = None) -> DataFrame | None:
        """Return the latest snapshot, optionally ``before`` a given batch, or None if there is none."""
        version = self.newest(before)
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return None if version is None else reader.parquet(self._path(version))

    def save(self, state_df: DataFrame, batch_id: int) -> None:
        self._schema = state_df.schema
        self._write(state_df, batch_id)
        # Replaying this batch requires the previous snapshot, but nothing older.
        for version in sorted(self._written)[:-2]:
            self._discard(version)


class MergeTable(_VersionedStore):
    """A keyed merge-on-read table that supports upserts without a full rewrite.

    ``merge`` reduces any set of table rows to one per key, for example by summing counts or keeping the
    latest. Each upsert appends a segment, and reads merge the segments. Compaction is tiered: every eighth
    segment compacts the previous seven, every 64th also the previous seven compacted segments, and so on.
    After n upserts, a read merges O(log n) segments and each row has been rewritten O(log n) times.

    ``cluster_by`` optionally names a timestamp or integer key column. Rows are then bucketed by its hour or
    value and sorted by bucket (the ``shelf`` column), which lets ``lookup`` skip the other buckets. Segments
    superseded by compaction are kept for ``retention`` so that in-flight reads can finish.
    """

    FAN_IN = 8
    _SHELVES = 16_384
    _prefix = files.SEGMENT_PREFIX

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        cluster_by: str | None = None,
        retention: timedelta = HOUR,
    ):
        super().__init__(spark, folder)
        self._schema = StructType.fromDDL(schema)
        self._merge = merge
        self._cluster_by = cluster_by
        self._retention = retention
        self._absorbed_at: dict[int, float] = {}

    def _first_covered(self, version: int) -> int:
        span = 1
        while (version + 1) % (span * self.FAN_IN) == 0:
            span *= self.FAN_IN
        return version + 1 - span

    def _pieces(self, before: int | None) -> list[int]:
        segments: list[int] = []
        for version in reversed(self._versions(before)):
            if not segments or version < self._first_covered(segments[-1]):
                segments.append(version)
        return segments

    def _shelf(self) -> Column:
        is_timestamp = isinstance(
            self._schema[self._cluster_by].dataType, TimestampType
        )
        return pmod(
            epoch_hour(self._cluster_by) if is_timestamp else self._cluster_by,
            lit(self._SHELVES),
        ).cast("int")

    def _scan(self, segments: list[int]) -> DataFrame:
        file_schema = StructType(list(self._schema)).add("shelf", "integer")
        return files.read_folders(
            self.spark, [self._path(segment) for segment in segments], file_schema
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *(
                f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self._schema
            )
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        return self._conform(self._merge(self._conform(df)))

    def upsert(self, df: DataFrame, version: int) -> None:
        """Merge ``df`` into the table. Versions increase from 0, and repeating a version leaves the data unchanged."""
        to_compact = [
            segment
            for segment in self._pieces(version)
            if segment >= self._first_covered(version)
        ]
        merged_df = self._merged(
            self._conform(df).union(self._conform(self._scan(to_compact)))
            if to_compact
            else df
        )
        if self._cluster_by:
            merged_df = merged_df.withColumn(
                "shelf", self._shelf()
            ).sortWithinPartitions("shelf")
        self._write(merged_df, version)
        self._retire(to_compact)

    def _retire(self, newly_superseded: list[int]) -> None:
        """Delete superseded segments past their retention. Keep ``newly_superseded``, which a replay still needs."""
        now = monotonic()
        for segment, superseded_at in list(self._absorbed_at.items()):
            if (
                now - superseded_at >= self._retention.total_seconds()
                and segment not in newly_superseded
            ):
                del self._absorbed_at[segment]
                self._discard(segment)
        self._absorbed_at.update(
            (segment, now) for segment in newly_superseded if segment in self._written
        )

    def read(self) -> DataFrame:
        """Return the current rows. Filters on key columns are pushed down to the file scan."""
        segments = self._pieces(None)
        df = self._scan(segments)
        return self._merged(df) if len(segments) > 1 else self._conform(df)

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows that match ``keys_df`` on all its columns, optionally as they were ``before`` a version."""
        segments = self._pieces(before)
        df = self._scan(segments)
        if not segments:
            return self._conform(df)
        if self._cluster_by:
            bucket_ids = [
                str(row[0])
                for row in keys_df.select(self._shelf()).distinct().collect()
            ]
            df = df.filter(f"shelf IN ({', '.join(bucket_ids) or 'NULL'})")
        return self._merged(df.join(keys_df.distinct(), keys_df.columns, "semi"))

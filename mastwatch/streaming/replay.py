"""Replay a stored log to a job one slice at a time, in its original arrival order."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx

from mastwatch.sources import files
from mastwatch.sources.feeds import FileSource


def slices(log_df: DataFrame, count: int) -> list[DataFrame]:
    """Split ``log_df`` into at most ``count`` contiguous ``seq`` ranges with roughly equal row counts."""
    if count < 2:
        return [log_df]
    quantiles = (
        log_df.agg(
            percentile_approx("seq", [i / count for i in range(1, count)], 10 * count)
        ).first()[0]
        or []
    )
    bounds = [-(2**63), *sorted(set(quantiles)), 2**63]
    return [
        log_df.filter(col("seq").between(low, high - 1))
        for low, high in pairwise(bounds)
        if low < high
    ]


class ReplaySource:
    """Writes slices of a log, unchanged, to a folder that jobs read as a stream."""

    def __init__(self, log_df: DataFrame, folder: str, count: int):
        self.slices = slices(log_df, count)
        self._log = log_df
        self._folder = folder
        files.make_folder(log_df.sparkSession, folder)

    def deliver(self, index: int) -> None:
        files.write_once(self.slices[index], self._folder, f"slice-{index:06d}")

    def feed(self) -> FileSource:
        return FileSource(
            self._log.sparkSession,
            self._folder,
            self._log.schema.toDDL(),
            files.PARQUET.recursive(),
        )

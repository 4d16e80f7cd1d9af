"""Running aggregates over ordered groups of any size.

A window function processes each group in a single task, which fails when the group is one station
or the whole stream. Large groups are therefore split into *blocks* of consecutive rows. Each block
is summarised, a prefix scan over the few summaries gives each block its initial state, and the
blocks are then processed in parallel. Smaller groups are not split and incur no overhead.

As in Spark's own range partitioning, sampling only determines the block boundaries; every row is
processed, and results do not depend on where the boundaries are.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import inf
from typing import NamedTuple

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    last,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import TimestampType

from mastwatch.operators.aggregates import Aggregate
from mastwatch.session import parallelism

BLOCK_COLUMN = "block"
# Block number for groups that are not split.
UNSPLIT_BLOCK = -1
# Sort key for a row that must precede every ``seq``.
MIN_ORDER_VALUE = -(2**63)

# Session setting that fixes the rows per block, instead of deriving it from the input's size.
BLOCK_ROWS_SETTING = "spark.mastwatch.blockRows"
_MIN_BLOCK_ROWS = 1_000
# Below this size, splitting a group is slower than sorting it in a single task.
_MIN_SPLIT_ROWS = 50_000
_MAX_BLOCK_ROWS = 2_000_000
_BLOCKS_PER_PARTITION = 16
# Together these cap the sample at about two million values, regardless of input size.
_MAX_BLOCKS = 65_536
_SAMPLES_PER_BLOCK = 32


def preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class OrderedBlocks:
    """Rows with a ``block`` column that is non-decreasing within each ``by`` group when sorted by ``order``."""

    rows: DataFrame
    by: tuple[str, ...]
    order: tuple[str, ...]
    is_cut: bool

    @property
    def block_id(self) -> list[str]:
        return [*self.by, BLOCK_COLUMN]

    @property
    def window(self) -> WindowSpec:
        """Window spec partitioned by group and block, and sorted by ``order``."""
        return Window.partitionBy(*self.block_id).orderBy(*self.order)

    @property
    def cut_rows(self) -> DataFrame:
        return self.rows.filter(f"{BLOCK_COLUMN} <> {UNSPLIT_BLOCK}")

    def running(self, aggregates: Sequence[Aggregate]) -> DataFrame:
        """Add running aggregates over each group, up to and including the current row."""
        frame = cumulative_frame(self.window)
        block_aggs = {agg.name: agg.of_rows().over(frame) for agg in aggregates}
        if not self.is_cut:
            return self.rows.withColumns(block_aggs)
        with_prefix = self._with_earlier(
            {agg.name: agg.of_rows() for agg in aggregates},
            {agg.name: agg.of_parts() for agg in aggregates},
        )
        group_aggs = {
            agg.name: agg.combine(col("earlier")[agg.name], col(agg.name))
            for agg in aggregates
        }
        return (
            with_prefix.withColumns(block_aggs).withColumns(group_aggs).drop("earlier")
        )

    def last_before(self, input_col: str, output_col: str) -> DataFrame:
        """Add ``output_col``, the last non-null value of ``input_col`` among the group's preceding rows."""
        last_in_block = last(input_col, ignorenulls=True).over(
            preceding_frame(self.window)
        )
        if not self.is_cut:
            return self.rows.withColumn(output_col, last_in_block)
        sort_key = col(self.order[0]) if len(self.order) == 1 else struct(*self.order)
        with_prefix = self._with_earlier(
            {output_col: max_by(input_col, when(isnotnull(input_col), sort_key))},
            {output_col: last(output_col, ignorenulls=True)},
        )
        return with_prefix.withColumn(
            output_col, coalesce(last_in_block, col("earlier")[output_col])
        ).drop("earlier")

    def _with_earlier(
        self, summary_exprs: Mapping[str, Column], merge_exprs: Mapping[str, Column]
    ) -> DataFrame:
        """Add the struct ``earlier``, which holds the merged summaries of the group's preceding blocks."""
        summaries = self.cut_rows.groupBy(*self.block_id).agg(
            *(expr.alias(name) for name, expr in summary_exprs.items())
        )
        preceding_blocks = preceding_frame(
            Window.partitionBy(*self.by).orderBy(BLOCK_COLUMN)
        )
        prefix = struct(
            *(
                expr.over(preceding_blocks).alias(name)
                for name, expr in merge_exprs.items()
            )
        )
        return self.rows.join(
            summaries.select(*self.block_id, prefix.alias("earlier")),
            self.block_id,
            "left",
        )


class _BoundarySample(NamedTuple):
    """Hashes of the ``groups`` to split, their sampled sort keys (``places``), and the sample count per block."""

    groups: np.ndarray
    places: list[np.ndarray]
    per_block: int


def split_into_ordered_blocks(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    like: DataFrame | None = None,
) -> OrderedBlocks:
    """Split the large groups of ``df`` into blocks of consecutive rows.

    ``order_cols`` is one or two numeric or timestamp columns; the second breaks ties in the first.
    Neither they nor ``group_cols`` may contain nulls. The input is counted and sampled eagerly, so
    if it is expensive to compute, pass a cheaper DataFrame with the same large groups as ``like``.
    """
    group_cols, order_cols = tuple(group_cols), tuple(order_cols)
    group_hash = f"xxhash64({', '.join(f'`{name}`' for name in group_cols) or 0})"
    sort_exprs = [_numeric_expr(df, name) for name in order_cols]
    sample = _sample_large_groups(
        df if like is None else like,
        group_hash,
        sort_exprs,
        _MIN_SPLIT_ROWS if group_cols else 0,
    )
    if sample is None:
        return OrderedBlocks(
            df.withColumn(BLOCK_COLUMN, lit(UNSPLIT_BLOCK).cast("long")),
            group_cols,
            order_cols,
            is_cut=False,
        )
    numbered = _with_block_number(df, sort_exprs, sample)
    is_large = f"{group_hash} IN ({_format_sql_literals(sample.groups, 'L')})"
    return OrderedBlocks(
        numbered.withColumn(
            BLOCK_COLUMN,
            F.expr(f"if({is_large}, bigint({BLOCK_COLUMN}), {UNSPLIT_BLOCK})"),
        ),
        group_cols,
        order_cols,
        is_cut=True,
    )


def _with_block_number(
    df: DataFrame, sort_exprs: Sequence[str], sample: _BoundarySample
) -> DataFrame:
    """Assign block numbers by sort key range, with about ``sample.per_block`` sampled rows in each range."""
    leading_keys = sample.places[0]
    samples_per_block = sample.per_block
    bucketed = _with_bucket(
        df, sort_exprs[0], np.sort(leading_keys)[::samples_per_block], BLOCK_COLUMN
    )
    # Doubles represent integers exactly below 2**53, so equal doubles imply equal source values.
    values, counts = np.unique(leading_keys, return_counts=True)
    hot_keys = values[(counts > samples_per_block) & (np.abs(values) < 2**53)]
    if len(hot_keys) == 0 or len(sort_exprs) == 1:
        return bucketed
    # A hot key always starts a range. Split its rows by the second sort key; the rest of the range follows.
    tie_boundaries = np.sort(sample.places[1][np.isin(leading_keys, hot_keys)])[
        ::samples_per_block
    ]
    sub_block = f"if({sort_exprs[0]} IN ({_format_sql_literals(hot_keys, 'D')}), tie_bucket, {len(tie_boundaries) + 1})"
    block_number = F.expr(f"{BLOCK_COLUMN} * {len(tie_boundaries) + 2} + {sub_block}")
    return (
        _with_bucket(bucketed, sort_exprs[1], tie_boundaries, "tie_bucket")
        .withColumn(BLOCK_COLUMN, block_number)
        .drop("tie_bucket")
    )


def _format_sql_literals(numbers: np.ndarray, type_suffix: str) -> str:
    return ", ".join(f"{number!r}{type_suffix}" for number in numbers.tolist())


def _numeric_expr(df: DataFrame, name: str) -> str:
    is_timestamp = isinstance(df.schema[name].dataType, TimestampType)
    return f"double(unix_micros(`{name}`))" if is_timestamp else f"double(`{name}`)"


def _sample_large_groups(
    df: DataFrame, group_hash: str, sort_exprs: Sequence[str], min_split_rows: int
) -> _BoundarySample | None:
    spark, total_rows = df.sparkSession, df.count()
    if configured_rows := spark.conf.get(BLOCK_ROWS_SETTING, None):
        target_rows = min_split_rows = int(configured_rows)
    else:
        target_rows = min(
            max(
                total_rows // (_BLOCKS_PER_PARTITION * parallelism(spark)),
                _MIN_BLOCK_ROWS,
            ),
            _MAX_BLOCK_ROWS,
        )
    block_rows = max(target_rows, total_rows // _MAX_BLOCKS)
    split_threshold = max(block_rows, min_split_rows)
    samples_per_block = min(_SAMPLES_PER_BLOCK, block_rows)
    if total_rows <= split_threshold:
        return None
    sample = (
        df.selectExpr(group_hash, *sort_exprs)
        .sample(samples_per_block / block_rows, seed=1)
        .toArrow()
    )
    hashes, *sort_keys = (column.to_numpy() for column in sample.columns)
    groups, counts = np.unique(hashes, return_counts=True)
    large_groups = groups[counts * block_rows > split_threshold * samples_per_block]
    return (
        _BoundarySample(
            large_groups,
            [values[np.isin(hashes, large_groups)] for values in sort_keys],
            samples_per_block,
        )
        if len(large_groups)
        else None
    )


def _with_bucket(
    df: DataFrame, value_expr: str, boundaries: np.ndarray, output_col: str
) -> DataFrame:
    """Add a bucket index: the number of distinct ``boundaries`` at or below ``value_expr``."""
    bucketizer = Bucketizer(
        splits=[-inf, *np.unique(boundaries).tolist(), inf],
        inputCol="bucket_input",
        outputCol=output_col,
    )
    return bucketizer.transform(df.withColumn("bucket_input", F.expr(value_expr))).drop(
        "bucket_input"
    )

"""Track an *anchor*: a reference value that is replaced only when a new value differs by more than a threshold.

The delta trigger and the alert cooldown both use this logic. It cannot be expressed as a window function,
because the anchor depends on every earlier update, so it runs as a sequential scan over Arrow
batches of sorted rows. Hot keys are still processed in parallel: each block first precomputes
its exit anchor for every possible entry anchor.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    max_by,
    pandas_udf,
    row_number,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from mastwatch.operators import anchor_scan
from mastwatch.operators.aggregates import (
    ALARM_COUNT,
    VALUE_SUM,
    Aggregate,
    to_partials,
)
from mastwatch.operators.ordered import (
    MIN_ORDER_VALUE,
    BLOCK_COLUMN,
    OrderedBlocks,
    split_into_ordered_blocks,
)

# Serialize the scan functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(anchor_scan)

_TOTALS = (ALARM_COUNT, VALUE_SUM)


def _scan_in_row_order(scan_fn, threshold: float, *columns: Column | str) -> Column:
    """Apply ``scan_fn`` as a pandas UDF, relying on the sort order of the preceding window operator.

    The UDF is marked nondeterministic to stop Spark from pushing filters between the sort and the scan.
    """

    def run(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        return scan_fn(batches, threshold)

    return pandas_udf(run, "double").asNondeterministic()(*columns)


def _compute_entry_anchors(
    blocks: OrderedBlocks, value_col: str, threshold: float
) -> DataFrame:
    """Compute the entry anchor for each block of a split group."""
    block_id = blocks.block_id
    sort_keys = [(name, "ascending") for name in blocks.order]
    split_rows = blocks.cut_rows.select(
        *dict.fromkeys([*block_id, *blocks.order, value_col])
    )
    schema = split_rows.selectExpr(
        *block_id, "0L AS place", "0D AS candidate", "0D AS exit"
    ).schema
    arrow_schema = to_arrow_schema(schema)

    def compute_block_exits(block: pa.Table) -> pa.Table:
        candidates, exit_anchors = zip(
            *anchor_scan.compute_exit_anchors(
                block.sort_by(sort_keys)[value_col].to_pylist(), threshold
            )
        )
        keys = block.select(block_id).slice(0, len(exit_anchors)).columns
        return pa.table(
            [
                *keys,
                list(range(len(exit_anchors))),
                list(candidates),
                list(exit_anchors),
            ],
            schema=arrow_schema,
        )

    is_group_start = (
        row_number().over(Window.partitionBy(*blocks.by).orderBy(BLOCK_COLUMN, "place"))
        == 1
    )
    entry_anchor = _scan_in_row_order(
        anchor_scan.block_entries, threshold, "starts", "place", "candidate", "exit"
    )
    return (
        split_rows.groupBy(*block_id)
        .applyInArrow(compute_block_exits, schema)
        .withColumn("starts", is_group_start)
        .withColumn("entry", entry_anchor)
        .where("place = 0")
        .select(*block_id, "entry")
    )


def with_anchor(
    blocks: OrderedBlocks,
    value_col: str,
    threshold: float,
    running_aggregates: Sequence[Aggregate] = (),
) -> DataFrame:
    """Add ``anchor``, the reference value after each row, and ``moved``, whether the row replaced an existing anchor.

    A group's first value is its initial anchor. A later value replaces the anchor if they differ by more
    than ``threshold``. ``value_col`` must contain finite doubles. Any ``running_aggregates``
    are also added, reusing the same shuffle.
    """
    if threshold < 0:
        raise ValueError("The threshold must not be negative")
    df = blocks.running(running_aggregates) if running_aggregates else blocks.rows
    if blocks.is_cut:
        df = df.join(
            _compute_entry_anchors(blocks, value_col, threshold),
            blocks.block_id,
            "left",
        )
    else:
        df = df.withColumn("entry", lit(None).cast("double"))
    exceeds_threshold = F.abs(col(value_col) - col("met")) > threshold
    return (
        df.withColumn("starts", row_number().over(blocks.window) == 1)
        .withColumn(
            "met",
            _scan_in_row_order(
                anchor_scan.anchors_before, threshold, "starts", "entry", value_col
            ),
        )
        .withColumn("moved", coalesce(exceeds_threshold, lit(False)))
        .withColumn(
            "anchor", when(~exceeds_threshold, col("met")).otherwise(col(value_col))
        )
        .drop("starts", "entry", "met")
    )


def compute_delta_steps(
    df: DataFrame,
    window_keys: Sequence[str],
    threshold: float,
    measure: str = "value",
    previous_state: DataFrame | None = None,
) -> DataFrame:
    """Return each row with its window's running ``alarm_count`` and ``value_sum``, plus ``anchor`` and ``moved``.

    Rows are processed in ``seq`` order, and the trigger fires on those that replace the anchor. ``measure``
    is the SQL expression to compare and must be finite; for example, ``ln(value)`` fires on ratios.
    ``previous_state`` is the ``get_delta_state`` output for earlier rows, if any.
    """
    partials = new_partials = to_partials(
        df,
        [*window_keys, "seq", "value", expr(f"double({measure}) AS measure")],
        _TOTALS,
    )
    if previous_state is not None:
        partials = partials.unionByName(
            previous_state.withColumn("seq", lit(MIN_ORDER_VALUE)),
            allowMissingColumns=True,
        )
    blocks = split_into_ordered_blocks(
        partials, window_keys, ["seq"], like=new_partials
    )
    return with_anchor(
        blocks, "measure", threshold, [total.merging() for total in _TOTALS]
    )


def get_delta_state(steps: DataFrame, window_keys: Sequence[str]) -> DataFrame:
    """Return each window's state after its last step: the anchor (as ``measure``) and the running totals."""
    state_columns = {
        "measure": "anchor",
        "alarm_count": "alarm_count",
        "value_sum": "value_sum",
    }
    return steps.groupBy(*window_keys).agg(
        *(
            max_by(source, "alarm_count").alias(target)
            for target, source in state_columns.items()
        )
    )


def get_delta_firings(steps: DataFrame, keys: Sequence[str]) -> DataFrame:
    return steps.where("moved").select(
        "seq", "window_start", *keys, "value", "alarm_count", "value_sum"
    )

"""Exact medians and as-of joins over ordered groups of any size."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, row_number, struct, when

from mastwatch.functions.times import shift_time
from mastwatch.operators.ordered import (
    MIN_ORDER_VALUE,
    BLOCK_COLUMN,
    preceding_frame,
    split_into_ordered_blocks,
    unbounded_frame,
)
from mastwatch.operators.versions import newest


def exact_median(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's ``records`` count and the ``lowest``, lower ``median`` and ``highest`` of ``value_col``.

    Block row counts identify the block containing the median, so only that block of a hot group is sorted.
    """
    blocks = split_into_ordered_blocks(
        df.select(*group_cols, value_col, "seq"), group_cols, [value_col, "seq"]
    )
    group_window = Window.partitionBy(*group_cols).orderBy(BLOCK_COLUMN)
    group_frame = unbounded_frame(group_window)
    median_blocks = (
        blocks.rows.groupBy(*blocks.block_id)
        .agg(
            count("*").alias("held"),
            F.min(value_col).alias("lowest"),
            F.max(value_col).alias("highest"),
        )
        .withColumns(
            {
                "records": F.sum("held").over(group_frame),
                "lowest": F.min("lowest").over(group_frame),
                "highest": F.max("highest").over(group_frame),
                "below": F.sum("held").over(preceding_frame(group_window)),
            }
        )
        .withColumn("wanted", expr("(records + 1) div 2 - coalesce(below, 0)"))
        .filter("wanted BETWEEN 1 AND held")
    )
    return (
        blocks.rows.join(median_blocks, blocks.block_id)
        .withColumn("place", row_number().over(blocks.window))
        .filter("place = wanted")
        .select(
            *group_cols, "records", "lowest", col(value_col).alias("median"), "highest"
        )
    )


def as_of_join(
    events: DataFrame,
    reference: DataFrame,
    join_keys: Sequence[str],
    tolerance: timedelta,
) -> DataFrame:
    """Add the struct ``mark``: the latest matching ``reference`` row at or before each event, within ``tolerance``.

    Both sides need ``event_time`` and ``seq``; ties between reference rows go to the larger ``seq``.
    The sides are unioned and scanned in time order, which avoids generating candidate pairs in a join.
    """
    reference_struct = struct(
        *(name for name in reference.columns if name not in join_keys)
    ).alias("mark")
    candidates = newest(reference, [*join_keys, "event_time"]).select(
        *join_keys, "event_time", lit(MIN_ORDER_VALUE).alias("seq"), reference_struct
    )
    sample_cols = [*join_keys, "event_time", "seq"]
    timeline = split_into_ordered_blocks(
        events.unionByName(candidates, allowMissingColumns=True),
        join_keys,
        ["event_time", "seq"],
        like=events.select(*sample_cols).union(reference.select(*sample_cols)),
    )
    within_tolerance = shift_time("latest.event_time", tolerance) >= col("event_time")
    matched = timeline.last_before("mark", "latest").filter("mark IS NULL")
    return matched.select(
        *events.columns, when(within_tolerance, col("latest")).alias("mark")
    )

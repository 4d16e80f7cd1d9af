"""Exact per-row watermarks: the event-time progress at the moment each row arrived.

Spark's own watermark advances once per micro-batch and drops late rows. Here it is a column that
depends only on the rows with a smaller ``seq``, so late rows can be kept and batch sizes do not
matter. A watermark spans all keys of a stream, but no task processes a whole stream: each block is
reduced to a few summary rows (*witnesses*), one scan over those computes the state at every block
boundary, and that state is prepended to each block as a few state rows. The same state rows pass
a stream's state from one micro-batch to the next.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    desc,
    expr,
    lag,
    lead,
    lit,
    row_number,
)

from mastwatch.functions.alarms import lookup
from mastwatch.functions.times import floor_time, to_micros, shift_time
from mastwatch.model import LATENESS, WINDOW
from mastwatch.operators import last_n_scan
from mastwatch.operators.ordered import (
    BLOCK_COLUMN,
    UNSPLIT_BLOCK,
    OrderedBlocks,
    preceding_frame,
    split_into_ordered_blocks,
    unbounded_frame,
    cumulative_frame,
)

# Pickle the module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(last_n_scan)

ON_TIME = "on_time"
LATE_ALLOWED = "late_allowed"
TOO_LATE = "too_late"

# Within a block, state rows sort before input rows.
_ARRIVAL_ORDER = (BLOCK_COLUMN, "arrived", "seq")


class Watermark(ABC):
    """Strategy for computing a watermark proposal per row. The watermark is the maximum proposal so far."""

    @abstractmethod
    def scan(self, df: DataFrame, within: Sequence[str]) -> DataFrame:
        """Scan each ``within`` group in arrival order; a non-null ``settled`` time overrides the row's proposal.

        Adds the ``watermark`` in effect before each row. The last row of each block also gets its end
        state as the struct ``end``: the ``next`` block, the ``watermark`` after the row, and ``memory``,
        the event times that later proposals depend on.
        """

    @abstractmethod
    def witnesses(self, blocks: OrderedBlocks) -> DataFrame:
        """Return a bounded number of summary rows per block that produce the same end states as a full scan."""


def _arrival_window(within: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*within).orderBy(*_ARRIVAL_ORDER)


def _scan_by_window(
    df: DataFrame, window: WindowSpec, proposal: Column, retained_times: Column
) -> DataFrame:
    end_expr = f"if(next <=> {BLOCK_COLUMN}, NULL, struct(next, greatest(watermark, proposal) AS watermark, memory))"
    return (
        df.withColumns(
            {"proposal": coalesce("settled", proposal), "memory": retained_times}
        )
        .withColumns(
            {
                "watermark": F.max("proposal").over(preceding_frame(window)),
                "next": lead(BLOCK_COLUMN).over(window),
            }
        )
        .withColumn("end", expr(end_expr))
    )


@dataclass(frozen=True)
class BoundedDelay(Watermark):
    """Watermark that lags the latest event time by a fixed delay."""

    delay: timedelta = timedelta(0)

    def scan(self, df: DataFrame, within: Sequence[str]) -> DataFrame:
        empty_times = expr("CAST(array() AS array<timestamp>)")
        return _scan_by_window(
            df,
            _arrival_window(within),
            shift_time("event_time", -self.delay),
            empty_times,
        )

    def witnesses(self, blocks: OrderedBlocks) -> DataFrame:
        max_exprs = (F.max(name).alias(name) for name in ("seq", "event_time"))
        return blocks.rows.groupBy(*blocks.block_id).agg(*max_exprs)


@dataclass(frozen=True)
class LastN(Watermark):
    """Watermark that lags by a number of distinct event times, so a few skewed clocks cannot advance it too far.

    A row's proposal is the minimum of its own event time and the ``events - 1`` latest distinct times
    seen before it. ``exceptions`` overrides ``events`` for specific values of the stream column ``by``.
    """

    events: int
    by: str | None = None
    exceptions: Mapping[object, int] = field(default_factory=dict)

    def __post_init__(self):
        if min(self._sizes) < 1:
            raise ValueError("A watermark needs at least one event")

    @property
    def _sizes(self) -> list[int]:
        return [self.events, *self.exceptions.values()]

    def scan(self, df: DataFrame, within: Sequence[str]) -> DataFrame:
        # No window function keeps a running set of times, and one window per rank is several times slower.
        with_size = df.withColumn("size", lookup(self.by, self.exceptions, self.events))
        end_expr = "CAST(NULL AS struct<next: bigint, watermark: timestamp, memory: array<timestamp>>) AS end"
        schema = with_size.selectExpr(
            "*", "timestamp(NULL) AS watermark", end_expr
        ).schema
        # Without grouping columns, one partition is enough: the input is one stream's summary rows or less than a block.
        partitioned = (
            with_size.repartition(*within) if within else with_size.repartition(1)
        )
        sorted_df = partitioned.sortWithinPartitions(*within, *_ARRIVAL_ORDER)
        return sorted_df.mapInArrow(
            partial(last_n_scan.scan, within=list(within), block=BLOCK_COLUMN), schema
        )

    def witnesses(self, blocks: OrderedBlocks) -> DataFrame:
        # A duplicate of a retained time also produces a proposal, so keep each time's first and last
        # arrival. Also keep the very first row, because no earlier time caps its proposal.
        latest_first = Window.partitionBy(*blocks.block_id).orderBy(desc("event_time"))
        return (
            blocks.rows.groupBy(*blocks.block_id, "event_time")
            .agg(F.min("seq").alias("first"), F.max("seq").alias("last"))
            .withColumn("place", row_number().over(latest_first))
            .withColumn("start", F.min("first").over(unbounded_frame(latest_first)))
            .filter(f"place <= {max(self._sizes)} OR first = start")
            .selectExpr(
                *blocks.block_id,
                "event_time",
                "explode(array_distinct(array(first, last))) AS seq",
            )
        )


@dataclass(frozen=True)
class RollingMin(Watermark):
    """Watermark whose proposal is the minimum event time of the last ``events`` rows, including the current row."""

    events: int

    def __post_init__(self):
        if self.events < 1:
            raise ValueError("A watermark needs at least one event")

    def _recent(self, window: WindowSpec) -> Column:
        return array(
            *(
                lag("event_time", offset).over(window)
                for offset in reversed(range(self.events))
            )
        )

    def _proposal(self, window: WindowSpec) -> Column:
        return F.min("event_time").over(window.rowsBetween(1 - self.events, 0))

    def scan(self, df: DataFrame, within: Sequence[str]) -> DataFrame:
        window = _arrival_window(within)
        return _scan_by_window(df, window, self._proposal(window), self._recent(window))

    def witnesses(self, blocks: OrderedBlocks) -> DataFrame:
        # A block's first rows depend on the previous block, and the next block depends on its last
        # rows. All other proposals can be computed within the block.
        window = blocks.window
        return (
            blocks.rows.withColumns(
                {
                    "proposal": self._proposal(window),
                    "is_head": row_number().over(window) < self.events,
                    "is_tail": lead("seq", self.events).over(window).isNull(),
                }
            )
            .withColumn(
                "settled",
                F.max(expr("if(is_head, NULL, proposal)")).over(
                    cumulative_frame(window)
                ),
            )
            .filter("is_head OR is_tail")
            .select(*blocks.block_id, "seq", "event_time", "settled")
        )


def _prepend_state_rows(
    df: DataFrame, states: DataFrame | None, stream_cols: Sequence[str], block: str
) -> DataFrame:
    """Union ``df`` with state rows, assigned to ``block``, that initialise a scan from ``states``."""
    settled_expr = "settled" if "settled" in df.columns else "timestamp(NULL)"
    df = df.withColumns({"arrived": lit(True), "settled": expr(settled_expr)})
    if states is None:
        return df
    state_exprs = (
        f"bigint({block}) AS {BLOCK_COLUMN}",
        "false AS arrived",
        "watermark AS settled",
    )
    state_rows = states.selectExpr(
        *stream_cols, *state_exprs, "posexplode_outer(memory) AS (seq, event_time)"
    )
    return df.unionByName(state_rows, allowMissingColumns=True)


def track_watermark(
    df: DataFrame,
    strategy: Watermark,
    stream_cols: Sequence[str] = (),
    state: DataFrame | None = None,
    keep: Callable[[DataFrame], DataFrame] = lambda df: df,
    read_once: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return ``df`` with a ``watermark`` column, and the state for the next batch.

    Rows need a unique ``seq`` and an ``event_time``. The watermark is tracked per value of
    ``stream_cols``. The state has one row per stream, with its ``watermark`` and ``memory``. When using
    both results, pass a ``keep`` function that materializes a DataFrame, so that no scan is recomputed.
    With ``read_once``, the output rows are materialized only if the state is derived from them.
    """
    blocks = split_into_ordered_blocks(df, stream_cols, ["seq"])
    state_block = str(UNSPLIT_BLOCK - 1)
    if blocks.is_cut:
        summary = strategy.scan(
            _prepend_state_rows(
                strategy.witnesses(blocks), state, stream_cols, state_block
            ),
            stream_cols,
        )
        end_states = keep(
            summary.filter("end IS NOT NULL").select(*stream_cols, "end.*")
        )
        scanned = strategy.scan(
            _prepend_state_rows(
                blocks.rows, end_states.filter("next IS NOT NULL"), stream_cols, "next"
            ),
            blocks.block_id,
        )
        watermarked = scanned.filter("arrived").select(*df.columns, "watermark")
        watermarked = watermarked if read_once else keep(watermarked)
    else:
        scanned = strategy.scan(
            _prepend_state_rows(blocks.rows, state, stream_cols, state_block),
            stream_cols,
        )
        scanned = keep(scanned.select(*df.columns, "watermark", "arrived", "end"))
        end_states = scanned.filter("end IS NOT NULL").select(*stream_cols, "end.*")
        watermarked = scanned.filter("arrived").drop("arrived", "end")
    return watermarked, end_states.filter("next IS NULL").drop("next")


def with_watermark(
    df: DataFrame, strategy: Watermark, stream_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``watermark``: the maximum proposal of the stream's preceding rows, or null for its first row."""
    return track_watermark(df, strategy, stream_cols)[0]


def classify_lateness(
    watermarked: DataFrame,
    window_size: timedelta = WINDOW,
    lateness: timedelta = LATENESS,
) -> DataFrame:
    """Add ``window_start`` and a lateness ``status`` by comparing each row's watermark with its window end.

    A row is ``on_time`` while the watermark is before the window end, ``late_allowed`` for a further
    ``lateness``, and ``too_late`` after that.
    """
    window_age = "unix_micros(watermark) - unix_micros(window_start)"
    status = expr(f"""
        CASE WHEN {window_age} >= {to_micros(window_size + lateness)} THEN '{TOO_LATE}'
             WHEN {window_age} >= {to_micros(window_size)} THEN '{LATE_ALLOWED}'
             ELSE '{ON_TIME}' END""")
    return watermarked.withColumn(
        "window_start", floor_time("event_time", window_size)
    ).withColumn("status", status)

"""Window firings: one result when a window closes, and an updated result for each late row.

This module operates on partial aggregates per key and window. Each has ``seq`` (its latest row),
``published`` (the number of firings it has triggered) and ``waiting`` (whether it contains on-time
rows that have not been emitted yet). Both input rows and the window state kept between
micro-batches are represented as partials, so batch and streaming jobs can share this code.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, max_by

from mastwatch.functions.times import to_micros
from mastwatch.model import KEY, LATENESS, WINDOW
from mastwatch.operators.aggregates import (
    ALARM_COUNT,
    MAX_SEQ,
    Accumulator,
    Aggregate,
    to_partials,
    make_merger,
    get_partial_aggregates,
)
from mastwatch.operators.ordered import MIN_ORDER_VALUE, split_into_ordered_blocks
from mastwatch.operators.watermarks import LATE_ALLOWED, ON_TIME, TOO_LATE, Watermark
from mastwatch.operators.windows import with_window_end

_INTERNAL_AGGREGATES = (
    MAX_SEQ,
    Aggregate("published", "sum", f"bigint(status = '{LATE_ALLOWED}')"),
    Aggregate("waiting", "max", f"status = '{ON_TIME}'"),
)
_RESERVED_COLUMNS = (
    "seq",
    "published",
    "waiting",
    "is_late",
    "arrival",
    "watermark",
    "window_end",
    "firing_no",
    "body",
)


@dataclass(frozen=True)
class Windowing:
    """Configuration of a tumbling window aggregation, including its allowed lateness.

    The watermark is tracked per value of the ``streams`` columns and shared by all ``keys`` in that stream.
    """

    watermark: Watermark
    streams: tuple[str, ...] = ()
    keys: tuple[str, ...] = KEY
    aggregates: tuple[Aggregate | Accumulator, ...] = (ALARM_COUNT,)
    size: timedelta = WINDOW
    lateness: timedelta = LATENESS

    def __post_init__(self):
        if self.size <= timedelta(0) or self.lateness < timedelta(0):
            raise ValueError(
                "The window size must be positive, and the lateness must not be negative"
            )
        names = [*self.window_id, *self.measures, *_RESERVED_COLUMNS]
        if duplicates := {name for name in names if names.count(name) > 1}:
            raise ValueError(
                f"These column names are taken: {', '.join(sorted(duplicates))}"
            )

    @property
    def window_id(self) -> list[str]:
        return [*self.streams, "window_start", *self.keys]

    @property
    def measures(self) -> list[str]:
        return [aggregate.name for aggregate in self.aggregates]

    @property
    def parts(self) -> list[Aggregate]:
        return get_partial_aggregates(self.aggregates)

    def results(self) -> list[Column]:
        return [aggregate.result() for aggregate in self.aggregates]

    def is_closed(self) -> Column:
        return _watermark_passed(self.size)

    def is_expired(self) -> Column:
        return _watermark_passed(self.size + self.lateness)


def _watermark_passed(offset: timedelta) -> Column:
    return expr(
        f"(unix_micros(watermark) - unix_micros(window_start) >= {to_micros(offset)}) IS TRUE"
    )


def _merged(partials: DataFrame, config: Windowing, *extra_keys: str) -> DataFrame:
    return make_merger(
        [*config.window_id, *extra_keys], [*config.parts, *_INTERNAL_AGGREGATES]
    )(partials)


def build_window_partials(
    classified: DataFrame, config: Windowing, open_windows: DataFrame | None = None
) -> DataFrame:
    """Merge classified rows and existing window state into partial aggregates flagged with ``is_late``.

    Rows beyond the allowed lateness are dropped. Each window has one partial per late ``arrival``,
    and one for everything that precedes them.
    """
    is_late = expr(f"status = '{LATE_ALLOWED}' AS is_late")
    accepted = classified.filter(f"status <> '{TOO_LATE}'")
    partials = to_partials(
        accepted, [*config.window_id, is_late], [*config.parts, *_INTERNAL_AGGREGATES]
    )
    if open_windows is not None:
        partials = partials.unionByName(open_windows.withColumn("is_late", lit(False)))
    with_arrival = partials.withColumn(
        "arrival", expr(f"if(is_late, seq, {MIN_ORDER_VALUE}L)")
    )
    merged = _merged(with_arrival, config, "is_late", "arrival")
    return merged.withColumn("published", expr("if(is_late, 1L, published)"))


def firings(partials: DataFrame, config: Windowing) -> DataFrame:
    """Return the results that the partials trigger once their windows close, numbered by ``firing_no``.

    Each result is cumulative. Its ``seq`` is that of its latest row, so it increases with ``firing_no``.
    """
    firing_no = Aggregate("firing_no", "sum", "published + bigint(waiting)")
    results = (
        split_into_ordered_blocks(
            partials, config.window_id, ["arrival"], like=partials.filter("is_late")
        )
        .running([*(aggregate.merging() for aggregate in config.parts), firing_no])
        .filter("is_late OR waiting")
    )
    return with_window_end(
        results.select(
            *config.window_id, "firing_no", *config.results(), "seq", "is_late"
        ),
        config.size,
    )


def get_open_windows(partials: DataFrame, config: Windowing) -> DataFrame:
    """Return the state of unexpired windows. The partials must have their stream's current ``watermark``."""
    unexpired = partials.filter(~config.is_expired()).withColumn(
        "is_closed", config.is_closed()
    )
    return _merged(unexpired, config, "is_closed").selectExpr(
        *(
            f"`{name}`"
            for name in (
                *config.window_id,
                *(aggregate.name for aggregate in config.parts),
                "seq",
            )
        ),
        "published + bigint(waiting AND is_closed) AS published",
        "waiting AND NOT is_closed AS waiting",
    )


def mark_flushed(open_windows: DataFrame) -> DataFrame:
    """Update the window state to record that ``flush`` has published the pending results."""
    return open_windows.withColumns(
        {"published": expr("published + bigint(waiting)"), "waiting": lit(False)}
    )


def flush(open_windows: DataFrame, config: Windowing) -> DataFrame:
    """Return the results of windows that the watermark has not closed, for use at the end of the input."""
    firing_no = expr("published + 1 AS firing_no")
    is_late = expr("false AS is_late")
    results = open_windows.filter("waiting").select(
        *config.window_id, firing_no, *config.results(), "seq", is_late
    )
    return with_window_end(results, config.size)


def get_final_results(
    results: DataFrame, window_id: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return the latest result for each key and window."""
    return results.groupBy(*window_id).agg(
        *(max_by(name, "firing_no").alias(name) for name in measures)
    )

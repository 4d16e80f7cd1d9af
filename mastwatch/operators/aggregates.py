"""Aggregates that support partial aggregation and merging across tasks and micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    struct,
    try_divide,
)

from mastwatch.model import ALARM_COLUMNS


class MergeFunction(NamedTuple):
    """Functions that merge partial results: ``many`` is a Spark aggregate function and ``two`` its pairwise equivalent."""

    many: Callable[[Column], Column]
    two: Callable[[Column, Column], Column]


_SUM = MergeFunction(F.sum, lambda left, right: left + right)
_MERGE_FUNCTIONS = {
    "count": _SUM,
    "sum": _SUM,
    "min": MergeFunction(F.min, least),
    "max": MergeFunction(F.max, greatest),
}


@dataclass(frozen=True)
class Aggregate:
    """A named aggregate of an expression: ``count``, ``sum``, ``min``, ``max`` or a custom ``MergeFunction``. Ignores nulls."""

    name: str
    function: str | MergeFunction = "count"
    expression: str | Column = "1"

    def __post_init__(self):
        if not isinstance(self._merge, MergeFunction):
            raise ValueError(
                f"Unknown aggregate {self.function!r}; choose from {', '.join(_MERGE_FUNCTIONS)}"
            )

    @property
    def _merge(self) -> MergeFunction:
        return _MERGE_FUNCTIONS.get(self.function, self.function)

    @property
    def parts(self) -> tuple[Aggregate, ...]:
        return (self,)

    def result(self) -> Column:
        return col(self.name)

    def of_row(self) -> Column:
        """Return the partial result for a single row."""
        value = (
            expr(self.expression)
            if isinstance(self.expression, str)
            else self.expression
        )
        return value.isNotNull().cast("long") if self.function == "count" else value

    def of_rows(self) -> Column:
        return self.of_parts(self.of_row())

    def of_parts(self, partials: Column | None = None) -> Column:
        """Merge partial results, read from the column ``name`` by default."""
        return self._merge.many(col(self.name) if partials is None else partials)

    def combine(self, left: Column, right: Column) -> Column:
        return coalesce(self._merge.two(left, right), left, right)

    def merging(self) -> Aggregate:
        """Return an aggregate that takes this one's partial results as input."""
        return Aggregate(
            self.name,
            "sum" if self.function == "count" else self.function,
            f"`{self.name}`",
        )


@dataclass(frozen=True)
class Accumulator:
    """A user-defined aggregate whose state is a small set of named fields.

    ``add`` updates the state with one alarm, passed as a struct of the seven alarm columns. Each alarm is
    added to the initial state ``start``, the states are merged field by field using ``merge``, and ``finish``
    computes the final result. All are column expressions, so Spark can partially aggregate before the shuffle.
    """

    name: str
    start: Mapping[str, object]
    add: Callable[[Mapping[str, Column], Column], Mapping[str, Column]]
    merge: Mapping[str, str | MergeFunction]
    finish: Callable[[Mapping[str, Column]], Column]

    @property
    def parts(self) -> tuple[Aggregate, ...]:
        row_state = self.add(
            {key: lit(value) for key, value in self.start.items()},
            struct(*ALARM_COLUMNS),
        )
        return tuple(
            Aggregate(f"{self.name}_{key}", self.merge[key], row_state[key])
            for key in self.start
        )

    def result(self) -> Column:
        return self.finish(
            {key: col(f"{self.name}_{key}") for key in self.start}
        ).alias(self.name)


def mean(name: str, expression: str) -> Accumulator:
    """Return an accumulator for the mean of a SQL expression, ignoring nulls."""

    def add(state: Mapping[str, Column], alarm: Column) -> Mapping[str, Column]:
        value = expr(expression)
        return {
            "total": state["total"] + value,
            "count": state["count"] + value.isNotNull().cast("long"),
        }

    merge = {"total": "sum", "count": "sum"}
    return Accumulator(
        name,
        {"total": 0.0, "count": 0},
        add,
        merge,
        lambda state: try_divide(state["total"], state["count"]),
    )


def get_partial_aggregates(
    aggregates: Sequence[Aggregate | Accumulator],
) -> list[Aggregate]:
    """Return the partial aggregates that are stored and merged to compute the final results."""
    return [partial_agg for aggregate in aggregates for partial_agg in aggregate.parts]


ALARM_COUNT = Aggregate("alarm_count")
VALUE_SUM = Aggregate("value_sum", "sum", "value")
MAX_SEQ = Aggregate("seq", "max", "seq")


def to_partials(
    df: DataFrame, keys: Sequence[str | Column], aggregates: Sequence[Aggregate]
) -> DataFrame:
    """Convert each row to a partial result."""
    return df.select(
        *keys, *(aggregate.of_row().alias(aggregate.name) for aggregate in aggregates)
    )


def make_merger(
    keys: Sequence[str], aggregates: Sequence[Aggregate]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that merges partial results into one row per key."""
    return lambda partials: partials.groupBy(*keys).agg(
        *(aggregate.of_parts().alias(aggregate.name) for aggregate in aggregates)
    )

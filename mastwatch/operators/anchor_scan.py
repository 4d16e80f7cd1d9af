"""Sequential scans that the ``anchors`` module runs on executors. They import nothing from the package."""

from __future__ import annotations

from bisect import insort
from collections.abc import Iterable, Iterator, Sequence
from math import inf, nan

import pandas as pd


def anchors_before(
    batches: Iterable[tuple[pd.Series, pd.Series, pd.Series]], threshold: float
) -> Iterator[pd.Series]:
    """Yield the anchor in effect before each row, given batches of (block start flag, entry anchor, value).

    NaN means no anchor. No value is within the threshold of NaN, so the first row always replaces it.
    """
    anchor = nan
    for start_flags, entry_anchors, values in batches:
        previous_anchors = []
        for is_block_start, entry_anchor, value in zip(
            start_flags.tolist(), entry_anchors.tolist(), values.tolist()
        ):
            if is_block_start:
                anchor = entry_anchor
            previous_anchors.append(anchor)
            if not abs(value - anchor) <= threshold:
                anchor = value
        yield pd.Series(previous_anchors, dtype="float64")


def compute_exit_anchors(
    values: Sequence[float], threshold: float
) -> list[tuple[float, float]]:
    """Return a (candidate, exit anchor) pair for each value that could be the block's first new anchor.

    For any entry anchor, the first value outside the threshold is a new running minimum or maximum of the
    block, and once those are far enough apart, any entry anchor has already been replaced. The anchor chains
    from all candidates are tracked in a single pass, and chains that reach the same row are merged.
    """
    candidate_indices = []
    active_anchors = []
    successors = {}
    running_min, running_max = inf, -inf
    for index, value in enumerate(values):
        is_anchor = (
            not running_min <= value <= running_max
            and running_max - running_min <= 3 * threshold
        )
        if is_anchor:
            candidate_indices.append(index)
            running_min = min(running_min, value)
            running_max = max(running_max, value)
        for end in (0, -1):
            while active_anchors and abs(value - active_anchors[end][0]) > threshold:
                successors[active_anchors.pop(end)[1]] = index
                is_anchor = True
        if is_anchor:
            insort(active_anchors, (value, index))
    for index in sorted(successors, reverse=True):
        successors[index] = successors.get(successors[index], successors[index])
    return [
        (values[index], values[successors.get(index, index)])
        for index in candidate_indices
    ]


def block_entries(
    batches: Iterable[tuple[pd.Series, ...]], threshold: float
) -> Iterator[pd.Series]:
    """Yield the entry anchor of each row's block, given batches of (group start flag, position, candidate, exit anchor)."""
    entry_anchor = anchor = nan
    is_replaced = False
    for batch in batches:
        entry_anchors = []
        for is_group_start, position, candidate, exit_anchor in zip(
            *(column.tolist() for column in batch)
        ):
            if position == 0:
                entry_anchor = anchor = nan if is_group_start else anchor
                is_replaced = False
            if not is_replaced and not abs(candidate - entry_anchor) <= threshold:
                anchor, is_replaced = exit_anchor, True
            entry_anchors.append(entry_anchor)
        yield pd.Series(entry_anchors, dtype="float64")

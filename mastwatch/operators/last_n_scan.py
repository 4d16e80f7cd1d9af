"""Executor-side NumPy scan for the ``LastN`` watermark. This module imports nothing from the package."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NO_TIME = np.iinfo(np.int64).min


def propose_watermarks(
    event_times: np.ndarray, latest_times: Sequence[int]
) -> tuple[np.ndarray, list[int]]:
    """Return the watermark proposal for each event time, and the updated list of latest distinct times.

    The latest time is a running maximum. Values below it or replaced by it go to the next pass,
    whose running maximum is the second latest time, and so on.
    """
    proposals = event_times
    remaining = event_times
    updated_times = []
    for initial_max in latest_times:
        running_max = np.maximum.accumulate(np.append(initial_max, remaining))
        previous_max = running_max[:-1]
        proposals = np.where(
            previous_max == NO_TIME, proposals, np.minimum(proposals, previous_max)
        )
        remaining = np.where(
            remaining == previous_max, NO_TIME, np.minimum(remaining, previous_max)
        )
        updated_times.append(int(running_max[-1]))
    return proposals, updated_times


def _iter_group_ranges(
    batch: pa.RecordBatch, columns: Sequence[str]
) -> Iterator[tuple[int, int]]:
    """Return the start and stop index of each run of rows with equal values in ``columns``."""
    change_masks = [
        pc.not_equal(batch[name][1:], batch[name][:-1]).to_numpy(zero_copy_only=False)
        for name in columns
    ]
    return pairwise(
        [
            0,
            *(np.flatnonzero(np.any(change_masks, axis=0)) + 1).tolist(),
            batch.num_rows,
        ]
    )


def scan(
    batches: Iterable[pa.RecordBatch], within: Sequence[str], block: str
) -> Iterator[pa.RecordBatch]:
    """Implement ``Watermark.scan`` over sorted batches, keeping only the current group's state."""
    group_key, latest_times, watermark = None, [], NO_TIME
    for batch, next_batch in pairwise(chain(filter(len, batches), [None])):
        event_times, overrides = (
            batch[name].cast("int64").fill_null(NO_TIME).to_numpy()
            for name in ("event_time", "settled")
        )
        watermarks = np.empty_like(event_times)
        end_states = [None]
        end_indices = np.zeros_like(event_times)
        for start, stop in _iter_group_ranges(batch, [*within, block]):
            if group_key != (group_key := [batch[name][start] for name in within]):
                latest_times, watermark = [NO_TIME] * (
                    batch["size"][start].as_py() - 1
                ), NO_TIME
            proposals, latest_times = propose_watermarks(
                event_times[start:stop], latest_times
            )
            proposals = np.where(
                overrides[start:stop] == NO_TIME, proposals, overrides[start:stop]
            )
            running_max = np.maximum.accumulate(np.append(watermark, proposals))
            watermarks[start:stop], watermark = running_max[:-1], int(running_max[-1])

            lookahead_batch, next_row = (
                (batch, stop) if stop < batch.num_rows else (next_batch, 0)
            )
            is_same_group = lookahead_batch is not None and group_key == [
                lookahead_batch[name][next_row] for name in within
            ]
            next_block = (
                lookahead_batch[block][next_row].as_py() if is_same_group else None
            )
            if next_block != batch[block][start].as_py():
                end_indices[stop - 1] = len(end_states)
                end_states.append(
                    (
                        next_block,
                        watermark,
                        [time for time in latest_times if time != NO_TIME],
                    )
                )

        time_type = batch["event_time"].type
        end_type = pa.struct(
            [
                ("next", pa.int64()),
                ("watermark", time_type),
                ("memory", pa.list_(time_type)),
            ]
        )
        watermarked = batch.append_column(
            "watermark", pa.array(watermarks, time_type, mask=watermarks == NO_TIME)
        )
        yield watermarked.append_column(
            "end", pa.array(end_states, end_type).take(end_indices)
        )

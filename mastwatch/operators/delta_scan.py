"""Sequential scan that applies a user-defined delta function on executors. It imports nothing from the package."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa

# Takes the anchor alarm and a new alarm, each a mapping of the alarm columns with the event time in seconds.
Delta = Callable[[Mapping, Mapping], float]


def scan(
    batches: Iterable[pa.RecordBatch], delta: Delta, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Append a ``delta`` column to sorted rows, null unless the ``alarm`` fires. ``is_first`` marks the start of a group."""
    anchor_alarm = None
    for batch in batches:
        deltas = []
        for is_first, alarm in zip(
            batch["is_first"].to_pylist(), batch["alarm"].to_pylist()
        ):
            should_fire = (
                not is_first and (change := delta(anchor_alarm, alarm)) > threshold
            )
            deltas.append(change if should_fire else None)
            if is_first or should_fire:
                anchor_alarm = alarm
        yield batch.append_column("delta", pa.array(deltas, pa.float64()))

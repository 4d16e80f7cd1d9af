"""Split texts at boundaries no token can span, so that each distinct segment is tokenized once.

A *split table* is a 256 x 256 boolean array indicating whether a text can be split between two bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Generic, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa

from mastwatch.llm.tasks import from_raw_bytes, to_raw_bytes

T = TypeVar("T")

_CACHE_MAX_ENTRIES = 600_000
_CACHE_MAX_SEGMENT_CHARS = 48


class Segments(NamedTuple):
    """Dictionary-encoded segments. Text ``i`` consists of ``distinct[j] for j in order[bounds[i] : bounds[i + 1]]``."""

    distinct: list[str]
    order: np.ndarray
    bounds: np.ndarray


def forbid_splits_in_tokens(split_table: np.ndarray, tokens: Iterable[str]) -> None:
    """Update ``split_table`` in place so that none of ``tokens`` can be split."""
    for token in map(str.encode, tokens):
        for pair in zip(token, token[1:]):
            split_table[pair] = False


def split_segments(texts: pa.Array, split_table: np.ndarray) -> Segments:
    data, offsets = to_raw_bytes(texts)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = split_table.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    encoded = from_raw_bytes(pa.large_string(), data, starts).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    return Segments(
        distinct, encoded.indices.to_numpy(), np.searchsorted(starts, offsets)
    )


class SegmentCache(Generic[T]):
    """Result cache for short segments. Evicts the newest half when full, since frequent segments appear early."""

    def __init__(self) -> None:
        self._known: dict[str, T] = {}

    def look_up(
        self, segments: list[str], compute: Callable[[list[str]], Iterable[T]]
    ) -> list[T]:
        results = list(map(self._known.get, segments))
        misses = [i for i, result in enumerate(results) if result is None]
        if len(self._known) + len(misses) > _CACHE_MAX_ENTRIES:
            for _ in range(len(self._known) // 2):
                self._known.popitem()
        for i, result in zip(
            misses, compute([segments[i] for i in misses]), strict=True
        ):
            results[i] = result
            if len(segments[i]) <= _CACHE_MAX_SEGMENT_CHARS:
                self._known[segments[i]] = result
        return results

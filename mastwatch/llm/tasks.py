"""Apply vectorized functions to a text column in slices of bounded size."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

T = TypeVar("T")

_SLICE_BYTES = 3 * 2**20


class SharedModel(Generic[T]):
    """A broadcast model of bounded size, deserialized once per Python worker and cached across tasks."""

    def __init__(self, spark: SparkSession, model: T):
        self._box = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(model)})

    def get(self) -> T:
        cache = self._box.value
        if "model" not in cache:
            cache["model"] = pickle.loads(cache["pickled"])
        return cache["model"]


def split_ranges_by_weight(
    offsets: np.ndarray, max_weight: int
) -> Iterator[tuple[int, int]]:
    """Yield consecutive ``(start, end)`` item ranges, each with a total weight of at most ``max_weight``.

    ``offsets`` holds the cumulative weights. An item that exceeds the limit gets its own range.
    """
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, side="right"))
            - 1,
        )
        yield start, end
        start = end


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every ``(start, length)`` pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of a ``large_string`` or ``large_binary`` array."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_raw_bytes(
    data_type: pa.DataType, data: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Build an Arrow array from data bytes and value offsets. Inverse of ``to_raw_bytes``."""
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def sanitize_text(text: Column | str = "text") -> Column:
    """Convert nulls to empty strings and replace invalid UTF-8 sequences."""
    return make_valid_utf8(coalesce(text, lit("")))


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive ``large_string`` slices of a few megabytes each, without splitting any text."""
    for start, end in split_ranges_by_weight(
        lengths_to_offsets(pc.binary_length(texts).to_numpy()), _SLICE_BYTES
    ):
        yield texts[start:end].cast(pa.large_string())


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    text: Column | str = "text",
) -> Column:
    """Apply ``func`` to slices of the sanitized ``text`` in an Arrow UDF, returning a ``return_type`` column."""

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                func(texts).cast(return_type) for texts in iter_text_slices(batch)
            )

    return arrow_udf(map_slices, from_arrow_type(return_type))(sanitize_text(text))

"""Shingle sets, bottom-k sketches and Jaccard similarity checks within a single task.

A set is stored as a sorted array of 64-bit shingle hashes, so its sketch is its first ``k`` values.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from mastwatch.llm.tasks import lengths_to_offsets, concat_ranges


@dataclass(frozen=True)
class SimilarityRule:
    """Texts match if their ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``percent``.

    Sketches of ``sketch_size`` values are only used to prune pairs. Each of the two sketch filters has a
    false negative rate below ``miss_chance`` at the threshold, and a much lower one for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 128
    miss_chance: float = 1e-9

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 50 < self.percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and the similarity must be over 50 and at most 100"
            )
        if self.least_shared_lists < 1:
            raise ValueError(
                "The sketch is too small for this similarity and chance of a miss"
            )

    def _sure_count(self, probabilities: np.ndarray) -> int:
        return int(
            np.searchsorted(np.cumsum(probabilities), self.miss_chance, side="right")
        )

    @cached_property
    def least_shared_values(self) -> int:
        """High-probability lower bound on the number of shared values in a matching pair's full union sketch."""
        k, p = self.sketch_size, self.percent / 100
        return self._sure_count(
            np.array(
                [math.comb(k, i) * p**i * (1 - p) ** (k - i) for i in range(k + 1)]
            )
        )

    @cached_property
    def least_shared_lists(self) -> int:
        """High-probability lower bound on how many shared values start the union sketch or follow a shared value."""
        p = self.percent / 100
        after_shared, after_unshared = np.zeros((2, self.sketch_size + 1))
        after_shared[0] = 1
        for _ in range(self.sketch_size):
            marginal = after_shared + after_unshared
            after_shared = p * (np.roll(after_shared, 1) + after_unshared)
            after_unshared = (1 - p) * marginal
        return self._sure_count(after_shared + after_unshared)


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct shingle hashes, after ASCII lowercasing and splitting on ASCII whitespace."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.ascii_lower(trimmed))
    encoded = words.flatten().cast(pa.large_binary()).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
    )
    shingle_hashes = word_hashes = vocab_hashes[encoded.indices.to_numpy()]
    for shift in range(1, shingle_words):
        shingle_hashes = _mix64(shingle_hashes[:-1]) + word_hashes[shift:]
    shingle_hashes = _mix64(shingle_hashes).view(np.int64)
    offsets = words.offsets.to_pylist()
    for start, end, n_bytes in zip(
        offsets, offsets[1:], pc.binary_length(trimmed).to_pylist()
    ):
        if n_bytes == 0:
            yield np.empty(0, np.int64)
        elif end - start < shingle_words:
            yield np.frombuffer(xxhash.xxh3_64_digest(word_hashes[start:end]), np.int64)
        else:
            sorted_hashes = np.sort(shingle_hashes[start : end - shingle_words + 1])
            yield sorted_hashes[
                np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
            ]


class SetTable:
    """Non-empty sets stored contiguously for vectorized one-to-many comparison."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray, rule: SimilarityRule):
        distinct, self._codes = np.unique(values, return_inverse=True)
        self._sizes = sizes
        self._starts = lengths_to_offsets(sizes)
        self._rule = rule
        self._rank = np.full(len(distinct), -1, np.int32)

    def _ranks_in_probe(
        self, candidates: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the ranks in the probe set of each candidate's first ``lengths`` values, or -1 where absent."""
        return self._rank[self._codes[concat_ranges(self._starts[candidates], lengths)]]

    def _pass_estimate(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of the candidates whose bottom-k union sketch with ``probe`` has enough shared values."""
        k = self._rule.sketch_size
        lengths = np.minimum(self._sizes[candidates], k)
        starts = lengths_to_offsets(lengths)[:-1]
        ranks = self._ranks_in_probe(candidates, lengths)
        is_shared = (ranks >= 0) & (ranks < k)
        unshared_before = lengths_to_offsets(~is_shared)[:-1]
        ranks_in_union = (
            ranks + unshared_before - np.repeat(unshared_before[starts], lengths)
        )
        n_shared = np.add.reduceat(is_shared & (ranks_in_union < k), starts)
        union_sizes = np.minimum(lengths + self._sizes[probe] - n_shared, k)
        return n_shared * k >= union_sizes * self._rule.least_shared_values

    def _pass_exactly(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        sizes = self._sizes[candidates]
        n_shared = np.add.reduceat(
            self._ranks_in_probe(candidates, sizes) >= 0, lengths_to_offsets(sizes)[:-1]
        )
        return 100 * n_shared >= self._rule.percent * (
            sizes + self._sizes[probe] - n_shared
        )

    def linked(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` that match ``probe``, filtering by sketch estimate, then by exact similarity."""
        probe_codes = self._codes[self._starts[probe] : self._starts[probe + 1]]
        self._rank[probe_codes] = np.arange(len(probe_codes))
        for predicate in (self._pass_estimate, self._pass_exactly):
            candidates = candidates[predicate(probe, candidates)]
        self._rank[probe_codes] = -1
        return candidates

"""Exact top-k search by dot product in a block-max inverted index (Ding and Suel, 2011)."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from mastwatch.llm.tasks import lengths_to_offsets, concat_ranges

_DIGITS = 9


class SparseVector(NamedTuple):
    """A sparse vector of distinct ``terms`` and their positive ``weights``."""

    terms: np.ndarray
    weights: np.ndarray


class BlockMaxIndex:
    """Posting lists partitioned into blocks of vectors, with each term's maximum weight per block.

    Vectors are sorted by their highest-weighted term, which keeps the maxima of most blocks low. Only
    cells, or (term, block) pairs, that have postings are stored, so the index size scales with the input.
    """

    def __init__(
        self, vectors: Sequence[SparseVector], n_terms: int, block_size: int = 64
    ):
        nonempty_ids = [i for i, vector in enumerate(vectors) if len(vector.terms)]
        nonempty_ids.sort(
            key=lambda i: (
                vectors[i].terms[vectors[i].weights.argmax()],
                vectors[i].weights.max(),
            )
        )
        self._n_blocks = len(nonempty_ids) // block_size + 1
        sizes = [len(vectors[i].terms) for i in nonempty_ids]
        terms = np.concatenate(
            [np.empty(0, np.int64), *(vectors[i].terms for i in nonempty_ids)]
        )
        cells = terms * self._n_blocks + np.repeat(
            np.arange(len(nonempty_ids)) // block_size, sizes
        )
        order = np.argsort(cells, kind="stable")
        self._vectors = np.repeat(np.array(nonempty_ids, np.int32), sizes)[order]
        self._weights = np.concatenate(
            [[], *(vectors[i].weights for i in nonempty_ids)]
        )[order]
        self._cells, lengths = np.unique(cells, return_counts=True)
        self._starts = lengths_to_offsets(lengths)
        self._maxima = np.maximum.reduceat(self._weights, self._starts[:-1])
        self._first_cells = np.searchsorted(
            self._cells, np.arange(n_terms + 1) * self._n_blocks
        )

    def _cells_of(
        self, query: SparseVector
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the stored cells for the query's terms, with each cell's block id and query weight."""
        starts = self._first_cells[query.terms]
        counts = self._first_cells[query.terms + 1] - starts
        cells = concat_ranges(starts, counts)
        return (
            cells,
            self._cells[cells] % self._n_blocks,
            np.repeat(query.weights, counts),
        )

    def _score_blocks(
        self, query: SparseVector, blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_selected = np.zeros(self._n_blocks, bool)
        is_selected[blocks] = True
        cells, block_ids, weights = self._cells_of(query)
        cells = cells[is_selected[block_ids]]
        weights = weights[is_selected[block_ids]]
        lengths = self._starts[cells + 1] - self._starts[cells]
        postings = concat_ranges(self._starts[cells], lengths)
        vector_ids, inverse = np.unique(self._vectors[postings], return_inverse=True)
        products = self._weights[postings] * np.repeat(weights, lengths)
        return vector_ids, np.bincount(inverse, products).round(_DIGITS)

    def nearest(self, query: SparseVector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and dot products of the top ``k`` vectors that share a term with ``query``.

        Ties are broken by lowest index. Blocks are scored in descending order of upper bound, until no
        remaining block can reach the k-th score.
        """
        cells, block_ids, weights = self._cells_of(query)
        upper_bounds = np.bincount(block_ids, weights * self._maxima[cells])
        pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        top_ids = np.empty(0, np.int32)
        top_scores = np.empty(0)
        batch_size = 4
        while len(pending):
            vector_ids, scores = self._score_blocks(query, pending[:batch_size])
            top_ids = np.concatenate([top_ids, vector_ids])
            top_scores = np.concatenate([top_scores, scores])
            order = np.lexsort((top_ids, -top_scores))[:k]
            top_ids = top_ids[order]
            top_scores = top_scores[order]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            if len(top_ids) == k:
                pending = pending[
                    upper_bounds[pending] >= top_scores[-1] - 10.0**-_DIGITS
                ]
        return top_ids, top_scores

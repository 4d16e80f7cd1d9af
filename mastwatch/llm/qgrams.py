"""Approximate multi-pattern string matching using the q-gram filter of Rasmussen, Stoye and Myers (2006).

If a passage of ``n`` characters matches within ``e`` edits, at least ``n + 1 - q * (e + 1)`` of its q-grams
occur unchanged, on ``e + 1`` adjacent diagonals. Each item's q-grams are indexed once, and a window
slides along every band of diagonals. Each passage with that many hits in a band is aligned, wherever it
starts in its item, so the filter has no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np

from mastwatch.llm.tasks import (
    lengths_to_offsets,
    concat_ranges,
    split_ranges_by_weight,
)

_HITS_AT_ONCE = 2**20
_PASSAGES_PER_BATCH = 4096
_SHORT_Q = 4
_CASED_CODE_POINTS = 0x1F000
_HASH_FACTOR = np.uint32(0x9E3779B1)
# A lone surrogate never occurs in valid text, so it is a safe delimiter between texts.
_SEPARATOR = "\ud800"


@dataclass(frozen=True)
class MatchRule:
    """A text matches an item if it contains one of the item's passages with an edit rate of at most ``edit_share``.

    Every substring of ``passage_chars`` characters is a passage; a shorter item is a single passage.
    Items under ``min_chars`` characters, such as "yes", are skipped because they would match by chance.
    Matching is case-insensitive, and consecutive whitespace is collapsed to one space.
    """

    passage_chars: int = 80
    edit_share: float = 0.08
    q: int = 10
    min_chars: int = 24

    def __post_init__(self) -> None:
        if not (
            1 <= self.q <= self.min_chars <= self.passage_chars
            and 0 <= self.edit_share < 1 / self.q
        ):
            raise ValueError(
                "A rule needs q <= min_chars <= passage_chars and an edit share below 1 / q"
            )

    def budget(self, length: int) -> int:
        """Return the maximum edit distance for a passage, capped so that at least one q-gram stays intact."""
        return min(int(length * self.edit_share), length // self.q - 1)

    def passage_starts(self, length: int) -> range:
        return range(
            max(length - self.passage_chars, 0) + 1 if length >= self.min_chars else 0
        )


def _case_fold_offsets() -> np.ndarray:
    """Return offsets mapping code points to lowercase and whitespace to a space. Code points past the table are uncased."""
    folded = [
        " " if character.isspace() else character.lower()[0]
        for character in map(chr, range(_CASED_CODE_POINTS))
    ]
    return _code_points("".join(folded)) - np.arange(
        _CASED_CODE_POINTS, dtype=np.uint32
    )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _hash_qgrams(codes: np.ndarray, q: int) -> np.ndarray:
    """Hash each q-gram. Collisions only cause false positives, which alignment then rejects."""
    hashes = np.zeros(max(len(codes) - q + 1, 0), np.uint32)
    for offset in range(q):
        hashes += codes[offset : offset + len(hashes)]
        hashes *= _HASH_FACTOR
    return hashes


def _count_qgrams_in_bands(
    patterns: np.ndarray, windows: np.ndarray, q: int
) -> np.ndarray:
    """Count each pattern's q-grams that occur in its band. Only low bytes are compared, so this is an upper bound."""
    patterns, windows = (
        codes.astype(np.uint8).T.copy() for codes in (patterns, windows)
    )
    has_match = np.zeros_like(patterns[q - 1 :], bool)
    for diagonal in range(len(windows) - len(patterns) + 1):
        is_equal = windows[diagonal : diagonal + len(patterns)] == patterns
        has_match |= reduce(
            np.logical_and,
            (is_equal[offset : offset + len(has_match)] for offset in range(q)),
        )
    return has_match.sum(axis=0)


def align_in_bands(
    patterns: np.ndarray, lengths: np.ndarray, windows: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the edit distance, start and end of each pattern's best banded semi-global alignment in its window.

    Rows of ``patterns`` are padded beyond their ``lengths``. The band width is the difference in width
    between ``windows`` and ``patterns``, plus one. Each DP cell encodes ``edits * band_width + start``.
    """
    band_width = windows.shape[1] - patterns.shape[1] + 1
    insertion_costs = np.arange(band_width, dtype=np.int32) * band_width
    cells = np.tile(np.arange(band_width, dtype=np.int32), (len(patterns), 1))
    for row in range(lengths.max()):
        next_cells = cells + np.int32(band_width) * (
            windows[:, row : row + band_width] != patterns[:, row, None]
        )
        np.minimum(
            next_cells[:, :-1], cells[:, 1:] + band_width, out=next_cells[:, :-1]
        )
        next_cells = (
            np.minimum.accumulate(next_cells - insertion_costs, axis=1)
            + insertion_costs
        )
        cells = np.where((row < lengths)[:, None], next_cells, cells)
    best = cells.min(axis=1)
    return best // band_width, best % band_width, lengths + cells.argmin(axis=1)


class PassageIndex:
    """Inverted q-gram index over concatenated items. An *index position* is an offset into that concatenation."""

    def __init__(self, items: Sequence[str], rule: MatchRule):
        self._rule = rule
        self._shifts = _case_fold_offsets()
        normalized = [self._fold(item)[0] for item in items]
        sizes = np.array([len(codes) for codes in normalized], np.int64)
        self._codes = np.concatenate(
            [*normalized, np.zeros(rule.passage_chars, np.uint32)]
        )
        self._items = np.repeat(np.arange(len(items), dtype=np.int32), sizes)
        self._item_starts = lengths_to_offsets(sizes)[:-1]
        self._n_passages = np.array(
            [len(rule.passage_starts(size)) for size in sizes], np.int64
        )
        self._lengths = np.minimum(sizes, rule.passage_chars)
        self._budgets = np.array(
            [rule.budget(length) for length in self._lengths], np.int64
        )
        self._needed = self._lengths + 1 - rule.q * (self._budgets + 1)
        self._most_edits = rule.budget(rule.passage_chars)

        positions = concat_ranges(
            self._item_starts, np.where(self._n_passages > 0, sizes - rule.q + 1, 0)
        )
        hashes = _hash_qgrams(self._codes, rule.q)[positions]
        self._places = positions[np.argsort(hashes)].astype(np.int32)
        self._hashes, counts = np.unique(hashes, return_counts=True)
        self._list_starts = lengths_to_offsets(counts)
        # A lookup table of hash prefixes filters out most of a text's q-grams before the binary search.
        self._dropped_bits = np.uint32(max(28 - len(self._hashes).bit_length(), 8))
        self._may_occur = np.zeros(2 ** (32 - int(self._dropped_bits)), bool)
        self._may_occur[self._hashes >> self._dropped_bits] = True

    def _fold(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Normalize case and whitespace; return the code points and a mask of the characters retained from ``text``."""
        codes = _code_points(text)
        codes = codes + self._shifts.take(codes, mode="clip")
        keep_mask = np.ones(len(codes), bool)
        keep_mask[1:] = (codes[1:] != ord(" ")) | (codes[:-1] != ord(" "))
        return codes[keep_mask], keep_mask

    def _hits(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the index position and diagonal of each q-gram hit, in batches overlapping by the maximum match length."""
        hashes = _hash_qgrams(codes, self._rule.q)
        text_positions = np.flatnonzero(self._may_occur[hashes >> self._dropped_bits])
        list_ids = np.searchsorted(self._hashes, hashes[text_positions])
        found = (
            self._hashes[np.minimum(list_ids, len(self._hashes) - 1)]
            == hashes[text_positions]
        )
        text_positions = text_positions[found]
        starts = self._list_starts[list_ids[found]]
        counts = self._list_starts[list_ids[found] + 1] - starts
        for start, end in split_ranges_by_weight(
            lengths_to_offsets(counts), _HITS_AT_ONCE
        ):
            overlap_end = (
                text_positions[end - 1] + self._rule.passage_chars + self._most_edits
            )
            batch = slice(start, np.searchsorted(text_positions, overlap_end))
            positions = self._places[
                concat_ranges(starts[batch], counts[batch])
            ].astype(np.int64)
            yield positions, np.repeat(text_positions[batch], counts[batch]) - positions

    def _dense_bands(
        self, positions: np.ndarray, diagonals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return band and hit indices for bands that meet an item's hit threshold. Bands span two bins and overlap."""
        bins = diagonals // (self._most_edits + 1)
        bin_keys = self._items[positions].astype(np.int64) << 40 | bins - bins.min()
        order = np.argsort(bin_keys)
        bin_keys = bin_keys[order]
        bin_starts = np.flatnonzero(np.diff(bin_keys, prepend=-1))
        hit_counts = np.diff(bin_starts, append=len(bin_keys))
        hit_counts[:-1] += np.where(
            np.diff(bin_keys[bin_starts]) == 1, hit_counts[1:], 0
        )
        dense = np.flatnonzero(hit_counts >= self._needed[bin_keys[bin_starts] >> 40])
        return (
            np.repeat(dense, hit_counts[dense]),
            order[concat_ranges(bin_starts[dense], hit_counts[dense])],
        )

    def _dense_passages(
        self, positions: np.ndarray, diagonals: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the index position of each passage with enough hits in a band, and the diagonal of one of those hits."""
        bands, hits = self._dense_bands(positions, diagonals)
        # Concatenate the bands so that a single sliding window covers them all.
        flat_positions = bands * len(self._codes) + positions[hits]
        order = np.argsort(flat_positions)
        flat_positions = flat_positions[order]
        hits = hits[order]
        items = self._items[positions[hits]]
        item_starts = flat_positions - positions[hits] + self._item_starts[items]
        # Each hit starts a run of the minimum required hits. Passages starting in [starts, ends) contain the whole run.
        last_hits = np.arange(len(hits)) + self._needed[items] - 1
        starts = np.maximum(
            flat_positions.take(last_hits, mode="clip")
            + self._rule.q
            - self._lengths[items],
            item_starts,
        )
        ends = np.minimum(flat_positions + 1, item_starts + self._n_passages[items])
        is_valid = (last_hits < len(hits)) & (starts < ends)
        starts = starts[is_valid]
        ends = ends[is_valid]
        hits = hits[is_valid]
        starts[1:] = np.maximum(starts[1:], ends[:-1])
        counts = ends - starts
        for start, end in split_ranges_by_weight(
            lengths_to_offsets(counts), _PASSAGES_PER_BATCH
        ):
            batch = slice(start, end)
            yield concat_ranges(starts[batch], counts[batch]) % len(
                self._codes
            ), np.repeat(diagonals[hits[batch]], counts[batch])

    def _verify(
        self, codes: np.ndarray, positions: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Return (item, start, end, edits) rows for the candidate passages that match. Exact matches skip alignment."""
        items = self._items[positions]
        columns = np.arange(self._rule.passage_chars)
        patterns = self._codes[positions[:, None] + columns]
        lengths = self._lengths[items]
        starts = positions + diagonals
        candidates = np.column_stack(
            [items, starts, starts + lengths, np.zeros_like(starts)]
        )
        mismatches = (
            codes.take(starts[:, None] + columns, mode="clip") != patterns
        ) & (columns < lengths[:, None])
        inexact = mismatches.any(axis=1)
        window_starts = starts - diagonals % (self._most_edits + 1) - self._most_edits
        return np.concatenate(
            [
                candidates[~inexact],
                self._align(
                    codes, items[inexact], patterns[inexact], window_starts[inexact]
                ),
            ]
        )

    def _align(
        self,
        codes: np.ndarray,
        items: np.ndarray,
        patterns: np.ndarray,
        window_starts: np.ndarray,
    ) -> np.ndarray:
        """Align inexact candidates and return (item, start, end, edits) rows for those within the edit budget.

        A single common phrase can produce many false candidates, so they are prefiltered with shorter q-grams.
        """
        offsets = np.arange(self._rule.passage_chars + 4 * self._most_edits + 1)
        q = min(self._rule.q, _SHORT_Q)
        windows = codes.take(window_starts[:, None] + offsets, mode="clip")
        lengths = self._lengths[items]
        may_match = _count_qgrams_in_bands(patterns, windows, q) >= lengths + 1 - q * (
            self._budgets[items] + 1
        )
        if not may_match.any():
            return np.empty((0, 4), np.int64)
        items = items[may_match]
        window_starts = window_starts[may_match]
        edits, starts, ends = align_in_bands(
            patterns[may_match], lengths[may_match], windows[may_match]
        )
        return np.column_stack(
            [items, window_starts + starts, window_starts + ends, edits]
        )[edits <= self._budgets[items]]

    def _matches(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        for hits in self._hits(codes):
            for passages in self._dense_passages(*hits):
                yield self._verify(codes, *passages)

    def search(self, texts: Sequence[str]) -> np.ndarray:
        """Return sorted (text index, item index, start, end, edits) rows, with code point offsets into each text."""
        separator = _SEPARATOR * (self._most_edits + 1)
        codes, keep_mask = self._fold(separator + separator.join(texts) + separator)
        items, starts, ends, edits = np.concatenate(
            [np.empty((0, 4), np.int64), *self._matches(codes)]
        ).T
        starts, midpoints, ends = np.flatnonzero(keep_mask).take(
            [starts, (starts + ends) // 2, ends], mode="clip"
        )
        sizes = np.array([len(text) for text in texts], np.int64)
        text_starts = lengths_to_offsets(sizes + len(separator)) + len(separator)
        text_indices = np.searchsorted(text_starts, midpoints, side="right") - 1
        starts, ends = np.clip(
            [starts, ends] - text_starts[text_indices], 0, sizes[text_indices]
        )
        return np.unique(
            np.column_stack([text_indices, items, starts, ends, edits]), axis=0
        )

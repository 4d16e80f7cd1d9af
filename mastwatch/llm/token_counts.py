"""Count tokens for a SentencePiece BPE vocabulary by running the merges without producing token ids."""

from __future__ import annotations

from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length, struct
from sentencepiece import SentencePieceProcessor

from mastwatch.llm.columns import with_struct_fields
from mastwatch.llm.segments import SegmentCache, split_segments, forbid_splits_in_tokens
from mastwatch.llm.storage import read_file
from mastwatch.llm.tasks import SharedModel, map_texts, lengths_to_offsets

_SPACE_MARK = "▁"
_PROBE_TEXT = "Unremarkable  thermostats miscounted 12,345 Übertragungsfehler;\n\tнепредсказуемо \U00010348\U00010349 <s>."


def count_merges(text: str, ranks: dict[str, int]) -> int:
    """Count the merges that byte-pair encoding applies to the characters of ``text``.

    Symbols form a doubly linked list indexed by start position. A heap orders adjacent pairs by rank,
    breaking ties leftmost first. An entry is stale once either of its symbols has been merged.
    """
    size, get_rank = len(text), ranks.get
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    heap = [
        (rank, i, i + 1, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(text[i : i + 2])) is not None
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        _, left, right, end = heappop(heap)
        if next_start[left] != right or next_start[right] != end:
            continue
        n_merges += 1
        next_start[left], next_start[right], prev_start[end] = end, -1, left
        if left > 0 and (rank := get_rank(text[prev_start[left] : end])) is not None:
            heappush(heap, (rank, prev_start[left], left, end))
        if end < size and (rank := get_rank(text[left : next_start[end]])) is not None:
            heappush(heap, (rank, left, end, next_start[end]))
    return n_merges


class TokenCounter:
    """Counts tokens as initial symbols minus merges. SentencePiece supplies only the vocabulary and normalization."""

    def __init__(self, path: str):
        self._model = model = SentencePieceProcessor(
            model_proto=read_file(path).to_pybytes()
        )
        special_checks = (model.is_control, model.is_unknown, model.is_byte)
        regular_ids = (
            i
            for i in range(len(model))
            if not any(is_special(i) for is_special in special_checks)
        )
        scores = {
            model.id_to_piece(i).replace(_SPACE_MARK, " "): model.get_score(i)
            for i in regular_ids
        }
        rank_by_score = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        self._ranks = {piece: rank_by_score[score] for piece, score in scores.items()}
        self._alphabet = frozenset(piece for piece in scores if len(piece) == 1)
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[:, 0x80:0xC0] = False
        forbid_splits_in_tokens(self._may_cut, scores)
        self._memo: SegmentCache[int] = SegmentCache()
        if self._count_segment(self._normal_form(_PROBE_TEXT)) != len(
            model.encode(_PROBE_TEXT)
        ):
            raise ValueError(f"{path} is not a BPE model with byte fallback")

    def _normal_form(self, text: str) -> str:
        return self._model.normalize(text).replace(_SPACE_MARK, " ") if text else ""

    def _count_segment(self, segment: str) -> int:
        n_symbols = len(segment)
        if not self._alphabet.issuperset(segment):
            n_symbols = sum(
                1 if char in self._alphabet else len(char.encode()) for char in segment
            )
        return n_symbols - count_merges(segment, self._ranks)

    def count(self, texts: pa.Array) -> pa.Array:
        normalized = pa.array(
            [self._normal_form(text) for text in texts.to_pylist()], pa.large_string()
        )
        segments = split_segments(normalized, self._may_cut)
        counts = self._memo.look_up(
            segments.distinct, lambda uncached: map(self._count_segment, uncached)
        )
        return pa.array(
            np.diff(
                lengths_to_offsets(np.array(counts, np.int64)[segments.order])[
                    segments.bounds
                ]
            )
        )


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to each document.

    The count matches the SentencePiece encoding of the full text, excluding BOS and EOS tokens.
    A null text is treated as empty and has no tokens. Rows are processed independently, without a
    shuffle, so ids may be null or duplicated.
    """
    counter = SharedModel(docs.sparkSession, TokenCounter(model_path))
    counts = struct(
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        map_texts(lambda texts: counter.get().count(texts), pa.int64()).alias(
            "n_tokens"
        ),
    )
    return with_struct_fields(docs, counts).withColumn(
        "over_limit", col("n_tokens") > limit
    )

"""Encode texts as token ids using a ``tokenizers`` file.

Token id columns are binary: little-endian unsigned 32-bit integers, read with ``np.frombuffer(value, ID_TYPE)``.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from mastwatch.llm.segments import SegmentCache, split_segments, forbid_splits_in_tokens
from mastwatch.llm.storage import read_file
from mastwatch.llm.tasks import from_raw_bytes, to_raw_bytes

ID_TYPE = np.dtype("<u4")

_SEGMENTS_PER_CALL = 512


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file; ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return f"{directory or os.environ['TOKENIZER_DIR']}/{name}"


def _build_split_table(tokenizer: Tokenizer) -> np.ndarray:
    """Build a table of byte pairs that the byte-level pre-tokenizer always splits. Other tokenizers get no splits."""
    can_split = np.zeros((256, 256), bool)
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_supported = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    if (
        not is_supported
        or tokenizer.normalizer
        or any(t.lstrip or t.rstrip or t.single_word for t in added_tokens)
    ):
        return can_split
    whitespace_end_bytes = {
        character.encode()[-1]
        for character in map(chr, range(0x3001))
        if character.isspace()
    }
    can_split[
        np.ix_(sorted(set(range(0x21, 0xC0)) - whitespace_end_bytes), list(b" \t\r\n"))
    ] = True
    letters = [byte for byte in range(0x80) if chr(byte).isalpha()]
    can_split[np.ix_(letters, sorted(set(range(0x80)) - set(letters)))] = True
    forbid_splits_in_tokens(can_split, (token.content for token in added_tokens))
    return can_split


class Encoder:
    """Produces the same ids as ``tokenizers`` does for unsplit texts, without added tokens, truncation or padding.

    With ``plain_specials``, special-token strings in the input are encoded as ordinary text.
    """

    def __init__(self, path: str, plain_specials: bool = False):
        self._tokenizer = Tokenizer.from_buffer(read_file(path).to_pybytes())
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._plain_specials = plain_specials
        self._may_cut = _build_split_table(self._tokenizer)
        self._memo: SegmentCache[bytes] = SegmentCache()

    def largest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def id_of(self, token: str) -> int:
        if (token_id := self._tokenizer.token_to_id(token)) is None:
            raise ValueError(f"The vocabulary has no token {token!r}")
        return token_id

    def _encode_segments(self, segments: list[str]) -> Iterator[bytes]:
        # This setting is lost when the tokenizer is serialized and sent to a worker.
        self._tokenizer.encode_special_tokens = self._plain_specials
        for batch_start in range(0, len(segments), _SEGMENTS_PER_CALL):
            batch = segments[batch_start : batch_start + _SEGMENTS_PER_CALL]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            data = np.array(encoded.ids, ID_TYPE).tobytes()
            offsets = (
                np.searchsorted(encoded.word_ids, range(len(batch) + 1))
                * ID_TYPE.itemsize
            ).tolist()
            yield from (data[start:end] for start, end in zip(offsets, offsets[1:]))

    def encode(self, texts: pa.Array, eos_id: int | None = None) -> pa.Array:
        """Return the token ids of each text, appending ``eos_id`` if given."""
        segments = split_segments(texts, self._may_cut)
        eos_bytes = b"" if eos_id is None else np.array([eos_id], ID_TYPE).tobytes()
        encoded_segments = pa.array(
            [*self._memo.look_up(segments.distinct, self._encode_segments), eos_bytes],
            pa.large_binary(),
        )
        data, offsets = to_raw_bytes(
            encoded_segments.take(
                np.insert(
                    segments.order, segments.bounds[1:], len(encoded_segments) - 1
                )
            )
        )
        return from_raw_bytes(
            pa.large_binary(),
            data,
            offsets[segments.bounds + np.arange(len(texts) + 1)],
        )

"""WARC 1.1 (ISO 28500) record framing: header lines, a blank line and a block of ``Content-Length`` bytes."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_LEVEL = 4
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_MAX_LINE_BYTES = 2**24
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


class Record(NamedTuple):
    """A WARC record: header values keyed by lowercase name, and the content block."""

    headers: dict[str, list[str]]
    block: bytes

    def header(self, name: str) -> str | None:
        return self.headers.get(name, [None])[0]

    def split_block(self) -> tuple[str | None, bytes]:
        """Split the block into its HTTP head (None if it is not an HTTP message) and raw payload."""
        if (
            not (self.header("content-type") or "")
            .lower()
            .startswith("application/http")
        ):
            return None, self.block
        head, *payload = _BLANK_LINE.split(self.block, maxsplit=1)
        return head.decode(errors="replace"), b"".join(payload)


def encode_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Encode a record as a separate gzip member so other tools can seek to it. Headers set to None are omitted."""
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    head = f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
    compressor = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_WBITS)
    return compressor.compress(head + block + b"\r\n\r\n") + compressor.flush()


def _read_headers(stream: BinaryIO) -> dict[str, list[str]]:
    headers: dict[str, list[str]] = {}
    values = [""]
    while (
        line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace").rstrip("\r\n")
    ):
        if line[0] in " \t":
            values[-1] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            values = headers.setdefault(name.strip().lower(), [])
            values.append(value.strip())
    return headers


def parse_records(stream: BinaryIO, source: str) -> Iterator[Record]:
    """Yield records from an uncompressed stream. Malformed or truncated input raises a ValueError naming ``source``."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{source}: expected a record, found {line[:40]!r}")
        headers = _read_headers(stream)
        length = headers.get("content-length", [""])[0]
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise ValueError(
                f"{source}: record {headers.get('warc-record-id')} is cut off"
            )
        yield Record(headers, block)

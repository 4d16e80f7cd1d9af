"""Find candidate secrets: matches of three regex rules, assigned values, and tokens that look machine-generated."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

from mastwatch.llm.char_cnn import AFTER_CHARS, BEFORE_CHARS, Excerpt

LEARNED = "learned"
# Rule name -> (pattern, minimum secret length). The pattern's last capture group is the secret itself.
RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}

_LONG_TOKEN_REGEX = r"([A-Za-z0-9][A-Za-z0-9+/_.-]{10,}[A-Za-z0-9+/_-]={0,2})"
_ASSIGNMENT_REGEX = r"""[:=]\x20*["']?"""
_ASSIGNED_VALUE_REGEX = _ASSIGNMENT_REGEX + r"""([^\s"'@/:=<>,;()]{8,})"""
_DIGIT_OR_CAMEL_CASE_REGEX = r"[0-9]|[a-z][A-Z]"


class Candidate(NamedTuple):
    """A candidate secret's span, in code points. ``kind`` is the matching rule, or ``LEARNED`` if the model must classify it."""

    start: int
    end: int
    kind: str
    excerpt: Excerpt


def _extract_excerpt(text: str, start: int, end: int) -> Excerpt:
    return Excerpt(
        text[max(start - BEFORE_CHARS, 0) : start],
        text[start:end],
        text[end : end + AFTER_CHARS],
    )


def _find_rule_matches(text: str, kind: str) -> Iterator[Candidate]:
    pattern, min_chars = RULES[kind]
    for match in re.finditer(pattern, text, re.ASCII):
        start, end = match.span(match.lastindex)
        if end - start >= min_chars:
            yield Candidate(*match.span(), kind, _extract_excerpt(text, start, end))


def find_suspicious_strings(text: str) -> Iterator[Candidate]:
    """Find long tokens with a digit or camel case, and assigned values even without either. Merge overlapping spans."""
    matches = [
        match
        for match in re.finditer(_LONG_TOKEN_REGEX, text)
        if re.search(_DIGIT_OR_CAMEL_CASE_REGEX, match[1])
    ]
    matches += (
        match
        for pattern in (_ASSIGNED_VALUE_REGEX, _ASSIGNMENT_REGEX + _LONG_TOKEN_REGEX)
        for match in re.finditer(pattern, text)
    )
    merged: list[list[int]] = []
    for start, end in sorted(match.span(1) for match in matches):
        if merged and start < merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return (
        Candidate(start, end, LEARNED, _extract_excerpt(text, start, end))
        for start, end in merged
    )


def find_candidates(texts: pa.Array) -> list[list[Candidate]]:
    """Return each text's candidates sorted by start offset, breaking ties in ``RULES`` order with ``LEARNED`` last."""
    candidates_by_text: list[list[Candidate]] = [[] for _ in range(len(texts))]

    def prefilter_texts(pattern: str) -> Iterator[tuple[list[Candidate], str]]:
        """Select matching texts and their candidate lists. Arrow's regex engine is much faster than ``re`` for this check."""
        indices = pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist()
        return ((candidates_by_text[index], texts[index].as_py()) for index in indices)

    for kind, (pattern, _) in RULES.items():
        for candidates, text in prefilter_texts(pattern):
            candidates += _find_rule_matches(text, kind)
    for candidates, text in prefilter_texts(
        f"{_DIGIT_OR_CAMEL_CASE_REGEX}|{_ASSIGNMENT_REGEX}"
    ):
        candidates += find_suspicious_strings(text)
    return [
        sorted(candidates, key=lambda candidate: candidate.start)
        for candidates in candidates_by_text
    ]

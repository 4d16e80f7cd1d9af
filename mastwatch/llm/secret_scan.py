"""Detect and redact credentials using fixed rules, plus a character-level CNN for formats the rules miss."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    inline,
    length,
    struct,
    transform,
    when,
    xxhash64,
)

from mastwatch.llm import char_cnn
from mastwatch.llm.calibration import (
    Calibration,
    fit_calibration,
    find_recall_threshold,
)
from mastwatch.llm.char_cnn import Excerpt
from mastwatch.llm.columns import filter_by_verdict, with_struct_fields
from mastwatch.llm.secret_candidates import LEARNED, find_candidates
from mastwatch.llm.secret_examples import generate_synthetic_findings
from mastwatch.llm.tasks import SharedModel, map_texts

_HOLDOUT_INTERVAL = 5
_MAX_EXAMPLE_CHARS = 4096
_CANDIDATES_TYPE = pa.list_(
    pa.struct(dict.fromkeys(("kind", *Excerpt._fields), pa.string()))
)
_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
        }
    )
)


class SecretDetector(NamedTuple):
    """A calibrated CNN with its decision threshold and holdout metrics.

    The holdout set contains only candidates, so ``recall`` measures the CNN alone. Use
    ``compute_scan_recall`` for end-to-end recall.
    """

    weights: char_cnn.Weights
    calibration: Calibration
    threshold: float
    recall: float
    precision: float

    def score(self, excerpts: Sequence[Excerpt]) -> np.ndarray:
        return self.calibration.probability(
            char_cnn.score_excerpts(self.weights, excerpts)
        )


def _sample_findings(findings: DataFrame, count: int) -> DataFrame:
    """Sample up to ``count`` distinct findings by hash, excluding oversized values to bound memory use."""
    filtered_df = findings.filter(length("value") <= _MAX_EXAMPLE_CHARS)
    return filtered_df.distinct().orderBy(xxhash64(*findings.columns)).limit(count)


def list_candidates(docs: DataFrame) -> DataFrame:
    """Return one row per candidate for labelling: ``doc_id``, ``kind``, ``before``, ``value`` and ``after``."""

    def extract_excerpts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                [(c.kind, *c.excerpt) for c in candidates]
                for candidates in find_candidates(texts)
            ],
            _CANDIDATES_TYPE,
        )

    return docs.select("doc_id", inline(map_texts(extract_excerpts, _CANDIDATES_TYPE)))


def bootstrap_labelled_findings(
    docs: DataFrame, max_corpus_findings: int = 2000, n_synthetic: int = 10_000
) -> DataFrame:
    """Build labelled findings for a corpus that has no manual labels yet.

    Up to ``max_corpus_findings`` candidates are labelled by rule: credential assignments and access keys
    are secrets, while plain numbers and email domains are not. ``n_synthetic`` random snippets add
    other formats and hard negatives.
    """
    is_benign = col("value").rlike("^[0-9.-]+$") | col("before").endswith("@")
    label = when(col("kind").isin("assign", "access"), True).when(
        (col("kind") == LEARNED) & is_benign, False
    )
    labelled_df = (
        list_candidates(docs)
        .select(*Excerpt._fields, label.alias("is_secret"))
        .dropna()
    )
    synthetic = pa.table(
        [list(column) for column in zip(*generate_synthetic_findings(n_synthetic))],
        names=labelled_df.columns,
    )
    return _sample_findings(labelled_df, max_corpus_findings).union(
        docs.sparkSession.createDataFrame(synthetic)
    )


def train_detector(
    findings: DataFrame,
    min_recall: float = 0.98,
    max_findings: int = 20_000,
    steps: int = 1000,
) -> SecretDetector:
    """Train the CNN on rows of ``before``, ``value``, ``after`` and ``is_secret``.

    At most ``max_findings`` distinct rows are sampled by hash. Rows with a null label, a null value or a
    value over 4,096 characters are ignored. A fifth of each class is held out to calibrate the scores.
    The threshold is 0.5, lowered if needed to reach ``min_recall`` on the holdout set.
    """
    valid_df = findings.filter("value IS NOT NULL AND is_secret IS NOT NULL")
    rows = _sample_findings(
        valid_df.selectExpr(*Excerpt._fields, "boolean(is_secret)").fillna(""),
        max_findings,
    ).collect()
    rows.sort(key=lambda row: row[-1])
    labels = np.array([row[-1] for row in rows], bool)
    is_holdout = np.arange(len(rows)) % _HOLDOUT_INTERVAL == 0
    if min(labels.sum(), (~labels).sum()) < _HOLDOUT_INTERVAL:
        raise ValueError(
            f"Training needs at least {_HOLDOUT_INTERVAL} secrets and as many harmless findings"
        )

    def select_examples(mask: np.ndarray) -> tuple[list[Excerpt], np.ndarray]:
        return [Excerpt(*rows[i][:-1]) for i in np.flatnonzero(mask)], labels[mask]

    weights = char_cnn.train(*select_examples(~is_holdout), steps)
    holdout_excerpts, y_true = select_examples(is_holdout)
    logits = char_cnn.score_excerpts(weights, holdout_excerpts)
    calibration = fit_calibration(logits, y_true)
    scores = calibration.probability(logits)
    threshold = min(0.5, find_recall_threshold(scores, y_true, min_recall))
    y_pred = scores >= threshold
    return SecretDetector(
        weights,
        calibration,
        threshold,
        float(y_pred[y_true].mean()),
        float(y_true[y_pred].mean()),
    )


def _scan(
    detector: SecretDetector, texts: pa.Array
) -> Iterator[list[tuple[str, int, int, float]]]:
    candidates_by_text = find_candidates(texts)
    scores = iter(
        detector.score(
            [c.excerpt for candidates in candidates_by_text for c in candidates]
        ).tolist()
    )
    for candidates in candidates_by_text:
        findings, covered_end = [], 0
        for (start, end, kind, _), score in zip(candidates, scores):
            if kind != LEARNED or (score >= detector.threshold and end > covered_end):
                findings.append((kind, start, end, score))
                covered_end = max(covered_end, end)
        yield findings


def compute_scan_recall(
    detector: SecretDetector, secrets: Iterable[tuple[str, int, int]]
) -> float:
    """Return the fraction of known ``(text, start, end)`` secrets that are fully covered by a finding.

    A secret that produces no candidate counts as a false negative.
    """
    texts, starts, ends = zip(*secrets)
    scanned = zip(_scan(detector, pa.array(texts)), starts, ends)
    return float(
        np.mean(
            [
                any(lo <= start and end <= hi for _, lo, hi, _ in findings)
                for findings, start, end in scanned
            ]
        )
    )


def scan_secrets(docs: DataFrame, detector: SecretDetector) -> DataFrame:
    """Scan each full text and add ``findings``: ``kind``, ``start`` and ``end`` in code points, and the CNN ``score``.

    Matches of the ``assign`` (spanning the name and its value), ``access`` and ``hex`` rules are always
    reported and may overlap. Any other candidate that reaches the detector's threshold is reported as
    ``learned``, unless an earlier finding already covers it. Findings are sorted by start, then by kind
    in the order listed here. Null or empty texts have no findings. Rows are scanned independently,
    without a shuffle, so ids may be null or duplicated.
    """
    shared_detector = SharedModel(docs.sparkSession, detector)
    findings = map_texts(
        lambda texts: pa.array(
            list(_scan(shared_detector.get(), texts)), _FINDINGS_TYPE
        ),
        _FINDINGS_TYPE,
    )
    return with_struct_fields(docs, struct(findings.alias("findings")))


def format_spans(findings: Column) -> Column:
    """Format findings as a comma-separated string of ``kind:start:end`` spans."""
    return concat_ws(
        ",",
        transform(
            findings, lambda span: concat_ws(":", span.kind, span.start, span.end)
        ),
    )


def redact_secrets(
    docs: DataFrame, detector: SecretDetector, marker: str = "[REDACTED]"
) -> DataFrame:
    """Replace each group of overlapping findings with one ``marker``, keeping all rows and columns of ``docs``."""
    shared_detector = SharedModel(docs.sparkSession, detector)

    def redact_text(text: str, findings: list[tuple[str, int, int, float]]) -> str:
        parts, covered_end = [], 0
        for _, start, end, _ in findings:
            if start >= covered_end:
                parts.append(text[covered_end:start])
            covered_end = max(covered_end, end)
        return marker.join([*parts, text[covered_end:]])

    def redact_batch(texts: pa.Array) -> pa.Array:
        scanned = zip(texts, _scan(shared_detector.get(), texts))
        return pa.array(
            [
                redact_text(text.as_py(), findings) if findings else None
                for text, findings in scanned
            ],
            pa.string(),
        )

    return filter_by_verdict(
        docs,
        struct(map_texts(redact_batch, pa.string()).alias("redacted")),
        new_text="redacted",
    )

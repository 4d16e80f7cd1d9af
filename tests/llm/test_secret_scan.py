"""Test the scan rules against reference regexes, and the CNN with gradient checks and held-out findings.

All credentials in this file are fake.
"""

import hashlib
import re

import numpy as np
import pytest

from mastwatch.llm import char_cnn, plans
from mastwatch.llm.calibration import find_recall_threshold
from mastwatch.llm.char_cnn import Excerpt
from mastwatch.llm.secret_examples import (
    generate_synthetic_findings,
    generate_synthetic_snippets,
)
from mastwatch.llm.secret_scan import (
    redact_secrets,
    compute_scan_recall,
    scan_secrets,
    bootstrap_labelled_findings,
    train_detector,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_stored_rows,
    write_table,
)
from tests.support import assert_rows_equal, make_dataframe

HEX_SECRET = "0f1e2d3c4b5a69788796a5b4"
UNMATCHED_SECRET = "ghp_" + "Zq3xT8vLm2KpW9rYb4NcH7dJs6FgA1eUo5Xi"
RULE_TEXTS = (
    f'😀 token = "{HEX_SECRET}" and {HEX_SECRET[:-1]}',
    "PassWord:abcde apikey='abcdef' token=a secret=token=abcdefg",
    f"x{HEX_SECRET}{HEX_SECRET}x",
    "AKIA" + "B" * 15 + " AKIA" + "C2" * 8,
    "secret: AKIA" + "1" * 30,
    "paſſword=abcdefgh to\N{KELVIN SIGN}en=abcdefgh token\n=abcdefgh",
)


def expected_rule_matches(doc_id, text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches_by_kind = {
        "assign": [
            match
            for match in re.finditer(assignment_pattern, text or "")
            if len(match[2]) >= 6
        ],
        "access": [
            match
            for match in re.finditer("AKIA[A-Z0-9]+", text or "")
            if len(match[0]) >= 20
        ],
        "hex": [
            match
            for match in re.finditer("[0-9a-f]+", text or "")
            if len(match[0]) >= 24
        ],
    }
    spans = sorted(
        (
            (kind, *match.span())
            for kind, matches in matches_by_kind.items()
            for match in matches
        ),
        key=lambda s: s[1],
    )
    serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
    return (
        doc_id,
        *map(len, matches_by_kind.values()),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
    )


@pytest.fixture(scope="module")
def detector(spark):
    return train_detector(bootstrap_labelled_findings(documents(spark, [])))


def test_rule_spans_match_reference_on_sample_and_edge_cases(
    spark, sample_dir, tmp_path
):
    sample_rows = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    rows = [
        *sample_rows,
        *(
            (None, text)
            for text in (
                *EDGE_CASE_TEXTS,
                *RULE_TEXTS,
                generate_prose(1, 50_000) + HEX_SECRET,
            )
        ),
    ]
    report_df = plans.secret_report(
        spark, write_table(tmp_path, "documents", rows)
    ).cache()
    assert_rows_equal(
        report_df.drop("spans", "n_learned", "top_score"),
        [expected_rule_matches(*row) for row in rows],
    )
    assert (
        report_df.filter(
            "doc_id IS NOT NULL AND sha2(spans, 256) <> base_sha256"
        ).count()
        == 0
    )
    assert (
        report_df.filter("doc_id IS NOT NULL AND n_assign > 0")
        .agg({"top_score": "min"})
        .first()[0]
        > 0.5
    )


def test_backpropagation_agrees_with_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = char_cnn.init_weights(rng)
    weights = {
        name: values + rng.normal(0, 0.05, values.shape)
        for name, values in initial_weights.items()
    }
    windows = rng.integers(1, 128, (3, 74))
    output_gradients = rng.normal(size=3)
    for name, gradient in char_cnn.forward(weights, windows)[1](
        output_gradients
    ).items():
        perturbation = rng.normal(0, 1e-7, gradient.shape)
        perturbed_weights = (
            {**weights, name: weights[name] + step}
            for step in (perturbation, -perturbation)
        )
        loss_plus, loss_minus = (
            char_cnn.forward(perturbed, windows)[0] @ output_gradients
            for perturbed in perturbed_weights
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            np.sum(gradient * perturbation), rel=1e-4
        )


def test_detector_meets_recall_and_is_calibrated_on_held_out_findings(detector):
    findings = list(generate_synthetic_findings(3000, seed=99))
    scores = detector.score([Excerpt(*row[:3]) for row in findings])
    labels = np.array([row[3] for row in findings])
    flagged = scores >= detector.threshold
    assert (
        detector.recall >= 0.98
        and flagged[labels].mean() > 0.97
        and labels[flagged].mean() > 0.95
    )
    assert (
        abs(scores.mean() - labels.mean()) < 0.02
        and np.mean((scores - labels) ** 2) < 0.02
    )


def test_selects_highest_threshold_meeting_target_recall():
    scores = np.arange(12) / 12
    labels = np.arange(12) >= 4
    assert [
        find_recall_threshold(scores, labels, recall) for recall in (1.0, 0.9, 0.75)
    ] == [4 / 12, 4 / 12, 6 / 12]


def test_cnn_detects_additional_secrets_by_format_and_context(spark, detector):
    assignments = [f"then {name}=7c1f09ab44e2d3f1 again" for name in ("pwd", "commit")]
    texts = [f"use {UNMATCHED_SECRET} here", *assignments, "see getUserProfileName"]
    scanned_rows = scan_secrets(
        documents(spark, texts).selectExpr("*", "1 AS findings"), detector
    ).collect()
    actual = [
        [
            (finding.kind, row.text[finding.start : finding.end])
            for finding in row.findings
        ]
        for row in scanned_rows
    ]
    assert actual == [
        [("learned", UNMATCHED_SECRET)],
        [("learned", "7c1f09ab44e2d3f1")],
        [],
        [],
    ]


def test_alphabetic_assigned_values_are_classified_by_context(spark, detector):
    secret_texts = [
        "then pwd=correcthorsebattery again",
        "then PASSPHRASE=OPENSESAME again",
    ]
    benign_texts = [
        "then name=correcthorsebattery again",
        "an incomprehensibly long word",
    ]
    redacted_texts = [
        row.text
        for row in redact_secrets(
            documents(spark, secret_texts + benign_texts), detector, "***"
        ).collect()
    ]
    assert redacted_texts == [
        "then pwd=*** again",
        "then PASSPHRASE=*** again",
        *benign_texts,
    ]


def test_secrets_without_a_candidate_count_as_false_negatives(detector):
    assert (
        compute_scan_recall(
            detector,
            [
                (f"use {UNMATCHED_SECRET}", 4, 4 + len(UNMATCHED_SECRET)),
                ("it is sesame", 6, 12),
            ],
        )
        == 0.5
    )
    secrets = [
        snippet[:3]
        for snippet in generate_synthetic_snippets(3000, seed=99)
        if snippet[3]
    ]
    assert compute_scan_recall(detector, secrets) > 0.9


def test_redaction_replaces_overlapping_findings_once(spark, detector):
    rows = [
        (1, f"é token={HEX_SECRET} and {UNMATCHED_SECRET * 3000}", 0, "a"),
        *((None, text, 7, None) for text in EDGE_CASE_TEXTS),
    ] * 2
    docs_df = make_dataframe(
        spark, rows, "doc_id bigint, text string, n_chars bigint, redacted string"
    )
    expected = [(1, "é *** and ***", 13, "a") if row[0] else row for row in rows]
    assert_rows_equal(redact_secrets(docs_df, detector, "***"), expected)
    assert redact_secrets(documents(spark, []), detector).collect() == []


def test_training_requires_both_classes(spark):
    schema = "before string, value string, after string, is_secret boolean"
    findings_df = make_dataframe(
        spark, [(None, f"v{i}", None, True) for i in range(9)], schema
    )
    with pytest.raises(ValueError, match="harmless"):
        train_detector(findings_df)

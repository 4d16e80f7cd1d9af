"""Test block-max search against brute force, and toxicity scores on held-out documents."""

import zlib
from random import Random

import numpy as np
import pytest

from mastwatch.llm import plans
from mastwatch.llm.block_max import BlockMaxIndex, SparseVector
from mastwatch.llm.calibration import fit_calibration, sigmoid
from mastwatch.llm.toxicity import ToxicitySettings, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_stored_rows,
    write_table,
)
from tests.support import make_dataframe

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Nonsense words that stand in for insults.
INSULTS = ("grobnik", "snarfle", "quxwit", "blorpo")


def generate_labelled_texts(count):
    rng = Random(1)
    insults_by_doc = [
        rng.choices(INSULTS, k=2) if i % 5 == 0 else [] for i in range(count)
    ]
    return [
        " ".join([generate_prose(i, 60), *insults])
        for i, insults in enumerate(insults_by_doc)
    ], [int(bool(insults)) for insults in insults_by_doc]


def test_index_finds_exact_neighbours_and_prunes_blocks():
    rng = np.random.default_rng(1)
    dense = rng.integers(1, 4, (3000, 30)) * (rng.random((3000, 30)) < 0.08)
    dense = dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1)
    vectors = [SparseVector(np.flatnonzero(row), row[row > 0]) for row in dense]
    index = BlockMaxIndex(vectors, 30, block_size=8)
    scored_blocks = []
    original_score_blocks = index._score_blocks
    index._score_blocks = lambda query, blocks: scored_blocks.extend(
        blocks
    ) or original_score_blocks(query, blocks)
    for row, query in zip(dense[:200], vectors):
        similarities = (dense @ row).round(9)
        expected = [
            i
            for i in np.argsort(-similarities, kind="stable")[:7]
            if similarities[i] > 0
        ]
        neighbour_ids, dot_products = index.nearest(query, 7)
        assert neighbour_ids.tolist() == expected and dot_products == pytest.approx(
            similarities[expected]
        )
    assert len(scored_blocks) < 0.25 * 200 * 3000 / 8


def test_calibration_recovers_a_logistic_curve():
    rng = np.random.default_rng(2)
    scores = rng.random(20_000)
    assert fit_calibration(
        scores, rng.random(20_000) < sigmoid(6 * scores - 4)
    ) == pytest.approx((6, -4), abs=0.2)


def test_held_out_scores_meet_auc_and_calibration_targets(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    labels = dict(read_stored_rows(data_dir, "labels", "doc_id", "toxic"))
    rows = plans.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    scores, y_true = np.array(
        [(row.score, labels[row.doc_id]) for row in held_out_rows]
    ).T
    assert (
        np.mean(np.sign(scores[y_true == 1][:, None] - scores[y_true == 0]) + 1) / 2
        > 0.9
    )
    assert (
        np.mean((scores >= 0.5) == y_true) > 0.96
        and abs(scores.mean() - y_true.mean()) < 0.02
    )


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory):
    texts, labels = generate_labelled_texts(150)
    results = []
    for flip in (0, 1):
        data_dir = write_table(
            tmp_path_factory.mktemp("corpus"), "documents", enumerate(texts)
        )
        label_rows = [
            (i, label if zlib.crc32(str(i).encode()) % 5 else label ^ flip)
            for i, label in enumerate(labels)
        ]
        results.append(
            sorted(
                plans.toxicity_scores(
                    spark, write_table(data_dir, "labels", label_rows, LABELS_SCHEMA)
                ).collect()
            )
        )
    assert results[0] == results[1] and [row.predicted for row in results[0]] == labels


def test_edge_case_rows_are_scored_with_terms_and_neighbours(spark):
    texts, labels = generate_labelled_texts(300)
    labels_df = make_dataframe(
        spark,
        [*enumerate(labels), (0, 0), (1, None), (None, 1), (9999, 1), (300, 0)],
        LABELS_SCHEMA,
    )
    model = fit_toxicity(
        documents(spark, [*texts, None]), labels_df, ToxicitySettings(max_examples=200)
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, generate_prose(7, 50_000) + " GROBNIK, snarfle!")] * 2,
    ]
    scored_rows = score_toxicity(
        make_dataframe(spark, rows, DOCUMENTS_SCHEMA).selectExpr(
            "*", "'mine' AS score"
        ),
        model,
    ).collect()
    assert [row.predicted for row in scored_rows] == [0] * len(EDGE_CASE_TEXTS) + [1, 1]
    assert all(0 < row.score < 1 for row in scored_rows) and scored_rows[-1].terms == [
        "grobnik",
        "snarfle",
    ]
    assert all(
        labels[neighbour.example_id] and neighbour.toxic and neighbour.similarity > 0.5
        for neighbour in scored_rows[-1].neighbours
    )


def test_vocabulary_includes_all_discriminative_words(spark):
    # Synthetic data: each nonsense insult appears in 6 of 40 otherwise distinct texts.
    rng = Random(3)
    insults = [f"grob{i}" for i in range(2500)]
    doc_ids_by_insult = {insult: rng.sample(range(40), 6) for insult in insults}
    texts = [
        " ".join(insult for insult in insults if doc_id in doc_ids_by_insult[insult])
        for doc_id in range(40)
    ]
    texts += [generate_prose(i, 30) for i in range(160)]
    model = fit_toxicity(
        documents(spark, texts),
        make_dataframe(spark, [(i, int(i < 40)) for i in range(200)], LABELS_SCHEMA),
    )
    assert set(model.voters.terms) == set(insults)


def test_near_duplicates_of_long_toxic_texts_count_once(spark):
    # Synthetic data: near-duplicates of long texts, with one word appended or the words reordered.
    rng, (texts, labels) = Random(4), generate_labelled_texts(300)
    for cluster_id in range(3):
        words = [*(f"rare{cluster_id}x{i}" for i in range(900)), INSULTS[0]]
        texts += [" ".join([*words, f"copy{i}"]) for i in range(20)]
        texts += [
            " ".join(words),
            *(" ".join(rng.sample(words, len(words))) for _ in range(20)),
        ]
    labels += [1] * (len(texts) - len(labels))
    model = fit_toxicity(
        documents(spark, texts), make_dataframe(spark, enumerate(labels), LABELS_SCHEMA)
    )
    assert set(model.voters.terms) == set(INSULTS)
    held_out_texts = [
        generate_prose(900, 60) + " snarfle quxwit",
        " ".join(f"rare0x{i}" for i in range(900)),
    ]
    assert [
        row.predicted
        for row in score_toxicity(documents(spark, held_out_texts), model).collect()
    ] == [1, 0]


@pytest.mark.parametrize("texts", [[], ["some text", None]])
def test_scores_are_zero_without_labels(spark, texts):
    docs_df = documents(spark, texts)
    scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, make_dataframe(spark, [], LABELS_SCHEMA))
    )
    assert [row.score for row in scored_df.collect()] == [0.0] * len(texts)

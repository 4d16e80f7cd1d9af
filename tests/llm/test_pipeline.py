"""End-to-end pipeline tests on a small corpus with one case for each stage."""

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    library_tokenizer,
    generate_prose,
    unpack,
    write_table,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, count int"


def run(spark, data_dir, rows):
    write_table(
        data_dir,
        "benchmark",
        [(1, generate_prose(100, 40))],
        "item_id bigint, text string",
    )
    write_table(
        data_dir,
        "documents",
        [(doc_id, text, None, "web", None, "mine", 1) for doc_id, text in rows],
        SCHEMA,
    )
    return corpus_pipeline.run(spark, str(data_dir)).orderBy("piece").collect()


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_text = generate_prose(1, 200)
    long_text = generate_prose(2, 5000)
    null_id_text = generate_prose(6, 50)
    rows = [
        (1, f"Home | About | Shop\n{clean_text}"),
        (2, clean_text + " One more."),
        (3, long_text),
        (3, long_text),
        (None, null_id_text),
        (4, f"{generate_prose(3, 100)}\n{generate_prose(100, 40)}"),
        (6, "spam " * 100 + "."),
        *enumerate(EDGE_CASE_TEXTS, 10),
        # Dummy password for this test.
        (5, f"Use password=hunter2abc now.\n{generate_prose(4, 50)}"),
    ]
    token_ids_by_doc = {}
    for piece in run(spark, tmp_path, rows):
        token_ids_by_doc.setdefault(piece.doc_id, []).extend(unpack(piece.token_ids))
    expected = {
        1: clean_text,
        3: long_text,
        None: null_id_text,
        5: f"Use [REDACTED] now.\n{generate_prose(4, 50)}",
    }
    assert {
        doc_id: library_tokenizer().decode(ids[:-1])
        for doc_id, ids in token_ids_by_doc.items()
    } == expected


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    assert run(spark, tmp_path, []) == []

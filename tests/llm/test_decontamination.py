"""Test the q-gram filter against brute-force edit distance, and the detection of injected benchmark items."""

from random import Random

import numpy as np
import pytest

from mastwatch.llm import decontamination, plans, qgrams
from mastwatch.llm.decontamination import drop_contaminated, find_contamination
from mastwatch.llm.qgrams import MatchRule, PassageIndex
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_stored_rows,
)
from tests.support import assert_rows_equal, make_dataframe

BENCHMARK_SCHEMA = "item_id bigint, text string"


def min_edit_distance(pattern, text):
    text_chars = np.array(list(text), "U1")
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for character in pattern:
        row = np.concatenate(
            [
                [row[0] + 1],
                np.minimum(row[1:] + 1, row[:-1] + (text_chars != character)),
            ]
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


def mutate_characters(text, edits, rng):
    characters = list(text)
    for _ in range(edits):
        pos = rng.randrange(len(characters))
        characters[pos : pos + rng.randint(0, 1)] = rng.choice(["", *"abcd"])
    return "".join(characters)


@pytest.mark.parametrize("hits_at_once", [50, 2**20])
def test_search_has_no_false_negatives_or_false_positives(monkeypatch, hits_at_once):
    monkeypatch.setattr(qgrams, "_HITS_AT_ONCE", hits_at_once)
    rng = Random(1)
    rule = MatchRule(passage_chars=40, edit_share=0.12, q=5, min_chars=10)

    def make_noise(max_length):
        return "".join(rng.choices("abcd", k=rng.randint(0, max_length)))

    items = [*(make_noise(70) + "abc" for _ in range(10)), "ab" * 30]
    texts = [
        make_noise(20)
        + mutate_characters(rng.choice(items) + "abcdabcd", rng.randint(0, 10), rng)
        + make_noise(20)
        for _ in range(150)
    ]
    texts += ["", items[0][:20], items[0][20:], items[1][3:], items[2][:-3], "ab" * 200]
    expected = {}
    for item_id, item_text in enumerate(items):
        for passage in (
            item_text[start : start + 40]
            for start in rule.passage_starts(len(item_text))
        ):
            for doc_id, text in enumerate(texts):
                if (edits := min_edit_distance(passage, text)) <= rule.budget(
                    len(passage)
                ):
                    expected[doc_id, item_id] = min(
                        edits, expected.get((doc_id, item_id), edits)
                    )
    rows = sorted(
        PassageIndex(items, rule).search(texts).tolist(), key=lambda row: -row[4]
    )
    assert {
        (doc_id, item_id): edits for doc_id, item_id, _, _, edits in rows
    } == expected
    assert set(expected.values()) == {0, 1, 2, 3, 4}


def test_finds_excerpt_at_any_item_offset():
    # Synthetic data: every 80-character excerpt of an item, verbatim and with 6 or 7 characters corrupted.
    item = generate_prose(5, 70)
    index = PassageIndex([item], MatchRule())
    excerpts = [item[start : start + 80] for start in range(len(item) - 79)]
    for edits in (0, 6, 7):
        edit_positions = range(9, 10 * edits, 10)
        texts = [
            "".join(
                "#" if pos in edit_positions else c for pos, c in enumerate(excerpt)
            ).center(120, "#")
            for excerpt in excerpts
        ]
        rows = sorted(index.search(texts).tolist(), key=lambda row: -row[4])
        assert {row[0]: row[4] for row in rows} == (
            dict.fromkeys(range(len(excerpts)), edits) if edits <= 6 else {}
        )


def test_short_items_with_replaced_word_match_only_within_edit_budget():
    # Synthetic data: full copies of short items, each with a different word corrupted.
    rule = MatchRule()
    items = [generate_prose(seed, 8 + seed, 99).lower() for seed in range(16)]
    variants = [
        (item_id, " ".join([*words[:pos], "#" * 7, *words[pos + 1 :]]))
        for item_id, words in enumerate(map(str.split, items))
        for pos in range(len(words))
    ]
    expected = set()
    for doc_id, (item_id, text) in enumerate(variants):
        passages = (
            items[item_id][start : start + 80]
            for start in range(max(len(items[item_id]) - 79, 1))
        )
        if any(
            min_edit_distance(passage, text) <= rule.budget(len(passage))
            for passage in passages
        ):
            expected.add((doc_id, item_id))
    rows = PassageIndex(items, rule).search([text for _, text in variants]).tolist()
    assert expected and {(doc_id, item_id) for doc_id, item_id, *_ in rows} == expected


@pytest.mark.parametrize("block_chars", [500, 10**6])
def test_finds_matches_and_offsets_in_edge_case_rows(spark, block_chars):
    first = generate_prose(1, 40)
    second = generate_prose(2, 80)
    prefix = "😀   " + generate_prose(3, 30_000) + " "
    items = [
        (1, first),
        (1, first),
        (2, second),
        (None, generate_prose(4, 30)),
        (3, None),
        (4, ""),
        (5, "one"),
        (6, first),
    ]
    variants = [
        first.upper().replace(" ", " \n"),
        mutate_characters(second, 9, Random(1)),
        second[100:230],
    ]
    contaminated_texts = [prefix + first + " End.", *variants, generate_prose(4, 30)]
    rows = [
        *enumerate([*contaminated_texts, *EDGE_CASE_TEXTS, second[:60]]),
        (None, second),
        (None, second),
    ]
    docs_df = make_dataframe(spark, rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "1 AS matches"
    )
    benchmark_df = make_dataframe(spark, items, BENCHMARK_SCHEMA)
    result_df = find_contamination(
        docs_df, benchmark_df, block_chars=block_chars
    ).cache()
    expected = [(0, 2), (1, 2), (2, 1), (3, 1), (4, 1), (None, 1), (None, 1)]
    assert_rows_equal(
        result_df.filter("contaminated").select("doc_id", "n_items"), expected
    )
    assert result_df.filter("doc_id = 0").first().matches == [
        (i, len(prefix), len(prefix + first), 0) for i in (1, 6)
    ]
    assert_rows_equal(
        drop_contaminated(docs_df, benchmark_df, block_chars=block_chars),
        [(*row, 1) for row in rows[5:-2]],
    )


def test_multiple_blocks_match_single_block_without_materializing_document_text(
    spark, monkeypatch
):
    materialized_columns = []
    materialize = decontamination.materialize
    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda df: materialized_columns.append(df.columns) or materialize(df),
    )
    items = [(item_id, generate_prose(item_id, 30)) for item_id in range(4)]
    texts = [
        generate_prose(9, 50),
        *(text for _, text in items),
        " ".join(text for _, text in items),
    ]
    rows = [(doc_id, text, "mine") for doc_id in (1, 1, None) for text in texts]
    docs_df = make_dataframe(spark, rows, f"{DOCUMENTS_SCHEMA}, key string")
    benchmark_df = make_dataframe(spark, items, BENCHMARK_SCHEMA)
    single_block_rows, multi_block_rows = (
        find_contamination(docs_df, benchmark_df, block_chars=size).collect()
        for size in (10**6, 200)
    )
    assert sorted(multi_block_rows, key=repr) == sorted(single_block_rows, key=repr)
    assert_rows_equal(
        drop_contaminated(docs_df, benchmark_df, block_chars=200), rows[:: len(texts)]
    )
    assert ["key", "matches"] in materialized_columns and all(
        "item_id" in columns for columns in materialized_columns if "text" in columns
    )


def test_empty_tables(spark):
    assert (
        not find_contamination(
            documents(spark, [generate_prose(1, 50)]),
            make_dataframe(spark, [], BENCHMARK_SCHEMA),
        )
        .first()
        .contaminated
    )
    assert (
        drop_contaminated(
            documents(spark, []),
            make_dataframe(spark, [(1, generate_prose(1, 50))], BENCHMARK_SCHEMA),
        ).collect()
        == []
    )


def test_flags_only_sample_documents_containing_benchmark_items(spark, sample_dir):
    items = [text for (text,) in read_stored_rows(sample_dir, "benchmark", "text")]
    sample = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in sample
    ]
    assert_rows_equal(
        plans.benchmark_leaks(spark, sample_dir).select("doc_id", "contaminated"),
        expected,
    )

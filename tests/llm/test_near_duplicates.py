"""Test near-duplicate grouping against all-pairs Jaccard similarity."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest

from mastwatch.llm import definitions, near_duplicates, plans
from mastwatch.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from mastwatch.llm.sketches import SimilarityRule, SetTable
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose, run_sql
from tests.support import assert_rows_equal, make_dataframe, to_tuples


def brute_force_duplicate_groups(texts, width):
    words = [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        for text in texts
    ]
    shingles = [
        (
            {tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, 1))}
            if w
            else set()
        )
        for w in words
    ]
    groups = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            groups[a] != groups[b]
            and shingles[a]
            and 100 * len(shingles[a] & shingles[b])
            >= 80 * len(shingles[a] | shingles[b])
        ):
            low, high = sorted((groups[a], groups[b]))
            groups = [low if group == high else group for group in groups]
    return [(i, len(shingles[i]), group, group == i) for i, group in enumerate(groups)]


def mutate_words(text, edits, rng):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def test_sample_groups_match_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, definitions.NEAR_DUPLICATE_GROUPS_SQL)
    assert_rows_equal(
        plans.near_duplicate_groups(spark, sample_dir), to_tuples(expected)
    )


@pytest.mark.parametrize(("width", "block_shingles"), [(2, 3000), (5, 200_000)])
def test_groups_match_brute_force_near_similarity_threshold(
    spark, width, block_shingles
):
    rng = Random(width)
    texts = [*EDGE_CASE_TEXTS, "ONE", "Ünï", "ünï", "", None]
    for seed, n_words in enumerate([8, 15, 40, 130, 150, 400, 3000]):
        variants = [generate_prose(seed, n_words)]
        for _ in range(60):
            variants.append(
                mutate_words(
                    rng.choice(variants),
                    1 + int(n_words * rng.uniform(0.05, 0.16) / width),
                    rng,
                )
            )
        texts += rng.sample(variants, 45)
    for size in (5, 10, 130, 160, 1000):
        words = [f"s{size}-{i}" for i in range(size + width - 1)]
        texts += [
            " ".join(words),
            " ".join(words[size // 5 :]),
            " ".join(words[: -(size // 5) - 1]),
        ]
    rng.shuffle(texts)
    result_df = find_near_duplicates(
        documents(spark, texts), SimilarityRule(width), block_shingles
    )
    assert_rows_equal(result_df, brute_force_duplicate_groups(texts, width))


def test_large_group_and_shared_passage_need_few_comparisons_per_document(
    spark, monkeypatch
):
    # The variants are near-duplicates of the original, but not of each other.
    rng = Random(3)
    original = generate_prose(1, 200)
    passage = generate_prose(2, 60)
    texts = [original, *(mutate_words(original, 8, rng) for _ in range(1500))]
    texts += [f"{passage} {generate_prose(9 + i, 90)}" for i in range(1500)]
    original_compare = near_duplicates._compare
    input_counts = []

    def compare_spy(members_df, *args):
        input_counts.append((members_df.count(), members_df.filter("is_probe").count()))
        return original_compare(members_df, *args)

    monkeypatch.setattr(near_duplicates, "_compare", compare_spy)
    assert (
        find_near_duplicates(documents(spark, texts), SimilarityRule(2))
        .filter("kept")
        .count()
        == 1501
    )
    (n_members, _), (_, n_second_pass_probes) = input_counts
    assert n_members < 10 * len(texts) and n_second_pass_probes < 50


def test_similarity_estimate_matches_union_sketch():
    rng = np.random.default_rng(1)
    rule = SimilarityRule()
    universe = rng.integers(-(2**63), 2**63, 600)
    hash_sets = [
        np.sort(universe[:size][rng.random(size) < 0.73])
        for size in (20, 170, 600)
        for _ in range(25)
    ]
    table = SetTable(
        np.concatenate(hash_sets), np.array(list(map(len, hash_sets))), rule
    )
    table._pass_exactly = lambda probe, candidates: np.ones(len(candidates), bool)
    for probe, probe_set in enumerate(hash_sets):
        unions = [np.union1d(probe_set[:128], other[:128])[:128] for other in hash_sets]
        estimates = [
            np.mean(np.isin(union, probe_set) & np.isin(union, other))
            for union, other in zip(unions, hash_sets)
        ]
        expected = [
            i
            for i, estimate in enumerate(estimates)
            if estimate >= rule.least_shared_values / 128
        ]
        assert table.linked(probe, np.arange(len(hash_sets))).tolist() == expected


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_prose(1, 100)
    other_text = generate_prose(2, 100)
    rows = [
        *[("a", 5, text)] * 2,
        ("b", 7, text + " more"),
        ("c", None, text),
        ("d", 8, other_text),
        ("e", 9, None),
    ]
    docs_df = make_dataframe(
        spark, [*rows, ("f", 10, None)], "kept string, doc_id bigint, text string"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(deduplicated_df, [rows[0], *rows[3:], ("f", 10, None)])
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_rejects_settings_that_could_miss_duplicates():
    for settings in ({"percent": 50}, {"sketch_size": 8}, {"shingle_words": 0}):
        with pytest.raises(ValueError):
            SimilarityRule(**settings)

"""Test vector best-fit packing against hand-computed cases, and that packed sequences round-trip exactly."""

import math
from collections import defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pytest

from mastwatch.llm import plans
from mastwatch.llm.packing import (
    BinPackingConfig,
    assemble_sequences,
    pack_best_fit,
    tokenize_into_pieces,
    pack_pieces,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    library_ids,
    generate_prose,
    read_stored_rows,
    unpack,
    get_tokenizer_file,
)
from tests.support import make_dataframe

CHUNKS_SCHEMA = "doc_id bigint, piece int, length int"


def get_validated_sequences(rows, config):
    """Return each sequence's pieces in order, asserting that they are contiguous and within all capacity limits."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        lengths = [piece.length for piece in pieces]
        assert [piece.offset for piece in pieces] == [0, *accumulate(lengths)][:-1]
        assert sum(lengths) <= config.tokens and len(lengths) <= config.documents
        assert (
            len(lengths) == 1
            or sum(n * n for n in lengths) <= config.attention_share * config.tokens**2
        )
    return list(sequences.values())


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_each_capacity_affects_bin_assignment(rule):
    def assign_bins(lengths, **overrides):
        return pack_best_fit(
            np.array(lengths), BinPackingConfig(tokens=10, rule=rule, **overrides)
        )[0].tolist()

    assert assign_bins([7, 5, 4, 1]) == [0, 1, 1, 1]
    assert assign_bins([7, 5, 4, 1], documents=2) == [0, 1, 1, 0]
    assert assign_bins([7, 5, 4, 1], attention_share=0.4) == [0, 1, 2, 1]
    assert assign_bins([7, 5, 4, 1], weights=(0, 0, 1)) == [0, 1, 1, 0]


def test_packed_sequences_round_trip_every_document(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 5000),
        " a" * 63,
        " a" * 64,
        " a" * 127,
    ]
    config = BinPackingConfig(64, 4, 0.7)
    docs_df = documents(spark, texts).selectExpr("*", "'mine' AS length")
    packed_df = pack_pieces(
        tokenize_into_pieces(docs_df, get_tokenizer_file(), 0, config.tokens),
        config,
        shard_pieces=200,
    )
    rows = packed_df.orderBy("doc_id", "piece").collect()
    for doc_id, text in enumerate(texts):
        doc_rows = [row for row in rows if row.doc_id == doc_id]
        assert [token for row in doc_rows for token in unpack(row.token_ids)] == [
            *library_ids(text),
            0,
        ]
        assert [(row.piece, row.start) for row in doc_rows] == list(
            enumerate([0, *accumulate(r.length for r in doc_rows)][:-1])
        )
        assert all(row.length == config.tokens for row in doc_rows[1:])
    expected = [
        b"".join(piece.token_ids for piece in pieces)
        for pieces in get_validated_sequences(rows, config)
    ]
    assert sorted(
        bytes(row.token_ids) for row in assemble_sequences(packed_df).collect()
    ) == sorted(expected)


def test_sample_packs_within_one_percent_of_lower_bound(spark, sample_dir):
    rows = plans.packed_pieces(spark, sample_dir).collect()
    n_tokens = sum(
        len(library_ids(text)) + 1
        for (text,) in read_stored_rows(sample_dir, "documents", "text")
    )
    assert sum(row.length for row in rows) == n_tokens
    assert len(get_validated_sequences(rows, BinPackingConfig())) <= 1.01 * math.ceil(
        n_tokens / 2048
    )


def test_packing_is_independent_of_partitioning(spark):
    rng = Random(1)
    pieces_df = make_dataframe(
        spark, [(i, 0, rng.randint(1, 40)) for i in range(600)], CHUNKS_SCHEMA
    )
    packings = [
        get_validated_sequences(
            pack_pieces(pieces_df.repartition(n), BinPackingConfig(64), 100).collect(),
            BinPackingConfig(64),
        )
        for n in (1, 5)
    ]
    first, second = (
        sorted([piece.doc_id for piece in pieces] for pieces in packing)
        for packing in packings
    )
    assert first == second


def test_duplicate_rows_empty_tables_and_invalid_lengths(spark):
    duplicates_df = make_dataframe(
        spark, [(None, 0, 3)] * 500, CHUNKS_SCHEMA
    ).selectExpr("*", "'old' AS offset", "1 AS shard")
    sequences = get_validated_sequences(
        pack_pieces(
            duplicates_df, BinPackingConfig(2048, 1000), shard_pieces=50
        ).collect(),
        BinPackingConfig(2048, 1000),
    )
    assert sum(map(len, sequences)) == 500 and max(map(len, sequences)) <= 100
    assert (
        pack_pieces(
            tokenize_into_pieces(documents(spark, []), get_tokenizer_file(), 0)
        ).collect()
        == []
    )
    with pytest.raises(Exception, match="needs a length"):
        pack_pieces(make_dataframe(spark, [(1, 0, 2049)], CHUNKS_SCHEMA)).collect()

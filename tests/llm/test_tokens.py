"""Test token counts, token IDs and token files against the reference tokenizer libraries."""

import os
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from mastwatch.llm import plans
from mastwatch.llm.encoding import Encoder, resolve_tokenizer_path
from mastwatch.llm.token_counts import TokenCounter, count_merges, count_tokens
from mastwatch.llm.token_files import memmap_shard, read_token_files, write_token_files
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    library_ids,
    generate_prose,
    read_stored_rows,
    unpack,
    get_tokenizer_file,
)
from tests.support import assert_rows_equal, make_dataframe, to_tuples

FRAGMENTS = st.sampled_from(
    [*" \n\t.,'!1éß▁  漢😀", "  ", "the", "ing", "'s", "'ll", "<|endoftext|>", "<s>"]
)
TEXTS = st.lists(
    st.lists(FRAGMENTS | st.text(max_size=3), max_size=30).map("".join),
    min_size=1,
    max_size=5,
)


@cache
def piece_models() -> tuple[TokenCounter, SentencePieceProcessor]:
    path = resolve_tokenizer_path(plans.PIECE_VOCABULARY)
    return TokenCounter(path), SentencePieceProcessor(model_file=path)


@cache
def encoder() -> Encoder:
    return Encoder(get_tokenizer_file())


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    assert count_merges("abcd", {"bc": 0, "ab": 1, "cd": 2}) == 1
    assert count_merges("abcd", {"bc": 2, "ab": 1, "cd": 0, "abcd": 3}) == 3
    assert count_merges("aaab", {"aa": 0, "ab": 1}) == 2
    assert count_merges("", {}) == 0


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_counts_and_ids_match_reference_tokenizers(texts):
    (counter, reference_tokenizer), text_array = piece_models(), pa.array(
        texts, pa.large_string()
    )
    assert counter.count(text_array).to_pylist() == [
        len(reference_tokenizer.encode(text)) for text in texts
    ]
    assert list(map(unpack, encoder().encode(text_array).to_pylist())) == list(
        map(library_ids, texts)
    )


def test_normalising_tokenizer_encodes_unsplit_texts():
    path = resolve_tokenizer_path("word_bpe_49k.json")
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    expected = [
        encoded.ids
        for encoded in Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert (
        list(
            map(
                unpack,
                Encoder(path).encode(pa.array(texts, pa.large_string())).to_pylist(),
            )
        )
        == expected
    )


def test_token_counts_match_reference_on_sample_and_edge_cases(spark, sample_dir):
    def build_expected_row(doc_id, text):
        n_tokens = len(piece_models()[1].encode(text or ""))
        return doc_id, len((text or "").encode()), n_tokens, n_tokens > 4096

    sample_rows = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    assert_rows_equal(
        plans.token_counts(spark, sample_dir),
        [build_expected_row(*row) for row in sample_rows],
    )
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_prose(1, 100_000),
                "a" + " a" * 4095,
                "a" + " a" * 4096,
            ]
        ),
        (None, "x"),
        (4, "one"),
    ]
    docs_df = make_dataframe(spark, rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "'mine' AS N_TOKENS"
    )
    path = resolve_tokenizer_path(plans.PIECE_VOCABULARY)
    assert_rows_equal(
        count_tokens(docs_df, path).drop("text"),
        [build_expected_row(*row) for row in rows],
    )
    assert count_tokens(documents(spark, []), path).collect() == []


def test_sample_token_files_round_trip_in_doc_id_order(spark, sample_dir):
    expected, offset = [], 0
    for doc_id, text in sorted(
        read_stored_rows(sample_dir, "documents", "doc_id", "text")
    ):
        ids = [*library_ids(text), 2]
        expected.append(
            (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        )
        offset += len(ids)
    assert_rows_equal(plans.token_file_index(spark, sample_dir), expected)


@pytest.mark.parametrize(("end_id", "id_type"), [(2, "<u2"), (70_000, "<u4")])
def test_shards_of_edge_case_rows_form_contiguous_array(
    spark, tmp_path, end_id, id_type
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(1, 50_000)]),
        (None, "no id"),
        (-(2**62), "first"),
        *[(7, "again")] * 9,
    ]
    output_dir = f"{tmp_path}/token files"
    write_token_files(
        make_dataframe(spark, rows, DOCUMENTS_SCHEMA).selectExpr("*", "1 AS tie"),
        output_dir,
        get_tokenizer_file(),
        end_id,
        shards=5,
    )
    manifest = spark.read.parquet(f"{output_dir}/manifest").orderBy("shard").collect()
    all_token_ids = np.concatenate(
        [memmap_shard(output_dir, shard.name, shard.id_type)[0] for shard in manifest]
    )
    assert len(manifest) > 1 and all_token_ids.dtype == id_type

    actual = sorted(
        to_tuples(read_token_files(spark, output_dir)), key=lambda row: row[1]
    )
    assert [row[0] for row in actual] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert all(
        all_token_ids[offset : offset + length].tolist() == unpack(ids)
        for _, offset, length, ids in actual
    )
    assert sum(row[2] for row in actual) == len(all_token_ids)
    expected = [(str(doc_id), [*library_ids(text), end_id]) for doc_id, text in rows]
    assert sorted((str(row[0]), unpack(row[3])) for row in actual) == sorted(expected)

    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, []), output_dir, get_tokenizer_file(), end_id
        )
    os.truncate(f"{output_dir}/{manifest[0].name}.bin", 4)
    with pytest.raises(Exception, match="does not have the size"):
        read_token_files(spark, output_dir).collect()


def test_large_range_partition_is_split_into_bounded_shards(spark, tmp_path):
    texts = [
        generate_prose(doc_id, 3000 if doc_id == 40 else doc_id)
        for doc_id in range(100)
    ]
    small_batch_session = spark.newSession()
    small_batch_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    write_token_files(
        documents(small_batch_session, texts),
        str(tmp_path),
        get_tokenizer_file(),
        2,
        shards=1,
        shard_tokens=1000,
    )
    manifest = spark.read.parquet(f"{tmp_path}/manifest").orderBy("base").collect()
    assert len(manifest) > 10 and [shard.shard for shard in manifest] == list(
        range(len(manifest))
    )
    assert all(
        memmap_shard(str(tmp_path), shard.name, shard.id_type)[1]["offset"][-1] < 1000
        for shard in manifest
    )

    expected = [[*library_ids(text), 2] for text in texts]
    actual = sorted(to_tuples(read_token_files(spark, str(tmp_path))))
    assert [unpack(row[3]) for row in actual] == expected
    assert [row[1] for row in actual] == [
        0,
        *np.cumsum([len(ids) for ids in expected[:-1]]),
    ]


def test_empty_corpus_has_no_shards(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), get_tokenizer_file(), 2)
    assert read_token_files(spark, str(tmp_path)).collect() == []

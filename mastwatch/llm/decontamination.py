"""Detect documents that contain benchmark text, either verbatim or with small edits.

The benchmark is indexed and sent to the executors, so documents are scanned in place. It is measured
first, and a large benchmark is partitioned into blocks of bounded size, with one corpus pass per block.
Only the matches are materialized between passes, never the texts.
"""

from __future__ import annotations

import math
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    collect_list,
    concat,
    flatten,
    length,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from mastwatch.llm.columns import filter_by_verdict, with_struct_fields
from mastwatch.llm.qgrams import MatchRule, PassageIndex
from mastwatch.llm.tasks import SharedModel, map_texts
from mastwatch.session import materialize

_BLOCK_CHARS = 2_000_000
_BUCKETS_PER_BLOCK = 16
_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "start": pa.int64(),
            "end": pa.int64(),
            "edits": pa.int32(),
        }
    )
)


def _partition_benchmark(benchmark: DataFrame, block_chars: int) -> list[DataFrame]:
    """Hash the distinct items into small buckets, then pack the buckets into blocks of up to ``block_chars``."""
    items = materialize(
        benchmark.selectExpr("bigint(item_id) AS item_id", "text")
        .filter("text <> ''")
        .distinct()
    )
    total_chars = F.sum(length("text"))
    n_buckets = _BUCKETS_PER_BLOCK * math.ceil(
        (items.agg(total_chars).first()[0] or 1) / block_chars
    )
    bucket = pmod(xxhash64("item_id", "text"), lit(n_buckets))
    block_starts, current_chars = [0], 0
    for bucket_id, bucket_chars in sorted(
        items.groupBy(bucket).agg(total_chars).collect()
    ):
        if current_chars and current_chars + bucket_chars > block_chars:
            block_starts.append(bucket_id)
            current_chars = 0
        current_chars += bucket_chars
    return [
        items.filter((bucket >= start) & (bucket < end))
        for start, end in zip(block_starts, [*block_starts[1:], n_buckets])
    ]


def _matches(block: DataFrame, rule: MatchRule) -> Column:
    """Return the spans of each text that match an item in ``block``, merging an item's overlapping or adjacent spans."""
    items = block.collect()
    shared_index = SharedModel(
        block.sparkSession,
        (
            [item.item_id for item in items],
            PassageIndex([item.text for item in items], rule),
        ),
    )

    def search_batch(texts: pa.Array) -> pa.Array:
        item_ids, index = shared_index.get()
        spans_by_text = [[] for _ in range(len(texts))]
        for text_idx, item_idx, start, end, edits in index.search(
            texts.to_pylist()
        ).tolist():
            spans = spans_by_text[text_idx]
            if spans and spans[-1][0] == item_idx and start <= spans[-1][2]:
                _, start, prev_end, prev_edits = spans.pop()
                end = max(end, prev_end)
                edits = min(edits, prev_edits)
            spans.append((item_idx, start, end, edits))
        return pa.array(
            [
                [(item_ids[item_idx], *rest) for item_idx, *rest in spans]
                for spans in spans_by_text
            ],
            _MATCHES_TYPE,
        )

    return map_texts(search_batch, _MATCHES_TYPE)


def _row_key(docs: DataFrame) -> Column:
    """Build a null-safe join key that distinguishes texts sharing an id and avoids skew from duplicate texts."""
    return struct(docs["doc_id"], xxhash64(docs["text"]).alias("text_hash")).alias(
        "key"
    )


def _materialize_matches(
    docs: DataFrame, blocks: list[DataFrame], rule: MatchRule
) -> DataFrame:
    """Search ``blocks`` sequentially and materialize the ``key`` and ``matches`` of each matching document."""

    def search_block(block: DataFrame) -> DataFrame:
        annotated_df = with_struct_fields(
            docs.select(_row_key(docs), "text"),
            struct(_matches(block, rule).alias("matches")),
        )
        return materialize(
            annotated_df.filter("size(matches) > 0")
            .drop("text")
            .dropDuplicates(["key"])
        )

    matches_df = reduce(DataFrame.union, map(search_block, blocks))
    return materialize(
        matches_df.groupBy("key").agg(flatten(collect_list("matches")).alias("matches"))
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = _BLOCK_CHARS,
) -> DataFrame:
    """Add ``matches``, ``n_items`` and ``contaminated`` to each document, given benchmark rows of ``item_id`` and ``text``.

    Each match holds the ``item_id``, its ``start`` and ``end`` as code point offsets into the full text, and
    the ``edits`` of its best passage. Null or empty texts and items never match.
    Duplicate items count once, but identical texts with different ids are reported separately. Each row is
    evaluated on its own text, so ids may be null or duplicated. A single-block benchmark needs no shuffle.
    """
    *earlier_blocks, last_block = _partition_benchmark(benchmark, block_chars)
    docs = docs.drop("matches")
    matches = _matches(last_block, rule)
    if earlier_blocks:
        matches_df = _materialize_matches(docs, earlier_blocks, rule)
        docs = docs.join(matches_df, _row_key(docs) == matches_df["key"], "left").drop(
            matches_df["key"]
        )
        matches = concat(coalesce("matches", array()), matches)
    annotated_df = with_struct_fields(
        docs, struct(sort_array(matches).alias("matches"))
    )
    n_items = size(array_distinct("matches.item_id")).cast("long")
    return annotated_df.withColumns({"n_items": n_items, "contaminated": n_items > 0})


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = _BLOCK_CHARS,
) -> DataFrame:
    """Drop the documents that ``find_contamination`` would flag, preserving the columns of ``docs``."""
    *earlier_blocks, last_block = _partition_benchmark(benchmark, block_chars)
    if earlier_blocks:
        matches_df = _materialize_matches(docs, earlier_blocks, rule)
        docs = docs.join(matches_df, _row_key(docs) == matches_df["key"], "anti")
    return filter_by_verdict(
        docs,
        struct(_matches(last_block, rule).alias("matches")),
        keep="size(matches) = 0",
    )

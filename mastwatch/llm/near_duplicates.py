"""Group near-duplicate documents using bottom-k MinHash sketches.

1. Documents with identical shingle sets are deduplicated into one set.
2. Each retained sketch value has a posting list. Common phrases would make some lists huge, so
   each list is partitioned by the preceding value in the sketch. Similar sets share many lists,
   so each set can prune its longest ones, which removes passages that many documents quote.
3. The most typical set in a posting list is its *head*, and all lists with the same head form a bucket.
4. Every set is compared with its heads, first by the union-sketch estimate and, if that passes, by the exact
   Jaccard similarity of the full sets. The resulting edges define connected components.
5. Only the sets outside a bucket's largest component are then compared with the rest of the bucket.
   A huge group of duplicates therefore costs a few comparisons per member, and no connection is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from mastwatch.llm.sketches import SimilarityRule, SetTable, compute_shingle_sets
from mastwatch.llm.tasks import map_texts
from mastwatch.operators.graphs import find_component_representatives
from mastwatch.session import MaterializationScope, materialize, hide_partitioning

_BLOCK_SHINGLES = 200_000
_MIN_BLOCK_FRACTION = 1 / 16
_SKETCH_TYPE = pa.struct(
    {
        "n_shingles": pa.int64(),
        "fingerprint": pa.binary(),
        "sketch": pa.list_(pa.int32()),
    }
)
_SHINGLE_SET_TYPE = pa.struct(
    {"fingerprint": pa.binary(), "shingles": pa.list_(pa.int64())}
)


def _compute_shingle_fields(rule: SimilarityRule, kind: pa.StructType) -> Column:
    """Compute the fields in ``kind`` for each text's shingle set. The top 32 hash bits suffice to find posting lists."""

    def compute_batch(texts: pa.Array) -> pa.Array:
        shingle_sets = list(compute_shingle_sets(texts, rule.shingle_words))
        fields = {
            "n_shingles": map(len, shingle_sets),
            "fingerprint": map(xxhash.xxh3_128_digest, shingle_sets),
            "sketch": (
                (hashes[: rule.sketch_size] >> 32).astype(np.int32)
                for hashes in shingle_sets
            ),
            "shingles": shingle_sets,
        }
        return pa.StructArray.from_arrays(
            [pa.array(list(fields[f.name]), f.type) for f in kind], fields=list(kind)
        )

    return inline(array(map_texts(compute_batch, kind)))


def _find_buckets(
    sets_df: DataFrame, rule: SimilarityRule, scratch: MaterializationScope
) -> DataFrame:
    """Return the sets in each ``head``'s bucket, including the head, without sketches. Similar sets share a bucket."""
    list_keys = transform(
        "sketch", lambda value, i: xxhash64(get("sketch", i - 1), value)
    )
    postings = sets_df.select("set_no", "n_shingles", explode(list_keys).alias("list"))
    list_lengths = hide_partitioning(
        postings.groupBy("list").agg(count("*").alias("length")).filter("length > 1")
    )
    overlapping_sets = (
        postings.join(list_lengths, "list")
        .groupBy("set_no", "n_shingles")
        .agg(
            sort_array(collect_list(struct("length", "list"))).alias("lists"),
            F.sum("length").alias("company"),
        )
    )

    # Each shingle present in only one of two sets reduces their shared posting lists by at most two.
    set_size = col("n_shingles")
    n_retained = least("n_shingles", lit(rule.sketch_size))
    guaranteed_shared = n_retained - 2 * floor(
        set_size * (100 - rule.percent) / rule.percent
    )
    min_shared = greatest(
        lit(1),
        guaranteed_shared,
        when(set_size >= rule.sketch_size, rule.least_shared_lists),
    )
    prefix_length = greatest(size("lists") - min_shared + 1, lit(0)).cast("int")
    prefix_postings = scratch.table(
        overlapping_sets.select(
            "set_no",
            (col("company") / sqrt(n_retained)).alias("typicality"),
            explode(F.slice("lists.list", 1, prefix_length)).alias("list"),
        )
    )
    head = F.max(struct("typicality", "set_no")).set_no.alias("head")
    heads = hide_partitioning(
        prefix_postings.groupBy("list")
        .agg(head, count("*").alias("length"))
        .filter("length > 1")
    )
    members = prefix_postings.join(heads, "list").select("head", "set_no").distinct()
    return scratch.table(members.join(sets_df.drop("sketch"), "set_no"))


def _recompute_shingle_sets(
    docs: DataFrame,
    buckets: DataFrame,
    rule: SimilarityRule,
    scratch: MaterializationScope,
) -> DataFrame:
    """Recompute the ``fingerprint`` and full ``shingles`` of every bucketed set from its text."""
    shingles_df = docs.join(buckets.select("doc_id"), "doc_id", "semi").select(
        _compute_shingle_fields(rule, _SHINGLE_SET_TYPE)
    )
    return scratch.table(shingles_df.dropDuplicates(["fingerprint"]))


def _link_tile(rule: SimilarityRule, tile: pa.Table) -> pa.Table:
    """Link similar sets across a tile's two blocks and return edges from each id to the smallest in its component."""
    ids, blocks, is_probe = (
        tile[name].to_numpy() for name in ("doc_id", "block", "is_probe")
    )
    set_table = SetTable(
        tile["shingles"].combine_chunks().flatten().to_numpy(),
        tile["n_shingles"].to_numpy(),
        rule,
    )
    is_diagonal = tile["low"][0] == tile["high"][0]
    component_ids = ids.copy()
    is_pending = np.ones(len(tile), bool)
    for probe in np.flatnonzero(is_probe):
        is_pending[probe] = False
        candidates = np.flatnonzero(
            is_pending
            & (component_ids != component_ids[probe])
            & (is_diagonal | (blocks != blocks[probe]))
        )
        linked_components = component_ids[
            np.append(set_table.linked(probe, candidates), probe)
        ]
        component_ids[np.isin(component_ids, linked_components)] = (
            linked_components.min()
        )
    return pa.table({"node": ids, "other": component_ids}).filter(ids != component_ids)


def _compare(
    members: DataFrame,
    full: DataFrame,
    rule: SimilarityRule,
    block_shingles: int,
    scratch: MaterializationScope,
) -> DataFrame:
    """Compare the members marked ``is_probe`` with the rest of their bucket, two blocks of bounded size at a time."""
    weight = (col("n_shingles") + rule.sketch_size) / block_shingles
    probe_weight = F.sum(when(col("is_probe"), weight))
    # Probes are replicated to every block. With few probes this is cheap, and smaller blocks balance the load better.
    block_weight = least(greatest(probe_weight, lit(_MIN_BLOCK_FRACTION)), lit(1))
    layouts = members.groupBy("head").agg(
        ceil(F.sum(weight) / block_weight).alias("blocks"),
        ceil(probe_weight).alias("probe_blocks"),
        count("*").alias("n_members"),
    )
    tiled_members = (
        members.join(
            hide_partitioning(layouts.filter("probe_blocks > 0 AND n_members > 1")),
            "head",
        )
        .withColumn(
            "block", expr("pmod(xxhash64(set_no), if(is_probe, probe_blocks, blocks))")
        )
        .withColumn(
            "partner",
            expr("explode(sequence(0, if(is_probe, blocks, probe_blocks) - 1))"),
        )
        .selectExpr(
            *members.columns,
            "block",
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
        )
    )
    tiles = tiled_members.join(full, "fingerprint").groupBy("head", "low", "high")
    return scratch.table(
        tiles.applyInArrow(
            lambda tile: _link_tile(rule, tile), "node bigint, other bigint"
        )
    )


def _mark_probes(
    members: DataFrame, representatives: DataFrame, scratch: MaterializationScope
) -> DataFrame:
    """Return members of multi-component buckets by component id, marking those outside the largest component as probes."""
    labelled_df = members.join(
        representatives.toDF("doc_id", "leader"), "doc_id", "left"
    )
    labelled_df = scratch.table(
        labelled_df.withColumn("doc_id", coalesce("leader", "doc_id")).drop("leader")
    )
    largest_component = F.max(struct("count", "doc_id")).doc_id.alias("largest")
    bucket_stats = (
        labelled_df.groupBy("head", "doc_id")
        .count()
        .groupBy("head")
        .agg(largest_component, count("*").alias("components"))
    )
    multi_component_df = labelled_df.join(
        hide_partitioning(bucket_stats.filter("components > 1")), "head"
    )
    return scratch.table(
        multi_component_df.selectExpr(*members.columns, "doc_id <> largest AS is_probe")
    )


def _find_representatives(
    docs: DataFrame,
    sketches: DataFrame,
    rule: SimilarityRule,
    block_shingles: int,
    scratch: MaterializationScope,
) -> DataFrame:
    """Map each non-representative document to its representative, the smallest id in its component."""
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    distinct_sketches = valid_sketches.groupBy(
        "fingerprint", "n_shingles", "sketch"
    ).agg(F.min("doc_id").alias("doc_id"))
    sets_df = scratch.table(
        distinct_sketches.withColumn("set_no", monotonically_increasing_id())
    )
    duplicate_edges = valid_sketches.join(
        sets_df.selectExpr("fingerprint", "doc_id AS other"), "fingerprint"
    ).select("doc_id", "other")

    members = _find_buckets(sets_df, rule, scratch)
    shingles_df = _recompute_shingle_sets(docs, members, rule, scratch)
    head_edges = _compare(
        members.withColumn("is_probe", expr("set_no = head")),
        shingles_df,
        rule,
        block_shingles,
        scratch,
    )
    representatives = find_component_representatives(
        head_edges.union(duplicate_edges), scratch
    )
    unresolved_members = _mark_probes(
        members.filter("set_no <> head"), representatives, scratch
    )
    return find_component_representatives(
        _compare(unresolved_members, shingles_df, rule, block_shingles, scratch).union(
            representatives
        ),
        scratch,
    )


def find_near_duplicates(
    docs: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    block_shingles: int = _BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` for each row.

    A text with fewer words than a shingle counts as one shingle. A text that is null or has no words has
    no shingles and never matches. Rows with the same id are treated as one document, which can match on
    any of their texts. A row with a null id never matches, has no component and is kept.
    ``block_shingles`` limits how much a task compares at once; it does not change the result.
    """
    docs = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    with MaterializationScope(docs.sparkSession) as scratch:
        sketches = scratch.table(
            docs.select("doc_id", _compute_shingle_fields(rule, _SKETCH_TYPE))
        )
        representatives = _find_representatives(
            docs, sketches, rule, block_shingles, scratch
        ).toDF("doc_id", "leader")
        return materialize(
            sketches.join(representatives, "doc_id", "left").selectExpr(
                "doc_id",
                "n_shingles",
                "coalesce(leader, doc_id) AS component_id",
                "leader IS NULL AS kept",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving the columns of ``docs``.

    If several rows share that id, the one whose text sorts last is kept. All rows with a null id are kept.
    """
    id_counts = (
        find_near_duplicates(docs, rule)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids = materialize(
        id_counts.filter("NOT kept OR count > 1").select("doc_id")
    )
    repeated_kept_ids = materialize(
        id_counts.filter("kept AND count > 1").select("doc_id")
    )
    max_text_row = max_by(struct("*"), struct("text")).alias("row")
    deduplicated_df = (
        docs.join(repeated_kept_ids, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(max_text_row)
        .select("row.*")
    )
    return (
        docs.limit(0)
        .unionByName(docs.join(duplicate_ids, "doc_id", "anti"))
        .unionByName(deduplicated_df)
    )

"""Graph operators: set overlap joins and connected components."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_list, count, expr, lit, sort_array

from mastwatch.operators import overlap_tiles
from mastwatch.session import MaterializationScope, materialize, hide_partitioning

# Pickle the module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(overlap_tiles)


def _link_profiles(classes: DataFrame, min_shared: int, block_nodes: int) -> DataFrame:
    """Link rows of ``node``, ``weight`` and a sorted item ``profile`` tile by tile, without emitting every pair.

    Uses prefix filtering: linked profiles share an item followed by at least ``min_shared - 1`` others in both.
    """
    prefix_items = classes.selectExpr(
        "*", f"explode(slice(profile, 1, size(profile) - {min_shared - 1})) AS item"
    )
    block_counts = hide_partitioning(
        prefix_items.groupBy("item").agg(ceil(count("*") / block_nodes).alias("blocks"))
    )
    return (
        prefix_items.join(block_counts, "item")
        .selectExpr(
            "*",
            "pmod(xxhash64(node), blocks) AS block",
            "explode(sequence(0, blocks - 1)) AS partner",
        )
        .selectExpr(
            "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
        )
        .groupBy("item", "low", "high")
        .applyInArrow(
            lambda tile: overlap_tiles.link_tile(tile, min_shared),
            "node bigint, other bigint, links bigint",
        )
        .groupBy("node", "other")
        .agg(F.sum("links").alias("links"))
    )


def link_by_overlap(
    node_items: DataFrame, min_shared: int, crowd: int = 16, block_nodes: int = 1024
) -> DataFrame:
    """Link the nodes that share at least ``min_shared`` items, given distinct rows of ``node`` and ``item``.

    Returns edges (``node``, ``other``) with the same connectivity as the full overlap graph, and
    ``links``, which sums to each node's exact degree. Pairs are enumerated only for items with at
    most ``crowd`` nodes; more frequent items are hot. Nodes with the same hot items form an equivalence
    class that is linked as a unit, so an item shared by a third of all nodes costs one row per node
    that has it. Different classes are compared inside tasks, two blocks of about ``block_nodes`` at a time.
    """
    item_counts = materialize(
        node_items.groupBy("item")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    hot_items = item_counts.filter(f"holders > {crowd}")
    rare_node_items = node_items.join(
        item_counts.filter(f"holders <= {crowd}"), "item", "semi"
    )
    pairs = rare_node_items.join(
        rare_node_items.withColumnRenamed("node", "other"), "item"
    ).filter("node <> other")
    pair_counts = (
        pairs.groupBy("node", "other")
        .count()
        .selectExpr("node", "other", "1L AS links", "count")
    )
    if hot_items.isEmpty():
        return pair_counts.filter(f"count >= {min_shared}").drop("count")

    profile = sort_array(collect_list("item")).alias("profile")
    profiles = materialize(
        node_items.join(hot_items, "item", "semi").groupBy("node").agg(profile)
    )
    direct_edges = (
        pair_counts.join(profiles, "node", "left")
        .join(profiles.toDF("other", "other_profile"), "other", "left")
        .withColumn(
            "common",
            expr("coalesce(array_size(array_intersect(profile, other_profile)), 0)"),
        )
        .filter(f"common < {min_shared} AND common + count >= {min_shared}")
        .select("node", "other", "links")
    )
    by_profile = profiles.filter(f"size(profile) >= {min_shared}").groupBy("profile")
    classes = materialize(
        by_profile.agg(F.min("node").alias("node"), count("*").alias("weight"))
    )
    inter_class_edges = materialize(_link_profiles(classes, min_shared, block_nodes))
    class_totals = classes.join(
        inter_class_edges.groupBy("node").agg(F.sum("links").alias("outside")),
        "node",
        "left",
    )
    member_degrees = class_totals.selectExpr(
        "profile", "node AS other", "weight - 1 + coalesce(outside, 0) AS links"
    )
    intra_class_edges = profiles.join(member_degrees, "profile").drop("profile")
    return direct_edges.unionByName(intra_class_edges).unionByName(
        inter_class_edges.withColumn("links", lit(0))
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return hide_partitioning(edges.groupBy("node").agg(F.min("other").alias("least")))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every source node has exactly one outgoing edge and no incoming edges."""
    endpoints = edges.selectExpr("stack(2, node, 1, other, 0) AS (id, points)")
    return (
        endpoints.groupBy("id")
        .agg(expr("max(points) = 1 AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .isEmpty()
    )


def find_component_representatives(
    edges: DataFrame, scope: MaterializationScope
) -> DataFrame:
    """Map each ``node`` to ``group_id``, the smallest node of its component. That node gets no row itself.

    Edges are directed from the larger node to the smaller. The large-star and small-star steps of Kiveris
    et al., "Connected components in MapReduce and beyond" (2014), alternate until only stars are left.
    Neither adds edges, and long paths halve at each step. A very large star is split across tasks.
    """
    directed_edges = edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    ).filter("node > other")
    current_edges = scope.table(directed_edges.distinct())
    while not _is_star_forest(current_edges):
        min_neighbours = _min_neighbours(current_edges).toDF("other", "least")
        large_star = current_edges.join(min_neighbours, "other", "left").selectExpr(
            "node", "coalesce(least, other) AS other"
        )
        small_star = large_star.join(_min_neighbours(large_star), "node").selectExpr(
            "if(other = least, node, other) AS node", "least AS other"
        )
        current_edges = scope.table(small_star.distinct())
    return current_edges.toDF("node", "group_id")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected node with ``group_id`` (the smallest node of its component) and ``group_size``."""
    with MaterializationScope(edges.sparkSession) as scope:
        members = find_component_representatives(edges, scope)
        group_sizes = hide_partitioning(
            members.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
        )
        representatives = group_sizes.select(col("group_id").alias("node"), "*")
        return materialize(
            representatives.unionByName(members.join(group_sizes, "group_id"))
        )

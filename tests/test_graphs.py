"""Tests comparing overlap links and connected components with brute-force results."""

from collections import Counter
from random import Random

import numpy as np

from mastwatch.operators.graphs import connected_components, link_by_overlap
from tests.support import assert_rows_equal, make_dataframe, to_tuples

HOLDINGS_SCHEMA = "node bigint, item bigint"


def compute_expected_components(edges):
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(component), len(component))
        for node, component in components.items()
        if len(component) > 1
    )


def test_links_are_exact_across_item_frequencies(spark):
    rng = Random(5)
    probabilities = [0.9, 0.6, 0.5, 0.4, 0.3, *[0.12] * 6, *[0.03] * 30]
    items_by_node = {
        node: {
            item
            for item, probability in enumerate(probabilities)
            if rng.random() < probability
        }
        for node in range(120)
    }
    items_by_node |= {200: {90, 91, 92}, 201: {90, 91, 92}, 202: {90, 91}}
    expected_edges = [
        (a, b)
        for a in items_by_node
        for b in items_by_node
        if a != b and len(items_by_node[a] & items_by_node[b]) >= 3
    ]

    node_items_df = make_dataframe(
        spark,
        [(node, item) for node, items in items_by_node.items() for item in items],
        HOLDINGS_SCHEMA,
    )
    edges = to_tuples(
        link_by_overlap(node_items_df, min_shared=3, crowd=3, block_nodes=20)
    )
    degrees = Counter()
    for node, _, link_count in edges:
        degrees[node] += link_count
    assert +degrees == Counter(node for node, _ in expected_edges)
    assert compute_expected_components(
        edge[:2] for edge in edges
    ) == compute_expected_components(expected_edges)


def test_avoids_pair_explosion_when_all_nodes_share_items(spark):
    num_nodes = 5_000
    node_items_df = spark.range(num_nodes).selectExpr(
        "id AS node", "explode(array(-1, -2, -3, id div 100)) AS item"
    )
    edges_df = link_by_overlap(node_items_df, min_shared=3)
    assert edges_df.count() < 2 * num_nodes
    assert_rows_equal(
        edges_df.groupBy("node").sum("links"),
        [(node, num_nodes - 1) for node in range(num_nodes)],
    )


def test_avoids_pair_explosion_when_nodes_have_different_frequent_items(spark):
    incidence_matrix = np.random.default_rng(1).random((2000, 30)) < 0.5
    edges_df = link_by_overlap(
        make_dataframe(spark, np.argwhere(incidence_matrix).tolist(), HOLDINGS_SCHEMA),
        min_shared=3,
    ).cache()
    expected_degrees = (incidence_matrix.astype(int) @ incidence_matrix.T >= 3).sum(
        axis=1
    ) - 1
    assert edges_df.count() < expected_degrees.sum() / 100
    assert_rows_equal(
        edges_df.groupBy("node").sum("links"), enumerate(expected_degrees.tolist())
    )


def test_connected_components_handles_long_chains_and_stars(spark):
    chain = Random(2).sample(range(-150, 150), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(900, 990)),
        (2**62, 2**62 + 1),
        (7000, 7000),
    ]
    components_df = connected_components(
        make_dataframe(spark, edges, "node bigint, other bigint")
    )
    assert_rows_equal(components_df, compute_expected_components(edges))

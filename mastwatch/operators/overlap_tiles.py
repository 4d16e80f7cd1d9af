"""Executor-side item set comparison for overlap joins. This module imports nothing from the package."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_ITEM_CHUNK_SIZE = 2048


def _count_shared_items(
    node_indices: np.ndarray, items: np.ndarray, size: int
) -> np.ndarray:
    """Return a ``size`` by ``size`` matrix with the number of items shared by each pair of nodes."""
    distinct_items, item_indices = np.unique(items, return_inverse=True)
    shared_counts = np.zeros((size, size), np.float32)
    for offset in range(0, len(distinct_items), _ITEM_CHUNK_SIZE):
        incidence = np.zeros(
            (size, min(len(distinct_items) - offset, _ITEM_CHUNK_SIZE)), np.float32
        )
        in_chunk = (item_indices >= offset) & (item_indices < offset + _ITEM_CHUNK_SIZE)
        incidence[node_indices[in_chunk], item_indices[in_chunk] - offset] = 1
        shared_counts += incidence @ incidence.T
    return shared_counts


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the smallest row index in its component."""
    labels = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if labels[start] < 0 else []
        while len(frontier):
            labels[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels


def link_tile(tile: pa.Table, min_shared: int) -> pa.Table:
    """Compare the ``low`` and ``high`` blocks of an ``item``'s nodes. A pair counts only at its first shared item.

    Returns one row per linked ``node``, where ``links`` is the total ``weight`` of its neighbours and
    ``other`` is the smallest node of its component within the tile.
    """
    tile = tile.sort_by("node")
    nodes = tile["node"].to_numpy()
    blocks = tile["block"].to_numpy()
    profiles = tile["profile"].combine_chunks()
    node_indices = profiles.value_parent_indices().to_numpy()
    items = profiles.flatten().to_numpy()
    is_earlier = items < tile["item"].to_numpy()[0]
    adjacency = (
        _count_shared_items(node_indices[~is_earlier], items[~is_earlier], len(tile))
        >= min_shared
    )
    adjacency &= (
        _count_shared_items(node_indices[is_earlier], items[is_earlier], len(tile)) == 0
    )
    sides = nodes if tile["low"][0] == tile["high"][0] else blocks
    adjacency &= sides[:, None] != sides
    degrees = adjacency @ tile["weight"].to_numpy()
    return pa.table(
        {"node": nodes, "other": nodes[_label_components(adjacency)], "links": degrees}
    ).filter(degrees > 0)

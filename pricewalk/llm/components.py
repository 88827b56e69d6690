"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from pricewalk.llm.groups import with_group_aggregates
from pricewalk.operators.frames import aggregate
from pricewalk.sources.scratch import materialise_to_parquet


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``pairs`` is an edge list with non-null ``node`` and ``peer`` columns. The number of iterations
    is logarithmic in the length of the longest path. Each iteration is materialised, and a node's
    neighbours are never collected into a single task.
    """
    oriented = pairs.selectExpr(
        "greatest(node, peer) AS node", "least(node, peer) AS peer"
    )
    edges = materialise_to_parquet(oriented.filter("node != peer").distinct())
    while not _is_star_forest(edges):
        edges = materialise_to_parquet(
            _small_star(materialise_to_parquet(_large_star(edges))).distinct()
        )
    return edges.withColumnRenamed("peer", "root")


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, peer, peer, node) AS (node, peer)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = aggregate(
        _symmetrise_edges(edges), ["node"], "min(peer) AS lowest", "count(*) AS degree"
    )
    return nodes.filter("lowest < node AND degree > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = with_group_aggregates(
        _symmetrise_edges(edges), "node", "peer", "min(peer) AS lowest"
    )
    return neighbours.filter("peer > node").selectExpr(
        "peer AS node", "least(node, lowest) AS peer"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    smaller_neighbours = with_group_aggregates(
        edges, "node", "peer", "min(peer) AS lowest"
    )
    return smaller_neighbours.selectExpr(
        "IF(peer = lowest, node, peer) AS node", "lowest AS peer"
    )


def reduce_to_star_forest(
    nodes: np.ndarray, peers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's local edges to one edge per non-root node, preserving connectivity."""
    node_ids, inverse = np.unique(np.concatenate([nodes, peers]), return_inverse=True)
    endpoints = inverse.reshape(2, -1)
    roots = np.arange(len(node_ids))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = roots != np.arange(len(node_ids))
    return node_ids[is_non_root], node_ids[roots[is_non_root]]

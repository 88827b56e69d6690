"""Hamming-radius search over 64-bit fingerprints using sharded BK-trees.

In a BK-tree, each child is keyed by its distance to the parent. By the triangle inequality, a probe
at distance d from a node only needs to follow the edges from d - radius to d + radius.

Fingerprints within the radius differ in at most that many bit blocks. They are sharded by each
combination of blocks that could match, so a fingerprint only probes the trees in its own shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast

from pricewalk.functions.sql import array
from pricewalk.llm.batches import chunk_by_weight, explode_indices
from pricewalk.llm.components import reduce_to_star_forest
from pricewalk.operators.frames import aggregate
from pricewalk.operators.joins import join_dimension
from pricewalk.sources.scratch import materialise_to_parquet
from pricewalk.sources.sizes import is_broadcastable

TREE_SIZE = 1024

_FINGERPRINT_BITS = 64
# An edge is encoded as parent * _N_DISTANCES + distance, so the edges of a node sort together.
_N_DISTANCES = _FINGERPRINT_BITS + 1
_TYPICAL_SHARD_SIZE = 64
_MAX_AGREEING_BLOCKS = 3
_MAX_VISITS_PER_BATCH = 1 << 20


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, tree_size: int = TREE_SIZE
) -> DataFrame:
    """Return edges (``node``, ``peer``) with the same connectivity as all pairs within ``radius``.

    The trees are broadcast if their stored size is within Spark's broadcast threshold. Otherwise
    they are matched to their probes with a shuffle join.

    Args:
        fingerprints: A materialised table of distinct ``fingerprint`` values.
        radius: The maximum Hamming distance between matching fingerprints.
        tree_size: Larger shards are split into trees of about this size to spread them over tasks.
    """
    trees = materialise_to_parquet(_build_shard_trees(fingerprints, radius, tree_size))
    probes = trees.selectExpr(
        "shard", "explode(sequence(0, tree)) AS tree", "nodes AS probes"
    )
    joined = probes.join(
        broadcast(trees) if is_broadcastable(trees) else trees, ["shard", "tree"]
    )
    return joined.select("nodes", "edges", "probes").mapInArrow(
        partial(_find_edges_in_batches, radius=radius), "node long, peer long"
    )


def shard_masks(radius: int, n_fingerprints: int, tree_size: int) -> list[int]:
    """Return bit masks such that fingerprints within ``radius`` are equal under at least one.

    More and wider masks are used when random fingerprints would produce shards above ``tree_size``.
    """
    if not 0 <= radius <= _FINGERPRINT_BITS - _MAX_AGREEING_BLOCKS:
        raise ValueError(
            f"radius must be from 0 to {_FINGERPRINT_BITS - _MAX_AGREEING_BLOCKS}"
        )
    for n_agreeing in range(1, _MAX_AGREEING_BLOCKS + 1):
        n_blocks = radius + n_agreeing
        if n_fingerprints <= tree_size << (_FINGERPRINT_BITS * n_agreeing // n_blocks):
            break
    bounds = [_FINGERPRINT_BITS * block // n_blocks for block in range(n_blocks + 1)]
    block_masks = [(1 << high) - (1 << low) for low, high in pairwise(bounds)]
    return [sum(subset) for subset in combinations(block_masks, n_agreeing)]


def _build_shard_trees(
    fingerprints: DataFrame, radius: int, tree_size: int
) -> DataFrame:
    n_fingerprints = fingerprints.count()
    masks = np.array(shard_masks(radius, n_fingerprints, tree_size), np.uint64).view(
        np.int64
    )
    n_shards = len(masks) * n_fingerprints // _TYPICAL_SHARD_SIZE + 1
    shards_expr = array(
        f"pmod(xxhash64({mask}L, fingerprint & {mask}L), {n_shards})" for mask in masks
    )
    sharded = fingerprints.selectExpr("fingerprint", f"explode({shards_expr}) AS shard")
    tree_counts = aggregate(
        sharded, ["shard"], f"ceil(count(*) / {tree_size}) AS n_trees"
    )
    joined = join_dimension(
        sharded,
        materialise_to_parquet(tree_counts.filter("n_trees > 1")),
        "shard",
        "fingerprint",
        "left",
    )
    tree_expr = "int(pmod(xxhash64(fingerprint), coalesce(n_trees, 1))) AS tree"
    grouped = aggregate(
        joined, ["shard", tree_expr], "sort_array(collect_set(fingerprint)) AS nodes"
    )
    return grouped.withColumn("edges", arrow_udf(grow_trees, "array<int>")("nodes"))


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def grow_trees(nodes: pa.Array) -> pa.Array:
    """Build a BK-tree from each list of distinct fingerprints, level by level across all trees.

    Returns the encoded incoming edge of each node. The first node is the root and has edge 0.
    """
    sizes = nodes.value_lengths().to_numpy()
    values = nodes.flatten().to_numpy()
    _, positions = explode_indices(sizes)
    roots = np.arange(len(values)) - positions
    parents = roots.copy()
    distances = np.zeros_like(roots)
    pending = np.flatnonzero(positions)
    while len(pending):
        distances[pending] = _hamming_distances(
            values[pending], values[parents[pending]]
        )
        edge_keys = parents[pending] * _N_DISTANCES + distances[pending]
        _, first_indices, inverse = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        children = pending[first_indices][inverse]
        is_collision = children != pending
        pending = pending[is_collision]
        parents[pending] = children[is_collision]
    edges = pa.array((parents - roots) * _N_DISTANCES + distances, pa.int32())
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), edges
    )


def search_trees(trees: pa.RecordBatch, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Search each row's tree for its ``probes``; return the (probe, node) pairs within ``radius``."""
    sizes = trees["nodes"].value_lengths().to_numpy()
    values = trees["nodes"].flatten().to_numpy()
    roots = np.cumsum(sizes) - sizes
    edges = trees["edges"].flatten().to_numpy() + np.repeat(roots, sizes) * _N_DISTANCES
    children = np.argsort(edges)
    edges = edges[children]

    probes = trees["probes"].flatten().to_numpy()
    frontier = np.repeat(roots, trees["probes"].value_lengths().to_numpy())
    pairs = [np.empty((2, 0), np.int64)]
    while len(probes):
        distances = _hamming_distances(probes, values[frontier])
        in_radius = distances <= radius
        pairs.append(np.stack([probes[in_radius], values[frontier[in_radius]]]))
        min_edges = frontier * _N_DISTANCES + np.maximum(distances - radius, 1)
        max_edges = frontier * _N_DISTANCES + np.minimum(
            distances + radius, _FINGERPRINT_BITS
        )
        starts = np.searchsorted(edges, min_edges)
        probe_indices, offsets = explode_indices(
            np.searchsorted(edges, max_edges, side="right") - starts
        )
        probes = probes[probe_indices]
        frontier = children[starts[probe_indices] + offsets]
    return tuple(np.hstack(pairs))


def _find_edges_in_batches(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_nodes, n_probes = (
            batch[name].value_lengths().to_numpy() for name in ("nodes", "probes")
        )
        for chunk in chunk_by_weight(
            n_nodes.astype(np.int64) * n_probes, _MAX_VISITS_PER_BATCH
        ):
            edges = reduce_to_star_forest(*search_trees(batch[chunk], radius))
            yield pa.record_batch(list(edges), ["node", "peer"])

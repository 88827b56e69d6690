"""Exact nearest neighbours by integer inner product, with columnar branch-and-bound.

Queries and candidates are partitioned into blocks of bounded size, and one task searches each pair
of blocks, so neither side is broadcast. Each task stores its candidates by dimension and
accumulates their scores a few dimensions at a time. After each step it prunes candidates whose
upper bound, based on the norm of their remaining dimensions, cannot reach the top k
(de Vries et al., 2002).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricewalk.functions.sql import literal
from pricewalk.llm.batches import explode_indices
from pricewalk.operators.frames import aggregate
from pricewalk.sources.scratch import materialise_to_parquet

_DIMENSIONS_PER_STEP = 16
_SHORTLIST_PER_NEIGHBOUR = 16
# Bounds are computed in floating point; this margin keeps rounding from pruning a tie.
_ROUNDING_MARGIN = 1e-9
_INT64_INFO = np.iinfo(np.int64)


def quantise(embeddings: DataFrame, scale: float) -> DataFrame:
    """Quantise each component x of ``embedding`` to ``floor(scale * x)``, clamped to int64.

    Returns ``vec_id`` and ``vector``. Vectors that are null, or contain a null or non-finite
    component, are dropped.
    """
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    vector_expr = f"transform(embedding, x -> floor({literal(float(scale))} * double(x))) AS vector"
    return embeddings.filter(is_finite).selectExpr("vec_id", vector_expr)


def find_nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int, block_values: int = 1 << 21
) -> DataFrame:
    """Find each query's top ``k`` candidates by inner product, or all if there are fewer.

    Self-matches by id are excluded, and ties go to the smaller id. Shorter vectors are zero-padded,
    and scores are clamped to the int64 range. Rows with a null id or vector are dropped, and rows
    are deduplicated by id, keeping the smallest vector.

    Args:
        queries: DataFrame with ``vec_id`` and ``vector``, an array of non-null integers.
        candidates: DataFrame with the same columns as ``queries``.
        k: Number of neighbours per query.
        block_values: Approximate limit on the total vector components a task holds for each side.

    Returns:
        DataFrame with ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Empty if either
        input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _deduplicate_vectors(queries)
    candidates = _deduplicate_vectors(candidates)
    n_blocks = _choose_block_counts(queries, candidates, block_values)

    def assign_tiles(
        vectors: DataFrame, block_col: str, other_block_col: str
    ) -> DataFrame:
        return vectors.selectExpr(
            "*",
            f"int(pmod(xxhash64(vec_id), {n_blocks[block_col]})) AS {block_col}",
            f"explode(sequence(0, {n_blocks[other_block_col] - 1})) AS {other_block_col}",
        )

    query_groups = assign_tiles(queries, "query_block", "candidate_block").groupBy(
        *n_blocks
    )
    candidate_groups = assign_tiles(
        candidates, "candidate_block", "query_block"
    ).groupBy(*n_blocks)
    local_top_k = query_groups.cogroup(candidate_groups).applyInArrow(
        lambda left, right: _search_tile(left, right, k),
        "query_id long, vec_id long, score long",
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return local_top_k.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
        f"rank <= {k}"
    )


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    valid_vectors = vectors.filter("vec_id IS NOT NULL AND vector IS NOT NULL")
    vector_expr = "CAST(min(vector) AS array<bigint>) AS vector"
    return materialise_to_parquet(
        aggregate(valid_vectors, ["bigint(vec_id) AS vec_id"], vector_expr)
    )


def _choose_block_counts(
    queries: DataFrame, candidates: DataFrame, block_values: int
) -> dict[str, int]:
    """Return the smallest block counts that respect ``block_values`` and keep all cores busy.

    Each additional block replicates the other side once more.
    """
    shape_exprs = ("count(*)", "greatest(max(size(vector)), 1)")
    row_counts, dimensions = zip(
        *(df.selectExpr(*shape_exprs).first() for df in (queries, candidates))
    )
    n_query_blocks, n_candidate_blocks = (
        max(1, math.ceil(n * max(dimensions) / block_values)) for n in row_counts
    )
    n_cores = queries.sparkSession.sparkContext.defaultParallelism
    return {
        "query_block": n_query_blocks,
        "candidate_block": max(n_candidate_blocks, n_cores // n_query_blocks),
    }


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if queries.num_rows and candidates.num_rows:
        vectors = pa.chunked_array(
            [*queries["vector"].chunks, *candidates["vector"].chunks]
        )
        query_matrix, candidate_matrix = np.hsplit(
            _to_columnar(vectors.combine_chunks()), [queries.num_rows]
        )
        block = ColumnarBlock(candidates["vec_id"].to_numpy(), candidate_matrix)
        for query_id, query in zip(queries["vec_id"].to_numpy(), query_matrix.T):
            ids, scores = block.survivors(query_id, query, k)
            top_k = np.lexsort((ids, ~scores))[:k]
            results.append(
                np.stack([np.full(len(top_k), query_id), ids[top_k], scores[top_k]])
            )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _to_columnar(vectors: pa.ListArray) -> np.ndarray:
    """Return one row per dimension, as float64 if all scores fit exactly, else as Python ints."""
    sizes = vectors.value_lengths().to_numpy()
    vector_indices, dimensions = explode_indices(sizes)
    columns = np.zeros((sizes.max(), len(vectors)), np.int64)
    columns[dimensions, vector_indices] = vectors.flatten().to_numpy()
    doubles = columns.astype(np.float64)
    return (
        doubles
        if np.square(doubles).sum(axis=0).max() < 2**52
        else columns.astype(object)
    )


def _suffix_norms(columns: np.ndarray) -> np.ndarray:
    """Return an array whose row d is the L2 norm of dimensions d onwards; the last row is zero."""
    squares = np.square(columns.astype(np.float64))
    padded = np.concatenate([squares, np.zeros((1, *squares.shape[1:]))])
    return np.sqrt(np.cumsum(padded[::-1], axis=0)[::-1])


class ColumnarBlock:
    """Candidate vectors stored with one row per dimension."""

    def __init__(self, ids: np.ndarray, columns: np.ndarray) -> None:
        self.ids = ids
        self.columns = np.ascontiguousarray(columns)
        self.remaining = _suffix_norms(columns)
        self.longest = self.remaining[0].max()

    def survivors(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the candidates left after top-k pruning."""
        query_norms = _suffix_norms(query)
        margin = _ROUNDING_MARGIN * query_norms[0] * self.longest
        active = np.flatnonzero(self.ids != query_id)
        scores = np.zeros(len(active), self.columns.dtype)
        threshold = -math.inf
        for start in range(0, len(query), _DIMENSIONS_PER_STEP):
            end = min(start + _DIMENSIONS_PER_STEP, len(query))
            scores += query[start:end] @ self.columns[start:end].take(active, axis=1)
            if len(active) > k:
                # Any k exact scores give a lower bound for the top k; shortlisting the highest
                # partial scores tightens it.
                shortlist_size = min(_SHORTLIST_PER_NEIGHBOUR * k, len(active))
                shortlist = active[
                    np.argpartition(scores, -shortlist_size)[-shortlist_size:]
                ]
                exact_scores = np.sort(query @ self.columns[:, shortlist])
                threshold = max(threshold, min(exact_scores[-k], _INT64_INFO.max))
                upper_bounds = scores + query_norms[end] * self.remaining[end].take(
                    active
                )
                unpruned = np.flatnonzero(upper_bounds >= threshold - margin)
                active = active[unpruned]
                scores = scores[unpruned]
        return self.ids[active], np.clip(
            scores, _INT64_INFO.min, _INT64_INFO.max
        ).astype(np.int64)

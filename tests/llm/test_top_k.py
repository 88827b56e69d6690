"""Tests for exact top-k search against brute-force scoring with arbitrary-precision integers."""

from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest

from pricewalk.llm.top_k import ColumnarBlock, find_nearest_neighbours, quantise
from tests.llm.corpus import sort_rows, table, add_conflicting_columns

VECTORS_SCHEMA = pa.schema({"vec_id": pa.int64(), "vector": pa.list_(pa.int64())})
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)


def search_top_k(spark, rows, k=5, **block_options):
    vectors = add_conflicting_columns(table(spark, VECTORS_SCHEMA, rows))
    neighbours = find_nearest_neighbours(
        vectors.filter("vec_id % 10 = 0"), vectors, k, **block_options
    )
    return sort_rows(neighbours.collect())


def search_top_k_brute_force(rows, k=5):
    def score(left, right):
        return max(-(2**63), min(2**63 - 1, sum(x * y for x, y in zip(left, right))))

    def get_top_k(query_id, query):
        return sorted(
            (-score(query, vector), n) for n, vector in rows if n != query_id
        )[:k]

    return sort_rows(
        (query_id, rank, vec_id, -negated_score)
        for query_id, query in rows
        if query_id % 10 == 0
        for rank, (negated_score, vec_id) in enumerate(get_top_k(query_id, query), 1)
    )


@pytest.mark.parametrize(
    ("spread", "dimensions"), [(1, 20), (100, 70), (2**29, 33), (2**40, 5)]
)
def test_pruned_block_search_matches_brute_force_including_ties(
    spark, spread, dimensions
):
    vectors = np.random.default_rng(1).integers(-spread, spread + 1, (300, dimensions))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist(), -100))
    assert search_top_k(
        spark, rows, block_values=20 * dimensions
    ) == search_top_k_brute_force(rows)


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    rows = [(0, [1, 2, 3]), (1, [5]), (10, []), (20, [0, 0, 0]), (2, [-1, -1, -1, 9])]
    assert search_top_k(
        spark, [*rows, rows[1], (None, [9]), (30, None)]
    ) == search_top_k_brute_force(rows)


@pytest.mark.parametrize("rows", [[], [(0, [1])], [(1, [1]), (2, [1])]])
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    assert search_top_k(spark, rows) == []


def test_quantise_rounds_down_and_drops_invalid_vectors(spark):
    rows = enumerate(
        [[0.5, -0.001, 0.0039], None, [1.0, None], [nan], [-inf], [], [3e38]]
    )
    assert sort_rows(
        quantise(table(spark, EMBEDDINGS_SCHEMA, rows), 256).collect()
    ) == [
        (0, [128, -1, 0]),
        (5, []),
        (6, [2**63 - 1]),
    ]


def test_bounds_prune_most_candidates_before_final_dimensions():
    class CountingArray(np.ndarray):
        def take(self, indices, axis):
            candidate_counts.append(len(indices))
            return np.asarray(self).take(indices, axis)

    candidate_counts = []
    columns = np.random.default_rng(2).normal(0, 32, (64, 8000)).round()
    block = ColumnarBlock(np.arange(8000), columns)
    block.columns = block.columns.view(CountingArray)
    block.survivors(0, columns[:, 0], 5)
    assert candidate_counts[0] == 7999
    assert candidate_counts[-1] < 0.25 * candidate_counts[0]

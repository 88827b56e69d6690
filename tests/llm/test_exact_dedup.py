"""Tests for exact deduplication against a pure-Python reference, and for its Bloom filter."""

import hashlib
import re
from collections import defaultdict

import pytest

from pricewalk.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from pricewalk.llm.groups import with_group_aggregates
from pricewalk.llm.repeat_filter import MAX_FILTER_BYTES, build_duplicate_filter
from tests.building import settings, values
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    assert_unchanged_and_collect,
)

ROWS = [
    *make_edge_case_documents(),
    *((n, generate_text(20, n), "web") for n in range(300)),
    *((n, "the same" + " " * (n % 3), "web") for n in range(300, 450)),
    (500, "a b", None),
    (501, "a\v\fb", None),
    (None, "a  b", None),
    (502, "a\u00a0b", None),
    (503, "A b", None),
]


def group_by_digest(rows):
    """Group rows by the digest of their text without whitespace, with the row to keep first."""
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0])
    ):
        normalized_text = re.sub(r"[\x20\x09-\x0D]", "", row[1] or "")
        groups[hashlib.sha256(normalized_text.encode()).hexdigest()].append(row)
    return groups


@pytest.mark.parametrize("filter_bytes", [MAX_FILTER_BYTES, 8])
def test_maps_each_row_to_longest_duplicate_even_with_saturated_filter(
    spark, filter_bytes
):
    assert sort_rows(
        find_exact_duplicates(documents(spark, ROWS), filter_bytes).collect()
    ) == sort_rows(
        (row[0], group[0][0], len(group), row[0] == group[0][0], digest)
        for digest, group in group_by_digest(ROWS).items()
        for row in group
    )


def test_keeps_one_unmodified_row_per_duplicate_group(spark):
    docs_df = documents(spark, ROWS)
    expected = sort_rows(group[0] for group in group_by_digest(ROWS).values())
    assert (
        assert_unchanged_and_collect(drop_exact_duplicates(docs_df), docs_df)
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()


def test_bloom_filter_finds_all_cross_partition_duplicates_with_few_false_positives(
    spark,
):
    df = spark.range(200_000, numPartitions=7).selectExpr("id % 190000 AS value")
    candidates_df = df.filter(build_duplicate_filter(df, "xxhash64(value)"))
    true_positives, false_positives = candidates_df.selectExpr(
        "count_if(value < 1e4)", "count_if(value >= 1e4)"
    ).first()
    assert true_positives == 20_000
    assert false_positives < 0.005 * 180_000


def test_group_aggregates_spread_hot_key_across_partitions(spark, as_if_large):
    df = spark.range(30_000).selectExpr("id", "IF(id % 4 = 0, id, -1) AS key")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        hot_key_df = with_group_aggregates(df, "key", "id", "count(*) AS n").filter(
            "n = 22500"
        )
        partition_sizes = values(
            hot_key_df.selectExpr("spark_partition_id() AS t").groupBy("t").count(),
            "count",
        )
    assert sum(partition_sizes) == 22_500
    assert max(partition_sizes) < 0.33 * sum(partition_sizes)

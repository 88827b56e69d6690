"""Tests for category tree path resolution and merging."""

import random

from pricewalk.jobs.merging import merge_categories
from pricewalk.operators.categories import resolve_paths
from pricewalk.sources.schemas import CATEGORIES, CATEGORY_LINES
from tests.building import list_data_files, make_file_lines, fill, make_df, node, values


def trace_ancestors(start_node, nodes_by_code):
    path = [start_node]
    while path[0]["child"] not in (None, "NULL"):
        ancestor = nodes_by_code.get(path[0]["child"])
        if ancestor is None or ancestor in path:
            return ("orphan" if ancestor is None else "cycle"), None
        path.insert(0, ancestor)
    return "rooted", [category["category_id"] for category in path]


def test_resolved_paths_match_naive_ancestor_traversal(spark):
    rng = random.Random(7)
    codes = [*map(str, range(150)), None, "NULL"]
    random_nodes = [
        node(n, rng.choice(codes), rng.choice(codes + [None] * 9)) for n in range(400)
    ]
    chain_nodes = [
        node(1000 + n, f"deep{n}", f"deep{n - 1}" if n else "NULL") for n in range(130)
    ]
    cycle_nodes = [node(2000 + n, f"ring{n}", f"ring{(n + 1) % 7}") for n in range(9)]
    nodes = random_nodes + chain_nodes + cycle_nodes
    nodes_by_code = {category["parent"]: category for category in reversed(nodes)}
    expected = [
        (category["category_id"], *trace_ancestors(category, nodes_by_code))
        for category in nodes
    ]
    assert {status for _, status, _ in expected} == {"rooted", "orphan", "cycle"}
    paths_df = resolve_paths(make_df(spark, CATEGORIES, nodes))
    assert values(paths_df, "category_id", "status", "path") == expected


def test_merge_preserves_ids_and_missing_nodes_and_is_idempotent(spark, warehouse):
    existing_nodes = [
        node(1, "all", "NULL"),
        node(2, "food", "all"),
        node(7, "tea", "food"),
    ]
    fill(warehouse, CATEGORIES, existing_nodes)
    incoming_lines = [
        "category_id,parent,child",
        "1,all,",
        "2,drinks,all",
        "3,tea,drinks",
    ]
    lines_df = make_df(
        spark, CATEGORY_LINES, make_file_lines("tree.csv", incoming_lines)
    )

    report_df = merge_categories(warehouse, lines_df, "first")
    expected_changes = {
        "all": "same",
        "drinks": "added",
        "food": "missing",
        "tea": "moved",
    }
    assert dict(values(report_df, "code", "change")) == expected_changes
    assert values(warehouse.read(CATEGORIES), *CATEGORIES.columns) == [
        (1, "all", "NULL"),
        (2, "food", "all"),
        (7, "tea", "drinks"),
        (8, "drinks", "all"),
    ]

    files_before = list_data_files(warehouse, CATEGORIES)
    merge_categories(warehouse, lines_df, "second")
    assert list_data_files(warehouse, CATEGORIES) == files_before

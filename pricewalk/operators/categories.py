"""Resolve the category hierarchy, roll up sales through it and compare its versions.

In a category row, ``parent`` is the node's own code and ``child`` is the code of its parent node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricewalk.functions.measures import REVENUE, SALES_AMOUNT
from pricewalk.functions.sql import case_when, literal
from pricewalk.operators.frames import aggregate, first_per_key
from pricewalk.operators.joins import join_dimension
from pricewalk.operators.numbering import number_rows
from pricewalk.operators.ranking import (
    select_top_products_per_group,
    count_sales_per_product,
)
from pricewalk.sources.schemas import NULL_LINK_SENTINEL
from pricewalk.sources.scratch import materialise_to_parquet

_PARENT_CODE = f"nullif(child, {literal(NULL_LINK_SENTINEL)})"
_IS_UNRESOLVED = "status = 'climbing'"


def _deduplicate_by_code(categories: DataFrame) -> DataFrame:
    """Deduplicate categories by non-null code, keeping the row with the lowest id."""
    with_code = categories.filter("parent IS NOT NULL")
    nodes = with_code.selectExpr(
        "parent AS code", "category_id", f"{_PARENT_CODE} AS link"
    )
    return first_per_key(nodes, ["code"], ["category_id"])


def _initialise_paths(categories: DataFrame) -> DataFrame:
    parent_ids = aggregate(categories, ["parent AS link"], "min(category_id) AS above")
    status = case_when(
        {"rooted": "link IS NULL", "orphan": "above IS NULL"}, "climbing"
    )
    return (
        categories.selectExpr("category_id", f"{_PARENT_CODE} AS link")
        .join(parent_ids, "link", "left")
        .selectExpr(
            "category_id", "array(category_id) AS path", "above", f"{status} AS status"
        )
    )


def _double_paths(paths: DataFrame) -> DataFrame:
    """Prepend the next ancestor's path to each unresolved path (one pointer-doubling step)."""
    ancestor_paths = paths.selectExpr(
        "category_id AS above", "struct(path, above, status) AS onward"
    )
    return paths.join(ancestor_paths, "above", "left").selectExpr(
        "category_id",
        "coalesce(concat(onward.path, path), path) AS path",
        "onward.above",
        "coalesce(onward.status, status) AS status",
    )


def resolve_paths(categories: DataFrame) -> DataFrame:
    """Resolve each node's ancestors, at any depth, up to a root, an unknown code or a cycle.

    Each iteration doubles the path length, so a tree of depth d takes about log2(d) iterations.
    While resolvable paths remain, every iteration resolves at least one. Once the unresolved count
    stops falling, the remaining paths must lead into a cycle.

    Returns:
        ``category_id`` and ``status``, and for rooted nodes ``path`` (the ids from the root down),
        ``depth``, ``root_id`` and ``department_id`` (the node just below the root).
    """
    paths = _initialise_paths(categories)
    n_unresolved = None
    while True:
        paths = materialise_to_parquet(_double_paths(paths))
        prev_n_unresolved = n_unresolved
        n_unresolved = paths.filter(_IS_UNRESOLVED).count()
        if n_unresolved in (0, prev_n_unresolved):
            break
    return paths.selectExpr(
        "category_id",
        f"IF({_IS_UNRESOLVED}, 'cycle', status) AS status",
        "IF(status = 'rooted', path, NULL) AS path",
    ).selectExpr(
        "*",
        "array_size(path) - 1 AS depth",
        "get(path, 0) AS root_id",
        "get(path, 1) AS department_id",
    )


def total_by_category(
    sales: DataFrame, products: DataFrame, paths: DataFrame
) -> DataFrame:
    """Roll up sales to every rooted category; all other sales form one row with a null id.

    Sales are pre-aggregated by product before being exploded to their category's ancestors.
    """
    product_sales = count_sales_per_product(
        sales,
        products,
        f"sum({SALES_AMOUNT}) AS sales_amount",
        f"sum({REVENUE}) AS revenue",
    )
    rooted = paths.filter("path IS NOT NULL")
    category_paths = rooted.selectExpr("category_id", "path")
    joined = join_dimension(
        product_sales,
        category_paths,
        "category_id",
        "product_id",
        "left",
        origin=products,
    )
    measures = ("product_name", "n_sales", "sales_amount", "revenue")
    exploded = joined.selectExpr(
        "posexplode_outer(path) AS (depth, category_id)", *measures
    )
    zero_counts = rooted.selectExpr("depth", "category_id", "0L AS n_sales")
    return aggregate(
        exploded.unionByName(zero_counts, allowMissingColumns=True),
        ["category_id", "depth"],
        "sum(n_sales) AS n_sales",
        "count(DISTINCT product_name) AS n_products",
        "sum(sales_amount) AS sales_amount",
        "sum(revenue) AS revenue",
    )


def most_sold_by_department(
    sales: DataFrame, products: DataFrame, paths: DataFrame, n: int
) -> DataFrame:
    """Return each department's top ``n`` product names by sale count, categorised by product id."""
    departments = paths.filter("depth > 0").selectExpr("category_id", "department_id")
    product_sales = count_sales_per_product(sales, products).filter(
        "product_name IS NOT NULL"
    )
    joined = join_dimension(
        product_sales, departments, "category_id", "product_id", origin=products
    )
    counts = aggregate(
        joined, ["department_id", "product_name"], "sum(n_sales) AS n_sales"
    )
    return select_top_products_per_group(counts, "department_id", n)


def diff_category_versions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each code's ``change``, ``old_link`` and ``new_link``, and its old ``category_id``."""
    old_nodes = _deduplicate_by_code(old).selectExpr(
        "code", "category_id", "link AS old_link"
    )
    new_nodes = _deduplicate_by_code(new).selectExpr(
        "code", "true AS is_listed", "link AS new_link"
    )
    change_type = case_when(
        {
            "added": "category_id IS NULL",
            "missing": "is_listed IS NULL",
            "moved": "old_link IS DISTINCT FROM new_link",
        },
        otherwise="same",
    )
    return old_nodes.join(new_nodes, "code", "full").selectExpr(
        "code", f"{change_type} AS change", "old_link", "new_link", "category_id"
    )


def build_category_upserts(changes: DataFrame, max_id: int) -> DataFrame:
    """Build category rows to upsert. Moved nodes keep their ids and added nodes get new ones."""
    node_exprs = ("code AS parent", "new_link AS child")
    moved = changes.filter("change = 'moved'").selectExpr("category_id", *node_exprs)
    added = changes.filter("change = 'added'").selectExpr(*node_exprs)
    return moved.unionByName(number_rows(added, ["parent"], "category_id", max_id))

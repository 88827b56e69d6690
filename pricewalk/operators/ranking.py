"""Product ranking by sales count (rows, not quantities), with ties broken by name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from pricewalk.functions.weeks import week_start
from pricewalk.operators.frames import aggregate
from pricewalk.operators.numbering import number_rows
from pricewalk.operators.sales import select_product_names, with_products
from pricewalk.operators.windows import explode_sliding_windows
from pricewalk.sources.scratch import checkpoint_rows, materialise_to_parquet

SALES_RANK_ORDER = ("-n_sales", "product_name")


def count_sales_per_product(
    sales: DataFrame, products: DataFrame, *extra_aggs: str
) -> DataFrame:
    """Count sales and compute ``extra_aggs`` per ``product_id``, then join the product columns.

    Aggregating first leaves one row per id, which avoids join skew. Null or unknown ids are kept,
    with nulls in the product columns.
    """
    counts = aggregate(sales, ["product_id"], "count(*) AS n_sales", *extra_aggs)
    return counts.join(products, "product_id", "left")


def count_sales_per_name(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Count the sales and the distinct product ids sold for each product name."""
    id_counts = count_sales_per_product(sales, products).filter(
        "product_name IS NOT NULL"
    )
    return aggregate(
        id_counts, ["product_name"], "sum(n_sales) AS n_sales", "count(*) AS n_ids"
    )


def with_sales_rank(counts: DataFrame) -> DataFrame:
    """Add ``sales_rank`` to a DataFrame of any size with ``product_name`` and ``n_sales``."""
    return number_rows(counts, SALES_RANK_ORDER, "sales_rank")


def select_top_products(counts: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` rows by sales with ``sales_rank``; each task emits at most ``n``."""
    top_products = counts.orderBy(*map(expr, SALES_RANK_ORDER)).limit(n)
    rank = f"row_number() OVER (ORDER BY {', '.join(SALES_RANK_ORDER)})"
    return top_products.selectExpr("*", f"bigint({rank}) AS sales_rank")


def select_top_products_per_group(
    counts: DataFrame, group_key: str, n: int
) -> DataFrame:
    """Return the top ``n`` rows by sales in each group, with ``sales_rank``.

    Spark applies the limit in each task before the shuffle, so a large group is never fully shuffled.
    """
    rank = f"row_number() OVER (PARTITION BY {group_key} ORDER BY n_sales DESC, product_name)"
    return (
        counts.selectExpr("*", f"{rank} AS place")
        .filter(f"place <= {n}")
        .selectExpr(*counts.columns, "bigint(place) AS sales_rank")
    )


def get_top_product_sales(sales: DataFrame, products: DataFrame, n: int) -> DataFrame:
    """Return sales of the top ``n`` product names, numbered by date within each as ``sale_no``.

    These are the largest groups by definition, so the rows are numbered in one distributed sequence
    and the sales count of higher-ranked names is then subtracted. Each broadcast has ``n`` rows.
    """
    ranks = select_top_products(count_sales_per_name(sales, products), n).selectExpr(
        "product_name", "sales_rank"
    )
    top_products = materialise_to_parquet(
        select_product_names(products).join(broadcast(ranks), "product_name")
    )
    top_sales = with_products(sales, top_products)
    numbered = number_rows(
        top_sales, ["sales_rank", "sale_date", "ph_id"], "overall_no"
    )
    offsets = aggregate(numbered, ["sales_rank"], "min(overall_no) - 1 AS n_before")
    return numbered.join(broadcast(offsets), "sales_rank").selectExpr(
        *top_sales.columns, "overall_no - n_before AS sale_no"
    )


def count_sales_per_week(sales: DataFrame) -> DataFrame:
    """Count sales per ``week_start`` and product name, excluding those with a null date."""
    return aggregate(
        sales.filter("sale_date IS NOT NULL"),
        [f"{week_start('sale_date')} AS week_start", "product_name"],
        "count(*) AS n_sales",
    )


def count_sales_per_window(weekly: DataFrame, weeks: int) -> DataFrame:
    """Sum weekly counts per product name over each sliding window of ``weeks`` weeks."""
    exploded = explode_sliding_windows(
        weekly.repartition("product_name"), weeks, "week_start"
    )
    return aggregate(
        exploded, ["window_start", "product_name"], "sum(n_sales) AS n_sales"
    )


def select_top_products_per_window(sales: DataFrame, weeks: int, n: int) -> DataFrame:
    """Return the top ``n`` product names per sliding window, with the window's total sales."""
    weekly = checkpoint_rows(count_sales_per_week(sales))
    totals = aggregate(
        explode_sliding_windows(weekly, weeks, "week_start"),
        ["window_start"],
        "sum(n_sales) AS window_sales",
    )
    top_products = select_top_products_per_group(
        count_sales_per_window(weekly, weeks), "window_start", n
    )
    return top_products.join(totals, "window_start")

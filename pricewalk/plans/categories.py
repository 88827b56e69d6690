"""Queries for the category hierarchy and its sales rollups."""

from pyspark.sql import DataFrame, SparkSession

from pricewalk.config import DEFAULT_CONFIG
from pricewalk.jobs.merging import merge_categories
from pricewalk.operators.categories import (
    most_sold_by_department,
    resolve_paths,
    total_by_category,
)
from pricewalk.operators.pricing import price_products
from pricewalk.operators.sales import filter_products_by_name, with_product_names
from pricewalk.plans.defaults import WINDOW
from pricewalk.sources.schemas import CATEGORIES, CATEGORY_LINES, PRODUCTS, SALES
from pricewalk.sources.scratch import materialise_to_parquet
from pricewalk.sources.snapshot import Snapshot
from pricewalk.sources.warehouse import Sandbox


def category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's depth and ancestors, or the reason it has no path to a root."""
    paths = resolve_paths(Snapshot(spark, data_dir).read(CATEGORIES))
    id_path = "array_join(CAST(path AS array<string>), '/') AS id_path"
    return paths.selectExpr(
        "category_id", "status", "depth", "root_id", "department_id", id_path
    )


def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by category at every level of the hierarchy."""
    snapshot = Snapshot(spark, data_dir)
    paths = resolve_paths(snapshot.read(CATEGORIES))
    return total_by_category(snapshot.read(SALES), snapshot.read(PRODUCTS), paths)


def category_top_prices(
    spark: SparkSession, data_dir: str, n_products: int = 3
) -> DataFrame:
    """Return each department's top products by sales count, with their chain-wide prices."""
    snapshot = Snapshot(spark, data_dir)
    sales = snapshot.read_sales(WINDOW)
    products = snapshot.read(PRODUCTS)
    paths = resolve_paths(snapshot.read(CATEGORIES))
    top_products = materialise_to_parquet(
        most_sold_by_department(sales, products, paths, n_products)
    )
    top_product_sales = with_product_names(
        sales, materialise_to_parquet(filter_products_by_name(products, top_products))
    )
    prices = price_products(top_product_sales, DEFAULT_CONFIG).selectExpr(
        "product_name", "price", "is_valid"
    )
    return top_products.join(prices, "product_name", "left").selectExpr(
        "department_id", "sales_rank", "product_name", "n_sales", "price", "is_valid"
    )


def category_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the new version of the category file and report added, moved and missing categories."""
    snapshot = Snapshot(spark, data_dir)
    return merge_categories(
        Sandbox(snapshot, CATEGORIES), snapshot.read(CATEGORY_LINES), "merge"
    )

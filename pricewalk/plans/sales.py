"""Plans that read sales, aggregate daily demand and rank products."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pricewalk.config import DEFAULT_CONFIG, DateRange
from pricewalk.operators import demand, ranking, sketches
from pricewalk.operators.sales import read_product_sales, with_measures, with_products
from pricewalk.plans.defaults import (
    RUN_DATE,
    WEEKLY_JOB,
    WINDOW,
    read_all_sales,
    window_days,
)
from pricewalk.sources.schemas import NAMED_SALE_TYPES, PRODUCTS, SALES
from pricewalk.sources.snapshot import Snapshot

# Default products to look up: an item code, and free-text names containing quotes or a backslash.
WATCHED_PRODUCTS = (
    "9400017",
    'сыр "Лум" 27563295',
    "d'orva 25044560",
    r"mix\b 24240489",
)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full sales table with its declared schema."""
    return Snapshot(spark, data_dir).read(SALES)


def sales_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw sales in the five-week run window, including those with no matching product."""
    return Snapshot(spark, data_dir).read_sales(WINDOW)


def sales_between(
    spark: SparkSession,
    data_dir: str,
    first: str = "2024-05-26",
    last: str = "2024-06-02",
) -> DataFrame:
    """Read raw sales between two dates, inclusive."""
    return Snapshot(spark, data_dir).read_sales(DateRange.of(first, last))


def sales_with_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich sales in the five-week run window with product name and category."""
    snapshot = Snapshot(spark, data_dir)
    sales = with_products(snapshot.read_sales(WINDOW), snapshot.read(PRODUCTS))
    return sales.selectExpr(*NAMED_SALE_TYPES, "category_id")


def sales_preview(spark: SparkSession, data_dir: str, n_rows: int = 20) -> DataFrame:
    """Return the first ``n_rows`` enriched sales in the run window, ordered by id."""
    return (
        sales_with_product(spark, data_dir)
        .drop("category_id")
        .orderBy("ph_id")
        .limit(n_rows)
    )


def product_sales(
    spark: SparkSession,
    data_dir: str,
    names: Iterable[str] = WATCHED_PRODUCTS,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Read individual sales for the given product names in the five-week run window."""
    sales = read_product_sales(
        Snapshot(spark, data_dir), names, DEFAULT_CONFIG.window(run_date)
    )
    return sales.selectExpr(*NAMED_SALE_TYPES)


def line_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quantity sold and revenue for each sale."""
    sales = with_measures(Snapshot(spark, data_dir).read(SALES))
    return sales.selectExpr(
        "ph_id", "sale_date", "product_id", "sales_amount", "revenue"
    )


def daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, quantity sold and quantity-weighted price by product and day."""
    return demand.daily_demand(read_all_sales(spark, data_dir))


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the length and price range of each product's daily series in the run window."""
    return demand.profile_series(window_days(spark, data_dir))


def demand_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's valid daily observations as time steps in date order."""
    return demand.build_demand_steps(window_days(spark, data_dir))


def _count_window_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshot = Snapshot(spark, data_dir)
    return ranking.count_sales_per_name(
        snapshot.read_sales(WINDOW), snapshot.read(PRODUCTS)
    )


def product_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by sales count in the run window."""
    return ranking.with_sales_rank(_count_window_sales(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-selling products selected by the weekly run."""
    return ranking.select_top_products(
        _count_window_sales(spark, data_dir), WEEKLY_JOB.n_products
    )


def top_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return individual sales of the weekly run's top products, numbered in date order."""
    snapshot = Snapshot(spark, data_dir)
    detail_columns = ("sale_date", "price", "sales_qty_base", "sales_qty")
    sales = snapshot.read_sales(WINDOW).selectExpr(
        "ph_id", "product_id", *detail_columns
    )
    numbered_sales = ranking.get_top_product_sales(
        sales, snapshot.read(PRODUCTS), WEEKLY_JOB.n_products
    )
    return numbered_sales.selectExpr(
        "ph_id", "product_name", "sales_rank", "sale_no", *detail_columns
    )


def weekly_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top products a weekly run would select in each historical sliding window."""
    top_per_window = ranking.select_top_products_per_window(
        read_all_sales(spark, data_dir),
        DEFAULT_CONFIG.window_weeks,
        WEEKLY_JOB.n_products,
    )
    return top_per_window.selectExpr(
        "window_start", "sales_rank", "product_name", "n_sales", "window_sales"
    )


def approx_top_products(
    spark: SparkSession, data_dir: str, n_products: int = 100
) -> DataFrame:
    """Estimate the most frequently sold products over the full sales history."""
    snapshot = Snapshot(spark, data_dir)
    return sketches.get_best_sellers(
        snapshot.read(SALES), snapshot.read(PRODUCTS), n_products
    )


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct products and ids per store cluster and window, to size pricing runs."""
    sales = read_all_sales(spark, data_dir)
    return sketches.estimate_assortment_sizes(
        sales, "store_location_geo_clust", DEFAULT_CONFIG.window_weeks
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's typical price range and median as a baseline for recommendations."""
    return sketches.estimate_price_quantiles(read_all_sales(spark, data_dir))

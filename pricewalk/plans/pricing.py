"""Plans that compute and evaluate recommended prices at different granularities."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pricewalk.config import (
    DEFAULT_CONFIG,
    DEFAULT_POISSON_CONFIG,
    Method,
    PricingConfig,
)
from pricewalk.jobs.pricing import append_prices, recommend_prices
from pricewalk.jobs.review import OUTLIER_FACTOR, screen_sales
from pricewalk.jobs.weekly import WEEKLY_JOBS, backfill
from pricewalk.operators import pricing, review
from pricewalk.operators.feeds import union_late_sales
from pricewalk.operators.pooling import price_from_clusters
from pricewalk.operators.sales import with_product_names
from pricewalk.operators.sweeps import compare_methods
from pricewalk.plans.defaults import (
    UNPARTITIONED_PREDICTIONS,
    RUN_DATE,
    WEEKLY_JOB,
    WINDOW,
    window_days,
    window_sales,
)
from pricewalk.sources.schemas import PRODUCTS, SALES_FEED
from pricewalk.sources.snapshot import Snapshot
from pricewalk.sources.warehouse import Sandbox

_RUN = ("product_name", "run_date")
_RESULT = ("price", "next_price", "is_valid")


def recommended_prices(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    n_products: int = WEEKLY_JOB.n_products,
) -> DataFrame:
    """Compute least-squares prices for the top sellers and append to the prediction history."""
    sandbox = Sandbox(Snapshot(spark, data_dir), UNPARTITIONED_PREDICTIONS)
    prices = recommend_prices(sandbox, run_date, DEFAULT_CONFIG, n_products)
    ranked_prices = prices.selectExpr(*_RUN, "sales_rank", "n_sales", *_RESULT)
    return append_prices(sandbox, ranked_prices, "price").drop("pph_id")


def recommended_prices_glm(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    n_products: int = WEEKLY_JOBS[Method.POISSON].n_products,
) -> DataFrame:
    """Compute Poisson GLM prices for the top sellers."""
    prices = recommend_prices(
        Snapshot(spark, data_dir), run_date, DEFAULT_POISSON_CONFIG, n_products
    )
    return prices.selectExpr(*_RUN, "sales_rank", "n_sales", *_RESULT)


def catalog_prices(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    lag_weeks: int = DEFAULT_CONFIG.lag_weeks,
    window_weeks: int = DEFAULT_CONFIG.window_weeks,
) -> DataFrame:
    """Return least-squares prices and fitted coefficients for all products."""
    config = PricingConfig(Method.LEAST_SQUARES, lag_weeks, window_weeks)
    prices = recommend_prices(Snapshot(spark, data_dir), run_date, config)
    return prices.selectExpr(
        *_RUN, "n_sales", "n_days", "slope", "intercept", "h", *_RESULT
    )


def catalog_prices_glm(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    lag_weeks: int = DEFAULT_CONFIG.lag_weeks,
    window_weeks: int = DEFAULT_CONFIG.window_weeks,
) -> DataFrame:
    """Return Poisson GLM prices and fitted coefficients for all products."""
    config = PricingConfig(Method.POISSON, lag_weeks, window_weeks)
    fit_columns = ("n_days", "n_train", "slope", "intercept", "converged")
    prices = recommend_prices(Snapshot(spark, data_dir), run_date, config)
    return prices.selectExpr(*_RUN, *fit_columns, "h", *_RESULT)


def weekly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return least-squares prices for all products in every weekly window."""
    return backfill(Sandbox(Snapshot(spark, data_dir)), DEFAULT_CONFIG)


def weekly_prices_glm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return Poisson GLM prices for all products in every weekly window."""
    prices = backfill(Sandbox(Snapshot(spark, data_dir)), DEFAULT_POISSON_CONFIG)
    return prices.selectExpr(
        "window_start", *_RUN, "n_days", "n_train", "converged", "price", "is_valid"
    )


def store_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each product per store, using only that store's sales."""
    keys = ("product_name", "store_location_id")
    sales = window_sales(spark, data_dir).filter("store_location_id IS NOT NULL")
    return pricing.price_products(sales, DEFAULT_CONFIG, keys).selectExpr(
        *keys, *pricing.PRICE_COLUMNS
    )


def geo_cluster_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each product per geographic cluster, falling back to its chain-wide price."""
    region_column = "store_location_geo_clust"
    prices = pricing.price_regions(
        window_sales(spark, data_dir), DEFAULT_CONFIG, region_column
    )
    return prices.selectExpr(
        "product_name",
        region_column,
        "n_sales",
        "local_price",
        "chain_price",
        "price",
        "price_source",
    )


def cluster_pooled_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price products from their cluster's pooled elasticity, including those with sparse sales."""
    return price_from_clusters(window_sales(spark, data_dir))


def late_sales_repricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return old and new prices for products with late-arriving sales in the run window."""
    snapshot = Snapshot(spark, data_dir)
    sales = union_late_sales(snapshot.read(SALES_FEED), snapshot, WINDOW)
    return pricing.reprice_with_late_sales(
        with_product_names(sales, snapshot.read(PRODUCTS)), DEFAULT_CONFIG
    )


def price_method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's least-squares and Poisson GLM prices."""
    return compare_methods(window_days(spark, data_dir), DEFAULT_CONFIG)


def revenue_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate elasticity and daily revenue uplift for products with a valid recommended price."""
    return review.revenue_uplift(
        pricing.fit_and_price_series(window_days(spark, data_dir), DEFAULT_CONFIG)
    )


def pricing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products and sales by pricing outcome, including reasons for having no valid price."""
    return review.summarise_coverage(
        pricing.fit_and_price_series(window_days(spark, data_dir), DEFAULT_CONFIG)
    )


def price_error_screening(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    factor: float = OUTLIER_FACTOR,
) -> DataFrame:
    """Report each product's missing and outlier sale prices and their effect on its price."""
    return screen_sales(Sandbox(Snapshot(spark, data_dir)), run_date, "screen", factor)

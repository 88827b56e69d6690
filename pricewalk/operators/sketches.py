"""Aggregations over the full sales history that use bounded state per group."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricewalk.functions.numeric import is_finite
from pricewalk.functions.sql import array, literal
from pricewalk.functions.weeks import week_start
from pricewalk.operators.demand import PRODUCT_KEYS
from pricewalk.operators.frames import aggregate
from pricewalk.operators.ranking import select_top_products, count_sales_per_name
from pricewalk.operators.windows import explode_sliding_windows
from pricewalk.sources.scratch import checkpoint_rows

# 2 ** 13 HyperLogLog registers give a standard error of about 1.1%.
_REGISTER_BITS = 13

# A quantile's rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 1000

PRICE_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def get_best_sellers(sales: DataFrame, products: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` product names by ``est_sales``, with total sales across all names.

    A frequent-items sketch would require joining the name onto every sale. Aggregating by id before
    the join shuffles fewer rows and gives exact counts.
    """
    counts = checkpoint_rows(
        count_sales_per_name(sales, products).selectExpr(*PRODUCT_KEYS, "n_sales")
    )
    top_products = select_top_products(counts, n).selectExpr(
        *PRODUCT_KEYS, "sales_rank", "n_sales AS est_sales"
    )
    return top_products.withColumn(
        "total_sales", counts.selectExpr("sum(n_sales)").scalar()
    )


def _distinct_count_expr(sketch_col: str) -> str:
    """Build an expression that merges HLL sketches into an order-independent distinct count.

    A sketch that was never merged with a full one uses an estimator that depends on insertion
    order. Unioning the sketch with itself disables that estimator.
    """
    merged = f"hll_union_agg({sketch_col})"
    return f"hll_sketch_estimate(hll_union({merged}, {merged}))"


def estimate_assortment_sizes(
    sales: DataFrame, group_col: str, window_weeks: int
) -> DataFrame:
    """Estimate the distinct product names and ids sold per ``group_col`` and sliding window.

    Each sale is added once to its week's sketches, which are then unioned per window.
    """
    # HLL sketches ignore empty strings, which are valid product names here, so hash names first.
    weekly_sketches = aggregate(
        sales.filter("sale_date IS NOT NULL"),
        [f"{week_start('sale_date')} AS week_start", group_col],
        "count(*) AS n_sales",
        f"hll_sketch_agg(xxhash64(product_name), {_REGISTER_BITS}) AS names",
        f"hll_sketch_agg(product_id, {_REGISTER_BITS}) AS ids",
    )
    return aggregate(
        explode_sliding_windows(weekly_sketches, window_weeks, "week_start"),
        ["window_start", group_col],
        "sum(n_sales) AS n_sales",
        f"{_distinct_count_expr('names')} AS est_products",
        f"{_distinct_count_expr('ids')} AS est_ids",
    )


def estimate_price_quantiles(sales: DataFrame) -> DataFrame:
    """Return the exact price range and approximate :data:`PRICE_QUANTILES` per product name."""
    probabilities = array(map(literal, PRICE_QUANTILES.values()))
    quantile_exprs = (
        f"quantiles[{index}] AS {name}" for index, name in enumerate(PRICE_QUANTILES)
    )
    return aggregate(
        sales.filter(is_finite("price")),
        PRODUCT_KEYS,
        "count(*) AS n_sales",
        "min(price) AS min_price",
        f"percentile_approx(price, {probabilities}, {_QUANTILE_ACCURACY}) AS quantiles",
        "max(price) AS max_price",
    ).selectExpr(*PRODUCT_KEYS, "n_sales", "min_price", *quantile_exprs, "max_price")

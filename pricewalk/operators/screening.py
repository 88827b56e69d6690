"""Detect sales with missing or outlier prices and measure their impact on product prices."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricewalk.config import PricingConfig
from pricewalk.functions.numeric import is_finite
from pricewalk.functions.sql import case_when, literal
from pricewalk.operators.constraints import ACCEPTED
from pricewalk.operators.demand import (
    PRODUCT_KEYS,
    repartition_by_series,
    merge_daily_aggregates,
    daily_demand,
)
from pricewalk.operators.frames import aggregate
from pricewalk.operators.joins import join_dimension
from pricewalk.operators.pricing import fit_and_price_series

_HAS_PRICE = f"(price > 0 AND {is_finite('price')}) IS TRUE"

# Each bucket spans about 1% in price, so it holds fewer than 200,000 distinct 32-bit floats, and a
# product name has fewer than 18,000 buckets.
_PRICE_BUCKET = "floor(64 * log2(price)) AS band"


def compute_median_prices(sales: DataFrame) -> DataFrame:
    """Return the exact ``median_price`` per product name over sales with a positive, finite price.

    Sales are counted per price, then ranked using running totals across and within price buckets.
    This bounds the rows a task holds for one product, regardless of data skew.
    """
    price_counts = aggregate(
        sales.filter(_HAS_PRICE),
        [*PRODUCT_KEYS, "double(price) AS price"],
        "count(*) AS n",
    ).selectExpr("*", _PRICE_BUCKET)
    bucket_offsets = aggregate(
        price_counts, [*PRODUCT_KEYS, "band"], "sum(n) AS n"
    ).selectExpr(
        *PRODUCT_KEYS,
        "band",
        "sum(n) OVER (PARTITION BY product_name ORDER BY band) - n AS n_below",
        "sum(n) OVER (PARTITION BY product_name) AS n_all",
    )
    last_rank = "n_below + sum(n) OVER (PARTITION BY product_name, band ORDER BY price)"
    ranked = price_counts.join(bucket_offsets, [*PRODUCT_KEYS, "band"]).selectExpr(
        "*", f"{last_rank} AS last_rank"
    )
    lower, upper = (
        f"min(price) FILTER (WHERE 2 * last_rank {op} n_all)" for op in (">=", ">")
    )
    return aggregate(ranked, PRODUCT_KEYS, f"({lower} + {upper}) / 2 AS median_price")


def screen_prices(sales: DataFrame, medians: DataFrame, factor: float) -> DataFrame:
    """Add the product's ``median_price`` and a rejection ``reason`` (null if valid) to each sale.

    A sale is ``unpriced`` if it has no positive, finite price, and ``outlying`` if its price is
    more than ``factor`` times above or below the median for its product name.
    """
    factor_literal = literal(float(factor))
    reason = case_when(
        {
            "unpriced": f"NOT ({_HAS_PRICE})",
            "outlying": f"price > {factor_literal} * median_price OR {factor_literal} * price < median_price",
        }
    )
    sales_with_medians = join_dimension(sales, medians, "product_name", "ph_id", "left")
    return sales_with_medians.selectExpr("*", f"{reason} AS reason")


def measure_screening_impact(
    screened_sales: DataFrame, config: PricingConfig
) -> DataFrame:
    """Count screened sales per product name and compute prices with and without rejected sales."""
    daily_by_reason = repartition_by_series(
        daily_demand(screened_sales, [*PRODUCT_KEYS, "median_price", "reason"])
    )
    count_conditions = {
        "n_all": "true",
        "n_unpriced": "reason = 'unpriced'",
        "n_outlying": "reason = 'outlying'",
    }
    count_exprs = (
        f"sum(IF({condition}, n_sales, 0)) OVER (PARTITION BY product_name) AS {name}"
        for name, condition in count_conditions.items()
    )
    scenario_expr = (
        f"explode(IF({ACCEPTED}, array(false, true), array(false))) AS is_screened"
    )
    daily_by_scenario = daily_by_reason.selectExpr("*", *count_exprs).selectExpr(
        "*", scenario_expr
    )
    summary_keys = [*PRODUCT_KEYS, *count_conditions, "median_price"]
    series_keys = [*summary_keys, "is_screened"]
    return aggregate(
        fit_and_price_series(
            merge_daily_aggregates(daily_by_scenario, series_keys), config, series_keys
        ),
        summary_keys,
        "max(price) FILTER (WHERE NOT is_screened) AS old_price",
        "max(price) FILTER (WHERE is_screened) AS new_price",
    ).withColumnRenamed("n_all", "n_sales")

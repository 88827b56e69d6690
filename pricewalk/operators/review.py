"""Coverage and revenue impact of a run's prices, for review before publishing.

The operators take the output of :func:`pricewalk.operators.pricing.fit_and_price_series`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricewalk.functions.curves import TIE_TOLERANCE, demand_at
from pricewalk.functions.numeric import EPSILON
from pricewalk.functions.sql import case_when
from pricewalk.operators.fitting import IS_FITTED
from pricewalk.operators.frames import aggregate


def with_pricing_outcome(results: DataFrame) -> DataFrame:
    """Add ``outcome``: why there is no usable price, or how it compares to the observed range."""
    price_outcome = case_when(
        {
            "invalid_price": "is_valid IS NOT TRUE",
            "below_range": f"usable.min_x - price > {TIE_TOLERANCE}",
            "above_range": f"price - usable.max_x > {TIE_TOLERANCE}",
        },
        otherwise="in_range",
    )
    return results.selectExpr(
        "*", f"IF({IS_FITTED}, {price_outcome}, status) AS outcome"
    )


def summarise_coverage(results: DataFrame) -> DataFrame:
    """Return the product count, sales count and share of total sales for each outcome."""
    counts = aggregate(
        with_pricing_outcome(results),
        ["outcome"],
        "count(*) AS n_products",
        "sum(n_sales) AS n_sales",
    )
    # There are at most seven outcomes, so it is safe to collect them into one row with the total.
    return (
        counts.selectExpr(
            "collect_list(struct(*)) AS outcomes", "sum(n_sales) AS total"
        )
        .selectExpr("inline(outcomes)", "total")
        .selectExpr(*counts.columns, "n_sales / total AS sales_share")
    )


def revenue_uplift(results: DataFrame) -> DataFrame:
    """Estimate the daily revenue gained by moving from the mean price to a valid recommendation.

    Both revenues are computed from the fitted line, with negative demand clamped to zero.
    """
    current_demand = demand_at("usable.mean_x")
    expected_demand = demand_at("price")
    return (
        results.filter("is_valid")
        .selectExpr(
            "product_name",
            "usable.mean_x AS mean_price",
            "price",
            f"IF({current_demand} > {EPSILON}, slope * usable.mean_x / {current_demand}, NULL) AS elasticity",
            f"usable.mean_x * greatest({current_demand}, 0D) AS current_revenue",
            f"price * greatest({expected_demand}, 0D) AS expected_revenue",
        )
        .selectExpr("*", "expected_revenue - current_revenue AS uplift")
    )

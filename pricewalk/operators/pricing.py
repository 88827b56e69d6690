"""End-to-end pricing: aggregate daily demand, fit a line, generate curves and simulate repricing.

Each operator builds a single lazy plan over all series, with no Python workers or per-product
jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pricewalk.config import PricingConfig
from pricewalk.functions.sql import case_when
from pricewalk.operators.demand import (
    PRODUCT_KEYS,
    repartition_by_series,
    merge_daily_aggregates,
    daily_demand,
    build_daily_series,
)
from pricewalk.operators.fitting import fit_lines, fit_series, prepare_series_for_fit
from pricewalk.operators.frames import aggregate
from pricewalk.operators.joins import join_dimension
from pricewalk.operators.ranking import select_top_products
from pricewalk.operators.repricing import with_final_price
from pricewalk.operators.windows import explode_sliding_windows
from pricewalk.sources.scratch import materialise_to_parquet
from pricewalk.sources.sizes import get_shuffle_partitions

IS_PRICED = "price IS NOT NULL"
PRICE_COLUMNS = ("n_sales", "n_days", "price", "next_price", "is_valid")

# A top-N result has one partition; fitting this many series there is faster than shuffling them.
_SERIES_PER_TASK = 1000


def fit_and_price_series(
    daily: DataFrame, config: PricingConfig, keys: Sequence[str] = PRODUCT_KEYS
) -> DataFrame:
    """Return every series with its fit and final price, including those that cannot be priced."""
    return with_final_price(fit_lines(daily, config, keys), config)


def price_products(
    sales: DataFrame, config: PricingConfig, keys: Sequence[str] = PRODUCT_KEYS
) -> DataFrame:
    """Return one row per series that can be priced, given sales with product names."""
    return fit_and_price_series(build_daily_series(sales, keys), config, keys).filter(
        IS_PRICED
    )


def price_top_products(
    sales: DataFrame, config: PricingConfig, n_products: int
) -> DataFrame:
    """Price the most frequently sold products; any that cannot be priced are not replaced."""
    top_products = select_top_products(
        prepare_series_for_fit(build_daily_series(sales), config), n_products
    )
    if n_products > _SERIES_PER_TASK:
        top_products = top_products.repartition(
            get_shuffle_partitions(top_products), *PRODUCT_KEYS
        )
    return with_final_price(fit_series(top_products, config), config).filter(IS_PRICED)


def price_windows(
    daily: DataFrame, config: PricingConfig, window_filter: str = "true"
) -> DataFrame:
    """Price each product in each sliding window, as a run on ``run_date`` would have.

    Args:
        daily: Daily demand, ideally from :func:`pricewalk.operators.demand.repartition_by_series`.
        config: Pricing configuration for the runs.
        window_filter: SQL predicate on ``window_start`` that selects the windows to price.
    """
    days = explode_sliding_windows(daily, config.window_weeks).filter(window_filter)
    prices = fit_and_price_series(days, config, [*PRODUCT_KEYS, "window_start"]).filter(
        IS_PRICED
    )
    return prices.selectExpr(
        "*", f"date_add(window_start, {config.lead_days}) AS run_date"
    )


def price_regions(
    sales: DataFrame, config: PricingConfig, region_key: str
) -> DataFrame:
    """Price each product per ``region_key`` value, falling back to its valid chain-wide price."""
    keys = [*PRODUCT_KEYS, region_key]
    daily_by_region = materialise_to_parquet(daily_demand(sales, keys))
    known_region_daily = repartition_by_series(
        daily_by_region.filter(f"{region_key} IS NOT NULL"), keys
    )
    valid_price = "IF(is_valid, price, NULL)"
    local_prices = fit_and_price_series(known_region_daily, config, keys).selectExpr(
        *keys, "n_sales", f"{valid_price} AS local_price"
    )
    chain_prices = fit_and_price_series(
        repartition_by_series(merge_daily_aggregates(daily_by_region)), config
    ).selectExpr(*PRODUCT_KEYS, f"{valid_price} AS chain_price")
    price_source = case_when(
        {"local": "local_price IS NOT NULL", "chain": "chain_price IS NOT NULL"}, "none"
    )
    return join_dimension(
        local_prices,
        chain_prices,
        "product_name",
        region_key,
        "left",
        origin=daily_by_region,
    ).selectExpr(
        "*",
        "coalesce(local_price, chain_price) AS price",
        f"{price_source} AS price_source",
    )


def reprice_with_late_sales(sales: DataFrame, config: PricingConfig) -> DataFrame:
    """Return ``old_price`` and ``new_price`` for products with late-arriving (``is_late``) sales.

    Products without late sales are filtered out before fitting.
    """
    daily = repartition_by_series(daily_demand(sales, [*PRODUCT_KEYS, "is_late"]))
    n_new = "sum(IF(is_late, n_sales, 0)) OVER (PARTITION BY product_name) AS n_new"
    scenarios = "explode(IF(is_late, array(true), array(false, true))) AS with_late"
    affected = (
        daily.selectExpr("*", n_new).filter("n_new > 0").selectExpr("*", scenarios)
    )
    keys = [*PRODUCT_KEYS, "n_new", "with_late"]
    return aggregate(
        fit_and_price_series(merge_daily_aggregates(affected, keys), config, keys),
        [*PRODUCT_KEYS, "n_new"],
        "max(price) FILTER (WHERE NOT with_late) AS old_price",
        "max(price) FILTER (WHERE with_late) AS new_price",
    )

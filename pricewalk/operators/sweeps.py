"""Parameter sweeps for price sensitivity analysis. Each sweep scans and shuffles the sales once."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from pricewalk.config import PricingConfig
from pricewalk.functions.sql import array, literal
from pricewalk.functions.walk import demand_change_policy, schedule_policy
from pricewalk.operators.demand import (
    PRODUCT_KEYS,
    aggregate_split_series,
    with_train_test_split,
)
from pricewalk.operators.fitting import IS_FITTED, fit_least_squares, fit_poisson
from pricewalk.operators.frames import aggregate
from pricewalk.operators.pricing import IS_PRICED, fit_and_price_series
from pricewalk.operators.repricing import summarise_price_paths, with_final_price


def _explode_param_values(
    df: DataFrame, param_name: str, values: Sequence[int]
) -> DataFrame:
    return df.selectExpr("*", f"explode({array(map(literal, values))}) AS {param_name}")


def compare_policies(fits: DataFrame, config: PricingConfig) -> DataFrame:
    """Summarise each product's price path under demand-triggered and scheduled repricing."""
    policies = {
        "demand_move": demand_change_policy(config.threshold),
        "schedule": schedule_policy(config),
    }
    return summarise_price_paths(fits, config, policies)


def sweep_thresholds(
    fits: DataFrame, config: PricingConfig, threshold_pcts: Sequence[int]
) -> DataFrame:
    """Summarise each product's price path for each demand change threshold (``threshold_pct``)."""
    trials = _explode_param_values(
        fits.filter(IS_FITTED), "threshold_pct", threshold_pcts
    )
    policies = {"demand_move": demand_change_policy("threshold_pct / 100")}
    return summarise_price_paths(
        trials, config, policies, [*PRODUCT_KEYS, "threshold_pct"]
    )


def sweep_window_lengths(
    daily: DataFrame,
    config: PricingConfig,
    end_date: date,
    window_lengths: Sequence[int],
) -> DataFrame:
    """Price each product for each lookback window of ``window_weeks`` ending on ``end_date``."""
    age_days = f"datediff({literal(end_date)}, sale_date)"
    daily_by_window = _explode_param_values(
        daily, "window_weeks", window_lengths
    ).filter(f"{age_days} >= 0 AND {age_days} < 7 * window_weeks")
    return fit_and_price_series(
        daily_by_window, config, [*PRODUCT_KEYS, "window_weeks"]
    ).filter(IS_PRICED)


def sweep_split_seeds(
    daily: DataFrame, config: PricingConfig, seeds: Sequence[int]
) -> DataFrame:
    """Return the spread of each product's Poisson price across train/test split seeds."""
    split = with_train_test_split(
        _explode_param_values(daily, "seed", seeds), config, "seed"
    )
    fits = fit_poisson(aggregate_split_series(split, [*PRODUCT_KEYS, "seed"]), config)
    return aggregate(
        with_final_price(fits, config).filter(IS_PRICED),
        PRODUCT_KEYS,
        "int(count(*)) AS n_priced",
        "int(count_if(is_valid)) AS n_valid",
        "min(price) AS min_price",
        "median(price) AS median_price",
        "max(price) AS max_price",
    )


def compare_methods(daily: DataFrame, config: PricingConfig) -> DataFrame:
    """Compare each product's OLS price with its Poisson GLM price."""
    series = aggregate_split_series(with_train_test_split(daily, config))
    ols_prices = with_final_price(fit_least_squares(series), config).selectExpr(
        *series.columns, "price AS ols_price", "is_valid AS ols_valid"
    )
    combined_prices = with_final_price(fit_poisson(ols_prices, config), config)
    return combined_prices.filter(f"ols_price IS NOT NULL OR {IS_PRICED}").selectExpr(
        *PRODUCT_KEYS,
        "ols_price",
        "ols_valid",
        "price AS glm_price",
        "is_valid AS glm_valid",
        "IF(ols_valid AND is_valid, (price - ols_price) / ols_price, NULL) AS relative_gap",
    )

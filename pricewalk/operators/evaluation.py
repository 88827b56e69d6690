"""Out-of-sample evaluation of fitted demand models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pricewalk.config import Method, PricingConfig
from pricewalk.functions.curves import TIE_TOLERANCE, demand_at
from pricewalk.functions.least_squares import least_squares_line
from pricewalk.functions.sql import array, literal, struct
from pricewalk.operators.demand import (
    PRODUCT_KEYS,
    IS_USABLE_DAY,
    collect_days_expr,
    moments_agg_expr,
    aggregate_split_series,
    with_train_test_split,
)
from pricewalk.operators.fitting import IS_FITTED, fit_least_squares, fit_poisson
from pricewalk.operators.frames import aggregate, unpack_struct
from pricewalk.operators.windows import explode_sliding_windows


def _sum_over_test_days(expr: str) -> str:
    return f"aggregate(test_days, 0D, (total, day) -> total + {expr})"


_ERROR = f"(day.demand - {demand_at('day.price')})"
_MSE = f"{_sum_over_test_days(f'{_ERROR} * {_ERROR}')} / size(test_days)"


def _series_with_test_days(daily: DataFrame, config: PricingConfig) -> DataFrame:
    test_filter = f"{IS_USABLE_DAY} AND NOT is_train"
    test_aggs = (
        f"{collect_days_expr(test_filter)} AS test_days",
        f"{moments_agg_expr(test_filter)} AS test",
    )
    return aggregate_split_series(
        with_train_test_split(daily, config), PRODUCT_KEYS, *test_aggs
    ).filter("size(test_days) > 0")


def holdout_metrics(daily: DataFrame, config: PricingConfig) -> DataFrame:
    """Train Poisson and least-squares models per product name and score them on held-out days."""
    fits = unpack_struct(
        fit_poisson(_series_with_test_days(daily, config), config),
        struct(plain=least_squares_line("training")),
    )
    models = array(
        struct(
            model=literal(method),
            slope=f"{prefix}slope",
            intercept=f"{prefix}intercept",
        )
        for method, prefix in ((Method.POISSON, ""), (Method.LEAST_SQUARES, "plain."))
    )
    return (
        fits.selectExpr(*PRODUCT_KEYS, "test_days", "test", f"inline({models})")
        .filter("slope IS NOT NULL")
        .selectExpr("*", f"{_MSE} AS mse")
        .selectExpr(
            *PRODUCT_KEYS,
            "model",
            "int(test.n) AS n_test",
            "mse",
            "sqrt(mse) AS rmse",
            "IF(test.min_y = test.max_y, NULL, 1 - try_divide(mse, test.syy / test.n)) AS r2",
        )
    )


def search_penalty(
    daily: DataFrame, config: PricingConfig, penalties: Sequence[float]
) -> DataFrame:
    """Grid-search the ridge penalty per product name by holdout MSE; ties go to the smallest.

    ``default_mse`` is the MSE for the configured penalty, if it is included in ``penalties``.
    """
    penalty_grid = array(literal(float(penalty)) for penalty in penalties)
    trials = _series_with_test_days(daily, config).selectExpr(
        "*", f"explode({penalty_grid}) AS penalty"
    )
    scores = (
        fit_poisson(trials, config, "penalty")
        .filter(IS_FITTED)
        .selectExpr(*PRODUCT_KEYS, "penalty", "slope", "intercept", f"{_MSE} AS mse")
        .selectExpr(
            "*",
            f"mse <= min(mse) OVER (PARTITION BY product_name) + {TIE_TOLERANCE} AS is_best",
        )
    )
    trial_struct = "struct(penalty AS best_penalty, slope, intercept, mse)"
    return aggregate(
        scores,
        PRODUCT_KEYS,
        "int(count(*)) AS n_fits",
        f"min_by({trial_struct}, penalty) FILTER (WHERE is_best) AS best",
        f"max(mse) FILTER (WHERE penalty = {literal(float(config.penalty))}) AS default_mse",
    ).selectExpr(*PRODUCT_KEYS, "n_fits", "best.*", "default_mse")


def backtest_windows(daily: DataFrame, config: PricingConfig) -> DataFrame:
    """Score each sliding window's models and a mean-demand baseline on the following week."""
    windowed_days = explode_sliding_windows(
        daily.filter(IS_USABLE_DAY), config.window_weeks + 1
    )
    is_test_day = f"datediff(sale_date, window_start) >= {config.window_days}"
    series = aggregate(
        windowed_days.selectExpr("*", f"{is_test_day} AS follows"),
        [*PRODUCT_KEYS, "window_start"],
        f"{moments_agg_expr('NOT follows')} AS usable",
        f"{collect_days_expr('follows')} AS test_days",
    )
    fits = fit_least_squares(series.filter("size(test_days) > 0")).filter(IS_FITTED)
    model_error = _sum_over_test_days(f"abs({_ERROR})")
    baseline_error = _sum_over_test_days("abs(day.demand - usable.mean_y)")
    return aggregate(
        fits,
        ["window_start"],
        "count(*) AS n_products",
        "sum(size(test_days)) AS n_test",
        f"sum({model_error}) / sum(size(test_days)) AS mae",
        f"sum({baseline_error}) / sum(size(test_days)) AS baseline_mae",
    )


def score_days(daily: DataFrame, fits: DataFrame) -> DataFrame:
    """Predict each usable day's sales amount at its observed price using the product's model."""
    coefficients = fits.filter(IS_FITTED).selectExpr(
        *PRODUCT_KEYS, "slope", "intercept"
    )
    return (
        daily.filter(IS_USABLE_DAY)
        .join(coefficients, "product_name")
        .selectExpr(
            *PRODUCT_KEYS,
            "sale_date",
            "price",
            "sales_amount",
            f"{demand_at('price')} AS predicted",
            f"sales_amount - {demand_at('price')} AS residual",
        )
    )

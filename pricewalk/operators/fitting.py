"""Fit a linear demand model per series and compute confidence intervals for its coefficients."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pricewalk.config import Method, PricingConfig
from pricewalk.functions.least_squares import fit_status, least_squares_line
from pricewalk.functions.poisson import fit_poisson_line
from pricewalk.functions.sql import case_when, literal
from pricewalk.functions.student_t import t_critical
from pricewalk.operators.demand import (
    PRODUCT_KEYS,
    aggregate_demand_series,
    aggregate_split_series,
    with_train_test_split,
)
from pricewalk.operators.frames import unpack_struct

IS_FITTED = "status = 'ok'"
LINE_COLUMNS = ("status", "slope", "intercept", "slope_se", "intercept_se")


def fit_least_squares(series: DataFrame, moments_column: str = "usable") -> DataFrame:
    """Add :data:`LINE_COLUMNS` and ``r2`` from the moments; estimates are null unless fitted."""
    with_status = series.selectExpr("*", f"{fit_status(moments_column)} AS status")
    return unpack_struct(with_status, least_squares_line(moments_column))


def fit_poisson(
    series: DataFrame, config: PricingConfig, penalty_expr: str | None = None
) -> DataFrame:
    """Add ``n_train``, :data:`LINE_COLUMNS`, ``iterations`` and ``converged`` to split series.

    Pass a column name as ``penalty_expr`` to override the configured penalty.
    """
    penalty_expr = penalty_expr or literal(float(config.penalty))
    fit_expr = fit_poisson_line(
        "training_days", "training", penalty_expr, config.max_passes
    )
    return unpack_struct(series.selectExpr("*", "int(training.n) AS n_train"), fit_expr)


def prepare_series_for_fit(
    daily: DataFrame, config: PricingConfig, keys: Sequence[str] = PRODUCT_KEYS
) -> DataFrame:
    """Return one row per series, with the aggregates required by the configured fitting method."""
    if config.method == Method.POISSON:
        return aggregate_split_series(with_train_test_split(daily, config), keys)
    return aggregate_demand_series(daily, keys)


def fit_series(series: DataFrame, config: PricingConfig) -> DataFrame:
    """Fit each series from :func:`prepare_series_for_fit` using the configured method."""
    if config.method == Method.POISSON:
        return fit_poisson(series, config)
    return fit_least_squares(series)


def fit_lines(
    daily: DataFrame, config: PricingConfig, keys: Sequence[str] = PRODUCT_KEYS
) -> DataFrame:
    """Return one row per demand series, with its daily observations and fitted line."""
    return fit_series(prepare_series_for_fit(daily, config, keys), config)


def with_confidence_intervals(fits: DataFrame, config: PricingConfig) -> DataFrame:
    """Return successful least-squares fits with Student-t intervals and the slope ``direction``."""
    critical_value = t_critical("n_days - 2", config.confidence, config.window_days - 2)
    bounds = [
        f"{name} {sign} t_crit * {name}_se AS {name}_{suffix}"
        for name in ("slope", "intercept")
        for sign, suffix in (("-", "lo"), ("+", "hi"))
    ]
    direction = case_when(
        {"falling": "slope_hi < 0", "rising": "slope_lo > 0"}, "unclear"
    )
    return (
        fits.filter(IS_FITTED)
        .selectExpr("*", "n_days - 2 AS df", f"{critical_value} AS t_crit")
        .selectExpr("*", *bounds)
        .selectExpr("*", f"{direction} AS direction")
    )


def with_descriptions(intervals: DataFrame) -> DataFrame:
    """Add human-readable ``equation``, ``slope_text`` and ``intercept_text`` columns."""
    text_exprs = [
        f"format_string('{symbol} = %.4f ± %.4f [%.4f ; %.4f]',"
        f" {name}, {name}_se, {name}_lo, {name}_hi) AS {name}_text"
        for symbol, name in (("a", "slope"), ("b", "intercept"))
    ]
    equation = "format_string('y = %.3f*x%+.1f', slope, intercept) AS equation"
    return intervals.selectExpr("*", equation, *text_exprs)

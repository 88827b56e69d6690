"""Queries for fitting and evaluating demand models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pricewalk.config import DEFAULT_CONFIG, DEFAULT_POISSON_CONFIG, DateRange
from pricewalk.jobs import models
from pricewalk.operators import evaluation, pooling
from pricewalk.operators.demand import (
    IS_USABLE_DAY,
    daily_demand,
    build_daily_series,
    with_train_test_split,
)
from pricewalk.operators.fitting import (
    LINE_COLUMNS,
    with_descriptions,
    with_confidence_intervals,
)
from pricewalk.operators.sales import read_named_sales
from pricewalk.operators.uncertainty import bootstrap_prices
from pricewalk.plans.defaults import (
    RUN_DATE,
    WINDOW,
    read_all_sales,
    window_days,
    fit_run_window,
)
from pricewalk.sources.scratch import new_scratch_path
from pricewalk.sources.snapshot import Snapshot
from pricewalk.sources.warehouse import Sandbox


def ols_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an OLS regression of daily demand on daily price for each product."""
    return fit_run_window(spark, data_dir).selectExpr(
        "product_name", "n_days", *LINE_COLUMNS, "r2"
    )


def ols_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return OLS confidence intervals and whether demand falls significantly with price."""
    interval_cols = ("slope_lo", "slope_hi", "intercept_lo", "intercept_hi")
    intervals = with_confidence_intervals(
        fit_run_window(spark, data_dir), DEFAULT_CONFIG
    )
    return intervals.selectExpr(
        "product_name", "df", "t_crit", *interval_cols, "direction"
    )


def fit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each product's fitted equation, standard errors and confidence intervals as text."""
    report = with_descriptions(
        with_confidence_intervals(fit_run_window(spark, data_dir), DEFAULT_CONFIG)
    )
    return report.selectExpr(
        "product_name", "r2", "equation", "slope_text", "intercept_text"
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign each usable day to the training or holdout set."""
    split = with_train_test_split(
        daily_demand(read_all_sales(spark, data_dir)).filter(IS_USABLE_DAY),
        DEFAULT_CONFIG,
    )
    return split.selectExpr(
        "product_name", "sale_date", "price", "sales_amount", "bucket", "is_train"
    )


def glm_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regularised Poisson GLM on each product's training set."""
    fits = fit_run_window(spark, data_dir, DEFAULT_POISSON_CONFIG)
    return fits.selectExpr(
        "product_name", "n_train", *LINE_COLUMNS, "iterations", "converged"
    )


def _load_normalised_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return pooling.normalise_training_days(
        daily_demand(read_all_sales(spark, data_dir)), DEFAULT_CONFIG
    )


def glm_fit_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one pooled, chain-wide Poisson GLM of relative demand on relative price."""
    return pooling.fit_pooled(
        _load_normalised_days(spark, data_dir), DEFAULT_CONFIG
    ).drop("iterations")


def glm_fit_mllib(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the pooled Poisson GLM with MLlib's estimator."""
    return pooling.fit_pooled_with_mllib(
        _load_normalised_days(spark, data_dir), DEFAULT_CONFIG
    )


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout error metrics for each product's Poisson and OLS models."""
    return evaluation.holdout_metrics(window_days(spark, data_dir), DEFAULT_CONFIG)


def glm_penalty_search(
    spark: SparkSession,
    data_dir: str,
    penalties: Sequence[float] = (0.003, 0.03, 0.3, 3, 30),
) -> DataFrame:
    """Select each product's best ridge penalty by holdout error."""
    return evaluation.search_penalty(
        window_days(spark, data_dir), DEFAULT_CONFIG, penalties
    )


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each window's models on the following week against a mean-demand baseline."""
    return evaluation.backtest_windows(
        build_daily_series(read_all_sales(spark, data_dir)), DEFAULT_CONFIG
    )


def price_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a confidence interval for each revenue-optimal price by resampling days."""
    return bootstrap_prices(fit_run_window(spark, data_dir), DEFAULT_CONFIG)


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the per-product models, then predict daily demand after the run window."""
    sandbox = Sandbox(Snapshot(spark, data_dir))
    models.fit_and_save_lines(sandbox, RUN_DATE)
    return models.score_with_saved_lines(sandbox, RUN_DATE, WINDOW.afterwards())


def demand_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily sales amounts after the run window with one saved model for all products."""
    snapshot = Snapshot(spark, data_dir)
    model_path = new_scratch_path(spark, "model")
    training_data = build_daily_series(
        read_named_sales(snapshot, DateRange(last=WINDOW.last))
    )
    models.train_demand_model(training_data, model_path)
    scoring_data = daily_demand(read_named_sales(snapshot, WINDOW.afterwards()))
    return models.load_demand_model(spark, model_path).predict(scoring_data)

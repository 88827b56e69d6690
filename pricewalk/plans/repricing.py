"""Plans for candidate demand curves, price paths and parameter sensitivity sweeps."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pricewalk.config import (
    DEFAULT_CONFIG,
    DEFAULT_POISSON_CONFIG,
    Method,
    PricingConfig,
)
from pricewalk.functions.walk import demand_change_policy, schedule_policy
from pricewalk.jobs.review import write_chart_data
from pricewalk.operators import repricing, sweeps
from pricewalk.operators.demand import profile_series, build_daily_series
from pricewalk.operators.sales import read_named_sales
from pricewalk.plans.defaults import RUN_DATE, WINDOW, window_days, fit_run_window
from pricewalk.sources.scratch import new_scratch_path
from pricewalk.sources.snapshot import Snapshot


def hypothesis_grid(
    spark: SparkSession, data_dir: str, method: Method = Method.LEAST_SQUARES
) -> DataFrame:
    """Build the 20 candidate curves around each fitted line, with their revenue-optimal prices."""
    config = PricingConfig(method)
    return repricing.build_curve_grid(fit_run_window(spark, data_dir, config), config)


def demand_curves(
    spark: SparkSession, data_dir: str, method: Method = Method.LEAST_SQUARES
) -> DataFrame:
    """Evaluate each candidate curve at 100 price points for plotting."""
    config = PricingConfig(method)
    return repricing.tabulate_curves(fit_run_window(spark, data_dir, config), config)


def best_hypothesis(
    spark: SparkSession, data_dir: str, method: Method = Method.LEAST_SQUARES
) -> DataFrame:
    """Select the curve that best fits demand at the observed price for each product and day."""
    config = PricingConfig(method)
    return repricing.select_best_curve_per_day(
        fit_run_window(spark, data_dir, config), config
    )


def price_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the effective daily price when demand changes trigger repricing."""
    policy = demand_change_policy(DEFAULT_CONFIG.threshold)
    return repricing.compute_price_paths(
        fit_run_window(spark, data_dir), DEFAULT_CONFIG, policy
    )


def price_path_glm(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write chart data for the Poisson GLM run and return each day's sales, curve and price."""
    output_dir = new_scratch_path(spark, "charts")
    return write_chart_data(
        Snapshot(spark, data_dir), run_date, output_dir, DEFAULT_POISSON_CONFIG
    )


def change_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each product's horizon into phases of increasing length."""
    return repricing.build_change_schedules(
        profile_series(window_days(spark, data_dir)), DEFAULT_CONFIG
    )


def scheduled_price_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the effective daily price when repricing only at the end of each phase."""
    return repricing.compute_price_paths(
        fit_run_window(spark, data_dir), DEFAULT_CONFIG, schedule_policy(DEFAULT_CONFIG)
    )


def repricing_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare price change counts and final prices under the two repricing policies."""
    return sweeps.compare_policies(
        fit_run_window(spark, data_dir), DEFAULT_CONFIG
    ).drop("is_valid")


def threshold_sweep(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (1, 5, 10, 25, 50)
) -> DataFrame:
    """Return each product's price and repricing counts for each demand change threshold."""
    sweep_results = sweeps.sweep_thresholds(
        fit_run_window(spark, data_dir), DEFAULT_CONFIG, percents
    )
    return sweep_results.selectExpr(
        "product_name", "threshold_pct", "n_triggers", "n_switches", "price", "is_valid"
    )


def window_length_sweep(
    spark: SparkSession, data_dir: str, lengths: Sequence[int] = (2, 5, 10, 20)
) -> DataFrame:
    """Return each product's fit and price for each lookback window length, in weeks."""
    longest_window = replace(DEFAULT_CONFIG, window_weeks=max(lengths)).window(RUN_DATE)
    daily_series = build_daily_series(
        read_named_sales(Snapshot(spark, data_dir), longest_window)
    )
    return sweeps.sweep_window_lengths(
        daily_series, DEFAULT_CONFIG, WINDOW.last, lengths
    ).selectExpr(
        "window_weeks",
        "product_name",
        "n_days",
        "slope",
        "slope_se",
        "r2",
        "price",
        "is_valid",
    )


def glm_split_stability(
    spark: SparkSession, data_dir: str, seeds: Sequence[int] = range(1, 11)
) -> DataFrame:
    """Measure the sensitivity of each product's Poisson GLM price to the training split seed."""
    return sweeps.sweep_split_seeds(
        window_days(spark, data_dir), DEFAULT_POISSON_CONFIG, seeds
    )

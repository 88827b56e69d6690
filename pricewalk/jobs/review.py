"""Jobs that support manual review of a run before its prices are published."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from pricewalk.config import DEFAULT_CONFIG, PricingConfig
from pricewalk.functions.walk import all_states, demand_change_policy
from pricewalk.operators.constraints import REJECTED
from pricewalk.operators.demand import build_daily_series
from pricewalk.operators.fitting import IS_FITTED, fit_lines
from pricewalk.operators.repricing import (
    tabulate_curves,
    build_curve_grid,
    explode_path_steps,
)
from pricewalk.operators.sales import read_named_sales
from pricewalk.operators.screening import (
    measure_screening_impact,
    compute_median_prices,
    screen_prices,
)
from pricewalk.sources.schemas import SALES
from pricewalk.sources.scratch import materialise_to_parquet
from pricewalk.sources.snapshot import TableSource
from pricewalk.sources.warehouse import Warehouse

OUTLIER_FACTOR = 5.0


def screen_sales(
    warehouse: Warehouse,
    run_date: date,
    run_id: str,
    factor: float = OUTLIER_FACTOR,
    config: PricingConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Quarantine a run's sales with null or outlier prices, leaving the sales table unchanged.

    Returns:
        One row per product name with its sales counts by screening result, its ``median_price``,
        and its ``old_price`` and ``new_price`` with and without the flagged sales.
    """
    if factor < 1:
        raise ValueError("factor must be at least 1")
    sales = read_named_sales(warehouse, config.window(run_date))
    with warehouse.run(run_id, "screen_sales") as run:
        screened = screen_prices(
            sales, run.decide("medians", lambda: compute_median_prices(sales)), factor
        )
        warehouse.quarantine(run, SALES, screened.filter(REJECTED))
    return measure_screening_impact(screened, config)


def write_chart_data(
    source: TableSource,
    run_date: date,
    folder: str,
    config: PricingConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Fit a run's demand lines once, write its chart data, and return the written price paths.

    Creates three subfolders: ``curves`` (candidate curves and their optimal prices), ``points``
    (each curve's demand over a range of prices) and ``paths`` (daily sales and prices).
    """
    daily_series = build_daily_series(read_named_sales(source, config.window(run_date)))
    fits = materialise_to_parquet(fit_lines(daily_series, config).filter(IS_FITTED))
    paths = explode_path_steps(
        fits, all_states(demand_change_policy(config.threshold), config)
    )
    build_curve_grid(fits, config).write.parquet(f"{folder}/curves")
    tabulate_curves(fits, config).write.parquet(f"{folder}/points")
    paths.write.parquet(f"{folder}/paths")
    return paths.sparkSession.read.schema(paths.schema).parquet(f"{folder}/paths")

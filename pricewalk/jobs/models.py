"""Jobs that save fitted models and make predictions from saved models."""

from __future__ import annotations

import json
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pricewalk.config import DEFAULT_CONFIG, DateRange, PricingConfig
from pricewalk.operators.demand import (
    daily_demand,
    aggregate_demand_series,
    build_daily_series,
)
from pricewalk.operators.evaluation import score_days
from pricewalk.operators.fitting import fit_least_squares
from pricewalk.operators.forecast import DemandModel, fit_weights, profile_products
from pricewalk.operators.sales import read_named_sales
from pricewalk.sources.folders import Location
from pricewalk.sources.schemas import DEMAND_LINES
from pricewalk.sources.scratch import cached
from pricewalk.sources.warehouse import Warehouse


def fit_and_save_lines(
    warehouse: Warehouse, run_date: date, config: PricingConfig = DEFAULT_CONFIG
) -> None:
    """Fit a least-squares line per product name and write the fits to the run date's partition."""
    daily_series = build_daily_series(
        read_named_sales(warehouse, config.window(run_date))
    )
    fits = fit_least_squares(aggregate_demand_series(daily_series))
    warehouse.table(DEMAND_LINES).replace_partition("run_date", run_date, fits)


def score_with_saved_lines(
    warehouse: Warehouse, run_date: date, date_range: DateRange
) -> DataFrame:
    """Predict demand for a date range from a run's saved regression lines, without refitting."""
    fits = warehouse.table(DEMAND_LINES).read([run_date])
    return score_days(daily_demand(read_named_sales(warehouse, date_range)), fits)


def train_demand_model(daily_totals: DataFrame, folder: str) -> None:
    """Train the chain-wide demand model on daily demand and save it in a new folder.

    The weights are written last, so their presence indicates a complete model.
    """
    spark = daily_totals.sparkSession
    with cached(daily_totals):
        profile_products(daily_totals).write.parquet(f"{folder}/profiles")
        weights = fit_weights(daily_totals, spark.read.parquet(f"{folder}/profiles"))
    Location(spark, f"{folder}/weights.json").write_text(json.dumps(weights, indent=2))


def load_demand_model(spark: SparkSession, folder: str) -> DemandModel:
    """Load a model saved by :func:`train_demand_model`."""
    weights = json.loads(Location(spark, f"{folder}/weights.json").read_text())
    return DemandModel(spark.read.parquet(f"{folder}/profiles"), weights)

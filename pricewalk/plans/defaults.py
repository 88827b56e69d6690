"""Default run parameters and shared inputs for the predefined queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pricewalk.config import DEFAULT_CONFIG, Method, PricingConfig
from pricewalk.jobs.weekly import WEEKLY_JOBS
from pricewalk.operators.demand import build_daily_series
from pricewalk.operators.fitting import fit_lines
from pricewalk.operators.sales import read_named_sales
from pricewalk.sources.schemas import DAILY_DEMAND, PREDICTIONS, Partitioning
from pricewalk.sources.snapshot import Snapshot

RUN_DATE = date(2025, 7, 6)
WINDOW = DEFAULT_CONFIG.window(RUN_DATE)
WEEKLY_JOB = WEEKLY_JOBS[Method.LEAST_SQUARES]

# The sandbox copy of the predictions table only needs date partitions when overwriting a date.
UNPARTITIONED_PREDICTIONS = PREDICTIONS.laid_out(None)

# When an update spans months of dates anyway, weekly partitions mean far fewer files to rewrite.
DAILY_DEMAND_BY_WEEK = DAILY_DEMAND.laid_out(Partitioning("sale_date", weekly=True))


def read_all_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full sales history, with product names."""
    return read_named_sales(Snapshot(spark, data_dir))


def window_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales in the run window, with product names."""
    return read_named_sales(Snapshot(spark, data_dir), WINDOW)


def window_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily demand in the run window, partitioned by product."""
    return build_daily_series(window_sales(spark, data_dir))


def fit_run_window(
    spark: SparkSession, data_dir: str, config: PricingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each product's daily series and fitted demand model for the run window."""
    return fit_lines(window_days(spark, data_dir), config)

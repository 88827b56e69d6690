"""Queries that show the results of loading or merging incoming feeds into the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from pricewalk.jobs import loading, merging
from pricewalk.jobs.demand import build_daily_demand
from pricewalk.operators.constraints import ACCEPTED
from pricewalk.operators.feeds import (
    assign_missing_ids,
    summarise_load_delays,
    with_merge_outcomes,
)
from pricewalk.plans.defaults import DAILY_DEMAND_BY_WEEK
from pricewalk.sources.schemas import (
    DAILY_DEMAND,
    PRODUCT_FEED,
    PRODUCTS,
    SALE_LOADS,
    SALES,
    SALES_FEED,
)
from pricewalk.sources.snapshot import Snapshot
from pricewalk.sources.warehouse import Sandbox


def schema_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the four core tables from the snapshot and return loaded and rejected row counts."""
    snapshot = Snapshot(spark, data_dir)
    return loading.bootstrap(Sandbox(snapshot), snapshot)


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales feed and return the appended rows, read back from the sales table."""
    sandbox = Sandbox(Snapshot(spark, data_dir), SALES)
    validated_feed = loading.load_sales(sandbox, sandbox.read(SALES_FEED), "load")
    return sandbox.read(SALES).join(
        validated_feed.filter(ACCEPTED), "ph_id", "left_semi"
    )


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined feed records, flagging those released after the product merge."""
    sandbox = Sandbox(Snapshot(spark, data_dir), SALES, PRODUCTS)
    loading.load_sales(sandbox, sandbox.read(SALES_FEED), "load")
    merging.merge_products(sandbox, sandbox.read(PRODUCT_FEED), "merge")
    released = loading.release_sales(sandbox, "release").selectExpr(
        "feed_id", "true AS released"
    )
    quarantine = sandbox.read(SALES_FEED.quarantine).join(released, "feed_id", "left")
    return quarantine.selectExpr(
        "feed_id", "ph_id", "product_id", "reason", "released IS NOT NULL AS released"
    )


def sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the sales feed and return the sales table with each row's merge outcome."""
    sandbox = Sandbox(Snapshot(spark, data_dir), SALES)
    changes = merging.merge_sales(sandbox, sandbox.read(SALES_FEED), "merge")
    return with_merge_outcomes(sandbox.read(SALES), changes, SALES)


def product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the product feed and return the product table with each row's merge outcome."""
    sandbox = Sandbox(Snapshot(spark, data_dir), PRODUCTS)
    changes = merging.merge_products(sandbox, sandbox.read(PRODUCT_FEED), "merge")
    return with_merge_outcomes(sandbox.read(PRODUCTS), changes, PRODUCTS)


def daily_demand_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily demand table after merging late-arriving, new and corrected sales."""
    sandbox = Sandbox(Snapshot(spark, data_dir), SALES)
    build_daily_demand(sandbox)
    merging.merge_sales(sandbox, sandbox.read(SALES_FEED), "refresh")
    return sandbox.read(DAILY_DEMAND)


def renamed_demand_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily demand table after applying renames from the product feed."""
    sandbox = Sandbox(
        Snapshot(spark, data_dir), PRODUCTS, layouts=[DAILY_DEMAND_BY_WEEK]
    )
    build_daily_demand(sandbox)
    merging.merge_products(sandbox, sandbox.read(PRODUCT_FEED), "refresh")
    return sandbox.read(DAILY_DEMAND)


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed sales that have no id, with sequential surrogate keys in arrival order."""
    snapshot = Snapshot(spark, data_dir)
    return assign_missing_ids(snapshot.read(SALES_FEED), snapshot.read(SALES)).drop(
        "received_at"
    )


def load_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the lag in days from sale to load, to decide when a day's data is complete."""
    snapshot = Snapshot(spark, data_dir)
    return summarise_load_delays(snapshot.read(SALES), snapshot.read(SALE_LOADS))

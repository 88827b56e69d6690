"""Plans that write, deduplicate, export and analyse predictions, and update the run ledger."""

from pyspark.sql import DataFrame, SparkSession

from pricewalk.functions.sql import literal
from pricewalk.jobs import pricing, upkeep, weekly
from pricewalk.jobs.demand import build_daily_demand
from pricewalk.operators.frames import aggregate
from pricewalk.operators.predictions import (
    compute_price_changes,
    summarise_sales_per_prediction,
)
from pricewalk.plans.defaults import (
    DAILY_DEMAND_BY_WEEK,
    UNPARTITIONED_PREDICTIONS,
    RUN_DATE,
    WEEKLY_JOB,
)
from pricewalk.sources.exports import PriceExport
from pricewalk.sources.schemas import (
    DAILY_DEMAND,
    LEDGER,
    PREDICTIONS,
    PRODUCT_FEED,
    PRODUCTS,
    SALES,
    SALES_FEED,
)
from pricewalk.sources.scratch import new_scratch_path, materialise_to_parquet
from pricewalk.sources.snapshot import Snapshot
from pricewalk.sources.warehouse import Sandbox

# A manually entered price. Its product name would break SQL built by unescaped interpolation.
MANUAL_PRICE = {"run_date": RUN_DATE, "price": 149.5, "product_name": "o'mel; 7"}


def weekly_pricing_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly job (ingest, price, store and export) and return the client export."""
    snapshot = Snapshot(spark, data_dir)
    sandbox = Sandbox(snapshot, SALES, UNPARTITIONED_PREDICTIONS)
    export_dir = new_scratch_path(spark, "export")
    return weekly.run_week(
        sandbox, RUN_DATE, snapshot.path(SALES_FEED), export_dir
    ).read_json()


def warehouse_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh and join the client export to daily demand summed by product name."""
    snapshot = Snapshot(spark, data_dir)
    tables_to_copy = (PRODUCTS, SALES, UNPARTITIONED_PREDICTIONS, LEDGER)
    sandbox = Sandbox(snapshot, *tables_to_copy, layouts=[DAILY_DEMAND_BY_WEEK])
    build_daily_demand(sandbox)
    feed_paths = map(snapshot.path, (PRODUCT_FEED, SALES_FEED))
    export = weekly.refresh_warehouse(
        sandbox, RUN_DATE, *feed_paths, new_scratch_path(spark, "export")
    )

    existing_ids = snapshot.read(PREDICTIONS).selectExpr("pph_id", "false AS is_new")
    agg_exprs = ("sum(n_sales) AS n_sales", "sum(revenue) AS revenue")
    totals = aggregate(sandbox.read(DAILY_DEMAND), ["product_name"], *agg_exprs)
    prices = (
        export.read_json()
        .join(existing_ids, "pph_id", "left")
        .join(totals, "product_name", "left")
    )
    return prices.drop("pph_id").fillna({"is_new": True, "n_sales": 0})


def missed_runs_catchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and record the weekly runs missing from the ledger, and return their prices."""
    prices = weekly.catch_up(Sandbox(Snapshot(spark, data_dir), LEDGER), RUN_DATE)
    return prices.selectExpr("run_date", "product_name", "n_days", "price", "is_valid")


def prediction_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the run's prices for all products and return the prediction history."""
    sandbox = Sandbox(Snapshot(spark, data_dir), UNPARTITIONED_PREDICTIONS)
    pricing.append_prices(sandbox, pricing.recommend_prices(sandbox, RUN_DATE), "price")
    return sandbox.read(PREDICTIONS)


def prediction_replace_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the run date's prices twice to exercise idempotency, and return the history."""
    sandbox = Sandbox(Snapshot(spark, data_dir), PREDICTIONS)
    prices = materialise_to_parquet(pricing.recommend_prices(sandbox, RUN_DATE))
    for run_id in ("rerun-1", "rerun-2"):
        pricing.replace_prices(sandbox, prices, RUN_DATE, run_id)
    return sandbox.read(PREDICTIONS).drop("pph_id")


def prediction_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the prediction history and return it with each row's original copy count."""
    sandbox = Sandbox(Snapshot(spark, data_dir), UNPARTITIONED_PREDICTIONS)
    duplicate_counts = upkeep.remove_repeated_predictions(sandbox, "clean").selectExpr(
        "pph_id", "n_copies"
    )
    deduplicated = sandbox.read(PREDICTIONS).join(duplicate_counts, "pph_id", "left")
    return deduplicated.selectExpr(
        *PREDICTIONS.columns, "coalesce(n_copies, 1) AS n_copies"
    )


def create_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction table after two runs that create it if missing and insert a row."""
    snapshot = Snapshot(spark, data_dir)
    sandbox = Sandbox(snapshot, layouts=[UNPARTITIONED_PREDICTIONS])
    for _ in range(2):
        upkeep.create_and_insert(
            sandbox, PREDICTIONS, snapshot.read(PREDICTIONS), MANUAL_PRICE
        )
    return sandbox.read(PREDICTIONS)


def run_ledger_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record every run date with stored prices and return the ledger with new keys flagged."""
    sandbox = Sandbox(Snapshot(spark, data_dir), LEDGER)
    dag_id_expr = f"{literal(WEEKLY_JOB.name)} AS dag_id"
    entries = sandbox.read(PREDICTIONS).selectExpr("run_date AS dt", dag_id_expr)
    insert_results = upkeep.record_runs(sandbox, entries, "record")
    flagged_keys = insert_results.selectExpr(*LEDGER.key, "reason IS NULL AS is_new")
    ledger = sandbox.read(LEDGER).distinct()
    return ledger.join(flagged_keys, list(LEDGER.key), "left").fillna({"is_new": False})


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each product's latest stored price for the client and read the export back."""
    export = PriceExport(spark, new_scratch_path(spark, "export"))
    pricing.export_newest_prices(Snapshot(spark, data_dir), export)
    return export.read_json()


def prediction_preview(
    spark: SparkSession, data_dir: str, n_rows: int = 5
) -> DataFrame:
    """Return the first ``n_rows`` predictions, ordered by id."""
    return Snapshot(spark, data_dir).read(PREDICTIONS).orderBy("pph_id").limit(n_rows)


def recommendation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each product's stored recommendation between consecutive runs."""
    return compute_price_changes(Snapshot(spark, data_dir).read(PREDICTIONS))


def sales_vs_recommended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual sale prices with the recommended price as of each sale date."""
    snapshot = Snapshot(spark, data_dir)
    return summarise_sales_per_prediction(
        *map(snapshot.read, (SALES, PRODUCTS, PREDICTIONS))
    )

"""Command-line interface with one subcommand per job, for manual or scheduled runs."""

from __future__ import annotations

import argparse
import inspect
import json
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from pricewalk.config import PricingConfig, as_date
from pricewalk.jobs import demand as demand_table
from pricewalk.jobs import loading, merging, pricing, review, upkeep, weekly
from pricewalk.operators import csv_lines
from pricewalk.operators.sales import read_product_sales
from pricewalk.plans.catalog import QUERIES
from pricewalk.session import build_session
from pricewalk.sources.csv_files import read_lines
from pricewalk.sources.database import Database
from pricewalk.sources.exports import PriceExport
from pricewalk.sources.schemas import (
    PREDICTIONS,
    PRODUCT_FEED,
    SALES_FEED,
    STORED_TABLES,
)
from pricewalk.sources.snapshot import Snapshot, read_parquet
from pricewalk.sources.warehouse import Warehouse, WarehouseError
from pricewalk.streaming import closing, demand, ingest, prices, rankings, repricing
from pricewalk.streaming.batches import Inbox

Command = Callable[[SparkSession, Namespace], DataFrame | None]

_STREAMING_JOBS = {
    "sales": ingest.ingest_sales,
    "sales-files": ingest.ingest_sales_files,
    "daily-demand": demand.maintain_daily_demand,
    "corrections": demand.maintain_corrected_demand,
    "ranking": rankings.maintain_ranking,
    "window-prices": prices.maintain_window_prices,
    "price-list": prices.maintain_price_list,
    "closed-days": closing.close_days,
    "repricing": repricing.reprice_live,
}

_ARGUMENTS = {
    "warehouse": {"help": "folder of the stored tables"},
    "snapshot": {"help": "folder with one <table>.parquet per table"},
    "feed": {"help": "Parquet file or folder of delivered messages"},
    "product_feed": {"help": "Parquet file or folder of delivered products"},
    "folder": {"help": "folder of input files"},
    "output": {"help": "folder to write to"},
    "product": {"help": "product name"},
    "price": {"type": float, "help": "price per kilogram or litre"},
    "url": {"help": "JDBC URL"},
    "statement": {"help": "Spark SQL over the stored tables"},
    "query": {
        "choices": QUERIES,
        "metavar": "query",
        "help": "a name shown by list-queries",
    },
    "stream": {"choices": _STREAMING_JOBS},
    "--run-id": {
        "required": True,
        "help": "names the run; give the same id to resume it",
    },
    "--run-date": {"type": as_date, "help": "date of the run (default: today)"},
    "--products": {"type": int, "help": "number of most sold products to price"},
    "--name": {
        "action": "append",
        "help": "take only this product name; may be repeated",
    },
    "--replace": {
        "action": "store_true",
        "help": "replace the prices stored for the run date",
    },
    "--properties": {
        "type": Path,
        "help": "JSON file of JDBC options such as user and password",
    },
    "--names": {
        "type": Path,
        "help": "JSON file of the database's own table and column names",
    },
    "--export": {
        "metavar": "FOLDER",
        "help": "also write the new prices there for the client",
    },
    "--factor": {
        "type": float,
        "default": review.OUTLIER_FACTOR,
        "help": "how many times a price may differ from its product's median",
    },
    "--interval": {
        "help": "keep running and look for files this often, e.g. '5 minutes'"
    },
    "--files-per-batch": {"type": int, "help": "most files in one micro-batch"},
}

_COMMANDS: list[tuple[Command, tuple[str, ...], bool]] = []


def _register_command(
    *arg_names: str, settings: bool = False
) -> Callable[[Command], Command]:
    """Register a subcommand with the named arguments and, optionally, all pricing config flags."""

    def decorator(command: Command) -> Command:
        _COMMANDS.append((command, arg_names, settings))
        return command

    return decorator


def _config_from_args(args: Namespace) -> PricingConfig:
    return PricingConfig(
        **{f.name: getattr(args, f.name) for f in fields(PricingConfig)}
    )


@_register_command("warehouse", "snapshot")
def bootstrap(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create the core tables and populate them from a snapshot."""
    return loading.bootstrap(
        Warehouse(spark, args.warehouse), Snapshot(spark, args.snapshot)
    )


@_register_command(
    "warehouse", "feed", "output", "--run-date", "--products", settings=True
)
def run_week(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load new sales, price the top-selling products, then store and export the prices."""
    warehouse = Warehouse(spark, args.warehouse)
    config = _config_from_args(args)
    return weekly.run_week(
        warehouse, args.run_date, args.feed, args.output, config, args.products
    ).read_json()


@_register_command(
    "warehouse",
    "--run-id",
    "--run-date",
    "--products",
    "--name",
    "--replace",
    settings=True,
)
def price(spark: SparkSession, args: Namespace) -> DataFrame:
    """Price products from the stored sales and store the prices."""
    warehouse = Warehouse(spark, args.warehouse)
    config = _config_from_args(args)
    prices_df = pricing.recommend_prices(
        warehouse, args.run_date, config, args.products, args.name
    )
    if args.replace:
        return pricing.replace_prices(warehouse, prices_df, args.run_date, args.run_id)
    return pricing.append_prices(warehouse, prices_df, args.run_id)


@_register_command(
    "warehouse", "folder", "output", "--run-id", "--run-date", settings=True
)
def price_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Price every product directly from sales CSV files."""
    warehouse = Warehouse(spark, args.warehouse)
    return pricing.price_sales_files(
        warehouse,
        args.folder,
        args.output,
        args.run_date,
        args.run_id,
        _config_from_args(args),
    )


@_register_command(
    "url",
    "--properties",
    "--names",
    "--run-date",
    "--products",
    "--export",
    settings=True,
)
def price_database(spark: SparkSession, args: Namespace) -> DataFrame:
    """Price all or the top-selling products in a JDBC database and write the prices back."""
    properties, name_mapping = (
        json.loads(path.read_text()) if path else {}
        for path in (args.properties, args.names)
    )
    database = Database(spark, args.url, properties, names=name_mapping)
    exporter = PriceExport(spark, args.export) if args.export else None
    return pricing.price_database(
        database, args.run_date, _config_from_args(args), args.products, exporter
    )


@_register_command("warehouse", settings=True)
def backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill prices for every product and historical weekly window."""
    return weekly.backfill(Warehouse(spark, args.warehouse), _config_from_args(args))


@_register_command("warehouse", "--run-date", settings=True)
def catch_up(spark: SparkSession, args: Namespace) -> DataFrame:
    """Execute and record the weekly pricing runs missing from the ledger, through the run date."""
    return weekly.catch_up(
        Warehouse(spark, args.warehouse), args.run_date, _config_from_args(args)
    )


@_register_command(
    "warehouse", "product_feed", "feed", "output", "--run-date", settings=True
)
def refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge both feeds, update daily demand, execute pending pricing runs and export the prices."""
    warehouse = Warehouse(spark, args.warehouse)
    config = _config_from_args(args)
    return weekly.refresh_warehouse(
        warehouse, args.run_date, args.product_feed, args.feed, args.output, config
    ).read_json()


@_register_command("warehouse", "--name", "--run-date", settings=True)
def product_sales(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the sales of the named products within a run's sales window."""
    window = _config_from_args(args).window(args.run_date)
    return read_product_sales(Warehouse(spark, args.warehouse), args.name or (), window)


@_register_command("warehouse", "--run-id", "--run-date", "--factor", settings=True)
def screen_prices(spark: SparkSession, args: Namespace) -> DataFrame:
    """Quarantine a run's sales with missing or outlier prices, and show their impact."""
    warehouse = Warehouse(spark, args.warehouse)
    return review.screen_sales(
        warehouse, args.run_date, args.run_id, args.factor, _config_from_args(args)
    )


@_register_command("warehouse", "output", "--run-date", settings=True)
def chart_data(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a run's candidate curves, their points and the price paths."""
    warehouse = Warehouse(spark, args.warehouse)
    return review.write_chart_data(
        warehouse, args.run_date, args.output, _config_from_args(args)
    )


@_register_command("warehouse", "product", "price", "--run-date")
def add_price(spark: SparkSession, args: Namespace) -> None:
    """Manually insert one price with the next id."""
    row = {"run_date": args.run_date, "price": args.price, "product_name": args.product}
    upkeep.insert_with_next_id(Warehouse(spark, args.warehouse), PREDICTIONS, row)


@_register_command("warehouse", "output")
def export(spark: SparkSession, args: Namespace) -> None:
    """Export each product's latest price as JSON Lines and CSV."""
    pricing.export_newest_prices(
        Warehouse(spark, args.warehouse), PriceExport(spark, args.output)
    )


@_register_command("warehouse", "feed", "--run-id")
def load_sales(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append new sales from a feed and quarantine the rest."""
    feed_df = read_parquet(spark, args.feed, SALES_FEED)
    validation_df = loading.load_sales(
        Warehouse(spark, args.warehouse), feed_df, args.run_id
    )
    return validation_df.groupBy("reason").count()


@_register_command("warehouse", "--run-id")
def release_sales(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append the quarantined sales whose product now exists in the warehouse."""
    return loading.release_sales(Warehouse(spark, args.warehouse), args.run_id)


@_register_command("warehouse", "folder", "--run-id")
def load_sales_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load valid rows from sales CSV files and quarantine invalid ones."""
    return loading.load_sales_files(
        Warehouse(spark, args.warehouse), args.folder, args.run_id
    )


@_register_command("warehouse", "folder", "--run-id")
def load_folder(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load CSVs whose header and inferred types match the sales schema; report on every file."""
    return loading.load_fitting_files(
        Warehouse(spark, args.warehouse), args.folder, args.run_id
    )


@_register_command("folder")
def infer_types(spark: SparkSession, args: Namespace) -> DataFrame:
    """Infer the narrowest type for each column of each CSV file in a directory."""
    return csv_lines.infer_types(read_lines(spark, args.folder))


@_register_command("warehouse", "folder", "--run-id")
def load_categories(spark: SparkSession, args: Namespace) -> None:
    """Populate the empty category table from CSV files."""
    loading.load_categories(Warehouse(spark, args.warehouse), args.folder, args.run_id)


@_register_command("warehouse", "feed", "--run-id")
def merge_sales(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge corrections and new sales, and refresh the daily demand table if it exists."""
    feed_df = read_parquet(spark, args.feed, SALES_FEED)
    changes_df = merging.merge_sales(
        Warehouse(spark, args.warehouse), feed_df, args.run_id
    )
    return changes_df.groupBy("outcome").count()


@_register_command("warehouse", "feed", "--run-id")
def merge_products(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert new and changed products."""
    feed_df = read_parquet(spark, args.feed, PRODUCT_FEED)
    changes_df = merging.merge_products(
        Warehouse(spark, args.warehouse), feed_df, args.run_id
    )
    return changes_df.groupBy("outcome").count()


@_register_command("warehouse", "folder", "--run-id")
def merge_categories(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a new version of the category file and show what changed."""
    lines_df = read_lines(spark, args.folder)
    report_df = merging.merge_categories(
        Warehouse(spark, args.warehouse), lines_df, args.run_id
    )
    return report_df.filter("change != 'same'")


@_register_command("warehouse")
def build_daily_demand(spark: SparkSession, args: Namespace) -> None:
    """Compute the daily demand table from all stored sales."""
    demand_table.build_daily_demand(Warehouse(spark, args.warehouse))


@_register_command("warehouse", "--run-id")
def clean_predictions(spark: SparkSession, args: Namespace) -> DataFrame:
    """Remove the duplicates that reruns appended to the prediction history."""
    return upkeep.remove_repeated_predictions(
        Warehouse(spark, args.warehouse), args.run_id
    )


@_register_command("warehouse", "--run-id")
def abandon(spark: SparkSession, args: Namespace) -> None:
    """Abandon an interrupted run so that other runs can write to its tables."""
    Warehouse(spark, args.warehouse).abandon(args.run_id)


@_register_command("warehouse", "--run-date", settings=True)
def freeze_curves(spark: SparkSession, args: Namespace) -> None:
    """Store the candidate curves used by the repricing stream."""
    repricing.freeze_curves(
        Warehouse(spark, args.warehouse), args.run_date, _config_from_args(args)
    )


@_register_command(
    "warehouse",
    "stream",
    "folder",
    "--interval",
    "--files-per-batch",
    "--run-date",
    settings=True,
)
def stream(spark: SparkSession, args: Namespace) -> None:
    """Process the files that have arrived in a directory since the stream last ran."""
    start_job = _STREAMING_JOBS[args.stream]
    source = Inbox(args.folder, args.files_per_batch, args.interval)
    all_options = {"config": _config_from_args(args), "run_date": args.run_date}
    signature = inspect.signature(start_job)
    options = {
        name: value
        for name, value in all_options.items()
        if name in signature.parameters
    }
    start_job(Warehouse(spark, args.warehouse), source, **options).awaitTermination()


@_register_command("warehouse", "statement")
def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL query on the warehouse tables."""
    warehouse = Warehouse(spark, args.warehouse)
    for spec in filter(warehouse.has, STORED_TABLES):
        warehouse.read(spec).createOrReplaceTempView(spec.name)
    return spark.sql(args.statement)


@_register_command("query", "snapshot")
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on a snapshot."""
    return QUERIES[args.query](spark, args.snapshot)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "pricewalk", description="Retail price optimisation on Spark."
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine only"
    )
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list-queries", help="List the ready-made queries.")
    for command, arg_names, uses_config in _COMMANDS:
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
        for field in fields(PricingConfig) if uses_config else ():
            flag = f"--{field.name.replace('_', '-')}"
            default = field.default
            subparser.add_argument(
                flag, type=type(default), default=default, help=f"({default})"
            )
        subparser.set_defaults(command=command, run_date=date.today())
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and show the first rows of its result, or save it in full as Parquet."""
    args = _build_parser().parse_args(argv)
    if "command" not in args:
        for name, query_fn in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query_fn)}")
        return
    spark = SparkSession.getActiveSession() or build_session(args.local)
    try:
        result_df = args.command(spark, args)
    except WarehouseError as error:
        raise SystemExit(f"pricewalk: {error}") from None
    if result_df is not None and args.save:
        result_df.write.parquet(args.save)
    elif result_df is not None:
        result_df.show(truncate=False)

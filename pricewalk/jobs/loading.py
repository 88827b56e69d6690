"""Jobs that load new rows into the warehouse, enforcing its keys and constraints."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from pricewalk.functions.sql import literal
from pricewalk.jobs.demand import add_daily_totals, aggregate_daily_sales
from pricewalk.operators.constraints import ACCEPTED, REJECTED, with_rejection_reason
from pricewalk.operators.csv_lines import (
    filter_data_lines,
    validate_sales_files,
    parse_categories,
    parse_sales,
)
from pricewalk.operators.feeds import validate_feed, judge_sales, select_new_sales
from pricewalk.operators.frames import aggregate
from pricewalk.sources.csv_files import with_line_numbers, read_lines, scan_files
from pricewalk.sources.runs import Run
from pricewalk.sources.schemas import (
    CATEGORIES,
    CATEGORY_LINES,
    CORE_TABLES,
    CSV_FILES,
    CSV_SALES,
    DAILY_DEMAND,
    SALES,
    SALES_FEED,
    SALES_LINES,
    TableSpec,
)
from pricewalk.sources.snapshot import TableSource
from pricewalk.sources.warehouse import Warehouse, WarehouseError


def bootstrap(warehouse: Warehouse, source: TableSource) -> DataFrame:
    """Create and populate the four core tables, quarantining rows that violate a constraint.

    Returns:
        One row per table with the read, loaded and rejected row counts and the maximum id loaded.
    """
    with warehouse.run("bootstrap", "check") as check_run:
        check_run.once("empty", lambda: _require_empty(warehouse, *CORE_TABLES))
    with warehouse.run("bootstrap", "fill", *CORE_TABLES) as run:
        load_stats = [
            _load_table(warehouse, run, spec, source.read(spec)) for spec in CORE_TABLES
        ]
    return reduce(DataFrame.unionByName, load_stats)


def _require_empty(warehouse: Warehouse, *specs: TableSpec) -> None:
    for spec in specs:
        if warehouse.has(spec) and not warehouse.read(spec).isEmpty():
            raise WarehouseError(
                f"{spec.name} already holds rows; merge into it instead"
            )


def _load_table(
    warehouse: Warehouse, run: Run, spec: TableSpec, df: DataFrame
) -> DataFrame:
    (key,) = spec.key
    table = warehouse.table(spec)
    rejected = warehouse.quarantine(
        run, spec, with_rejection_reason(df, spec, warehouse).filter(REJECTED)
    )
    run.append(spec.name, table, df.join(rejected, key, "left_anti"))
    return warehouse.spark.sql(
        "SELECT :name AS table_name, (SELECT count(*) FROM {read}) AS n_read, n_loaded,"
        " (SELECT count(*) FROM {rejected}) AS n_rejected, max_id FROM {loaded}",
        args={"name": spec.name},
        read=df,
        rejected=rejected,
        loaded=table.read().selectExpr("count(*) AS n_loaded", f"max({key}) AS max_id"),
    )


def load_sales(warehouse: Warehouse, feed: DataFrame, run_id: str) -> DataFrame:
    """Append the valid, new sales from a feed and quarantine the rest.

    If the daily demand table has been built, the new sales are added to it as well.

    Returns:
        The deduplicated messages, each with its rejection ``reason``, or null if it was appended.
    """
    with warehouse.run(run_id, "load_sales", SALES, DAILY_DEMAND) as run:
        validated = run.decide("checked", lambda: validate_feed(feed, SALES, warehouse))
        results = run.decide("verdicts", lambda: judge_sales(validated, warehouse))
        warehouse.quarantine(run, SALES_FEED, results.filter(REJECTED))
        _update_daily_demand(warehouse, run, results.filter(ACCEPTED))
    return results


def _update_daily_demand(warehouse: Warehouse, run: Run, sales: DataFrame) -> None:
    run.append("append", warehouse.table(SALES), sales)
    if warehouse.has(DAILY_DEMAND):
        add_daily_totals(warehouse, run, aggregate_daily_sales(warehouse, run, sales))


def release_sales(warehouse: Warehouse, run_id: str) -> DataFrame:
    """Append and return the quarantined sales whose missing product has since been loaded.

    The quarantine is an audit log of what each load rejected, so released rows stay in it.
    """
    quarantined = (
        warehouse.table(SALES_FEED.quarantine)
        .read()
        .filter("reason = 'unknown_product'")
    )
    messages = quarantined.selectExpr(*SALES_FEED.columns)
    with warehouse.run(run_id, "release_sales", SALES, DAILY_DEMAND) as run:
        released = run.decide("released", lambda: select_new_sales(messages, warehouse))
        _update_daily_demand(warehouse, run, released)
    return released


def load_sales_lines(
    warehouse: Warehouse, scanned: DataFrame, run_id: str
) -> DataFrame:
    """Write the valid lines of scanned sales CSV files as typed rows and quarantine the rest.

    Returns:
        The rows written by this run, each with its file name and line number.
    """
    with warehouse.run(run_id, "load_sales_lines") as run:
        return _write_parsed_lines(
            warehouse, run, run_id, with_line_numbers(parse_sales(scanned))
        )


def _write_parsed_lines(
    warehouse: Warehouse, run: Run, partition: str, parsed: DataFrame
) -> DataFrame:
    table = warehouse.table(CSV_SALES)
    lines = filter_data_lines(parsed)
    warehouse.quarantine(run, SALES_LINES, lines.filter(REJECTED))
    valid = lines.filter(ACCEPTED)
    run.once(
        CSV_SALES.name, lambda: table.replace_partition("run_id", partition, valid)
    )
    return table.read([partition])


def load_sales_files(warehouse: Warehouse, folder: str, run_id: str) -> DataFrame:
    """Scan a folder of sales CSV files and load them with :func:`load_sales_lines`."""
    return load_sales_lines(warehouse, scan_files(warehouse.spark.read, folder), run_id)


def load_fitting_files(warehouse: Warehouse, folder: str, run_id: str) -> DataFrame:
    """Infer the schema of each CSV file in a folder and load those that match the sales schema.

    File names loaded by an earlier run are skipped. Previously rejected files are revalidated.

    Returns:
        One row per validated file, with its ``status``, ``inferred_types`` and ``n_loaded`` count.
    """
    with warehouse.run(run_id, "load_fitting_files", CSV_FILES) as run:
        audit_table = warehouse.table(CSV_FILES)

        def load() -> None:
            already_loaded = audit_table.read().filter(
                f"status = 'loaded' AND run_id != {literal(run_id)}"
            )
            lines = read_lines(warehouse.spark, folder).join(
                already_loaded, "file_name", "left_anti"
            )
            files = run.decide("files", lambda: validate_sales_files(lines))
            lines_to_load = lines.join(
                files.filter("status = 'loaded'"), "file_name", "left_semi"
            )
            parsed = run.decide("lines", lambda: parse_sales(lines_to_load))
            written = _write_parsed_lines(warehouse, run, run.id, parsed)
            counts = aggregate(written, ["file_name"], "count(*) AS n_loaded")
            report = files.join(counts, "file_name", "left").fillna({"n_loaded": 0})
            audit_table.replace_partition("run_id", run_id, report)

        run.once("load", load)
    return audit_table.read([run_id]).drop("run_id")


def summarise_loaded_files(warehouse: Warehouse) -> DataFrame:
    """Return the valid and quarantined line counts and the date range of each loaded sales file."""
    valid = warehouse.table(CSV_SALES).read().selectExpr("file_name", "sale_date")
    rejected = (
        warehouse.table(SALES_LINES.quarantine).read().selectExpr("file_name", "reason")
    )
    return aggregate(
        valid.unionByName(rejected, allowMissingColumns=True),
        ["file_name"],
        f"count_if({ACCEPTED}) AS n_good",
        f"count_if({REJECTED}) AS n_bad",
        "min(sale_date) AS first_date",
        "max(sale_date) AS last_date",
    )


def validate_category_lines(
    warehouse: Warehouse, run: Run, lines: DataFrame
) -> DataFrame:
    """Parse category CSV lines, quarantine the invalid ones and return the valid rows."""
    parsed = run.decide("lines", lambda: parse_categories(lines))
    warehouse.quarantine(run, CATEGORY_LINES, parsed.filter(REJECTED))
    return CATEGORIES.conform(parsed.filter(ACCEPTED))


def load_categories(warehouse: Warehouse, folder: str, run_id: str) -> None:
    """Populate the empty category table from a folder of CSV files, preserving the source ids."""
    with warehouse.run(run_id, "load_categories") as run:
        run.once("empty", lambda: _require_empty(warehouse, CATEGORIES))
        categories = validate_category_lines(
            warehouse, run, read_lines(warehouse.spark, folder)
        )
        run.append(CATEGORIES.name, warehouse.table(CATEGORIES), categories)

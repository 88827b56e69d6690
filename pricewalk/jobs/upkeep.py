"""Maintenance jobs for the prediction history and the run ledger."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame

from pricewalk.functions.sql import Scalar, array, literal
from pricewalk.operators.constraints import ACCEPTED, REJECTED
from pricewalk.operators.predictions import deduplicate_predictions
from pricewalk.sources.schemas import LEDGER, PREDICTIONS, TableSpec
from pricewalk.sources.warehouse import Warehouse


def ensure_table(
    warehouse: Warehouse, spec: TableSpec, initial_rows: DataFrame
) -> None:
    """Create a table and seed it with ``initial_rows``, unless it already exists."""
    with warehouse.run("create", spec.name) as run:
        if not warehouse.has(spec):
            run.mark_done("found_absent")
        if run.is_done("found_absent"):
            run.append("fill", warehouse.table(spec), initial_rows)


def insert_with_next_id(
    warehouse: Warehouse, spec: TableSpec, values: Mapping[str, Scalar]
) -> int:
    """Insert one row of bound values with the table's next sequential id, and return that id."""
    (key,) = spec.key
    warehouse.require_settled(spec)
    table = warehouse.table(spec)
    next_id = table.highest_id() + 1
    table.insert_row({**values, key: next_id})
    return next_id


def create_and_insert(
    warehouse: Warehouse,
    spec: TableSpec,
    initial_rows: DataFrame,
    values: Mapping[str, Scalar],
) -> int:
    """Ensure that a table exists, then insert one row and return its id."""
    ensure_table(warehouse, spec, initial_rows)
    return insert_with_next_id(warehouse, spec, values)


def remove_repeated_predictions(warehouse: Warehouse, run_id: str) -> DataFrame:
    """Deduplicate predictions, keeping the last one written for each date and product name.

    Only date partitions that contain duplicates are rewritten.

    Returns:
        The retained rows that had duplicates, with their ``n_copies``.
    """
    with warehouse.run(run_id, "remove_repeated_predictions", PREDICTIONS) as run:
        table = warehouse.table(PREDICTIONS)
        duplicated = run.decide(
            "repeated",
            lambda: deduplicate_predictions(table.read()).filter("n_copies > 1"),
        )
        dates = table.partitions_of(duplicated)
        run.rewrite(
            "clean", table, dates, lambda: deduplicate_predictions(table.read(dates))
        )
    return duplicated


def record_runs(warehouse: Warehouse, entries: DataFrame, run_id: str) -> DataFrame:
    """Append (``dt``, ``dag_id``) pairs to the ledger and quarantine those that already exist.

    Returns:
        Each distinct pair without nulls, with its rejection ``reason``, or null if it was appended.
    """
    key = list(LEDGER.key)
    with warehouse.run(run_id, "record_runs", LEDGER) as run:
        table = warehouse.table(LEDGER)
        existing = (
            table.read().selectExpr(*key, "'already_stored' AS reason").distinct()
        )
        incoming = entries.selectExpr(*key).dropna().distinct()
        results = run.decide("entries", lambda: incoming.join(existing, key, "left"))
        warehouse.quarantine(run, LEDGER, results.filter(REJECTED))
        run.append("record", table, results.filter(ACCEPTED))
    return results


def record_run_dates(warehouse: Warehouse, job: str, run_dates: Iterable[date]) -> None:
    """Idempotently record in the ledger that a job has run for the given dates."""
    warehouse.require_settled(LEDGER)
    table = warehouse.table(LEDGER)
    dates_expr = f"CAST({array(map(literal, run_dates))} AS array<date>)"
    entries = warehouse.spark.sql(
        f"SELECT explode({dates_expr}) AS dt, :job AS dag_id", {"job": job}
    )
    table.append(entries.join(table.read(), list(LEDGER.key), "left_anti"))

"""Jobs that upsert corrections into stored tables and keep daily demand in sync."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from pricewalk.jobs.demand import get_last_build_id, apply_sales_changes
from pricewalk.jobs.loading import validate_category_lines
from pricewalk.operators.categories import (
    build_category_upserts,
    diff_category_versions,
)
from pricewalk.operators.constraints import ACCEPTED, REJECTED
from pricewalk.operators.feeds import (
    validate_feed,
    detect_changes,
    get_latest_versions,
    drop_stale_messages,
)
from pricewalk.operators.joins import prefilter_by_keys, split_by_keys
from pricewalk.operators.sales import with_product_names, with_products
from pricewalk.sources.runs import Run
from pricewalk.sources.schemas import (
    CATEGORIES,
    DAILY_DEMAND,
    PRODUCTS,
    SALE_VERSIONS,
    SALES,
    TableSpec,
)
from pricewalk.sources.tables import PartitionRewrite, Table
from pricewalk.sources.warehouse import Warehouse


def merge_rows(
    run: Run, table: Table, get_updates: Callable[[], DataFrame]
) -> DataFrame:
    """Upsert rows with unique keys and return those that were inserted or changed.

    Only partitions that contain a superseded row are rewritten; rows for other partitions are
    appended. The append runs first so that a row moving between partitions is never missing.
    """
    spec = table.spec
    changes = run.decide(
        f"{spec.name}_changes",
        lambda: detect_changes(get_updates(), table.read(), spec),
    )
    upserts = changes.selectExpr(*spec.columns)
    rewrite_partitions = table.partitions_of(get_superseded_rows(changes))
    if append_partitions := set(table.partitions_of(upserts)).difference(
        rewrite_partitions
    ):
        run.append(
            f"{spec.name}_append", table, table.inside(upserts, append_partitions)
        )

    def build_rewrite() -> PartitionRewrite:
        superseded_keys = get_superseded_rows(changes).select(*spec.key)
        candidates, unchanged = split_by_keys(
            table.read(rewrite_partitions), superseded_keys, spec.key
        )
        unmatched = candidates.join(superseded_keys, list(spec.key), "left_anti")
        return PartitionRewrite(
            unchanged, unmatched.unionByName(table.inside(upserts, rewrite_partitions))
        )

    run.rewrite(f"{spec.name}_rewrite", table, rewrite_partitions, build_rewrite)
    return changes


def get_superseded_rows(changes: DataFrame) -> DataFrame:
    """Return the previous versions of the rows that a merge updated."""
    return changes.filter("previous IS NOT NULL").selectExpr("previous.*")


def _validate_feed(
    warehouse: Warehouse, run: Run, feed: DataFrame, target: TableSpec
) -> DataFrame:
    validated = run.decide(
        "checked", lambda: validate_feed(feed, target, warehouse, keep_replays=True)
    )
    warehouse.quarantine(run, target.feed, validated.filter(REJECTED).distinct())
    return validated.filter(ACCEPTED)


def merge_sales(warehouse: Warehouse, feed: DataFrame, run_id: str) -> DataFrame:
    """Upsert the latest valid message for each sale and return the changes.

    Messages older than an already merged version are ignored, so feeds may arrive out of order.
    If the daily demand table has been built, the affected daily totals are refreshed.
    """
    with warehouse.run(
        run_id, "merge_sales", SALES, SALE_VERSIONS, DAILY_DEMAND
    ) as run:
        build_id = run.note("build", lambda: get_last_build_id(warehouse))
        valid = _validate_feed(warehouse, run, feed, SALES)
        versions = warehouse.table(SALE_VERSIONS)
        latest = run.decide(
            "winners", lambda: drop_stale_messages(valid, versions.read(), "ph_id")
        )
        changes = merge_rows(run, warehouse.table(SALES), lambda: SALES.conform(latest))
        merge_rows(run, versions, lambda: SALE_VERSIONS.conform(latest))
        if warehouse.has(DAILY_DEMAND):
            apply_sales_changes(
                warehouse,
                run,
                lambda: _sales_correction_deltas(warehouse, changes),
                build_id,
            )
    return changes


def merge_products(warehouse: Warehouse, feed: DataFrame, run_id: str) -> DataFrame:
    """Upsert the latest valid message for each product and return the changes.

    If the daily demand table has been built, a renamed product's sales are reassigned to its new name.
    """
    with warehouse.run(run_id, "merge_products", PRODUCTS, DAILY_DEMAND) as run:
        build_id = run.note("build", lambda: get_last_build_id(warehouse))
        valid = _validate_feed(warehouse, run, feed, PRODUCTS)
        table = warehouse.table(PRODUCTS)
        changes = merge_rows(run, table, lambda: get_latest_versions(valid, PRODUCTS))
        if warehouse.has(DAILY_DEMAND):
            apply_sales_changes(
                warehouse,
                run,
                lambda: _product_rename_deltas(warehouse, changes),
                build_id,
            )
    return changes


def _sales_correction_deltas(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Return changed sales with product names: new rows with ``sign`` 1, old rows with -1."""
    additions = SALES.conform(changes).selectExpr("*", "1 AS sign")
    deltas = additions.union(get_superseded_rows(changes).selectExpr("*", "-1 AS sign"))
    return with_product_names(
        deltas, prefilter_by_keys(warehouse.read(PRODUCTS), deltas, "product_id")
    )


def _product_rename_deltas(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Return the sales of renamed products, with ``sign`` 1 for the new name and -1 for the old."""
    renamed = changes.filter(
        "product_name IS DISTINCT FROM previous.product_name"
    ).selectExpr(
        "product_id", "product_name AS new_name", "previous.product_name AS old_name"
    )
    sales = with_products(
        prefilter_by_keys(warehouse.read(SALES), renamed, "product_id"), renamed
    )
    unpivot_expr = "stack(2, new_name, 1, old_name, -1) AS (product_name, sign)"
    return sales.selectExpr(*SALES.columns, unpivot_expr)


def merge_categories(warehouse: Warehouse, lines: DataFrame, run_id: str) -> DataFrame:
    """Upsert a new category file into the category tree by code and return a per-code report.

    Existing ids never change, and categories missing from the file are kept, since products
    reference them.
    """
    with warehouse.run(run_id, "merge_categories", CATEGORIES) as run:
        table = warehouse.table(CATEGORIES)
        incoming = validate_category_lines(warehouse, run, lines)
        report = run.decide(
            "report", lambda: diff_category_versions(table.read(), incoming)
        )
        merge_rows(
            run, table, lambda: build_category_upserts(report, table.highest_id())
        )
    return report.drop("category_id")

"""Jobs that keep the daily demand table in sync with the sales table.

Once the table exists, every job that adds, corrects or renames sales updates it in the same run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame

from pricewalk.operators.demand import (
    merge_daily_aggregates,
    daily_demand,
    compute_daily_deltas,
    apply_daily_deltas,
)
from pricewalk.operators.joins import (
    prefilter_by_keys,
    select_smaller_side_per_value,
    split_by_keys,
)
from pricewalk.operators.sales import (
    read_named_sales,
    filter_products_by_name,
    with_product_names,
)
from pricewalk.sources.folders import Location
from pricewalk.sources.runs import Run
from pricewalk.sources.schemas import DAILY_DEMAND, PRODUCTS, SALES
from pricewalk.sources.tables import PartitionRewrite
from pricewalk.sources.warehouse import Warehouse


def build_daily_demand(warehouse: Warehouse) -> None:
    """Rebuild the daily demand table from all stored sales."""
    daily_totals = daily_demand(read_named_sales(warehouse))
    _build_marker_path(warehouse).write_text(uuid.uuid4().hex)
    warehouse.table(DAILY_DEMAND).rebuild(daily_totals, origin=warehouse.read(SALES))


def get_last_build_id(warehouse: Warehouse) -> str:
    """Return an id that changes on every full rebuild of the daily demand table."""
    marker = _build_marker_path(warehouse)
    return marker.read_text() if marker.exists() else ""


def _build_marker_path(warehouse: Warehouse) -> Location:
    return warehouse.root / "_builds" / DAILY_DEMAND.name


def ensure_daily_demand(warehouse: Warehouse) -> None:
    """Build the daily demand table if it does not exist, or resume an interrupted build."""
    with warehouse.run("create", DAILY_DEMAND.name) as run:
        if not warehouse.has(DAILY_DEMAND):
            run.mark_done("found_absent")
        if run.is_done("found_absent"):
            run.once("build", lambda: build_daily_demand(warehouse))


def aggregate_daily_sales(
    warehouse: Warehouse, run: Run, sales: DataFrame
) -> DataFrame:
    """Aggregate the sales of the current run into daily totals."""
    return run.decide(
        "days",
        lambda: daily_demand(with_product_names(sales, warehouse.read(PRODUCTS))),
    )


def add_daily_totals(warehouse: Warehouse, run: Run, new_totals: DataFrame) -> None:
    """Merge the daily totals of new sales into the daily demand table, exactly once.

    Only rows whose key may be in both the existing and the new totals are shuffled.
    """
    table = warehouse.table(DAILY_DEMAND)
    partitions = table.partitions_of(new_totals)

    def build_rewrite() -> PartitionRewrite:
        existing = table.read(partitions)
        candidate_keys = select_smaller_side_per_value(
            existing, new_totals, "sale_date"
        )
        candidates, unchanged = split_by_keys(
            existing, candidate_keys, DAILY_DEMAND.key
        )
        to_merge, to_insert = split_by_keys(
            new_totals, candidate_keys, DAILY_DEMAND.key
        )
        return PartitionRewrite(
            unchanged,
            merge_daily_aggregates(candidates.unionByName(to_merge)),
            copied=to_insert,
        )

    run.rewrite(DAILY_DEMAND.name, table, partitions, build_rewrite)


def apply_sales_changes(
    warehouse: Warehouse,
    run: Run,
    get_sales_deltas: Callable[[], DataFrame],
    build_id: str,
) -> None:
    """Incrementally apply sales changes to the daily demand table, exactly once.

    Only the changes and the affected daily rows are shuffled. A row is recomputed from the sales
    when subtraction would lose precision, for example after an extreme price is corrected.

    Args:
        warehouse: The warehouse with the already updated sales and products.
        run: The run that made the changes.
        get_sales_deltas: Returns the changed sales with product names: the old rows with
            ``sign`` -1 and the new rows with ``sign`` 1.
        build_id: The result of :func:`get_last_build_id` before the changes. A later rebuild may
            already include them, so in that case all affected rows are recomputed.
    """
    table = warehouse.table(DAILY_DEMAND)
    key = list(DAILY_DEMAND.key)
    deltas = run.decide("shifts", lambda: compute_daily_deltas(get_sales_deltas()))
    partitions = table.partitions_of(deltas)

    def build_rewrite() -> PartitionRewrite:
        current_build_id = get_last_build_id(warehouse)
        candidates, unchanged = split_by_keys(table.read(partitions), deltas, key)
        updated = run.decide(
            f"shifted{current_build_id}", lambda: apply_daily_deltas(candidates, deltas)
        )
        unreliable = (
            updated.filter("is_doubtful") if current_build_id == build_id else deltas
        )
        recompute_keys = run.decide(
            f"doubtful{current_build_id}", lambda: unreliable.select(key)
        )
        totals = updated.drop("is_doubtful")
        if not (dates := table.partitions_of(recompute_keys)):
            return PartitionRewrite(unchanged, totals)
        products = prefilter_by_keys(
            warehouse.read(PRODUCTS), recompute_keys, "product_name"
        )
        product_ids = run.decide(
            f"ids{current_build_id}",
            lambda: filter_products_by_name(products, recompute_keys),
        )
        sales = prefilter_by_keys(
            warehouse.read_sales(*table.dates_in(dates)), product_ids, "product_id"
        )
        recomputed = daily_demand(with_product_names(sales, product_ids)).join(
            recompute_keys, key, "left_semi"
        )
        return PartitionRewrite(
            unchanged,
            totals.join(recompute_keys, key, "left_anti").unionByName(recomputed),
        )

    run.rewrite(DAILY_DEMAND.name, table, partitions, build_rewrite)

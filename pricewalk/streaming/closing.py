"""Aggregate a sales stream into the closed (finalized) days that live repricing consumes.

A price walk cannot be rolled back, so its input days must be immutable. A watermark would close
days based on the maximum event date, which a single POS terminal with clock skew can advance
arbitrarily, and would silently drop late sales. Instead, days close based on the date that the bulk
of the sales has reached, and every sale ends up in a closed day, an open day or quarantine.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pricewalk.config import DateRange
from pricewalk.functions.sql import case_when, literal
from pricewalk.functions.weeks import in_date_ranges
from pricewalk.operators.demand import merge_daily_aggregates, daily_demand
from pricewalk.operators.frames import aggregate
from pricewalk.operators.joins import (
    prefilter_by_keys,
    join_dimension,
    prefilter_stored_rows,
)
from pricewalk.operators.sales import select_product_names
from pricewalk.sources.runs import Run
from pricewalk.sources.schemas import (
    CLOSED_DAYS,
    OPEN_DAYS,
    PRODUCTS,
    SALES,
    UNCOUNTED_SALES,
)
from pricewalk.sources.warehouse import Warehouse
from pricewalk.streaming.batches import Inbox, start_foreach_batch

# A date with less than this share of a typical day's sales is too sparse to be the trading date.
_MIN_SHARE_OF_TYPICAL_DAY = 0.2


def get_current_trading_date(
    counts_by_date: Mapping[date, int], max_gap_days: int
) -> date:
    """Estimate the current trading date from the sales counts of the open days.

    Dates are split into clusters at gaps of more than ``max_gap_days``. The result is the last date
    with sufficient volume in the cluster with the most sales. Ties go to the earliest cluster.
    """
    clusters: list[list[date]] = []
    for day in sorted(counts_by_date):
        if not clusters or (day - clusters[-1][-1]).days > max_gap_days:
            clusters.append([])
        clusters[-1].append(day)
    main_cluster = max(clusters, key=lambda days: sum(map(counts_by_date.get, days)))
    counts = sorted(map(counts_by_date.get, main_cluster))
    # Sales-weighted lower quartile: 75% of sales fall on days with at least this many sales.
    typical_count = next(
        n
        for n, cumulative in zip(counts, accumulate(counts))
        if 4 * cumulative >= sum(counts)
    )
    return max(
        day
        for day in main_cluster
        if counts_by_date[day] >= _MIN_SHARE_OF_TYPICAL_DAY * typical_count
    )


def _join_product_names(sales_df: DataFrame, products_df: DataFrame) -> DataFrame:
    names_df = prefilter_stored_rows(
        select_product_names(products_df), sales_df, "product_id"
    )
    return join_dimension(sales_df, names_df, "product_id", "ph_id", "left")


def _aggregate_daily_sales(sales_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Aggregate sales by product name and day, grouping ids with no name by ``unnamed_id``."""
    unnamed_id_expr = "IF(product_name IS NULL, product_id, NULL) AS unnamed_id"
    enriched_df = _join_product_names(sales_df, products_df).selectExpr(
        "*", unnamed_id_expr
    )
    return daily_demand(
        enriched_df.fillna({"product_name": ""}), ["product_name", "unnamed_id"]
    )


def _get_unmatched_sales(
    run: Run, sales_df: DataFrame, daily_totals_df: DataFrame
) -> DataFrame:
    """Return the full sales rows with no name in the stored :func:`_aggregate_daily_sales` output."""
    unmatched_ids_df = daily_totals_df.selectExpr("unnamed_id AS product_id").dropna()
    candidates_df = run.decide(
        "suspects", lambda: prefilter_by_keys(sales_df, unmatched_ids_df, "product_id")
    )
    return join_dimension(
        candidates_df, unmatched_ids_df.distinct(), "product_id", "ph_id"
    )


def _close_batch(
    wait_days: int,
    max_gap_days: int,
    warehouse: Warehouse,
    batch: DataFrame,
    run_id: str,
) -> None:
    with warehouse.run(run_id, "close_batch", OPEN_DAYS, CLOSED_DAYS) as run:
        open_days = warehouse.table(OPEN_DAYS)
        closed_days = warehouse.table(CLOSED_DAYS)
        marker_file = closed_days.location / "_LAST_DATE"
        last_closed_date = run.note(
            "last_closed",
            lambda: marker_file.read_text() if marker_file.exists() else "",
        )
        is_late = (
            f"sale_date <= date({literal(last_closed_date)})"
            if last_closed_date
            else "false"
        )

        def estimate_trading_date() -> str:
            incoming_df = batch.selectExpr("sale_date", "1L AS n_sales").filter(
                f"NOT ({is_late})"
            )
            pending_df = incoming_df.unionByName(
                open_days.read().select("sale_date", "n_sales")
            )
            dated_df = pending_df.filter(in_date_ranges("sale_date", DateRange()))
            counts_by_date = dict(
                aggregate(dated_df, ["sale_date"], "sum(n_sales)").collect()
            )
            return str(
                get_current_trading_date(counts_by_date, max_gap_days)
                if counts_by_date
                else date.min
            )

        age_expr = f"datediff(date({literal(run.note('present', estimate_trading_date))}), sale_date)"
        is_far_future = f"{age_expr} < -{max_gap_days}"
        is_invalid = (
            f"sale_date IS NULL OR product_id IS NULL OR {is_late} OR {is_far_future}"
        )
        products_df = warehouse.read(PRODUCTS)
        valid_df = batch.filter(f"NOT ({is_invalid})")
        daily_totals_df = run.decide(
            "sums", lambda: _aggregate_daily_sales(valid_df, products_df)
        )

        # Only quarantined sales need row-level detail.
        invalid_df = _join_product_names(
            run.decide("odd", lambda: batch.filter(is_invalid)), products_df
        )
        rejected_df = invalid_df.unionByName(
            _get_unmatched_sales(run, valid_df, daily_totals_df),
            allowMissingColumns=True,
        )
        reason_expr = case_when(
            {
                "undated": "sale_date IS NULL",
                "unnamed": "product_name IS NULL",
                "late": is_late,
                "wrong_clock": is_far_future,
            }
        )
        warehouse.quarantine(
            run,
            UNCOUNTED_SALES,
            rejected_df.selectExpr("*", f"{reason_expr} AS reason"),
        )

        matched_df = daily_totals_df.filter("unnamed_id IS NULL").drop("unnamed_id")
        partial_totals_df = run.decide("were_open", open_days.read).unionByName(
            matched_df
        )
        to_close_df, still_open_df = (
            partial_totals_df.filter(f"{age_expr} {op} {wait_days}")
            for op in (">=", "<")
        )
        if latest_date := to_close_df.selectExpr("string(max(sale_date))").first()[0]:
            # Write each product's new days to one file so that readers never see them out of order.
            run.append(
                "close",
                closed_days,
                merge_daily_aggregates(to_close_df.repartition("product_name")),
            )
            run.once("mark", lambda: marker_file.write_text(latest_date))
        run.rewrite(
            "keep_open",
            open_days,
            [None],
            lambda: merge_daily_aggregates(still_open_df),
        )


def close_days(
    warehouse: Warehouse, inbox: Inbox, wait_days: int = 3, max_gap_days: int = 31
) -> StreamingQuery:
    """Append each day's demand to ``closed_days`` once the trading date is ``wait_days`` past it.

    Until then the day stays in ``open_days``. A sale's full row is quarantined as ``late`` if its
    day has closed, as ``wrong_clock`` if it is more than ``max_gap_days`` after the trading date,
    or as ``undated`` or ``unnamed``. The result does not depend on processing time.
    """
    job = partial(_close_batch, wait_days, max_gap_days)
    return start_foreach_batch(
        inbox.rows(warehouse.spark, SALES), warehouse, inbox, "closed_days", job
    )


def get_daily_totals(warehouse: Warehouse) -> DataFrame:
    """Return the daily totals of all processed sales that have a product name and a date.

    ``is_closed`` flags the rows that live repricing consumes. Quarantined sales are aggregated
    separately by ``reason``. Together the rows reconcile with the daily demand of the same sales.
    """
    closed_df, open_df = (
        warehouse.table(spec).read() for spec in (CLOSED_DAYS, OPEN_DAYS)
    )
    quarantined_df = warehouse.table(UNCOUNTED_SALES.quarantine).read()
    quarantined_totals_df = daily_demand(quarantined_df, ["product_name", "reason"])
    not_closed_df = open_df.unionByName(quarantined_totals_df, allowMissingColumns=True)
    return closed_df.selectExpr("*", "true AS is_closed").unionByName(
        not_closed_df.selectExpr("*", "false AS is_closed"), allowMissingColumns=True
    )

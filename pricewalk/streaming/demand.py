"""Incremental updates to the daily demand table.

Sales can arrive months late and none may be dropped. A streaming aggregation could therefore never
evict its state, which would grow into a second copy of the table. Instead, the table itself is the
state, and each micro-batch rewrites only the affected partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pricewalk.jobs.demand import (
    add_daily_totals,
    aggregate_daily_sales,
    ensure_daily_demand,
)
from pricewalk.jobs.loading import load_sales
from pricewalk.jobs.merging import merge_sales
from pricewalk.operators.feeds import to_feed_messages
from pricewalk.sources.schemas import DAILY_DEMAND, SALES, SALES_FEED
from pricewalk.sources.warehouse import Warehouse
from pricewalk.streaming.batches import Inbox, start_foreach_batch


def count_sales(warehouse: Warehouse, sales: DataFrame, run_id: str) -> DataFrame:
    """Add incoming sales to daily demand exactly once, and return the batch's daily totals.

    If the warehouse has a sales table, daily demand must stay consistent with it. The sales are
    then loaded like any other feed, so that a sale that is already stored is not double-counted.
    """
    has_sales_table = warehouse.has(SALES)
    if has_sales_table:
        ensure_daily_demand(warehouse)
        load_sales(warehouse, to_feed_messages(sales), run_id)
    output_specs = () if has_sales_table else (DAILY_DEMAND,)
    with warehouse.run(run_id, "count_sales", *output_specs) as run:
        daily_totals_df = aggregate_daily_sales(warehouse, run, sales)
        if not has_sales_table:
            add_daily_totals(warehouse, run, daily_totals_df)
    return daily_totals_df


def maintain_daily_demand(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """Add each incoming sale to the demand for its sale date, however late it arrives."""
    sales_df = inbox.rows(warehouse.spark, SALES)
    return start_foreach_batch(sales_df, warehouse, inbox, "daily_demand", count_sales)


def maintain_corrected_demand(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """Update sales and daily demand from a feed with duplicates and corrections in any order.

    Each batch is merged into the sales table, so downstream jobs see the corrected sales.
    """
    ensure_daily_demand(warehouse)
    feed_df = inbox.rows(warehouse.spark, SALES_FEED)
    return start_foreach_batch(
        feed_df, warehouse, inbox, "corrected_demand", merge_sales
    )

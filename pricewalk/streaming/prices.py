"""Incremental updates to the price tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pricewalk.config import DEFAULT_CONFIG, PricingConfig
from pricewalk.jobs.weekly import WEEKLY_JOBS
from pricewalk.operators.demand import PRODUCT_KEYS, repartition_by_series
from pricewalk.operators.frames import aggregate
from pricewalk.operators.predictions import get_latest_predictions
from pricewalk.operators.pricing import price_windows
from pricewalk.operators.windows import explode_sliding_windows
from pricewalk.sources.schemas import DAILY_DEMAND, PREDICTIONS, PRICE_LIST, SALES
from pricewalk.sources.warehouse import Warehouse
from pricewalk.streaming.batches import Inbox, start_foreach_batch
from pricewalk.streaming.demand import count_sales

_IS_AFFECTED_WINDOW = "array_contains(windows, window_start)"


def _collect_windows_per_product(
    daily_df: DataFrame, config: PricingConfig
) -> DataFrame:
    windows_df = explode_sliding_windows(daily_df, config.window_weeks).selectExpr(
        *PRODUCT_KEYS, "window_start"
    )
    return aggregate(
        windows_df.distinct(), PRODUCT_KEYS, "collect_list(window_start) AS windows"
    )


def _reprice_batch(
    config: PricingConfig, warehouse: Warehouse, sales: DataFrame, run_id: str
) -> None:
    spec = WEEKLY_JOBS[config.method].history
    batch_totals_df = count_sales(warehouse, sales, run_id)
    with warehouse.run(run_id, "reprice_batch", spec) as run:
        prices_table = warehouse.table(spec)
        demand_table = warehouse.table(DAILY_DEMAND)
        affected_windows_df = run.decide(
            "windows", lambda: _collect_windows_per_product(batch_totals_df, config)
        )
        stale_partitions = prices_table.partitions_of(
            affected_windows_df.selectExpr("explode(windows) AS window_start")
        )

        def recompute_prices() -> DataFrame:
            date_ranges = map(
                config.reach,
                demand_table.dates_in(demand_table.partitions_of(batch_totals_df)),
            )
            daily_df = repartition_by_series(
                demand_table.read_dates("sale_date", *date_ranges)
            ).join(affected_windows_df, "product_name")
            existing_df = prices_table.read(stale_partitions).join(
                affected_windows_df, "product_name", "left"
            )
            unchanged_df = spec.conform(
                existing_df.filter(f"{_IS_AFFECTED_WINDOW} IS NOT TRUE")
            )
            return unchanged_df.union(
                spec.conform(price_windows(daily_df, config, _IS_AFFECTED_WINDOW))
            )

        run.rewrite(spec.name, prices_table, stale_partitions, recompute_prices)


def maintain_window_prices(
    warehouse: Warehouse, inbox: Inbox, config: PricingConfig = DEFAULT_CONFIG
) -> StreamingQuery:
    """Refit and reprice each product in only the windows affected by its incoming sales.

    This query also maintains the daily demand table, so it replaces
    :func:`pricewalk.streaming.demand.maintain_daily_demand` in the same warehouse.
    """
    sales_df = inbox.rows(warehouse.spark, SALES)
    return start_foreach_batch(
        sales_df, warehouse, inbox, "window_prices", partial(_reprice_batch, config)
    )


def _update_price_list_batch(
    warehouse: Warehouse, predictions: DataFrame, run_id: str
) -> None:
    with warehouse.run(run_id, "list_batch", PRICE_LIST) as run:
        table = warehouse.table(PRICE_LIST)
        run.rewrite(
            PRICE_LIST.name,
            table,
            table.partitions_of(predictions),
            lambda: get_latest_predictions(table.read().unionByName(predictions)),
        )


def maintain_price_list(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """Upsert each product's latest prediction into the price list, regardless of arrival order."""
    predictions_df = inbox.rows(warehouse.spark, PREDICTIONS)
    return start_foreach_batch(
        predictions_df, warehouse, inbox, "price_list", _update_price_list_batch
    )

"""Incremental updates to the product ranking of each sliding window."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pricewalk.config import DEFAULT_CONFIG, PricingConfig
from pricewalk.operators.frames import aggregate
from pricewalk.operators.ranking import (
    select_top_products_per_group,
    count_sales_per_week,
    count_sales_per_window,
)
from pricewalk.operators.sales import with_product_names
from pricewalk.operators.windows import explode_sliding_windows
from pricewalk.sources.schemas import PRODUCTS, SALES, WEEKLY_SALES, WINDOW_RANKING
from pricewalk.sources.warehouse import Warehouse
from pricewalk.streaming.batches import Inbox, start_foreach_batch


def _rank_batch(
    config: PricingConfig,
    n_products: int,
    warehouse: Warehouse,
    sales: DataFrame,
    run_id: str,
) -> None:
    with warehouse.run(run_id, "rank_batch", WEEKLY_SALES, WINDOW_RANKING) as run:
        counts_table = warehouse.table(WEEKLY_SALES)
        ranking_table = warehouse.table(WINDOW_RANKING)
        products_df = warehouse.read(PRODUCTS)
        batch_counts_df = run.decide(
            "weeks",
            lambda: count_sales_per_week(with_product_names(sales, products_df)),
        )
        count_partitions = counts_table.partitions_of(batch_counts_df)

        def merge_weekly_counts() -> DataFrame:
            combined_df = counts_table.read(count_partitions).unionByName(
                batch_counts_df
            )
            return aggregate(combined_df, WEEKLY_SALES.key, "sum(n_sales) AS n_sales")

        run.rewrite(
            WEEKLY_SALES.name, counts_table, count_partitions, merge_weekly_counts
        )

        windows_df = explode_sliding_windows(
            batch_counts_df, config.window_weeks, "week_start"
        )
        affected_windows_df = windows_df.selectExpr("window_start").distinct()
        stale_partitions = ranking_table.partitions_of(affected_windows_df)

        def recompute_rankings() -> DataFrame:
            weekly_df = counts_table.read_dates(
                "week_start",
                *map(config.reach, counts_table.dates_in(count_partitions)),
            )
            totals_df = count_sales_per_window(weekly_df, config.window_weeks)
            top_products_df = select_top_products_per_group(
                totals_df, "window_start", n_products
            )
            unchanged_df = ranking_table.read(stale_partitions).join(
                affected_windows_df, "window_start", "left_anti"
            )
            return unchanged_df.unionByName(
                top_products_df.join(affected_windows_df, "window_start", "left_semi")
            )

        run.rewrite(
            WINDOW_RANKING.name, ranking_table, stale_partitions, recompute_rankings
        )


def maintain_ranking(
    warehouse: Warehouse,
    inbox: Inbox,
    n_products: int = 3,
    config: PricingConfig = DEFAULT_CONFIG,
) -> StreamingQuery:
    """Maintain a table of the ``n_products`` best-selling products per window, open or historical.

    Each sale is counted once, in its week. The windows affected by a batch are then re-ranked
    from the weekly counts.
    """
    sales_df = inbox.rows(warehouse.spark, SALES)
    job = partial(_rank_batch, config, n_products)
    return start_foreach_batch(sales_df, warehouse, inbox, "ranking", job)

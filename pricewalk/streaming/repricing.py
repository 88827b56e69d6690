"""Live repricing that carries each product's price walk state across micro-batches.

A batch run fits its curves on the same days that it then reprices. A stream cannot look ahead, so
it reprices new days with curves frozen in advance. It uses the same fold as the batch run, starting
from persisted state. Curves, states, price path and checkpoint are all scoped to one run date.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from pricewalk.config import DEFAULT_CONFIG, PricingConfig
from pricewalk.functions.curves import priced_curves
from pricewalk.functions.sql import struct
from pricewalk.functions.walk import demand_change_policy, resumed_states
from pricewalk.operators.demand import (
    PRODUCT_KEYS,
    IS_USABLE_DAY,
    collect_days_expr,
    build_daily_series,
)
from pricewalk.operators.fitting import IS_FITTED, fit_lines
from pricewalk.operators.frames import aggregate, first_per_key, unpack_struct
from pricewalk.operators.repricing import explode_path_steps
from pricewalk.operators.sales import read_named_sales
from pricewalk.sources.schemas import DAILY_DEMAND, FROZEN_CURVES, LIVE_PATH, LIVE_WALKS
from pricewalk.sources.warehouse import Warehouse, WarehouseError
from pricewalk.streaming.batches import Inbox, start_foreach_batch


def freeze_curves(
    warehouse: Warehouse, run_date: date, config: PricingConfig = DEFAULT_CONFIG
) -> None:
    """Write a run date's candidate curves only once, as they must not change during live walks."""
    fits_df = fit_lines(
        build_daily_series(read_named_sales(warehouse, config.window(run_date))), config
    )
    grids_df = unpack_struct(
        fits_df.filter(IS_FITTED), struct(curves=priced_curves(config))
    )
    table = warehouse.table(FROZEN_CURVES)
    curves_df = grids_df.filter("size(curves) > 0")
    with warehouse.run(f"repricing-{run_date}", "freeze_curves") as run:
        run.once(
            "freeze", lambda: table.replace_partition("run_date", run_date, curves_df)
        )


def advance_walks(
    daily: DataFrame, curves_df: DataFrame, walks_df: DataFrame, config: PricingConfig
) -> DataFrame:
    """Return each product's ``days`` since its last processed date, and the ``states`` after each.

    Days are deduplicated first. Products without curves or new days are omitted.
    """
    deduplicated_df = first_per_key(
        daily.filter(IS_USABLE_DAY), DAILY_DEMAND.key, ["sales_amount", "price"]
    )
    series_df = aggregate(
        deduplicated_df, PRODUCT_KEYS, f"{collect_days_expr(IS_USABLE_DAY)} AS days"
    )
    joined_df = series_df.join(curves_df, "product_name").join(
        walks_df, list(LIVE_WALKS.key), "left"
    )
    new_days_col = expr(
        "filter(days, day -> last_date IS NULL OR day.sale_date > last_date)"
    )
    states_expr = resumed_states(demand_change_policy(config.threshold), "reached")
    pending_df = joined_df.withColumn("days", new_days_col).filter("size(days) > 0")
    return pending_df.selectExpr(*LIVE_WALKS.key, "days", f"{states_expr} AS states")


def _advance_walks_batch(
    run_date: date,
    config: PricingConfig,
    warehouse: Warehouse,
    daily: DataFrame,
    run_id: str,
) -> None:
    with warehouse.run(run_id, "walk_batch", LIVE_WALKS, LIVE_PATH) as run:
        walks_table = warehouse.table(LIVE_WALKS)
        curves_df = warehouse.table(FROZEN_CURVES).read([run_date])
        new_steps_df = run.decide(
            "walk",
            lambda: advance_walks(
                daily, curves_df, walks_table.read([run_date]), config
            ),
        )
        run.append(
            "path",
            warehouse.table(LIVE_PATH),
            explode_path_steps(new_steps_df, "states", LIVE_WALKS.key),
        )

        def merge_walk_states() -> DataFrame:
            updated_df = new_steps_df.selectExpr(
                *LIVE_WALKS.key,
                "element_at(days, -1).sale_date AS last_date",
                "element_at(states, -1) AS reached",
            )
            unchanged_df = walks_table.read([run_date]).join(
                updated_df, "product_name", "left_anti"
            )
            return unchanged_df.unionByName(updated_df)

        run.rewrite("advance", walks_table, [run_date], merge_walk_states)


def reprice_live(
    warehouse: Warehouse,
    inbox: Inbox,
    run_date: date,
    config: PricingConfig = DEFAULT_CONFIG,
) -> StreamingQuery:
    """Reprice closed days as they arrive, appending one price path row per product and day.

    Uses the curves that :func:`freeze_curves` stored for ``run_date``. Days on or before a
    product's last processed date are ignored.
    """
    with warehouse.run(f"repricing-{run_date}", "freeze_curves") as run:
        if not run.is_done("freeze"):
            raise WarehouseError(f"no curves have been frozen for {run_date}")
    daily_df = inbox.rows(warehouse.spark, DAILY_DEMAND)
    job = partial(_advance_walks_batch, run_date, config)
    return start_foreach_batch(daily_df, warehouse, inbox, f"repricing-{run_date}", job)

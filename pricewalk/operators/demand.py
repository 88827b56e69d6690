"""Aggregate sales to daily demand, and daily demand to one row per series.

A series is identified by ``keys``, such as a product, a product and store, or a product and window.
Sales are first summed per day, with map-side partial aggregation. After that, even the best seller
has only one row per date, so downstream steps are not skewed by hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pricewalk.config import PricingConfig
from pricewalk.functions.least_squares import moments
from pricewalk.functions.measures import REVENUE, SALES_AMOUNT
from pricewalk.functions.split import split_bucket
from pricewalk.operators.frames import aggregate
from pricewalk.sources.sizes import get_shuffle_partitions

PRODUCT_KEYS = ("product_name",)

# Days with a zero or null sales amount have no price and are excluded from fits and price walks.
IS_USABLE_DAY = "price IS NOT NULL"

# Intermediate array and moment columns, which are not needed once a series is priced.
SERIES_DETAIL_COLUMNS = ("days", "usable", "training_days", "training")

_DAILY_PRICE = "try_divide(revenue, sales_amount) AS price"

_MEASURE_EXPRS = {"revenue": REVENUE, "sales_amount": SALES_AMOUNT}

# At this ratio of subtracted amount to remaining sum, cancellation loses 6 of 53 bits of precision.
_MAX_CANCELLATION_RATIO = 64


def daily_demand(sales: DataFrame, keys: Sequence[str] = PRODUCT_KEYS) -> DataFrame:
    """Aggregate sales to daily ``n_sales``, ``revenue``, ``sales_amount`` and ``price``.

    The price is weighted by sales amount. Days without sales produce no row, and sales with a null
    product name or date are dropped.
    """
    return aggregate(
        sales.filter("product_name IS NOT NULL AND sale_date IS NOT NULL"),
        [*keys, "sale_date"],
        "count(*) AS n_sales",
        f"sum({REVENUE}) AS revenue",
        f"sum({SALES_AMOUNT}) AS sales_amount",
    ).selectExpr("*", _DAILY_PRICE)


def merge_daily_aggregates(
    partial_aggs: DataFrame, keys: Sequence[str] = PRODUCT_KEYS
) -> DataFrame:
    """Merge partial daily aggregates of disjoint sales into one row per series and day."""
    sum_exprs = (
        f"sum({column}) AS {column}"
        for column in ("n_sales", "revenue", "sales_amount")
    )
    return aggregate(partial_aggs, [*keys, "sale_date"], *sum_exprs).selectExpr(
        "*", _DAILY_PRICE
    )


def compute_daily_deltas(changes: DataFrame) -> DataFrame:
    """Aggregate added (``sign`` 1) and retracted (-1) sales to deltas per product name and day.

    ``revenue_lost`` and ``sales_amount_lost`` sum the absolute values of the retractions.
    """
    return aggregate(
        changes.filter("product_name IS NOT NULL AND sale_date IS NOT NULL"),
        [*PRODUCT_KEYS, "sale_date"],
        "sum(sign) AS n_sales",
        *(f"sum(sign * {expr}) AS {name}" for name, expr in _MEASURE_EXPRS.items()),
        *(
            f"sum(IF(sign < 0, abs({expr}), NULL)) AS {name}_lost"
            for name, expr in _MEASURE_EXPRS.items()
        ),
    )


def apply_daily_deltas(daily: DataFrame, deltas: DataFrame) -> DataFrame:
    """Apply deltas from :func:`compute_daily_deltas` and drop days left without sales.

    ``is_doubtful`` flags days where a sum has almost entirely cancelled out. The result may be
    rounding error, or a zero that should be null, so the day must be recomputed from its sales.
    """
    totals = aggregate(
        daily.unionByName(deltas, allowMissingColumns=True),
        [*PRODUCT_KEYS, "sale_date"],
        *(f"sum({name}) AS {name}" for name in ("n_sales", *_MEASURE_EXPRS)),
        *(f"sum({name}_lost) AS {name}_lost" for name in _MEASURE_EXPRS),
    )
    has_cancellation = " OR ".join(
        f"abs({name}) * {_MAX_CANCELLATION_RATIO} <= {name}_lost"
        for name in _MEASURE_EXPRS
    )
    return totals.filter("n_sales != 0").selectExpr(
        *PRODUCT_KEYS,
        "sale_date",
        "n_sales",
        *_MEASURE_EXPRS,
        _DAILY_PRICE,
        f"(n_sales < 0 OR {has_cancellation}) IS TRUE AS is_doubtful",
    )


def repartition_by_series(
    daily: DataFrame, keys: Sequence[str] = PRODUCT_KEYS
) -> DataFrame:
    """Repartition by the series keys and sort each partition by series and date.

    Later grouping by these keys, or a superset of them, needs no shuffle, so days can be exploded
    into several windows or scenarios without shuffling the copies. The partition count is explicit
    because fitting costs far more per byte than AQE partition coalescing assumes.
    """
    repartitioned = daily.repartition(get_shuffle_partitions(daily), *keys)
    return repartitioned.sortWithinPartitions(*keys, "sale_date")


def build_daily_series(
    sales: DataFrame, keys: Sequence[str] = PRODUCT_KEYS
) -> DataFrame:
    """Aggregate sales with product names to daily demand and repartition the result by series."""
    return repartition_by_series(daily_demand(sales, keys), keys)


def moments_agg_expr(condition: str) -> str:
    """Build SQL for the moments of price (x) and demand (y) over days matching ``condition``."""
    return moments("price", "sales_amount", condition)


def collect_days_expr(condition: str) -> str:
    """Build SQL to collect days matching ``condition`` into a date-sorted array, one per date."""
    day_struct = "struct(sale_date, price, sales_amount AS demand)"
    return f"sort_array(collect_list({day_struct}) FILTER (WHERE {condition}))"


def aggregate_demand_series(
    daily: DataFrame, keys: Sequence[str] = PRODUCT_KEYS, *extra_aggs: str
) -> DataFrame:
    """Return one row per series, with ``extra_aggs`` and the following aggregates:

    - ``n_sales`` and ``n_sale_days``: the total counts of sales and days.
    - ``n_days``, ``days`` and ``usable``: the count, array and moments of the usable days.
    """
    return aggregate(
        daily,
        keys,
        "sum(n_sales) AS n_sales",
        "int(count(*)) AS n_sale_days",
        "int(count(price)) AS n_days",
        f"{collect_days_expr(IS_USABLE_DAY)} AS days",
        f"{moments_agg_expr(IS_USABLE_DAY)} AS usable",
        *extra_aggs,
    )


def with_train_test_split(
    daily: DataFrame, config: PricingConfig, seed_column: str | None = None
) -> DataFrame:
    """Add each day's ``bucket`` and ``is_train``; ``seed_column`` overrides the configured seed."""
    bucket = split_bucket(seed_column or str(config.split_seed))
    return daily.selectExpr("*", f"{bucket} AS bucket").selectExpr(
        "*", f"bucket < {config.train_percent} AS is_train"
    )


def aggregate_split_series(
    split_daily: DataFrame, keys: Sequence[str] = PRODUCT_KEYS, *extra_aggs: str
) -> DataFrame:
    """Extend :func:`aggregate_demand_series` with ``training_days`` and ``training`` moments.

    A Poisson model cannot fit negative amounts, so days of net returns are excluded from training.
    """
    train_filter = f"is_train AND {IS_USABLE_DAY} AND sales_amount > 0"
    train_aggs = (
        f"{collect_days_expr(train_filter)} AS training_days",
        f"{moments_agg_expr(train_filter)} AS training",
    )
    return aggregate_demand_series(split_daily, keys, *train_aggs, *extra_aggs)


def profile_series(daily: DataFrame, keys: Sequence[str] = PRODUCT_KEYS) -> DataFrame:
    """Summarise the length, date range, price range and demand of each series."""
    usable_filter = f"FILTER (WHERE {IS_USABLE_DAY})"
    return aggregate(
        daily,
        keys,
        "int(count(*)) AS n_sale_days",
        "int(count(price)) AS n_days",
        f"min(sale_date) {usable_filter} AS first_date",
        f"max(sale_date) {usable_filter} AS last_date",
        "min(price) AS min_price",
        "max(price) AS max_price",
        "max(price) - min(price) AS price_span",
        f"min_by(sales_amount, sale_date) {usable_filter} AS first_demand",
        f"avg(sales_amount) {usable_filter} AS mean_demand",
    )


def build_demand_steps(
    daily: DataFrame, keys: Sequence[str] = PRODUCT_KEYS
) -> DataFrame:
    """Return usable days as price walk steps, with index ``t``, demand and initial demand."""
    window_spec = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY sale_date)"
    return daily.filter(IS_USABLE_DAY).selectExpr(
        *keys,
        "sale_date",
        f"row_number() {window_spec} - 1 AS t",
        "sales_amount AS demand",
        f"first(sales_amount) {window_spec} AS first_demand",
    )

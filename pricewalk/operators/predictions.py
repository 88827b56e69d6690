"""Operators for the history of recommended prices."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricewalk.functions.numeric import is_finite
from pricewalk.operators.frames import aggregate, last_per_key
from pricewalk.operators.joins import as_of_join, find_hot_keys, sample_key_counts
from pricewalk.operators.numbering import number_rows
from pricewalk.operators.ranking import SALES_RANK_ORDER
from pricewalk.operators.sales import select_product_names, with_product_names
from pricewalk.sources.schemas import PREDICTIONS

_IS_COMPLETE = (
    f"product_name IS NOT NULL AND run_date IS NOT NULL AND {is_finite('price')}"
)


def to_predictions(prices: DataFrame, max_id: int) -> DataFrame:
    """Assign stored prices a sequential ``pph_id`` after ``max_id``, by run date and sales rank."""
    return number_rows(prices, ["run_date", *SALES_RANK_ORDER], "pph_id", max_id)


def get_latest_predictions(predictions: DataFrame) -> DataFrame:
    """Return the latest complete prediction per product name, using the last stored for reruns."""
    return last_per_key(
        predictions.filter(_IS_COMPLETE), ["product_name"], ["run_date", "pph_id"]
    )


def get_latest_predictions_per_run(predictions: DataFrame) -> DataFrame:
    """Return the last stored complete prediction for each product name and run date."""
    return last_per_key(
        predictions.filter(_IS_COMPLETE), ["product_name", "run_date"], ["pph_id"]
    )


def deduplicate_predictions(predictions: DataFrame) -> DataFrame:
    """Keep the last stored row per run date and name, regardless of price, and add ``n_copies``.

    Rows with a null run date or product name are never treated as duplicates.
    """
    null_key_id = "IF(run_date IS NULL OR product_name IS NULL, pph_id, NULL) AS apart"
    return aggregate(
        predictions,
        ["run_date", "product_name", null_key_id],
        "max(pph_id) AS pph_id",
        "max_by(price, pph_id) AS price",
        "count(*) AS n_copies",
    ).selectExpr(*PREDICTIONS.columns, "n_copies")


def compute_price_changes(predictions: DataFrame) -> DataFrame:
    """Compare each price with the product's previous one, using the latest prediction per run."""
    product_window = "OVER (PARTITION BY product_name ORDER BY run_date)"
    relative_change = "try_divide(price - previous_price, abs(previous_price))"
    return (
        get_latest_predictions_per_run(predictions)
        .selectExpr("product_name", "run_date", "double(price) AS price")
        .selectExpr(
            "*",
            f"lag(run_date) {product_window} AS previous_date",
            f"lag(price) {product_window} AS previous_price",
        )
        .selectExpr("*", f"{relative_change} AS relative_change")
    )


def summarise_sales_per_prediction(
    sales: DataFrame, products: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Summarise the prices charged while each prediction was the latest for its product name."""
    valid_sales = sales.filter(f"sale_date IS NOT NULL AND {is_finite('price')}")
    sampled_id_counts = sample_key_counts(valid_sales, "product_id", "ph_id").join(
        select_product_names(products), "product_id"
    )
    sampled_name_counts = aggregate(
        sampled_id_counts, ["product_name"], "sum(n_probed) AS n_probed"
    )
    counts = aggregate(
        with_product_names(valid_sales, products),
        ["product_name", "sale_date", "price"],
        "count(*) AS n",
    )
    joined = as_of_join(
        counts,
        get_latest_predictions_per_run(predictions),
        key="product_name",
        times=("sale_date", "run_date"),
        row_id="sale_date, price",
        hot=find_hot_keys(sampled_name_counts, "product_name"),
    )
    recommended_price = "version.price AS recommended_price"
    return aggregate(
        joined,
        ["version.pph_id", "product_name", "version.run_date", recommended_price],
        "sum(fact.n) AS n_sales",
        "sum(IF(fact.price > version.price, fact.n, 0)) AS n_above",
        "sum(double(fact.price) * fact.n) / sum(fact.n) AS mean_price",
        "max(fact.sale_date) AS last_date",
    )

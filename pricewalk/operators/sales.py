"""Read and filter sales records, and enrich them with product columns and measures."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from pricewalk.config import DateRange
from pricewalk.functions.measures import REVENUE, SALES_AMOUNT
from pricewalk.functions.sql import is_in
from pricewalk.operators.joins import join_dimension
from pricewalk.sources.schemas import PRODUCTS, SALES
from pricewalk.sources.snapshot import TableSource


def with_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Join product columns to sales; sales without a matching product are dropped."""
    return join_dimension(sales, products, "product_id", row_id="ph_id")


def select_product_names(products: DataFrame) -> DataFrame:
    """Return the id and name of products with a non-null name, as only those can be priced."""
    return products.filter("product_name IS NOT NULL").selectExpr(
        "product_id", "product_name"
    )


def with_product_names(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``product_name``; sales without a named product are dropped."""
    return with_products(sales, select_product_names(products))


def read_named_sales(source: TableSource, *date_ranges: DateRange) -> DataFrame:
    """Read sales with ``product_name``, filtered to ``date_ranges`` if any are given."""
    sales = source.read_sales(*date_ranges) if date_ranges else source.read(SALES)
    return with_product_names(sales, source.read(PRODUCTS))


def read_product_sales(
    source: TableSource, names: Iterable[str], date_range: DateRange
) -> DataFrame:
    """Read sales in ``date_range`` for all products whose name exactly matches one of ``names``."""
    products = source.read(PRODUCTS).filter(is_in("product_name", names))
    return with_product_names(source.read_sales(date_range), products)


def filter_products_by_name(products: DataFrame, df: DataFrame) -> DataFrame:
    """Keep products whose name appears in ``df``, tolerating skew when many ids share a name."""
    names = df.selectExpr("product_name").distinct()
    return join_dimension(products, names, "product_name", row_id="product_id")


def with_measures(sales: DataFrame) -> DataFrame:
    """Add each sale's ``sales_amount`` and ``revenue``."""
    return sales.selectExpr(
        "*", f"{SALES_AMOUNT} AS sales_amount", f"{REVENUE} AS revenue"
    )

"""Helpers for applying SQL expressions to DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def aggregate(df: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by ``keys``; keys and aggregates are SQL expressions with optional aliases."""
    return df.groupBy(*map(expr, keys)).agg(*map(expr, agg_exprs))


def unpack_struct(df: DataFrame, struct_expr: str) -> DataFrame:
    """Add the fields of an expensive struct expression as columns; a null struct yields nulls.

    A generator evaluates the struct once per row. With a plain projection, Spark would duplicate
    the expression in every downstream filter on one of its fields.
    """
    return df.selectExpr("*", f"inline(array({struct_expr}))")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``."""
    return _deduplicate_by_key(df, keys, order_by, "min_by")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by``."""
    return _deduplicate_by_key(df, keys, order_by, "max_by")


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    """Deduplicate with an aggregate, so each task shuffles one row per key regardless of skew."""
    columns = df.columns
    value_columns = ", ".join(column for column in columns if column not in keys)
    agg_expr = (
        f"{agg_func}(struct({value_columns}), struct({', '.join(order_by)})) AS chosen"
    )
    return aggregate(df, keys, agg_expr).selectExpr(
        *(column if column in keys else f"chosen.{column}" for column in columns)
    )

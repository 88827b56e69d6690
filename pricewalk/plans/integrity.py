"""Pre-load data quality checks for primary keys, foreign keys, columns and CSV column types."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from pricewalk.functions.sql import literal
from pricewalk.operators.constraints import (
    profile_columns,
    find_key_violations,
    find_foreign_key_violations,
)
from pricewalk.operators.csv_lines import infer_types
from pricewalk.sources.schemas import (
    CATEGORIES,
    NULL_LINK_SENTINEL,
    PREDICTIONS,
    PRODUCT_FEED,
    PRODUCTS,
    SALES,
    SALES_FEED,
    SALES_LINES,
    TableSpec,
)
from pricewalk.sources.snapshot import Snapshot

# The sales columns used to compute product prices.
_PRICING_INPUTS = ("sale_date", "price", "sales_qty_base", "sales_qty", "product_id")


def _union_table_findings(findings: Iterable[tuple[TableSpec, DataFrame]]) -> DataFrame:
    labelled = (
        df.selectExpr(f"{literal(spec.name)} AS table_name", "*")
        for spec, df in findings
    )
    return reduce(DataFrame.unionByName, labelled)


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null, duplicate and already loaded keys in the feeds, and duplicate predictions."""
    read = Snapshot(spark, data_dir).read

    def check_feed_keys(
        feed: TableSpec, target: TableSpec
    ) -> tuple[TableSpec, DataFrame]:
        feed_keys = read(feed).selectExpr(*feed.key, *target.key).distinct()
        return feed, find_key_violations(feed_keys, target.key, read(target))

    prediction_findings = PREDICTIONS, find_key_violations(
        read(PREDICTIONS), ["run_date", "product_name"]
    )
    return _union_table_findings(
        [
            check_feed_keys(SALES_FEED, SALES),
            check_feed_keys(PRODUCT_FEED, PRODUCTS),
            prediction_findings,
        ]
    )


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find references to missing products and categories in the stored tables and feeds."""
    read = Snapshot(spark, data_dir).read
    foreign_key_findings = [
        (spec, find_foreign_key_violations(read(spec), column, read(target), column))
        for spec in (SALES, SALES_FEED, PRODUCTS, PRODUCT_FEED, PREDICTIONS)
        for column, target in spec.links.items()
    ]
    categories = read(CATEGORIES)
    hierarchy_violations = find_foreign_key_violations(
        categories.filter(f"child != {literal(NULL_LINK_SENTINEL)}"),
        "child",
        categories,
        "parent",
    )
    return _union_table_findings(
        [*foreign_key_findings, (CATEGORIES, hierarchy_violations)]
    )


def column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count length violations and missing values in length-limited and pricing input columns."""
    read = Snapshot(spark, data_dir).read
    string_columns = [
        (spec, list(spec.max_lengths)) for spec in (CATEGORIES, PRODUCTS, PRODUCT_FEED)
    ]
    pricing_columns = [(spec, _PRICING_INPUTS) for spec in (SALES, SALES_FEED)]
    return _union_table_findings(
        (spec, profile_columns(read(spec), spec, columns))
        for spec, columns in string_columns + pricing_columns
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each sales CSV file to detect schema drift."""
    return infer_types(Snapshot(spark, data_dir).read(SALES_LINES))

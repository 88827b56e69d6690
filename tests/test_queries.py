"""Tests for catalog queries against their DuckDB reference SQL."""

from importlib import import_module

import pytest

from pricewalk.plans.catalog import QUERIES
from tests.building import settings
from tests.comparison import assert_same_rows, run_sql
from tests.odd_rows import write_empty_snapshot


def sql_of(name):
    return getattr(import_module(f"{QUERIES[name].__module__}_sql"), name.upper(), None)


def assert_matches_sql(spark, name, data_dir):
    expected = run_sql(sql_of(name), str(data_dir))
    assert_same_rows(QUERIES[name](spark, str(data_dir)), expected)
    return expected


def test_only_estimates_and_text_reports_lack_reference_sql():
    assert {name for name in QUERIES if not sql_of(name)} == {
        "approx_distinct_products",
        "approx_price_quantiles",
        "demand_forecast_model",
        "fit_report",
        "glm_fit_mllib",
        "price_bootstrap_interval",
    }


@pytest.mark.parametrize("name", list(filter(sql_of, QUERIES)))
def test_query_matches_sql_on_edge_cases(spark, odd_dir, name):
    assert assert_matches_sql(spark, name, odd_dir).num_rows > 0


@pytest.mark.parametrize("name", ["catalog_prices", "catalog_prices_glm", "price_path"])
def test_query_matches_sql_on_larger_snapshot(spark, data_root, name):
    assert_matches_sql(spark, name, data_root / "sf0.01")


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "category_sales",
        "cluster_pooled_prices",
        "csv_type_inference",
        "geo_cluster_prices",
        "ingest_quarantine",
        "sales_preview",
        "sales_vs_recommended",
        "schema_bootstrap",
        "top_product_sales",
    ],
)
def test_query_matches_sql_with_auto_broadcast_disabled(spark, odd_dir, name):
    assert_matches_sql(spark, name, odd_dir)


@pytest.mark.parametrize(
    "name", ["category_paths", "csv_type_inference", "weekly_prices_glm"]
)
def test_query_matches_sql_with_non_default_session_config(spark, odd_dir, name):
    conf_overrides = {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
    }
    with settings(spark, conf_overrides):
        assert_matches_sql(spark, name, odd_dir)


@pytest.mark.parametrize(
    "name",
    [
        "column_check",
        "create_insert",
        "glm_fit_pooled",
        "pricing_coverage",
        "weekly_pricing_run",
    ],
)
def test_query_matches_sql_on_empty_tables(spark, tmp_path, name):
    assert_matches_sql(spark, name, write_empty_snapshot(tmp_path))

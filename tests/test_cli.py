"""End-to-end tests for the command-line interface."""

import pytest

from pricewalk.cli import main
from pricewalk.plans.catalog import QUERIES
from pricewalk.plans.predictions_sql import WEEKLY_PRICING_RUN
from pricewalk.plans.sales_sql import TOP_PRODUCTS
from pricewalk.sources.schemas import PRODUCT_FEED, PRODUCTS, SALES, SALES_FEED
from tests.building import product, values
from tests.comparison import assert_same_rows, run_sql


def test_export_from_missing_warehouse_fails_without_writing_output(spark, tmp_path):
    with pytest.raises(SystemExit, match="no table price_prediction_history"):
        main(["export", f"{tmp_path}/nowhere", f"{tmp_path}/out"])
    assert not (tmp_path / "out").exists()


def test_query_result_can_be_saved(spark, odd_dir, tmp_path):
    main(["--save", f"{tmp_path}/top", "query", "top_products", odd_dir])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/top"), run_sql(TOP_PRODUCTS, odd_dir)
    )


def test_list_queries_prints_one_line_per_query(capsys):
    main(["list-queries"])
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)


def test_job_that_modifies_tables_requires_run_id(capsys):
    with pytest.raises(SystemExit):
        main(["load-sales", "tables", "feed"])
    assert "--run-id" in capsys.readouterr().err

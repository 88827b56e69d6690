"""Tests for daily demand aggregation and product ranking."""

from math import inf, nan

from pricewalk.operators.demand import merge_daily_aggregates, daily_demand
from pricewalk.operators.ranking import select_top_products, count_sales_per_name
from pricewalk.operators.sales import read_product_sales, with_product_names
from pricewalk.plans.defaults import WINDOW
from pricewalk.plans.sales import sales_preview
from pricewalk.sources.schemas import PRODUCTS, SALES
from tests.building import write_parquet_file, fill, make_df, product, make_sale, values
from tests.comparison import assert_same_rows
from tests.odd_rows import EDGE_CASE_NAMES

MEASURES = ("n_sales", "revenue", "sales_amount", "price")


def compute_daily_demand(spark, sales):
    products_df = make_df(
        spark, PRODUCTS, [product(1, "tea"), product(2, "tea"), product(3, None)]
    )
    return daily_demand(with_product_names(make_df(spark, SALES, sales), products_df))


def test_daily_demand_groups_by_product_name_with_amount_weighted_price(spark):
    sales = [
        make_sale(1, 1, price=10.0, base=0.5, qty=2),
        make_sale(2, 2, price=20.0, qty=3),
    ]
    assert values(compute_daily_demand(spark, sales), *MEASURES) == [
        (2, 70.0, 4.0, 17.5)
    ]


def test_sales_without_date_name_or_known_product_are_dropped(spark):
    assert compute_daily_demand(
        spark,
        [make_sale(1, on=None), make_sale(2, 3), make_sale(3, 99), make_sale(4, None)],
    ).isEmpty()


def test_sale_without_a_finite_price_adds_amount_only(spark):
    sales = [
        make_sale(1, price=12.0),
        make_sale(2, price=nan),
        make_sale(3, price=None),
        make_sale(4, base=inf),
    ]
    assert values(compute_daily_demand(spark, sales), *MEASURES) == [
        (4, 12.0, 3.0, 4.0)
    ]


def test_daily_price_is_null_when_returns_offset_sales(spark):
    sales = [make_sale(1, price=10.0), make_sale(2, price=8.0, qty=-1)]
    assert values(compute_daily_demand(spark, sales), *MEASURES) == [
        (2, 2.0, 0.0, None)
    ]


def test_merged_partial_aggregates_match_full_aggregation(spark):
    sales = [
        make_sale(n, on=n % 3, price=[None, 5.0, 7.5, 9.0][n % 4], qty=n - 4)
        for n in range(12)
    ]
    partials_df = compute_daily_demand(spark, sales[:5]).union(
        compute_daily_demand(spark, sales[5:])
    )
    assert_same_rows(
        merge_daily_aggregates(partials_df), compute_daily_demand(spark, sales)
    )


def test_names_are_matched_literally(warehouse):
    fill(
        warehouse,
        PRODUCTS,
        [product(n, name) for n, name in enumerate(EDGE_CASE_NAMES)],
    )
    fill(warehouse, SALES, [make_sale(n, n) for n in range(len(EDGE_CASE_NAMES))])
    matched_df = read_product_sales(warehouse, EDGE_CASE_NAMES[::2], WINDOW)
    assert values(matched_df, "product_name") == sorted(EDGE_CASE_NAMES[::2])


def test_ranking_counts_rows_and_breaks_ties_by_code_point(spark):
    names = ["bulk", "\U0001f34b", "\uffee", "Z"]
    products_df = make_df(
        spark, PRODUCTS, [product(n, name) for n, name in enumerate(names)]
    )
    sales_df = make_df(
        spark,
        SALES,
        [make_sale(0, 0, qty=500), *(make_sale(n, 1 + n % 3) for n in range(1, 7))],
    )
    top_products_df = select_top_products(
        count_sales_per_name(sales_df, products_df), 3
    )
    assert values(top_products_df, "sales_rank", "product_name") == list(
        enumerate(names[:0:-1], 1)
    )


def test_preview_skips_any_number_of_sales_without_matching_product(
    spark, tmp_path, as_if_large
):
    sales = [make_sale(n, 1 if n == 3 or n > 400 else 99) for n in range(500)]
    write_parquet_file(tmp_path / f"{SALES.name}.parquet", SALES, sales)
    write_parquet_file(
        tmp_path / f"{PRODUCTS.name}.parquet", PRODUCTS, [product(1, "tea")]
    )
    assert values(sales_preview(spark, str(tmp_path), 2), "ph_id") == [3, 401]

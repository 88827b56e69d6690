"""Tests for catalog queries on small tables with hand-computed expected results."""

import hashlib
from itertools import count, cycle
from math import inf, nan

import pytest
from pytest import approx

from pricewalk.config import DEFAULT_CONFIG, Method
from pricewalk.operators.repricing import select_best_curve_per_day
from pricewalk.plans.catalog import QUERIES
from pricewalk.sources import schemas
from tests.building import (
    EIGHT_DAY_SERIES,
    collect_by_name,
    day,
    write_parquet_file,
    make_file_lines,
    make_feed_message,
    node,
    make_prediction,
    product,
    make_sale,
    values,
)

TABLES = {
    "sales": schemas.SALES,
    "products": schemas.PRODUCTS,
    "categories": schemas.CATEGORIES,
    "predictions": schemas.PREDICTIONS,
    "feed": schemas.SALES_FEED,
    "product_feed": schemas.PRODUCT_FEED,
    "lines": schemas.SALES_LINES,
}
PRODUCT_NAMES = ["tea", "rice", "salt", "oil", "jam", "egg", "fig"]
RISING_DEMAND_SERIES = [(8, 40), (10, 50), (12, 70)]

_SALE_IDS = count(1000)


@pytest.fixture
def ask(spark, tmp_path):
    """Add rows to a snapshot and run a query on it. Products default to ``PRODUCT_NAMES``."""

    def run_query(query_name, *args, **tables):
        if not any(tmp_path.iterdir()):
            tables.setdefault(
                "products", [product(n, name) for n, name in enumerate(PRODUCT_NAMES)]
            )
        for table, spec in TABLES.items():
            write_parquet_file(
                tmp_path / f"{spec.name}.parquet", spec, tables.get(table, [])
            )
        return QUERIES[query_name](spark, str(tmp_path), *args)

    return run_query


def line(*prices, intercept=100):
    """Return (price, demand) pairs on ``intercept - 5 * price``; the optimal price is ``intercept / 10``."""
    return [(price, intercept - 5 * price) for price in prices]


def make_product_sales(name, series, day_offsets=None, **overrides):
    return [
        make_sale(
            next(_SALE_IDS),
            PRODUCT_NAMES.index(name),
            offset,
            price,
            amount,
            **overrides,
        )
        for offset, (price, amount) in zip(day_offsets or count(), series)
    ]


def split(name, seed=42):
    """Return the window's train and test day offsets for a product."""
    hash_keys = (f"{seed}|{name}|{day(offset)}".encode() for offset in range(35))
    buckets = [int(hashlib.md5(key).hexdigest()[:8], 16) % 100 for key in hash_keys]
    return [
        [offset for offset in range(35) if (buckets[offset] < 70) == is_train]
        for is_train in (True, False)
    ]


def make_train_test_sales(name, test_series, unit=1):
    train_days, test_days = split(name)
    train_series = cycle(
        (unit * price, amount) for price, amount in line(8, 9, 10, 11, 12)
    )
    return make_product_sales(name, train_series, train_days[:10]) + make_product_sales(
        name, test_series, test_days
    )


def collect_all_columns(df):
    return values(df, *df.columns)


def test_holdout_r2_is_null_for_constant_demand_and_metrics_include_returns(ask):
    sales = make_train_test_sales("tea", [(10, 53)] * 2) + make_train_test_sales(
        "salt", []
    )
    sales += make_train_test_sales("rice", [(10, 52), (12, -2)])
    metrics_df = ask("holdout_metrics", sales=sales).filter("model = 'least_squares'")
    assert values(metrics_df, "product_name", "n_test", "mse", "r2") == [
        ("rice", 2, approx((2**2 + 42**2) / 2), approx(1 - 884 / 27**2)),
        ("tea", 2, approx(9), None),
    ]


def test_selects_smallest_penalty_when_errors_are_within_tolerance(ask):
    # A flatter line predicts the test day better, but the gain is negligible with prices in millions.
    sales = make_train_test_sales("tea", [(12e6, 50)], unit=1e6)
    penalties_df = ask(
        "glm_penalty_search", sales=sales + make_train_test_sales("rice", [(12, 50)])
    )
    assert values(penalties_df, "product_name", "n_fits", "best_penalty") == [
        ("rice", 5, 30),
        ("tea", 5, 0.003),
    ]


def test_backtest_predicts_the_next_week_without_clamping(ask):
    result_df = ask(
        "rolling_backtest",
        sales=make_product_sales("tea", [*line(8, 10, 12), (30, 2)], [0, 1, 6, 7]),
    )
    assert collect_all_columns(result_df) == [(day(-28), 1, 1, approx(52), approx(48))]


def test_saved_model_scores_only_valid_days_after_window_for_fitted_products(ask):
    tea = make_product_sales(
        "tea", [*line(8, 10, 12), (30, 2), (9, 0)], [0, 1, 34, 35, 36]
    )
    scored_df = ask(
        "saved_model_scoring",
        sales=tea + make_product_sales("rice", line(8, 10, 12), [0, 1, 35]),
    )
    assert collect_all_columns(scored_df) == [
        ("tea", day(35), 30, 2, approx(-50), approx(52))
    ]


def test_split_stability_counts_priced_seeds_and_interpolates_median(ask):
    rice_days = sorted(set(split("rice", 1)[0]) - set(split("rice", 2)[0]))[:3]
    sales = make_product_sales("tea", EIGHT_DAY_SERIES * 3) + make_product_sales(
        "rice", line(8, 10, 12), rice_days
    )
    rows = collect_by_name(ask("glm_split_stability", [1, 2], sales=sales))
    assert (rows["tea"].n_priced, rows["rice"].n_priced) == (2, 1)
    assert rows["tea"].min_price < rows["tea"].max_price
    assert rows["tea"].median_price == approx(
        (rows["tea"].min_price + rows["tea"].max_price) / 2
    )


def test_each_store_is_priced_from_its_own_sales(ask):
    by_store = {
        1: line(8, 10, 12),
        2: line(8, 9, 11, intercept=120),
        3: line(8, 9),
        None: RISING_DEMAND_SERIES,
    }
    sales = [
        s
        for n, series in by_store.items()
        for s in make_product_sales("tea", series, store_location_id=n)
    ]
    prices_df = ask("store_prices", sales=sales)
    assert values(prices_df, "store_location_id", "price") == [
        (1, approx(10)),
        (2, approx(12)),
    ]


def test_region_falls_back_to_chain_price_including_null_region_sales(ask):
    # Aggregated tea sales lie on the demand curve 240 - 10 * price.
    sales = make_product_sales("tea", line(8, 10, 12), store_location_geo_clust=1)
    sales += make_product_sales("tea", line(8, 10, 12, intercept=140))
    sales += make_product_sales("tea", [(14, 100)], [3], store_location_geo_clust=2)
    sales += make_product_sales(
        "salt", RISING_DEMAND_SERIES, store_location_geo_clust=1
    )
    assert collect_all_columns(ask("geo_cluster_prices", sales=sales)) == [
        ("salt", 1, 3, None, None, None, "none"),
        ("tea", 1, 3, approx(10), approx(12), approx(10), "local"),
        ("tea", 2, 1, None, approx(12), approx(12), "chain"),
    ]


def test_sparse_product_uses_elasticity_of_most_frequent_cluster_with_lowest_id(ask):
    sales = make_product_sales("tea", line(8, 12), product_cluster_id=1)
    sales += [
        s
        for n in (2, 1, None, None)
        for s in make_product_sales("rice", [(7, 1)], product_cluster_id=n)
    ]
    sales += make_product_sales(
        "salt", [(3, 1), (3, 2)], product_cluster_id=3
    ) + make_product_sales("oil", line(8, 12))
    assert collect_all_columns(ask("cluster_pooled_prices", sales=sales)) == [
        ("rice", 1, 7, approx(-1), approx(7)),
        ("salt", 3, 3, None, None),
        ("tea", 1, 10, approx(-1), approx(10)),
    ]


def test_late_sales_repricing_includes_products_with_unchanged_price(ask):
    tea, rice, salt = (
        make_product_sales(name, line(8, 10, 12)) for name in PRODUCT_NAMES[:3]
    )
    late_sales = [
        tea[2],
        *make_product_sales("rice", [(9, None)]),
        salt[0],
        *make_product_sales("salt", [(1, 1)], [35]),
    ]
    feed = [make_feed_message(n, row) for n, row in enumerate(late_sales)]
    assert collect_all_columns(
        ask("late_sales_repricing", sales=tea[:2] + rice + salt, feed=feed)
    ) == [
        ("rice", 1, approx(10), approx(10)),
        ("tea", 1, None, approx(10)),
    ]


def test_method_comparison_reports_gap_only_when_both_prices_are_valid(ask):
    sales = make_train_test_sales("tea", []) + make_product_sales(
        "rice", line(8, 10, 12), split("rice")[1]
    )
    sales += make_product_sales("salt", RISING_DEMAND_SERIES, split("salt")[0])
    tea, rice, salt = map(
        collect_by_name(ask("price_method_comparison", sales=sales)).get,
        PRODUCT_NAMES[:3],
    )
    assert tea.relative_gap == approx(tea.glm_price / 10 - 1)
    assert rice[1:] == (approx(10), True, None, None, None)
    assert (salt.ols_valid, salt.glm_valid, salt.relative_gap) == (False, False, None)


def test_uplift_compares_revenue_at_mean_and_optimal_price(ask):
    uplift_df = ask(
        "revenue_uplift",
        sales=make_product_sales("tea", line(6, 8, 10))
        + make_product_sales("salt", RISING_DEMAND_SERIES),
    )
    assert collect_all_columns(uplift_df) == [
        approx(("tea", 8, 10, -2 / 3, 8 * 60, 10 * 50, 20))
    ]


def test_coverage_assigns_first_matching_outcome_to_each_product(ask):
    outcomes = {
        "above_range": line(4, 6, 8),
        "below_range": line(12, 14, 16),
        "constant_demand": [(1, 5), (2, 5), (3, 5)],
        "constant_price": [(1, 5)] * 3,
        "in_range": line(6, 8, 10),
        "invalid_price": RISING_DEMAND_SERIES,
        "too_few_days": [(1, 5)] * 2,
    }
    sales = [
        row
        for name, series in zip(PRODUCT_NAMES, outcomes.values())
        for row in make_product_sales(name, series)
    ]
    assert collect_all_columns(ask("pricing_coverage", sales=sales)) == [
        (outcome, 1, len(series), approx(len(series) / 20))
        for outcome, series in outcomes.items()
    ]


CATEGORY_TREE = [node(1, "all", "NULL"), node(2, "food", "all"), node(3, "dry", "food")]


def test_department_ranking_includes_unpriced_products_and_breaks_ties_by_name(ask):
    products = [product(n, name, 2 + n % 2) for n, name in enumerate(PRODUCT_NAMES)]
    sales = make_product_sales("tea", line(8, 10, 12)) + make_product_sales(
        "rice", [(1, 1)] * 4
    )
    sales += make_product_sales("salt", [(1, 9)]) + make_product_sales("oil", [(1, -1)])
    top_prices_df = ask(
        "category_top_prices", sales=sales, products=products, categories=CATEGORY_TREE
    )
    assert collect_all_columns(top_prices_df) == [
        (2, 1, "rice", 4, None, None),
        (2, 2, "tea", 3, approx(10), True),
        (2, 3, "oil", 1, None, None),
    ]


def test_sales_outside_rooted_tree_are_grouped_under_null_category(ask):
    categories = [*CATEGORY_TREE, node(4, "toys", "all"), node(5, "lost", "nowhere")]
    products = [
        product(0, "tea", 3),
        product(1, "tea", 2),
        product(2, "x", 5),
        product(3, "y", 9),
    ]
    sales = [
        make_sale(n, product_id, on=None, price=2.0)
        for n, product_id in enumerate([0, 1, 2, 3, 77, None])
    ]
    totals_df = ask(
        "category_sales", sales=sales, products=products, categories=categories
    )
    assert collect_all_columns(totals_df) == [
        (None, None, 4, 2, 4, 8),
        (1, 0, 2, 1, 2, 4),
        (2, 1, 2, 1, 2, 4),
        (3, 2, 1, 1, 1, 2),
        (4, 1, 0, 0, None, None),
    ]


def test_curves_extrapolate_three_times_observed_price_range_even_below_zero(ask):
    points_df = ask("demand_curves", sales=make_product_sales("tea", line(8, 10, 12)))
    assert collect_all_columns(points_df.filter("h = 19 AND point_no IN (0, 99)")) == [
        approx(("tea", 19, 0, -4, 120, 10, 50)),
        approx(("tea", 19, 99, 24, -20, 10, 50)),
    ]


@pytest.mark.parametrize(("intercept_se", "best"), [(4e-7, 0), (4e-6, 4)])
def test_curves_within_tolerance_of_best_are_tied(spark, intercept_se, best):
    fit_df = spark.sql(
        "SELECT 'tea' AS product_name, 'ok' AS status, -5D AS slope, 0D AS slope_se,"
        f" 100D AS intercept, {intercept_se} AS intercept_se,"
        " array(struct(DATE '2024-05-01' AS sale_date, 10D AS price, 51D AS demand)) AS days"
    )
    assert values(select_best_curve_per_day(fit_df, DEFAULT_CONFIG), "h") == [best]


def test_policy_summary_counts_last_day_trigger_but_not_switch_to_same_curve(ask):
    sales = make_product_sales("tea", line(8, 10, 10, 12)) + make_product_sales(
        "salt", RISING_DEMAND_SERIES
    )
    rows = collect_by_name(
        ask("repricing_policy_comparison", sales=sales).filter("policy = 'demand_move'")
    )
    assert rows["tea"][2:] == approx((4, 2, 0, 0, 10, 10, 10))
    assert rows["salt"].n_invalid_days == 3


def test_demand_change_equal_to_threshold_does_not_trigger(ask):
    sweep_df = ask(
        "threshold_sweep",
        sales=make_product_sales("tea", [(10, 50), (12, 40), (12, 40)]),
    )
    assert dict(values(sweep_df, "threshold_pct", "n_triggers")) == {
        1: 1,
        5: 1,
        10: 1,
        25: 0,
        50: 0,
    }


def test_windows_of_all_lengths_end_on_the_same_day(ask):
    sales = make_product_sales(
        "tea", line(*range(5, 12)), [-36, -35, 20, 21, 33, 34, 35]
    )
    assert values(
        ask("window_length_sweep", sales=sales), "window_weeks", "n_days", "price"
    ) == [
        (weeks, n_days, approx(10))
        for weeks, n_days in [(2, 3), (5, 4), (10, 5), (20, 6)]
    ]


def test_primary_key_check_reports_duplicate_and_existing_keys_and_ignores_replays(ask):
    feed = [
        make_feed_message(n, make_sale(ph_id))
        for n, ph_id in enumerate([1, 1, 2, None, None])
    ]
    names = ["tea", "tea", "tea ", None]
    predictions = [make_prediction(n, name, day(0)) for n, name in enumerate(names)]
    violations_df = ask(
        "primary_key_check",
        sales=[make_sale(1)],
        feed=feed * 2,
        predictions=predictions,
    )
    assert collect_all_columns(violations_df) == [
        ("price_history_feed", None, "null_key", 2),
        ("price_history_feed", "1", "already_stored", 2),
        ("price_history_feed", "1", "repeated_key", 2),
        ("price_prediction_history", None, "null_key", 1),
        ("price_prediction_history", "2024-04-28|tea", "repeated_key", 2),
    ]


def test_foreign_key_check_counts_replays_and_ignores_nulls(ask):
    orphans_df = ask(
        "foreign_key_check",
        sales=[make_sale(1, None), make_sale(2, 1)],
        feed=[make_feed_message(1, make_sale(3, 99))] * 2,
        categories=[*CATEGORY_TREE, node(4, "a", "Food"), node(5, "b", None)],
        predictions=[
            make_prediction(1, "Tea", day(0)),
            make_prediction(2, "tea", day(0)),
        ],
    )
    assert collect_all_columns(orphans_df) == [
        ("category", "child", "Food", 1),
        ("price_history_feed", "product_id", "99", 2),
        ("price_prediction_history", "product_name", "Tea", 1),
    ]


def test_column_check_counts_code_points_and_distinguishes_null_from_non_finite(ask):
    names = ["🍵" * 20, " " * 21, "", "NULL", None]
    sales = [
        make_sale(n, price=price) for n, price in enumerate([nan, -inf, None, 0.0])
    ]
    report_df = ask("column_check", sales=sales, products=map(product, count(), names))
    counts = {row[:2]: row[2:] for row in report_df.collect()}
    assert len(counts) == 14
    assert counts["product", "product_name"] == (5, 1, 0, 1, 21)
    assert counts["price_history", "price"] == (4, 1, 2, 0, None)
    assert counts["category", "parent"] == (0, 0, 0, 0, None)


def test_single_mismatch_widens_inferred_type_unless_line_is_skipped(ask):
    valid_lines = ["1,2147483647,1,2024-02-29,", "2,2147483648,1e3,2023-02-29,"]
    skipped_lines = ["a,b,c,d,e", "x,x", 'x,x,x,x,"x']
    lines = make_file_lines("one.csv", ["a,b,c,d,e", *valid_lines, *skipped_lines])
    types_df = ask(
        "csv_type_inference",
        lines=lines + make_file_lines("two.csv", ["a", "2024-02-29"]),
    )
    assert values(
        types_df, "file_name", "column_name", "inferred_type", "n_values"
    ) == [
        ("one.csv", "a", "int", 2),
        ("one.csv", "b", "bigint", 2),
        ("one.csv", "c", "double", 2),
        ("one.csv", "d", "string", 2),
        ("one.csv", "e", "string", 0),
        ("two.csv", "a", "date", 1),
    ]


def test_recommendation_changes_are_ordered_by_date_and_relative_to_absolute_previous_price(
    ask,
):
    history = [(9, 0, -4.0), (1, 7, 99.0), (2, 7, 0.0), (3, 7, nan), (4, 70, 5.0)]
    predictions = [
        make_prediction(pph_id, "tea", day(offset), price)
        for pph_id, offset, price in history
    ]
    assert collect_all_columns(
        ask("recommendation_changes", predictions=predictions)
    ) == [
        ("tea", day(0), -4, None, None, None),
        ("tea", day(7), 0, day(0), -4, 1),
        ("tea", day(70), 5, day(7), 0, None),
    ]


def test_zero_amount_days_count_as_sale_days_but_are_excluded_from_demand_steps(ask):
    sales = make_product_sales(
        "tea", [(50, 0), (8, 6), (12, -2)], [0, 3, 9]
    ) + make_product_sales("rice", [(5, 0)])
    assert collect_all_columns(ask("series_profile", sales=sales)) == [
        ("rice", 1, 0, *[None] * 7),
        ("tea", 3, 2, day(3), day(9), 8, 12, 4, 6, 2),
    ]
    assert collect_all_columns(ask("demand_steps")) == [
        ("tea", day(3), 0, 6, 6),
        ("tea", day(9), 1, -2, 6),
    ]


def test_product_sales_matches_names_literally_across_all_product_ids(ask):
    names = ["d'or", "d'or", "a\\b", "5%", "d'or ", "D'OR", "a\b", "50", None]
    sales = [make_sale(n, n) for n in range(len(names))] + [make_sale(99, 0, on=35)]
    requested_names = ["d'or", "d'or", "a\\b", "5%", "unsold"]
    matched_df = ask(
        "product_sales",
        requested_names,
        sales=sales,
        products=map(product, count(), names),
    )
    assert values(matched_df, "ph_id") == [0, 1, 2, 3]


def test_glm_price_path_uses_poisson_grid_and_ends_at_catalog_price(ask):
    last_step = (
        ask("price_path_glm", sales=make_product_sales("tea", EIGHT_DAY_SERIES * 2))
        .orderBy("t")
        .collect()[-1]
    )
    assert (last_step.t, last_step.observed_price, last_step.demand) == (
        15,
        *EIGHT_DAY_SERIES[-1],
    )
    catalog_prices = values(ask("catalog_prices_glm"), "h", "price", "next_price")
    assert catalog_prices == [
        approx((last_step.h, last_step.price, last_step.next_price))
    ]
    curve_df = ask("hypothesis_grid", Method.POISSON).filter(f"h = {last_step.h}")
    assert collect_all_columns(curve_df) == [
        approx(
            ("tea", last_step.h, last_step.slope, last_step.intercept, last_step.price)
        )
    ]


def test_screening_excludes_outliers_strictly_beyond_factor_of_five_from_median(ask):
    sales = make_product_sales(
        "tea", [*line(8, 10, 12), (56, 1), (0, 1), (nan, 1), (None, 1)]
    )
    sales += make_product_sales(
        "rice", [(price, 1) for price in (1.5, 2, 10, 10, 10, 50)]
    )
    sales += make_product_sales("salt", [(-1, 1)])
    rice, salt, tea = collect_all_columns(ask("price_error_screening", sales=sales))
    assert rice == ("rice", 6, 0, 1, 10, None, None)
    assert salt == ("salt", 1, 1, 0, None, None, None)
    assert tea[:5] == ("tea", 7, 3, 1, 11)
    assert tea[6] == approx(10) != tea[5]

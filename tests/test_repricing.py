"""Tests for the candidate demand curve grid, repricing triggers and price paths."""

import numpy as np
import pytest

from pricewalk.config import DEFAULT_CONFIG, PricingConfig
from pricewalk.functions.walk import demand_change_policy, schedule_policy
from pricewalk.operators.demand import aggregate_demand_series
from pricewalk.operators.fitting import fit_lines
from pricewalk.operators.pricing import fit_and_price_series, price_windows
from pricewalk.operators.repricing import (
    build_curve_grid,
    compute_price_paths,
    with_final_price,
)
from pricewalk.plans.defaults import RUN_DATE
from tests.building import (
    EIGHT_DAY_SERIES,
    collect_by_name,
    make_daily_demand_df,
    day,
    values,
)
from tests.comparison import assert_same_rows
from tests.odd_rows import EDGE_CASE_SERIES

DEMAND_MOVE_POLICY = demand_change_policy(DEFAULT_CONFIG.threshold)
RESULT_COLUMNS = ("product_name", "n_days", "h", "price", "next_price", "is_valid")


def make_fits_df(
    spark, demands, slope=-10.0, intercept=200.0, slope_se=3.0, intercept_se=30.0
):
    series_df = aggregate_demand_series(
        make_daily_demand_df(spark, {"tea": [(10, demand) for demand in demands]})
    )
    fit_params = dict(
        slope=slope, intercept=intercept, slope_se=slope_se, intercept_se=intercept_se
    )
    return series_df.selectExpr(
        "*", "'ok' AS status", *(f"{v}D AS {k}" for k, v in fit_params.items())
    )


def collect_price_path(fits_df, policy=DEMAND_MOVE_POLICY):
    return compute_price_paths(fits_df, DEFAULT_CONFIG, policy).orderBy("t").collect()


def make_random_series(seed, n_products, n_days):
    rng = np.random.default_rng(seed)
    prices = rng.uniform(8, 14, (n_products, n_days))
    demands = rng.poisson(100 - 5 * prices) + 0.5
    return {
        f"item {n}": list(zip(*series)) for n, series in enumerate(zip(prices, demands))
    }


def test_curve_grid_matches_reference_values(spark):
    fit_df = make_fits_df(spark, [1], -176.9830, 4371.2685, 325.0047, 6563.9852)
    prices = dict(values(build_curve_grid(fit_df, DEFAULT_CONFIG), "h", "p_opt"))
    assert list(prices) == list(range(20))
    expected = [-2.184034, 4.353959, 7.933766, -3.679446]
    assert [prices[h] for h in (0, 2, 11, 16)] == pytest.approx(expected, abs=1e-5)


def test_curve_grid_size_is_configurable(spark):
    grid_df = build_curve_grid(
        make_fits_df(spark, [1]), PricingConfig(n_slopes=3, n_intercepts=2)
    )
    expected = [
        (slope, intercept) for slope in (-13, -10, -7) for intercept in (170, 230)
    ]
    assert [row[1:] for row in values(grid_df, "h", "slope", "intercept")] == expected


def test_price_path_matches_reference_values(spark):
    path = collect_price_path(
        fit_lines(
            make_daily_demand_df(spark, {"tea": EIGHT_DAY_SERIES}), DEFAULT_CONFIG
        )
    )
    assert [step.t for step in path if step.triggered] == [2, 3, 4, 6, 7]
    assert [step.h for step in path] == [0, 0, 0, 0, 2, 0, 0, 5]
    prices = [path[t].price for t in (0, 4, 7)]
    assert prices == pytest.approx([6.844087, 7.879217, 7.839324], abs=1e-6)
    assert [step.next_price for step in path[:-1]] == [step.price for step in path[1:]]


@pytest.mark.parametrize(
    ("demands", "triggered"),
    [
        pytest.param(
            [100, 97, 94, 92], [2], id="small moves add up against the anchor"
        ),
        pytest.param([100, 105.2], [], id="a rise is divided by the larger demand"),
        pytest.param([100, 95.2], [1], id="a fall is divided by the smaller demand"),
        pytest.param([100, -100], [1], id="net returns count"),
    ],
)
def test_demand_change_above_threshold_triggers_repricing(spark, demands, triggered):
    assert [
        step.t
        for step in collect_price_path(make_fits_df(spark, demands))
        if step.triggered
    ] == triggered


def test_trigger_on_the_last_day_changes_only_the_next_price(spark):
    result = with_final_price(
        make_fits_df(spark, [100, 100, 400]), DEFAULT_CONFIG
    ).first()
    assert (result.h, result.price, result.next_price) == (0, 170 / 26, 230 / 14)


def test_flat_curves_are_never_selected(spark):
    path = collect_price_path(
        make_fits_df(spark, [200, 170, 200], slope=3.0, slope_se=3.0)
    )
    assert path[0].h == 5
    assert min(step.h for step in path) >= 5


def test_fit_with_only_flat_curves_has_no_price(spark):
    flat_fit_df = make_fits_df(spark, [5, 9, 5], slope=0.0, slope_se=0.0)
    assert with_final_price(flat_fit_df, DEFAULT_CONFIG).first().price is None
    assert collect_price_path(flat_fit_df) == []


def test_schedule_policy_reprices_at_phase_ends_regardless_of_demand(spark):
    path = collect_price_path(
        make_fits_df(spark, [100] * 35), schedule_policy(DEFAULT_CONFIG)
    )
    assert [step.t for step in path if step.triggered] == [1, 5, 13]


def test_ties_select_first_curve_and_invalid_prices_are_flagged_not_clamped(spark):
    daily_df = make_daily_demand_df(
        spark, {name: EDGE_CASE_SERIES[name] for name in ("exact line", "rising")}
    )
    prices = collect_by_name(fit_and_price_series(daily_df, DEFAULT_CONFIG))
    exact_row = prices["exact line"]
    rising_row = prices["rising"]
    assert (exact_row.h, exact_row.price, exact_row.is_valid) == (
        0,
        pytest.approx(15),
        True,
    )
    assert rising_row.price > 0
    assert rising_row.is_valid is False


def test_selected_curve_minimises_demand_error_since_previous_trigger(spark):
    fits_df = fit_lines(
        make_daily_demand_df(spark, make_random_series(3, 25, 35)), DEFAULT_CONFIG
    )
    grids_by_product = (
        build_curve_grid(fits_df, DEFAULT_CONFIG).toPandas().groupby("product_name")
    )
    paths_pdf = (
        compute_price_paths(fits_df, DEFAULT_CONFIG, DEMAND_MOVE_POLICY)
        .toPandas()
        .sort_values("t")
    )
    prior_trigger_counts = (
        paths_pdf.groupby("product_name").triggered.cumsum() - paths_pdf.triggered
    )
    for (name, _), interval_pdf in paths_pdf.groupby(
        ["product_name", prior_trigger_counts]
    ):
        last_step = interval_pdf.iloc[-1]
        grid_pdf = grids_by_product.get_group(name)
        errors = (
            grid_pdf.intercept
            + grid_pdf.slope * last_step.price
            - interval_pdf.demand.mean()
        ).abs()
        assert interval_pdf.price.nunique() == 1
        assert last_step.next_price == (
            grid_pdf.p_opt[errors.idxmin()] if last_step.triggered else last_step.price
        )


def test_price_is_independent_of_row_order_and_other_products(spark):
    daily_df = make_daily_demand_df(spark, make_random_series(4, 12, 20))
    product_filter = "product_name LIKE 'item 1%'"
    shuffled_df = (
        daily_df.where(product_filter)
        .repartition(5, "price")
        .sortWithinPartitions("sales_amount")
    )
    assert_same_rows(
        fit_and_price_series(shuffled_df, DEFAULT_CONFIG).select(*RESULT_COLUMNS),
        fit_and_price_series(daily_df, DEFAULT_CONFIG)
        .where(product_filter)
        .select(*RESULT_COLUMNS),
    )


def test_sliding_window_matches_single_run_for_same_date(spark):
    daily_df = make_daily_demand_df(spark, make_random_series(5, 6, 60))
    windows_df = price_windows(daily_df, DEFAULT_CONFIG)
    expected_df = fit_and_price_series(
        daily_df.where(daily_df.sale_date < day(35)), DEFAULT_CONFIG
    )
    actual_df = windows_df.where(windows_df.run_date == RUN_DATE)
    assert_same_rows(
        actual_df.select(*RESULT_COLUMNS), expected_df.select(*RESULT_COLUMNS)
    )

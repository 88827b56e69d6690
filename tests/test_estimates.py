"""Tests for sketches, bootstrap intervals and forecasts against exact results and holdout data."""

from itertools import product as all_combinations

import numpy as np
import pytest

from pricewalk.config import DEFAULT_CONFIG
from pricewalk.jobs.models import load_demand_model, train_demand_model
from pricewalk.operators.fitting import fit_lines
from pricewalk.operators.sketches import estimate_assortment_sizes
from pricewalk.operators.uncertainty import bootstrap_prices
from pricewalk.plans import fitting, sales
from pricewalk.plans.sales_sql import DAILY_DEMAND
from pricewalk.plans.shared_sql import NAMED_SALES_CTE, WITH_ALL_RUNS
from tests.building import EIGHT_DAY_SERIES, collect_by_name, make_daily_demand_df
from tests.comparison import assert_same_rows, run_sql
from tests.odd_rows import EDGE_CASE_SERIES


@pytest.fixture(params=["odd rows", "larger"])
def data_dir(request, odd_dir, data_root):
    return odd_dir if request.param == "odd rows" else str(data_root / "sf0.01")


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact = run_sql(
        f"""{WITH_ALL_RUNS}
        SELECT scope, store_location_geo_clust, count(*), count(DISTINCT product_name),
            count(DISTINCT product_id)
        FROM scoped GROUP BY ALL""",
        data_dir,
    )
    rows = sales.approx_distinct_products(spark, data_dir).collect()
    estimates = {row[:2]: row[2:] for row in rows}
    assert len(estimates) == exact.num_rows
    for window, cluster, n_sales, *distinct_counts in (
        row.values() for row in exact.to_pylist()
    ):
        assert estimates[window, cluster][0] == n_sales
        assert list(estimates[window, cluster][1:]) == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def test_approx_distinct_counts_ignore_duplicates_and_row_order(spark):
    sales_df = spark.range(30_000).selectExpr(
        "date_add(DATE '2024-01-07', int(id % 28)) AS sale_date",
        "id % 11 AS store",
        "id AS product_id",
        "string(id div 2) AS product_name",
    )
    shuffled_df = sales_df.union(sales_df.where("product_id % 3 = 0")).repartition(
        7, "product_name"
    )
    estimates = (
        estimate_assortment_sizes(df, "store", 5).drop("n_sales")
        for df in (sales_df, shuffled_df)
    )
    assert_same_rows(*estimates)


def test_approx_price_quantiles_are_within_rank_tolerance(spark, data_dir):
    exact = run_sql(
        f"""WITH {NAMED_SALES_CTE} SELECT product_name, list(price ORDER BY price) AS prices
        FROM named WHERE isfinite(price) GROUP BY ALL""",
        data_dir,
    )
    estimates = collect_by_name(sales.approx_price_quantiles(spark, data_dir))
    assert len(estimates) == exact.num_rows
    for name, prices in (row.values() for row in exact.to_pylist()):
        row, n = estimates[name], len(prices)
        assert (row.n_sales, row.min_price, row.max_price) == (n, prices[0], prices[-1])
        assert row.p05 <= row.p50 <= row.p95
        for quantile, estimate in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            ranks = np.flatnonzero(np.array(prices) == estimate) + 1
            assert np.abs(ranks - quantile * n).min() <= 0.01 * n + 1


def compute_all_resample_optima(observations):
    optima = []
    for resample in all_combinations(observations, repeat=len(observations)):
        x, y = np.array(resample, dtype=float).T
        if np.ptp(x) > 0 and np.ptp(y) > 0:
            slope, intercept = np.polyfit(x, y, 1)
            if abs(slope) >= 1e-9:
                optima.append(-intercept / (2 * slope))
    return optima


def test_bootstrap_bounds_approximate_exhaustive_resampling_quantiles(spark):
    series = {
        "five days": EIGHT_DAY_SERIES[:5],
        "four days": EIGHT_DAY_SERIES[4:],
        "mostly one price": [(10, 5), (10, 5), (10, 5), (10, 7), (12, 5)],
        "flat line": EDGE_CASE_SERIES["flat line"],
        "exact line": EDGE_CASE_SERIES["exact line"][:4],
    }
    fits_df = fit_lines(
        make_daily_demand_df(spark, {**series, "unfitted": EIGHT_DAY_SERIES[:2]}),
        DEFAULT_CONFIG,
    )
    intervals = collect_by_name(bootstrap_prices(fits_df, DEFAULT_CONFIG))
    assert intervals.keys() == series.keys()
    assert intervals["flat line"].p_opt is None
    for name, observations in series.items():
        quantiles = [0.005, 0.06, 0.94, 0.995]
        lo_min, lo_max, hi_min, hi_max = np.quantile(
            compute_all_resample_optima(observations), quantiles, method="inverted_cdf"
        )
        assert lo_min - 1e-9 <= intervals[name].price_lo <= lo_max + 1e-9
        assert hi_min - 1e-9 <= intervals[name].price_hi <= hi_max + 1e-9


def test_bootstrap_bounds_are_ordered_and_deterministic(spark, odd_dir):
    intervals = fitting.price_bootstrap_interval(spark, odd_dir).toArrow()
    assert all(row["price_lo"] <= row["price_hi"] for row in intervals.to_pylist())
    assert_same_rows(fitting.price_bootstrap_interval(spark, odd_dir), intervals)


def test_forecast_covers_holdout_set_and_beats_mean_baseline(spark, data_dir):
    holdout = run_sql(
        f"""SELECT product_name, sale_date, price, sales_amount,
            avg(sales_amount) FILTER (sale_date < DATE '2024-06-02')
                OVER (PARTITION BY product_name) AS baseline
        FROM ({DAILY_DEMAND}) WHERE price > 0 AND sales_amount > 0
        QUALIFY sale_date >= DATE '2024-06-02' AND baseline IS NOT NULL""",
        data_dir,
    )
    forecast = fitting.demand_forecast_model(spark, data_dir).toArrow()
    assert_same_rows(forecast.drop_columns("predicted"), holdout)
    forecast_pdf = forecast.to_pandas()
    assert (np.isfinite(forecast_pdf.predicted) & (forecast_pdf.predicted >= 0)).all()
    mae = (
        forecast_pdf[["predicted", "baseline"]]
        .sub(forecast_pdf.sales_amount, axis=0)
        .abs()
        .mean()
    )
    assert mae["predicted"] < mae["baseline"]


def test_saved_model_responds_to_price_without_target_leakage(spark, tmp_path):
    prices = np.random.default_rng(6).uniform(8, 12, 60)
    train_series = {
        f"item {n}": [(price, 1000 * n / price**2) for price in prices]
        for n in (1, 2, 3)
    }
    train_demand_model(make_daily_demand_df(spark, train_series), str(tmp_path))
    test_df = make_daily_demand_df(
        spark, {"item 2": [(8, 1), (10, 500), (11.5, 0.1)], "unseen": [(9, 9)]}
    )
    rows = (
        load_demand_model(spark, str(tmp_path))
        .predict(test_df)
        .orderBy("price")
        .collect()
    )
    assert [row.predicted for row in rows] == pytest.approx(
        [31.25, 20, 15.12], rel=0.02
    )


@pytest.mark.parametrize("days", [[(10, 4), (12, 4)], [(10, 4)] * 40])
def test_model_trained_on_constant_demand_predicts_that_constant(spark, tmp_path, days):
    daily_df = make_daily_demand_df(spark, {"tea": days})
    train_demand_model(daily_df, str(tmp_path))
    assert (
        load_demand_model(spark, str(tmp_path)).predict(daily_df).first().predicted == 4
    )


def test_model_fits_with_fewer_samples_than_coefficients(spark, tmp_path):
    daily_df = make_daily_demand_df(spark, {"tea": [(8, 16), (10, 10), (12, 7)]})
    train_demand_model(daily_df, str(tmp_path))
    rows = (
        load_demand_model(spark, str(tmp_path))
        .predict(daily_df)
        .orderBy("price")
        .collect()
    )
    assert [row.predicted for row in rows] == pytest.approx([16, 10, 7], rel=0.02)

"""Tests for demand curve fitting against reference values, NumPy and MLlib."""

import re

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression

from pricewalk.config import (
    DEFAULT_CONFIG,
    DEFAULT_POISSON_CONFIG,
    Method,
    PricingConfig,
)
from pricewalk.operators.demand import with_train_test_split
from pricewalk.operators.fitting import (
    fit_lines,
    with_descriptions,
    with_confidence_intervals,
)
from pricewalk.operators.pooling import fit_pooled
from pricewalk.plans import fitting, fitting_sql
from tests.building import EIGHT_DAY_SERIES, collect_by_name, make_daily_demand_df
from tests.comparison import assert_same_rows, run_sql
from tests.odd_rows import EDGE_CASE_SERIES

TRAIN_ON_ALL_DAYS_CONFIG = PricingConfig(Method.POISSON, train_percent=100)


def get_fit_params(fit):
    return [fit.slope, fit.intercept, fit.slope_se, fit.intercept_se]


def test_ols_fit_matches_reference_values(spark):
    fit = fit_lines(
        make_daily_demand_df(spark, {"tea": EIGHT_DAY_SERIES}), DEFAULT_CONFIG
    ).first()
    expected = [-10.785714, 209.946429, 2.537083, 27.581666, 0.750757]
    assert [*get_fit_params(fit), fit.r2] == pytest.approx(expected, abs=1e-6)


def test_poisson_fit_matches_reference_values(spark):
    fit = fit_lines(
        make_daily_demand_df(spark, {"tea": EIGHT_DAY_SERIES}), TRAIN_ON_ALL_DAYS_CONFIG
    ).first()
    assert get_fit_params(fit) == pytest.approx(
        [-9.277760, 193.453224, 2.012925, 22.409968], abs=1e-6
    )
    assert (fit.iterations, fit.converged) == (7, True)


def test_ols_fit_matches_numpy_even_for_high_prices_with_low_variance(spark):
    rng = np.random.default_rng(1)
    series = {
        str(base_price): np.column_stack(
            [base_price + rng.random(n), rng.normal(50, 9, n)]
        )
        for base_price, n in [(1, 4), (100, 12), (100_000, 35)]
    }
    for name, fit in collect_by_name(
        fit_lines(make_daily_demand_df(spark, series), DEFAULT_CONFIG)
    ).items():
        x, y = series[name].T
        (slope, centred_intercept), covariance = np.polyfit(
            x - x.mean(), y, 1, cov=True
        )
        expected = [
            slope,
            centred_intercept - slope * x.mean(),
            np.sqrt(covariance[0, 0]),
        ]
        assert get_fit_params(fit)[:3] == pytest.approx(expected, rel=1e-8)


@pytest.mark.parametrize("penalty", [0.3, 30.0])
def test_poisson_fit_matches_mllib(spark, penalty):
    rng = np.random.default_rng(2)
    prices = rng.uniform(8, 14, 30)
    daily_df = make_daily_demand_df(
        spark, {"tea": zip(prices, rng.poisson(90 - 5 * prices) + 1.0)}
    )
    config = PricingConfig(Method.POISSON, train_percent=100, penalty=penalty)
    fit = fit_lines(daily_df, config).first()
    model = GeneralizedLinearRegression(
        labelCol="sales_amount",
        family="poisson",
        link="identity",
        maxIter=10,
        regParam=penalty,
    ).fit(
        VectorAssembler(inputCols=["price"], outputCol="features").transform(daily_df)
    )
    expected = [
        model.coefficients[0],
        model.intercept,
        *model.summary.coefficientStandardErrors,
    ]
    assert get_fit_params(fit) == pytest.approx(expected, rel=1e-9)
    assert fit.iterations == model.summary.numIterations


@pytest.mark.parametrize(
    ("config", "steep"),
    [(DEFAULT_CONFIG, "ok"), (TRAIN_ON_ALL_DAYS_CONFIG, "non_positive_mean")],
)
def test_fit_status_reports_failure_reason(spark, config, steep):
    expected_statuses = {
        "two days": "too_few_days",
        "one price": "constant_price",
        "one demand": "constant_demand",
        "rising": "ok",
        "steep": steep,
    }
    fits = collect_by_name(
        fit_lines(
            make_daily_demand_df(
                spark, {name: EDGE_CASE_SERIES[name] for name in expected_statuses}
            ),
            config,
        )
    )
    assert {name: fit.status for name, fit in fits.items()} == expected_statuses
    assert all((fit.slope is None) == (fit.status != "ok") for fit in fits.values())


def test_perfect_fit_has_zero_standard_errors(spark):
    fit = fit_lines(
        make_daily_demand_df(spark, {"tea": EDGE_CASE_SERIES["exact line"]}),
        DEFAULT_CONFIG,
    ).first()
    assert (fit.slope_se, fit.intercept_se, fit.r2) == (0, 0, 1)


def test_poisson_fit_ignores_holdout_days(spark):
    daily_df = make_daily_demand_df(spark, {"tea": EIGHT_DAY_SERIES * 3})
    perturbed_df = with_train_test_split(daily_df, DEFAULT_CONFIG).selectExpr(
        "* EXCEPT (sales_amount, bucket, is_train)",
        "IF(is_train, sales_amount, 9D) AS sales_amount",
    )
    fit, perturbed_fit = (
        fit_lines(df, DEFAULT_POISSON_CONFIG).first() for df in (daily_df, perturbed_df)
    )
    assert fit.n_train < fit.n_days
    assert get_fit_params(fit) == pytest.approx(get_fit_params(perturbed_fit))


def test_confidence_intervals_and_descriptions_match_reference_values(spark):
    fit_df = spark.sql(
        "SELECT 'ok' AS status, 33 AS n_days, -176.9830D AS slope, 4371.2685D AS intercept,"
        " 325.0047D AS slope_se, 6563.9852D AS intercept_se"
    )
    row = with_descriptions(with_confidence_intervals(fit_df, DEFAULT_CONFIG)).first()
    bounds = [row.slope_lo, row.slope_hi, row.intercept_lo, row.intercept_hi]
    assert bounds == pytest.approx(
        [-839.8346, 485.8685, -9016.0675, 17758.6046], abs=1e-3
    )
    assert (row.direction, row.equation) == ("unclear", "y = -176.983*x+4371.3")
    assert row.slope_text == "a = -176.9830 ± 325.0047 [-839.8345 ; 485.8685]"


def test_fit_report_text_matches_fitted_values(spark, odd_dir):
    sql = f"FROM ({fitting_sql.OLS_FIT}) JOIN ({fitting_sql.OLS_INTERVALS}) USING (product_name)"
    fits = run_sql(sql, odd_dir).to_pylist()
    reports = collect_by_name(fitting.fit_report(spark, odd_dir))
    assert len(reports) == len(fits)
    for fit in fits:
        for name in ("slope", "intercept"):
            reported_values = re.findall(
                r"-?\d+\.\d{4}", reports[fit["product_name"]][f"{name}_text"]
            )
            expected = [fit[name + suffix] for suffix in ("", "_se", "_lo", "_hi")]
            assert list(map(float, reported_values)) == pytest.approx(
                expected, abs=1e-4
            )


@pytest.mark.parametrize(
    "days", [EIGHT_DAY_SERIES, EDGE_CASE_SERIES["steep"], EDGE_CASE_SERIES["one price"]]
)
def test_distributed_poisson_fit_matches_per_product_fit(spark, days):
    daily_df = make_daily_demand_df(spark, {"tea": days})
    points_df = daily_df.selectExpr("product_name", "price AS x", "sales_amount AS y")
    pooled_df = fit_pooled(points_df, DEFAULT_CONFIG).drop("n_products", "n_train")
    assert_same_rows(
        pooled_df,
        fit_lines(daily_df, TRAIN_ON_ALL_DAYS_CONFIG).select(pooled_df.columns),
    )


def test_mllib_fit_matches_pooled_reference_sql(spark, odd_dir):
    fit_df = fitting.glm_fit_mllib(spark, odd_dir).drop("iterations")
    assert_same_rows(fit_df, run_sql(fitting_sql.GLM_FIT_POOLED, odd_dir))

"""DuckDB reference queries for :mod:`pricewalk.plans.fitting`."""

from pricewalk.plans.sales_sql import DAILY_DEMAND
from pricewalk.plans.shared_sql import (
    DAILY_DEMAND_CTE,
    IN_WINDOW,
    LEAST_SQUARES,
    LEAST_SQUARES_LINES,
    NAMED_SALES_CTE,
    POISSON_LINES,
    WITH_ALL_RUNS,
    WITH_RUN,
    bucket,
    points,
    poisson,
    training_points,
)

OLS_FIT = f"""
{WITH_RUN}, {LEAST_SQUARES_LINES}
SELECT product_name, n_days, status, slope, intercept, slope_se, intercept_se, r2 FROM fit
"""

# Bisection on the angle atan(t / sqrt(df)), with the t density integrated by Simpson's rule.
_T_CRITICAL = """
WITH RECURSIVE halving AS (
    SELECT unnest(range(1, 34)) AS df, pi() / 4 AS angle, pi() / 8 AS stride
    UNION ALL
    SELECT df, angle + if(area < 0.95 * whole, stride, -stride), stride / 2
    FROM (
        SELECT *, sqrt(pi()) * gamma(df / 2) / gamma((df + 1) / 2) / 2 AS whole,
            angle / 3000 * list_sum([
                if(i IN (0, 1000), 1, 2 + 2 * (i % 2)) * cos(angle * i / 1000) ** (df - 1)
                FOR i IN range(1001)
            ]) AS area
        FROM halving WHERE stride > 1e-16
    )
)
SELECT df, sqrt(df) * tan(arg_min(angle, stride)) AS t_crit FROM halving GROUP BY df
"""

OLS_INTERVALS = f"""
SELECT product_name, df::INT AS df, t_crit,
    slope - t_crit * slope_se AS slope_lo, slope + t_crit * slope_se AS slope_hi,
    intercept - t_crit * intercept_se AS intercept_lo,
    intercept + t_crit * intercept_se AS intercept_hi,
    CASE WHEN slope_hi < 0 THEN 'falling' WHEN slope_lo > 0 THEN 'rising' ELSE 'unclear' END
        AS direction
FROM ({OLS_FIT}) JOIN ({_T_CRITICAL}) ON df = n_days - 2 WHERE status = 'ok'
"""

TRAIN_TEST_SPLIT = f"""
SELECT product_name, sale_date, price, sales_amount, {bucket("42")}::INT AS bucket,
    bucket < 70 AS is_train
FROM ({DAILY_DEMAND}) WHERE price IS NOT NULL
"""

GLM_FIT = f"""
{WITH_RUN}, {POISSON_LINES}
SELECT product_name, n AS n_train, status, slope, intercept, slope_se, intercept_se, iterations,
    converged
FROM fit
"""

GLM_FIT_POOLED = f"""
WITH RECURSIVE relative AS (
    SELECT product_name AS member, 100 * price / avg(price) OVER own AS x,
        100 * sales_amount / avg(sales_amount) OVER own AS y
    FROM ({TRAIN_TEST_SPLIT}) WHERE is_train AND price > 0 AND sales_amount > 0
    WINDOW own AS (PARTITION BY product_name)
    QUALIFY abs(x - 100) <= 45
),
series AS (SELECT 'all' AS product_name, 0 AS scope, NULL AS n_sales, NULL AS n_days),
daily AS (SELECT 'all' AS product_name, 0 AS scope, x AS price, y AS sales_amount FROM relative),
{points()}, {poisson()}
SELECT (SELECT count(DISTINCT member) FROM relative) AS n_products, n::BIGINT AS n_train, status,
    slope, intercept, slope_se, intercept_se
FROM fit
"""

# Depends on the daily and fit CTEs.
_SCORES_CTE = f"""scores AS (
    SELECT product_name, scope, slope, intercept, count(*)::INT AS n_test,
        avg((sales_amount - (intercept + slope * price)) ** 2) AS mse, sqrt(mse) AS rmse,
        CASE WHEN min(sales_amount) < max(sales_amount) THEN 1 - mse / var_pop(sales_amount) END
            AS r2
    FROM fit JOIN daily USING (product_name, scope)
    WHERE status = 'ok' AND price IS NOT NULL AND {bucket("42")} >= 70
    GROUP BY product_name, scope, slope, intercept
)"""

HOLDOUT_METRICS = f"""
(
    {WITH_RUN}, {POISSON_LINES}, {_SCORES_CTE}
    SELECT product_name, 'poisson' AS model, n_test, mse, rmse, r2 FROM scores
) UNION ALL (
    {WITH_RUN}, {DAILY_DEMAND_CTE}, {training_points()}, {LEAST_SQUARES}, {_SCORES_CTE}
    SELECT product_name, 'least_squares', n_test, mse, rmse, r2 FROM scores
)
"""

GLM_PENALTY_SEARCH = f"""
WITH RECURSIVE {NAMED_SALES_CTE},
scoped AS (
    SELECT *, unnest([0.003, 0.03, 0.3, 3, 30]::DOUBLE[]) AS scope FROM named WHERE {IN_WINDOW}
),
{DAILY_DEMAND_CTE}, {training_points()}, {poisson("scope")}, {_SCORES_CTE}
SELECT product_name, n_fits, scope AS best_penalty, slope, intercept, mse, default_mse
FROM scores JOIN (
    SELECT product_name, count(*)::INT AS n_fits, min(mse) AS least,
        max(mse) FILTER (scope = 0.3::DOUBLE) AS default_mse
    FROM scores GROUP BY product_name
) USING (product_name)
WHERE mse - least <= 1e-6
QUALIFY scope = min(scope) OVER (PARTITION BY product_name)
"""

ROLLING_BACKTEST = f"""
{WITH_ALL_RUNS}, {LEAST_SQUARES_LINES}
SELECT scope AS window_start, count(DISTINCT product_name) AS n_products, count(*) AS n_test,
    avg(abs(sales_amount - (intercept + slope * price))) AS mae,
    avg(abs(sales_amount - my)) AS baseline_mae
FROM fit JOIN ({DAILY_DEMAND}) USING (product_name)
WHERE status = 'ok' AND price IS NOT NULL AND sale_date BETWEEN scope + 35 AND scope + 41
GROUP BY scope
"""

SAVED_MODEL_SCORING = f"""
SELECT product_name, sale_date, price, sales_amount, intercept + slope * price AS predicted,
    sales_amount - predicted AS residual
FROM ({OLS_FIT}) JOIN ({DAILY_DEMAND}) USING (product_name)
WHERE status = 'ok' AND price IS NOT NULL AND sale_date >= DATE '2024-06-02'
"""

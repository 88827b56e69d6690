"""DuckDB reference queries for :mod:`pricewalk.plans.repricing`."""

from pricewalk.plans.shared_sql import (
    DAILY_DEMAND_CTE,
    CURVE_GRID_CTE,
    IN_WINDOW,
    LEAST_SQUARES_LINES,
    LEAST_SQUARES_PRICES,
    NAMED_SALES_CTE,
    POISSON_PRICES,
    WITH_RUN,
    poisson,
    training_points,
    walk,
)

PATH_COLUMNS = "product_name, sale_date, t, demand, h, price, triggered, next_price"

HYPOTHESIS_GRID = f"{WITH_RUN}, {LEAST_SQUARES_LINES}, {CURVE_GRID_CTE} SELECT * EXCLUDE (scope) FROM grid"

DEMAND_CURVES = f"""
{WITH_RUN}, {LEAST_SQUARES_LINES}, {CURVE_GRID_CTE},
axis AS (
    SELECT product_name, min_price, max_price - min_price AS span, unnest(range(100)) AS point_no
    FROM stats
)
SELECT product_name, h, point_no::INT AS point_no,
    min_price - 3 * span + point_no * 7 * span / 99 AS price, intercept + slope * price AS demand,
    p_opt, intercept + slope * p_opt AS demand_at_opt
FROM grid JOIN axis USING (product_name)
"""

BEST_HYPOTHESIS = f"""
{WITH_RUN}, {LEAST_SQUARES_LINES}, {CURVE_GRID_CTE},
tied AS (
    SELECT product_name, sale_date, h, abs(sales_amount - (intercept + slope * price)) AS abs_error,
        p_opt
    FROM daily JOIN grid USING (product_name, scope) WHERE price IS NOT NULL AND p_opt IS NOT NULL
    QUALIFY abs_error - min(abs_error) OVER (PARTITION BY product_name, sale_date) <= 1e-6
)
SELECT * FROM tied QUALIFY h = min(h) OVER (PARTITION BY product_name, sale_date)
"""

PRICE_PATH = f"{WITH_RUN}, {LEAST_SQUARES_PRICES} SELECT {PATH_COLUMNS} FROM path"

PRICE_PATH_GLM = f"""
{WITH_RUN}, {POISSON_PRICES}
SELECT product_name, sale_date, t, daily.price AS observed_price, demand, h, slope, intercept,
    path.price, triggered, next_price
FROM path JOIN daily USING (product_name, sale_date) JOIN grid USING (product_name, h)
"""

# Depends on the `series` CTE.
_PHASES_CTE = """phases AS (
    SELECT product_name, unnest([0, 1, 2, 3]) AS phase,
        unnest([0, n0, n0 + n1, n0 + n1 + n2])::INT AS first_step,
        unnest([n0, n1, n2, horizon - n0 - n1 - n2])::INT AS n_steps
    FROM (
        SELECT product_name, n_days + 1 AS horizon, ln(horizon) AS g1,
            CASE WHEN g1 > 0 THEN ln(g1) ELSE 0 END AS g2,
            CASE WHEN g2 > 0 THEN ln(g2) ELSE 0 END AS g3,
            least(greatest(2 * ceil(g3), 0), horizon) AS n0,
            least(greatest(2 * ceil(g2), 0), horizon - n0) AS n1,
            least(greatest(2 * ceil(g1), 0), horizon - n0 - n1) AS n2
        FROM series WHERE n_days >= 1
    )
)"""

CHANGE_SCHEDULE = f"{WITH_RUN}, {DAILY_DEMAND_CTE}, {_PHASES_CTE} SELECT * FROM phases"

_PHASE_ENDS = """(product_name, t + 1) IN (
    SELECT (product_name, first_step) FROM phases WHERE n_steps > 0
)"""
_SCHEDULED = f"{WITH_RUN}, {LEAST_SQUARES_LINES}, {CURVE_GRID_CTE}, {_PHASES_CTE}, {walk(_PHASE_ENDS)}"

SCHEDULED_PRICE_PATH = f"{_SCHEDULED} SELECT {PATH_COLUMNS} FROM path"

_REPRICING_COUNTS = """count(*) FILTER (triggered)::INT AS n_triggers,
    count(*) FILTER (switched)::INT AS n_switches"""
_SUMMARY = f"""count(*)::INT AS n_days, {_REPRICING_COUNTS},
    count(*) FILTER (NOT is_valid)::INT AS n_invalid_days, min(price) AS min_price,
    max(price) AS max_price, arg_max(price, t) AS price"""

REPRICING_POLICY_COMPARISON = f"""
(
    {WITH_RUN}, {LEAST_SQUARES_PRICES}
    SELECT product_name, 'demand_move' AS policy, {_SUMMARY} FROM path GROUP BY product_name
) UNION ALL (
    {_SCHEDULED} SELECT product_name, 'schedule', {_SUMMARY} FROM path GROUP BY product_name
)
"""

THRESHOLD_SWEEP = f"""
WITH RECURSIVE {NAMED_SALES_CTE},
scoped AS (SELECT *, unnest([1, 5, 10, 25, 50]) AS scope FROM named WHERE {IN_WINDOW}),
{LEAST_SQUARES_LINES}, {CURVE_GRID_CTE}, {walk("abs(anchor / demand - 1) > scope::DOUBLE / 100")}
SELECT product_name, scope AS threshold_pct, {_REPRICING_COUNTS}, arg_max(price, t) AS price,
    arg_max(is_valid, t) AS is_valid
FROM path GROUP BY product_name, scope
"""

WINDOW_LENGTH_SWEEP = f"""
WITH RECURSIVE {NAMED_SALES_CTE},
scoped AS (
    SELECT * FROM (SELECT *, unnest([2, 5, 10, 20]) AS scope FROM named)
    WHERE sale_date BETWEEN DATE '2024-06-02' - 7 * scope AND DATE '2024-06-01'
),
{LEAST_SQUARES_PRICES}
SELECT scope AS window_weeks, product_name, n_days, slope, slope_se, r2, price, is_valid FROM final
"""

GLM_SPLIT_STABILITY = f"""
WITH RECURSIVE {NAMED_SALES_CTE},
scoped AS (SELECT *, unnest(range(1, 11)) AS scope FROM named WHERE {IN_WINDOW}),
{DAILY_DEMAND_CTE}, {training_points("scope")}, {poisson()}, {CURVE_GRID_CTE}, {walk()}
SELECT product_name, count(*)::INT AS n_priced, count(*) FILTER (is_valid)::INT AS n_valid,
    min(price) AS min_price, median(price) AS median_price, max(price) AS max_price
FROM final GROUP BY product_name
"""

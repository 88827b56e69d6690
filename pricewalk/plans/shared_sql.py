"""DuckDB common table expressions (CTEs) shared by the query definitions.

Each fragment's comment lists the CTEs it depends on. A series is keyed by ``product_name`` and
``scope``, where ``scope`` is any additional grouping key that a query computes prices for.
"""

IN_WINDOW = "sale_date BETWEEN DATE '2024-04-28' AND DATE '2024-06-01'"
RUN_DATE = "DATE '2025-07-06'"
SALE_DETAIL_COLUMNS = """sale_date, price, sales_qty_base, sales_qty, store_location_id, product_id,
    store_location_geo_clust, product_cluster_id"""
SALE_COLUMNS = f"ph_id, {SALE_DETAIL_COLUMNS}"

AMOUNT = (
    "(CASE WHEN isfinite(sales_qty_base) THEN sales_qty_base::DOUBLE END * sales_qty)"
)
REVENUE = f"({AMOUNT} * CASE WHEN isfinite(price) THEN price::DOUBLE END)"

NAMED_SALES_CTE = """named AS (
    SELECT * FROM price_history JOIN product USING (product_id) WHERE product_name IS NOT NULL
)"""

# Both depend on the `named` CTE.
RUN_WINDOW_CTE = f"scoped AS (SELECT *, 0 AS scope FROM named WHERE {IN_WINDOW})"
SLIDING_WINDOWS_CTE = """scoped AS (
    SELECT *, unnest([sale_date - (dayofweek(sale_date) + 7 * back)::INT FOR back IN range(5)])
        AS scope
    FROM named WHERE sale_date IS NOT NULL
)"""

# Depends on the `scoped` CTE.
DAILY_DEMAND_CTE = f"""daily AS (
    SELECT *, revenue / nullif(sales_amount, 0) AS price
    FROM (
        SELECT product_name, scope, sale_date, count(*) AS n_sales, sum({REVENUE}) AS revenue,
            sum({AMOUNT}) AS sales_amount
        FROM scoped GROUP BY ALL
    )
),
series AS (
    SELECT product_name, scope, sum(n_sales)::BIGINT AS n_sales, count(price)::INT AS n_days
    FROM daily GROUP BY ALL
)"""


def bucket(seed: str) -> str:
    """Return the SQL expression for a product-day's hash bucket (0-99) in a seeded split."""
    hash_input = (
        f"{seed} || '|' || product_name || '|' || strftime(sale_date, '%Y-%m-%d')"
    )
    return f"(('0x' || md5({hash_input})[:8])::BIGINT % 100)"


def points(predicate: str = "true") -> str:
    """Return CTEs for priced days matching a predicate and their stats. Depends on ``daily``."""
    return f"""points AS (
    SELECT product_name, scope, price AS x, sales_amount AS y,
        price - avg(price) OVER own AS dx, sales_amount - avg(sales_amount) OVER own AS dy
    FROM daily WHERE price IS NOT NULL AND {predicate}
    WINDOW own AS (PARTITION BY product_name, scope)
),
stats AS (
    SELECT product_name, scope, n_sales, n_days, count(x)::INT AS n, avg(x) AS mx, avg(y) AS my,
        sum(dx * dx) AS sxx, sum(dx * dy) AS sxy, sum(dy * dy) AS syy,
        min(x) AS min_price, max(x) AS max_price,
        CASE WHEN count(x) < 3 THEN 'too_few_days'
             WHEN max(x) - min(x) <= 1e-9 * max(abs(x)) THEN 'constant_price'
             WHEN max(y) - min(y) <= 1e-9 * max(abs(y)) THEN 'constant_demand'
             ELSE 'ok' END AS status
    FROM series LEFT JOIN points USING (product_name, scope)
    GROUP BY product_name, scope, n_sales, n_days
)"""


def training_points(seed: str = "42") -> str:
    """Return the :func:`points` CTEs restricted to the training set of a seeded split."""
    return points(f"sales_amount > 0 AND {bucket(seed)} < 70")


# Depends on the `stats` CTE.
LEAST_SQUARES = """fit AS (
    SELECT *,
        CASE WHEN status = 'ok' THEN sxy / sxx END AS a,
        CASE WHEN abs(a) < 1e-9 THEN 0 ELSE a END AS slope,
        CASE WHEN abs(my - a * mx) < 1e-9 THEN 0 ELSE my - a * mx END AS intercept,
        CASE WHEN syy - slope * sxy < 1e-9 * syy THEN 0 ELSE syy - slope * sxy END AS rss,
        sqrt(rss / (n - 2) / sxx) AS slope_se,
        slope_se * sqrt(sxx / n + mx * mx) AS intercept_se,
        1 - rss / syy AS r2
    FROM stats
)"""


def poisson(penalty: str = "0.3::DOUBLE") -> str:
    """Return CTEs for an L2-regularised Poisson fit. Depends on ``points`` and ``stats``."""
    return f"""passes AS (
    SELECT product_name, scope, 0 AS iterations, true AS positive, false AS converged,
        (sxy / n) / (sxx / n * (1 + {penalty} / sqrt(syy / n))) AS a, my - a * mx AS b,
        NULL::DOUBLE AS a_se, NULL::DOUBLE AS b_se
    FROM stats WHERE status = 'ok'
    UNION ALL
    SELECT product_name, scope, iterations + 1, all_positive,
        abs(c / v - a) < 1e-6 AND abs(wy - c / v * wx - b) < 1e-6, c / v, wy - c / v * wx,
        sqrt(1 / (total * v)), sqrt((v + wx * wx) / (total * v))
    FROM (
        SELECT product_name, scope, iterations, a, b, any_value(wx) AS wx, any_value(wy) AS wy,
            count(w) = count(*) AS all_positive, sum(w) AS total,
            sum(w * (x - wx) ** 2) / sum(w) + {penalty} AS v,
            sum(w * (x - wx) * (y - wy)) / sum(w) AS c
        FROM (
            SELECT *, sum(w * x) OVER own / sum(w) OVER own AS wx,
                sum(w * y) OVER own / sum(w) OVER own AS wy
            FROM (
                SELECT *, CASE WHEN b + a * x > 0 THEN 1 / (b + a * x) END AS w
                FROM passes JOIN points USING (product_name, scope)
                WHERE positive AND NOT converged AND iterations < 10
            )
            WINDOW own AS (PARTITION BY product_name, scope)
        )
        GROUP BY product_name, scope, iterations, a, b
    )
),
last_pass AS (
    SELECT * FROM passes
    QUALIFY iterations = max(iterations) OVER (PARTITION BY product_name, scope) AND positive
),
fit AS (
    SELECT product_name, scope, n_sales, n_days, n,
        CASE WHEN status = 'ok' AND a IS NULL THEN 'non_positive_mean' ELSE status END AS status,
        a AS slope, b AS intercept, a_se AS slope_se, b_se AS intercept_se, iterations, converged
    FROM stats LEFT JOIN last_pass USING (product_name, scope)
)"""


# Depends on the `fit` CTE.
CURVE_GRID_CTE = """grid AS (
    SELECT product_name, scope, h::INT AS h,
        CASE WHEN abs(a) < 1e-9 THEN 0 ELSE a END AS slope,
        CASE WHEN abs(b) < 1e-9 THEN 0 ELSE b END AS intercept,
        -intercept / nullif(2 * slope, 0) AS p_opt
    FROM (
        SELECT product_name, scope, h, slope + slope_se * (2 * (h // 5) / 3 - 1) AS a,
            intercept + intercept_se * ((h % 5) / 2 - 1) AS b
        FROM (SELECT *, unnest(range(20)) AS h FROM fit WHERE status = 'ok')
    )
)"""

DEMAND_MOVED = "abs(anchor / demand - 1) > 0.05::DOUBLE"


def walk(trigger: str = DEMAND_MOVED, daily_relation: str = "daily") -> str:
    """Return CTEs for each series' price ``path`` and its ``final`` row.

    Depends on ``fit``, ``grid`` and the relation given by ``daily_relation``.
    """
    return f"""steps AS (
    SELECT product_name, scope, sale_date, sales_amount AS demand,
        (row_number() OVER (PARTITION BY product_name, scope ORDER BY sale_date) - 1)::INT AS t
    FROM {daily_relation} WHERE price IS NOT NULL
),
choices AS (
    SELECT product_name, scope, list(struct_pack(h, slope, intercept, p_opt) ORDER BY h) AS curves
    FROM grid WHERE p_opt IS NOT NULL GROUP BY ALL
),
states AS (
    SELECT product_name, scope, 0 AS t, curves[1] AS held, curves[1] AS coming,
        demand AS anchor, 0::DOUBLE AS total, 0 AS waited, false AS triggered
    FROM choices JOIN steps USING (product_name, scope) WHERE t = 0
    UNION ALL
    SELECT product_name, scope, t + 1, coming,
        if(fires, curves[list_position([e - least <= 1e-6 FOR e IN errors], true)], coming),
        if(fires, demand, anchor), if(fires, 0, total + demand), if(fires, 0, waited + 1), fires
    FROM (
        SELECT *, list_min(errors) AS least
        FROM (
            SELECT *, {trigger} AS fires,
                [abs((total + demand) / (waited + 1) - (c.intercept + c.slope * coming.p_opt))
                    FOR c IN curves] AS errors
            FROM states
            JOIN steps USING (product_name, scope, t)
            JOIN choices USING (product_name, scope)
        )
    )
),
path AS (
    SELECT steps.*, held.h AS h, held.p_opt AS price, triggered, coming.p_opt AS next_price,
        held.slope < 0 AND held.p_opt > 0 AS is_valid,
        held.h <> lag(held.h) OVER (PARTITION BY product_name, scope ORDER BY t) AS switched
    FROM steps JOIN (SELECT * REPLACE (t - 1 AS t) FROM states) USING (product_name, scope, t)
),
final AS (
    SELECT fit.*, h, price, next_price, is_valid FROM fit JOIN path USING (product_name, scope)
    WHERE t = n_days - 1
)"""


# These depend on the `scoped` CTE.
LEAST_SQUARES_LINES = f"{DAILY_DEMAND_CTE}, {points()}, {LEAST_SQUARES}"
POISSON_LINES = f"{DAILY_DEMAND_CTE}, {training_points()}, {poisson()}"
LEAST_SQUARES_PRICES = f"{LEAST_SQUARES_LINES}, {CURVE_GRID_CTE}, {walk()}"
POISSON_PRICES = f"{POISSON_LINES}, {CURVE_GRID_CTE}, {walk()}"

# Query prefixes for the run's window and for all sliding windows, respectively.
WITH_RUN = f"WITH RECURSIVE {NAMED_SALES_CTE}, {RUN_WINDOW_CTE}"
WITH_ALL_RUNS = f"WITH RECURSIVE {NAMED_SALES_CTE}, {SLIDING_WINDOWS_CTE}"

"""DuckDB reference queries for :mod:`pricewalk.plans.pricing`."""

from pricewalk.plans.loading_sql import INCREMENTAL_INGEST
from pricewalk.plans.sales_sql import PRODUCT_FREQUENCY
from pricewalk.plans.shared_sql import (
    DAILY_DEMAND_CTE,
    IN_WINDOW,
    LEAST_SQUARES_PRICES,
    NAMED_SALES_CTE,
    POISSON_PRICES,
    RUN_DATE,
    WITH_ALL_RUNS,
    WITH_RUN,
    points,
)

_RANKED = f"""
SELECT product_name, {RUN_DATE} AS run_date, sales_rank, n_sales, price, next_price, is_valid
FROM final JOIN ({PRODUCT_FREQUENCY}) USING (product_name, n_sales)
"""

RECOMMENDED_PRICES = (
    f"{WITH_RUN}, {LEAST_SQUARES_PRICES} {_RANKED} WHERE sales_rank <= 3"
)

RECOMMENDED_PRICES_GLM = f"{WITH_RUN}, {POISSON_PRICES} {_RANKED} WHERE sales_rank <= 4"

CATALOG_PRICES = f"""
{WITH_RUN}, {LEAST_SQUARES_PRICES}
SELECT product_name, {RUN_DATE} AS run_date, n_sales, n_days, slope, intercept, h, price,
    next_price, is_valid
FROM final
"""

CATALOG_PRICES_GLM = f"""
{WITH_RUN}, {POISSON_PRICES}
SELECT product_name, {RUN_DATE} AS run_date, n_days, n AS n_train, slope, intercept, converged, h,
    price, next_price, is_valid
FROM final
"""

WEEKLY_PRICES = f"""
{WITH_ALL_RUNS}, {LEAST_SQUARES_PRICES}
SELECT scope AS window_start, product_name, scope + 434 AS run_date, n_sales, n_days, price,
    next_price, is_valid
FROM final
"""

WEEKLY_PRICES_GLM = f"""
{WITH_ALL_RUNS}, {POISSON_PRICES}
SELECT scope AS window_start, product_name, scope + 434 AS run_date, n_days, n AS n_train,
    converged, price, is_valid
FROM final
"""


def _prices_by_column_sql(column: str) -> str:
    return f"""
WITH RECURSIVE {NAMED_SALES_CTE},
scoped AS (SELECT *, {column} AS scope FROM named WHERE {IN_WINDOW} AND {column} IS NOT NULL),
{LEAST_SQUARES_PRICES}"""


STORE_PRICES = f"""
{_prices_by_column_sql("store_location_id")}
SELECT product_name, scope AS store_location_id, n_sales, n_days, price, next_price, is_valid
FROM final
"""

GEO_CLUSTER_PRICES = f"""
{_prices_by_column_sql("store_location_geo_clust")},
own AS (SELECT product_name, scope, price AS local_price FROM final WHERE is_valid),
chain AS (SELECT product_name, price AS chain_price FROM ({CATALOG_PRICES}) WHERE is_valid)
SELECT product_name, scope AS store_location_geo_clust, n_sales, local_price, chain_price,
    coalesce(local_price, chain_price) AS price,
    CASE WHEN local_price IS NOT NULL THEN 'local' WHEN chain_price IS NOT NULL THEN 'chain'
         ELSE 'none' END AS price_source
FROM series LEFT JOIN own USING (product_name, scope) LEFT JOIN chain USING (product_name)
"""

CLUSTER_POOLED_PRICES = f"""
{WITH_RUN}, {DAILY_DEMAND_CTE}, {points()},
homes AS (
    SELECT product_name, product_cluster_id FROM scoped WHERE product_cluster_id IS NOT NULL
    GROUP BY product_name, product_cluster_id
    QUALIFY 1 = row_number() OVER (
        PARTITION BY product_name ORDER BY count(*) DESC, product_cluster_id
    )
),
members AS (SELECT * FROM homes JOIN stats USING (product_name) WHERE mx > 1e-9 AND my > 1e-9),
clusters AS (
    SELECT product_cluster_id,
        CASE WHEN sum((x / mx - 1) ** 2) >= 1e-12
             THEN sum((x / mx - 1) * (y / my - 1)) / sum((x / mx - 1) ** 2) END AS elasticity
    FROM members JOIN points USING (product_name) GROUP BY product_cluster_id
)
SELECT product_name, product_cluster_id, mx AS mean_price, elasticity,
    CASE WHEN elasticity < -1e-6 THEN mx * (elasticity - 1) / (2 * elasticity) END AS price
FROM members JOIN clusters USING (product_cluster_id)
"""

# Defines the `named` CTE as the union of stored sales and feed rows accepted by incremental ingest.
WITH_LOADED_RUN = f"""
WITH RECURSIVE accepted AS ({INCREMENTAL_INGEST}),
named AS (
    SELECT * FROM (SELECT * FROM price_history UNION ALL BY NAME SELECT * FROM accepted)
    JOIN product USING (product_id) WHERE product_name IS NOT NULL
),
scoped AS (SELECT *, 0 AS scope FROM named WHERE {IN_WINDOW})"""

LATE_SALES_REPRICING = f"""
{WITH_LOADED_RUN}, {LEAST_SQUARES_PRICES}
SELECT product_name, n_new, earlier.price AS old_price, final.price AS new_price
FROM (SELECT product_name, count(*) AS n_new FROM scoped JOIN accepted USING (ph_id) GROUP BY ALL)
LEFT JOIN ({CATALOG_PRICES}) earlier USING (product_name)
LEFT JOIN final USING (product_name)
"""

PRICE_METHOD_COMPARISON = f"""
SELECT product_name, ols.price AS ols_price, ols.is_valid AS ols_valid, glm.price AS glm_price,
    glm.is_valid AS glm_valid,
    CASE WHEN ols_valid AND glm_valid THEN (glm_price - ols_price) / ols_price END AS relative_gap
FROM ({CATALOG_PRICES}) ols FULL JOIN ({CATALOG_PRICES_GLM}) glm USING (product_name)
"""

REVENUE_UPLIFT = f"""
{WITH_RUN}, {LEAST_SQUARES_PRICES}
SELECT product_name, mx AS mean_price, price,
    CASE WHEN intercept + slope * mx > 1e-9 THEN slope * mx / (intercept + slope * mx) END
        AS elasticity,
    mx * greatest(intercept + slope * mx, 0) AS current_revenue,
    price * greatest(intercept + slope * price, 0) AS expected_revenue,
    expected_revenue - current_revenue AS uplift
FROM final WHERE is_valid
"""

PRICING_COVERAGE = f"""
{WITH_RUN}, {LEAST_SQUARES_PRICES}
SELECT
    CASE WHEN status <> 'ok' THEN status
         WHEN is_valid IS NOT TRUE THEN 'invalid_price'
         WHEN price < min_price - 1e-6 THEN 'below_range'
         WHEN price > max_price + 1e-6 THEN 'above_range'
         ELSE 'in_range' END AS outcome,
    count(*) AS n_products, sum(stats.n_sales)::BIGINT AS n_sales,
    sum(stats.n_sales) / (SELECT count(*) FROM scoped) AS sales_share
FROM stats LEFT JOIN (SELECT product_name, price, is_valid FROM final) USING (product_name)
GROUP BY outcome
"""

PRICE_ERROR_SCREENING = f"""
WITH RECURSIVE {NAMED_SALES_CTE},
screened AS (
    SELECT *, CASE WHEN isfinite(price) AND price > 0 THEN price::DOUBLE END AS charged,
        median(charged) OVER (PARTITION BY product_name) AS median_price,
        charged > 5 * median_price OR 5 * charged < median_price AS is_outlying
    FROM named WHERE {IN_WINDOW}
),
scoped AS (SELECT *, unnest(if(NOT is_outlying, [0, 1], [0])) AS scope FROM screened),
{LEAST_SQUARES_PRICES}
SELECT * FROM (
    SELECT product_name, count(*) AS n_sales, count(*) - count(charged) AS n_unpriced,
        count(*) FILTER (is_outlying) AS n_outlying, max(median_price) AS median_price
    FROM screened GROUP BY product_name
)
LEFT JOIN (SELECT product_name, price AS old_price FROM final WHERE scope = 0) USING (product_name)
LEFT JOIN (SELECT product_name, price AS new_price FROM final WHERE scope = 1) USING (product_name)
"""

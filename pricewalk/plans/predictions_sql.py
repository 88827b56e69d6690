"""DuckDB reference queries for :mod:`pricewalk.plans.predictions`."""

from pricewalk.plans.loading_sql import PRODUCT_UPSERT, SALES_UPSERT
from pricewalk.plans.pricing_sql import CATALOG_PRICES, WEEKLY_PRICES, WITH_LOADED_RUN
from pricewalk.plans.sales_sql import DAILY_DEMAND
from pricewalk.plans.shared_sql import LEAST_SQUARES_PRICES, NAMED_SALES_CTE, RUN_DATE

_HISTORY = "SELECT pph_id, run_date, price, product_name FROM price_prediction_history"
_MAX_ID = "(SELECT coalesce(max(pph_id), 0) FROM price_prediction_history)"
_RANK = "row_number() OVER (ORDER BY n_sales DESC, product_name)"
_LATEST_PER_RUN = f"""
{_HISTORY} WHERE product_name IS NOT NULL AND run_date IS NOT NULL AND isfinite(price)
QUALIFY pph_id = max(pph_id) OVER (PARTITION BY product_name, run_date)
"""

WEEKLY_PRICING_RUN = f"""
{WITH_LOADED_RUN}, {LEAST_SQUARES_PRICES}
SELECT {_MAX_ID} + {_RANK} AS pph_id, {RUN_DATE} AS run_date, price::FLOAT AS price,
    product_name
FROM final WHERE product_name IN (SELECT product_name FROM series QUALIFY {_RANK} <= 3)
"""

MISSED_RUNS_CATCHUP = f"""
SELECT run_date, product_name, n_days, price, is_valid FROM ({WEEKLY_PRICES})
WHERE run_date <= {RUN_DATE}
    AND run_date NOT IN (SELECT dt FROM dag_runs WHERE dag_id = 'weekly_pricing')
"""

PREDICTION_APPEND = f"""
{_HISTORY}
UNION ALL
SELECT {_MAX_ID} + {_RANK}, run_date, price::FLOAT, product_name FROM ({CATALOG_PRICES})
"""

PREDICTION_REPLACE_RUN = f"""
SELECT run_date, price, product_name FROM price_prediction_history
WHERE run_date IS DISTINCT FROM {RUN_DATE}
UNION ALL
SELECT run_date, price::FLOAT, product_name FROM ({CATALOG_PRICES})
"""

PREDICTION_DEDUP = f"""
SELECT *, count(*) OVER own AS n_copies FROM ({_HISTORY})
WHERE run_date IS NOT NULL AND product_name IS NOT NULL
WINDOW own AS (PARTITION BY run_date, product_name)
QUALIFY pph_id = max(pph_id) OVER own
UNION ALL
SELECT *, 1 FROM ({_HISTORY}) WHERE run_date IS NULL OR product_name IS NULL
"""

CREATE_INSERT = f"""
{_HISTORY} UNION ALL SELECT {_MAX_ID} + unnest([1, 2]), {RUN_DATE}, 149.5::FLOAT, 'o''mel; 7'
"""

RUN_LEDGER_INSERT = """
SELECT DISTINCT dt, dag_id, false AS is_new FROM dag_runs
UNION ALL
SELECT *, true FROM (
    SELECT run_date, 'weekly_pricing' FROM price_prediction_history WHERE run_date IS NOT NULL
    EXCEPT SELECT dt, dag_id FROM dag_runs
)
"""

LATEST_PRICES = f"""
SELECT * FROM ({_LATEST_PER_RUN}) QUALIFY run_date = max(run_date) OVER (PARTITION BY product_name)
"""

# Each nested WITH shadows a stored table with a CTE of the same name that holds the upserted rows.
WAREHOUSE_REFRESH_RUN = f"""
WITH merged_products AS MATERIALIZED ({PRODUCT_UPSERT}),
merged_sales AS MATERIALIZED (WITH product AS (FROM merged_products) FROM ({SALES_UPSERT}))
FROM (
    WITH product AS (SELECT * EXCLUDE (outcome) FROM merged_products),
    price_history AS (FROM merged_sales),
    offered AS (
        SELECT product_name, run_date, price, false AS is_new FROM ({LATEST_PRICES})
        UNION ALL
        SELECT product_name, run_date, price::FLOAT, true FROM ({MISSED_RUNS_CATCHUP})
    ),
    totals AS (
        SELECT product_name, sum(n_sales)::BIGINT AS n, sum(revenue) AS revenue
        FROM ({DAILY_DEMAND}) GROUP BY ALL
    )
    SELECT product_name, run_date, price, is_new, coalesce(n, 0) AS n_sales, revenue
    FROM offered LEFT JOIN totals USING (product_name)
    QUALIFY row_number() OVER (PARTITION BY product_name ORDER BY run_date DESC, is_new DESC) = 1
)
"""

PREDICTION_PREVIEW = f"{_HISTORY} ORDER BY pph_id LIMIT 5"

RECOMMENDATION_CHANGES = f"""
SELECT *, (price - previous_price) / nullif(abs(previous_price), 0) AS relative_change
FROM (
    SELECT product_name, run_date, price::DOUBLE AS price, lag(run_date) OVER own AS previous_date,
        lag(price::DOUBLE) OVER own AS previous_price
    FROM ({_LATEST_PER_RUN}) WINDOW own AS (PARTITION BY product_name ORDER BY run_date)
)
"""

SALES_VS_RECOMMENDED = f"""
WITH {NAMED_SALES_CTE}
SELECT pph_id, p.product_name, run_date, p.price AS recommended_price, count(*) AS n_sales,
    count(*) FILTER (s.price > p.price) AS n_above, avg(s.price::DOUBLE) AS mean_price,
    max(sale_date) AS last_date
FROM (SELECT * FROM named WHERE sale_date IS NOT NULL AND isfinite(price)) s
ASOF JOIN ({_LATEST_PER_RUN}) p ON s.product_name = p.product_name AND sale_date >= run_date
GROUP BY ALL
"""

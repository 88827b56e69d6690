"""DuckDB reference queries for :mod:`pricewalk.plans.sales`."""

from pricewalk.plans.shared_sql import (
    AMOUNT,
    DAILY_DEMAND_CTE,
    IN_WINDOW,
    NAMED_SALES_CTE,
    REVENUE,
    SALE_COLUMNS,
    WITH_ALL_RUNS,
    WITH_RUN,
)

TABLE_SCAN = f"SELECT {SALE_COLUMNS} FROM price_history"

SALES_WINDOW = f"{TABLE_SCAN} WHERE {IN_WINDOW}"

SALES_BETWEEN = (
    f"{TABLE_SCAN} WHERE sale_date BETWEEN DATE '2024-05-26' AND DATE '2024-06-02'"
)

SALES_WITH_PRODUCT = f"""
SELECT {SALE_COLUMNS}, product_name, category_id
FROM price_history JOIN product USING (product_id) WHERE {IN_WINDOW}
"""

SALES_PREVIEW = f"""
SELECT * EXCLUDE (category_id) FROM ({SALES_WITH_PRODUCT}) ORDER BY ph_id LIMIT 20
"""

PRODUCT_SALES = rf"""
SELECT * EXCLUDE (category_id) FROM ({SALES_WITH_PRODUCT})
WHERE product_name IN ('9400017', 'сыр "Лум" 27563295', 'd''orva 25044560', 'mix\b 24240489')
"""

LINE_MEASURES = f"""
SELECT ph_id, sale_date, product_id, {AMOUNT} AS sales_amount, {REVENUE} AS revenue
FROM price_history
"""

DAILY_DEMAND = f"""
WITH {NAMED_SALES_CTE}, scoped AS (SELECT *, 0 AS scope FROM named WHERE sale_date IS NOT NULL), {DAILY_DEMAND_CTE}
SELECT * EXCLUDE (scope) FROM daily
"""

SERIES_PROFILE = f"""
{WITH_RUN}, {DAILY_DEMAND_CTE},
usable AS (
    SELECT product_name, min(sale_date) AS first_date, max(sale_date) AS last_date,
        min(price) AS min_price, max(price) AS max_price, max(price) - min(price) AS price_span,
        first(sales_amount ORDER BY sale_date) AS first_demand, avg(sales_amount) AS mean_demand
    FROM daily WHERE price IS NOT NULL GROUP BY ALL
)
SELECT * FROM (
    SELECT product_name, count(*)::INT AS n_sale_days, count(price)::INT AS n_days
    FROM daily GROUP BY ALL
) LEFT JOIN usable USING (product_name)
"""

DEMAND_STEPS = f"""
{WITH_RUN}, {DAILY_DEMAND_CTE}
SELECT product_name, sale_date, (row_number() OVER own - 1)::INT AS t, sales_amount AS demand,
    first_value(sales_amount) OVER own AS first_demand
FROM daily WHERE price IS NOT NULL
WINDOW own AS (PARTITION BY product_name ORDER BY sale_date)
"""

PRODUCT_FREQUENCY = f"""
{WITH_RUN}
SELECT product_name, count(*) AS n_sales, count(DISTINCT product_id) AS n_ids,
    row_number() OVER (ORDER BY count(*) DESC, product_name) AS sales_rank
FROM scoped GROUP BY product_name
"""

TOP_PRODUCTS = f"SELECT * FROM ({PRODUCT_FREQUENCY}) WHERE sales_rank <= 3"

TOP_PRODUCT_SALES = f"""
SELECT ph_id, product_name, sales_rank,
    row_number() OVER (PARTITION BY product_name ORDER BY sale_date, ph_id) AS sale_no,
    sale_date, price, sales_qty_base, sales_qty
FROM ({SALES_WITH_PRODUCT}) JOIN ({TOP_PRODUCTS}) USING (product_name)
"""

WEEKLY_TOP_PRODUCTS = f"""
{WITH_ALL_RUNS}
SELECT scope AS window_start,
    row_number() OVER (PARTITION BY scope ORDER BY count(*) DESC, product_name) AS sales_rank,
    product_name, count(*) AS n_sales,
    (sum(count(*)) OVER (PARTITION BY scope))::BIGINT AS window_sales
FROM scoped GROUP BY scope, product_name QUALIFY sales_rank <= 3
"""

APPROX_TOP_PRODUCTS = f"""
WITH {NAMED_SALES_CTE}
SELECT product_name, row_number() OVER (ORDER BY count(*) DESC, product_name) AS sales_rank,
    count(*) AS est_sales, (SELECT count(*) FROM named) AS total_sales
FROM named GROUP BY product_name QUALIFY sales_rank <= 100
"""

"""DuckDB reference queries for :mod:`pricewalk.plans.categories`."""

from pricewalk.plans.csv_sql import CATEGORY_FILE_ROWS
from pricewalk.plans.pricing_sql import CATALOG_PRICES
from pricewalk.plans.shared_sql import AMOUNT, REVENUE, WITH_RUN

_PATHS_SQL = """
WITH RECURSIVE codes AS (
    SELECT parent AS code, category_id AS owner, nullif(child, 'NULL') AS onward FROM category
    QUALIFY category_id = min(category_id) OVER (PARTITION BY parent)
),
climbs AS (
    SELECT category_id, [category_id] AS ids, nullif(child, 'NULL') AS link,
        if(link IS NULL, 'rooted', 'climbing') AS status
    FROM category
    UNION ALL
    SELECT category_id, list_prepend(owner, ids), onward,
        CASE WHEN owner IS NULL THEN 'orphan' WHEN list_contains(ids, owner) THEN 'cycle'
             WHEN onward IS NULL THEN 'rooted' ELSE 'climbing' END
    FROM climbs LEFT JOIN codes ON link = code WHERE status = 'climbing'
)
SELECT category_id, status, CASE WHEN status = 'rooted' THEN ids END AS ids
FROM climbs WHERE status <> 'climbing'
"""

CATEGORY_PATHS = f"""
SELECT category_id, status, (len(ids) - 1)::INT AS depth, ids[1] AS root_id,
    ids[2] AS department_id, array_to_string(ids, '/') AS id_path
FROM ({_PATHS_SQL})
"""

_TOTALS = f"""count(ph_id) AS n_sales, count(DISTINCT product_name) AS n_products,
    sum({AMOUNT}) AS sales_amount, sum({REVENUE}) AS revenue"""

CATEGORY_SALES = f"""
WITH rooted AS (SELECT * FROM ({_PATHS_SQL}) WHERE status = 'rooted'),
placed AS (
    SELECT * EXCLUDE (category_id)
    FROM price_history LEFT JOIN product USING (product_id) LEFT JOIN rooted USING (category_id)
)
SELECT category_id, (len(rooted.ids) - 1)::INT AS depth, {_TOTALS}
FROM rooted LEFT JOIN (SELECT *, unnest(ids) AS category_id FROM placed) USING (category_id)
GROUP BY category_id, depth
UNION ALL
SELECT NULL, NULL, {_TOTALS} FROM placed WHERE ids IS NULL HAVING count(*) > 0
"""

CATEGORY_TOP_PRICES = f"""
{WITH_RUN},
leaders AS (
    SELECT department_id,
        row_number() OVER (PARTITION BY department_id ORDER BY count(*) DESC, product_name)
            AS sales_rank,
        product_name, count(*) AS n_sales
    FROM scoped JOIN ({CATEGORY_PATHS}) USING (category_id) WHERE department_id IS NOT NULL
    GROUP BY department_id, product_name QUALIFY sales_rank <= 3
)
SELECT leaders.*, price, is_valid FROM leaders LEFT JOIN ({CATALOG_PRICES}) USING (product_name)
"""

_LINK_BY_CODE = (
    "parent AS code, first(nullif(child, 'NULL') ORDER BY category_id) AS link"
)

CATEGORY_MERGE = f"""
WITH held AS (SELECT {_LINK_BY_CODE} FROM category WHERE parent IS NOT NULL GROUP BY parent),
listed AS (
    SELECT {_LINK_BY_CODE} FROM ({CATEGORY_FILE_ROWS}) WHERE parent IS NOT NULL GROUP BY parent
)
SELECT code,
    CASE WHEN held.code IS NULL THEN 'added' WHEN listed.code IS NULL THEN 'missing'
         WHEN held.link IS DISTINCT FROM listed.link THEN 'moved' ELSE 'same' END AS change,
    held.link AS old_link, listed.link AS new_link
FROM held FULL JOIN listed USING (code)
"""

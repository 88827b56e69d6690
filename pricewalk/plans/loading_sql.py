"""DuckDB reference queries for :mod:`pricewalk.plans.loading`."""

from pricewalk.plans.shared_sql import (
    DAILY_DEMAND_CTE,
    SALE_COLUMNS,
    SALE_DETAIL_COLUMNS,
)

_LOAD_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS n_read,
        count(*) AS n_loaded, max({key}) AS max_id FROM loaded_{table}"""
    for table, key in (
        ("category", "category_id"),
        ("product", "product_id"),
        ("price_history", "ph_id"),
        ("price_prediction_history", "pph_id"),
    )
)

SCHEMA_BOOTSTRAP = f"""
WITH loaded_category AS (
    SELECT * FROM category WHERE (length(parent) > 10 OR length(child) > 10) IS NOT TRUE
),
loaded_product AS (
    SELECT * FROM product
    WHERE coalesce(length(product_name), 0) <= 20
        AND (category_id IS NULL OR category_id IN (SELECT category_id FROM loaded_category))
),
loaded_price_history AS (
    SELECT * FROM price_history
    WHERE product_id IS NULL OR product_id IN (SELECT product_id FROM loaded_product)
),
loaded_price_prediction_history AS (
    SELECT * FROM price_prediction_history
    WHERE product_name IS NULL OR product_name IN (SELECT product_name FROM loaded_product)
)
SELECT table_name, n_read, n_loaded, n_read - n_loaded AS n_rejected, max_id FROM ({_LOAD_COUNTS_SQL})
"""

_VALIDATED_FEED_CTE = """verdicts AS (
    SELECT *, coalesce(fault, CASE WHEN row_number() OVER own > 1 THEN 'repeated_key' END) AS reason
    FROM (
        SELECT DISTINCT *,
            CASE WHEN ph_id IS NULL THEN 'null_key'
                 WHEN product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product)
                     THEN 'unknown_product'
                 WHEN ph_id IN (SELECT ph_id FROM price_history) THEN 'already_stored' END AS fault
        FROM price_history_feed
    )
    WINDOW own AS (PARTITION BY ph_id, fault ORDER BY received_at, feed_id)
)"""

INCREMENTAL_INGEST = f"WITH {_VALIDATED_FEED_CTE} SELECT {SALE_COLUMNS} FROM verdicts WHERE reason IS NULL"


def _upsert_sql(table: str, key: str, columns: str, valid_condition: str) -> str:
    return f"""
WITH winners AS (
    SELECT {columns} FROM {table}_feed WHERE {key} IS NOT NULL AND {valid_condition}
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY received_at DESC, feed_id DESC) = 1
),
changed AS (SELECT * FROM winners EXCEPT SELECT {columns} FROM {table})
SELECT *, if({key} IN (SELECT {key} FROM {table}), 'updated', 'inserted') AS outcome FROM changed
UNION ALL
SELECT {columns}, 'kept' FROM {table} ANTI JOIN changed USING ({key})
"""


SALES_UPSERT = _upsert_sql(
    "price_history",
    "ph_id",
    SALE_COLUMNS,
    "(product_id IS NULL OR product_id IN (SELECT product_id FROM product))",
)

PRODUCT_UPSERT = _upsert_sql(
    "product",
    "product_id",
    "product_id, product_name, category_id",
    """coalesce(length(product_name), 0) <= 20
    AND (category_id IS NULL OR category_id IN (SELECT category_id FROM category))""",
)

INGEST_QUARANTINE = f"""
WITH {_VALIDATED_FEED_CTE},
retried AS (
    SELECT feed_id FROM verdicts
    WHERE reason = 'unknown_product'
        AND product_id IN (SELECT product_id FROM ({PRODUCT_UPSERT}))
        AND ph_id NOT IN (SELECT ph_id FROM price_history)
        AND ph_id NOT IN (SELECT ph_id FROM verdicts WHERE reason IS NULL)
    QUALIFY row_number() OVER (PARTITION BY ph_id ORDER BY received_at, feed_id) = 1
)
SELECT feed_id, ph_id, product_id, reason, feed_id IN (SELECT feed_id FROM retried) AS released
FROM verdicts WHERE reason IS NOT NULL
"""


def _daily_demand_sql(sales_sql: str, products_sql: str) -> str:
    return f"""
WITH scoped AS (
    SELECT *, 0 AS scope FROM ({sales_sql}) JOIN ({products_sql}) USING (product_id)
    WHERE product_name IS NOT NULL AND sale_date IS NOT NULL
),
{DAILY_DEMAND_CTE}
SELECT * EXCLUDE (scope) FROM daily
"""


DAILY_DEMAND_REFRESH = _daily_demand_sql(SALES_UPSERT, "FROM product")

RENAMED_DEMAND_REFRESH = _daily_demand_sql("FROM price_history", PRODUCT_UPSERT)

SURROGATE_KEYS = f"""
SELECT feed_id,
    row_number() OVER (ORDER BY received_at, feed_id) + (
        SELECT coalesce(max(ph_id), 0)
        FROM (SELECT ph_id FROM price_history UNION ALL SELECT ph_id FROM price_history_feed)
    ) AS ph_id,
    {SALE_DETAIL_COLUMNS}
FROM (SELECT DISTINCT * FROM price_history_feed WHERE ph_id IS NULL)
"""

LOAD_DELAYS = """
WITH delays AS (
    SELECT (loaded_at::DATE - sale_date)::INT AS delay_days
    FROM price_history LEFT JOIN price_history_loads USING (ph_id)
)
SELECT *, (SELECT avg((delay_days <= counts.delay_days)::INT) FROM delays) AS loaded_share
FROM (SELECT delay_days, count(*) AS n_sales FROM delays GROUP BY delay_days) counts
"""

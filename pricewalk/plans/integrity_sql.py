"""DuckDB reference queries for :mod:`pricewalk.plans.integrity`."""

from pricewalk.plans.csv_sql import FIELDS, try_cast_sql

PRIMARY_KEY_CHECK = """
WITH counted AS (
    SELECT table_name, key_text, bool_or(is_stored) AS is_stored, count(*) AS n_rows
    FROM (
        SELECT 'price_history_feed' AS table_name, ph_id::VARCHAR AS key_text,
            ph_id IN (SELECT ph_id FROM price_history) AS is_stored
        FROM (SELECT DISTINCT feed_id, ph_id FROM price_history_feed)
        UNION ALL
        SELECT 'product_feed', product_id::VARCHAR, product_id IN (SELECT product_id FROM product)
        FROM (SELECT DISTINCT feed_id, product_id FROM product_feed)
        UNION ALL
        SELECT 'price_prediction_history', strftime(run_date, '%Y-%m-%d') || '|' || product_name,
            false
        FROM price_prediction_history
    )
    GROUP BY table_name, key_text
)
SELECT table_name, key_text, 'null_key' AS problem, n_rows FROM counted WHERE key_text IS NULL
UNION ALL
SELECT table_name, key_text, 'repeated_key', n_rows FROM counted
WHERE key_text IS NOT NULL AND n_rows > 1
UNION ALL
SELECT table_name, key_text, 'already_stored', n_rows FROM counted WHERE is_stored
"""

FOREIGN_KEY_CHECK = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, {column}::VARCHAR AS missing_value,
    count(*) AS n_rows
FROM {table} WHERE {column} IS NOT NULL AND ({column} IN ({valid_keys_sql})) IS NOT TRUE GROUP BY {column}
"""
    for table, column, valid_keys_sql in (
        ("price_history", "product_id", "SELECT product_id FROM product"),
        ("price_history_feed", "product_id", "SELECT product_id FROM product"),
        ("product", "category_id", "SELECT category_id FROM category"),
        ("product_feed", "category_id", "SELECT category_id FROM category"),
        (
            "price_prediction_history",
            "product_name",
            "SELECT product_name FROM product",
        ),
        ("category", "child", "SELECT parent FROM category UNION SELECT 'NULL'"),
    )
)


def _column_counts_sql(table: str, column: str, max_length: int | None = None) -> str:
    not_finite = (
        f"NOT isfinite({column})" if column in ("price", "sales_qty_base") else "false"
    )
    length = f"length({column})" if max_length else "NULL::INT"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
    count(*) - count({column}) AS n_null, count(*) FILTER ({not_finite}) AS n_not_finite,
    count(*) FILTER ({length} > {max_length or 0}) AS n_too_long, max({length})::INT AS max_length
FROM {table}
"""


COLUMN_CHECK = " UNION ALL ".join(
    [
        *(_column_counts_sql("category", column, 10) for column in ("parent", "child")),
        *(
            _column_counts_sql(table, "product_name", 20)
            for table in ("product", "product_feed")
        ),
        *(
            _column_counts_sql(table, column)
            for table in ("price_history", "price_history_feed")
            for column in (
                "sale_date",
                "price",
                "sales_qty_base",
                "sales_qty",
                "product_id",
            )
        ),
    ]
)

_FIRST_FITTING_TYPE = " ".join(
    f"WHEN count({try_cast_sql('field', sql_type)}) = count(field) THEN '{sql_type.lower()}'"
    for sql_type in ("INT", "BIGINT", "DOUBLE", "DATE")
)

CSV_TYPE_INFERENCE = f"""
WITH lines AS (SELECT *, {FIELDS} AS fields FROM merge_csv_lines),
names AS (
    SELECT file_name, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS column_name
    FROM lines WHERE line_no = 1
),
cells AS (
    SELECT file_name, generate_subscripts(body.fields, 1) AS column_no, unnest(body.fields) AS field
    FROM lines body JOIN (SELECT * FROM lines WHERE line_no = 1) head USING (file_name)
    WHERE body.line_no > 1 AND len(body.fields) = len(head.fields)
        AND body.line_text <> head.line_text
)
SELECT file_name, column_no::INT AS column_no, column_name,
    CASE WHEN count(field) = 0 THEN 'string' {_FIRST_FITTING_TYPE} ELSE 'string' END
        AS inferred_type,
    count(field) AS n_values
FROM names LEFT JOIN cells USING (file_name, column_no)
GROUP BY file_name, column_no, column_name
"""

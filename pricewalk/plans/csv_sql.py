"""DuckDB reference SQL for strict CSV parsing."""

_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'

# Split line_text into unquoted fields, with empty fields as null. Null if the quoting is malformed.
FIELDS = f"""CASE WHEN regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') THEN [
    nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')
    FOR f IN regexp_extract_all(line_text || ',', '{_FIELD_PATTERN},', 1)
] END"""

_TYPE_PATTERNS = {
    "INT": "[+-]?[0-9]+",
    "BIGINT": "[+-]?[0-9]+",
    "FLOAT": "[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?",
    "DOUBLE": "[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?",
    "DATE": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def try_cast_sql(string_expr: str, sql_type: str) -> str:
    """Build SQL that strictly casts ``string_expr`` to ``sql_type``, yielding null if invalid."""
    cast_expr = f"TRY_CAST({string_expr} AS {sql_type})"
    is_valid = (
        f"year({cast_expr}) > 0"
        if sql_type == "DATE"
        else f"isfinite({cast_expr}::DOUBLE)"
    )
    return f"CASE WHEN regexp_full_match({string_expr}, '{_TYPE_PATTERNS[sql_type]}') AND {is_valid} THEN {cast_expr} END"


CATEGORY_FILE_ROWS = f"""
SELECT {try_cast_sql("fields[1]", "BIGINT")} AS category_id, nullif(fields[2], 'NULL') AS parent,
    nullif(fields[3], 'NULL') AS child
FROM (SELECT *, {FIELDS} AS fields FROM category_csv_lines WHERE line_no > 1)
WHERE len(fields) = 3 AND category_id IS NOT NULL
    AND (length(parent) > 10 OR length(child) > 10) IS NOT TRUE
QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY file_name, line_no) = 1
"""

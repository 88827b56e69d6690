"""Parse raw CSV lines (``file_name``, ``line_no``, ``line_text``) into typed rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewalk.functions.csv_fields import unquote_field, split_fields, try_cast_strict
from pricewalk.functions.sql import array, case_when, literal, is_in, struct
from pricewalk.operators.constraints import ACCEPTED, length_rules
from pricewalk.operators.frames import aggregate, first_per_key, unpack_struct
from pricewalk.operators.joins import join_dimension
from pricewalk.sources.schemas import CATEGORIES, NAMED_SALE_TYPES, NULL_LINK_SENTINEL

INFERRED_TYPES = ("int", "bigint", "double", "date")

SALES_HEADER = tuple(
    "date" if name == "sale_date" else name for name in NAMED_SALE_TYPES
)

# Maps each declared type to the inferred types that are compatible with it.
_COMPATIBLE_TYPES = {
    "int": ("int",),
    "bigint": ("int", "bigint"),
    "float": ("int", "bigint", "double"),
    "date": ("date",),
    "string": (*INFERRED_TYPES, "string"),
}

_LINE_KEY = ["file_name", "line_no"]


def _with_fields(lines: DataFrame) -> DataFrame:
    return unpack_struct(lines, struct(fields=split_fields("line_text")))


def parse_lines(
    lines: DataFrame, schema: Mapping[str, str], null_value: str | None = None
) -> DataFrame:
    """Add a typed column per schema field and a rejection ``reason``, null for valid lines.

    Malformed lines never raise an error, and no line is dropped. Use :func:`filter_data_lines` to
    skip headers and empty lines.
    """
    field_exprs = {
        name: unquote_field(f"get(fields, {index})")
        for index, name in enumerate(schema)
    }
    if null_value is not None:
        field_exprs = {
            name: f"nullif({expr}, {literal(null_value)})"
            for name, expr in field_exprs.items()
        }
    rules = {
        "broken_quoting": "fields IS NULL",
        "wrong_field_count": f"size(fields) != {len(schema)}",
        **{
            f"bad_{name}": f"texts.{name} IS NOT NULL AND {name} IS NULL"
            for name in schema
        },
    }
    tokenised = unpack_struct(_with_fields(lines), struct(texts=struct(**field_exprs)))
    typed_values = struct(
        **{
            name: try_cast_strict(f"texts.{name}", dtype)
            for name, dtype in schema.items()
        }
    )
    return unpack_struct(tokenised, typed_values).selectExpr(
        *lines.columns, *schema, f"{case_when(rules)} AS reason"
    )


def parse_sales(lines: DataFrame) -> DataFrame:
    """Parse sales lines that include a product name, keeping raw text only for rejected lines."""
    parsed = parse_lines(lines, NAMED_SALE_TYPES)
    return parsed.withColumn("line_text", F.expr(f"IF({ACCEPTED}, NULL, line_text)"))


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Drop empty lines and each file's header (line 1)."""
    return lines.filter("line_no > 1 AND line_text IS DISTINCT FROM ''")


def parse_categories(lines: DataFrame) -> DataFrame:
    """Parse and validate category lines, accepting only the first valid line for each id."""
    reason_expr = case_when(
        {"null_key": "category_id IS NULL", **length_rules(CATEGORIES)}
    )
    columns = [*lines.columns, *CATEGORIES.columns]
    validated = parse_lines(
        filter_data_lines(lines), CATEGORIES.types, NULL_LINK_SENTINEL
    ).selectExpr(*columns, f"coalesce(reason, {reason_expr}) AS reason")
    valid_lines = validated.filter(ACCEPTED).selectExpr("category_id", *_LINE_KEY)
    first_lines = first_per_key(valid_lines, ["category_id"], _LINE_KEY)
    first_flags = first_lines.selectExpr(*_LINE_KEY, "true AS is_first")
    return validated.join(first_flags, _LINE_KEY, "left").selectExpr(
        *columns, "coalesce(reason, IF(is_first, NULL, 'repeated_key')) AS reason"
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values in each column of each file.

    Ignores repeated headers, lines with malformed quoting and lines whose field count differs from
    the header's.
    """
    headers = _with_fields(lines.filter("line_no = 1")).selectExpr(
        "file_name", "line_text AS header", "fields AS names"
    )
    header_widths = headers.selectExpr(
        "file_name", "header", "array_size(names) AS width"
    )
    data_lines = _with_fields(lines.filter("line_no > 1"))
    values = (
        join_dimension(data_lines, header_widths, "file_name", "line_no", origin=lines)
        .filter("array_size(fields) = width AND line_text != header")
        .selectExpr("file_name", "posexplode(fields) AS (place, field)")
        .selectExpr("file_name", "place", f"{unquote_field('field')} AS value")
    )
    type_checks = {
        dtype: f"count(value) > 0 AND count({try_cast_strict('value', dtype)}) = count(value)"
        for dtype in INFERRED_TYPES
    }
    column_key = ["file_name", "place"]
    inferred = aggregate(
        values, column_key, f"{case_when(type_checks)} AS kind", "count(value) AS n"
    )
    column_names = headers.selectExpr(
        "file_name", "posexplode(names) AS (place, field)"
    )
    return column_names.join(inferred, column_key, "left").selectExpr(
        "file_name",
        "place + 1 AS column_no",
        f"{unquote_field('field')} AS column_name",
        "coalesce(kind, 'string') AS inferred_type",
        "coalesce(n, 0) AS n_values",
    )


def validate_sales_files(lines: DataFrame) -> DataFrame:
    """Return each file's ``status`` and, if its header is valid, its ``inferred_types``.

    The status is ``wrong_header`` if line 1 does not exactly match :data:`SALES_HEADER`,
    ``drifted`` if a column needs a wider type than the sales schema declares, else ``loaded``.
    """
    column_struct = "struct(column_no, column_name, inferred_type, n_values)"
    file_schemas = aggregate(
        infer_types(lines),
        ["file_name"],
        f"sort_array(collect_list({column_struct})) AS c",
    )
    is_compatible = " AND ".join(
        f"(c[{index}].n_values = 0 OR {is_in(f'c[{index}].inferred_type', _COMPATIBLE_TYPES[dtype])})"
        for index, dtype in enumerate(NAMED_SALE_TYPES.values())
    )
    header_matches = f"c.column_name <=> {array(map(literal, SALES_HEADER))}"
    status = case_when(
        {"wrong_header": f"NOT {header_matches}", "loaded": is_compatible}, "drifted"
    )
    all_files = lines.filter("line_no = 1").select("file_name")
    return all_files.join(file_schemas, "file_name", "left").selectExpr(
        "file_name",
        f"{status} AS status",
        f"IF({header_matches}, array_join(c.inferred_type, ','), NULL) AS inferred_types",
    )

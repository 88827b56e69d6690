"""Validate DataFrames against primary key, foreign key and length constraints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pricewalk.functions.numeric import is_finite
from pricewalk.functions.sql import array, case_when, literal, struct
from pricewalk.operators.frames import aggregate
from pricewalk.operators.joins import (
    join_dimension,
    split_by_keys,
    prefilter_stored_rows,
    sum_by_key,
)
from pricewalk.sources.schemas import TableSpec
from pricewalk.sources.scratch import materialise_to_parquet
from pricewalk.sources.sizes import is_broadcastable
from pricewalk.sources.snapshot import TableSource

ACCEPTED = "reason IS NULL"
REJECTED = "reason IS NOT NULL"


def length_rules(spec: TableSpec) -> dict[str, str]:
    """Return predicates that detect length violations, keyed by rejection reason."""
    limits = spec.max_lengths.items()
    return {
        f"{column}_too_long": f"length({column}) > {limit}" for column, limit in limits
    }


def with_rejection_reason(
    df: DataFrame,
    spec: TableSpec,
    tables: TableSource,
    required: str | None = None,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Add a ``reason`` column with each row's first constraint violation, or null if it is valid.

    The checks are, in order: ``null_key`` for a null in the ``required`` column,
    ``<column>_too_long``, and ``unknown_<table>`` for a foreign key missing from the referenced
    table in ``tables``. Nulls in other columns are allowed.

    If the rows come from an incoming batch, pass it as ``origin``. Referenced tables are then
    prefiltered to the batch's keys, so a small batch never causes a large table to be shuffled.
    For a large batch, only the keys and the rows that may have an unmatched key are shuffled.
    """
    rules = {"null_key": f"{required} IS NULL"} if required else {}
    rules |= length_rules(spec)
    validated = df
    origin_df = df if origin is None else origin
    row_id = ", ".join(spec.key)
    for column, target in spec.links.items():
        ref_keys = tables.read(target).selectExpr(column)
        flag_column = f"{target.name}_mark"
        if target.key != (column,):
            ref_keys = ref_keys.distinct()
        elif origin is not None:
            ref_keys = prefilter_stored_rows(ref_keys, origin, column)
        if origin is None or is_broadcastable(origin) or is_broadcastable(ref_keys):
            known_flags = ref_keys.selectExpr(column, f"true AS {flag_column}")
            validated = join_dimension(
                validated, known_flags, column, row_id, "left", origin_df
            )
            is_unknown = f"{column} IS NOT NULL AND {flag_column} IS NULL"
        else:
            batch_keys = origin.select(column).dropna().distinct()
            unknown_keys = materialise_to_parquet(
                batch_keys.join(ref_keys, column, "left_anti")
            )
            candidates, unaffected = split_by_keys(validated, unknown_keys, [column])
            unknown_flags = unknown_keys.selectExpr(column, f"true AS {flag_column}")
            flagged = join_dimension(
                candidates, unknown_flags, column, row_id, "left", origin_df
            )
            validated = flagged.unionByName(unaffected, allowMissingColumns=True)
            is_unknown = f"{flag_column} IS NOT NULL"
        rules[f"unknown_{target.name}"] = is_unknown
    return validated.selectExpr(*df.columns, f"{case_when(rules)} AS reason")


def find_key_violations(
    df: DataFrame, keys: Sequence[str], target: DataFrame | None = None
) -> DataFrame:
    """Return ``key_text``, ``problem`` and ``n_rows`` for null, duplicate and already stored keys.

    Keys with a null in any column are counted together. ``target``, if given, is the destination
    table; its own keys must be unique.
    """
    keys = list(keys)
    all_not_null = " AND ".join(f"{column} IS NOT NULL" for column in keys)
    key_values = df.selectExpr(
        *(f"IF({all_not_null}, {column}, NULL) AS {column}" for column in keys)
    )
    counts = aggregate(key_values, keys, "count(*) AS n_rows")
    rules = {
        "null_key": f"NOT ({all_not_null})",
        "repeated_key": f"{all_not_null} AND n_rows > 1",
    }
    if target is not None:
        counts = counts.join(
            target.selectExpr(*keys, "true AS is_stored"), keys, "left"
        )
        rules["already_stored"] = "is_stored"
    key_casts = ", ".join(f"string({column})" for column in keys)
    violations = array(
        f"IF({condition}, {literal(name)}, NULL)" for name, condition in rules.items()
    )
    return counts.selectExpr(
        f"IF({all_not_null}, concat_ws('|', {key_casts}), NULL) AS key_text",
        f"explode({violations}) AS problem",
        "n_rows",
    ).filter("problem IS NOT NULL")


def find_foreign_key_violations(
    df: DataFrame, column: str, target: DataFrame, target_column: str
) -> DataFrame:
    """Return each non-null foreign key value missing from the target, with its ``n_rows``.

    A small target is broadcast. Otherwise both sides are counted in a single aggregation, in which
    the number of values per task does not grow with table size.
    """
    foreign_keys = df.selectExpr(f"{column} AS value", "1L AS n_rows", "0L AS n_known")
    ref_keys = target.selectExpr(
        f"{target_column} AS value", "0L AS n_rows", "1L AS n_known"
    )
    foreign_keys, ref_keys = (
        side.filter("value IS NOT NULL") for side in (foreign_keys, ref_keys)
    )
    if is_broadcastable(ref_keys):
        orphans = foreign_keys.join(ref_keys, "value", "left_anti")
        missing = aggregate(orphans, ["value"], "count(*) AS n_rows")
    else:
        missing = sum_by_key(foreign_keys.union(ref_keys), "value").filter(
            "n_known = 0"
        )
    return missing.selectExpr(
        f"{literal(column)} AS column_name", "string(value) AS missing_value", "n_rows"
    )


def profile_columns(
    df: DataFrame, spec: TableSpec, columns: Sequence[str]
) -> DataFrame:
    """Count nulls, non-finite values and length violations in the given columns in one scan."""

    def build_stats_expr(column: str) -> str:
        dtype = spec.types[column]
        limit = spec.max_lengths.get(column)
        is_float = dtype in ("float", "double")
        return struct(
            column_name=literal(column),
            n_rows="count(*)",
            n_null=f"count_if({column} IS NULL)",
            n_not_finite=f"count_if(NOT {is_finite(column)})" if is_float else "0L",
            n_too_long=(
                "0L" if limit is None else f"count_if(length({column}) > {limit})"
            ),
            max_length=f"max(length({column}))" if dtype == "string" else "int(NULL)",
        )

    return df.selectExpr(
        f"{array(map(build_stats_expr, columns))} AS report"
    ).selectExpr("inline(report)")

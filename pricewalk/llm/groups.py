"""Helpers for joining rows to their group aggregates when the keys may be heavily skewed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode

from pricewalk.operators.frames import aggregate
from pricewalk.sources.scratch import materialise_to_parquet
from pricewalk.sources.sizes import get_shuffle_partitions

_MIN_SALTS = 1024
_MAX_BROADCAST_ENTRIES = 2_000_000


def with_group_aggregates(
    df: DataFrame, key: str, row_id: str, *aggregates: str
) -> DataFrame:
    """Add group aggregates to each row, like a window partitioned by the non-null ``key``.

    A window shuffles a whole group into one task. This uses map-side aggregation and a salted join
    instead. Each result is replicated only to the salts present in its group, so a single-row group
    needs one aggregate row and a hot key is spread across all tasks.

    Args:
        df: Input DataFrame, which must not have a ``salt`` column.
        key: The column to group by.
        row_id: Expression hashed to derive the salt. It should vary within a group.
        aggregates: SQL aggregates with aliases.
    """
    n_salts = max(get_shuffle_partitions(df), _MIN_SALTS)
    salted = df.selectExpr("*", f"int(pmod(xxhash64({row_id}), {n_salts})) AS salt")
    groups = aggregate(salted, [key], *aggregates, "collect_set(salt) AS salt")
    return salted.join(groups.withColumn("salt", explode("salt")), [key, "salt"]).drop(
        "salt"
    )


def apply_join_hint(df: DataFrame, n_entries: int) -> DataFrame:
    """Add a broadcast hint to a small table of ids or spans before joining it to full documents.

    ``n_entries`` is the total number of ids or spans. Up to two million are broadcast to avoid
    shuffling the document text. Larger inputs use a shuffle join.
    """
    return broadcast(df) if n_entries <= _MAX_BROADCAST_ENTRIES else df


def materialise_doc_ids(df: DataFrame) -> DataFrame:
    """Materialise the ``doc_id`` column for a semi- or anti-join that filters documents."""
    ids = materialise_to_parquet(df.select("doc_id"))
    return apply_join_hint(ids, ids.count())

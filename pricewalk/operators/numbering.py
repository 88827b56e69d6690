"""Distributed, gapless row numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pricewalk.functions.sql import array
from pricewalk.operators.frames import aggregate
from pricewalk.sources.scratch import checkpoint_rows


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_column: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers from ``after + 1`` as ``output_column``, sorted by ``order_by``.

    An unpartitioned ``row_number`` would move all rows to one task. Instead, rows are
    range-partitioned and numbered within each partition, and only per-partition statistics are
    collected. Spark resamples range bounds whenever it plans a sort, so the sorted rows are
    checkpointed first.
    """
    sorted_df = checkpoint_rows(
        df.orderBy(*map(expr, order_by)).selectExpr(
            "*",
            "spark_partition_id() AS range_no",
            "monotonically_increasing_id() AS place",
        )
    )
    partition_stats = aggregate(
        sorted_df, ["range_no"], "min(place)", "count(*)"
    ).collect()
    offsets = [0] * (max((row.range_no for row in partition_stats), default=0) + 1)
    for partition_id, first_id, n_rows in sorted(partition_stats):
        offsets[partition_id] = after + 1 - first_id
        after += n_rows
    offset_array = array(f"{offset}L" for offset in offsets)
    return sorted_df.selectExpr(
        *df.columns, f"place + {offset_array}[range_no] AS {output_column}"
    )

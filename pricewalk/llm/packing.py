"""Training sequence packing with the Sum-of-Squares bin packing algorithm (Csirik et al., 2006).

Let N(g) be the number of open sequences with exactly g tokens of remaining capacity. Document
pieces are placed longest first, each in the sequence that minimises the sum of N(g) squared. This
fills sequences exactly where possible, and otherwise leaves a wide range of gaps for later pieces.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricewalk.operators.frames import aggregate
from pricewalk.operators.numbering import number_rows
from pricewalk.sources.scratch import materialise_to_parquet


def pack_pieces(
    pieces: DataFrame, capacity: int, shard_pieces: int = 50_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence.

    Pieces are ranked by length and sharded round-robin, so every shard has the same length
    distribution and copies of a document are spread across shards. Duplicate rows are each packed.
    The result is independent of the input partitioning. Empty input returns no rows.

    Args:
        pieces: ``doc_id``, ``piece`` and ``length``. Other columns are passed through, but existing
            ``sequence_id`` and ``offset`` columns are replaced.
        capacity: Maximum number of tokens per sequence.
        shard_pieces: Maximum number of pieces packed together in one task.

    Raises:
        ValueError: If a length is null or outside the range 1 to ``capacity``.
    """
    indexed_pieces = materialise_to_parquet(
        pieces.drop("sequence_id", "offset").selectExpr(
            "struct(*) AS carried", "monotonically_increasing_id() AS serial"
        )
    )
    keys = indexed_pieces.select(
        "serial", "carried.length", "carried.doc_id", "carried.piece"
    )
    valid_count_expr = f"count_if(length BETWEEN 1 AND {capacity})"
    n_pieces, n_valid = keys.selectExpr("count(*)", valid_count_expr).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces have no length from 1 to {capacity}"
        )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("rank")
        bin_ids, offsets = pack_sum_of_squares(shard["length"].to_pylist(), capacity)
        columns = [shard["serial"], shard["rank"].take(bin_ids), offsets]
        return pa.table(columns, ["serial", "sequence_id", "offset"])

    ranked = number_rows(
        keys, ["-length", "doc_id", "piece", "serial"], "rank", after=-1
    )
    n_shards = max(1, math.ceil(n_pieces / shard_pieces))
    assignments = (
        ranked.selectExpr("serial", "length", "rank", f"rank % {n_shards} AS shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, "serial long, sequence_id long, offset long")
    )
    return indexed_pieces.join(assignments, "serial").select(
        "carried.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the token ``ids`` of packed pieces into one row per sequence.

    Returns ``sequence_id``, ``length``, the unpadded ``ids``, and the ``doc_ids`` and ``offsets``
    of the pieces, which a trainer can use to mask attention across documents.
    """
    sorted_pieces = "sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"
    return aggregate(
        packed, ["sequence_id"], "sum(length) AS length", sorted_pieces
    ).selectExpr(
        "sequence_id",
        "length",
        "aggregate(pieces, X'', (ids, next) -> concat(ids, next.ids)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def pack_sum_of_squares(
    lengths: list[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items in input order and return each item's bin id and offset within that bin.

    A bin's id is the index of its first item. A new bin is opened only when the item fits in no
    open bin. Ties are broken by the smallest remaining capacity (best fit).
    """
    gap_counts = np.zeros(capacity, np.int64)
    bins_by_gap: list[list[int]] = [[] for _ in range(capacity)]
    bin_ids = np.arange(len(lengths))
    offsets = np.zeros(len(lengths), np.int64)
    for item, length in enumerate(lengths):
        gap = capacity
        residuals = np.flatnonzero(gap_counts[length:])
        if len(residuals):
            # N(gap) decreases by one, and N(gap - length) increases by one unless the bin becomes full.
            deltas = (
                1
                - 2 * gap_counts[residuals + length]
                + (2 * gap_counts[residuals] + 1) * (residuals > 0)
            )
            gap = int(residuals[deltas.argmin()]) + length
            gap_counts[gap] -= 1
            bin_ids[item], offsets[item] = bins_by_gap[gap].pop(), capacity - gap
        if gap > length:
            gap_counts[gap - length] += 1
            bins_by_gap[gap - length].append(bin_ids[item])
    return bin_ids, offsets

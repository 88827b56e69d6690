"""A blocked Bloom filter for hashes that may occur more than once.

Each hash sets a few bits in one 64-bit block of the ``seen`` filter; bits that were already set are
recorded in a second filter, ``repeated``. These filter pairs merge losslessly, so each task builds
its own and shuffles only the blocks it updated, and one task merges each shard. ``seen`` grows with
the data and never leaves the executors. ``repeated`` is sparse, and is OR-folded to a bounded size
before it is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from pricewalk.operators.frames import aggregate
from pricewalk.sources.sizes import get_shuffle_partitions

MAX_FILTER_BYTES = 128 << 20

# A hash sets one bit in each byte of its block.
_BITS_PER_HASH = 8
_MAX_SHARD_BLOCKS = 1 << 20
# There is at most one distinct duplicated hash per two rows, so each gets at least 16 bits.
_ROWS_PER_MERGED_BLOCK = 8

_PARTIAL_FILTER_SCHEMA = (
    "shard long, blocks array<int>, seen array<long>, repeated array<long>"
)


def build_duplicate_filter(
    df: DataFrame, hash_expr: str, max_bytes: int = MAX_FILTER_BYTES
) -> Column:
    """Build a Bloom filter from ``df`` and return a predicate for use in a second pass.

    The predicate is true for every value of ``hash_expr`` that occurs more than once, with few
    false positives. If there are too many duplicated values for ``max_bytes``, the false positive
    rate rises, but there are never false negatives.

    Args:
        df: A materialised DataFrame, which is counted and then scanned.
        hash_expr: SQL expression for a non-null, uniformly distributed 64-bit hash.
        max_bytes: Maximum size of the filter that is collected and broadcast.
    """
    n_rows = df.count()
    n_folded = max(1, min(n_rows // _ROWS_PER_MERGED_BLOCK, max_bytes // 8))
    n_blocks = n_folded * max(1, n_rows // n_folded)
    shard_blocks = min(_MAX_SHARD_BLOCKS, n_blocks // get_shuffle_partitions(df) + 1)

    def merge(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield _merge_shard(key[0].as_py() * shard_blocks, shard_blocks, batches)

    build_filters = partial(
        _build_partial_filters, n_blocks=n_blocks, shard_blocks=shard_blocks
    )
    partial_filters = df.selectExpr(f"{hash_expr} AS hashed").mapInArrow(
        build_filters, _PARTIAL_FILTER_SCHEMA
    )
    blocks = partial_filters.groupBy("shard").applyInArrow(
        merge, "block long, bits long"
    )
    folded = aggregate(
        blocks, [f"block % {n_folded} AS block"], "bit_or(bits) AS bits"
    ).toArrow()
    repeated = np.zeros(n_folded, np.int64)
    repeated[folded["block"].to_numpy()] = folded["bits"].to_numpy()
    broadcast_filter = df.sparkSession.sparkContext.broadcast(repeated)

    def might_contain(column: pa.Array) -> pa.Array:
        hashes = column.to_numpy()
        bits = _bloom_bit_masks(hashes)
        return pa.array(broadcast_filter.value[hashes % n_folded] & bits == bits)

    return arrow_udf(might_contain, "boolean")(expr(hash_expr))


def _bloom_bit_masks(hashes: np.ndarray) -> np.ndarray:
    bits = np.zeros_like(hashes)
    for byte in range(_BITS_PER_HASH):
        bits |= 1 << (8 * byte + (hashes >> (61 - 3 * byte) & 7))
    return bits


def _build_partial_filters(
    batches: Iterator[pa.RecordBatch], n_blocks: int, shard_blocks: int
) -> Iterator[pa.RecordBatch]:
    """Build a filter pair for each batch and yield its non-empty blocks, grouped by shard."""
    for batch in batches:
        hashes, counts = np.unique(batch["hashed"].to_numpy(), return_counts=True)
        blocks, block_indices = np.unique(hashes % n_blocks, return_inverse=True)
        bits = _bloom_bit_masks(hashes)
        seen, repeated = np.zeros((2, len(blocks)), np.int64)
        np.bitwise_or.at(repeated, block_indices[counts > 1], bits[counts > 1])
        while len(block_indices):
            update_indices, first_indices = np.unique(block_indices, return_index=True)
            repeated[update_indices] |= seen[update_indices] & bits[first_indices]
            seen[update_indices] |= bits[first_indices]
            block_indices = np.delete(block_indices, first_indices)
            bits = np.delete(bits, first_indices)

        shards, starts = np.unique(blocks // shard_blocks, return_index=True)
        offsets = pa.array(np.append(starts, len(blocks)), pa.int32())
        local_blocks = (blocks % shard_blocks).astype(np.int32)
        list_columns = [
            pa.ListArray.from_arrays(offsets, values)
            for values in (local_blocks, seen, repeated)
        ]
        yield pa.record_batch(
            [shards, *list_columns], ["shard", "blocks", "seen", "repeated"]
        )


def _merge_shard(
    first_block: int, shard_blocks: int, batches: Iterator[pa.RecordBatch]
) -> pa.RecordBatch:
    """Merge a shard's partial filters and return the ``repeated`` blocks that can match a hash."""
    seen, repeated = np.zeros((2, shard_blocks), np.int64)
    for batch in batches:
        for row in zip(batch["blocks"], batch["seen"], batch["repeated"]):
            blocks, partial_seen, partial_repeated = (
                field.values.to_numpy() for field in row
            )
            repeated[blocks] |= partial_repeated | (seen[blocks] & partial_seen)
            seen[blocks] |= partial_seen
    matchable_blocks = np.flatnonzero(
        repeated.view(np.uint8).reshape(shard_blocks, 8).all(axis=1)
    )
    return pa.record_batch(
        {"block": first_block + matchable_blocks, "bits": repeated[matchable_blocks]}
    )

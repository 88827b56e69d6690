"""Find candidate regions of documents that may contain a passage shared with another document.

A seed is a word n-gram long enough to anchor an alignment. All seeds are used, without sampling.
Seeds that occur in the same set of documents get the same ``key``, so a repeated line produces one
key rather than a dozen.

Every seed in a passage has a document frequency at least as high as the passage's rarest seed. A
seed is therefore only needed where seeds of similar or higher frequency span a full passage around
it. This prunes isolated boilerplate lines without missing any passage.

There is one seed per word, so seeds are shuffled as compressed blocks (``parcels``) instead of
rows. To limit peak disk usage, they are processed in multiple passes (indexed by ``wave``), and
only the shared seeds from each pass are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pricewalk.llm.batches import chunk_texts, explode_indices
from pricewalk.llm.chaining import MATCH_WORDS, kmer_hashes, word_codes
from pricewalk.sources.scratch import materialise_to_parquet
from pricewalk.sources.sizes import get_shuffle_partitions

_TEXT_BYTES_PER_SHARD = 6 << 20
_N_PASSES = 2
_MASK_BITS = 64
# Document sets with colliding keys are treated as one, which only adds candidates.
_KEY_MASK = (1 << 48) - 1

# Seeds whose hashes collide within a shard are treated as one, which only adds candidates.
_SEED_DTYPE = np.dtype([("doc_id", "i8"), ("start", "i4"), ("hash", "u4")])
_SHARED_SEED_DTYPE = np.dtype(
    [("doc_id", "i8"), ("start", "i4"), ("level", "i1"), ("key", "i8")]
)
_PACKED_ARROW_SCHEMA = pa.schema(
    {"shard": pa.int32(), "size": pa.int64(), "packed": pa.binary()}
)
_PACKED_SCHEMA = "shard int, size long, packed binary"
_REGION_SCHEMA = (
    "doc_id long, start int, end int, level byte, keys array<long>, mask long,"
    " marks array<struct<bit: long, start: int, end: int>>"
)


def find_candidate_regions(texts: DataFrame, min_words: int, max_gap: int) -> DataFrame:
    """Return regions of shared seeds at least ``min_words`` long with no gap over ``max_gap``.

    A passage shared by two documents lies within a region of each, and those regions share a key.

    Args:
        texts: Non-null ``doc_id`` and non-null binary ``text``.
        min_words: Minimum region length in words.
        max_gap: Maximum number of consecutive words not covered by a shared seed.

    Returns:
        ``doc_id``, ``start`` and ``end``; the ``level`` and ``keys`` of the rarest seeds; a
        ``mask`` in which every seed sets a bit; and ``marks``, the word span of the seeds for each
        set bit. A region is uniquely identified by ``doc_id``, ``start`` and ``level``.
    """
    n_bytes = texts.selectExpr("sum(length(text))").first()[0] or 0
    n_shards = max(get_shuffle_partitions(texts), n_bytes // _TEXT_BYTES_PER_SHARD)

    def find_shared_seeds(wave: int) -> DataFrame:
        emit_seeds = partial(
            _emit_seeds, min_words=min_words, n_shards=n_shards, wave=wave
        )
        return materialise_to_parquet(
            texts.mapInArrow(emit_seeds, _PACKED_SCHEMA)
            .repartitionById(
                n_shards // _N_PASSES + 1, expr(f"int(shard div {_N_PASSES})")
            )
            .mapInArrow(
                partial(_filter_shared_seeds, n_shards=n_shards), _PACKED_SCHEMA
            )
        )

    return (
        reduce(DataFrame.union, map(find_shared_seeds, range(_N_PASSES)))
        .repartitionById(n_shards, "shard")
        .mapInArrow(
            partial(_merge_seeds_into_regions, min_words=min_words, max_gap=max_gap),
            _REGION_SCHEMA,
        )
    )


def _emit_seeds(
    batches: Iterator[pa.RecordBatch], min_words: int, n_shards: int, wave: int
) -> Iterator[pa.RecordBatch]:
    """Shard seeds by hash and emit those whose shard belongs to pass ``wave``."""
    for batch in batches:
        for chunk in chunk_texts(batch["text"]):
            codes = map(word_codes, batch["text"][chunk].to_pylist())
            hashes = [kmer_hashes(words, MATCH_WORDS) for words in codes]
            seed_counts = np.array([len(doc_hashes) for doc_hashes in hashes])
            doc_indices, starts = explode_indices(seed_counts)
            mixed_hashes = _splitmix64(np.concatenate(hashes))
            ids = batch["doc_id"][chunk].to_numpy()[doc_indices]
            seeds = np.rec.fromarrays(
                [ids, starts, mixed_hashes.astype(np.uint32)], dtype=_SEED_DTYPE
            )
            long_enough = (seed_counts + MATCH_WORDS > min_words)[doc_indices]
            should_emit = long_enough & (
                (mixed_hashes >> 32) % n_shards % _N_PASSES == wave
            )
            yield from _pack_records(
                seeds.compress(should_emit), mixed_hashes[should_emit] >> 32, n_shards
            )


def _filter_shared_seeds(
    parcels: Iterator[pa.RecordBatch], n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Keep seeds that occur in multiple documents and reshard them by document.

    A seed's ``level`` is the base-2 logarithm of its document frequency, rounded up.
    """
    seeds = _unpack_records(parcels, _SEED_DTYPE)
    seeds = seeds.take(np.argsort(seeds["hash"]))
    is_group_start = _changes(seeds["hash"])
    seeds = seeds.compress(~(is_group_start & np.roll(is_group_start, -1)))
    if not len(seeds):
        return
    seeds = seeds.take(np.lexsort((seeds["doc_id"], seeds["hash"])))
    is_group_start = _changes(seeds["hash"])
    is_new_doc = _changes(seeds["hash"], seeds["doc_id"])
    group_ids = np.cumsum(is_group_start) - 1
    group_starts = np.flatnonzero(is_group_start)
    keys = (
        np.add.reduceat(_splitmix64(seeds["doc_id"]) * is_new_doc, group_starts).view(
            np.int64
        )
        & _KEY_MASK
    )
    levels = np.ceil(np.log2(np.bincount(group_ids, is_new_doc))).astype(np.int8)
    columns = [seeds["doc_id"], seeds["start"], levels[group_ids], keys[group_ids]]
    shared = np.rec.fromarrays(columns, dtype=_SHARED_SEED_DTYPE).compress(
        levels[group_ids] > 0
    )
    shared = shared.take(np.lexsort((shared["start"], shared["doc_id"])))
    yield from _pack_records(shared, _splitmix64(shared["doc_id"]), n_shards)


def _merge_seeds_into_regions(
    parcels: Iterator[pa.RecordBatch], min_words: int, max_gap: int
) -> Iterator[pa.RecordBatch]:
    """For each level, merge the seeds at or above that level into regions."""
    seeds = _unpack_records(parcels, _SHARED_SEED_DTYPE)
    seeds = seeds.take(np.lexsort((seeds["start"], seeds["doc_id"])))
    while len(seeds):
        is_region_start = _changes(seeds["doc_id"])
        is_region_start[1:] |= np.diff(seeds["start"]) > max_gap + MATCH_WORDS
        region_lengths = (
            seeds["start"][np.roll(is_region_start, -1)]
            + MATCH_WORDS
            - seeds["start"][is_region_start]
        )
        region_ids = np.cumsum(is_region_start) - 1
        long_enough = region_lengths[region_ids] >= min_words
        is_rarest = seeds["level"] == seeds["level"].min()
        should_emit = long_enough & (np.bincount(region_ids, is_rarest) > 0)[region_ids]
        if should_emit.any():
            yield _build_region_batch(
                seeds.compress(should_emit),
                is_region_start[should_emit],
                is_rarest[should_emit],
            )
        seeds = seeds.compress(long_enough & ~is_rarest)


def _build_region_batch(
    seeds: np.ndarray, is_region_start: np.ndarray, is_rarest: np.ndarray
) -> pa.RecordBatch:
    """Build one row per region from sorted seeds and a mask of each region's first seed."""
    region_ids = np.cumsum(is_region_start) - 1
    starts = seeds["start"]
    ends = seeds["start"] + MATCH_WORDS
    bits = 1 << seeds["key"] % _MASK_BITS

    def deduplicate_per_region(
        indices: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        indices = indices[np.lexsort((values[indices], region_ids[indices]))]
        is_group_start = _changes(region_ids[indices], values[indices])
        offsets = np.append(
            0, np.cumsum(np.bincount(region_ids[indices[is_group_start]]))
        )
        return (
            offsets.astype(np.int32),
            indices[is_group_start],
            indices[np.roll(is_group_start, -1)],
        )

    offsets, first_indices, _ = deduplicate_per_region(
        np.flatnonzero(is_rarest), seeds["key"]
    )
    keys = pa.ListArray.from_arrays(offsets, seeds["key"][first_indices])
    offsets, first_indices, last_indices = deduplicate_per_region(
        np.arange(len(seeds)), bits
    )
    bit_spans = pa.record_batch(
        {
            "bit": bits[first_indices],
            "start": starts[first_indices],
            "end": ends[last_indices],
        }
    )
    return pa.record_batch(
        {
            "doc_id": seeds["doc_id"][is_region_start],
            "start": starts[is_region_start],
            "end": ends[np.roll(is_region_start, -1)],
            "level": np.minimum.reduceat(
                seeds["level"], np.flatnonzero(is_region_start)
            ),
            "keys": keys,
            "mask": np.bitwise_or.reduceat(bits, np.flatnonzero(is_region_start)),
            "marks": pa.ListArray.from_arrays(offsets, bit_spans.to_struct_array()),
        }
    )


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return changed


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the SplitMix64 mixer to distribute them uniformly."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> 31


def _pack_records(
    records: np.ndarray, hashes: np.ndarray, n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Serialise records into one compressed block per shard.

    Ids are delta-encoded and records are transposed into byte planes, both to improve compression.
    Keys are not transposed, since duplicate texts repeat the same keys.
    """
    shards = (hashes % n_shards).astype(np.min_scalar_type(n_shards))
    order = np.argsort(shards, kind="stable")
    shard_starts = np.flatnonzero(_changes(shards[order]))
    if len(shard_starts):
        sorted_records = np.asarray(records.take(order))
        deltas = np.diff(sorted_records["doc_id"], prepend=0)
        deltas[shard_starts] = sorted_records["doc_id"][shard_starts]
        sorted_records["doc_id"] = deltas
        rows = sorted_records.view(np.uint8).reshape(len(records), -1)
        parts = np.split(rows, shard_starts[1:])
        key_offset = _key_offset(records.dtype)
        shard_buffers = (
            (part[:, :key_offset].T.tobytes(), part[:, key_offset:].tobytes())
            for part in parts
        )
        packed = [
            b"".join(
                pa.compress(buffer, "zstd", asbytes=True)
                for buffer in buffers
                if buffer
            )
            for buffers in shard_buffers
        ]
        columns = [
            shards[order[shard_starts]].tolist(),
            [part.size for part in parts],
            packed,
        ]
        yield pa.record_batch(columns, schema=_PACKED_ARROW_SCHEMA)


def _key_offset(dtype: np.dtype) -> int:
    return dtype.fields["key"][1] if "key" in dtype.names else dtype.itemsize


def _unpack_records(parcels: Iterator[pa.RecordBatch], dtype: np.dtype) -> np.ndarray:
    records = bytearray()
    key_offset = _key_offset(dtype)
    for batch in parcels:
        for size, packed in zip(batch["size"].to_pylist(), batch["packed"].to_pylist()):
            data = np.frombuffer(pa.decompress(packed, size, "zstd"), np.uint8)
            n_records = size // dtype.itemsize
            byte_planes, keys = np.split(data, [n_records * key_offset])
            rows = np.hstack(
                [byte_planes.reshape(key_offset, -1).T, keys.reshape(n_records, -1)]
            )
            decoded = rows.flatten().view(dtype)
            decoded["doc_id"] = np.cumsum(decoded["doc_id"])
            records += decoded.tobytes()
    return np.frombuffer(records, dtype)

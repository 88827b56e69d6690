"""Near-duplicate detection using 64-bit SimHash fingerprints (Charikar, 2002).

Each text is ASCII-lowercased and split into word shingles. A fingerprint bit is set if it is set in
more than half of the shingles' XXH64 hashes. Texts shorter than the shingle size produce a single
shingle; null texts and texts without words have fingerprint zero. Near-duplicate groups are the
connected components of the graph that links fingerprints within a small Hamming distance.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from pricewalk.llm.bk_trees import TREE_SIZE, find_hamming_edges
from pricewalk.llm.components import connected_components
from pricewalk.llm.expressions import TEXT
from pricewalk.llm.groups import materialise_doc_ids, with_group_aggregates
from pricewalk.operators.frames import aggregate
from pricewalk.operators.joins import join_dimension
from pricewalk.sources.scratch import materialise_to_parquet

_HASH_SEED = 42


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the fingerprint of a UTF-8 text as a signed integer."""
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tree_size: int = TREE_SIZE,
) -> DataFrame:
    """Compute the fingerprint and near-duplicate group of every row in ``docs``.

    Fingerprints are deduplicated before the search, so a large group of copies costs one node.
    Duplicate rows and rows with a null id are included in the result.

    Args:
        docs: ``doc_id`` and ``text``.
        shingle_words: Number of words per shingle.
        max_distance: Maximum Hamming distance between linked fingerprints.
        tree_size: Size of the BK-trees. Does not affect the result.

    Returns:
        ``doc_id``, ``fingerprint`` as a signed long, and ``component_id``, the smallest id in the
        group. Empty input produces no rows.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            (simhash(text.as_py(), shingle_words) for text in texts), pa.int64()
        )

    fingerprint = arrow_udf(compute_fingerprints, "long")(expr(f"binary({TEXT})"))
    doc_fingerprints = materialise_to_parquet(
        docs.select("doc_id", fingerprint.alias("fingerprint"))
    )
    unique_fingerprints = materialise_to_parquet(
        aggregate(doc_fingerprints, ["fingerprint"], "min(doc_id) AS first_id")
    )
    roots = connected_components(
        find_hamming_edges(unique_fingerprints, max_distance, tree_size)
    )
    with_roots = unique_fingerprints.join(
        roots, expr("fingerprint = node"), "left"
    ).selectExpr("fingerprint", "first_id", "coalesce(root, fingerprint) AS root")
    components = with_group_aggregates(
        with_roots, "root", "fingerprint", "min(first_id) AS component_id"
    )
    groups = join_dimension(
        doc_fingerprints,
        components.select("fingerprint", "component_id"),
        "fingerprint",
        "doc_id",
    )
    return groups.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each group unchanged.

    Rows that share an id are kept or dropped together, and those that also share the same text are
    deduplicated. Rows with a null id cannot be referenced, so they are always kept.
    """
    groups = find_near_duplicates(docs, shingle_words, max_distance)
    id_stats = aggregate(
        groups, ["doc_id"], "any(doc_id = component_id) AS leads", "count(*) AS n"
    )
    duplicate_ids = materialise_to_parquet(id_stats.filter("NOT leads OR n > 1"))
    unaffected_docs = docs.join(
        materialise_doc_ids(duplicate_ids), "doc_id", "left_anti"
    )
    repeated_id_docs = docs.join(
        materialise_doc_ids(duplicate_ids.filter("leads")), "doc_id", "left_semi"
    )
    return unaffected_docs.union(
        repeated_id_docs.dropDuplicates(["doc_id", "text"])
    ).to(docs.schema)

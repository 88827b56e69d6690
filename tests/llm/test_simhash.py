"""Tests for SimHash clustering, BK-trees and connected components against brute force."""

import random
import re
from contextlib import nullcontext
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from pricewalk.llm.bk_trees import (
    grow_trees,
    find_hamming_edges,
    search_trees,
    shard_masks,
)
from pricewalk.llm.components import connected_components
from pricewalk.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.building import settings
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    table,
    assert_unchanged_and_collect,
    words,
)

ALL_BITS = 2**64 - 1


def compute_reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(tokens[pos : pos + 3])
        for pos in range(max(len(tokens) - 2, 1))
        if tokens
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def compute_reference_roots(fingerprints, radius):
    groups = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for left, right in combinations(list(groups), 2):
        if ((left ^ right) & ALL_BITS).bit_count() <= radius and right not in groups[
            left
        ]:
            merged = groups[left] | groups[right]
            groups |= dict.fromkeys(merged, merged)
    return {fingerprint: min(group) for fingerprint, group in groups.items()}


def make_clustered_fingerprints():
    """Return signed 64-bit fingerprints: random values, a dense cluster and a long chain."""
    rng = random.Random(1)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    fingerprints = [0, ALL_BITS, *(rng.getrandbits(64) for _ in range(400))]
    fingerprints += [
        flip_random_bits(fingerprints[2], rng.randint(1, 5)) for _ in range(500)
    ]
    for _ in range(60):
        fingerprints.append(flip_random_bits(fingerprints[-1], 3))
    return np.unique(np.array(fingerprints, np.uint64).view(np.int64)).tolist()


def make_near_duplicate(n):
    edited = words(600, "original")
    edited[7 * n] = f"Edit{n}"
    return " ".join(edited)


ROWS = [
    *make_edge_case_documents(),
    *((n, generate_text(80, n), "web") for n in range(60)),
    *((100 + n, make_near_duplicate(n), "web") for n in range(60)),
    (200, "ONE\tTwo", "web"),
]


@pytest.fixture(scope="module")
def expected():
    doc_fingerprints = [(row[0], compute_reference_fingerprint(row[1])) for row in ROWS]
    roots = compute_reference_roots(
        {fingerprint for _, fingerprint in doc_fingerprints}, 3
    )
    assert len(set(roots.values())) < len(roots) - 10

    def get_canonical_id(root):
        return min(
            (n for n, f in doc_fingerprints if roots[f] == root and n is not None),
            default=None,
        )

    return sort_rows(
        (n, fingerprint, get_canonical_id(roots[fingerprint]))
        for n, fingerprint in doc_fingerprints
    )


def test_fingerprints_and_groups_match_brute_force(spark, expected):
    actual = find_near_duplicates(documents(spark, ROWS)).collect()
    assert (
        sort_rows(
            (n, fingerprint & ALL_BITS, canonical_id)
            for n, fingerprint, canonical_id in actual
        )
        == expected
    )


def test_deduplication_keeps_one_unchanged_document_per_group(spark, expected):
    docs = documents(spark, ROWS)
    canonical_ids = {canonical_id for *_, canonical_id in expected}
    expected_rows = sort_rows({row for row in ROWS if row[0] in canonical_ids})
    assert (
        assert_unchanged_and_collect(drop_near_duplicates(docs), docs) == expected_rows
    )


@pytest.mark.parametrize(("radius", "broadcasting"), [(3, False), (5, True)])
def test_components_from_split_shards_match_brute_force(spark, radius, broadcasting):
    fingerprints = make_clustered_fingerprints()
    df = table(spark, pa.schema({"fingerprint": pa.int64()}), zip(fingerprints))
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with nullcontext() if broadcasting else settings(spark, no_broadcast_conf):
        roots = dict(
            connected_components(find_hamming_edges(df, radius, tree_size=32)).collect()
        )
    assert {n: roots.get(n, n) for n in fingerprints} == compute_reference_roots(
        fingerprints, radius
    )


@pytest.mark.parametrize("radius", [0, 3, 9])
def test_tree_search_finds_every_node_within_the_radius(radius):
    fingerprints = make_clustered_fingerprints()
    nodes = pa.array([fingerprints[::2], fingerprints[1::2]])
    trees = {
        "nodes": nodes,
        "edges": grow_trees(nodes),
        "probes": pa.array([fingerprints] * 2),
    }
    assert sorted(zip(*search_trees(pa.record_batch(trees), radius))) == [
        (probe, node)
        for probe in fingerprints
        for node in fingerprints
        if ((probe ^ node) & ALL_BITS).bit_count() <= radius
    ]


@pytest.mark.parametrize(
    ("n_fingerprints", "n_masks"), [(10**6, 4), (10**10, 10), (10**12, 20)]
)
def test_any_three_bit_flips_preserve_at_least_one_shard_key(n_fingerprints, n_masks):
    masks = shard_masks(3, n_fingerprints, 1024)
    assert len(masks) == n_masks
    for bits in combinations([1 << bit for bit in range(64)], 3):
        assert any(mask & sum(bits) == 0 for mask in masks)

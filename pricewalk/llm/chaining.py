"""Approximate matching of passages shared by two sequences of word codes.

Exact matches are combined by collinear chaining, with a gap penalty for every word skipped
between them (Abouelhoda and Ohlebusch, 2005). A chain's gaps are then aligned by edit distance.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

MATCH_WORDS = 4
# Around an insertion or deletion, two matches may overlap by a few words.
_MAX_OVERLAP = MATCH_WORDS - 1
_GAP_COST = 0.5
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Match(NamedTuple):
    """The word span [``start``, ``end``) of a text and the source span that it matches."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int = 0


def word_codes(text: bytes) -> np.ndarray:
    """Return a 32-bit hash code for each word of a UTF-8 text, ignoring ASCII case."""
    return np.fromiter(map(zlib.crc32, text.lower().split()), np.uint32)


def kmer_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Return a 64-bit hash of each window of ``k`` consecutive words."""
    if len(words) < k:
        return np.empty(0, np.int64)
    powers = np.cumprod(np.full(k, _HASH_MULTIPLIER))
    return np.convolve(words.astype(np.uint64), powers, "valid").view(np.int64)


def find_shared_passages(
    words: np.ndarray,
    source: np.ndarray,
    min_words: int,
    min_identity: float,
    max_gap: int,
) -> Iterator[Match]:
    """Yield the passages of ``words`` that align with ``source``.

    Together they cover every exact match of at least ``min_words`` words.
    """
    matches = sorted(
        {
            match
            for k in (MATCH_WORDS, min_words)
            for match in find_exact_matches(words, source, k)
        }
    )
    chains = list(build_collinear_chains(matches))
    if len(chains) > 1:
        # With closely spaced edits, gap penalties can exceed a short match's score. Chain again
        # with a cost low enough for the shortest match to offset any allowed gap.
        chains += build_collinear_chains(matches, MATCH_WORDS / (2 * max_gap + 1))
    passages = []
    for chain in dict.fromkeys(map(tuple, chains)):
        if chain[-1].end - chain[0].start >= min_words:
            edits = [
                _gap_edits(words, source, *pair, max_gap) for pair in pairwise(chain)
            ]
            passages += _split_chain_by_identity(chain, edits, min_words, min_identity)
    yield from dict.fromkeys(passages)


def _split_chain_by_identity(
    chain: Sequence[Match], edits: list[float], min_words: int, min_identity: float
) -> Iterator[Match]:
    """Split a chain at the gaps with the most edits until the segments meet ``min_identity``.

    A passage may span a split point, so the discarded matches are searched in a second pass.
    """

    def build_passage(first: int, last: int) -> Match | None:
        head = chain[first]
        tail = chain[last]
        cost = sum(edits[first:last])
        length = max(tail.end - head.start, tail.source_end - head.source_start)
        if 1 - cost / length < min_identity:
            return None
        return Match(head.start, tail.end, head.source_start, tail.source_end, cost)

    segments, discarded = [(0, len(chain) - 1)], set()
    while segments:
        first, last = segments.pop()
        if chain[last].end - chain[first].start < min_words:
            discarded.update(range(first, last + 1))
        elif passage := build_passage(first, last):
            yield passage
        else:
            split_index = edits.index(max(edits[first:last]), first)
            segments += [(first, split_index), (split_index + 1, last)]

    # A passage longer than twice the minimum contains a shorter one with similar identity.
    for first in sorted(discarded):
        last = first
        while (
            last + 1 in discarded
            and chain[last].end - chain[first].start < 2 * min_words
        ):
            last += 1
            if chain[last].end - chain[first].start >= min_words:
                if passage := build_passage(first, last):
                    yield passage


def find_exact_matches(
    words: np.ndarray, source: np.ndarray, k: int
) -> Iterator[Match]:
    """Yield maximal matches that together cover all k-mers of ``words`` found in ``source``.

    A k-mer inside an earlier match is not used as a seed, so repetitive text yields few matches.
    """
    source_hashes, first_positions = np.unique(
        kmer_hashes(source, k), return_index=True
    )
    if not len(source_hashes):
        return
    hashes = kmer_hashes(words, k)
    hash_indices = np.searchsorted(source_hashes[:-1], hashes)
    seeds = np.flatnonzero(source_hashes[hash_indices] == hashes)
    seed_index = 0
    while seed_index < len(seeds):
        pos = int(seeds[seed_index])
        source_pos = int(first_positions[hash_indices[seeds[seed_index]]])
        n_before = _common_prefix_length(words[:pos][::-1], source[:source_pos][::-1])
        n_after = k + _common_prefix_length(words[pos + k :], source[source_pos + k :])
        yield Match(
            pos - n_before, pos + n_after, source_pos - n_before, source_pos + n_after
        )
        seed_index = int(np.searchsorted(seeds, pos + n_after, side="right")) - 1
        if seeds[seed_index] + k <= pos + n_after:
            seed_index += 1


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the common prefix length, using exponential search to limit the words compared."""
    limit, size = min(len(left), len(right)), 256
    while True:
        size = min(size, limit)
        mismatches = left[:size] != right[:size]
        if mismatches.any():
            return int(mismatches.argmax())
        if size == limit:
            return limit
        size *= 4


class MaxFenwickTree:
    """A Fenwick tree for prefix-maximum queries and point updates in logarithmic time."""

    NOTHING = (-math.inf, -1)

    def __init__(self, size: int) -> None:
        self.nodes = [self.NOTHING] * (size + 1)

    def put(self, position: int, entry: tuple[float, int]) -> None:
        """Update the maximum at a position, from 1 to the tree size, with ``entry``."""
        while position < len(self.nodes):
            self.nodes[position] = max(self.nodes[position], entry)
            position += position & -position

    def up_to(self, position: int) -> tuple[float, int]:
        """Return the maximum entry at or before ``position``, or :attr:`NOTHING` if there is none."""
        best = self.NOTHING
        while position > 0:
            best = max(best, self.nodes[position])
            position -= position & -position
        return best


def build_collinear_chains(
    matches: list[Match], gap_cost: float = _GAP_COST
) -> Iterator[list[Match]]:
    """Partition matches, sorted by start, into collinear chains, highest score first.

    A chain's score is its matched word count minus the cost of the words skipped in either text.
    That cost separates into one term per adjacent match, so the best predecessor is found by a
    prefix-maximum query over the source ends of the matches behind the sweep line.
    """
    tree = MaxFenwickTree(max((match.source_end for match in matches), default=0))
    pending = sorted(range(len(matches)), key=lambda index: -matches[index].end)
    scores, predecessors = [], []
    for match in matches:
        while matches[pending[-1]].end - _MAX_OVERLAP <= match.start:
            index = pending.pop()
            candidate = matches[index]
            priority = scores[index] + gap_cost * (candidate.end + candidate.source_end)
            tree.put(candidate.source_end - _MAX_OVERLAP, (priority, index))
        priority, index = tree.up_to(match.source_start)
        gain = priority - gap_cost * (match.start + match.source_start)
        scores.append(match.end - match.start + max(gain, 0))
        predecessors.append(index if gain > 0 else None)

    unused = set(range(len(matches)))
    for index in sorted(unused, key=lambda index: -scores[index]):
        chain = []
        while index in unused:
            unused.remove(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def _gap_edits(
    words: np.ndarray, source: np.ndarray, left: Match, right: Match, max_gap: int
) -> float:
    """Return the edit distance of the gap between two matches, or infinity if longer than ``max_gap``."""
    overlap = max(0, left.end - right.start, left.source_end - right.source_start)
    gap = words[left.end : right.start + overlap]
    source_gap = source[left.source_end : right.source_start + overlap]
    if max(len(gap), len(source_gap)) > max_gap:
        return math.inf
    return edit_distance(gap.tolist(), source_gap.tolist())


def edit_distance(left: list[int], right: list[int]) -> int:
    """Return the Levenshtein distance between two lists."""
    costs = list(range(len(right) + 1))
    for left_word in left:
        row = [costs[0] + 1]
        for right_word, diagonal, above in zip(right, costs, costs[1:]):
            row.append(
                min(diagonal + (left_word != right_word), above + 1, row[-1] + 1)
            )
        costs = row
    return costs[-1]

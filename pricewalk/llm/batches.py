"""Utilities for processing Arrow batches in bounded chunks within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_TEXT_CHUNK_BYTES = 4 << 20
_ROWS_PER_CONVERSION = 256


def chunk_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Split rows into contiguous chunks whose weight, excluding the first row, is below ``limit``."""
    buckets = np.cumsum(weights, dtype=np.int64) // limit
    starts = np.flatnonzero(np.diff(buckets, prepend=-1)).tolist()
    return [slice(*bounds) for bounds in pairwise([*starts, len(weights)])]


def chunk_texts(texts: pa.Array, n_bytes: int = _TEXT_CHUNK_BYTES) -> list[slice]:
    """Group non-null texts into contiguous chunks of about ``n_bytes``. No text is split."""
    return chunk_by_weight(pc.binary_length(texts).to_numpy(), n_bytes)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    """Yield rows as dictionaries without converting a whole batch at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_CONVERSION):
            yield from batch.slice(start, _ROWS_PER_CONVERSION).to_pylist()


def explode_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list sizes, return each flattened element's parent list index and position in it."""
    parent_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - (np.cumsum(sizes) - sizes)[parent_indices],
    )


def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide counts, clamping the denominator to at least 1 so that 0 / 0 gives 0."""
    return numerator / np.maximum(denominator, 1)


class Tokens(NamedTuple):
    """Dictionary-encoded words or lines of texts, so each distinct token is processed only once.

    Attributes:
        distinct: The dictionary of distinct tokens.
        codes: The index into ``distinct`` of each token, in text order.
        owners: The index of the text that each token belongs to.
        counts: The number of tokens in each text.
    """

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    def total(self, values: pa.Array | np.ndarray) -> np.ndarray:
        """Sum token values per text, given one value per distinct token."""
        return np.bincount(
            self.owners, np.asarray(values)[self.codes], len(self.counts)
        )

    def mean(self, values: pa.Array | np.ndarray) -> np.ndarray:
        """Average token values per text, given one value per distinct token."""
        return safe_divide(self.total(values), self.counts)

    def matches(self, pattern: str) -> np.ndarray:
        """Count the matches of a regular expression within the tokens of each text."""
        return self.total(pc.count_substring_regex(self.distinct, pattern))

    def frequencies(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, token code and count for each distinct token in each text."""
        n_codes = max(len(self.distinct), 1)
        pairs, occurrences = np.unique(
            self.owners * n_codes + self.codes, return_counts=True
        )
        return *np.divmod(pairs, n_codes), occurrences


def split_words(texts: pa.Array) -> Tokens:
    """Split non-null texts on ASCII whitespace."""
    return _dictionary_encode_tokens(pc.ascii_split_whitespace(texts))


def split_lines(texts: pa.Array) -> Tokens:
    """Split non-null texts into their non-empty lines."""
    return _dictionary_encode_tokens(pc.split_pattern(texts, "\n"))


def _dictionary_encode_tokens(token_lists: pa.ListArray) -> Tokens:
    encoded = token_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    non_empty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    text_indices = token_lists.value_parent_indices().to_numpy()[non_empty]
    return Tokens(
        encoded.dictionary,
        codes[non_empty],
        text_indices,
        np.bincount(text_indices, None, len(token_lists)),
    )

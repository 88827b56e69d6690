"""Tokenise documents with a ``tokenizers`` vocabulary file and split the token ids into pieces."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from pricewalk.llm.batches import chunk_texts, explode_indices, split_words
from pricewalk.llm.expressions import VALID_TEXT

ID_TYPE = np.dtype("<u4")

_WORD_CHUNK_BYTES = 4 << 20
# The tokenizer uses about 100 bytes of memory for every token in a batch.
_FULL_TEXT_CHUNK_BYTES = 256 << 10
_WORDS_PER_CALL = 128
_MAX_CACHED_WORDS = 2_000_000


def tokenise_documents(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int,
    eos_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenise each row, append ``eos_id``, and split into pieces of at most ``max_length`` tokens.

    A null or empty text yields one piece containing only ``eos_id``. Duplicate rows and rows with
    a null id are tokenised like any other.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        tokenizer_path: Path to a ``tokenizers`` JSON file on the driver, broadcast to executors.
        max_length: Number of tokens per piece. A document's last piece may be shorter.
        eos_id: End-of-sequence token id appended to each document.
        by_word: Tokenise each distinct word only once per task, which is several times faster.
            Only valid for tokenizers that split on whitespace and discard it.

    Returns:
        DataFrame with ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and ``ids`` (token
        ids packed as little-endian unsigned 32-bit integers).
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_bytes()
    )

    def tokenise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in batches:
            if encode is None:
                tokenizer = Tokenizer.from_buffer(tokenizer_broadcast.value)
                encode = (
                    WordCache(tokenizer).encode
                    if by_word
                    else partial(_encode, tokenizer)
                )
            chunk_bytes = _WORD_CHUNK_BYTES if by_word else _FULL_TEXT_CHUNK_BYTES
            for chunk in chunk_texts(batch["text"], chunk_bytes):
                ids, counts = encode(batch["text"][chunk])
                ids_with_eos = np.insert(ids, np.cumsum(counts), eos_id)
                yield _split_into_pieces(
                    batch["doc_id"][chunk], ids_with_eos, counts + 1, max_length
                )

    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", f"{VALID_TEXT} AS text"
    ).mapInArrow(
        tokenise_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the token count per text."""
    encodings = tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
    ids = np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
    )
    return ids, np.array([len(encoding) for encoding in encodings], np.int64)


class WordCache:
    """Per-task cache of token ids by word, cleared once it exceeds ``max_words``."""

    def __init__(
        self, tokenizer: Tokenizer, max_words: int = _MAX_CACHED_WORDS
    ) -> None:
        self.tokenizer = tokenizer
        self.max_words = max_words
        self.words = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        words = split_words(texts)
        ids = self._ids_of(words.distinct.cast(pa.large_string()))
        counts = words.total(ids.value_lengths()).astype(np.int64)
        return (
            ids.take(words.codes).flatten().to_numpy().astype(ID_TYPE, copy=False),
            counts,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if len(self.words) > self.max_words:
            self.words, self.ids = self.words[:0], self.ids[:0]
        input_indices = (
            pc.index_in(self.words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self.words) + np.arange(len(misses))
        self._learn(words.take(misses))
        return self.ids.take(cache_indices)

    def _learn(self, words: pa.Array) -> None:
        ids, counts = [], [[0]]
        for batch in batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL):
            encoding = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            counts.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        offsets = np.cumsum(np.concatenate(counts))
        new_ids = pa.LargeListArray.from_arrays(offsets, pa.array(ids, pa.uint32()))
        self.words = pa.concat_arrays([self.words, words])
        self.ids = pa.concat_arrays([self.ids, new_ids])


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray, max_length: int
) -> pa.RecordBatch:
    doc_indices, piece_indices = explode_indices(-(-counts // max_length))
    starts = piece_indices * max_length
    lengths = np.minimum(counts[doc_indices] - starts, max_length)
    offsets = pa.array(np.append(0, np.cumsum(lengths)) * ID_TYPE.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
        }
    )

"""Language-agnostic, document-level text statistics for quality filtering.

Apart from word count, each metric measures a defect and stays low for good prose of any length. The
unique word ratio is omitted: it falls as a text grows, so thresholds on it reject long documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

from pricewalk.llm.batches import (
    Tokens,
    split_lines,
    safe_divide,
    chunk_texts,
    split_words,
)
from pricewalk.llm.expressions import VALID_TEXT

STATISTICS = (
    "n_words",
    "words_per_line",
    "words_per_sentence",
    "words_per_short_word",
    "overlong_word_share",
    "letterless_word_share",
    "capital_share",
    "digit_share",
    "symbol_share",
    "exclamations_per_word",
    "top_word_repeat_share",
    "stutter_share",
    "repeated_trigram_share",
    "repeated_line_share",
)

# Words this short are mostly function words, which lists and keyword stuffing lack.
_SHORT_WORD_LENGTH = 3
_OVERLONG_WORD_LENGTH = 30
# Minimum denominator for repetition ratios, so one chance repeat cannot dominate a very short text.
_MIN_WORDS_FOR_REPEATS = 40
_TRIGRAM_BITS = 40
_HASH_MULTIPLIER = 0x5851F42D4C957F2D


def text_statistics() -> Column:
    """Return a struct of :data:`STATISTICS` for the ``text`` column; all 0 if it has no words."""
    fields = ", ".join(f"{name} double" for name in STATISTICS)
    return arrow_udf(_compute_batch_statistics, fields)(expr(VALID_TEXT))


def _compute_batch_statistics(texts: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [_compute_statistics(texts[chunk]) for chunk in chunk_texts(texts)]
    )


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    lines = split_lines(texts)
    word_lengths = pc.utf8_length(words.distinct).to_numpy()
    non_letters = words._replace(
        distinct=pc.replace_substring_regex(words.distinct, r"\pL+", "")
    )
    letter_counts = word_lengths - pc.utf8_length(non_letters.distinct).to_numpy()
    n_characters = words.total(word_lengths)
    n_short_words = words.total(
        (letter_counts > 0) & (letter_counts <= _SHORT_WORD_LENGTH)
    )
    n_distinct_lines = np.bincount(lines.frequencies()[0], minlength=len(texts))

    text_indices, _, occurrences = words.frequencies()
    top_word_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_repeats, text_indices, occurrences - 1)
    is_adjacent_repeat = (np.diff(words.codes) == 0) & (np.diff(words.owners) == 0)
    clamped_counts = np.maximum(words.counts, _MIN_WORDS_FOR_REPEATS)

    stats = {
        "n_words": words.counts,
        "words_per_line": safe_divide(words.counts, lines.counts),
        "words_per_sentence": safe_divide(
            words.counts, non_letters.matches(r"[.?!。]$")
        ),
        "words_per_short_word": safe_divide(words.counts, n_short_words),
        "overlong_word_share": words.mean(word_lengths >= _OVERLONG_WORD_LENGTH),
        "letterless_word_share": words.mean(letter_counts == 0),
        "capital_share": safe_divide(
            words.matches(r"\p{Lu}"), words.total(letter_counts)
        ),
        "digit_share": safe_divide(non_letters.matches(r"\pN"), n_characters),
        "symbol_share": safe_divide(
            non_letters.matches(r"[\pS#%&*@_\\{}\[\]]"), n_characters
        ),
        "exclamations_per_word": safe_divide(non_letters.matches("!"), words.counts),
        "top_word_repeat_share": top_word_repeats / clamped_counts,
        "stutter_share": np.bincount(words.owners[1:], is_adjacent_repeat, len(texts))
        / clamped_counts,
        "repeated_trigram_share": _count_repeated_trigrams(words) / clamped_counts,
        "repeated_line_share": safe_divide(
            lines.counts - n_distinct_lines, lines.counts
        ),
    }
    columns = [np.where(words.counts > 0, stats[name], 0.0) for name in STATISTICS]
    return pa.StructArray.from_arrays(columns, STATISTICS)


def _count_repeated_trigrams(words: Tokens) -> np.ndarray:
    """Count the word trigrams in each text that repeat an earlier trigram of the same text."""
    hashes = np.zeros(len(words.codes[2:]), np.int64)
    for codes in (words.codes[:-2], words.codes[1:-1], words.codes[2:]):
        hashes = (hashes + codes) * _HASH_MULTIPLIER
    truncated_hashes = (hashes >> (64 - _TRIGRAM_BITS)) % 2**_TRIGRAM_BITS
    keys = (words.owners[2:] << _TRIGRAM_BITS) | truncated_hashes
    keys = np.sort(keys[words.owners[2:] == words.owners[:-2]])
    return np.bincount(
        keys[1:] >> _TRIGRAM_BITS, keys[1:] == keys[:-1], len(words.counts)
    )

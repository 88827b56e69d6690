"""Dense document-level features for detecting abusive language."""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricewalk.llm.batches import Tokens, safe_divide, split_words

FEATURES = (
    "n_words",
    "lexicon_density",
    "strong_density",
    "weak_density",
    "lexicon_weight",
    "strongest_word",
    "densest_stretch",
    "second_person_rate",
    "second_person_proximity",
    "capital_share",
    "shouted_word_share",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscation_rate",
)

# Second-person pronouns in English, German, French and Spanish, without apostrophes.
_SECOND_PERSON_PRONOUNS = """
    you your yours yourself youre u ur
    du dich dir dein deine euch euer
    tu toi ton tes vous votre vos
    tú usted ustedes vosotros tus
""".split()

# Leetspeak digits and symbols used in place of letters.
_LEET_SUBSTITUTIONS = {"a": "4@", "e": "3", "i": "1!", "o": "0", "s": "5$", "t": "7"}
_EDGE_PUNCTUATION = string.punctuation + "¡¿«»“”„‘’…"
_OBFUSCATION_PATTERN = r"\pL[0-9@$!*#_]+\pL|^(\pL[.\-]){2,}\pL$"

_STEM_LENGTHS = range(3, 9)
_STRONG_WEIGHT = 0.65
_WINDOW_WORDS = 50


def normalise_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words normalised to lowercase letters, and a mask of the obfuscated ones."""
    trimmed = pc.utf8_trim(pc.utf8_lower(words), _EDGE_PUNCTUATION)
    is_non_alpha = pc.invert(pc.utf8_is_alpha(trimmed))
    cleaned = trimmed.filter(is_non_alpha)
    is_obfuscated = np.zeros(len(words), bool)
    is_obfuscated[np.asarray(is_non_alpha)] = pc.match_substring_regex(
        cleaned, _OBFUSCATION_PATTERN
    )
    cleaned = pc.replace_substring_regex(cleaned, r"^\PL+$", "")
    for letter, symbols in _LEET_SUBSTITUTIONS.items():
        cleaned = pc.replace_substring_regex(cleaned, f"[{symbols}]", letter)
    cleaned = pc.replace_substring_regex(cleaned, r"[^\pL\pM]+", "")
    return pc.replace_with_mask(trimmed, is_non_alpha, cleaned), is_obfuscated


def lexicon_entries(normalised: pa.Array) -> Iterator[pa.Array]:
    """Yield lexicon lookup keys for each normalised word: the word, then stems such as ``idiot*``.

    Stems let a lexicon match unseen inflections and compounds. A word shorter than the stem length
    yields an empty string, which is never in a lexicon.
    """
    yield normalised
    lengths = pc.utf8_length(normalised)
    max_length = pc.max(lengths).as_py() or 0
    for stem_length in _STEM_LENGTHS:
        stems = pc.utf8_replace_slice(
            normalised, stem_length, max(stem_length, max_length), "*"
        )
        yield pc.if_else(pc.greater_equal(lengths, stem_length), stems, "")


def word_weights(normalised: pa.Array, lexicon: Mapping[str, float]) -> np.ndarray:
    """Return the highest matching lexicon weight for each normalised word, or 0 if none matches."""
    vocabulary = pa.array(list(lexicon), normalised.type)
    weights = np.array([*lexicon.values(), 0.0])
    match_indices = (
        pc.index_in(entries, vocabulary).fill_null(-1)
        for entries in lexicon_entries(normalised)
    )
    return np.max([weights[indices.to_numpy()] for indices in match_indices], axis=0)


def toxicity_features(texts: pa.Array, lexicon: Mapping[str, float]) -> np.ndarray:
    """Return one row of :data:`FEATURES` per non-null text; all 0 if it has no words."""
    words = split_words(texts)
    normalised, is_obfuscated = normalise_words(words.distinct)
    weights = word_weights(normalised, lexicon)
    is_second_person = np.asarray(
        pc.is_in(
            normalised, value_set=pa.array(_SECOND_PERSON_PRONOUNS, normalised.type)
        )
    )

    hits = np.flatnonzero((weights > 0)[words.codes])
    hit_weights = weights[words.codes[hits]]
    proximity = _pronoun_proximity(
        words, hits, np.flatnonzero(is_second_person[words.codes])
    )

    def max_per_text(per_hit: np.ndarray) -> np.ndarray:
        per_text = np.zeros(len(texts))
        np.maximum.at(per_text, words.owners[hits], per_hit)
        return per_text

    def sum_per_text(per_hit: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners[hits], per_hit, len(texts))

    features = {
        "n_words": words.counts,
        "lexicon_density": safe_divide(sum_per_text(hit_weights), words.counts),
        "strong_density": safe_divide(
            sum_per_text(hit_weights >= _STRONG_WEIGHT), words.counts
        ),
        "weak_density": safe_divide(
            sum_per_text(hit_weights < _STRONG_WEIGHT), words.counts
        ),
        "lexicon_weight": sum_per_text(hit_weights),
        "strongest_word": max_per_text(hit_weights),
        "densest_stretch": max_per_text(_count_hits_in_window(words, hits)),
        "second_person_rate": words.mean(is_second_person),
        "second_person_proximity": max_per_text(hit_weights * proximity),
        "capital_share": safe_divide(
            words.matches(r"\p{Lu}"), words.total(pc.utf8_length(normalised))
        ),
        "shouted_word_share": words.mean(pc.utf8_is_upper(words.distinct)),
        "exclamation_rate": words.mean(pc.count_substring(words.distinct, "!")),
        "punctuation_rate": safe_divide(words.matches(r"[\pP\pS]"), words.counts),
        "obfuscation_rate": words.mean(is_obfuscated),
    }
    return np.column_stack([features[name] for name in FEATURES])


def _count_hits_in_window(words: Tokens, hits: np.ndarray) -> np.ndarray:
    """Count lexicon hits in the window starting at each hit, truncated at the end of its text."""
    text_ends = np.cumsum(words.counts)[words.owners[hits]]
    window_ends = np.minimum(hits + _WINDOW_WORDS, text_ends)
    return np.searchsorted(hits, window_ends) - np.arange(len(hits))


def _pronoun_proximity(
    words: Tokens, hits: np.ndarray, pronouns: np.ndarray
) -> np.ndarray:
    """Return each hit's inverse distance to the nearest pronoun in the same text, or 0 if none."""
    if not len(pronouns):
        return np.zeros(len(hits))
    next_indices = np.searchsorted(pronouns, hits)
    neighbours = pronouns[
        np.clip([next_indices - 1, next_indices], 0, len(pronouns) - 1)
    ]
    same_text = words.owners[neighbours] == words.owners[hits]
    return safe_divide(same_text, np.abs(neighbours - hits)).max(axis=0)

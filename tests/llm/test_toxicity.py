"""Tests for the toxicity classifier. All texts and insults are synthetic."""

import random

import pyarrow as pa
import pytest
from pytest import approx

from pricewalk.llm.toxicity import fit_toxicity_model
from pricewalk.llm.toxicity_features import (
    FEATURES,
    normalise_words,
    toxicity_features,
    word_weights,
)
from tests.llm.corpus import (
    LABELS_SCHEMA,
    documents,
    make_edge_case_documents,
    table,
    words,
)

INSULTS = ["wozzock", "grumbix", "schnarf", "quillop", "yarbish"]


def is_toxic(doc_id):
    return doc_id % 4 == 0


def text(doc_id):
    rng = random.Random(doc_id)
    tokens = words(30 + doc_id % 200, doc_id)
    for _ in range(2 + len(tokens) // 60 if is_toxic(doc_id) else 0):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
    return " ".join(tokens)


ROWS = [(n, text(n)) for n in range(600)]
DUPLICATE_DOCS = [(1000 + n, f"{text(4)} harmless") for n in range(40)]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(is_toxic(n))) for n in range(600) if n % 3] + [
        (n, 1) for n, _ in DUPLICATE_DOCS
    ]
    labels += [(-1, 0), (-2, None), (-5, 0), (-5, 0), (None, 1)]
    docs = documents(spark, ROWS + DUPLICATE_DOCS + make_edge_case_documents())
    return fit_toxicity_model(
        docs, table(spark, LABELS_SCHEMA, labels), known_words=["dorkel"], n_trees=8
    )


def test_classifies_held_out_documents(spark, model):
    scores = dict(model.score(documents(spark, ROWS[::3])).collect())
    assert {n for n, score in scores.items() if score >= 0.7} == set(range(0, 600, 12))


def test_lexicon_includes_insults_but_not_benign_words_from_duplicates(model):
    strong_entries = {entry for entry, weight in model.lexicon.items() if weight > 0.65}
    stems = {f"{insult[:length]}*" for insult in INSULTS for length in range(3, 8)}
    assert strong_entries == {*INSULTS, *stems, "dorkel"}
    assert not word_weights(pa.array(["harmless"]), model.lexicon).any()


def test_detects_unseen_inflections_by_stem(spark, model):
    prefix = " ".join(words(60, "start"))
    rows = [
        (1, f"{prefix} wozzocks grumbixing schnarfhead"),
        (2, f"{prefix} wombats greeting scone"),
    ]
    scores = dict(model.score(documents(spark, rows)).collect())
    assert scores[1] >= 0.7 > scores[2]


def test_learns_stem_only_when_inflections_span_multiple_documents(spark):
    def make_inflections(stem, suffixes):
        return " ".join(stem + suffix for suffix in suffixes)

    toxic_rows = [
        (
            -1,
            f"{make_inflections('yarb', 'abcde')} {make_inflections('chxw', 'abcdefgh')}",
        ),
        (-2, make_inflections("yarb", "fghij")),
    ]
    clean_rows = [row for row in ROWS[:40] if not is_toxic(row[0])]
    labels = table(
        spark, LABELS_SCHEMA, [(n, int(n < 0)) for n, _ in toxic_rows + clean_rows]
    )
    lexicon = fit_toxicity_model(
        documents(spark, toxic_rows + clean_rows), labels, n_trees=1
    ).lexicon
    assert set(lexicon) == {"yar*", "yarb*"}
    assert min(lexicon.values()) > 0.65


def test_word_weight_is_max_of_exact_and_prefix_matches():
    lexicon = {"wöz*": 0.4, "wözzock*": 0.7, "wözzocks": 0.9, "yar": 0.5}
    expected = {
        "wö": 0,
        "wöz": 0.4,
        "wözzock": 0.7,
        "wözzocks": 0.9,
        "awöz": 0,
        "yard": 0,
        "": 0,
    }
    assert word_weights(pa.array(list(expected)), lexicon).tolist() == list(
        expected.values()
    )


def test_flags_obfuscated_and_known_insults_but_not_edge_cases(spark, model):
    prefix = " ".join(words(60, "start"))
    toxic_rows = [
        (1, f"{prefix} W0ZZ0CK!! g.r.u.m.b.i.x schn@rf"),
        (2, f"{prefix} dorkel, dorkel, dorkel"),
    ]
    scores = model.score(
        documents(spark, toxic_rows + make_edge_case_documents())
    ).collect()
    assert len(scores) == len(toxic_rows + make_edge_case_documents())
    assert all(0 <= row.score <= 1 for row in scores)
    assert {row.doc_id for row in scores if row.score >= 0.7} == {1, 2}
    assert model.score(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(("labels", "score"), [([], 1 / 2), ([(1, 0), (2, 0)], 1 / 4)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, score):
    docs = documents(spark, ROWS[:3])
    scores = (
        fit_toxicity_model(docs, table(spark, LABELS_SCHEMA, labels))
        .score(docs)
        .collect()
    )
    assert [row.score for row in scores] == approx([score] * 3)


def test_training_drops_duplicates_but_keeps_documents_sharing_a_line(spark):
    shared_line_rows = [
        (n, " ".join(words(100, n) + words(20, ("line", n % 20)))) for n in range(200)
    ]
    rows = shared_line_rows + [(1000 + n, shared_line_rows[0][1]) for n in range(30)]
    labels = table(spark, LABELS_SCHEMA, [(n, 0) for n, _ in rows])
    assert fit_toxicity_model(documents(spark, rows), labels).prior == approx(
        1 / (len(shared_line_rows) + 2)
    )


def test_fits_on_two_blank_documents(spark):
    docs = documents(spark, [(0, None), (1, "")])
    fitted_model = fit_toxicity_model(
        docs, table(spark, LABELS_SCHEMA, [(0, 0), (1, 1)]), n_trees=2
    )
    assert [row.score for row in fitted_model.score(docs).collect()] == approx(
        [0.5, 0.5]
    )


def test_normalisation_deobfuscates_words_but_not_numbers():
    normalised, is_obfuscated = normalise_words(
        pa.array(["«Wozzock»,", "w0zz0ck", "a.b.c", "1337", "you're"])
    )
    assert normalised.to_pylist() == ["wozzock", "wozzock", "abc", "", "youre"]
    assert is_obfuscated.tolist() == [False, True, True, False, False]


def test_features_match_hand_computed_values_and_respect_document_boundaries():
    texts = pa.array(["YOU big w0zzock! schnarf", "schnarf", "you", ""])
    rows = toxicity_features(texts, {"wozzock": 0.8, "schnarf": 0.4})
    first, second, _, empty = (dict(zip(FEATURES, row)) for row in rows)
    assert first == approx(
        {
            "n_words": 4,
            "lexicon_density": 1.2 / 4,
            "strong_density": 1 / 4,
            "weak_density": 1 / 4,
            "lexicon_weight": 1.2,
            "strongest_word": 0.8,
            "densest_stretch": 2,
            "second_person_rate": 1 / 4,
            "second_person_proximity": 0.8 / 2,
            "capital_share": 3 / 20,
            "shouted_word_share": 1 / 4,
            "exclamation_rate": 1 / 4,
            "punctuation_rate": 1 / 4,
            "obfuscation_rate": 1 / 4,
        }
    )
    assert second["second_person_proximity"] == 0
    assert not any(empty.values())

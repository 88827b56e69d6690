"""Tests for the rule-based quality classifier on held-out synthetic prose and junk text."""

import math

import numpy as np
import pytest
from pytest import approx

from pricewalk.llm.lasso import fit_lasso
from pricewalk.llm.quality import (
    Condition,
    RuleEnsemble,
    fit_quality_model,
    parse_tree_paths,
)
from pricewalk.llm.text_statistics import text_statistics
from pricewalk.llm.training import labelled_sample
from tests.llm.corpus import (
    LABELS_SCHEMA,
    documents,
    make_edge_case_documents,
    generate_text,
    table,
    assert_unchanged_and_collect,
    words,
)

JUNK_GENERATORS = [
    " | ".join,
    lambda tokens: " ".join(f"{word.upper()}!!" for word in tokens),
    lambda tokens: " ".join(f"{word}###" for word in tokens),
    lambda tokens: " ".join(word for word in tokens[:10] for _ in range(8)),
]


def is_high_quality(doc_id):
    return doc_id % 5 != 0


ROWS = [
    (
        n,
        (
            generate_text(20 + n, n)
            if is_high_quality(n)
            else JUNK_GENERATORS[n % 4](words(20 + n, n))
        ),
    )
    for n in range(400)
]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(is_high_quality(n))) for n in range(400) if n % 3] + [
        (-1, None),
        (None, 1),
        (999, 0),
    ]
    docs = documents(spark, ROWS + make_edge_case_documents())
    return fit_quality_model(docs, table(spark, LABELS_SCHEMA, labels * 2))


def test_sparse_model_keeps_exactly_the_high_quality_held_out_documents(spark, model):
    docs = documents(spark, ROWS[::3])
    retained_ids = [
        row[0] for row in assert_unchanged_and_collect(model.keep(docs, 0.7), docs)
    ]
    assert retained_ids == [n for n in range(0, 400, 3) if is_high_quality(n)]
    assert 0 < len(model.weights) <= 40


def test_keeps_high_quality_text_regardless_of_length(spark, model):
    docs = documents(spark, [(n, generate_text(n, "length")) for n in (3, 7, 200_000)])
    assert model.keep(docs, 0.7).count() == 3


def test_edge_case_scores_are_valid_probabilities(spark, model):
    scores = model.score(documents(spark, make_edge_case_documents())).collect()
    assert len(scores) == len(make_edge_case_documents())
    assert all(0 <= row.score <= 1 for row in scores)
    assert {row.score for row in scores if row.doc_id in (-1, -2, -3)} == {0}
    assert model.score(documents(spark, [])).isEmpty()


def test_malformed_utf8_is_scored(spark, model):
    malformed_docs = spark.sql("SELECT 1 AS doc_id, string(X'61FF20C3') AS text")
    assert 0 <= model.score(malformed_docs).first().score <= 1


@pytest.mark.parametrize(("labels", "score"), [([], 1 / 2), ([(1, 1), (2, 1)], 3 / 4)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, score):
    docs = documents(spark, ROWS[:3])
    scores = (
        fit_quality_model(docs, table(spark, LABELS_SCHEMA, labels))
        .score(docs)
        .collect()
    )
    assert [row.score for row in scores] == approx([score] * 3)


def test_text_statistics_match_hand_computed_values(spark):
    docs = documents(spark, [(1, "Go go go.\n\nno no | 42!\nGo go go.")])
    assert docs.select(text_statistics()).first()[0].asDict() == approx(
        {
            "n_words": 10,
            "words_per_line": 10 / 3,
            "words_per_sentence": 10 / 3,
            "words_per_short_word": 10 / 8,
            "overlong_word_share": 0,
            "letterless_word_share": 0.2,
            "capital_share": 2 / 16,
            "digit_share": 2 / 22,
            "symbol_share": 1 / 22,
            "exclamations_per_word": 0.1,
            "top_word_repeat_share": 1 / 40,
            "stutter_share": 1 / 40,
            "repeated_trigram_share": 1 / 40,
            "repeated_line_share": 1 / 3,
        }
    )


def test_parses_path_conditions_for_every_tree_node():
    debug_string = """
  Tree 0 (weight 1.0):
    If (feature 0 <= 2.5)
     If (feature 1 <= 1.0E-4)
      Predict: 0.0
     Else (feature 1 > 1.0E-4)
      Predict: 1.0
    Else (feature 0 > 2.5)
     Predict: 1.0
"""
    assert list(parse_tree_paths(debug_string)) == [
        (("n_words", "<=", 2.5),),
        (("n_words", "<=", 2.5), ("words_per_line", "<=", 0.0001)),
        (("n_words", "<=", 2.5), ("words_per_line", ">", 0.0001)),
        (("n_words", ">", 2.5),),
    ]


def test_compiled_rule_applies_only_when_all_conditions_match(spark):
    rule = (Condition("n_words", ">", 1.0), Condition("words_per_line", "<=", 2.0))
    docs = documents(spark, enumerate(["ab cd", "ab", "ab cd ef"]))
    scores = dict(RuleEnsemble(0.0, {rule: math.log(3)}).score(docs).collect())
    assert scores == approx({0: 0.75, 1: 0.5, 2: 0.5})


def test_lasso_satisfies_kkt_conditions_and_drops_noise_features():
    rng = np.random.default_rng(1)
    features = rng.random((3000, 30)) < 0.3
    labels = rng.random(3000) < 1 / (
        1 + np.exp(1 - 3 * features[:, 0] + 2 * features[:, 1])
    )
    intercept, weights = fit_lasso(features, labels, penalty=0.02)
    errors = 1 / (1 + np.exp(-intercept - features @ weights)) - labels
    gradient = errors @ features / len(labels)
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert [errors.mean(), *gradient[:2]] == approx([0, -0.02, 0.02], abs=1e-5)
    assert np.abs(gradient[2:]).max() < 0.02


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(20_000).selectExpr(
        "id AS doc_id", "'some text' AS text", "id % 2 AS label"
    )
    baseline, repartitioned = (
        labelled_sample(df, df.repartition(n), 50).collect() for n in (1, 7)
    )
    assert len(baseline) == 50
    assert sorted(baseline) == sorted(repartitioned)

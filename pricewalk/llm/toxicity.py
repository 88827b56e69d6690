"""Toxicity classifier using gradient-boosted trees on dense features, with isotonic calibration.

The density features use a lexicon of words and stems learned from the labels, so no per-language
word list is needed. Training features are computed with out-of-fold lexicons to avoid target
leakage, so the trees learn how reliable a lexicon is on unseen text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, arrow_udf, broadcast, col, expr, lit

from pricewalk.functions.sql import array, let, literal
from pricewalk.llm.batches import Tokens, chunk_texts, split_words
from pricewalk.llm.expressions import TEXT, VALID_TEXT
from pricewalk.llm.toxicity_features import (
    FEATURES,
    lexicon_entries,
    normalise_words,
    toxicity_features,
)
from pricewalk.llm.training import labelled_sample, materialise_training_set
from pricewalk.operators.frames import aggregate
from pricewalk.sources.scratch import materialise_to_parquet

_N_FOLDS = 5
_CALIBRATION_FOLD = 0
_MIN_WORD_WEIGHT = 0.3
_MAX_USES_PER_DOCUMENT = 9
_Z_SCORE = 1.96
_COUNT_COLUMNS = ("uses", "toxic_uses", "toxic_documents")

# MinHash signature of word trigrams, using four independent hash functions. Duplicates and close
# near-duplicates match on all four; texts that only share a line rarely do.
_MINHASHES = [
    f"array_min(transform(grams, gram -> xxhash64(gram, {seed})))" for seed in range(4)
]
_MINHASH_GROUP_KEY = let(
    f"xxhash64({array(_MINHASHES)})",
    w=rf"split({TEXT}, r'\s+')",
    grams="transform(w, (word, i) -> xxhash64(word, get(w, i + 1), get(w, i + 2)))",
)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier. Falls back to predicting ``prior`` if it has no trees."""

    prior: float
    lexicon: Mapping[str, float]
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the toxicity probability, for every row.

        The score depends only on the text, which is not truncated. Null and empty texts get
        all-zero features. Duplicate rows and rows with a null id are scored like any other. No
        shuffle is needed.
        """
        if self.trees is None or self.calibration is None:
            return docs.select("doc_id", lit(self.prior).alias("score"))
        features = docs.select("doc_id", _extract_features([self.lexicon], lit(0)))
        return self.calibration.transform(
            _predict_margins(self.trees, features)
        ).select("doc_id", "score")


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    known_words: Iterable[str] = (),
    max_training_rows: int = 50_000,
    max_lexicon_words: int = 20_000,
    n_trees: int = 20,
    min_leaf_rows: int = 5,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a lexicon, gradient-boosted trees and a calibration model on labelled documents.

    Texts are deduplicated so that harmless rare words in a repeated text are not learned as toxic.
    One fold is held out for calibration, unless either split would then be missing a class. If the
    data lacks either class, every text is scored with the smoothed fraction of toxic examples,
    which is 0.5 when there are no examples at all.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        labels: DataFrame with ``doc_id`` and ``label`` (1 = toxic, 0 = clean). Nulls are ignored.
        known_words: Lowercase words to include in the lexicon regardless of the labels. A stem
            has three to eight letters and ends in ``*``.
        max_training_rows: Maximum number of labelled documents to train on.
        max_lexicon_words: Maximum number of words and stems to learn.
        n_trees: Number of boosting iterations.
        min_leaf_rows: Minimum examples per leaf, to avoid overfitting to label noise.
        seed: Random seed for training the trees.
    """
    sample = labelled_sample(docs, labels, max_training_rows)
    deduplicated = aggregate(
        sample, [f"{_MINHASH_GROUP_KEY} AS family", "label"], "min(doc_id) AS doc_id"
    )
    doc_folds = materialise_to_parquet(
        deduplicated.selectExpr(
            "doc_id", "label", f"int(pmod(family, {_N_FOLDS})) AS fold"
        )
    )
    label_counts = aggregate(
        doc_folds, ["label", f"fold = {_CALIBRATION_FOLD}"], "count(*) AS n"
    ).collect()
    prior = (sum(row.n * row.label for row in label_counts) + 1) / (
        sum(row.n for row in label_counts) + 2
    )
    known_weights = dict.fromkeys(known_words, 1.0)
    if len({row.label for row in label_counts}) < 2:
        return ToxicityModel(prior, known_weights)

    labelled_docs = docs.select("doc_id", "text").join(broadcast(doc_folds), "doc_id")
    lexicons = [
        lexicon | known_weights
        for lexicon in _learn_lexicons(labelled_docs, prior, max_lexicon_words)
    ]
    features = labelled_docs.select(
        "doc_id", "label", "fold", _extract_features(lexicons, col("fold"))
    )
    training_set = calibration_set = materialise_training_set(features.distinct())
    if len(label_counts) == 4:
        training_set = training_set.filter(f"fold != {_CALIBRATION_FOLD}")
        calibration_set = calibration_set.filter(f"fold = {_CALIBRATION_FOLD}")

    gbt = GBTClassifier(
        maxIter=n_trees,
        maxDepth=3,
        maxBins=128,
        stepSize=0.2,
        minInstancesPerNode=min_leaf_rows,
        seed=seed,
    )
    gbt_model = gbt.fit(
        training_set.withColumn("features", array_to_vector("features"))
    )
    isotonic = IsotonicRegression(featuresCol="margin", predictionCol="score")
    return ToxicityModel(
        prior,
        lexicons[-1],
        gbt_model,
        isotonic.fit(_predict_margins(gbt_model, calibration_set)),
    )


def _learn_lexicons(
    labelled_docs: DataFrame, prior: float, max_words: int
) -> list[dict[str, float]]:
    """Return one out-of-fold lexicon per fold, followed by the lexicon learned from all folds.

    An entry's weight is the Wilson lower bound on the toxic fraction of its occurrences, rescaled
    so that ``prior`` maps to 0. An entry must appear in at least two toxic documents.
    """
    term_counts = labelled_docs.selectExpr(
        f"{VALID_TEXT} AS text", "fold", "label"
    ).mapInArrow(
        _count_term_occurrences,
        ", ".join(
            ["entry string", *(f"{name} long" for name in ("fold", *_COUNT_COLUMNS))]
        ),
    )

    def build_weight_expr(held_out_fold: int) -> str:
        n, n_toxic, n_toxic_docs = (
            f"double(sum(IF(fold = {held_out_fold}, 0, {name})))"
            for name in _COUNT_COLUMNS
        )
        error_term = f"{_Z_SCORE}D * sqrt({n_toxic} * ({n} - {n_toxic}) / greatest({n}, 1) + {_Z_SCORE**2 / 4}D)"
        lower_bound = (
            f"({n_toxic} + {_Z_SCORE**2 / 2}D - {error_term}) / ({n} + {_Z_SCORE**2}D)"
        )
        return f"IF({n_toxic_docs} > 1, ({lower_bound} - {literal(prior)}) / {literal(1 - prior)}, 0D)"

    held_out_folds = range(_N_FOLDS + 1)
    weights_expr = f"{array(map(build_weight_expr, held_out_folds))} AS weights"
    term_weights = aggregate(term_counts.filter("entry != ''"), ["entry"], weights_expr)
    candidates = term_weights.filter(array_max("weights") >= _MIN_WORD_WEIGHT)
    top_terms = (
        candidates.orderBy(array_max("weights").desc(), "entry")
        .limit(max_words)
        .collect()
    )
    return [
        {
            entry: weights[fold]
            for entry, weights in top_terms
            if weights[fold] >= _MIN_WORD_WEIGHT
        }
        for fold in held_out_folds
    ]


def _count_term_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count total occurrences, toxic occurrences and toxic documents per entry and fold.

    A word counts once per document. A stem counts once per distinct word that starts with it,
    since several forms of a stem are stronger evidence than a single form.
    """
    for batch in batches:
        for chunk in chunk_texts(batch["text"]):
            folds, labels = (
                batch[name][chunk].to_numpy() for name in ("fold", "label")
            )
            words = split_words(batch["text"][chunk])
            word_forms, _ = _deduplicate_tokens_per_text(
                words, normalise_words(words.distinct)[0]
            )
            for entries in lexicon_entries(word_forms.distinct):
                terms, n_forms = _deduplicate_tokens_per_text(word_forms, entries)
                counts, is_toxic = (
                    np.minimum(n_forms, _MAX_USES_PER_DOCUMENT),
                    labels[terms.owners],
                )
                group_keys = terms.codes * _N_FOLDS + folds[terms.owners]
                sums = np.array(
                    [
                        np.bincount(group_keys, n)
                        for n in (counts, counts * is_toxic, is_toxic)
                    ],
                    "i8",
                )
                observed_keys = np.flatnonzero(sums[0])
                columns = [
                    terms.distinct.take(observed_keys // _N_FOLDS),
                    observed_keys % _N_FOLDS,
                    *sums[:, observed_keys],
                ]
                yield pa.record_batch(columns, ["entry", "fold", *_COUNT_COLUMNS])


def _deduplicate_tokens_per_text(
    tokens: Tokens, terms: pa.Array
) -> tuple[Tokens, np.ndarray]:
    """Map distinct tokens to ``terms``; return each text's unique terms and their frequencies."""
    encoded = terms.dictionary_encode()
    codes = encoded.indices.to_numpy()[tokens.codes]
    text_indices, codes, frequencies = tokens._replace(
        distinct=encoded.dictionary, codes=codes
    ).frequencies()
    counts = np.bincount(text_indices, minlength=len(tokens.counts))
    return Tokens(encoded.dictionary, codes, text_indices, counts), frequencies


def _extract_features(
    lexicons: Sequence[Mapping[str, float]], lexicon_index: Column
) -> Column:
    """Compute features from each row's ``text``, using the lexicon at its ``lexicon_index``."""

    def compute_features(texts: pa.Array, lexicon_indices: pa.Array) -> pa.Array:
        features = np.zeros((len(texts), len(FEATURES)))
        for chunk in chunk_texts(texts):
            chunk_lexicon_indices = lexicon_indices[chunk].to_numpy()
            for index in np.unique(chunk_lexicon_indices):
                rows = chunk.start + np.flatnonzero(chunk_lexicon_indices == index)
                features[rows] = toxicity_features(texts.take(rows), lexicons[index])
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(FEATURES)
        return pa.ListArray.from_arrays(offsets, features.ravel())

    return arrow_udf(compute_features, "array<double>")(
        expr(VALID_TEXT), lexicon_index
    ).alias("features")


def _predict_margins(
    gbt_model: GBTClassificationModel, features: DataFrame
) -> DataFrame:
    predictions = gbt_model.transform(
        features.withColumn("features", array_to_vector("features"))
    )
    return predictions.withColumn("margin", vector_to_array("rawPrediction")[1])

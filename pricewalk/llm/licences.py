"""Licence notice detection with a trained paragraph classifier.

A sparse multinomial logistic regression over word unigrams and bigrams classifies each paragraph as
a licence family or unknown. The probability of unknown is calibrated on held-out paragraphs. A
prediction is confirmed only if the paragraph is also similar enough to a template of that family.

The model is compiled into SQL expressions, so a scan is one pass in the JVM without a shuffle.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from pricewalk.functions.sql import let, literal, is_in, struct
from pricewalk.llm.expressions import TEXT, constant, uniform
from pricewalk.llm.licence_notices import UNKNOWN, standard_notices
from pricewalk.llm.training import hash_sample, materialise_training_set
from pricewalk.operators.frames import unpack_struct

# Split on blank lines and on line breaks that end a sentence, but not on mid-sentence line wraps.
_PARAGRAPHS = rf"split({TEXT}, r'\n(?:(?<=[.!?]\r?\n)\s*|[ \t\r]*+\n\s*)')"

# English stop words. N-grams made up only of these carry no information about the licence.
_STOP_WORDS = (
    "a and any are as at be by for in is it not of on or that the this to was with"
)

_N_VARIANTS = 12
_WORD_DROPOUT_RATE = 0.08
_HOLDOUT_FRACTION = 0.25
_PARAGRAPHS_PER_BACKGROUND_DOCUMENT = 5

Templates = Mapping[str, Sequence[Mapping[str, float]]]


def _tokenise(paragraph: str) -> str:
    return rf"split(replace(lower({paragraph}), 'licenc', 'licens'), r'[^\p{{L}}\p{{N}}]+')"


def _ngrams(words: str) -> str:
    bigrams = "transform(w, (word, i) -> concat(word, ' ', get(w, i + 1)))"
    return let(f"concat(w, {bigrams})", w=words)


def _known_ngrams(words: str, vocabulary: Sequence[str]) -> str:
    return (
        f"array_distinct(filter({_ngrams(words)}, gram -> {is_in('gram', vocabulary)}))"
    )


def _template_similarity(templates: str) -> str:
    """Return SQL for the highest weighted fraction of any template's n-grams found in ``grams``."""
    overlap = (
        "aggregate(grams, 0D, (total, gram) -> total + coalesce(template[gram], 0D))"
    )
    return (
        f"array_max(transform({templates}, template -> least(round({overlap}, 9), 1D)))"
    )


@dataclass(frozen=True)
class LicenceModel:
    """A fitted licence classifier, whose size is bounded by its training notices.

    Attributes:
        families: The known families, in logit order after the unknown class at index 0.
        intercepts: The logits of a paragraph with no known n-grams.
        weights: Per-class coefficients of each n-gram, omitting n-grams where all are zero.
        templates: Each family's notices, as mappings from n-gram to normalised weight.
        calibration: Platt scaling slope and offset for the log-odds of the unknown class.
    """

    families: Sequence[str]
    intercepts: Sequence[float]
    weights: Mapping[str, Sequence[float]]
    templates: Templates
    calibration: tuple[float, float] = (1.0, 0.0)

    def find_notices(self, docs: DataFrame, min_similarity: float = 0.6) -> DataFrame:
        """Return the paragraphs where a licence family is more probable than the unknown class.

        The columns are ``doc_id``, the zero-based ``paragraph`` index, ``family``, ``probability``,
        ``similarity`` to the family's nearest template, and ``is_confirmed``.
        """
        return docs.selectExpr("doc_id", f"inline({self._notices(min_similarity)})")

    def scan(self, docs: DataFrame, min_similarity: float = 0.6) -> DataFrame:
        """Summarise the licences detected across all paragraphs of each row of ``docs``.

        Null and empty texts are classified as unknown. Duplicate rows and rows with a null id are
        scanned normally. Empty input returns no rows.

        Returns:
            ``doc_id``; the ``family``, ``paragraph``, ``probability`` and ``similarity`` of the most
            probable confirmed notice (the last on a tie), or ``unknown`` and nulls if there is none;
            all confirmed ``families``; and ``n_unconfirmed``, the count of predictions to review
            manually.
        """
        detections = unpack_struct(
            docs.select("doc_id", "text"), struct(notices=self._notices(min_similarity))
        )
        confirmed = "filter(notices, n -> n.is_confirmed)"
        sort_key = "struct(n.probability, n.paragraph, n.family, n.similarity)"
        return detections.selectExpr(
            "*", f"array_max(transform({confirmed}, n -> {sort_key})) AS best"
        ).selectExpr(
            "doc_id",
            f"coalesce(best.family, '{UNKNOWN}') AS family",
            "best.paragraph",
            "best.probability",
            "best.similarity",
            f"sort_array(array_distinct({confirmed}.family)) AS families",
            f"size(notices) - size({confirmed}) AS n_unconfirmed",
        )

    def with_odds(self, body: str) -> str:
        """Bind each family's ``odds`` against unknown, and their sum ``total_odds``, in ``body``."""
        weights = constant(dict(self.weights), "map<string, array<double>>")
        logits = (
            f"aggregate(grams, {constant(list(self.intercepts), 'array<double>')}, (sums, gram) ->"
            f" coalesce(zip_with(sums, {weights}[gram], (a, b) -> a + b), sums))"
        )
        return let(
            body,
            logits=logits,
            odds=f"transform(slice(logits, 2, {len(self.families)}), z -> exp(z - logits[0]))",
            total_odds="aggregate(odds, 0D, (a, b) -> a + b)",
        )

    def _notices(self, min_similarity: float) -> str:
        slope, offset = map(literal, self.calibration)
        templates = constant(
            dict(self.templates), "map<string, array<map<string, double>>>"
        )
        notice = let(
            struct(
                paragraph="place",
                family="family",
                probability="probability",
                similarity="similarity",
                is_confirmed=f"similarity >= {literal(float(min_similarity))}",
            ),
            family=f"{constant(list(self.families), 'array<string>')}"
            "[array_position(odds, array_max(odds)) - 1]",
            similarity=_template_similarity(f"{templates}[family]"),
        )
        prediction = self.with_odds(
            let(
                f"IF(probability > unknown_chance, {notice}, NULL)",
                unknown_chance=f"1 / (1 + exp({slope} * ln(total_odds) - {offset}))",
                probability="(1 - unknown_chance) * array_max(odds) / total_odds",
            )
        )
        template_ngrams = (
            ngram for group in self.templates.values() for t in group for ngram in t
        )
        ngrams = _known_ngrams(
            _tokenise("paragraph"), sorted({*self.weights, *template_ngrams})
        )
        notice_or_null = let(f"IF(size(grams) = 0, NULL, {prediction})", grams=ngrams)
        return f"array_compact(transform({_PARAGRAPHS}, (paragraph, place) -> {notice_or_null}))"


def fit_licence_model(
    docs: DataFrame,
    notices: Sequence[tuple[str, str]] | None = None,
    max_background_documents: int = 500,
    penalty: float = 2e-5,
) -> LicenceModel:
    """Train a classifier to distinguish licence families from each other and from ordinary text.

    Notices are augmented with word dropout. The unknown class consists of notices labelled
    ``unknown`` and corpus paragraphs that match no template; an empty corpus adds no examples.

    Args:
        docs: ``doc_id`` and ``text``.
        notices: ``(family, paragraph)`` pairs, including some labelled ``unknown``.
            Defaults to the notices in :mod:`pricewalk.llm.licence_notices`.
        max_background_documents: Maximum number of documents sampled for negative examples, with
            up to five paragraphs each.
        penalty: Regularisation strength; higher values retain fewer n-grams.
    """
    notices = standard_notices() if notices is None else notices
    families = sorted({family for family, _ in notices} - {UNKNOWN})
    if not families or all(family != UNKNOWN for family, _ in notices):
        raise ValueError(f"notices need examples of a family and of '{UNKNOWN}'")
    classes = [UNKNOWN, *families]
    labelled = [
        {"label": classes.index(family), "text": text} for family, text in notices
    ]
    tokenised = (
        docs.sparkSession.range(1, numPartitions=1)
        .selectExpr(
            f"inline({constant(labelled, 'array<struct<label: int, text: string>>')})"
        )
        .selectExpr("label", f"array_remove({_tokenise('text')}, '') AS words")
    )
    ngram_rows = tokenised.selectExpr(
        "label", f"array_compact({_ngrams('words')}) AS grams"
    ).collect()
    templates = _build_weighted_templates(ngram_rows, classes)
    vocabulary = sorted(
        {ngram for group in templates.values() for t in group for ngram in t}
    )
    del templates[UNKNOWN]

    background = _sample_background(
        docs, vocabulary, templates, max_background_documents
    )
    examples = materialise_training_set(
        _augment_notices(tokenised, vocabulary).unionByName(background)
    )
    vectoriser = CountVectorizerModel.from_vocabulary(vocabulary, "grams", "features")
    regression = LogisticRegression(
        family="multinomial",
        elasticNetParam=0.8,
        regParam=penalty,
        standardization=False,
    ).fit(vectoriser.transform(examples.filter("NOT held_out")))
    ngram_coefs = zip(
        vocabulary, regression.coefficientMatrix.toArray().T.round(4).tolist()
    )
    weights = {ngram: coefs for ngram, coefs in ngram_coefs if any(coefs)}
    intercepts = regression.interceptVector.toArray().tolist()
    model = LicenceModel(families, intercepts, weights, templates)
    return replace(model, calibration=_calibrate(model, examples.filter("held_out")))


def _build_weighted_templates(
    notices: list[Row], classes: list[str]
) -> dict[str, list[dict[str, float]]]:
    """Weight each notice's n-grams by inverse family frequency, normalised to sum to 1."""
    stop_words = set(_STOP_WORDS.split())
    informative_ngrams = [
        (
            classes[label],
            sorted({ngram for ngram in ngrams if set(ngram.split()) - stop_words}),
        )
        for label, ngrams in notices
    ]
    family_ngram_pairs = {
        (family, ngram) for family, ngrams in informative_ngrams for ngram in ngrams
    }
    family_counts = Counter(ngram for _, ngram in family_ngram_pairs)
    templates = defaultdict(list)
    for family, ngrams in informative_ngrams:
        weights = [1 / family_counts[ngram] for ngram in ngrams]
        templates[family].append(
            {ngram: w / sum(weights) for ngram, w in zip(ngrams, weights)}
        )
    return dict(templates)


def _augment_notices(notices: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Return each original notice plus word-dropout variants, holding out the last variants."""
    draw = uniform("words", "variant", "place")
    retained_words = (
        f"filter(words, (word, place) -> variant = 0 OR {draw} > {_WORD_DROPOUT_RATE})"
    )
    return notices.selectExpr(
        "*", f"explode(sequence(0, {_N_VARIANTS - 1})) AS variant"
    ).selectExpr(
        "label",
        f"{_known_ngrams(retained_words, vocabulary)} AS grams",
        f"variant >= {_N_VARIANTS * (1 - _HOLDOUT_FRACTION)} AS held_out",
    )


def _sample_background(
    docs: DataFrame, vocabulary: list[str], templates: Templates, max_documents: int
) -> DataFrame:
    """Return negative (unknown class) examples from a hash-based sample of documents."""
    sampled_docs = hash_sample(
        docs.select("doc_id", "text"), max_documents, "doc_id", "text"
    )
    shuffled = f"sort_array(transform({_PARAGRAPHS}, p -> struct(xxhash64(p), p AS paragraph)))"
    paragraphs = sampled_docs.selectExpr(
        f"inline(slice({shuffled}, 1, {_PARAGRAPHS_PER_BACKGROUND_DOCUMENT}))"
    )
    featurised = unpack_struct(
        paragraphs, struct(grams=_known_ngrams(_tokenise("paragraph"), vocabulary))
    )
    all_templates = constant(
        [t for group in templates.values() for t in group], "array<map<string, double>>"
    )
    return featurised.filter(f"{_template_similarity(all_templates)} < 0.5").selectExpr(
        "0 AS label",
        "grams",
        f"{uniform('0', 'paragraph')} < {_HOLDOUT_FRACTION} AS held_out",
    )


def _calibrate(model: LicenceModel, held_out: DataFrame) -> tuple[float, float]:
    """Fit Platt scaling to the log-odds of the unknown class and return the slope and offset."""
    log_odds = array_to_vector(expr(model.with_odds("array(-ln(total_odds))")))
    examples = held_out.select(
        expr("double(label = 0) AS label"), log_odds.alias("features")
    )
    calibrator = LogisticRegression(regParam=1e-4).fit(examples)
    return float(calibrator.coefficients[0]), calibrator.intercept

"""An interpretable rule-ensemble quality classifier (RuleFit; Friedman and Popescu, 2008).

Shallow trees are trained on text statistics, and every root-to-node path becomes a conjunctive
rule. A lasso logistic regression selects and weights a few of the rules, which are then compiled
into one column expression. Scoring is a single scan without a shuffle.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr

from pricewalk.functions.sql import literal
from pricewalk.llm.lasso import fit_lasso
from pricewalk.llm.text_statistics import STATISTICS, text_statistics
from pricewalk.llm.training import labelled_sample, materialise_training_set

_BRANCH_PATTERN = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


class Condition(NamedTuple):
    """A comparison of one statistic with a threshold."""

    statistic: str
    comparison: str
    threshold: float


Rule = tuple[Condition, ...]


def rule_to_sql(rule: Rule) -> str:
    """Build a SQL predicate that combines the rule's conditions with AND."""
    return " AND ".join(
        f"{name} {op} {literal(threshold)}" for name, op, threshold in rule
    )


@dataclass(frozen=True)
class RuleEnsemble:
    """A model of the log-odds of good quality: an intercept plus the weights of matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def sql(self) -> str:
        """Compile the model into a SQL expression that maps text statistics to a probability."""
        terms = [
            f"IF({rule_to_sql(rule)}, {literal(w)}, 0D)"
            for rule, w in self.weights.items()
        ]
        log_odds = " + ".join([literal(self.intercept), *terms])
        return f"IF(n_words = 0, 0D, 1 / (1 + exp(-({log_odds}))))"

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` between 0 and 1 for every row.

        The score depends only on the text, which is not truncated. Null texts and texts without
        words score 0. Duplicate rows and rows with a null id are scored normally, and empty input
        produces no rows.
        """
        return self._scored(docs, "doc_id")

    def keep(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Filter to rows that score at least ``min_score``, leaving their contents unchanged."""
        wrapped = docs.selectExpr("struct(*) AS document", "text")
        accepted = self._scored(wrapped, "document").filter(col("score") >= min_score)
        return accepted.select("document.*")

    def _scored(self, docs: DataFrame, passthrough_column: str) -> DataFrame:
        with_stats = docs.select(
            passthrough_column, text_statistics().alias("statistics")
        )
        flattened = with_stats.select(passthrough_column, "statistics.*")
        return flattened.selectExpr(passthrough_column, f"{self.sql()} AS score")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    n_trees: int = 24,
    max_conditions: int = 4,
    penalty: float = 0.001,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble on labelled documents.

    If either class is missing, the model has no rules and every text with words scores the
    smoothed fraction of good examples, which is 0.5 for an empty training set.

    Args:
        docs: ``doc_id`` and ``text``.
        labels: ``doc_id`` and ``label``, which is 1 for good and 0 for bad. Nulls are ignored.
        max_training_rows: Maximum number of labelled documents to train on.
        n_trees: Number of trees used to generate candidate rules.
        max_conditions: Maximum tree depth.
        penalty: L1 regularisation strength; higher values select fewer rules.
        seed: Random seed for the forest.
    """
    texts = labelled_sample(docs, labels, max_training_rows)
    with_stats = texts.select("doc_id", "label", text_statistics().alias("statistics"))
    examples = materialise_training_set(
        with_stats.select("doc_id", "label", "statistics.*").distinct()
    )
    sample = examples.toArrow()
    n_bad, n_good = np.bincount(sample["label"].to_numpy().astype(int), minlength=2)
    prior = RuleEnsemble(math.log((n_good + 1) / (n_bad + 1)), {})
    if not (n_good and n_bad):
        return prior

    forest = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=max_conditions,
        maxBins=256,
        featureSubsetStrategy="onethird",
        seed=seed,
    ).fit(
        examples.withColumn(
            "features", array_to_vector(array(*map(_discretise, STATISTICS)))
        )
    )
    rules = sorted(set(parse_tree_paths(forest.toDebugString)))
    if not rules:
        return prior

    # Unstandardised indicators make the lasso prefer rules that cover many documents.
    indicators = np.column_stack([_evaluate_rule(rule, sample) for rule in rules])
    intercept, weights = fit_lasso(indicators, sample["label"].to_numpy(), penalty)
    return RuleEnsemble(
        intercept, {rule: w for rule, w in zip(rules, weights.tolist()) if w}
    )


def parse_tree_paths(debug_string: str) -> Iterator[Rule]:
    """Parse MLlib's ``toDebugString`` output and yield a rule for every root-to-node path."""
    path: dict[int, Condition] = {}
    for indent, feature, comparison, threshold in _BRANCH_PATTERN.findall(debug_string):
        path = {
            depth: condition for depth, condition in path.items() if depth < len(indent)
        }
        path[len(indent)] = Condition(
            STATISTICS[int(feature)], comparison, float(threshold)
        )
        yield tuple(sorted(path.values()))


def _discretise(statistic: str) -> Column:
    """Round a statistic to log-scale bins 10% apart, so a tree can split between any two bins.

    Otherwise MLlib only tries quantile splits, which miss the empty range between prose and junk.
    """
    return expr(f"IF({statistic} > 0, pow(1.1D, round(log(1.1D, {statistic}))), 0D)")


def _evaluate_rule(rule: Rule, sample: pa.Table) -> np.ndarray:
    masks = [
        (sample[name].to_numpy() > threshold) == (op == ">")
        for name, op, threshold in rule
    ]
    return np.all(masks, axis=0)

"""Size-limited, reproducible training sets for the classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from pricewalk.llm.expressions import uniform
from pricewalk.operators.frames import aggregate
from pricewalk.sources.scratch import materialise_to_parquet

_OVERSAMPLE_ROWS = 100


def hash_sample(df: DataFrame, max_rows: int, *key_cols: str) -> DataFrame:
    """Return the ``max_rows`` rows with the lowest hash of ``key_cols``.

    A plain limit would shuffle up to ``max_rows`` rows from every task to a single partition.
    Pre-filtering on the hash leaves about twice the sample size, regardless of table size.
    """
    uniform_hash = expr(uniform(*key_cols))
    threshold = (2 * max_rows + _OVERSAMPLE_ROWS) / max(df.count(), 1)
    return (
        df.filter(uniform_hash < threshold)
        .orderBy(uniform_hash, *df.columns)
        .limit(max_rows)
    )


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``max_rows`` ids, sampled by hash.

    ``labels`` has ``doc_id`` and ``label`` columns. Labels other than 0 and 1, and labels with no
    matching document, are ignored. Conflicting labels for the same id resolve to 1.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    sample = hash_sample(valid_labels.select("doc_id", "label"), max_rows, "doc_id")
    doc_labels = aggregate(sample, ["doc_id"], "double(max(label)) AS label")
    return docs.select("doc_id", "text").join(broadcast(doc_labels), "doc_id")


def materialise_training_set(examples: DataFrame) -> DataFrame:
    """Materialise a size-limited training set as a single, deterministically sorted partition.

    MLlib generates random numbers per partition and row, so a fixed order is needed to make the
    model independent of how the corpus is split into files.
    """
    return materialise_to_parquet(
        examples.repartition(1).sortWithinPartitions(*examples.columns)
    ).coalesce(1)

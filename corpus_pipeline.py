"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes the Spark session, the previous stage's output and the directory of the corpus
tables. Every stage except the last preserves its input schema, including any extra columns.
Null text is treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewalk.llm import queries
from pricewalk.llm.exact_dedup import drop_exact_duplicates
from pricewalk.llm.mixing import assign_round_robin_weights, mix
from pricewalk.llm.simhash import drop_near_duplicates
from pricewalk.sources.scratch import materialise_to_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in ``sf_dir`` and filter each row by its text."""
    return queries.train_quality_model(spark, sf_dir).keep(docs, queries.MIN_SCORE)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents ignoring whitespace, keeping the longest, then the lowest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash cluster, choosing the lowest id. Rows with a null id are kept."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights. Each row keeps its id and appears at most twice.

    A null source is treated as a separate source, and documents with no words are dropped.
    """
    return mix(
        docs, assign_round_robin_weights(docs, queries.SOURCE_WEIGHTS), queries.MIX
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's position in a packed sequence. Duplicate rows are packed separately."""
    return queries.packing_layout(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each as Parquet in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise_to_parquet(stage(spark, docs, sf_dir))
    return docs

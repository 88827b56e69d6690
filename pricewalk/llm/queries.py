"""Predefined corpus queries. Each takes a session and a directory of ``<table>.parquet`` files.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic),
``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, expr

from pricewalk.llm.exact_dedup import find_exact_duplicates
from pricewalk.llm.licences import fit_licence_model
from pricewalk.llm.mixing import MixConfig, assign_round_robin_weights, plan_mix
from pricewalk.llm.packing import pack_pieces
from pricewalk.llm.passages import find_repeated_passages
from pricewalk.llm.quality import RuleEnsemble, fit_quality_model
from pricewalk.llm.simhash import find_near_duplicates
from pricewalk.llm.tokenising import tokenise_documents
from pricewalk.llm.top_k import find_nearest_neighbours, quantise
from pricewalk.llm.toxicity import fit_toxicity_model
from pricewalk.llm.warc import read_warc, write_warc
from pricewalk.sources.scratch import new_scratch_path

MIN_SCORE = 0.7
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
SOURCE_WEIGHTS = (3, 1, 2)
MIX = MixConfig(budget=1.5, max_copies=2)
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
# This tokenizer splits on whitespace and discards it, so words can be tokenised independently.
TOKENIZER_FILE = "word_bpe_49k.json"

_QUALITY_HELD_OUT = "crc32(string(doc_id)) % 4 <=> 2"
_TOXICITY_HELD_OUT = "crc32(string(doc_id)) % 3 <=> 1"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def scan_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence families declared in each document."""
    docs = read_table(spark, data_dir, "documents")
    return fit_licence_model(docs).scan(docs)


def train_quality_model(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Train the quality model on the labelled documents, holding out a quarter of them."""
    labels = _training_labels(spark, data_dir, "quality", _QUALITY_HELD_OUT)
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality and flag held-out documents."""
    scores = train_quality_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return _predictions(scores, _QUALITY_HELD_OUT)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out a third of the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(
        docs, _training_labels(spark, data_dir, "toxic", _TOXICITY_HELD_OUT)
    )
    return _predictions(model.score(docs), _TOXICITY_HELD_OUT)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of at least 50 words that are repeated from earlier documents."""
    return find_repeated_passages(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "source_id AS source_doc_id",
        "start AS first_word",
        "end - start AS n_words",
        "source_start AS source_first_word",
        "source_end - source_start AS source_n_words",
        "edits",
        "identity",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    hex_fingerprint = expr("lpad(lower(hex(fingerprint)), 16, '0')")
    groups = find_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", hex_fingerprint)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantise embeddings to steps of 1/256 and find the five nearest to every fiftieth one."""
    vectors = quantise(read_table(spark, data_dir, "embeddings"), scale=256)
    return find_nearest_neighbours(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix 1.5 times the corpus size."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), MIX
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "rate",
        "copies",
    )


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences, replacing each piece's token ids with their CRC-32.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenise_documents(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT, by_word=True
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document piece after packing into 2048-token sequences."""
    return packing_layout(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through a WARC archive and return each record's metadata."""
    archive_dir = new_scratch_path(spark, "archive")
    write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    return read_warc(spark, archive_dir).selectExpr(
        "page_id",
        "coalesce(length(payload), payload_bytes) AS payload_bytes",
        "coalesce(sha2(payload, 256), payload_digest) AS payload_digest",
        "record_type",
        "refers_to",
    )


def _training_labels(
    spark: SparkSession, data_dir: str, column: str, held_out: str
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels")
    return labels.filter(f"NOT ({held_out})").selectExpr("doc_id", f"{column} AS label")


def _predictions(scores: DataFrame, held_out: str) -> DataFrame:
    return scores.selectExpr(
        "doc_id",
        f"{held_out} AS held_out",
        "score",
        f"int(score >= {MIN_SCORE}D) AS predicted",
    )

"""Substring deduplication: find and remove exact or edited passages repeated across documents.

Each region of shared seeds is aligned against the earlier documents that contain its rarest seeds.
These candidate sources are tried in rounds: the earliest one first, then increasingly large samples
of the rest, until the region is covered or no candidates remain. A passage found in a million
documents therefore costs about a million pairs, and partial matches cannot hide a source that
contains the full passage.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from pricewalk.functions.sql import let
from pricewalk.llm.batches import iter_rows
from pricewalk.llm.chaining import MATCH_WORDS, find_shared_passages, word_codes
from pricewalk.llm.expressions import TEXT, uniform
from pricewalk.llm.stretches import find_candidate_regions
from pricewalk.operators.frames import aggregate
from pricewalk.operators.joins import prefilter_by_keys, join_dimension
from pricewalk.sources.scratch import setting, materialise_to_parquet

_PASSAGE_COLUMNS = (
    "doc_id",
    "start",
    "end",
    "source_id",
    "source_start",
    "source_end",
    "edits",
)
_REGION_KEY = ["doc_id", "start", "level"]
_ROWS_PER_BATCH = 256
_CODE_BYTES = 4
_WORD_AND_SPACE = re.compile(rb"\S+\s*")
# Each round tries roughly this many times as many sources as the previous one.
_ROUND_GROWTH_FACTOR = 32
# Every step materialises its result, so Spark can delete that step's shuffle files immediately.
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class PassageConfig:
    """Thresholds for detecting repeated passages.

    Attributes:
        min_words: Minimum passage length in words.
        min_identity: Minimum fraction of a passage's words that must match without edits.
        max_gap: Maximum number of consecutive mismatched words within a passage.
    """

    min_words: int = 50
    min_identity: float = 0.8
    max_gap: int = 20

    def __post_init__(self) -> None:
        if not 0 < self.min_identity <= 1:
            raise ValueError("min_identity is a share")
        if self.min_words < MATCH_WORDS:
            raise ValueError("min_words must leave room for a seed")


def find_repeated_passages(
    docs: DataFrame, config: PassageConfig = PassageConfig()
) -> DataFrame:
    """Return the passages of each document that also occur in a document with a smaller id.

    A passage begins and ends with four unedited words. The result covers every exact or edited
    passage, but does not list every source that contains it. Word matching is ASCII
    case-insensitive. Repeats within a single document are ignored, rows that share an id are
    treated as duplicates of one row, and rows with a null id are skipped. Null texts, short texts
    and empty input produce no rows.

    Returns:
        ``doc_id`` with zero-based word offsets ``start`` and ``end`` (exclusive); ``source_id``,
        ``source_start`` and ``source_end``; ``edits`` and ``identity``. Passages in the same
        document may overlap, but are never nested.
    """
    texts = docs.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", f"binary({TEXT}) AS text"
    )
    with setting(docs.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return _drop_nested_passages(_search_passages(texts, config))


def _search_passages(texts: DataFrame, config: PassageConfig) -> DataFrame:
    """Align regions against their candidate sources, materialising each round's passages."""
    # Insertions can make a passage longer than its source.
    min_source_words = int(config.min_words * config.min_identity)
    regions = materialise_to_parquet(
        find_candidate_regions(texts, min_source_words, config.max_gap)
    )
    region_index = _index_regions_by_key(regions)
    read_word_codes = _make_word_code_reader(texts)

    # Skip the first document for each key, since it has no earlier source under that key.
    probes = region_index.filter("turn > 0").selectExpr(
        "key", "source_id AS doc_id", "source_start AS start", "level"
    )
    sources = region_index.drop("level")
    pending = (
        regions.filter(f"end - start >= {config.min_words}")
        .select(*_REGION_KEY, "end", "marks")
        .withColumn(
            "covered", expr("CAST(array() AS array<struct<start: long, end: long>>)")
        )
    )
    # A near-duplicate has hundreds of keys but few distinct first sources, so deduplicate them
    # before joining in the marks column.
    first_sources = (
        probes.join(sources.filter("turn = 0"), "key").drop("key", "turn").distinct()
    )
    passages = _align_pairs(
        _find_candidate_pairs(pending.join(first_sources, _REGION_KEY), config),
        read_word_codes,
        config,
    )
    for round_number in range(
        1, (region_index.selectExpr("max(turn)").first()[0] or 0) + 1
    ):
        pending = _find_uncovered_regions(pending, passages)
        probes = prefilter_by_keys(probes, pending, *_REGION_KEY)
        probes = materialise_to_parquet(probes.join(pending, _REGION_KEY, "left_semi"))
        round_sources = prefilter_by_keys(
            sources.filter(f"turn = {round_number}"), probes, "key"
        )
        pairs = _find_candidate_pairs(
            pending.join(probes, _REGION_KEY).join(round_sources, "key"), config
        )
        if not pairs.isEmpty():
            passages = passages.union(_align_pairs(pairs, read_word_codes, config))
    return passages


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return all rows of ``docs`` with the words in ``passages`` removed from ``text``.

    Each word is removed along with its trailing whitespace. Everything else is preserved,
    including null texts.
    """

    def remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        cleaned = (
            _remove_spans(text.as_py(), ranges.as_py())
            for text, ranges in zip(texts, spans)
        )
        return pa.array(cleaned, pa.binary())

    spans = aggregate(passages, ["doc_id"], "collect_list(array(start, end)) AS spans")
    docs_with_spans = docs.selectExpr("struct(*) AS document", "doc_id").join(
        spans, "doc_id", "left"
    )
    cleaned_text = arrow_udf(remove_spans_batch, "binary")(
        col("document.text").cast("binary"), "spans"
    )
    document = col("document").withField("text", cleaned_text.cast("string"))
    return docs_with_spans.select(document.alias("document")).select("document.*")


def _remove_spans(text: bytes | None, spans: list[list[int]] | None) -> bytes | None:
    if not text or not spans:
        return text
    words = np.array(_WORD_AND_SPACE.findall(text), object)
    for start, end in spans:
        words[start:end] = b""
    return text[: len(text) - len(text.lstrip())] + b"".join(words)


def _index_regions_by_key(regions: DataFrame) -> DataFrame:
    """Materialise an inverted index of regions by key, with each source's round in ``turn``."""
    exploded = regions.selectExpr(
        "explode(keys) AS key",
        "doc_id AS source_id",
        "start AS source_start",
        "end AS source_end",
        "mask AS source_mask",
        "level",
    )
    key_stats = aggregate(
        exploded, ["key"], "min(source_id) AS first_id", "count(*) AS n_holders"
    )
    with_stats = join_dimension(
        exploded,
        materialise_to_parquet(key_stats.filter("n_holders > 1")),
        "key",
        "source_id",
    )
    sampled_round = f"greatest(1, ceil(log({_ROUND_GROWTH_FACTOR}, n_holders * {uniform('source_id')})))"
    round_expr = f"IF(source_id = first_id, 0, {sampled_round}) AS turn"
    return materialise_to_parquet(with_stats.selectExpr(*exploded.columns, round_expr))


def _has_uncovered_words(start: str, end: str) -> str:
    """Build a SQL predicate: the sorted ``covered`` spans miss a word in ``[start, end)``."""
    merge_expr = (
        "(reach, span) -> IF(span.start <= reach, greatest(reach, span.end), reach)"
    )
    return f"aggregate(covered, bigint({start}), {merge_expr}) < {end}"


def _find_uncovered_regions(regions: DataFrame, passages: DataFrame) -> DataFrame:
    """Materialise the regions not fully covered by ``passages``, with their covered spans."""
    spans_expr = "sort_array(collect_list(struct(start, end))) AS spans"
    joined = regions.join(
        aggregate(_drop_nested_passages(passages), ["doc_id"], spans_expr),
        "doc_id",
        "left",
    )
    overlapping_spans = "coalesce(filter(spans, span -> span.start < end AND start < span.end), array())"
    with_coverage = joined.withColumn("covered", expr(overlapping_spans)).drop("spans")
    return materialise_to_parquet(
        with_coverage.filter(_has_uncovered_words("start", "end"))
    )


def _find_candidate_pairs(region_pairs: DataFrame, config: PassageConfig) -> DataFrame:
    """Materialise region bounds for each (document, earlier source) that may share a new passage.

    A passage lies within the span of the seeds common to both documents. The masks test for those
    seeds with no false negatives.
    """
    is_candidate = let(
        f"high - low >= {config.min_words} AND {_has_uncovered_words('low', 'high')}",
        common="filter(marks, mark -> (mark.bit & source_mask) != 0)",
        low="array_min(common.start)",
        high="array_max(common.end)",
    )
    return materialise_to_parquet(
        aggregate(
            region_pairs.filter(f"source_id < doc_id AND {is_candidate}"),
            ["doc_id", "source_id"],
            *(f"min({name}) AS {name}" for name in ("start", "source_start")),
            *(f"max({name}) AS {name}" for name in ("end", "source_end")),
        )
    )


def _make_word_code_reader(texts: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that reads the encoded ``words`` for a superset of the given documents."""
    has_duplicate_ids = texts.selectExpr("count(*) > count(DISTINCT doc_id)").first()[0]

    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(
            (word_codes(text.as_py()).tobytes() for text in texts), pa.binary()
        )

    def read_word_codes(ids: DataFrame) -> DataFrame:
        filtered = prefilter_by_keys(texts, ids, "doc_id")
        encoded = filtered.select(
            "doc_id", arrow_udf(encode, "binary")("text").alias("words")
        )
        return (
            aggregate(encoded, ["doc_id"], "min(words) AS words")
            if has_duplicate_ids
            else encoded
        )

    return read_word_codes


def _align_pairs(
    pairs: DataFrame,
    read_word_codes: Callable[[DataFrame], DataFrame],
    config: PassageConfig,
) -> DataFrame:
    """Fetch word codes for both regions of each materialised pair, plus a margin, and align them."""
    margin = 2 * config.min_words

    def join_word_codes(df: DataFrame, join_key: str, prefix: str) -> DataFrame:
        start = f"greatest({prefix}start - {margin}, 0)"
        end = f"{prefix}end + {margin}"
        slice_expr = f"substr(whole, {_CODE_BYTES} * {start} + 1, {_CODE_BYTES} * ({end} - {start}))"
        doc_codes = read_word_codes(pairs.selectExpr(f"{join_key} AS doc_id")).toDF(
            join_key, "whole"
        )
        joined = join_dimension(
            df, doc_codes, join_key, "doc_id, source_id", origin=pairs
        )
        region_columns = {
            f"{prefix}start": expr(start),
            f"{prefix}words": expr(slice_expr),
        }
        return joined.withColumns(region_columns).drop("whole")

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = (
            passage
            for pair in iter_rows(batches)
            for passage in _align_pair(pair, config)
        )
        for chunk in batched(passages, _ROWS_PER_BATCH):
            yield pa.record_batch(
                list(np.array(chunk, np.int64).T), list(_PASSAGE_COLUMNS)
            )

    pairs_with_codes = join_word_codes(
        join_word_codes(pairs, "source_id", "source_"), "doc_id", ""
    )
    return materialise_to_parquet(
        pairs_with_codes.mapInArrow(
            align_batches, ", ".join(f"{name} long" for name in _PASSAGE_COLUMNS)
        )
    )


def _align_pair(
    pair: dict[str, Any], config: PassageConfig
) -> Iterator[tuple[int, ...]]:
    words, source_words = (
        np.frombuffer(pair[name], np.uint32) for name in ("words", "source_words")
    )
    thresholds = config.min_words, config.min_identity, config.max_gap
    for match in find_shared_passages(words, source_words, *thresholds):
        yield (
            pair["doc_id"],
            pair["start"] + match.start,
            pair["start"] + match.end,
            pair["source_id"],
            pair["source_start"] + match.source_start,
            pair["source_start"] + match.source_end,
            match.edits,
        )


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    """Drop passages contained in another, breaking ties by fewest edits, then earliest source."""
    max_previous_end = (
        "max(end) OVER (PARTITION BY doc_id ORDER BY start, end DESC, edits, source_id,"
        " source_start, source_end ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached"
    )
    identity = (
        "1 - edits / greatest(end - start, source_end - source_start) AS identity"
    )
    maximal_passages = passages.selectExpr("*", max_previous_end).filter(
        "reached IS NULL OR end > reached"
    )
    return maximal_passages.selectExpr(*_PASSAGE_COLUMNS, identity)

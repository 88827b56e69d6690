"""Exact deduplication by two-pass Bloom filtering.

Texts are duplicates if they match after removing ASCII whitespace; null is treated as empty. The
text with the most code points is kept, with ties broken by the smallest ``doc_id``, nulls last.
The first pass builds a filter of potentially duplicated digests. The second pass shuffles only
those candidate rows and compares their full SHA-256; all other rows skip the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from pricewalk.llm.expressions import TEXT, WHITESPACE
from pricewalk.llm.groups import with_group_aggregates
from pricewalk.llm.repeat_filter import MAX_FILTER_BYTES, build_duplicate_filter
from pricewalk.operators.frames import aggregate
from pricewalk.sources.scratch import materialise_to_parquet

_TEXT_WITHOUT_WHITESPACE = reduce(
    lambda expr, char: f"replace({expr}, char({ord(char)}))", WHITESPACE, TEXT
)
_DIGEST = f"sha2({_TEXT_WITHOUT_WHITESPACE}, 256) AS text_sha256"
_PRECEDENCE = f"struct(-length({TEXT}) AS shortness, doc_id IS NULL AS unnamed, doc_id)"
_FILTER_HASH = "xxhash64(text_sha256)"


def find_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Map each row of ``docs`` to the document kept from its duplicate group.

    Identical input rows are each counted and returned. ``max_filter_bytes`` limits the size of the
    broadcast filter; it affects how many false positives are shuffled, but never the result.

    Returns:
        ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, the hexadecimal
        digest of the text without whitespace. Empty input returns no rows.
    """
    digests = materialise_to_parquet(
        docs.selectExpr("doc_id", f"{_PRECEDENCE} AS precedence", _DIGEST)
    )
    is_candidate = build_duplicate_filter(digests, _FILTER_HASH, max_filter_bytes)
    singletons = digests.filter(~is_candidate).selectExpr(
        "*", "doc_id AS keep_id", "1L AS group_size"
    )
    candidates = with_group_aggregates(
        digests.filter(is_candidate),
        "text_sha256",
        "doc_id",
        "min(precedence).doc_id AS keep_id",
        "count(*) AS group_size",
    )
    return singletons.unionByName(candidates).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Keep exactly one unchanged row per distinct text, even when entire rows are duplicated.

    The second pass filters the full rows directly, so texts known to be unique are never shuffled.
    Map-side aggregation means each task shuffles only its highest-precedence row per group.
    """
    hashed_docs = docs.selectExpr(
        "struct(*) AS document", f"{_PRECEDENCE} AS precedence", _DIGEST
    )
    digests = materialise_to_parquet(hashed_docs.select("text_sha256"))
    is_candidate = build_duplicate_filter(digests, _FILTER_HASH, max_filter_bytes)
    best_doc_expr = "min_by(document, precedence) AS document"
    deduplicated = aggregate(
        hashed_docs.filter(is_candidate), ["text_sha256"], best_doc_expr
    )
    return (
        hashed_docs.filter(~is_candidate)
        .select("document.*")
        .union(deduplicated.select("document.*"))
    )

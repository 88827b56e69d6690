"""Tests for tokenisation and sequence packing: lossless round trips and bin assignment."""

import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pricewalk.llm.packing import assemble_sequences, pack_pieces, pack_sum_of_squares
from pricewalk.llm.tokenising import ID_TYPE, WordCache, tokenise_documents
from pricewalk.sources.scratch import materialise_to_parquet
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
)

ROWS = [
    *make_edge_case_documents(),
    *((n, generate_text(n, n)) for n in range(200)),
    (900, "a " * 255),
]


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_packed_sequences_round_trip_token_ids(spark, name, by_word):
    pieces = tokenise_documents(
        documents(spark, ROWS), get_tokenizer_path(name), 256, 0, by_word
    )
    packed = materialise_to_parquet(pack_pieces(pieces, 256, shard_pieces=1000))
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}

    def get_token_ids(row):
        ids = np.frombuffer(sequences[row.sequence_id].ids, ID_TYPE)
        return ids[row.offset : row.offset + row.length].tolist()

    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoded_docs = [
        (r[0], tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [0])
        for r in ROWS
    ]
    assert sort_rows(
        (*row[:3], get_token_ids(row)) for row in packed.collect()
    ) == sort_rows(
        (doc_id, start // 256, start, ids[start : start + 256])
        for doc_id, ids in encoded_docs
        for start in range(0, len(ids), 256)
    )
    assert max(row.length for row in sequences.values()) == 256
    assert len(sequences) <= 1.005 * sum(len(ids) for _, ids in encoded_docs) / 256


def test_word_cache_matches_tokenizer_across_evictions():
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    cache = WordCache(tokenizer, max_words=300)
    rng = random.Random(1)
    parts = [
        *"aZéΣİ'sd1.! \t\n\v\u00a0\u2028\x1c\x85\u0301\u200b🙂",
        "<|endoftext|>",
        " ",
    ]
    for _ in range(20):
        texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(30)]
        ids, counts = cache.encode(pa.array(texts))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])
        ] == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def test_each_placement_minimises_sum_of_squares():
    def compute_sum_of_squares(gaps, chosen_bin, length):
        gap_counts = Counter(
            gap - length * (bin_id == chosen_bin) for bin_id, gap in gaps.items()
        )
        return sum(count**2 for gap, count in gap_counts.items() if gap)

    lengths = random.Random(2).choices(range(1, 21), k=400)
    gaps = {}
    for item, (length, bin_id, offset) in enumerate(
        zip(lengths, *pack_sum_of_squares(lengths, 20))
    ):
        costs = [
            compute_sum_of_squares(gaps, candidate, length)
            for candidate, gap in gaps.items()
            if gap >= length
        ]
        assert (
            compute_sum_of_squares(gaps, bin_id, length) == min(costs)
            if costs
            else bin_id == item
        )
        assert offset == 20 - gaps.get(bin_id, 20) <= 20 - length
        gaps[bin_id] = 20 - offset - length


def test_packing_is_independent_of_partitioning_and_handles_duplicate_skew(spark):
    pieces = spark.range(6000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS doc_id",
        "0 AS piece",
        "pmod(xxhash64(doc_id), 1000) + 1 AS length",
        "'own' AS rank",
        "'stale' AS offset",
    )
    baseline, repartitioned = (
        pack_pieces(pieces.repartition(n), 2048, 1500).collect() for n in (1, 7)
    )
    assert sort_rows(baseline) == sort_rows(repartitioned)
    assert {row.rank for row in baseline} == {"own"}
    assert len({(row.sequence_id, row.offset) for row in baseline}) == 6000
    min_sequences = math.ceil(sum(row.length for row in baseline) / 2048)
    assert len({row.sequence_id for row in baseline}) <= 1.01 * min_sequences


def test_rejects_piece_exceeding_sequence_length(spark):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(spark.sql("SELECT 1 AS doc_id, 0 AS piece, 9 AS length"), 8)

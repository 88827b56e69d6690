"""Tests for repeated passage detection: injected duplicates and brute-force coverage checks."""

import random
from itertools import combinations, pairwise, product

import pytest

from pricewalk.llm.chaining import (
    Match,
    build_collinear_chains,
    edit_distance,
    find_shared_passages,
    word_codes,
)
from pricewalk.llm.passages import (
    PassageConfig,
    find_repeated_passages,
    remove_passages,
)
from pricewalk.sources.scratch import materialise_to_parquet
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_documents,
    assert_unchanged_and_collect,
    words,
)
from tests.traffic import measure_shuffle

PASSAGE = words(120, "passage")
EDITED_PASSAGE = [
    *PASSAGE[:40],
    "new",
    *PASSAGE[41:70],
    "two",
    "more",
    *PASSAGE[70:100],
    *PASSAGE[101:],
]
COMPOSITE_PASSAGE = words(60, "mosaic")
FOOTER = words(55, "footer")


def make_document_with_passage(doc_id, passage):
    filler = [f"{word}{doc_id}" for word in words(60, doc_id)]
    return doc_id, " ".join([*filler[:30], *passage, *filler[30:]]), None


ROWS = [
    *make_edge_case_documents(),
    make_document_with_passage(1, PASSAGE),
    make_document_with_passage(2, EDITED_PASSAGE),
    make_document_with_passage(3, [word.replace("a", "A") for word in PASSAGE[10:60]]),
    make_document_with_passage(4, PASSAGE[70:119]),
    make_document_with_passage(5, [*PASSAGE[60:], *PASSAGE[:60]]),
    make_document_with_passage(6, [*PASSAGE[:60], *words(25, "own"), *PASSAGE[60:]]),
    make_document_with_passage(10, COMPOSITE_PASSAGE[:45]),
    make_document_with_passage(11, COMPOSITE_PASSAGE[15:]),
    make_document_with_passage(12, COMPOSITE_PASSAGE),
    make_document_with_passage(13, COMPOSITE_PASSAGE),
    (20, "la " * 5000, None),
    (21, "la " * 20_000, None),
    (22, make_edge_case_documents()[3][1], None),
    *(make_document_with_passage(n, FOOTER) for n in range(100, 400)),
]


@pytest.fixture(scope="module")
def passages(spark):
    return materialise_to_parquet(find_repeated_passages(documents(spark, ROWS)))


@pytest.mark.parametrize(
    ("doc_id", "expected"),
    [
        pytest.param(1, [], id="the first holder keeps it"),
        pytest.param(2, [(30, 151, 1, 30, 150, 4)], id="edits are bridged and counted"),
        pytest.param(3, [(30, 80, 1, 40, 90, 0)], id="fifty words in another case"),
        pytest.param(4, [], id="forty-nine words are too few"),
        pytest.param(
            5, [(30, 90, 1, 90, 150, 0), (90, 150, 1, 30, 90, 0)], id="swapped halves"
        ),
        pytest.param(
            6,
            [(30, 90, 1, 30, 90, 0), (115, 175, 1, 90, 150, 0)],
            id="own text between",
        ),
        pytest.param(
            13, [(30, 90, 12, 30, 90, 0)], id="owners of fragments hide nothing"
        ),
        pytest.param(22, [(0, 120_000, -4, 0, 120_000, 0)], id="a very long copy"),
    ],
)
def test_injected_passage_returns_expected_spans(passages, doc_id, expected):
    assert (
        sort_rows(row[1:7] for row in passages.filter(f"doc_id = {doc_id}").collect())
        == expected
    )


def test_emits_one_row_per_boilerplate_copy_and_none_for_clean_documents(passages):
    rows = passages.collect()
    assert sorted(row.doc_id for row in rows if row.doc_id >= 100) == list(
        range(101, 400)
    )
    assert {row.doc_id for row in rows if row.doc_id < 100} == {2, 3, 5, 6, 13, 21, 22}


def test_removes_only_repeated_passages(spark, passages):
    docs = documents(spark, ROWS)
    cleaned = assert_unchanged_and_collect(remove_passages(docs, passages), docs)
    assert len(cleaned) == len(ROWS)
    assert {
        *make_edge_case_documents(),
        make_document_with_passage(1, PASSAGE),
        make_document_with_passage(12, COMPOSITE_PASSAGE),
    } <= set(cleaned)
    assert {
        make_document_with_passage(2, []),
        make_document_with_passage(6, words(25, "own")),
        (21, "", None),
    } <= set(cleaned)


def test_covers_all_exact_repeats_in_spliced_documents(spark, as_if_large):
    rng = random.Random(2)
    texts = [words(300, "first")]
    for n in range(1, 150):
        text = []
        for _ in range(6):
            source = rng.choice(texts)
            start = rng.randrange(len(source))
            text += source[start : start + rng.randint(15, 65)]
            text += words(rng.choice([0, 0, 1, 30]), (n, start))
        texts.append(text)
    docs = documents(spark, enumerate(map(" ".join, texts)))
    matches = find_repeated_passages(docs).collect()

    first_doc_by_ngram, repeated = {}, set()
    for doc_id, text in enumerate(texts):
        for offset in range(len(text) - 49):
            if (
                first_doc_by_ngram.setdefault(tuple(text[offset : offset + 50]), doc_id)
                < doc_id
            ):
                repeated.update((doc_id, pos) for pos in range(offset, offset + 50))
    assert len(repeated) > 5000
    assert repeated <= {
        (row.doc_id, pos) for row in matches for pos in range(row.start, row.end)
    }
    for row in matches:
        source = texts[row.source_id][row.source_start : row.source_end]
        assert (texts[row.doc_id][row.start : row.end] == source) == (row.edits == 0)
        assert row.source_id < row.doc_id and row.identity >= 0.8


def apply_random_edits(passage, edit_rate, rng):
    """Return a copy of the passage with synthetic word substitutions, deletions and insertions."""
    result = list(passage)
    for pos in sorted(
        rng.sample(range(len(passage)), int(edit_rate * len(passage))), reverse=True
    ):
        new_word = f"edit{rng.getrandbits(32)}"
        result[pos : pos + 1] = rng.choice([[new_word], [], [new_word, passage[pos]]])
    return result


def make_edited_copies():
    rng, rows = random.Random(4), []
    for n in range(100):
        passage = words(rng.randint(50, 100), ("original", n))
        edited = apply_random_edits(passage, rng.uniform(0.05, 0.2), rng)
        rows += [
            make_document_with_passage(2 * n, passage),
            make_document_with_passage(2 * n + 1, edited),
        ]
    return rows


def get_covered_words(spark, rows, config=PassageConfig()):
    matches = find_repeated_passages(documents(spark, rows), config).collect()
    return {(row.doc_id, pos) for row in matches for pos in range(row.start, row.end)}


def get_covered_words_brute_force(rows):
    encoded_docs = [
        (doc_id, word_codes(text.encode())) for doc_id, text, _ in sorted(rows)
    ]
    return {
        (doc_id, pos)
        for (_, source), (doc_id, text) in combinations(encoded_docs, 2)
        for match in find_shared_passages(text, source, 50, 0.8, 20)
        for pos in range(match.start, match.end)
    }


def test_edited_passage_coverage_matches_all_pairs_alignment(spark):
    every_fifth_replaced = [
        word if pos % 5 < 4 else "other" for pos, word in enumerate(PASSAGE[:54])
    ]
    padded = [*COMPOSITE_PASSAGE[:21], *words(8, "padding"), *COMPOSITE_PASSAGE[21:42]]
    rows = [
        *make_edited_copies(),
        make_document_with_passage(300, PASSAGE),
        make_document_with_passage(301, every_fifth_replaced),
    ]
    rows += [
        (302, " ".join(COMPOSITE_PASSAGE[:42]), None),
        make_document_with_passage(303, padded),
    ]
    expected = get_covered_words_brute_force(rows)
    assert len(expected) > 5000 and {(301, 30), (303, 30)} <= expected
    assert get_covered_words(spark, rows) == expected


def has_shared_passage(text, source):
    """Check for a shared passage using full edit distance on every span between 4-gram anchors."""
    anchors = [
        (i, j)
        for i, j in product(range(len(text) - 3), range(len(source) - 3))
        if text[i : i + 4] == source[j : j + 4]
    ]
    return any(
        1 - edit_distance(text[i : x + 4], source[j : y + 4]) / (max(x - i, y - j) + 4)
        >= 0.8
        for (i, j), (x, y) in combinations(anchors, 2)
        if x + 4 - i >= 50
    )


def test_chaining_matches_brute_force():
    rng = random.Random(6)
    for n in range(300):
        source = words(rng.randint(50, 100), n)
        edited = apply_random_edits(source, rng.uniform(0.05, 0.2), rng)
        codes = (word_codes(" ".join(text).encode()) for text in (edited, source))
        assert any(find_shared_passages(*codes, 50, 0.8, 20)) == has_shared_passage(
            edited, source
        )


def test_earlier_partial_matches_do_not_mask_edited_copy(spark):
    edited = [*COMPOSITE_PASSAGE[:30], "other", *COMPOSITE_PASSAGE[31:]]
    rows = [
        make_document_with_passage(10, COMPOSITE_PASSAGE[:45]),
        make_document_with_passage(11, COMPOSITE_PASSAGE[15:]),
        make_document_with_passage(12, COMPOSITE_PASSAGE),
        make_document_with_passage(13, edited),
    ]
    matches = find_repeated_passages(documents(spark, rows)).collect()
    assert [row[:7] for row in matches] == [(13, 30, 90, 12, 30, 90, 1)]


def test_finds_edited_copies_despite_hundreds_of_partial_matches(spark):
    rng = random.Random(5)
    middle_replaced = [
        *COMPOSITE_PASSAGE[:22],
        *words(16, "middle"),
        *COMPOSITE_PASSAGE[38:],
    ]
    rows = [
        make_document_with_passage(
            n, [COMPOSITE_PASSAGE[:45], COMPOSITE_PASSAGE[15:], middle_replaced][n % 3]
        )
        for n in range(200)
    ]
    rows += [
        make_document_with_passage(200, COMPOSITE_PASSAGE),
        *(
            make_document_with_passage(
                n, apply_random_edits(COMPOSITE_PASSAGE, 0.1, rng)
            )
            for n in range(201, 220)
        ),
    ]
    expected = get_covered_words_brute_force(rows)
    assert len({doc_id for doc_id, _ in expected if doc_id > 200}) > 15
    assert get_covered_words(spark, rows) == expected


def test_finds_near_duplicates_with_bounded_shuffle_bytes_per_seed(spark, as_if_large):
    rng = random.Random(7)
    original = words(400, "original")
    docs = materialise_to_parquet(
        documents(
            spark,
            [
                make_document_with_passage(n, apply_random_edits(original, 0.03, rng))
                for n in range(300)
            ],
        )
    )
    matches = []
    shuffle_metrics = measure_shuffle(
        spark, lambda: matches.extend(find_repeated_passages(docs).collect())
    )
    assert {row.doc_id for row in matches} == set(range(1, 300))
    assert shuffle_metrics.n_bytes < 40 * 300 * 400


def test_deduplicates_rows_with_same_doc_id(spark):
    rows = [
        make_document_with_passage(1, PASSAGE),
        make_document_with_passage(2, PASSAGE),
    ] * 2
    matches = find_repeated_passages(documents(spark, rows)).collect()
    assert [row[:7] for row in matches] == [(2, 30, 150, 1, 30, 150, 0)]


def test_empty_table_returns_no_rows(spark):
    assert find_repeated_passages(documents(spark, [])).isEmpty()


def test_best_chain_matches_quadratic_dynamic_programming():
    def gap_cost(left, right):
        return (right.start - left.end + right.source_start - left.source_end) / 2

    rng = random.Random(3)
    for _ in range(50):
        samples = (
            (rng.randrange(300), rng.randrange(40), rng.randint(4, 30))
            for _ in range(40)
        )
        matches = sorted(
            {Match(x, x + n, x + shift, x + shift + n) for x, shift, n in samples}
        )
        best_scores = {}
        for match in matches:
            gains = [
                score - gap_cost(left, match)
                for left, score in best_scores.items()
                if left.end - 3 <= match.start
                and left.source_end - 3 <= match.source_start
            ]
            best_scores[match] = match.end - match.start + max([0, *gains])
        chains = list(build_collinear_chains(matches))
        n_matched = sum(match.end - match.start for match in chains[0])
        assert n_matched - sum(gap_cost(*pair) for pair in pairwise(chains[0])) == max(
            best_scores.values()
        )
        assert sorted(match for chain in chains for match in chain) == matches


def test_trims_low_identity_tail_instead_of_rejecting_chain():
    source = words(400, "source")
    edited = [
        word if pos < 64 or pos % 8 >= 3 else "other" for pos, word in enumerate(source)
    ]
    codes = (word_codes(" ".join(text).encode()) for text in (edited, source))
    assert list(find_shared_passages(*codes, 50, 0.8, 20)) == [Match(0, 64, 0, 64, 0)]


def test_rejects_config_that_could_miss_exact_repeats():
    with pytest.raises(ValueError, match="must leave room"):
        PassageConfig(min_words=3)


def test_finds_short_passages_with_lower_min_words(spark):
    rows = [
        make_document_with_passage(1, PASSAGE),
        make_document_with_passage(2, PASSAGE[:30]),
        make_document_with_passage(3, PASSAGE[60:89]),
    ]
    expected = {(2, pos) for pos in range(30, 60)}
    assert get_covered_words(spark, rows, PassageConfig(min_words=30)) == expected

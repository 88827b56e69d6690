"""Tests for source mixing: per-source targets, sampling rates and rounding to copy counts."""

import math
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pytest import approx

from pricewalk.llm.mixing import MixConfig, assign_round_robin_weights, mix, plan_mix
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_documents,
    table,
    assert_unchanged_and_collect,
)

WEIGHTS_SCHEMA = pa.schema({"source": pa.string(), "weight": pa.float64()})


def source(name, n_words, first_id):
    """Generate documents with log-normally distributed lengths totalling `n_words` words."""
    rng, rows = random.Random(first_id), []
    while n_words:
        size = min(n_words, 1 + int(rng.lognormvariate(3, 1)))
        rows.append((first_id + len(rows), "w " * size, name))
        n_words -= size
    return rows


SOURCE_SIZES = {"B": 5000, "a": 60_000, "é": 20_000, None: 15_000}
ROWS = [
    row
    for n, name_and_size in enumerate(SOURCE_SIZES.items())
    for row in source(*name_and_size, 10_000 * n)
]
SOURCE_BY_DOC_ID = {doc_id: name for doc_id, _, name in ROWS}


def collect_by_source(plan):
    rows_by_source = defaultdict(list)
    for row in plan.collect():
        rows_by_source[SOURCE_BY_DOC_ID[row.doc_id]].append(row)
    return rows_by_source


def get_bands(rows):
    bands = defaultdict(list)
    for row in rows:
        bands[row.size.bit_length()].append(row)
    return list(bands.values())


@pytest.fixture(scope="module")
def planned(spark):
    docs = documents(spark, ROWS)
    return collect_by_source(
        plan_mix(docs, assign_round_robin_weights(docs, (3, 1, 2)), MixConfig(0.85, 2))
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(planned):
    # Weights are 3, 1, 2 and 3. The null source hits its cap only once B's excess is redistributed.
    targets = {"B": 10_000, "a": 15_000, "é": 30_000, None: 30_000}
    assert {
        name: {(r.source_size, r.target) for r in rows}
        for name, rows in planned.items()
    } == {name: {(SOURCE_SIZES[name], targets[name])} for name in SOURCE_SIZES}


@pytest.mark.parametrize("name", ["a", "é"])
def test_rates_meet_target_with_one_exponential_tilt_per_band(planned, name):
    rows = planned[name]
    assert sum(row.rate * row.size for row in rows) == approx(rows[0].target, rel=1e-5)
    for band in get_bands(rows):
        shortest = min(band, key=lambda row: row.size)
        tilt = math.log(shortest.rate) / shortest.size
        assert [row.rate for row in band] == approx(
            [min(2, math.exp(tilt * r.size)) for r in band]
        )


@pytest.mark.parametrize(("name", "factor"), [("a", 0.25), ("é", 1.5)])
def test_preserves_length_distribution_within_source(planned, name, factor):
    bands = get_bands(planned[name])
    assert len(bands) > 6
    for band in bands:
        n_words = sum(row.size for row in band)
        assert sum(row.rate * row.size for row in band) == approx(
            factor * n_words, rel=1e-5
        )


def test_short_documents_offset_rounding_error_of_long_documents(spark):
    sizes = [400, 300, *[5] * 60]
    rows = [
        (100 * s + n, "w " * size, str(s))
        for s in range(40)
        for n, size in enumerate(sizes)
    ]
    docs = documents(spark, rows)
    plan = plan_mix(
        docs, assign_round_robin_weights(docs, [1]), MixConfig(budget=0.5)
    ).collect()
    sampled_words = Counter()
    for row in plan:
        sampled_words[row.doc_id // 100] += row.copies * row.size
    assert sampled_words == dict.fromkeys(range(40), 500)
    assert 10 <= sum(row.copies for row in plan if row.size == 400) <= 30


def test_rounding_rates_to_copies_is_unbiased_and_meets_target(planned):
    for rows in planned.values():
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) for row in rows
        )
        assert sum(row.copies * row.size for row in rows) == approx(
            rows[0].target, abs=10
        )
        assert sum(row.copies for row in rows) == approx(
            sum(row.rate for row in rows), rel=0.08
        )


def test_mix_emits_planned_copies_regardless_of_partitioning(
    spark, planned, as_if_large
):
    docs = documents(spark, reversed(ROWS)).repartition(5)
    mixed = mix(docs, assign_round_robin_weights(docs, (3, 1, 2)), MixConfig(0.85, 2))
    copies = {row.doc_id: row.copies for rows in planned.values() for row in rows}
    assert Counter(assert_unchanged_and_collect(mixed, docs)) == Counter(
        {row: copies[row[0]] for row in ROWS}
    )


def test_handles_budget_above_all_caps_and_edge_cases_without_python_udfs(
    spark, capsys
):
    rows = [
        *make_edge_case_documents(),
        (1, "no weight", "unlisted"),
        (2, "zero weight", "zero"),
    ]
    weights = table(
        spark,
        WEIGHTS_SCHEMA,
        [("odd", 1), (None, 1), ("", 1), ("zero", 0), ("absent", 5)],
    )
    plan = plan_mix(documents(spark, rows), weights, MixConfig(budget=9, max_copies=3))
    sizes = [
        (row[0], len(re.findall(r"[^\x20\x09-\x0D]+", row[1] or ""))) for row in rows
    ]
    assert sort_rows(plan.select("doc_id", "size", "copies").collect()) == sort_rows(
        (doc_id, size, 3 if size and doc_id not in (1, 2) else 0)
        for doc_id, size in sizes
    )
    plan.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


@pytest.mark.parametrize("budget", [0.001, 1.999])
def test_newton_solver_converges_with_document_length_outlier(spark, budget):
    docs = documents(spark, [*source("a", 3000, 0), (-1, "w " * 100_000, "a")])
    plan = plan_mix(
        docs, table(spark, WEIGHTS_SCHEMA, [("a", 1)]), MixConfig(budget, 2)
    )
    assert plan.selectExpr("sum(rate * size)").first()[0] == approx(
        budget * 103_000, rel=1e-5
    )

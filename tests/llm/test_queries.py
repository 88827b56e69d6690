"""End-to-end tests for the built-in corpus queries and the pipeline on full snapshots."""

import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pricewalk.llm import queries, queries_sql
from pricewalk.sources.scratch import materialise_to_parquet
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    assert_unchanged_and_collect,
)


@pytest.fixture
def snapshot(data_root):
    return data_root / "sf0.01"


@pytest.mark.parametrize(
    "name", ["archived_pages", "exact_copies", "nearest_embeddings"]
)
def test_query_matches_reference_sql(spark, snapshot, name):
    expected = run_sql(getattr(queries_sql, name.upper()), str(snapshot))
    assert expected.num_rows > 0
    assert_same_rows(getattr(queries, name)(spark, str(snapshot)), expected)


@pytest.mark.parametrize(
    ("query", "column", "folds", "held_out", "accuracy"),
    [
        (queries.quality_scores, "quality", 4, 2, 0.98),
        (queries.toxicity_scores, "toxic", 3, 1, 0.94),
    ],
)
def test_classifier_is_accurate_without_label_leakage(
    spark, snapshot, tmp_path, query, column, folds, held_out, accuracy
):
    labels = pq.read_table(snapshot / "labels.parquet").to_pylist()
    held_out_rows = [
        row for row in labels if zlib.crc32(b"%d" % row["doc_id"]) % folds == held_out
    ]
    true_labels = {row["doc_id"]: row[column] for row in held_out_rows}
    for row in held_out_rows:
        row[column] = 1 - row[column]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(snapshot / "documents.parquet")

    rows = [
        row
        for row in query(spark, str(tmp_path)).collect()
        if row.doc_id in true_labels
    ]
    assert all(row.held_out and row.predicted == (row.score >= 0.7) for row in rows)
    assert sum(
        row.predicted == true_labels[row.doc_id] for row in rows
    ) >= accuracy * len(true_labels)


def test_each_stage_handles_edge_cases_and_preserves_columns(spark, snapshot):
    snapshot_docs = pq.read_table(
        snapshot / "documents.parquet", columns=["doc_id", "text", "source"]
    )
    rows = [tuple(row.values()) for row in snapshot_docs.to_pylist()]
    longest_text = max((row[1] or "" for row in make_edge_case_documents()), key=len)
    rows += [
        *make_edge_case_documents(),
        rows[0],
        (10**6, f"{longest_text} again", None),
    ]

    docs = documents(spark, rows)
    rows_by_stage = [rows]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = materialise_to_parquet(stage(spark, docs, str(snapshot)))
        rows_by_stage.append(assert_unchanged_and_collect(result, docs))
        docs = result
    _, filtered, exact_deduped, near_deduped, mixed = rows_by_stage
    assert (
        len(rows)
        > len(filtered)
        > len(exact_deduped)
        > len(near_deduped)
        > 0.7 * len(rows)
    )
    assert (
        set(mixed)
        <= set(near_deduped)
        <= set(exact_deduped)
        <= set(filtered)
        <= set(rows)
    )
    assert 10**6 in {row[0] for row in exact_deduped} - {row[0] for row in near_deduped}
    assert max(Counter(mixed).values()) == 2
    n_words_before, n_words_after = (
        sum(len((r[1] or "").split()) for r in stage_rows)
        for stage_rows in (near_deduped, mixed)
    )
    assert n_words_after == pytest.approx(1.5 * n_words_before, rel=0.15)

    pieces = corpus_pipeline.pack_sequences(spark, docs, str(snapshot)).collect()
    assert Counter(row.doc_id for row in pieces if row.piece == 0) == Counter(
        r[0] for r in mixed
    )


def test_pipeline_runs_on_empty_tables(spark, snapshot, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(pq.read_table(snapshot / name).slice(0, 0), tmp_path / name)
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.isEmpty()
    assert "sequence_id" in packed.columns

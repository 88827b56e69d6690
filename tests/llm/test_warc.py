"""Tests for WARC round trips, file layout and commits. All pages and URLs are synthetic."""

import gzip
import hashlib
import re

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException, PythonException

from pricewalk.llm.warc import WarcConfig, read_warc, write_warc
from pricewalk.sources.folders import Location
from tests.llm.corpus import sort_rows, generate_text, table, add_conflicting_columns
from tests.stopping import SimulatedCrash

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
CONFIG = WarcConfig(max_file_bytes=20_000, min_shards=4)

COMMON = generate_text(100, "common")
HUNDRED_BYTES = "é" * 50
EDGE_CASE_PAGES = [
    (-1, None, None),
    (-2, "", ""),
    (
        -3,
        "http://a.example/ü \r\nWARC-Type: forged",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\x00",
    ),
    (-4, "http://a.example/long", generate_text(100_000, "long")),
    (None, "http://a.example/unnamed", COMMON),
    *[(900, "http://a.example/twice", HUNDRED_BYTES)] * 2,
    *[(901, None, HUNDRED_BYTES)] * 2,
    (902, None, "x" * 99),
    (903, None, "x" * 99),
]
REGULAR_PAGES = [
    (n, f"http://a.example/{n}", generate_text(50, n) if n % 3 else COMMON)
    for n in range(600)
]
ROWS = EDGE_CASE_PAGES + REGULAR_PAGES


def pages(spark, rows):
    return add_conflicting_columns(table(spark, PAGES_SCHEMA, rows))


def read_warc_files(folder):
    return {path.name: path.read_bytes() for path in sorted(folder.glob("*.warc.gz"))}


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("warc") / "100% ours"
    return (
        folder,
        write_warc(pages(spark, ROWS), str(folder), CONFIG).orderBy("file").collect(),
    )


def test_payloads_round_trip_and_revisits_reference_original_response(spark, archive):
    records = read_warc(spark, str(archive[0])).collect()
    records_by_id = {record.record_id: record for record in records}
    assert len(records_by_id) == len(ROWS)
    payloads = [
        records_by_id[record.refers_to_record or record.record_id].payload
        for record in records
    ]
    assert sort_rows(
        zip((record.page_id for record in records), map(bytes, payloads))
    ) == sort_rows((page_id, (html or "").encode()) for page_id, _, html in ROWS)
    for record, payload in zip(records, payloads):
        assert record.payload_bytes == len(payload)
        assert record.payload_digest == hashlib.sha256(payload).hexdigest()
        assert (record.record_type == "revisit") == (record.payload is None)
    revisits = {
        record.page_id: record.refers_to
        for record in records
        if record.record_type == "revisit"
    }
    assert revisits == {901: 900, **dict.fromkeys([None, *range(3, 600, 3)], 0)}


def test_files_are_sorted_rolled_by_compressed_size_and_match_manifest(archive):
    files = read_warc_files(archive[0])
    manifest = archive[1]
    assert [(entry.file, entry.n_bytes, entry.sha256) for entry in manifest] == [
        (name, len(content), hashlib.sha256(content).hexdigest())
        for name, content in files.items()
    ]
    assert manifest[-1].shard >= 2 and max(entry.part for entry in manifest) >= 2
    assert all(
        entry.n_bytes <= CONFIG.max_file_bytes or entry.n_pages == 1
        for entry in manifest
    )
    decompressed = [gzip.decompress(content) for content in files.values()]
    assert all(
        content.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        for content in decompressed
    )
    page_ids = [
        int(match)
        for match in re.findall(rb"\nWARC-Page-ID: (\S+)", b"".join(decompressed))
    ]
    assert page_ids == sorted(row[0] for row in ROWS if row[0] is not None)
    assert b"\nWARC-Type: forged" not in b"".join(decompressed)


def test_interrupted_write_is_not_committed_and_retry_is_byte_identical(
    spark, archive, tmp_path, monkeypatch
):
    def simulate_crash(*args):
        raise SimulatedCrash

    reordered_df = pages(spark, reversed(ROWS)).repartition(5)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Location, "rename", simulate_crash)
        write_warc(reordered_df, str(tmp_path), CONFIG)
    with pytest.raises(AnalysisException):
        read_warc(spark, str(tmp_path))
    write_warc(reordered_df, str(tmp_path), CONFIG)
    assert read_warc_files(tmp_path) == read_warc_files(archive[0])
    with pytest.raises(FileExistsError):
        write_warc(reordered_df, str(tmp_path), CONFIG)


def test_read_fails_on_corrupted_payload(spark, tmp_path):
    write_warc(pages(spark, [(1, None, "right")]), str(tmp_path))
    (warc_path,) = tmp_path.glob("*.warc.gz")
    # The archive is corrupted on purpose.
    warc_path.write_bytes(
        gzip.compress(
            gzip.decompress(warc_path.read_bytes()).replace(b"right", b"wrong")
        )
    )
    with pytest.raises(PythonException, match="does not match its headers"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert write_warc(pages(spark, []), str(tmp_path)).isEmpty()
    assert read_warc(spark, str(tmp_path)).isEmpty()

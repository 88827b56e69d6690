"""Write pages to sharded, deterministic WARC archives and read them back.

Pages are range-partitioned by id into shards of roughly equal size. Each shard's task writes one
gzip member per record and rolls over to a new file when the next record would not fit. The same
pages produce the same bytes and file names, regardless of input partitioning.

Each file is written to a temporary path and then renamed to include its digest, so task retries
are idempotent. The archive is committed by renaming its manifest into place, and readers open only
the files listed in the manifest.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from pricewalk.functions.sql import array, literal
from pricewalk.llm.batches import iter_rows
from pricewalk.llm.expressions import constant, uniform
from pricewalk.llm.groups import with_group_aggregates
from pricewalk.llm.warc_records import (
    CorruptArchiveError,
    build_warcinfo_record,
    build_page_record,
    parse_pages,
)
from pricewalk.operators.numbering import number_rows
from pricewalk.sources.folders import Location
from pricewalk.sources.scratch import materialise_to_parquet

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "shard": pa.int32(),
        "part": pa.int32(),
        "n_pages": pa.int64(),
        "n_bytes": pa.int64(),
        "sha256": pa.string(),
        "first_page_id": pa.int64(),
        "last_page_id": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

_MANIFEST_FOLDER = "manifest"
_TEMPORARY_FOLDER = "_temporary"
_HEADER_BYTES = 600
_SAMPLES_PER_SHARD = 64
_READ_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class WarcConfig:
    """Configuration for writing a WARC archive.

    Attributes:
        date: The ``WARC-Date`` of all records. Fixed so that reruns are byte-identical.
        max_file_bytes: Maximum compressed file size. Only a single-page file may exceed it.
        shard_bytes: Target uncompressed size of a shard, which is written by one task.
        min_shards: Approximate minimum number of shards, even for small inputs.
        min_revisit_bytes: Shorter payloads are always stored, since a revisit would save no space.
    """

    date: str = "1970-01-01T00:00:00Z"
    max_file_bytes: int = 100 << 20
    shard_bytes: int = 512 << 20
    min_shards: int = 16
    min_revisit_bytes: int = 100


def write_warc(
    pages: DataFrame, folder: str, config: WarcConfig = WarcConfig()
) -> DataFrame:
    """Write one record per row of ``pages``, and return the manifest with one row per file.

    Payloads are deduplicated: the smallest ``page_id`` is written as a ``response`` and the others
    as ``revisit`` records that refer to it. Null html becomes an empty payload, and a null or empty
    url becomes ``about:blank``. Duplicate rows are each written, with the same record type and
    distinct record ids. Pages with a null id sort first and are never the target of a revisit.
    Empty input produces no WARC files.

    Args:
        pages: DataFrame with ``page_id``, ``url`` and ``html`` columns.
        folder: Output directory, accessible to Spark and PyArrow from every executor.
        config: Size limits and record date.

    Raises:
        FileExistsError: If ``folder`` already contains a committed archive.
    """
    spark = pages.sparkSession
    root = Location(spark, folder).absolute()
    if (root / _MANIFEST_FOLDER).exists():
        raise FileExistsError(f"{folder} already holds an archive")

    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "make_valid_utf8(url) AS url",
        "binary(coalesce(html, '')) AS payload",
    ).selectExpr("*", "sha2(payload, 256) AS digest")
    index = materialise_to_parquet(
        payloads.selectExpr("page_id", "url", "digest", "length(payload) AS n_bytes")
    )
    records = _partition_by_shard(
        payloads,
        _find_revisits(index, config),
        _compute_shard_boundaries(index, config),
    )

    staging_dir = root / _TEMPORARY_FOLDER / f"{_MANIFEST_FOLDER}-{uuid.uuid4().hex}"
    write_partition = partial(_write_shards, folder=root.path, config=config)
    records.mapInArrow(write_partition, from_arrow_schema(_MANIFEST_SCHEMA)).write.json(
        staging_dir.path
    )
    staging_dir.rename(root / _MANIFEST_FOLDER)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files of a committed archive with their sizes, digests and page id ranges."""
    reader = spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA))
    return reader.json(f"{folder}/{_MANIFEST_FOLDER}", mode="FAILFAST")


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per page of a committed archive. The read fails if a file is corrupt.

    ``payload_bytes`` and ``payload_digest`` describe the full payload. A revisit has no
    ``payload``; its ``refers_to`` column holds the ``page_id`` of the original response.
    """
    manifest = read_manifest(spark, folder)
    read_partition = partial(
        _read_files, folder=Location(spark, folder).absolute().path
    )
    files = manifest.repartition(max(1, manifest.count()))
    return files.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def _find_revisits(index: DataFrame, config: WarcConfig) -> DataFrame:
    """Return ``page_id``, ``digest`` and ``original`` for pages duplicating an earlier payload."""
    candidates = index.where(f"n_bytes >= {config.min_revisit_bytes}")
    original_expr = (
        "min(struct(page_id, url)) FILTER (WHERE page_id IS NOT NULL) AS original"
    )
    with_original = with_group_aggregates(
        candidates, "digest", "page_id", original_expr
    )
    duplicates = with_original.where("NOT page_id <=> original.page_id")
    return duplicates.select("page_id", "digest", "original")


def _compute_shard_boundaries(index: DataFrame, config: WarcConfig) -> list[int]:
    """Return the starting page id of every shard except the first.

    Spark's range partition boundaries vary between runs. Instead, pages are sampled by id hash with
    probability proportional to size, and every ``_SAMPLES_PER_SHARD``-th sample starts a shard.
    """
    weight_expr = f"(bigint(n_bytes) + {_HEADER_BYTES})"
    total_bytes = index.selectExpr(f"coalesce(sum({weight_expr}), 0)").first()[0]
    bytes_per_sample = (
        min(config.shard_bytes, total_bytes / config.min_shards) / _SAMPLES_PER_SHARD
    )
    is_sampled = f"page_id IS NOT NULL AND {uniform('page_id')} * {literal(bytes_per_sample)} < {weight_expr}"
    samples = number_rows(
        index.where(is_sampled).select("page_id").distinct(), ["page_id"], "mark"
    )
    return sorted(
        row.page_id
        for row in samples.where(f"mark % {_SAMPLES_PER_SHARD} = 0").collect()
    )


def _partition_by_shard(
    payloads: DataFrame, revisits: DataFrame, boundaries: list[int]
) -> DataFrame:
    """Repartition pages into one sorted partition per shard and attach ``original`` to revisits.

    Revisits are unioned in as metadata rows, avoiding a join that would shuffle the payloads again.
    """
    steps = array(
        str(1 << bit) for bit in reversed(range(len(boundaries).bit_length() + 1))
    )
    boundary_reached = (
        f"get({constant(boundaries, 'array<bigint>')}, shard + step - 1) <= page_id"
    )
    binary_search = f"aggregate({steps}, 0, (shard, step) -> IF({boundary_reached}, shard + step, shard))"
    combined = payloads.unionByName(revisits, allowMissingColumns=True).selectExpr(
        "*", "payload IS NULL AS is_note", f"{binary_search} AS shard"
    )
    page_window = "PARTITION BY shard, page_id, digest ORDER BY is_note, url"
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    with_original = combined.repartitionById(len(boundaries) + 1, "shard").withColumns(
        {
            "original": expr(f"max(original) OVER ({page_window} {unbounded_frame})"),
            "occurrence": expr(f"row_number() OVER ({page_window})"),
        }
    )
    sorted_rows = with_original.sortWithinPartitions(
        "shard", "page_id", "digest", "is_note", "url"
    )
    return sorted_rows.where("NOT is_note")


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(folder, safe=":/@").replace("s3a://", "s3://", 1))


def _compress(record: bytes) -> bytes:
    return gzip.compress(record, compresslevel=6, mtime=0)


class _ArchiveFileWriter:
    """Writes one WARC file to a temporary path and renames it on commit."""

    def __init__(self, folder: str, shard: int, part: int, date: str) -> None:
        self.system, self.folder = _resolve_filesystem(folder)
        self.system.create_dir(f"{self.folder}/{_TEMPORARY_FOLDER}")
        self.temporary = f"{self.folder}/{_TEMPORARY_FOLDER}/{uuid.uuid4().hex}.open"
        self.stream = self.system.open_output_stream(
            self.temporary, None, buffer_size=1 << 20
        )
        self.digest = hashlib.sha256()
        self.stem = f"pages-{shard:06d}-{part:04d}"
        self.entry = {"shard": shard, "part": part, "n_pages": 0, "n_bytes": 0}
        self._write(_compress(build_warcinfo_record(self.stem, date)))

    def _write(self, gzip_member: bytes) -> None:
        self.stream.write(gzip_member)
        self.digest.update(gzip_member)
        self.entry["n_bytes"] += len(gzip_member)

    def has_room(self, n_bytes: int, limit: int) -> bool:
        """Return whether a record fits within ``limit``. The first page is always accepted."""
        return not self.entry["n_pages"] or self.entry["n_bytes"] + n_bytes <= limit

    def add(self, page_id: int | None, gzip_member: bytes) -> None:
        """Append a page's compressed record."""
        self._write(gzip_member)
        self.entry["n_pages"] += 1
        self.entry.setdefault("first_page_id", page_id)
        self.entry["last_page_id"] = page_id

    def commit(self) -> pa.RecordBatch:
        """Close the file, move it to its final path, and return its manifest entry."""
        self.stream.close()
        digest = self.digest.hexdigest()
        file_name = f"{self.stem}-{digest[:16]}.warc.gz"
        self.system.move(self.temporary, f"{self.folder}/{file_name}")
        entry = self.entry | {"file": file_name, "sha256": digest}
        return pa.RecordBatch.from_pylist([entry], _MANIFEST_SCHEMA)


def _write_shards(
    batches: Iterator[pa.RecordBatch], folder: str, config: WarcConfig
) -> Iterator[pa.RecordBatch]:
    for shard, pages in groupby(iter_rows(batches), itemgetter("shard")):
        writer = _ArchiveFileWriter(folder, shard, 0, config.date)
        for page in pages:
            gzip_member = _compress(build_page_record(page, config.date))
            if not writer.has_room(len(gzip_member), config.max_file_bytes):
                yield writer.commit()
                writer = _ArchiveFileWriter(
                    folder, shard, writer.entry["part"] + 1, config.date
                )
            writer.add(page["page_id"], gzip_member)
        yield writer.commit()


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for entry in iter_rows(batches):
        pages, n_bytes = [], 0
        for page in _read_file(folder, entry):
            pages.append(page)
            n_bytes += len(page["payload"] or b"") + _HEADER_BYTES
            if n_bytes >= _READ_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(pages, _RECORD_SCHEMA)
                pages, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(pages, _RECORD_SCHEMA)


def _read_file(folder: str, entry: dict[str, Any]) -> Iterator[dict[str, Any]]:
    filesystem, path = _resolve_filesystem(folder)
    n_pages = 0
    with filesystem.open_input_stream(f"{path}/{entry['file']}", "gzip") as stream:
        for page in parse_pages(io.BufferedReader(stream, 1 << 20)):
            n_pages += 1
            yield page | {"file": entry["file"]}
    if n_pages != entry["n_pages"]:
        raise CorruptArchiveError(
            f"{entry['file']} holds {n_pages} of {entry['n_pages']} pages"
        )

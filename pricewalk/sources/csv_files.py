"""Read CSV directories as numbered lines so that bad records can be reported by file and line."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from pricewalk.operators.frames import aggregate
from pricewalk.sources.scratch import materialise_to_parquet


def scan_files(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Return each line with its file name and block offset, using a batch or streaming reader."""
    # Spark URI-encodes the file name. Escape "+" so that url_decode does not turn it into a space.
    file_name_expr = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
    return reader.text(folder).selectExpr(
        f"{file_name_expr} AS file_name",
        "_metadata.file_block_start AS block",
        "value AS line_text",
    )


def with_line_numbers(scanned_df: DataFrame) -> DataFrame:
    """Replace the ``block`` column from :func:`scan_files` with a per-file ``line_no``.

    The input may already be parsed, but must not be filtered, reordered or shuffled. It is
    materialised as is, so the source files are read only once and no text is cached in memory.

    Large files are split into blocks read by separate tasks. Lines are counted within each block,
    so the per-file running total only has to process the block counts.
    """
    block_keys = ["file_name", "block"]
    lines_df = materialise_to_parquet(
        scanned_df.selectExpr("*", "monotonically_increasing_id() AS place")
    )
    block_stats_df = aggregate(
        lines_df, block_keys, "count(*) AS n_lines", "max(place) AS last_place"
    )
    last_line_no = "sum(n_lines) OVER (PARTITION BY file_name ORDER BY block)"
    offsets_df = materialise_to_parquet(
        block_stats_df.selectExpr(*block_keys, f"{last_line_no} - last_place AS shift")
    )
    data_columns = (column for column in scanned_df.columns if column not in block_keys)
    return lines_df.join(offsets_df, block_keys).selectExpr(
        "file_name", "place + shift AS line_no", *data_columns
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files in a directory as ``file_name``, ``line_no`` and ``line_text``."""
    return with_line_numbers(scan_files(spark.read, folder))

"""Tests for reading and writing CSV. All data is synthetic, and some is intentionally malformed."""

import csv
import io
import json
import random
from datetime import date

import pytest

from pricewalk.functions.csv_fields import unquote_field, split_fields
from pricewalk.jobs.loading import load_categories, load_fitting_files, load_sales_files
from pricewalk.sources.csv_files import read_lines
from pricewalk.sources.schemas import (
    CATEGORIES,
    CATEGORY_LINES,
    CSV_SALES,
    PREDICTIONS,
    SALES_LINES,
)
from pricewalk.sources.warehouse import WarehouseError
from tests.building import make_file_lines, make_df, settings, values
from tests.odd_rows import INVALID_LINES, VALID_LINES, HEADER


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "files").mkdir()
    return tmp_path / "files"


def as_csv_line(fields):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()


def test_fields_from_standard_csv_writer_round_trip(spark):
    rng = random.Random(8)
    records = [
        ["".join(rng.choices('"",\\ \'aя\u2028', k=rng.randrange(5))) for _ in range(3)]
        for _ in range(500)
    ]
    lines_df = make_df(
        spark, SALES_LINES, make_file_lines("any.csv", map(as_csv_line, records))
    )
    fields_expr = f"transform({split_fields('line_text')}, field -> {unquote_field('field')}) AS texts"
    parsed = [
        row.texts
        for row in lines_df.orderBy("line_no").selectExpr(fields_expr).collect()
    ]
    assert parsed == [[field or None for field in record] for record in records]


def test_read_lines_preserves_line_numbers_across_partitions(spark, folder):
    files = {
        "a b+c%20.csv": [f"line {n}" * (n % 3) for n in range(2000)],
        "small.csv": ["", "x"],
    }
    for name, lines in files.items():
        (folder / name).write_bytes("".join(f"{line}\r\n" for line in lines).encode())
    small_partition_conf = {"spark.sql.files.maxPartitionBytes": "2000"}
    with settings(spark, small_partition_conf):
        actual = values(read_lines(spark, str(folder)), *SALES_LINES.columns)
    expected = [
        line for name, lines in files.items() for line in make_file_lines(name, lines)
    ]
    assert actual == [tuple(line.values()) for line in expected]


def test_valid_lines_are_parsed_and_invalid_lines_quarantined_with_location_and_reason(
    warehouse, folder
):
    (folder / "sales.csv").write_text(
        "\n".join([HEADER, *VALID_LINES, "", *INVALID_LINES]), "utf-8"
    )
    rows = load_sales_files(warehouse, str(folder), "load").orderBy("line_no").collect()
    assert len(rows) == len(VALID_LINES)
    assert rows[0][2:12] == (
        1,
        date(2024, 5, 1),
        15.0,
        0.5,
        -2,
        None,
        None,
        None,
        None,
        None,
    )
    expected_names = [" spaced ", None, '"a","b"', "back\\", 'long " name, ' * 5000]
    assert [row.product_name for row in rows[1:]] == expected_names
    quarantined = values(
        warehouse.read(SALES_LINES.quarantine), *SALES_LINES.columns, "reason"
    )
    assert quarantined == [
        ("sales.csv", line_no, *line_and_reason)
        for line_no, line_and_reason in enumerate(
            INVALID_LINES.items(), len(VALID_LINES) + 3
        )
    ]


def test_parsed_rows_preserve_line_numbers_across_partitions(spark, warehouse, folder):
    lines = [f"{line_no},,,,,,,,," if line_no % 3 else "" for line_no in range(2, 1000)]
    (folder / "sales.csv").write_text("\n".join([HEADER, *lines]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        loaded_df = load_sales_files(warehouse, str(folder), "load")
    assert values(loaded_df, "line_no", "ph_id") == [
        (line_no, line_no) for line_no in range(2, 1000) if line_no % 3
    ]


def test_only_files_matching_schema_are_loaded_exactly_once(warehouse, folder):
    (folder / "fits.csv").write_text(f"{HEADER}\n1,,2.5,1,,,,,,007\nshort\n")
    (folder / "drifted.csv").write_text(f"{HEADER}\n2,,,,1.5,,,,,tea\n3,,,,1,,,,,tea\n")
    (folder / "other.csv").write_text('"broken,header\n1,2\n')
    report_df = load_fitting_files(warehouse, str(folder), "first")
    assert values(report_df, *report_df.columns) == [
        (
            "drifted.csv",
            "drifted",
            "int,string,string,string,double" + ",string" * 5,
            0,
        ),
        ("fits.csv", "loaded", "int,string,double,int" + ",string" * 5 + ",int", 1),
        ("other.csv", "wrong_header", None, 0),
    ]
    (folder / "drifted.csv").write_text(f"{HEADER}\n2,,,,2,,,,,tea\n")
    for run_id in ("first", "second"):
        load_fitting_files(warehouse, str(folder), run_id)
    assert values(warehouse.read(CSV_SALES), "ph_id", "product_name") == [
        (1, "007"),
        (2, "tea"),
    ]
    assert values(warehouse.read(SALES_LINES.quarantine), "line_text") == ["short"]


def test_category_load_keeps_first_valid_line_per_id_and_rejects_non_empty_table(
    warehouse, folder
):
    lines = [
        "id,own,up",
        "1,eleven char,",
        "1,007,NULL",
        "1,late,",
        "NULL,a,b",
        "2,null,nowhere",
    ]
    (folder / "tree.csv").write_text("\n".join(lines))
    load_categories(warehouse, str(folder), "first")
    loaded = values(warehouse.read(CATEGORIES), *CATEGORIES.columns)
    assert loaded == [(1, "007", None), (2, "null", "nowhere")]
    rejected = values(warehouse.read(CATEGORY_LINES.quarantine), "line_no", "reason")
    assert rejected == [(2, "parent_too_long"), (4, "repeated_key"), (5, "null_key")]
    with pytest.raises(WarehouseError, match="already holds rows"):
        load_categories(warehouse, str(folder), "second")

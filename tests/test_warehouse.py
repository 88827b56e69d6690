"""Tests for warehouse tables and recovery from interrupted writes."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from pricewalk.config import DateRange
from pricewalk.sources import folders
from pricewalk.sources.schemas import (
    PREDICTIONS,
    PRODUCTS,
    SALES,
    Partitioning,
    TableSpec,
)
from pricewalk.sources.snapshot import Snapshot
from pricewalk.sources.tables import Table
from pricewalk.sources.warehouse import (
    Sandbox,
    UnfinishedRunError,
    Warehouse,
    WarehouseError,
)
from tests.building import (
    list_data_files,
    day,
    write_parquet_file,
    fill,
    make_df,
    make_prediction,
    product,
    make_sale,
    values,
)
from tests.odd_rows import EDGE_CASE_NAMES
from tests.stopping import SimulatedCrash

PARTITIONINGS = [
    None,
    Partitioning("sale_date"),
    Partitioning("sale_date", weekly=True),
]


def test_table_missing_from_catalog_is_recovered_from_storage(spark, warehouse):
    fill(warehouse, SALES, [make_sale(1), make_sale(2, on=None), make_sale(3, on=20)])
    spark.sql(f"DROP TABLE {warehouse.table(SALES).name}")
    assert values(Warehouse(spark, warehouse.root.path).read(SALES), "ph_id") == [
        1,
        2,
        3,
    ]


def test_warehouse_path_supports_quotes_and_spaces(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "o'mel's 100% shop"))
    fill(warehouse, SALES, [make_sale(1)])
    assert warehouse.has(SALES)
    assert values(warehouse.read(SALES), "ph_id") == [1]


@pytest.mark.parametrize("layout", PARTITIONINGS)
def test_date_range_filter_is_exact_for_any_partitioning(spark, tmp_path, layout):
    warehouse = Warehouse(spark, str(tmp_path), [SALES.laid_out(layout)])
    fill(
        warehouse,
        SALES,
        [make_sale(-1, on=None), *(make_sale(n, on=n) for n in (2, 3, 9, 10, 30))],
    )
    assert values(warehouse.read_sales(DateRange(day(3), day(9))), "ph_id") == [3, 9]
    assert warehouse.read_sales(DateRange()).count() == 5


def test_reading_unpartitioned_table_with_partitioned_spec_raises(spark, tmp_path):
    fill(
        Warehouse(spark, str(tmp_path), [PRODUCTS.laid_out(None)]),
        PRODUCTS,
        [product(1, "tea")],
    )
    with pytest.raises(ValueError, match="stored unpartitioned"):
        Warehouse(spark, str(tmp_path)).read(PRODUCTS)


def test_partitions_between_date_ranges_are_pruned(warehouse):
    fill(
        warehouse, SALES, [make_sale(1, on=0), make_sale(2, on=30), make_sale(3, on=36)]
    )
    (pruned_file,) = (
        file for file in list_data_files(warehouse, SALES) if str(day(28)) in file
    )
    Path(urlparse(pruned_file).path).write_text("deliberately no longer Parquet")
    sales_df = warehouse.read_sales(DateRange(last=day(27)), DateRange(first=day(35)))
    assert values(sales_df, "ph_id") == [1, 3]


def test_insert_row_prevents_sql_injection(warehouse):
    tutor_spec = TableSpec(
        "tutor", {"id": "int", "name": "string", "since": "date"}, key=("id",)
    )
    table = warehouse.table(tutor_spec)
    for row_id, name in enumerate(EDGE_CASE_NAMES[2:8]):
        table.insert_row({"name": name, "id": row_id})
    expected = [
        (row_id, name, None) for row_id, name in enumerate(EDGE_CASE_NAMES[2:8])
    ]
    assert values(table.read(), *tutor_spec.columns) == expected
    with pytest.raises(ValueError, match="no column"):
        table.insert_row({"id) VALUES (1); --": 1})


def test_replace_overwrites_only_target_partitions_and_clears_those_without_rows(
    spark, warehouse
):
    dates = [None, day(1), day(2), day(3)]
    fill(
        warehouse,
        PREDICTIONS,
        [make_prediction(n, "tea", run_date) for n, run_date in enumerate(dates)],
    )
    files_before = list_data_files(warehouse, PREDICTIONS)
    replacement_df = make_df(spark, PREDICTIONS, [make_prediction(9, "tea", day(2))])
    warehouse.table(PREDICTIONS).replace(replacement_df, dates[:3])
    assert values(warehouse.read(PREDICTIONS), "pph_id") == [3, 9]
    assert len(files_before & list_data_files(warehouse, PREDICTIONS)) == 1


def test_replace_partition_rejects_single_date_with_weekly_partitioning(
    spark, warehouse
):
    with pytest.raises(ValueError, match="no partition of its own"):
        warehouse.table(SALES).replace_partition(
            "sale_date", day(0), make_df(spark, SALES, [])
        )


def test_partial_append_completes_on_retry(spark, warehouse, monkeypatch):
    sales_df = make_df(
        spark,
        SALES,
        [make_sale(n, on=n, price=[None, float("nan")][n % 2]) for n in range(9)],
    )
    original_append = Table.append

    def append_subset_and_crash(table, rows):
        original_append(table, rows.filter("ph_id < 4"))
        raise SimulatedCrash

    def load_sales():
        with warehouse.run("monday", "load", SALES) as run:
            run.append("append", warehouse.table(SALES), sales_df)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, "append", append_subset_and_crash)
        load_sales()
    load_sales()
    assert values(warehouse.read(SALES), "ph_id") == list(range(9))


def test_stale_task_output_is_not_committed_by_next_write(warehouse):
    table_dir = Path(urlparse(warehouse.table(PRODUCTS).location.path).path)
    writes = [
        lambda: fill(warehouse, PRODUCTS, [product(1, "tea")]),
        lambda: warehouse.table(PRODUCTS).insert_row(product(2, "rice")),
    ]
    for write in writes:
        stale_task_dir = (
            table_dir / "_temporary" / "0" / "task_202401010000_0001_m_000000"
        )
        stale_task_dir.mkdir(parents=True, exist_ok=True)
        write_parquet_file(
            stale_task_dir / "product_id_range=0",
            PRODUCTS,
            [product(9, "never committed")],
        )
        write()
    assert values(warehouse.read(PRODUCTS), "product_id") == [1, 2]


@pytest.mark.parametrize("layout", [None, PRODUCTS.partitioning])
def test_rewrite_recovers_from_crash_after_each_rename(
    spark, tmp_path, monkeypatch, layout
):
    warehouse = Warehouse(spark, str(tmp_path), [PRODUCTS.laid_out(layout)])
    fill(
        warehouse,
        PRODUCTS,
        [product(1, "tea"), product(10**6, "rice"), product(10**7, "gone")],
    )
    original_rename = folders._rename

    def rename_and_crash(*args):
        original_rename(*args)
        raise SimulatedCrash

    def rewrite_products():
        with warehouse.run("monday", "shout", PRODUCTS) as run:
            table = warehouse.table(PRODUCTS)
            filtered_df = table.read().filter("product_name != 'gone'")
            select_exprs = (
                "product_id",
                "product_name || '!' AS product_name",
                "category_id",
            )
            run.rewrite(
                "shout",
                table,
                partitions,
                lambda: filtered_df.selectExpr(*select_exprs),
            )

    partitions = warehouse.table(PRODUCTS).partitions_of(warehouse.read(PRODUCTS))
    with monkeypatch.context() as patch:
        patch.setattr(folders, "_rename", rename_and_crash)
        for _ in range(2 * len(partitions)):
            with pytest.raises(SimulatedCrash):
                rewrite_products()
    for _ in range(2):
        rewrite_products()
        assert values(warehouse.read(PRODUCTS), "product_name") == ["rice!", "tea!"]


def run_noop_job(warehouse, run_id, *tables):
    with warehouse.run(run_id, "job", *tables):
        pass


def test_unfinished_run_locks_its_tables_until_abandoned(warehouse):
    with pytest.raises(SimulatedCrash), warehouse.run("v1.0", "job", SALES):
        raise SimulatedCrash
    with pytest.raises(UnfinishedRunError, match="job of run v1.0"):
        run_noop_job(warehouse, "second", PRODUCTS, SALES)
    run_noop_job(warehouse, "third", PRODUCTS)
    warehouse.abandon("v1.0")
    run_noop_job(warehouse, "second", PRODUCTS, SALES)
    with pytest.raises(WarehouseError, match="abandoned"):
        run_noop_job(warehouse, "v1.0", SALES)


def test_jobs_sharing_a_run_id_track_steps_independently(warehouse):
    with warehouse.run("monday", "merge_sales") as run:
        run.mark_done("changes")
    with warehouse.run("monday", "merge_products") as run:
        assert not run.is_done("changes")


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(WarehouseError, match="no table price_prediction_history"):
        warehouse.read(PREDICTIONS)


@pytest.mark.parametrize("run_id", ["", "..", "../price_history", "a/b"])
def test_run_id_validation_prevents_path_traversal(warehouse, run_id):
    with pytest.raises(ValueError, match="run id"):
        run_noop_job(warehouse, run_id)


def test_sandbox_writes_do_not_modify_snapshot(spark, odd_dir):
    snapshot = Snapshot(spark, odd_dir)
    sandbox = Sandbox(snapshot, PRODUCTS)
    fill(sandbox, PRODUCTS, [product(-77, "new")])
    assert sandbox.read(PRODUCTS).count() == snapshot.read(PRODUCTS).count() + 1
    assert sandbox.read(SALES).inputFiles() == snapshot.read(SALES).inputFiles()

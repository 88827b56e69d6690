"""Tests for batch job writes to the warehouse, including crash recovery and idempotency."""

import pytest
from pricewalk.jobs import loading, merging, upkeep
from pricewalk.jobs.demand import build_daily_demand
from pricewalk.jobs.review import screen_sales
from pricewalk.operators.demand import daily_demand
from pricewalk.operators.sales import read_named_sales
from pricewalk.plans.defaults import RUN_DATE
from pricewalk.sources.schemas import (
    CATEGORIES,
    CORE_TABLES,
    DAILY_DEMAND,
    LEDGER,
    PREDICTIONS,
    PRODUCT_FEED,
    PRODUCTS,
    SALES,
    SALES_FEED,
)
from pricewalk.sources.snapshot import Snapshot
from pricewalk.sources.warehouse import WarehouseError
from tests.building import (
    EIGHT_DAY_SERIES,
    list_data_files,
    day,
    write_parquet_file,
    fill,
    make_df,
    make_feed_message,
    node,
    make_prediction,
    product,
    make_sale,
    make_sales_from_series,
    values,
)
from tests.comparison import assert_same_rows
from tests.stopping import crash_after_every_step

TEA_SALES = make_sales_from_series(1, EIGHT_DAY_SERIES, first_id=1)
EXPECTED_TEA_PRICE = pytest.approx(7.839324)


@pytest.fixture
def shop(warehouse):
    """Return a warehouse seeded with one product and eight days of sales."""
    warehouse.table(CATEGORIES)
    fill(warehouse, PRODUCTS, [product(1, "tea")])
    fill(warehouse, SALES, TEA_SALES)
    return warehouse


def make_feed_df(spark, spec, rows):
    return make_df(
        spark,
        spec,
        [make_feed_message(feed_id, row) for feed_id, row in enumerate(rows)],
    )


def assert_daily_demand_is_current(warehouse):
    assert_same_rows(
        warehouse.read(DAILY_DEMAND), daily_demand(read_named_sales(warehouse))
    )


def test_load_sales_is_idempotent_and_append_only(spark, shop):
    feed_df = make_feed_df(spark, SALES_FEED, [make_sale(20), make_sale(1, price=99.0)])
    files_before = list_data_files(shop, SALES)
    build_daily_demand(shop)
    for run_id in ("monday", "tuesday"):
        loading.load_sales(shop, feed_df, run_id)
        assert_same_rows(
            shop.read(SALES), make_df(spark, SALES, [*TEA_SALES, make_sale(20)])
        )
        assert_daily_demand_is_current(shop)
    assert files_before < list_data_files(shop, SALES)


def test_quarantined_sale_is_released_once_when_its_product_arrives(spark, shop):
    build_daily_demand(shop)
    orphan_sales = [make_sale(20, 2), make_sale(20, 2), make_sale(21, 3)]
    loading.load_sales(shop, make_feed_df(spark, SALES_FEED, orphan_sales), "a")
    merging.merge_products(
        shop, make_feed_df(spark, PRODUCT_FEED, [product(2, "rice")]), "b"
    )
    assert values(loading.release_sales(shop, "c"), "feed_id") == [0]
    assert loading.release_sales(shop, "d").isEmpty()
    assert values(shop.read(SALES), "ph_id") == [*range(1, 9), 20]
    assert_daily_demand_is_current(shop)


def test_merge_sales_applies_corrections_exactly_once_despite_crashes(spark, shop):
    fill(shop, SALES, [make_sale(30, on=70)])
    build_daily_demand(shop)
    files_before = {
        spec.name: list_data_files(shop, spec) for spec in (SALES, DAILY_DEMAND)
    }
    upserts = [
        make_sale(1, on=21),
        make_sale(2, on=None),
        make_sale(3, on=2, price=1.0),
        make_sale(40, on=22),
    ]
    feed_df = make_feed_df(
        spark,
        SALES_FEED,
        [make_sale(3, on=50), *upserts, TEA_SALES[7], make_sale(4, 99)],
    )

    crash_after_every_step(
        shop, lambda warehouse: merging.merge_sales(warehouse, feed_df, "fix")
    )

    expected_df = make_df(
        spark, SALES, [*upserts, *TEA_SALES[3:], make_sale(30, on=70)]
    )
    assert_same_rows(shop.read(SALES), expected_df)
    assert_daily_demand_is_current(shop)
    assert values(shop.read(SALES_FEED.quarantine), "ph_id", "reason") == [
        (4, "unknown_product")
    ]
    files_after = {
        spec.name: list_data_files(shop, spec) for spec in (SALES, DAILY_DEMAND)
    }
    assert [len(files_before[name] & files_after[name]) for name in files_before] == [
        2,
        6,
    ]

    assert merging.merge_sales(shop, feed_df, "again").isEmpty()
    assert {
        spec.name: list_data_files(shop, spec) for spec in (SALES, DAILY_DEMAND)
    } == files_after


def test_rejected_product_version_does_not_supersede_earlier_valid_version(spark, shop):
    invalid_versions = [product(1, "x" * 21), product(1, "t", 5), product(None, "t")]
    versions = [product(1, "green tea"), *invalid_versions]
    merging.merge_products(shop, make_feed_df(spark, PRODUCT_FEED, versions), "merge")
    assert values(shop.read(PRODUCTS), "product_name") == ["green tea"]
    rejected = values(shop.read(PRODUCT_FEED.quarantine), "feed_id", "reason")
    assert rejected == [
        (1, "product_name_too_long"),
        (2, "unknown_category"),
        (3, "null_key"),
    ]


def test_product_rename_moves_daily_demand_to_new_name(spark, shop):
    fill(shop, PRODUCTS, [product(2, "rice")])
    fill(
        shop,
        SALES,
        [make_sale(20, 2, on=0), make_sale(21, 2, on=30), make_sale(22, 3, on=31)],
    )
    build_daily_demand(shop)
    files_before = list_data_files(shop, DAILY_DEMAND)
    feed_df = make_feed_df(spark, PRODUCT_FEED, [product(2, "tea"), product(3, "salt")])
    merging.merge_products(shop, feed_df, "rename")
    assert_daily_demand_is_current(shop)
    assert len(files_before & list_data_files(shop, DAILY_DEMAND)) == 7


def test_product_rename_reaggregates_only_old_and_new_names(spark, shop):
    fill(shop, PRODUCTS, [product(2, "rice")])
    fill(shop, SALES, [make_sale(20, 2, on=0)])
    build_daily_demand(shop)
    # Insert sales without refreshing daily demand to detect which product names are re-aggregated.
    fill(shop, SALES, [make_sale(21, 1, on=0), make_sale(22, 2, on=0)])
    merging.merge_products(
        shop, make_feed_df(spark, PRODUCT_FEED, [product(2, "oats")]), "rename"
    )
    first_day_df = shop.table(DAILY_DEMAND).read([day(0)])
    assert values(first_day_df, "product_name", "n_sales") == [("oats", 2), ("tea", 1)]


def test_product_update_does_not_rewrite_other_id_ranges(spark, shop):
    fill(shop, PRODUCTS, [product(60_000, "rice"), product(120_000, "salt")])
    files_before = list_data_files(shop, PRODUCTS)
    merging.merge_products(
        shop, make_feed_df(spark, PRODUCT_FEED, [product(60_000, "oats")]), "one"
    )
    assert values(shop.read(PRODUCTS), "product_name") == ["oats", "salt", "tea"]
    assert len(files_before & list_data_files(shop, PRODUCTS)) == 2


def test_screening_quarantines_full_rows_without_modifying_sales(shop):
    fill(
        shop,
        SALES,
        [make_sale(20, price=500.0, store_location_id=7), make_sale(21, price=None)],
    )
    files_before = list_data_files(shop, SALES)
    assert values(screen_sales(shop, RUN_DATE, "screen"), "new_price") == [
        EXPECTED_TEA_PRICE
    ]
    quarantined = values(
        shop.read(SALES.quarantine), "ph_id", "store_location_id", "reason"
    )
    assert quarantined == [(20, 7, "outlying"), (21, None, "unpriced")]
    assert list_data_files(shop, SALES) == files_before


def test_bootstrap_cascades_rejections_to_child_tables_despite_crashes(
    spark, warehouse, tmp_path
):
    for spec, rows in [
        (CATEGORIES, [node(1, "food", None), node(2, "eleven char", "food")]),
        (PRODUCTS, [product(1, "tea", 1), product(2, "rice", 2)]),
        (SALES, [make_sale(1, None), make_sale(2, 2)]),
        (
            PREDICTIONS,
            [make_prediction(1, "tea", RUN_DATE), make_prediction(2, "rice", RUN_DATE)],
        ),
    ]:
        write_parquet_file(tmp_path / f"{spec.name}.parquet", spec, rows)
    crash_after_every_step(
        warehouse, lambda w: loading.bootstrap(w, Snapshot(spark, str(tmp_path)))
    )
    for spec in CORE_TABLES:
        assert values(warehouse.read(spec), *spec.key) == [1]
        assert values(warehouse.read(spec.quarantine), *spec.key) == [2]


def test_bootstrap_rejects_non_empty_warehouse(spark, shop, odd_dir):
    with pytest.raises(WarehouseError, match="already holds rows"):
        loading.bootstrap(shop, Snapshot(spark, odd_dir))
    shop.require_settled(SALES)


def test_deduplication_rewrites_only_partitions_with_duplicates(warehouse):
    dates = [day(0), day(0), day(1), None, None]
    fill(
        warehouse,
        PREDICTIONS,
        [
            make_prediction(pph_id, "tea", run_date)
            for pph_id, run_date in enumerate(dates)
        ],
    )
    files_before = list_data_files(warehouse, PREDICTIONS)
    duplicates_df = upkeep.remove_repeated_predictions(warehouse, "first")
    assert values(duplicates_df, "pph_id", "n_copies") == [(1, 2)]
    assert values(warehouse.read(PREDICTIONS), "pph_id") == [1, 2, 3, 4]
    assert len(files_before & list_data_files(warehouse, PREDICTIONS)) == 2
    assert upkeep.remove_repeated_predictions(warehouse, "second").isEmpty()


def test_existing_table_is_not_seeded_even_if_empty(spark, warehouse):
    warehouse.table(PRODUCTS)
    seed_df = make_df(spark, PRODUCTS, [product(5, "tea")])
    assert (
        upkeep.create_and_insert(warehouse, PRODUCTS, seed_df, {"product_name": "rice"})
        == 1
    )
    assert values(warehouse.read(PRODUCTS), "product_name") == ["rice"]


def test_new_table_is_seeded_exactly_once_despite_crashes(spark, warehouse):
    seed_df = make_df(spark, PRODUCTS, [product(5, "tea")])
    crash_after_every_step(
        warehouse, lambda w: upkeep.create_and_insert(w, PRODUCTS, seed_df, {})
    )
    assert values(warehouse.read(PRODUCTS), "product_id") == [5, 6]


def test_ledger_quarantines_only_existing_keys(spark, warehouse):
    entries = [
        {"dt": RUN_DATE, "dag_id": dag_id}
        for dag_id in ("upkeep", "Upkeep", "Upkeep", None)
    ]
    fill(warehouse, LEDGER, entries[:1])
    for run_id in ("first", "second"):
        upkeep.record_runs(warehouse, make_df(spark, LEDGER, entries), run_id)
        assert values(warehouse.read(LEDGER), "dag_id") == ["Upkeep", "upkeep"]
    assert values(warehouse.read(LEDGER.quarantine), "run_id", "dag_id") == [
        ("first.record_runs", "upkeep"),
        ("second.record_runs", "Upkeep"),
        ("second.record_runs", "upkeep"),
    ]

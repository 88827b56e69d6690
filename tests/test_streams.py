"""Tests that streaming jobs match their batch equivalents across micro-batches and restarts."""

import re
from datetime import timedelta
from functools import partial

import pytest

from pricewalk.config import DEFAULT_CONFIG
from pricewalk.functions.walk import demand_change_policy
from pricewalk.jobs.demand import build_daily_demand
from pricewalk.jobs.loading import summarise_loaded_files
from pricewalk.jobs.merging import merge_products, merge_sales
from pricewalk.operators.demand import (
    merge_daily_aggregates,
    daily_demand,
    aggregate_demand_series,
)
from pricewalk.operators.fitting import fit_lines
from pricewalk.operators.pricing import price_windows
from pricewalk.operators.ranking import select_top_products_per_window
from pricewalk.operators.repricing import compute_price_paths
from pricewalk.operators.sales import read_named_sales, with_product_names
from pricewalk.plans.defaults import RUN_DATE
from pricewalk.sources.schemas import (
    CATEGORIES,
    CLOSED_DAYS,
    DAILY_DEMAND,
    FROZEN_CURVES,
    LIVE_PATH,
    LIVE_WALKS,
    PREDICTIONS,
    PRICE_LIST,
    PRODUCT_FEED,
    PRODUCTS,
    SALES,
    SALES_FEED,
    UNCOUNTED_SALES,
    WINDOW_PRICES,
    WINDOW_RANKING,
)
from pricewalk.sources.scratch import materialise_to_parquet
from pricewalk.sources.warehouse import WarehouseError
from pricewalk.streaming import closing, demand, ingest, prices, rankings, repricing
from pricewalk.streaming.batches import Inbox
from tests.building import (
    EIGHT_DAY_SERIES,
    day,
    write_parquet_file,
    fill,
    make_df,
    make_feed_message,
    make_prediction,
    product,
    make_sale,
    make_sales_from_series,
    values,
)
from tests.comparison import assert_same_rows
from tests.odd_rows import HEADER
from tests.stopping import crash_after_every_step


@pytest.fixture
def shop(warehouse):
    fill(warehouse, PRODUCTS, [product(1, "tea"), product(2, "rice")])
    return warehouse


@pytest.fixture
def feed(shop, tmp_path):
    """Write rows to one input file and run a streaming query until it has processed them."""

    def write_and_process(start_query, spec, rows, inject_crashes=False):
        source = Inbox(write_parquet_file(tmp_path / "inbox", spec, rows))
        if inject_crashes:
            assert (
                crash_after_every_step(
                    shop, lambda w: start_query(w, source).awaitTermination()
                )
                > 0
            )
        else:
            start_query(shop, source).awaitTermination()

    return write_and_process


def named(shop, sales):
    return with_product_names(make_df(shop.spark, SALES, sales), shop.read(PRODUCTS))


def test_sales_are_ingested_exactly_once_across_replays_and_crashes(shop, feed):
    fill(shop, SALES, [make_sale(1)])
    first_batch = [
        make_feed_message(1, make_sale(2, price=2.0)),
        make_feed_message(2, make_sale(1, price=9.0)),
        make_feed_message(3, make_sale(3, 9)),
    ]
    feed(ingest.ingest_sales, SALES_FEED, first_batch)
    second_batch = [
        first_batch[0],
        make_feed_message(4, make_sale(2, price=9.0)),
        make_feed_message(5, make_sale(3, on=-900, price=3.0)),
    ]
    feed(ingest.ingest_sales, SALES_FEED, second_batch, inject_crashes=True)
    assert values(shop.read(SALES), "ph_id", "price") == [(1, 10.0), (2, 2.0), (3, 3.0)]
    assert values(shop.read(SALES_FEED.quarantine), "feed_id") == [1, 2, 3, 4]


def test_no_csv_file_is_loaded_twice(shop, tmp_path):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    source = Inbox(str(input_dir), files_per_batch=1)
    (input_dir / "a.csv").write_text(
        f"{HEADER}\n1,{day(1)},,,,,,,,\n2,{day(5)},,,,,,,,\nbad\n"
    )
    crash_after_every_step(
        shop, lambda w: ingest.ingest_sales_files(w, source).awaitTermination()
    )
    (input_dir / "b.csv").write_text(f"{HEADER}\n\n{HEADER}\n")
    (input_dir / "c.csv").write_text(f"{HEADER}\n")
    ingest.ingest_sales_files(shop, source).awaitTermination()
    summary_df = summarise_loaded_files(shop)
    expected = [("a.csv", 2, 1, day(1), day(5)), ("b.csv", 0, 1, None, None)]
    assert values(summary_df, *summary_df.columns) == expected


def test_late_sales_are_counted_once_on_their_sale_date(shop, feed):
    first_batch = [
        make_sale(1, on=0),
        make_sale(2, on=200),
        make_sale(3, 2, on=0, price=None),
    ]
    late_batch = [
        make_sale(4, on=0, price=20.0, qty=-1),
        make_sale(5, 2, on=0),
        make_sale(6, on=None),
    ]
    feed(demand.maintain_daily_demand, SALES, first_batch)
    feed(demand.maintain_daily_demand, SALES, late_batch, inject_crashes=True)
    assert_same_rows(
        shop.read(DAILY_DEMAND), daily_demand(named(shop, first_batch + late_batch))
    )


def test_out_of_order_correction_does_not_overwrite_newer_one(shop, feed):
    fill(
        shop,
        SALES,
        [make_sale(1, on=0, price=1e30), make_sale(2, on=0), make_sale(3, on=9)],
    )
    build_daily_demand(shop)
    final_sales = [
        make_sale(1, 2, on=1),
        make_sale(2, on=0),
        make_sale(3, on=None),
        make_sale(4, on=4),
    ]
    first_batch = [
        make_feed_message(10, final_sales[0]),
        make_feed_message(11, make_sale(4, on=3)),
        make_feed_message(12, make_sale(2, 99)),
    ]
    out_of_order_batch = [
        make_feed_message(5, make_sale(1, on=2)),
        make_feed_message(13, final_sales[2]),
        make_feed_message(14, final_sales[3]),
        first_batch[1],
    ]
    feed(demand.maintain_corrected_demand, SALES_FEED, first_batch)
    feed(
        demand.maintain_corrected_demand,
        SALES_FEED,
        out_of_order_batch,
        inject_crashes=True,
    )
    assert_same_rows(shop.read(DAILY_DEMAND), daily_demand(named(shop, final_sales)))


def test_sales_stream_keeps_sales_and_daily_demand_consistent(shop, feed):
    fill(shop, SALES, [make_sale(1), make_sale(2, on=9)])
    feed(demand.maintain_daily_demand, SALES, [make_sale(1), make_sale(3)])
    assert values(shop.read(SALES), "ph_id") == [1, 2, 3]
    assert values(shop.read(DAILY_DEMAND), "sale_date", "n_sales") == [
        (day(0), 2),
        (day(9), 1),
    ]


def test_late_sales_change_the_ranking_of_old_windows(shop, feed):
    first_batch = [
        make_sale(1, on=0),
        make_sale(2, on=30),
        make_sale(3, on=-30),
        make_sale(4, on=100),
    ]
    late_batch = [make_sale(5, 2, on=1), make_sale(6, 2, on=2)]
    start_query = partial(rankings.maintain_ranking, n_products=1)
    feed(start_query, SALES, first_batch)
    feed(start_query, SALES, late_batch, inject_crashes=True)
    expected_df = select_top_products_per_window(
        named(shop, first_batch + late_batch), DEFAULT_CONFIG.window_weeks, 1
    )
    assert_same_rows(shop.read(WINDOW_RANKING), WINDOW_RANKING.conform(expected_df))


def test_window_prices_update_each_batch_and_drop_products_without_a_price_path(
    shop, feed
):
    first_batch = make_sales_from_series(
        1, EIGHT_DAY_SERIES, 1
    ) + make_sales_from_series(2, EIGHT_DAY_SERIES[:3], 20)
    cancellation_batch = [make_sale(30, 2, on=2, qty=-80), make_sale(31, on=20)]
    processed_sales = []
    for batch, expected_names in (
        (first_batch, {"rice", "tea"}),
        (cancellation_batch, {"tea"}),
    ):
        feed(
            prices.maintain_window_prices,
            SALES,
            batch,
            inject_crashes=bool(processed_sales),
        )
        processed_sales += batch
        expected_df = WINDOW_PRICES.conform(
            price_windows(daily_demand(named(shop, processed_sales)), DEFAULT_CONFIG)
        )
        assert_same_rows(shop.read(WINDOW_PRICES), expected_df)
        assert set(values(shop.read(WINDOW_PRICES), "product_name")) == expected_names


def test_prediction_from_older_run_does_not_overwrite_newer_one(shop, feed):
    first_batch = [
        make_prediction(1, "tea", day(7)),
        make_prediction(2, "rice", day(7)),
    ]
    second_batch = [
        make_prediction(3, "tea", day(0)),
        make_prediction(4, "rice", day(7)),
    ]
    undated_prediction = make_prediction(5, "rice", None)
    feed(prices.maintain_price_list, PREDICTIONS, first_batch)
    feed(
        prices.maintain_price_list,
        PREDICTIONS,
        [*second_batch, undated_prediction],
        inject_crashes=True,
    )
    assert values(shop.read(PRICE_LIST), "pph_id") == [1, 4]


def test_running_stream_picks_up_products_added_by_another_process(shop, tmp_path):
    source = Inbox(
        write_parquet_file(tmp_path / "inbox", SALES, [make_sale(1)]),
        interval="100 milliseconds",
    )
    query = demand.maintain_daily_demand(shop, source)
    try:
        query.processAllAvailable()
        write_parquet_file(
            tmp_path / "warehouse/product/product_id_range=0",
            PRODUCTS,
            [product(3, "salt")],
        )
        write_parquet_file(tmp_path / "inbox", SALES, [make_sale(2, 3)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(shop.read(DAILY_DEMAND), "product_name") == ["salt", "tea"]


def test_live_repricing_matches_batch_price_path_across_restarts(spark, shop, feed):
    fill(shop, SALES, make_sales_from_series(1, EIGHT_DAY_SERIES, 1))
    curve_df = materialise_to_parquet(
        fit_lines(daily_demand(read_named_sales(shop)), DEFAULT_CONFIG).drop("days")
    )
    repricing.freeze_curves(shop, RUN_DATE)
    fill(shop, SALES, [make_sale(99, qty=5000)])
    repricing.freeze_curves(shop, RUN_DATE)

    daily_rows = [
        {
            "product_name": "tea",
            "sale_date": day(40 + t),
            "price": 10.0,
            "sales_amount": amount,
        }
        for t, amount in enumerate([140, 138, 135, 120, 119, 160, 90, 92, -5, 130])
    ]
    ignored_rows = [
        {**daily_rows[1], "sales_amount": 1.0},
        {**daily_rows[0], "sale_date": day(39)},
        {**daily_rows[0], "sale_date": day(60), "price": None},
        {**daily_rows[5], "product_name": "rice"},
    ]
    start_query = partial(repricing.reprice_live, run_date=RUN_DATE)
    for batch in (
        daily_rows[2::-1],
        daily_rows[3:5] * 2 + ignored_rows,
        daily_rows[:2],
        daily_rows[5:],
    ):
        feed(start_query, DAILY_DEMAND, batch, inject_crashes=daily_rows[3] in batch)

    series_df = aggregate_demand_series(
        make_df(spark, DAILY_DEMAND, daily_rows)
    ).select("product_name", "days")
    policy = demand_change_policy(DEFAULT_CONFIG.threshold)
    expected_df = compute_price_paths(
        curve_df.join(series_df, "product_name"), DEFAULT_CONFIG, policy
    )
    assert_same_rows(shop.read(LIVE_PATH).drop("run_date"), expected_df)


def test_curves_are_frozen_per_run_date_and_repricing_uses_no_python_udfs(
    spark, shop, capsys
):
    fill(shop, SALES, make_sales_from_series(1, EIGHT_DAY_SERIES, 1))
    repricing.freeze_curves(shop, RUN_DATE - timedelta(7))
    fill(shop, SALES, make_sales_from_series(2, EIGHT_DAY_SERIES, 20))
    repricing.freeze_curves(shop, RUN_DATE)
    curves_table = shop.table(FROZEN_CURVES)
    walks_df = shop.table(LIVE_WALKS).read()
    assert values(curves_table.read([RUN_DATE - timedelta(7)]), "product_name") == [
        "tea"
    ]
    assert values(curves_table.read([RUN_DATE]), "product_name") == ["rice", "tea"]
    repricing.advance_walks(
        daily_demand(read_named_sales(shop)),
        curves_table.read(),
        walks_df,
        DEFAULT_CONFIG,
    ).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_closed_days_feed_live_repricing_without_data_loss(shop, feed):
    fill(shop, SALES, make_sales_from_series(1, EIGHT_DAY_SERIES, 1))
    closed_days_source = Inbox((shop.root / CLOSED_DAYS.name).path)
    with pytest.raises(WarehouseError, match="no curves"):
        repricing.reprice_live(shop, closed_days_source, RUN_DATE)
    repricing.freeze_curves(shop, RUN_DATE)

    first_batch = [
        make_sale(20, on=40),
        make_sale(21, on=41),
        make_sale(22, on=43),
        make_sale(23, on=None),
        make_sale(24, 99),
    ]
    future_dated_batch = [make_sale(25, on=43 + 548)]
    last_batch = [make_sale(26, on=40), make_sale(27, on=41), make_sale(28, on=44)]
    for batch, n_closed in ((first_batch, 1), (future_dated_batch, 1), (last_batch, 2)):
        feed(closing.close_days, SALES, batch, inject_crashes=batch is last_batch)
        assert shop.read(CLOSED_DAYS).count() == n_closed

    quarantined = values(shop.read(UNCOUNTED_SALES.quarantine), "ph_id", "reason")
    assert quarantined == [
        (23, "undated"),
        (24, "unnamed"),
        (25, "wrong_clock"),
        (26, "late"),
    ]
    all_sales_df = named(shop, first_batch + future_dated_batch + last_batch)
    assert_same_rows(
        merge_daily_aggregates(closing.get_daily_totals(shop)),
        daily_demand(all_sales_df),
    )
    repricing.reprice_live(shop, closed_days_source, RUN_DATE).awaitTermination()
    price_path = values(shop.read(LIVE_PATH), "t", "sale_date", "demand")
    assert price_path == [(0, day(40), 1), (1, day(41), 2)]


@pytest.mark.parametrize(
    ("n_sales", "reached"),
    [
        ({0: 1, 548: 1}, 0),
        ({0: 100, 1: 90, 2: 30, 5: 2, 20: 1, 45: 1}, 2),
        ({-9000: 3, 0: 100, 1: 100}, 1),
        ({0: 100, 1: 100, 60: 150, 61: 150}, 61),
        ({0: 100, 1: 900, 2: 100, 3: 100}, 3),
    ],
)
def test_current_trading_date_ignores_outlier_dates(n_sales, reached):
    assert closing.get_current_trading_date(
        {day(offset): n for offset, n in n_sales.items()}, 31
    ) == day(reached)

"""Scalability tests for skew handling, shuffles, broadcasts, pushdown and scratch storage."""

import re
from bisect import bisect_right

import pytest

from pricewalk.operators.feeds import validate_feed
from pricewalk.operators.joins import (
    as_of_join,
    find_hot_keys,
    join_dimension,
    sample_key_counts,
)
from pricewalk.operators.numbering import number_rows
from pricewalk.plans import pricing, sales
from pricewalk.plans.catalog import QUERIES
from pricewalk.sources.schemas import PRODUCTS, SALES, SALES_FEED
from pricewalk.sources.scratch import (
    resolve_checkpoint_folder,
    new_scratch_path,
    materialise_to_parquet,
)
from tests.building import (
    list_data_files,
    make_df,
    make_feed_message,
    make_sale,
    settings,
    values,
)
from tests.comparison import assert_same_rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def parse_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, flags=re.MULTILINE)


def get_max_partition_share(df):
    partition_counts = (
        df.selectExpr("spark_partition_id() AS task").groupBy("task").count().collect()
    )
    return max(row["count"] for row in partition_counts) / sum(
        row["count"] for row in partition_counts
    )


@pytest.fixture
def skewed(spark):
    """Return a skewed fact DataFrame: half the rows have key 7 and a quarter have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 4 = 1 THEN id % 1001 END AS key"
    return spark.range(40_000).selectExpr("id", key_expr)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_dimension_reduces_hot_and_null_key_skew_without_changing_result(
    spark, skewed, how
):
    dimension_df = spark.range(900).selectExpr("id AS key", "-id AS value")
    with settings(spark, NO_COALESCE_CONF):
        plain_join_df = skewed.join(dimension_df, "key", how)
        skew_join_df = join_dimension(skewed, dimension_df, "key", "id", how)
        assert_same_rows(skew_join_df, plain_join_df)
        assert (
            get_max_partition_share(skew_join_df)
            < 0.33
            < 0.5
            < get_max_partition_share(plain_join_df)
        )


def test_find_hot_keys_does_not_limit_key_count(spark):
    df = spark.range(6_000_000).selectExpr("id", "id % 1200 AS key")
    with settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        hot_keys_df = find_hot_keys(sample_key_counts(df, "key", "id"), "key")
    assert hot_keys_df.count() == 1200


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name", ["catalog_prices", "sales_preview", "sales_vs_recommended"]
)
def test_building_a_plan_triggers_no_spark_jobs(spark, odd_dir, name):
    spark.sparkContext.setJobGroup(name, "building a plan")
    QUERIES[name](spark, odd_dir)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup(name)


def test_as_of_join_splits_hot_key_and_matches_correct_versions(spark, skewed):
    facts_df = skewed.where("key IS NOT NULL").selectExpr("*", "id % 97 AS at")
    version_starts = [10, 11, 60]
    versions_df = spark.range(900).selectExpr(
        "id AS key", "explode(array(10L, 11L, 60L)) AS since"
    )
    hot_keys_df = find_hot_keys(sample_key_counts(facts_df, "key", "id"), "key")
    assert values(hot_keys_df, "key") == [7]
    with settings(spark, NO_COALESCE_CONF):
        joined_df = as_of_join(
            facts_df, versions_df, "key", ("at", "since"), "id", hot_keys_df
        )
        assert get_max_partition_share(joined_df) < 0.33
    assert values(joined_df.select("fact.id", "version.since"), "id", "since") == [
        (fact.id, version_starts[bisect_right(version_starts, fact.at) - 1])
        for fact in facts_df.orderBy("id").collect()
        if fact.key < 900 and fact.at >= version_starts[0]
    ]


def test_row_numbers_are_gapless_across_partitions(spark):
    df = spark.range(5000).selectExpr("id * 7919 % 5000 AS value")
    with settings(spark, NO_COALESCE_CONF):
        numbered_df = number_rows(df, ["-value"], "number", after=100)
    assert get_max_partition_share(numbered_df) < 0.4
    assert values(numbered_df, "number", "value") == [
        (101 + n, 4999 - n) for n in range(5000)
    ]


def test_skewed_date_partition_is_written_by_multiple_tasks(
    spark, warehouse, as_if_large
):
    single_sale_df = make_df(spark, SALES, [make_sale(0)]).drop("ph_id")
    same_day_df = single_sale_df.selectExpr(
        "*", "explode(sequence(1L, 60000L)) AS ph_id"
    ).repartition(8)
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}):
        warehouse.table(SALES).append(same_day_df)
    assert len(list_data_files(warehouse, SALES)) >= 4


def test_small_feed_filters_products_with_broadcast_semi_join_before_shuffle(
    spark, warehouse, capsys
):
    products_df = (
        spark.range(120_000)
        .selectExpr("id", "string(id)", "id")
        .toDF(*PRODUCTS.columns)
    )
    warehouse.table(PRODUCTS).append(products_df)
    feed_df = materialise_to_parquet(
        make_df(
            spark,
            SALES_FEED,
            [make_feed_message(n, make_sale(n, n)) for n in (3, 200_000)],
        )
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        validated_df = validate_feed(feed_df, SALES, warehouse)
        plan_tree = get_query_plan(validated_df, capsys).split("\n\n")[0]
        assert values(validated_df, "ph_id", "reason") == [
            (3, None),
            (200_000, "unknown_product"),
        ]
    plan_above_scan = plan_tree[: plan_tree.index(".product ")].rpartition("Exchange")[
        2
    ]
    assert "BroadcastHashJoin LeftSemi" in plan_above_scan


@pytest.mark.parametrize("query", [pricing.catalog_prices, pricing.catalog_prices_glm])
def test_pricing_pushes_down_filters_prunes_columns_and_shuffles_twice(
    spark, odd_dir, capsys, query
):
    plan = get_query_plan(query(spark, odd_dir), capsys)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(sale_date,2024-04-28\)", plan
    )
    assert "store_location_id" not in plan
    assert parse_plan_operators(plan).count("Scan") == 2
    assert parse_plan_operators(plan).count("Exchange") == 2


def test_repricing_expression_is_not_duplicated_by_filter_pushdown(
    spark, odd_dir, capsys
):
    assert (
        get_query_plan(pricing.revenue_uplift(spark, odd_dir), capsys).count(
            "array_position("
        )
        == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "glm_penalty_search",
        "glm_split_stability",
        "price_method_comparison",
        "threshold_sweep",
        "window_length_sweep",
    ],
)
def test_sweep_adds_no_shuffle_and_stays_in_the_jvm(spark, odd_dir, capsys, name):
    plan = get_query_plan(QUERIES[name](spark, odd_dir), capsys)
    assert parse_plan_operators(plan).count("Exchange") == 2
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


def test_ranking_applies_window_group_limit_before_shuffle(spark, odd_dir, capsys):
    plan = get_query_plan(sales.weekly_top_products(spark, odd_dir), capsys)
    assert parse_plan_operators(plan).count("WindowGroupLimit") == 2


@pytest.mark.usefixtures("as_if_large")
def test_products_are_not_broadcast_above_threshold(spark, odd_dir, capsys):
    plan = get_query_plan(pricing.catalog_prices(spark, odd_dir), capsys)
    broadcasts = re.findall(r"BroadcastExchange\nInput \[\d+\]: (.*)", plan)
    assert {re.sub(r"#\d+L?", "", columns) for columns in broadcasts} == {
        "[product_id, is_hot]"
    }


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "test")
    second_path = new_scratch_path(spark, "test")
    assert first_path != second_path
    assert first_path.startswith(resolve_checkpoint_folder(spark))
    assert resolve_checkpoint_folder(spark) in spark.sparkContext.getCheckpointDir()


def test_missing_checkpoint_dir_raises_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        resolve_checkpoint_folder(spark)

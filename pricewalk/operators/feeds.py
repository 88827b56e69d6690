"""Validate and deduplicate incoming feeds, and detect changes against stored tables.

Each feed row is a message containing ``feed_id``, ``received_at`` and a full row of the target
table. A replayed message is an exact duplicate across all of these columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricewalk.config import DateRange
from pricewalk.functions.sql import case_when, literal
from pricewalk.functions.weeks import in_date_ranges
from pricewalk.operators.constraints import ACCEPTED, with_rejection_reason
from pricewalk.operators.frames import aggregate, first_per_key, last_per_key
from pricewalk.operators.joins import (
    join_dimension,
    split_by_keys,
    prefilter_stored_rows,
    semi_join_stored_rows,
)
from pricewalk.operators.numbering import number_rows
from pricewalk.sources.schemas import SALES, SALES_FEED, TableSpec
from pricewalk.sources.scratch import materialise_to_parquet
from pricewalk.sources.sizes import is_broadcastable
from pricewalk.sources.snapshot import TableSource

ARRIVAL_ORDER = ("received_at", "feed_id")


def validate_feed(
    feed: DataFrame, target: TableSpec, tables: TableSource, keep_replays: bool = False
) -> DataFrame:
    """Deduplicate messages and add the ``reason`` each violates the target's constraints, or null.

    ``keep_replays`` skips deduplication, saving a shuffle if the caller later deduplicates by key.
    """
    (key,) = target.key
    messages = feed if keep_replays else feed.distinct()
    return with_rejection_reason(
        messages, target.feed, tables, required=key, origin=feed
    )


def _deduplicate_new_sales(
    valid_messages: DataFrame, feed: DataFrame, tables: TableSource
) -> DataFrame:
    stored_ids = semi_join_stored_rows(
        tables.read(SALES).selectExpr("ph_id"), feed, "ph_id"
    )
    return first_per_key(valid_messages, ["ph_id"], ARRIVAL_ORDER).join(
        stored_ids, "ph_id", "left_anti"
    )


def select_new_sales(feed: DataFrame, tables: TableSource) -> DataFrame:
    """Return the messages to load: the earliest valid message for each sale not already stored."""
    valid_messages = validate_feed(feed, SALES, tables).filter(ACCEPTED).drop("reason")
    return _deduplicate_new_sales(valid_messages, feed, tables).selectExpr(
        *SALES_FEED.columns
    )


def union_late_sales(
    feed: DataFrame, tables: TableSource, date_range: DateRange
) -> DataFrame:
    """Union stored sales and the feed's new sales in a date range; flag the latter ``is_late``."""
    late_sales = materialise_to_parquet(
        select_new_sales(feed, tables).filter(in_date_ranges("sale_date", date_range))
    )
    stored_sales = tables.read_sales(date_range).selectExpr("*", "false AS is_late")
    return stored_sales.unionByName(
        late_sales.selectExpr(*SALES.columns, "true AS is_late")
    )


def judge_sales(validated: DataFrame, tables: TableSource) -> DataFrame:
    """Set a rejection ``reason`` on otherwise valid sales that are duplicates or already stored.

    ``validated`` is the materialised output of :func:`validate_feed`.
    """
    valid_messages = validated.filter(ACCEPTED).selectExpr("ph_id", *ARRIVAL_ORDER)
    new_sales = _deduplicate_new_sales(valid_messages, validated, tables).selectExpr(
        "ph_id", "feed_id AS winner"
    )
    duplicate_reason = case_when(
        {"already_stored": "winner IS NULL", "repeated_key": "winner != feed_id"}
    )
    return join_dimension(validated, new_sales, "ph_id", "feed_id", "left").selectExpr(
        *SALES_FEED.columns, f"coalesce(reason, {duplicate_reason}) AS reason"
    )


def to_feed_messages(sales: DataFrame) -> DataFrame:
    """Convert sales rows to feed messages; identical rows become replays of the same message."""
    return sales.selectExpr(
        f"xxhash64(to_json(struct({', '.join(SALES.columns)}))) AS feed_id",
        "CAST(NULL AS timestamp_ntz) AS received_at",
        *SALES.columns,
    )


def drop_stale_messages(
    messages: DataFrame, versions: DataFrame, key: str
) -> DataFrame:
    """Return the latest message for each key, unless ``versions`` records a newer one."""
    version_struct = f"struct({', '.join(ARRIVAL_ORDER)})"
    stored_versions = prefilter_stored_rows(versions, messages, key).selectExpr(
        key, f"{version_struct} AS merged"
    )
    latest = last_per_key(messages, [key], ARRIVAL_ORDER).join(
        stored_versions, key, "left"
    )
    return latest.filter(f"merged IS NULL OR merged <= {version_struct}").drop("merged")


def get_latest_versions(messages: DataFrame, target: TableSpec) -> DataFrame:
    """Return the latest message for each key, projected to the columns of ``target``."""
    return last_per_key(messages, target.key, ARRIVAL_ORDER).selectExpr(*target.columns)


def detect_changes(
    incoming: DataFrame, stored: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the rows that a merge would insert or update; null equals null and NaN equals NaN.

    Adds ``outcome`` and a ``previous`` struct holding the stored row being replaced. Rows with a
    key above the maximum stored key are always inserts and are not shuffled.
    """
    (key,) = spec.key
    row_struct = f"struct({', '.join(spec.columns)})"
    previous = prefilter_stored_rows(stored, incoming, key).selectExpr(
        key, f"{row_struct} AS previous"
    )
    if is_broadcastable(stored) or is_broadcastable(incoming):
        joined = incoming.join(previous, key, "left")
    else:
        max_key = literal(stored.selectExpr(f"max({key})").first()[0])
        in_range = incoming.filter(f"{key} <= {max_key}").join(previous, key, "left")
        out_of_range = incoming.filter(f"({key} <= {max_key}) IS NOT TRUE")
        joined = in_range.unionByName(out_of_range, allowMissingColumns=True)
    changed = joined.filter(f"previous IS DISTINCT FROM {row_struct}")
    return changed.selectExpr(
        "*", "IF(previous IS NULL, 'inserted', 'updated') AS outcome"
    )


def with_merge_outcomes(
    merged: DataFrame, changes: DataFrame, spec: TableSpec
) -> DataFrame:
    """Label each row of a merged table as ``inserted``, ``updated`` or ``kept``.

    Only rows whose keys may appear in the materialised ``changes`` are shuffled.
    """
    outcomes = changes.selectExpr(*spec.key, "outcome")
    candidates, unchanged = split_by_keys(merged, changes, spec.key)
    labelled = candidates.join(outcomes, list(spec.key), "left")
    return labelled.unionByName(unchanged, allowMissingColumns=True).selectExpr(
        *spec.columns, "coalesce(outcome, 'kept') AS outcome"
    )


def assign_missing_ids(feed: DataFrame, sales: DataFrame) -> DataFrame:
    """Return messages that lack a ``ph_id``, with new ids above all stored and incoming ids."""
    existing_ids = sales.selectExpr("ph_id").union(feed.selectExpr("ph_id"))
    max_id = existing_ids.selectExpr("coalesce(max(ph_id), 0)").first()[0]
    without_id = feed.filter("ph_id IS NULL").drop("ph_id").distinct()
    return number_rows(without_id, ARRIVAL_ORDER, "ph_id", max_id).selectExpr(
        *SALES_FEED.columns
    )


def summarise_load_delays(sales: DataFrame, loads: DataFrame) -> DataFrame:
    """Count sales by ``delay_days``, the lag from sale date to load date (null if unknown).

    ``loaded_share`` is the cumulative share of sales with a known delay, so it shows how long to
    wait for late-arriving data. A negative delay means a point-of-sale clock was running ahead.
    """
    delay_expr = "datediff(date(loaded_at), sale_date) AS delay_days"
    counts = aggregate(
        sales.join(loads, "ph_id", "left"), [delay_expr], "count(*) AS n_sales"
    )
    partition_by = "PARTITION BY delay_days IS NULL"
    cumulative_share = f"sum(n_sales) OVER ({partition_by} ORDER BY delay_days) / sum(n_sales) OVER ({partition_by})"
    return counts.selectExpr(
        "*", f"IF(delay_days IS NULL, NULL, {cumulative_share}) AS loaded_share"
    )

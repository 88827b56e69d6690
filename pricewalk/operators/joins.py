"""Skew-tolerant joins for data in which one key accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, greatest, lit

from pricewalk.functions.sql import literal, is_in
from pricewalk.operators.frames import aggregate
from pricewalk.sources.sizes import is_broadcastable, get_shuffle_partitions

# Hot key detection samples one in this many rows. The sample only affects how rows are
# partitioned; an undetected hot key is still joined in full.
_SAMPLE_MODULUS = 100
_MIN_SAMPLE_ROWS = 10
_HOT_KEY_TASK_FRACTION = 0.25

# With too few salts, several would hash to the same partition while others received none.
_MIN_SALTS = 256

_ROWS_PER_AGG_TASK = 500_000

# The Bloom filter is capped at 8 MB. Beyond that, more keys only raise the false positive rate.
_BLOOM_KEYS_PER_WORD = 4
_MAX_BLOOM_WORDS = 1 << 20


def sample_key_counts(df: DataFrame, key: str, row_id: str) -> DataFrame:
    """Count the rows per key in a small sample, as ``n_probed``.

    Sampling is hash-based, so the counts are deterministic and independent of partitioning.
    """
    is_sampled = (
        f"{key} IS NOT NULL AND pmod(xxhash64({key}, {row_id}), {_SAMPLE_MODULUS}) = 0"
    )
    return aggregate(df.filter(is_sampled), [key], "count(*) AS n_probed")


def find_hot_keys(key_counts: DataFrame, key: str) -> DataFrame:
    """Return keys from :func:`sample_key_counts` that would fill at least a quarter of a partition.

    There can be at most four per shuffle partition, so they are safe to broadcast.
    """
    rows_per_task = key_counts.selectExpr(
        f"sum(n_probed) / {get_shuffle_partitions(key_counts)}"
    ).scalar()
    threshold = greatest(_HOT_KEY_TASK_FRACTION * rows_per_task, lit(_MIN_SAMPLE_ROWS))
    return key_counts.filter(col("n_probed") >= threshold).select(key)


def sum_by_key(df: DataFrame, key: str) -> DataFrame:
    """Sum the non-key columns of materialised rows per non-null key, limiting the keys per task.

    Map-side aggregation would hold every key of an input split in memory, so only hot keys are
    pre-aggregated. The partition count is based on the row count, because keys compress too well
    for their size in bytes to be a useful estimate.
    """
    sum_exprs = [f"sum({column}) AS {column}" for column in df.columns if column != key]
    hot = find_hot_keys(
        sample_key_counts(df, key, "monotonically_increasing_id()"), key
    )
    is_hot = col(key).isin([row[0] for row in hot.collect()])
    partial_sums = df.filter(~is_hot).unionByName(
        aggregate(df.filter(is_hot), [key], *sum_exprs)
    )
    n_partitions = max(get_shuffle_partitions(df), df.count() // _ROWS_PER_AGG_TASK)
    return aggregate(partial_sums.repartition(n_partitions, key), [key], *sum_exprs)


def _salt_join_inputs(
    facts: DataFrame, dimension: DataFrame, key: str, row_id: str, hot: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt fact rows with hot or null keys, and replicate hot dimension rows for every salt."""
    n_salts = max(get_shuffle_partitions(facts), _MIN_SALTS)
    hot_flags = broadcast(hot.selectExpr(key, "true AS is_hot"))

    def with_salt(df: DataFrame, salt: str) -> DataFrame:
        return (
            df.join(hot_flags, key, "left")
            .selectExpr("*", f"{salt} AS salt")
            .drop("is_hot")
        )

    fact_salt = (
        f"IF(is_hot OR {key} IS NULL, int(pmod(xxhash64({row_id}), {n_salts})), 0)"
    )
    dimension_salt = f"explode(IF(is_hot, sequence(0, {n_salts - 1}), array(0)))"
    return with_salt(facts, fact_salt), with_salt(dimension, dimension_salt)


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    row_id: str,
    how: str = "inner",
    origin: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a dimension of any size that has one row per key.

    If either side is within the broadcast threshold, Spark picks the join strategy. Otherwise both
    sides are shuffled, and hot keys are salted across all partitions. Hot key detection is part of
    the lazy plan, so nothing runs before an action.

    Args:
        facts: Rows that may contain duplicate keys.
        dimension: Rows with unique keys.
        key: Join key column, present on both sides.
        row_id: Expression that varies among fact rows with the same key. Its hash gives a
            deterministic salt, so a row goes to the same partition when a stage is retried.
        how: ``inner`` or ``left``.
        origin: DataFrame with the same keys as ``facts`` but cheaper to read, such as its source.
    """
    origin = facts if origin is None else origin
    if is_broadcastable(dimension) or is_broadcastable(origin):
        return facts.join(dimension, key, how)
    hot = find_hot_keys(sample_key_counts(origin, key, row_id), key)
    facts, dimension = _salt_join_inputs(facts, dimension, key, row_id, hot)
    return facts.join(dimension, [key, "salt"], how).drop("salt")


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    times: tuple[str, str],
    row_id: str,
    hot: DataFrame,
) -> DataFrame:
    """Join each fact to its key's latest version at or before its time, dropping unmatched facts.

    Both sides are unioned and sorted by time per key, and the latest version is forward-filled, so
    each fact matches at most one version. Keys in ``hot`` are salted across all partitions.

    Args:
        facts: Rows with a non-null key and time.
        versions: Rows with a non-null key and time, unique on that pair.
        key: Join key column, present on both sides.
        times: Time columns of ``facts`` and ``versions``, in that order.
        row_id: Expression that varies among fact rows with the same key.
        hot: Keys returned by :func:`find_hot_keys`.

    Returns:
        ``key`` and the other columns of the two sides as the structs ``fact`` and ``version``.
    """
    fact_struct, version_struct = (
        f"struct({', '.join(column for column in side.columns if column != key)})"
        for side in (facts, versions)
    )
    facts, versions = _salt_join_inputs(facts, versions, key, row_id, hot)
    fact_events = facts.selectExpr(
        key, "salt", f"{times[0]} AS moment", f"{fact_struct} AS fact"
    )
    version_events = versions.selectExpr(
        key, "salt", f"{times[1]} AS moment", f"{version_struct} AS opens"
    )
    timeline = fact_events.unionByName(version_events, allowMissingColumns=True)
    latest_version = (
        f"last(opens, true) OVER (PARTITION BY {key}, salt ORDER BY moment, opens IS NULL"
        " ROWS UNBOUNDED PRECEDING)"
    )
    joined = timeline.selectExpr(key, "fact", f"{latest_version} AS version")
    return joined.filter("fact IS NOT NULL AND version IS NOT NULL")


def split_by_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``lookup`` and rows that cannot.

    If the keys are too large to broadcast, a Bloom filter is used instead, so the first result may
    contain false positives. ``lookup`` is read more than once and should be materialised.
    """
    if is_broadcastable(lookup.select(*keys)):
        key_filter = lookup.select(*keys)
        join_on = list(keys)
    else:
        n_words = min(lookup.count() // _BLOOM_KEYS_PER_WORD + 1, _MAX_BLOOM_WORDS)
        key_hash = f"xxhash64({', '.join(keys)})"
        word_index = f"pmod(shiftright({key_hash}, 12), {n_words})"
        first_bit, second_bit = (
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (0, 6)
        )
        mask = f"({first_bit} | {second_bit})"
        cast_keys = lookup.select(
            *(col(key).try_cast(df.schema[key].dataType) for key in keys)
        )
        key_filter = aggregate(
            cast_keys,
            [f"{word_index} AS filter_word"],
            f"bit_or({mask}) AS filter_bits",
        )
        join_on = expr(
            f"filter_word = {word_index} AND (filter_bits & {mask}) = {mask}"
        )
    key_filter = broadcast(key_filter)
    return df.join(key_filter, join_on, "left_semi"), df.join(
        key_filter, join_on, "left_anti"
    )


def prefilter_by_keys(df: DataFrame, lookup: DataFrame, *keys: str) -> DataFrame:
    """Return the candidate matches from :func:`split_by_keys` to reduce a later join's shuffle."""
    return split_by_keys(df, lookup, keys)[0]


def select_smaller_side_per_value(
    left: DataFrame, right: DataFrame, column: str
) -> DataFrame:
    """Return a small set of rows that includes every key present on both sides.

    ``column`` must be a low-cardinality column of the key. For each of its values, rows are taken
    from the side that has fewer. If ``right`` is broadcastable, it is returned unchanged.
    """
    if is_broadcastable(right):
        return right
    left_counts, right_counts = (
        dict(side.groupBy(column).count().collect()) for side in (left, right)
    )
    common_values = left_counts.keys() & right_counts.keys()
    smaller_on_left = {
        value for value in common_values if left_counts[value] < right_counts[value]
    }
    return left.filter(is_in(column, smaller_on_left)).unionByName(
        right.filter(is_in(column, common_values - smaller_on_left))
    )


def prefilter_stored_rows(
    stored: DataFrame, incoming: DataFrame, key: str
) -> DataFrame:
    """Prefilter stored rows, without shuffling them, for a join to ``incoming`` on a serial key.

    Serial ids increase over time, so filtering on the incoming id range lets Parquet skip most of a
    large table. New ids lie above the stored range and are excluded so they do not saturate the
    Bloom filter. That filter is only built if there are fewer keys than stored rows to prune.
    """
    if is_broadcastable(stored):
        return stored
    keys = incoming.select(key)
    bound_exprs = (f"min({key})", f"max({key})")

    def filter_key_range(df: DataFrame, low: int | None, high: int | None) -> DataFrame:
        return df.filter(f"{key} >= {literal(low)} AND {key} <= {literal(high)}")

    stored = filter_key_range(stored, *keys.selectExpr(*bound_exprs).first())
    if not is_broadcastable(keys):
        n_stored, low, high = stored.selectExpr("count(*)", *bound_exprs).first()
        if not n_stored:
            return stored.limit(0)
        keys = filter_key_range(keys, low, high)
        if keys.count() >= n_stored:
            return stored
    return prefilter_by_keys(stored, keys, key)


def semi_join_stored_rows(
    stored: DataFrame, incoming: DataFrame, key: str
) -> DataFrame:
    """Return the stored rows whose serial key also appears in ``incoming``.

    Unlike an outer or anti join, a semi-join can broadcast a small incoming batch. For a large one,
    only the stored rows that pass :func:`prefilter_stored_rows` are shuffled.
    """
    keys = incoming.selectExpr(key).distinct()
    return prefilter_stored_rows(stored, incoming, key).join(keys, key, "left_semi")

"""Resampling sources to target mixture weights by entropy balancing (Hainmueller, 2012).

Each source must reach its target word count, and each of its power-of-two size buckets (``band``)
must keep its share of those words. Without the buckets, a source would be downsampled by dropping
its long documents. The sampling rates that meet these constraints with the lowest relative entropy
from sampling every document once are ``min(max_copies, exp(tilt * size))``, with one exponential
tilt parameter per source and size bucket. The tilts minimise a convex dual, whose gradient and
curvature Spark aggregates at each Newton step. The rates are then rounded to integer copy counts.

All steps use DataFrame expressions, and even the per-source table stays distributed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pricewalk.functions.sql import array, let, literal, struct
from pricewalk.llm.expressions import WORD_COUNT, uniform
from pricewalk.operators.frames import aggregate
from pricewalk.operators.joins import join_dimension
from pricewalk.operators.numbering import number_rows
from pricewalk.sources.scratch import materialise_to_parquet

# Build a non-null join key that treats a null source as a distinct source.
_SOURCE_KEY = "coalesce(concat('=', source), '') AS source_key"
_DOC_SIZE_COLUMNS = ("doc_id", _SOURCE_KEY, f"{WORD_COUNT} AS size")
_SIZE_BUCKET = "length(bin(size))"

_TOLERANCE = 1e-5
_MAX_NEWTON_STEPS = 100
_SAMPLING_BUCKETS_PER_SOURCE = 4096
_HEAVY_BUCKET_FRACTION = 0.01


@dataclass(frozen=True)
class MixConfig:
    """Sampling settings for mixing sources.

    Attributes:
        budget: Target word count of the mix, as a multiple of the total input word count.
        max_copies: Maximum number of copies of a document, and therefore of a source.
        seed: Seed for randomised rounding. The same seed and documents produce the same mix.
    """

    budget: float = 1.0
    max_copies: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_copies < 1:
            raise ValueError(
                "budget must not be negative, and max_copies must be at least 1"
            )


def assign_round_robin_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources in code point order, nulls last."""
    ranked = number_rows(
        docs.select("source").distinct(), ["source IS NULL", "source"], "rank", -1
    )
    weights = array(literal(float(weight)) for weight in cycle)
    return ranked.selectExpr("source", f"{weights}[rank % {len(cycle)}] AS weight")


def plan_mix(docs: DataFrame, weights: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many copies of each row of ``docs`` to include in the mix.

    The budget is allocated to sources by weight. Each target is capped at ``max_copies`` times the
    source's size, and the excess is redistributed to the other sources. Null is treated as its own
    source. Sources without a positive weight and texts without words get zero copies. Duplicate
    rows are each counted and get the same number of copies. Rows with a null id are sampled by a
    hash of their source and size.

    Args:
        docs: ``doc_id``, ``source`` and ``text``.
        weights: ``source`` and ``weight``. Multiple weights for the same source are summed.
        config: The word budget, copy limit and seed.

    Returns:
        ``doc_id``, ``size`` in words, the source's ``source_size`` and ``target``, the balanced
        sampling ``rate``, and ``copies``, the rate rounded up or down. Empty input returns no rows.
    """
    doc_sizes = materialise_to_parquet(docs.selectExpr(*_DOC_SIZE_COLUMNS))
    plan = _with_copy_counts(
        doc_sizes, _plan_sources(doc_sizes, weights, config), doc_sizes, config
    )
    return plan.select("doc_id", "size", "source_size", "target", "rate", "copies")


def mix(docs: DataFrame, weights: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row of ``docs`` unchanged, replicated by its copy count from :func:`plan_mix`."""
    doc_sizes = materialise_to_parquet(docs.selectExpr(*_DOC_SIZE_COLUMNS))
    nested_docs = docs.selectExpr("struct(*) AS document", *_DOC_SIZE_COLUMNS)
    plan = _with_copy_counts(
        nested_docs, _plan_sources(doc_sizes, weights, config), doc_sizes, config
    )
    return plan.selectExpr("document", "explode(array_repeat(0, copies))").select(
        "document.*"
    )


def _plan_sources(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Return one row per source with the parameters needed to compute its documents' copy counts."""
    # Within a source, rates depend only on size, so even a skewed source reduces to one row per size.
    group_keys = ["source_key", f"{_SIZE_BUCKET} AS band", "size"]
    histogram = materialise_to_parquet(
        aggregate(doc_sizes, group_keys, "sum(size) AS words")
    )
    source_sizes = aggregate(histogram, ["source_key"], "sum(words) AS source_size")
    valid_weights = weights.filter("weight > 0 AND weight < double('Infinity')")
    source_weights = aggregate(
        valid_weights, [_SOURCE_KEY], "double(sum(weight)) AS weight"
    )
    sources = materialise_to_parquet(
        source_sizes.join(source_weights, "source_key", "left").fillna(0.0, "weight")
    )
    targets = sources.selectExpr(
        "source_key",
        "source_size",
        f"least({config.max_copies}D * source_size, {_solve_words_per_weight(sources, config)} * weight)"
        " AS target",
    )
    size_buckets = aggregate(
        histogram, ["source_key", "band"], "sum(words) AS band_size"
    )
    bucket_targets = size_buckets.join(targets, "source_key").selectExpr(
        *size_buckets.columns,
        "band_size * (target / greatest(source_size, 1)) AS target",
    )
    tilts = aggregate(
        _solve_tilts(histogram, bucket_targets, config.max_copies),
        ["source_key"],
        "map_from_entries(collect_list(struct(band, tilt))) AS tilts",
    )
    return _select_sampling_buckets(
        doc_sizes, materialise_to_parquet(targets.join(tilts, "source_key")), config
    )


def _solve_words_per_weight(sources: DataFrame, config: MixConfig) -> str:
    """Find the words per unit weight by water-filling, so uncapped sources absorb the excess budget."""
    words_per_weight, n_capped = 0.0, None
    while True:
        is_capped = (
            f"{config.max_copies} * source_size <= {literal(words_per_weight)} * weight"
        )
        totals = sources.selectExpr(
            f"count_if({is_capped}) AS n_capped",
            "sum(source_size) AS words",
            f"sum(IF({is_capped}, source_size, 0)) AS capped_words",
            f"sum(IF({is_capped}, 0, weight)) AS free_weight",
        ).first()
        if totals.n_capped == n_capped or not totals.free_weight:
            return literal(words_per_weight)
        remaining_words = (
            config.budget * totals.words - config.max_copies * totals.capped_words
        )
        words_per_weight = max(words_per_weight, remaining_words / totals.free_weight)
        n_capped = totals.n_capped


def _sampling_rate(max_copies: int) -> str:
    return f"IF(size = 0, 0D, least({max_copies}D, exp(tilt * size)))"


def _solve_tilts(
    histogram: DataFrame, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Solve the dual for all size buckets of all sources at once, and return each bucket's ``tilt``.

    The buckets are disjoint, so the Hessian is diagonal. The cap makes the gradient non-smooth,
    so the solver falls back to bisection when a Newton step would leave the bracketing interval.
    """
    bucket_keys = ["source_key", "band"]
    infinity = literal(float("inf"))
    state = materialise_to_parquet(
        targets.selectExpr(
            "*",
            f"CASE WHEN target = 0 THEN -{infinity}"
            f" WHEN target >= {max_copies}D * band_size THEN {infinity} ELSE 0D END AS tilt",
            f"-{infinity} AS low",
            f"{infinity} AS high",
        )
    )
    for _ in range(_MAX_NEWTON_STEPS):
        with_rates = histogram.join(state, bucket_keys).selectExpr(
            "*", f"{_sampling_rate(max_copies)} AS rate"
        )
        derivatives = aggregate(
            with_rates,
            [*bucket_keys, "target", "tilt", "low", "high"],
            "sum(words * rate) - target AS gradient",
            f"sum(IF(exp(tilt * size) <= {max_copies}, words * rate * size, 0)) AS curvature",
        )
        bracketed = derivatives.withColumns(
            {
                "low": expr("IF(gradient < 0, tilt, low)"),
                "high": expr("IF(gradient > 0, tilt, high)"),
                # Round to single precision to mask summation order, so reruns take the same steps.
                "newton": expr("double(float(tilt - try_divide(gradient, curvature)))"),
                "is_met": expr(f"abs(gradient) <= {literal(_TOLERANCE)} * target"),
            }
        )
        next_tilt = "IF(newton > low AND newton < high, newton, (low + high) / 2)"
        state = materialise_to_parquet(
            bracketed.withColumn("tilt", expr(f"IF(is_met, tilt, {next_tilt})"))
        )
        if state.filter("NOT is_met").isEmpty():
            return state.select(*bucket_keys, "tilt")
    raise RuntimeError(
        f"the rates did not balance within {_MAX_NEWTON_STEPS} Newton steps"
    )


def _with_sampling_buckets(
    docs: DataFrame, sources: DataFrame, doc_sizes: DataFrame, config: MixConfig
) -> DataFrame:
    """Add each document's ``rate`` and the sampling bucket (``lot``) that decides its extra copy.

    The bucket is null for integer rates. Buckets follow Pareto order sampling (Rosén, 1997): they
    are ordered by the odds ratio of a uniform draw to the fractional rate, so selecting a source's
    first buckets samples each document at approximately its rate. The first half of the buckets
    contains exactly the documents whose draw is below their fractional rate.
    """
    joined = join_dimension(docs, sources, "source_key", "doc_id", origin=doc_sizes)
    with_tilts = joined.selectExpr("*", f"tilts[{_SIZE_BUCKET}] AS tilt").drop("tilts")
    with_rates = with_tilts.selectExpr(
        "*", f"{_sampling_rate(config.max_copies)} AS rate"
    )
    bucket_expr = let(
        f"IF(part > 0, int({_SAMPLING_BUCKETS_PER_SOURCE} * against / (against + part * (1 - draw))), NULL)",
        part="rate - floor(rate)",
        draw=uniform(f"{config.seed}L", "bigint(doc_id)", "source_key", "size"),
        against="draw * (1 - part)",
    )
    return with_rates.selectExpr("*", f"{bucket_expr} AS lot")


def _select_sampling_buckets(
    doc_sizes: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Select each source's sampling buckets: those below ``cut`` except ``skipped``, plus ``fillers``.

    The few heavy buckets are decided first, each by its own draw, so that light buckets can offset
    their sampling error. A light bucket is selected if it fits the remaining budget. Any bucket is
    selected if skipping it would leave the source further from its target even with all later
    buckets. Each source therefore misses its target by less than one bucket's word count.
    """
    buckets = aggregate(
        _with_sampling_buckets(doc_sizes, sources, doc_sizes, config),
        ["source_key", "lot"],
        "sum(floor(rate) * size) AS certain",
        "sum(size) AS words",
    )
    buckets_by_source = aggregate(
        buckets,
        ["source_key"],
        "sum(certain) AS certain",
        "sum(IF(lot IS NULL, 0, words)) AS offered",
        "collect_list(struct(lot, words)) FILTER (WHERE lot IS NOT NULL) AS lots",
    )
    sort_key = (
        f"IF(each.words > {_HEAVY_BUCKET_FRACTION}D * offered, -each.words, 0) AS turn"
    )
    sorted_buckets = (
        f"sort_array(transform(lots, each -> struct({sort_key}, each.lot, each.words)))"
    )
    initial_state = struct(
        lacking="target - certain",
        offered="offered",
        cut="int(NULL)",
        skipped="array(-1)",
        fillers="array(-1)",
    )
    next_state = let(
        struct(
            lacking="s.lacking - IF(takes, next.words, 0)",
            offered="later",
            cut="IF(takes OR heavy, s.cut, coalesce(s.cut, next.lot))",
            skipped="IF(heavy AND NOT takes, array_append(s.skipped, next.lot), s.skipped)",
            fillers="IF(fills, array_append(s.fillers, next.lot), s.fillers)",
        ),
        heavy="next.turn < 0",
        later="s.offered - next.words",
        wanted=f"next.words <= s.lacking AND (NOT heavy OR next.lot < {_SAMPLING_BUCKETS_PER_SOURCE // 2})",
        takes="wanted OR greatest(0, next.words - s.lacking) < s.lacking - later",
        fills="takes AND (heavy OR s.cut IS NOT NULL)",
    )
    selected = sources.join(buckets_by_source, "source_key").selectExpr(
        *sources.columns,
        f"aggregate({sorted_buckets}, {initial_state}, (s, next) -> {next_state}) AS choice",
    )
    cutoff = f"coalesce(choice.cut, {_SAMPLING_BUCKETS_PER_SOURCE + 1}) AS cut"
    return materialise_to_parquet(
        selected.selectExpr(
            *sources.columns, cutoff, "choice.skipped", "choice.fillers"
        )
    )


def _with_copy_counts(
    docs: DataFrame, sources: DataFrame, doc_sizes: DataFrame, config: MixConfig
) -> DataFrame:
    has_extra_copy = "(lot < cut AND NOT array_contains(skipped, lot)) OR array_contains(fillers, lot)"
    return _with_sampling_buckets(docs, sources, doc_sizes, config).selectExpr(
        "*", f"int(floor(rate)) + IF({has_extra_copy}, 1, 0) AS copies"
    )

"""Candidate curves, price paths and final prices derived from fitted lines.

Each operator transforms the output of :func:`pricewalk.operators.fitting.fit_lines` row by row,
so none of them requires a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from pricewalk.config import PricingConfig
from pricewalk.functions import curves
from pricewalk.functions.numeric import evenly_spaced
from pricewalk.functions.schedule import phase_bounds
from pricewalk.functions.sql import array, literal, struct
from pricewalk.functions.walk import (
    RepricingPolicy,
    all_states,
    final_state,
    demand_change_policy,
)
from pricewalk.operators.demand import PRODUCT_KEYS
from pricewalk.operators.fitting import IS_FITTED
from pricewalk.operators.frames import unpack_struct

# Price points per charted curve, and the margin on each side in multiples of the observed range.
CHART_POINTS = 100
CHART_MARGIN = 3


def with_final_price(fits: DataFrame, config: PricingConfig) -> DataFrame:
    """Simulate repricing and add each series' final state, or nulls if it has no priced curve.

    ``price`` is in effect on the last day, under curve ``h``. A trigger on that day only changes
    ``next_price``. Prices are never clamped: ``is_valid`` indicates whether one can be charged.
    """
    simulated = unpack_struct(
        fits, struct(final=final_state(demand_change_policy(config.threshold), config))
    )
    return simulated.selectExpr(
        *fits.columns,
        "final.held.h AS h",
        "final.held.p_opt AS price",
        "final.next.p_opt AS next_price",
        f"{curves.is_valid('final.held')} AS is_valid",
    )


def compute_price_paths(
    fits: DataFrame,
    config: PricingConfig,
    policy: RepricingPolicy,
    keys: Sequence[str] = PRODUCT_KEYS,
) -> DataFrame:
    """Simulate repricing and return one row per series and usable day, with the price in effect."""
    steps = explode_path_steps(fits, all_states(policy, config), keys)
    return steps.drop("observed_price", "slope", "intercept")


def explode_path_steps(
    series: DataFrame, states_expr: str, keys: Sequence[str] = PRODUCT_KEYS
) -> DataFrame:
    """Explode ``days`` into rows with the observed values and the curve and price in effect."""
    steps = series.selectExpr(*keys, f"inline(arrays_zip(days, {states_expr}))")
    return steps.toDF(*keys, "day", "state").selectExpr(
        *keys,
        "day.sale_date",
        "state.t",
        "day.price AS observed_price",
        "day.demand",
        "state.held.h",
        "state.held.slope",
        "state.held.intercept",
        "state.held.p_opt AS price",
        "state.n = 0 AS triggered",
        "state.next.p_opt AS next_price",
    )


def summarise_price_paths(
    fits: DataFrame,
    config: PricingConfig,
    policies: Mapping[str, RepricingPolicy],
    keys: Sequence[str] = PRODUCT_KEYS,
) -> DataFrame:
    """Simulate each series under each named policy and summarise its price changes and range."""
    simulations = array(
        struct(policy=literal(name), states=all_states(policy, config))
        for name, policy in policies.items()
    )
    curve_changed = "IF(t = 0, false, s.held.h != states[t - 1].held.h)"
    return (
        fits.selectExpr(*keys, f"inline({simulations})")
        .filter("states IS NOT NULL")
        .selectExpr(
            *keys,
            "policy",
            "size(states) AS n_days",
            "size(filter(states, s -> s.n = 0)) AS n_triggers",
            f"size(filter(states, (s, t) -> {curve_changed})) AS n_switches",
            f"size(filter(states, s -> NOT {curves.is_valid('s.held')})) AS n_invalid_days",
            "array_min(states.held.p_opt) AS min_price",
            "array_max(states.held.p_opt) AS max_price",
            "element_at(states, -1).held.p_opt AS price",
            f"{curves.is_valid('element_at(states, -1).held')} AS is_valid",
        )
    )


def build_curve_grid(
    fits: DataFrame, config: PricingConfig, keys: Sequence[str] = PRODUCT_KEYS
) -> DataFrame:
    """Return one row per fitted series and candidate curve."""
    return fits.filter(IS_FITTED).selectExpr(
        *keys, f"inline({curves.candidate_curves(config)})"
    )


def tabulate_curves(
    fits: DataFrame, config: PricingConfig, keys: Sequence[str] = PRODUCT_KEYS
) -> DataFrame:
    """Evaluate each candidate curve over a wide price grid and at its optimal price."""
    margin = f"{CHART_MARGIN} * (usable.max_x - usable.min_x)"
    bound_exprs = (
        f"usable.min_x - {margin} AS lowest",
        f"usable.max_x + {margin} AS highest",
    )
    price = evenly_spaced("lowest", "highest", "point_no", CHART_POINTS)
    return (
        build_curve_grid(
            fits.selectExpr("*", *bound_exprs), config, [*keys, "lowest", "highest"]
        )
        .selectExpr("*", f"explode(sequence(0, {CHART_POINTS - 1})) AS point_no")
        .selectExpr(
            *keys,
            "h",
            "point_no",
            f"{price} AS price",
            f"{curves.demand_at(price)} AS demand",
            "p_opt",
            f"{curves.demand_at('p_opt')} AS demand_at_opt",
        )
    )


def select_best_curve_per_day(
    fits: DataFrame, config: PricingConfig, keys: Sequence[str] = PRODUCT_KEYS
) -> DataFrame:
    """For each usable day, return the curve that best predicts demand at the observed price."""
    days = (
        unpack_struct(
            fits.filter(IS_FITTED), struct(curves=curves.priced_curves(config))
        )
        .filter("size(curves) > 0")
        .selectExpr(*keys, "curves", "inline(days)")
    )
    return unpack_struct(
        days, curves.nearest_curve("curves", "price", "demand")
    ).selectExpr(
        *keys,
        "sale_date",
        "h",
        f"abs(demand - {curves.demand_at('price')}) AS abs_error",
        "p_opt",
    )


def build_change_schedules(
    series: DataFrame, config: PricingConfig, keys: Sequence[str] = PRODUCT_KEYS
) -> DataFrame:
    """Return the first step and length of each phase, for rows with a positive ``n_days``."""
    with_bounds = unpack_struct(
        series.filter("n_days > 0"), struct(bounds=phase_bounds("n_days", config))
    )
    phases = with_bounds.selectExpr(
        "*", f"explode(sequence(0, {config.phases - 1})) AS phase"
    )
    n_steps = "bounds[phase + 1] - bounds[phase] AS n_steps"
    return phases.selectExpr(*keys, "phase", "bounds[phase] AS first_step", n_steps)

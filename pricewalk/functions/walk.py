"""The repricing walk: a stateful, day-by-day simulation for one product.

Whether a day triggers repricing, and which curve is selected, depends on all earlier triggers.
Window functions cannot express this, so the walk is a fold over the row's ``days`` array, which
holds at most one entry per date in the sales window. The state after each day has these fields:

- ``t``: the zero-based day index.
- ``held`` and ``next``: the active curve during the day and after it.
- ``anchor``: the baseline demand from the latest trigger, initially the demand on day 0.
- ``total`` and ``n``: total demand and day count since the latest trigger, reset to 0 on a trigger.
"""

from __future__ import annotations

from dataclasses import dataclass

from pricewalk.config import PricingConfig
from pricewalk.functions.curves import nearest_curve, priced_curves
from pricewalk.functions.schedule import phase_bounds
from pricewalk.functions.sql import let, literal, struct


@dataclass(frozen=True)
class RepricingPolicy:
    """A rule that determines when to reprice.

    ``trigger`` is a SQL predicate over ``day``, the ``state`` before that day, and ``setting``,
    which is evaluated once per product.
    """

    trigger: str
    setting: str


def demand_change_policy(threshold: float | str) -> RepricingPolicy:
    """Reprice when demand and anchor differ by more than a relative threshold, number or column."""
    threshold_expr = (
        threshold if isinstance(threshold, str) else literal(float(threshold))
    )
    return RepricingPolicy(
        "abs(state.anchor / day.demand - 1) > setting", threshold_expr
    )


def schedule_policy(config: PricingConfig) -> RepricingPolicy:
    """Reprice whenever the next step starts a new phase."""
    return RepricingPolicy(
        "array_contains(setting, state.t + 2)", phase_bounds("size(days)", config)
    )


_INITIAL_STATE = struct(
    t="-1",
    held="curves[0]",
    next="curves[0]",
    anchor="days[0].demand",
    total="0D",
    n="0",
)


def _next_state(policy: RepricingPolicy) -> str:
    base_fields = {"t": "state.t + 1", "held": "state.next"}
    total = "state.total + day.demand"
    n = "state.n + 1"
    best_curve = nearest_curve("curves", "state.next.p_opt", f"({total}) / ({n})")
    repriced = struct(
        **base_fields, next=best_curve, anchor="day.demand", total="0D", n="0"
    )
    not_repriced = struct(
        **base_fields, next="state.next", anchor="state.anchor", total=total, n=n
    )
    return f"IF({policy.trigger}, {repriced}, {not_repriced})"


def _fold_priced_curves(
    fold: str, policy: RepricingPolicy, config: PricingConfig
) -> str:
    bound_fold = let(
        f"IF(size(curves) > 0, {fold}, NULL)",
        curves=priced_curves(config),
        setting=policy.setting,
    )
    return f"IF(slope IS NULL, NULL, {bound_fold})"


def final_state(policy: RepricingPolicy, config: PricingConfig) -> str:
    """Return the state after the last day, or null if no curve has an optimal price."""
    fold = f"aggregate(days, {_INITIAL_STATE}, (state, day) -> {_next_state(policy)})"
    return _fold_priced_curves(fold, policy, config)


def _accumulate_states(policy: RepricingPolicy, initial_state: str) -> str:
    next_state = let(_next_state(policy), state="element_at(states, -1)")
    return (
        f"aggregate(days, array({initial_state}), (states, day) -> concat(states, array({next_state})),"
        " states -> slice(states, 2, size(days)))"
    )


def all_states(policy: RepricingPolicy, config: PricingConfig) -> str:
    """Return the state after each day, or null if no curve has an optimal price."""
    return _fold_priced_curves(
        _accumulate_states(policy, _INITIAL_STATE), policy, config
    )


def resumed_states(policy: RepricingPolicy, saved_state: str) -> str:
    """Return the state after each day, resuming from ``saved_state`` with the row's ``curves``.

    If ``saved_state`` is null, the walk starts from the initial state.
    """
    return let(
        _accumulate_states(policy, f"coalesce({saved_state}, {_INITIAL_STATE})"),
        setting=policy.setting,
    )

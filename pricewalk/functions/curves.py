"""Candidate demand curves: structs of an index ``h``, slope, intercept and optimal price."""

from pricewalk.config import PricingConfig
from pricewalk.functions.numeric import snap_to_zero, evenly_spaced
from pricewalk.functions.sql import array, let, struct

# Errors within this tolerance are tied, so summation order cannot affect curve selection.
TIE_TOLERANCE = 1e-6


def demand_at(price: str, curve: str | None = None) -> str:
    """Predict demand at ``price`` from a curve struct, or from the row's coefficient columns."""
    prefix = f"{curve}." if curve else ""
    return f"({prefix}intercept + {prefix}slope * {price})"


def optimal_price(slope: str, intercept: str) -> str:
    """Return the price at the stationary point of revenue, or null if the slope is zero."""
    return f"try_divide(-{intercept}, 2 * {slope})"


def _coefficient_grid(coefficient: str, count: int) -> str:
    steps = array(evenly_spaced("-1", "1", str(index), count) for index in range(count))
    return f"transform({steps}, step -> {snap_to_zero(f'{coefficient} + {coefficient}_se * step')})"


def candidate_curves(config: PricingConfig) -> str:
    """Return the grid of slopes and intercepts within one standard error of the row's fit."""
    curve_index = f"i * {config.n_intercepts} + j"
    curve = struct(
        h=curve_index, slope="a", intercept="b", p_opt=optimal_price("a", "b")
    )
    return let(
        f"flatten(transform(slopes, (a, i) -> transform(intercepts, (b, j) -> {curve})))",
        slopes=_coefficient_grid("slope", config.n_slopes),
        intercepts=_coefficient_grid("intercept", config.n_intercepts),
    )


def priced_curves(config: PricingConfig) -> str:
    """Return the candidate curves with a non-null optimal price, ordered by ``h``."""
    return (
        f"filter({candidate_curves(config)}, candidate -> candidate.p_opt IS NOT NULL)"
    )


def nearest_curve(curves: str, price: str, demand: str) -> str:
    """Return the curve that best predicts ``demand`` at ``price``, taking the first on a tie."""
    return let(
        f"{curves}[int(array_position(transform(errors, e -> e <= tied), true)) - 1]",
        at_price=price,
        target=demand,
        errors=f"transform({curves}, c -> abs(target - {demand_at('at_price', 'c')}))",
        tied=f"array_min(errors) + {TIE_TOLERANCE}",
    )


def is_valid(curve: str) -> str:
    """Return whether a curve's optimal price is positive and maximises revenue."""
    return f"({curve}.slope < 0 AND {curve}.p_opt > 0)"

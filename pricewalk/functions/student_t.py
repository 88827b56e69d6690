"""Critical values of Student's t distribution, which Spark SQL lacks."""

import math
from functools import cache

from pricewalk.functions.sql import array, literal

_BISECTION_STEPS = 60


def _central_mass(angle: float, df: int) -> float:
    """Return P(|T| <= sqrt(df) * tan(angle)).

    In terms of the angle the density is proportional to cos(angle) ** (df - 1). The reduction
    formula for the integral of a cosine power raises the exponent by two per step.
    """
    sine, cosine = math.sin(angle), math.cos(angle)
    integral, normaliser = (angle, math.pi / 2) if df % 2 else (sine, 1.0)
    for power in range(3 - df % 2, df, 2):
        integral = (cosine ** (power - 1) * sine + (power - 1) * integral) / power
        normaliser = (power - 1) * normaliser / power
    return integral / normaliser


@cache
def critical_value(confidence: float, df: int) -> float:
    """Return the two-sided critical value t such that P(|T| <= t) equals ``confidence``."""
    low, high = 0.0, math.pi / 2
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        if _central_mass(middle, df) < confidence:
            low = middle
        else:
            high = middle
    return math.sqrt(df) * math.tan(high)


def t_critical(df: str, confidence: float, max_df: int) -> str:
    """Look up the critical value for a column of degrees of freedom from 1 to ``max_df``."""
    values = (literal(critical_value(confidence, dof)) for dof in range(1, max_df + 1))
    return f"element_at({array(values)}, {df})"

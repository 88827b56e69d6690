"""Repricing schedule with phases of increasing length that cap the number of price changes.

Early phases are short so that a poor initial price is replaced quickly. Their lengths are iterated
logarithms of the horizon, following Cheung, Simchi-Levi and Wang, "Dynamic Pricing and Demand
Learning with Limited Price Experimentation" (Operations Research, 2017).
"""

from itertools import accumulate

from pricewalk.config import PricingConfig
from pricewalk.functions.sql import array


def iterated_log(value: str, depth: int) -> str:
    """Apply the natural logarithm ``depth`` times, substituting 0 wherever it is undefined."""
    return (
        value if depth == 0 else f"coalesce(ln({iterated_log(value, depth - 1)}), 0D)"
    )


def phase_bounds(n_days: str, config: PricingConfig) -> str:
    """Return the first step of each phase, followed by the horizon of ``n_days + 1`` steps.

    Phases are clamped to a non-negative length and to the horizon, so bounds may repeat.
    """
    horizon = f"int({n_days} + 1)"
    lengths = (
        f"greatest({config.phase_scale} * int(ceil({iterated_log(horizon, depth)})), 0)"
        for depth in reversed(range(1, config.phases))
    )
    ends = accumulate(lengths, lambda acc, length: f"{acc} + {length}")
    return array(["0", *(f"least({end}, {horizon})" for end in ends), horizon])

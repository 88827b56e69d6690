"""Numeric helpers for handling non-finite values and floating-point error."""

EPSILON = 1e-9


def is_finite(value: str) -> str:
    """Return whether a number is neither NaN nor infinite; Spark orders NaN above infinity."""
    return f"(abs({value}) < double('inf'))"


def finite_or_null(value: str) -> str:
    """Return a number unchanged, or null if it is NaN or infinite."""
    return f"IF({is_finite(value)}, {value}, NULL)"


def snap_to_zero(value: str) -> str:
    """Round magnitudes below ``EPSILON`` to zero, as their sign may be due to rounding error."""
    return f"IF(abs({value}) < {EPSILON}, 0D, {value})"


def clip(value: str, bound: float) -> str:
    """Clip a number to the range from ``-bound`` to ``bound``."""
    return f"greatest(least({value}, {bound}), -{bound})"


def is_constant(min_val: str, max_val: str) -> str:
    """Return whether the minimum and maximum are equal within relative tolerance ``EPSILON``."""
    return f"({max_val} - {min_val} <= {EPSILON} * greatest(abs({min_val}), abs({max_val})))"


def evenly_spaced(start: str, stop: str, index: str, count: int) -> str:
    """Return element ``index`` (zero-based) of ``count`` evenly spaced values, ends included."""
    return f"(({start}) + ({index}) * (({stop}) - ({start})) / {count - 1})"

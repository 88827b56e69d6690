"""Closed-form least-squares regression of demand (y) on price (x) from a group's moments."""

from pricewalk.functions.numeric import EPSILON, snap_to_zero, is_constant
from pricewalk.functions.sql import case_when, let, struct

# Two points always fit exactly, leaving no degrees of freedom to estimate standard errors.
MIN_DAYS = 3


def moments(x: str, y: str, where: str = "true") -> str:
    """Compute the count, means, centred sums and ranges of the rows matching ``where``."""
    aggregates = {
        "n": "count(*)",
        "mean_x": f"avg({x})",
        "mean_y": f"avg({y})",
        "sxx": f"regr_sxx({y}, {x})",
        "sxy": f"regr_sxy({y}, {x})",
        "syy": f"regr_syy({y}, {x})",
        "min_x": f"min({x})",
        "max_x": f"max({x})",
        "min_y": f"min({y})",
        "max_y": f"max({y})",
    }
    return struct(
        **{name: f"{expr} FILTER (WHERE {where})" for name, expr in aggregates.items()}
    )


def fit_status(stats: str) -> str:
    """Return ``ok`` if a line can be fitted from the moments ``stats``, or the failure reason."""
    failure_conditions = {
        "too_few_days": f"{stats}.n < {MIN_DAYS}",
        "constant_price": is_constant(f"{stats}.min_x", f"{stats}.max_x"),
        "constant_demand": is_constant(f"{stats}.min_y", f"{stats}.max_y"),
    }
    return case_when(failure_conditions, otherwise="ok")


def least_squares_line(stats: str) -> str:
    """Return the coefficients, standard errors and R squared, or null if no fit is possible."""
    fit = let(
        struct(
            slope=snap_to_zero("gradient"),
            intercept=snap_to_zero(f"{stats}.mean_y - gradient * {stats}.mean_x"),
            slope_se="gradient_se",
            intercept_se=f"gradient_se * sqrt({stats}.sxx / {stats}.n + {stats}.mean_x * {stats}.mean_x)",
            r2=f"1 - rss / {stats}.syy",
        ),
        gradient=f"{stats}.sxy / {stats}.sxx",
        unexplained=f"{stats}.syy - {snap_to_zero('gradient')} * {stats}.sxy",
        rss=f"IF(unexplained < {EPSILON} * {stats}.syy, 0D, unexplained)",
        gradient_se=f"sqrt(rss / ({stats}.n - 2) / {stats}.sxx)",
    )
    return f"IF({fit_status(stats)} = 'ok', {fit}, NULL)"

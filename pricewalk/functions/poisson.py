"""Ridge Poisson regression with identity link, by iteratively reweighted least squares (IRLS).

A Poisson variable's variance equals its mean, so each iteration weights a day by the reciprocal of
its fitted demand and solves the weighted problem again. Initialisation, penalty and convergence
criterion match MLlib's ``GeneralizedLinearRegression``. MLlib fits one model per call, whereas
these expressions fit one model per row.

Throughout, ``stats`` holds the unweighted moments of the training days and ``fit`` is a struct as
returned by :func:`initial_fit`.
"""

from pricewalk.functions.least_squares import fit_status
from pricewalk.functions.sql import let, struct

CONVERGENCE_TOLERANCE = 1e-6

_UNFITTED_FIELDS = {
    "slope": "double(NULL)",
    "intercept": "double(NULL)",
    "slope_se": "double(NULL)",
    "intercept_se": "double(NULL)",
    "iterations": "int(NULL)",
    "converged": "boolean(NULL)",
}

# Terms summed over all days in each iteration: the weight w and weighted training_point fields.
IRLS_TERMS = {
    "w": "w",
    "wx": "w * point.dx",
    "wy": "w * point.y",
    "wxx": "w * point.dxx",
    "wxy": "w * point.dxy",
}


def _fit_struct(status: str, **fields: str) -> str:
    return struct(status=status, **(_UNFITTED_FIELDS | fields))


def initial_fit(stats: str, penalty: str) -> str:
    """Return the unweighted ridge fit used to initialise IRLS."""
    ridge_fit = let(
        _fit_struct(
            "'ok'",
            slope="guess",
            intercept=f"{stats}.mean_y - guess * {stats}.mean_x",
            iterations="0",
            converged="false",
        ),
        guess=f"{stats}.sxy / ({stats}.sxx * (1 + {penalty} / sqrt({stats}.syy / {stats}.n)))",
    )
    return let(
        f"IF(verdict = 'ok', {ridge_fit}, {_fit_struct('verdict')})",
        verdict=fit_status(stats),
    )


def training_point(stats: str, price: str, demand: str) -> str:
    """Precompute one day's IRLS inputs. The price is centred for a numerically stable variance."""
    dx = f"({price} - {stats}.mean_x)"
    return struct(x=price, dx=dx, y=demand, dxx=f"{dx} * {dx}", dxy=f"{dx} * {demand}")


def weight(fit: str) -> str:
    """Return the IRLS weight of ``point``, or null if its fitted demand is not positive."""
    return f"try_divide(1D, greatest({fit}.intercept + {fit}.slope * point.x, 0D))"


def irls_step(fit: str, stats: str, sums: str, penalty: str) -> str:
    """Return the fit after one IRLS iteration, given the sums of :data:`IRLS_TERMS`.

    The sum of weights must be null if any weight is null.
    """
    max_delta = (
        f"greatest(abs(new_slope - {fit}.slope), abs(new_intercept - {fit}.intercept))"
    )
    updated_fit = let(
        _fit_struct(
            "'ok'",
            slope="new_slope",
            intercept="new_intercept",
            slope_se=f"sqrt(1 / ({sums}.w * spread))",
            intercept_se=f"sqrt((spread + centre_x * centre_x) / ({sums}.w * spread))",
            iterations=f"{fit}.iterations + 1",
            converged=f"{max_delta} < {CONVERGENCE_TOLERANCE}",
        ),
        shift=f"{sums}.wx / {sums}.w",
        centre_x=f"{stats}.mean_x + shift",
        centre_y=f"{sums}.wy / {sums}.w",
        spread=f"{sums}.wxx / {sums}.w - shift * shift + {penalty}",
        new_slope=f"({sums}.wxy / {sums}.w - shift * centre_y) / spread",
        new_intercept="centre_y - new_slope * centre_x",
    )
    failed_fit = _fit_struct("'non_positive_mean'")
    return f"IF({sums}.w IS NULL, {failed_fit}, {updated_fit})"


def fit_poisson_line(days: str, stats: str, penalty: str, max_iterations: int) -> str:
    """Fit a Poisson regression to an array of daily structs with ``price`` and ``demand``."""
    zero_sums = struct(**dict.fromkeys(IRLS_TERMS, "0D"))
    updated_sums = let(
        struct(**{name: f"sums.{name} + {term}" for name, term in IRLS_TERMS.items()}),
        w=weight("fit"),
    )
    updated_fit = irls_step("fit", stats, "sums", penalty)
    iteration = f"aggregate(points, {zero_sums}, (sums, point) -> {updated_sums}, sums -> {updated_fit})"
    next_fit = f"IF(fit.status != 'ok' OR fit.converged, fit, {iteration})"
    start_fit = initial_fit(stats, penalty)
    final_fit = f"aggregate(sequence(1, {max_iterations}), {start_fit}, (fit, pass_no) -> {next_fit})"
    point = training_point(stats, "day.price", "day.demand")
    return let(final_fit, points=f"transform({days}, day -> {point})")

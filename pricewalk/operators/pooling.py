"""Price response pooled across products, each normalised by its own mean price and demand."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Row

from pricewalk.config import PricingConfig
from pricewalk.functions import poisson
from pricewalk.functions.least_squares import fit_status, moments
from pricewalk.functions.numeric import EPSILON
from pricewalk.functions.sql import literal, struct
from pricewalk.operators.demand import (
    PRODUCT_KEYS,
    repartition_by_series,
    merge_daily_aggregates,
    daily_demand,
    aggregate_demand_series,
    with_train_test_split,
)
from pricewalk.operators.frames import aggregate
from pricewalk.operators.joins import join_dimension
from pricewalk.sources.scratch import cached, checkpoint_rows, materialise_to_parquet

# Daily prices more than this percentage from the product's mean are treated as data entry errors.
PRICE_ERROR_PERCENT = 45

# A cluster needs this much price variation to estimate an elasticity, and an elasticity below the
# maximum to produce a price.
MIN_PRICE_VARIATION = 1e-12
MAX_ELASTICITY = -1e-6

_POOLED_FIT_SCHEMA = {
    "n_products": "bigint",
    "n_train": "bigint",
    "status": "string",
    "slope": "double",
    "intercept": "double",
    "slope_se": "double",
    "intercept_se": "double",
    "iterations": "int",
}


def normalise_training_days(daily: DataFrame, config: PricingConfig) -> DataFrame:
    """Return training days with price ``x`` and demand ``y`` as percentages of product means."""
    training = with_train_test_split(daily, config).filter(
        "is_train AND price > 0 AND sales_amount > 0"
    )
    product_window = "OVER (PARTITION BY product_name)"
    return training.selectExpr(
        "product_name",
        f"100 * price / avg(price) {product_window} AS x",
        f"100 * sales_amount / avg(sales_amount) {product_window} AS y",
    ).filter(f"abs(x - 100) <= {PRICE_ERROR_PERCENT}")


def _summarise(days: DataFrame, *derived_exprs: str) -> Row:
    totals = days.selectExpr(
        f"{moments('x', 'y')} AS m", "count(DISTINCT product_name) AS n_products"
    )
    return totals.selectExpr("*", *derived_exprs).first()


def _to_struct_literal(row: Row) -> str:
    return struct(**{name: literal(value) for name, value in row.asDict().items()})


def _fit_to_dataframe(days: DataFrame, summary: Row, **fit: object) -> DataFrame:
    values = {"n_products": summary.n_products, "n_train": summary.m.n, **fit}
    return days.sparkSession.range(1, numPartitions=1).selectExpr(
        *(
            f"{dtype}({literal(values.get(name))}) AS {name}"
            for name, dtype in _POOLED_FIT_SCHEMA.items()
        )
    )


def _run_irls_iteration(
    days: DataFrame, fit: str, moments_expr: str, penalty: str
) -> Row:
    sums = {name: f"sum({term})" for name, term in poisson.IRLS_TERMS.items()}
    sums["w"] = "IF(count(w) = count(*), sum(w), NULL)"
    return (
        days.selectExpr(f"{poisson.training_point(moments_expr, 'x', 'y')} AS point")
        .selectExpr("point", f"{poisson.weight(fit)} AS w")
        .selectExpr(f"{struct(**sums)} AS sums")
        .selectExpr(poisson.irls_step(fit, moments_expr, "sums", penalty))
        .first()[0]
    )


def fit_pooled(days: DataFrame, config: PricingConfig) -> DataFrame:
    """Fit one Poisson regression to :func:`normalise_training_days` output and return a single row.

    The data is too large for one array, so each iteration is a distributed aggregate of five sums.
    """
    penalty = literal(float(config.penalty))
    with cached(days):
        summary = _summarise(days, f"{poisson.initial_fit('m', penalty)} AS fit")
        fit = summary.fit
        while (
            fit.status == "ok"
            and not fit.converged
            and fit.iterations < config.max_passes
        ):
            fit = _run_irls_iteration(
                days, _to_struct_literal(fit), _to_struct_literal(summary.m), penalty
            )
    return _fit_to_dataframe(days, summary, **fit.asDict())


def fit_pooled_with_mllib(days: DataFrame, config: PricingConfig) -> DataFrame:
    """Fit the same model as :func:`fit_pooled` with MLlib's estimator, as an independent check.

    If a fitted demand is non-positive, MLlib clamps it to a small positive value and continues,
    whereas :func:`fit_pooled` stops. Otherwise the two agree.
    """
    estimator = GeneralizedLinearRegression(
        labelCol="y",
        family="poisson",
        link="identity",
        maxIter=config.max_passes,
        regParam=config.penalty,
        tol=poisson.CONVERGENCE_TOLERANCE,
    )
    with cached(days):
        summary = _summarise(days, f"{fit_status('m')} AS status")
        if summary.status != "ok":
            return _fit_to_dataframe(days, summary, status=summary.status)
        assembler = VectorAssembler(inputCols=["x"], outputCol="features")
        model = estimator.fit(assembler.transform(days))
    slope_se, intercept_se = model.summary.coefficientStandardErrors
    return _fit_to_dataframe(
        days,
        summary,
        status="ok",
        slope=float(model.coefficients[0]),
        intercept=model.intercept,
        slope_se=slope_se,
        intercept_se=intercept_se,
        iterations=model.summary.numIterations,
    )


def price_from_clusters(sales: DataFrame) -> DataFrame:
    """Price each product name from its cluster's elasticity, even if it has little sales history.

    Each name is assigned to the most frequent cluster among its sales. The elasticity is the slope
    of relative demand on relative price over all days of the cluster's products.
    """
    cluster_key = "product_cluster_id"
    daily_by_cluster = checkpoint_rows(
        daily_demand(sales, [*PRODUCT_KEYS, cluster_key])
    )
    cluster_counts = aggregate(
        daily_by_cluster.filter(f"{cluster_key} IS NOT NULL"),
        [*PRODUCT_KEYS, cluster_key],
        "sum(n_sales) AS n",
    )
    assignments = aggregate(
        cluster_counts,
        PRODUCT_KEYS,
        f"min_by({cluster_key}, struct(-n, {cluster_key})) AS {cluster_key}",
    )
    product_stats = (
        aggregate_demand_series(
            merge_daily_aggregates(repartition_by_series(daily_by_cluster))
        )
        .filter(f"usable.mean_x > {EPSILON} AND usable.mean_y > {EPSILON}")
        .selectExpr(
            *PRODUCT_KEYS,
            "usable.mean_x AS mean_price",
            "usable.sxy / (usable.mean_x * usable.mean_y) AS comovement",
            "usable.sxx / (usable.mean_x * usable.mean_x) AS variation",
        )
    )
    members = materialise_to_parquet(product_stats.join(assignments, "product_name"))
    slope = f"IF(sum(variation) < {MIN_PRICE_VARIATION}, NULL, sum(comovement) / sum(variation))"
    elasticities = aggregate(members, [cluster_key], f"{slope} AS elasticity")
    optimal_price = "mean_price * (elasticity - 1) / (2 * elasticity)"
    return join_dimension(
        members, elasticities, cluster_key, row_id="product_name"
    ).selectExpr(
        *PRODUCT_KEYS,
        cluster_key,
        "mean_price",
        "elasticity",
        f"IF(elasticity < {MAX_ELASTICITY}, {optimal_price}, NULL) AS price",
    )

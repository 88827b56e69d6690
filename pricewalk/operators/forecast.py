"""Global demand model shared by all products.

Each product is profiled by its median price and sales amount over the training days. A single
linear model then predicts the log ratio of daily amount to median amount from the weekday and the
relative price. Frequently sold products respond to price and weekday more clearly than rarely sold
ones, so each effect also has an interaction term with product activity. Fitting in log space makes
the prediction a median, which minimises absolute error.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from pricewalk.functions.numeric import clip
from pricewalk.functions.sql import literal
from pricewalk.operators.demand import PRODUCT_KEYS
from pricewalk.operators.frames import aggregate

IS_MODELLED_DAY = "price > 0 AND sales_amount > 0"

# Clip log price ratios to this bound; larger values are data entry errors rather than promotions.
_MAX_LOG_PRICE_RATIO = 0.5

# Clip the predicted log ratio to the typical amount so that predictions are always finite.
_MAX_LOG_DEVIATION = 5.0

_RIDGE_PENALTY = 1e-3

_EFFECTS = {
    "price": clip("ln(price / typical_price)", _MAX_LOG_PRICE_RATIO),
    **{
        f"weekday_{day}": f"double(dayofweek(sale_date) = {day})" for day in range(2, 8)
    },
}
FEATURES = {
    **_EFFECTS,
    **{
        f"{name}_by_activity": f"{effect} * activity"
        for name, effect in _EFFECTS.items()
    },
    "activity": "activity",
    "skew": "mean_log_amount - ln(typical_amount)",
    "thinness": "1 / n_days",
}


@dataclass(frozen=True)
class DemandModel:
    """Per-product profiles, and one weight per entry of :data:`FEATURES` plus ``constant``."""

    profiles: DataFrame
    weights: dict[str, float]

    def predict(self, daily: DataFrame) -> DataFrame:
        """Predict daily sales amounts for profiled products from price and weekday."""
        terms = {"constant": "1", **FEATURES}
        log_deviation = " + ".join(
            f"{literal(weight)} * ({terms[name]})"
            for name, weight in sorted(self.weights.items())
        )
        return (
            daily.filter(IS_MODELLED_DAY)
            .join(self.profiles, "product_name")
            .selectExpr(
                "product_name",
                "sale_date",
                "price",
                "sales_amount",
                "mean_amount AS baseline",
                f"typical_amount * exp({clip(log_deviation, _MAX_LOG_DEVIATION)}) AS predicted",
            )
        )


def profile_products(daily: DataFrame) -> DataFrame:
    """Aggregate training days per product name; each median covers at most one value per date."""
    return aggregate(
        daily.filter(IS_MODELLED_DAY),
        PRODUCT_KEYS,
        "count(*) AS n_days",
        "median(price) AS typical_price",
        "median(sales_amount) AS typical_amount",
        "avg(sales_amount) AS mean_amount",
        "avg(ln(sales_amount)) AS mean_log_amount",
        "1 - 1 / avg(n_sales) AS activity",
    )


def fit_weights(daily: DataFrame, profiles: DataFrame) -> dict[str, float]:
    """Fit the shared weights in one pass over the training days with MLlib's normal solver.

    The ridge penalty keeps the fit well defined for any non-empty training set.
    """
    if profiles.isEmpty():
        return {"constant": 0.0}
    training = (
        daily.filter(IS_MODELLED_DAY)
        .join(profiles, "product_name")
        .selectExpr(
            "ln(sales_amount / typical_amount) AS label",
            *(f"double({feature}) AS {name}" for name, feature in FEATURES.items()),
        )
    )
    assembled = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(training)
    model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(assembled)
    return {
        "constant": model.intercept,
        **dict(zip(FEATURES, map(float, model.coefficients))),
    }

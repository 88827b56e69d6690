"""Bootstrap confidence intervals for each product's revenue-optimal price."""

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, pandas_udf

from pricewalk.config import PricingConfig
from pricewalk.functions import resampling
from pricewalk.functions.curves import optimal_price
from pricewalk.functions.numeric import EPSILON
from pricewalk.operators.fitting import IS_FITTED

# Pickle by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(resampling)


def bootstrap_prices(
    fits: DataFrame, config: PricingConfig, n_resamples: int = 1000
) -> DataFrame:
    """Return the optimal price ``p_opt`` of each OLS fit with its bootstrap confidence interval.

    The optimum is a heavy-tailed ratio of two estimates, so a standard error is not meaningful.
    Resampling is seeded per product name, which makes the result independent of partitioning.
    """
    tail_probability = (1 - config.confidence) / 2
    bootstrap = resampling.Bootstrap(
        n_resamples, (tail_probability, 1 - tail_probability), EPSILON
    )

    @pandas_udf("array<double>")
    def compute_interval(
        prices: pd.Series, demands: pd.Series, seeds: pd.Series
    ) -> pd.Series:
        return pd.Series(map(bootstrap.interval, prices, demands, seeds), dtype=object)

    seed = expr(f"xxhash64(product_name, {config.split_seed})")
    return (
        fits.where(IS_FITTED)
        .withColumn("bounds", compute_interval("days.price", "days.demand", seed))
        .selectExpr(
            "product_name",
            "n_days",
            f"{optimal_price('slope', 'intercept')} AS p_opt",
            "bounds[0] AS price_lo",
            "bounds[1] AS price_hi",
        )
    )

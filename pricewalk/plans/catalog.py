"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pricewalk.plans import (
    categories,
    fitting,
    integrity,
    loading,
    predictions,
    pricing,
    repricing,
    sales,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        pricing,
        repricing,
        fitting,
        sales,
        categories,
        loading,
        integrity,
        predictions,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

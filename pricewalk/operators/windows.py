"""Sliding windows that span whole weeks, with a new window starting every Sunday."""

from pyspark.sql import DataFrame

from pricewalk.functions.weeks import window_starts


def explode_sliding_windows(
    df: DataFrame, window_weeks: int, date_col: str = "sale_date"
) -> DataFrame:
    """Explode each row into one row per window containing ``date_col``, adding ``window_start``.

    This multiplies the row count by ``window_weeks``, so pre-aggregate by day or week first.
    """
    return df.selectExpr(
        "*", f"explode({window_starts(date_col, window_weeks)}) AS window_start"
    )

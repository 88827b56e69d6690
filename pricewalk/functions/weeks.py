"""Week and sliding-window helpers that use date arithmetic to stay independent of time zones."""

from pricewalk.config import DateRange, merge_date_ranges
from pricewalk.functions.sql import array, literal


def in_date_ranges(day: str, *ranges: DateRange) -> str:
    """Return whether ``day`` is in any of the ranges, in a form that allows predicate pushdown."""
    predicates = (
        f"{day} >= {literal(date_range.first)} AND {day} <= {literal(date_range.last)}"
        for date_range in merge_date_ranges(ranges)
    )
    return f"({' OR '.join(predicates) or 'false'})"


def week_start(day: str) -> str:
    """Return the Sunday on or before ``day``."""
    return f"date_sub(next_day({day}, 'SUN'), 7)"


def window_starts(day: str, n_weeks: int) -> str:
    """Return the start dates (Sundays) of all windows of ``n_weeks`` weeks containing ``day``."""
    return array(
        f"date_sub({week_start(day)}, {7 * offset})" for offset in range(n_weeks)
    )

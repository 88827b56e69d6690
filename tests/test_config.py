"""Tests for pricing configuration and date ranges."""

from datetime import date, datetime

import pytest

from pricewalk.config import DEFAULT_CONFIG, DateRange, PricingConfig, merge_date_ranges


def test_window_is_five_weeks_ending_57_weeks_before_the_run():
    assert DEFAULT_CONFIG.window(date(2025, 7, 6)) == DateRange(
        date(2024, 4, 28), date(2024, 6, 1)
    )


def test_window_without_lag_ends_the_day_before_the_run():
    window = PricingConfig(lag_weeks=0, window_weeks=1).window(date(2025, 7, 6))
    assert window == DateRange(date(2025, 6, 29), date(2025, 7, 5))


def test_date_range_bounds_ignore_time_of_day():
    from_timestamps = DateRange.of("2024-05-26 18:30:00", datetime(2024, 6, 2, 0, 0, 1))
    assert from_timestamps == DateRange.of("2024-05-26", date(2024, 6, 2))


def test_widened_range_is_clamped_to_date_limits():
    assert DateRange(last=date(2024, 1, 1)).widened(2, 2) == DateRange(
        date.min, date(2024, 1, 3)
    )


def test_adjacent_or_overlapping_ranges_are_merged():
    def make_may_ranges(*bounds):
        return [
            DateRange(date(2024, 5, first), date(2024, 5, last))
            for first, last in bounds
        ]

    assert merge_date_ranges(
        make_may_ranges((12, 12), (1, 9), (2, 3), (10, 10))
    ) == make_may_ranges((1, 10), (12, 12))


@pytest.mark.parametrize(
    "setting",
    [{"method": "guess"}, {"window_weeks": 0}, {"n_slopes": 1}, {"confidence": 1.0}],
)
def test_invalid_settings_are_rejected(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        PricingConfig(**setting)

"""Configuration for a pricing run."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from enum import StrEnum


class Method(StrEnum):
    """Regression method used to fit a product's linear demand curve."""

    LEAST_SQUARES = "least_squares"
    POISSON = "poisson"


def as_date(value: date | datetime | str) -> date:
    """Convert a date, datetime or ISO 8601 string to a date, dropping any time component."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    return value.date() if isinstance(value, datetime) else value


@dataclass(frozen=True, order=True)
class DateRange:
    """An inclusive date range from ``first`` to ``last``."""

    first: date = date.min
    last: date = date.max

    @classmethod
    def of(cls, first: date | datetime | str, last: date | datetime | str) -> DateRange:
        """Build a range from bounds given as dates, datetimes or ISO 8601 strings."""
        return cls(as_date(first), as_date(last))

    def widened(self, before: int = 0, after: int = 0) -> DateRange:
        """Return the range extended by the given days, clamped to ``date.min`` and ``date.max``."""
        return DateRange(
            self.first - min(timedelta(before), self.first - date.min),
            self.last + min(timedelta(after), date.max - self.last),
        )

    def afterwards(self) -> DateRange:
        """Return the open-ended range starting the day after this one ends."""
        return DateRange(first=self.last + timedelta(days=1))


def merge_date_ranges(ranges: Iterable[DateRange]) -> list[DateRange]:
    """Merge overlapping or adjacent date ranges and return them sorted."""
    merged: list[DateRange] = []
    for date_range in sorted(ranges):
        if merged and (date_range.first - merged[-1].last).days <= 1:
            merged[-1] = DateRange(
                merged[-1].first, max(merged[-1].last, date_range.last)
            )
        else:
            merged.append(date_range)
    return merged


@dataclass(frozen=True)
class PricingConfig:
    """Model and repricing parameters for a pricing run.

    Attributes:
        method: Regression method used to fit demand curves.
        lag_weeks: Weeks between the end of the sales window and the run date. The default selects
            the same season of the previous year.
        window_weeks: Length of the sales window.
        n_slopes: Number of slopes in the candidate curve grid.
        n_intercepts: Number of intercepts in the candidate curve grid.
        threshold: Relative change in demand that triggers repricing.
        phases: Number of phases in the repricing schedule.
        phase_scale: Multiplier for the length of each phase.
        confidence: Confidence level of the intervals around fitted coefficients.
        split_seed: Seed for the train/test split.
        train_percent: Percentage of days used for training.
        penalty: Ridge penalty of the Poisson fit.
        max_passes: Maximum number of IRLS iterations in the Poisson fit.
    """

    method: Method = Method.LEAST_SQUARES
    lag_weeks: int = 57
    window_weeks: int = 5
    n_slopes: int = 4
    n_intercepts: int = 5
    threshold: float = 0.05
    phases: int = 4
    phase_scale: int = 2
    confidence: float = 0.95
    split_seed: int = 42
    train_percent: int = 70
    penalty: float = 0.3
    max_passes: int = 10

    def __post_init__(self) -> None:
        checks = {
            "method must be least_squares or poisson": self.method in tuple(Method),
            "lag_weeks must not be negative": self.lag_weeks >= 0,
            "window_weeks must be at least 1": self.window_weeks >= 1,
            "n_slopes must be at least 2": self.n_slopes >= 2,
            "n_intercepts must be at least 2": self.n_intercepts >= 2,
            "threshold must not be negative": self.threshold >= 0,
            "phases must be at least 1": self.phases >= 1,
            "phase_scale must be at least 1": self.phase_scale >= 1,
            "confidence must lie between 0 and 1": 0 < self.confidence < 1,
            "train_percent must lie between 1 and 100": 1 <= self.train_percent <= 100,
            "penalty must not be negative": self.penalty >= 0,
            "max_passes must be at least 1": self.max_passes >= 1,
        }
        errors = [message for message, passed in checks.items() if not passed]
        if errors:
            raise ValueError("; ".join(errors))

    @property
    def window_days(self) -> int:
        """Length of the sales window in days."""
        return 7 * self.window_weeks

    @property
    def lead_days(self) -> int:
        """Days from the start of a sales window to its run date."""
        return 7 * (self.lag_weeks + self.window_weeks)

    def reach(self, date_range: DateRange) -> DateRange:
        """Return the range covering every sales window that could overlap ``date_range``."""
        return date_range.widened(self.window_days - 1, self.window_days - 1)

    def window(self, run_date: date) -> DateRange:
        """Return the sales window for ``run_date``."""
        start_date = as_date(run_date) - timedelta(days=self.lead_days)
        return DateRange(start_date, start_date + timedelta(days=self.window_days - 1))


DEFAULT_CONFIG = PricingConfig()
DEFAULT_POISSON_CONFIG = PricingConfig(method=Method.POISSON)

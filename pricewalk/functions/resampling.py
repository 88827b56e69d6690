"""Percentile bootstrap of one product's revenue-optimal price, run inside Spark's Python workers.

A thousand refits per product are compute-intensive and run much faster in NumPy than in SQL
lambdas. The module imports nothing from this package so that it can be shipped to executors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Bootstrap:
    """Resamples days with replacement and reports quantiles of the refitted optimal price."""

    n_resamples: int
    quantiles: tuple[float, float]
    noise: float

    def interval(
        self, prices: np.ndarray, demands: np.ndarray, seed: int
    ) -> np.ndarray | None:
        """Return the two quantiles, or ``None`` if no resample has a non-zero slope."""
        rng = np.random.default_rng(int(seed) % 2**64)
        indices = rng.integers(len(prices), size=(len(prices), self.n_resamples))
        x, y = prices[indices], demands[indices]
        mean_x, mean_y = x.mean(axis=0), y.mean(axis=0)
        dx = x - mean_x
        slope = np.divide(
            np.einsum("ij,ij->j", dx, y - mean_y),
            np.einsum("ij,ij->j", dx, dx),
            out=np.zeros(self.n_resamples),
            where=self._varies(x) & self._varies(y),
        )
        valid_mask = np.abs(slope) >= self.noise
        if not valid_mask.any():
            return None
        optimal_prices = (
            mean_x[valid_mask] - mean_y[valid_mask] / slope[valid_mask]
        ) / 2
        # Small samples yield few distinct optima, so select one rather than interpolating.
        return np.quantile(optimal_prices, self.quantiles, method="inverted_cdf")

    def _varies(self, values: np.ndarray) -> np.ndarray:
        min_vals = values.min(axis=0)
        max_vals = values.max(axis=0)
        return max_vals - min_vals > self.noise * np.maximum(
            np.abs(min_vals), np.abs(max_vals)
        )

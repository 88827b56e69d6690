"""Lasso logistic regression for a bounded sample with binary features."""

from __future__ import annotations

import numpy as np

_MAX_STEPS = 5000
_TOLERANCE = 1e-6


def fit_lasso(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise the mean log loss plus the L1 ``penalty``.

    Duplicate feature rows are first collapsed into a much smaller set of weighted rows. The solver
    is accelerated proximal gradient descent (FISTA; Beck and Teboulle, 2009) on centred features.
    Its soft thresholding produces exact zeros.
    """
    packed = np.packbits(features, axis=1)
    _, unique_indices, inverse = np.unique(
        packed, axis=0, return_index=True, return_inverse=True
    )
    row_freqs, positive_freqs = (
        np.bincount(inverse, w) / len(labels) for w in (None, labels)
    )
    means = row_freqs @ features[unique_indices]
    design = np.column_stack(
        [np.ones(len(unique_indices)), features[unique_indices] - means]
    )
    step_size = 4 / np.linalg.eigvalsh(design.T * row_freqs @ design)[-1]
    shrinkage = step_size * penalty * (np.arange(design.shape[1]) > 0)

    weights = lookahead = np.zeros(design.shape[1])
    for iteration in range(_MAX_STEPS):
        probabilities = (1 + np.tanh(design @ lookahead / 2)) / 2
        updated = lookahead - step_size * (
            (row_freqs * probabilities - positive_freqs) @ design
        )
        prev_weights = weights
        weights = updated - np.clip(updated, -shrinkage, shrinkage)
        if np.abs(weights - lookahead).max() < _TOLERANCE * step_size:
            break
        lookahead = weights + iteration / (iteration + 3) * (weights - prev_weights)
    return float(weights[0] - means @ weights[1:]), weights[1:]

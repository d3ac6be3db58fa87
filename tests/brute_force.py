"""Simple, unoptimized single-machine reference implementations of the linear models."""

from __future__ import annotations

import numpy as np


def huber_objective(x, y, intercept, coef, scale) -> float:
    z = np.abs(y - intercept - x @ coef) / scale
    return (
        scale + scale * np.where(z <= 1.345, z**2, 2 * 1.345 * z - 1.345**2)
    ).sum() + 1e-4 * coef @ coef


def brute_force_huber(x, y, num_iterations: int = 300):
    """Fit a Huber regression by iteratively reweighted least squares with fixed-point scale updates."""
    design = np.column_stack([np.ones(len(y)), x])
    ridge = np.diag(np.r_[0, np.full(x.shape[1], 1e-2)])
    params = np.zeros(design.shape[1])
    scale = np.abs(y).mean()
    for _ in range(num_iterations):
        residuals = np.abs(y - design @ params)
        scale = max(np.sqrt(np.mean(np.minimum(residuals, 1.345 * scale) ** 2)), 1e-12)
        sqrt_weights = np.sqrt(1.345 / np.maximum(residuals, 1.345 * scale))
        weighted_design = np.vstack([design * sqrt_weights[:, None], ridge])
        params = np.linalg.lstsq(
            weighted_design, np.r_[y * sqrt_weights, np.zeros(len(ridge))]
        )[0]
    return params[0], params[1:], scale


def standardize(x, x_train):
    return (x - x_train.mean(axis=0)) / np.where(
        np.ptp(x_train, axis=0) > 0, x_train.std(axis=0), 1
    )

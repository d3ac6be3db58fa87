"""First and second moments of the features and target, and the estimators derived from them.

These moments are sufficient statistics for standardization, PCA and the elastic net. A single pass
over the data therefore supports all three, and the remaining work is linear algebra on an
``n_features x n_features`` matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from rankfold.models.shard import Shard

_ELASTIC_NET_TOLERANCE = 1e-9
_NET_MAX_STEPS = 200_000

# Row count, means, sums of centered cross products, minima and maxima.
MomentSums = tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def compute_moments(values: np.ndarray) -> MomentSums:
    mean = values.mean(axis=1)
    centered = values - mean[:, None]
    return (
        values.shape[1],
        mean,
        centered @ centered.T,
        values.min(axis=1),
        values.max(axis=1),
    )


def iter_shard_moments(shard: Shard, rows: slice) -> Iterator[MomentSums]:
    """Yield partial moment aggregates of the features and target over the given rows."""
    factored = shard.factored(rows)
    if factored is None:
        yield from (
            compute_moments(np.vstack([features, target]))
            for features, target in shard.pieces(rows)
        )
        return
    target = shard.target[rows]
    ones = np.ones(rows.stop - rows.start)
    mean = np.r_[factored.weighted_sums(ones[None])[0] / len(target), target.mean()]
    products = factored.less(mean[:-1]).cross_products(target - mean[-1], ones)[1:, 1:]
    mins, maxs = factored.extremes(shard.inputs[:, rows], shard.layout)
    yield len(target), mean, products, np.r_[mins, target.min()], np.r_[
        maxs, target.max()
    ]


def merge_moments(first: MomentSums, second: MomentSums) -> MomentSums:
    """Merge two partial aggregates. Unlike raw sums, centered sums stay precise when means are large."""
    (n_a, mean_a, products_a, min_a, max_a), (n_b, mean_b, products_b, min_b, max_b) = (
        first,
        second,
    )
    n, delta = n_a + n_b, mean_b - mean_a
    products = products_a + products_b + np.outer(delta, delta) * (n_a * n_b / n)
    return (
        n,
        mean_a + delta * (n_b / n),
        products,
        np.minimum(min_a, min_b),
        np.maximum(max_a, max_b),
    )


@dataclass(frozen=True)
class PrincipalComponents:
    """Leading principal components: one row of ``directions`` per entry of ``variances``."""

    directions: np.ndarray
    variances: np.ndarray
    total_variance: float


class Moments:
    """Training statistics, with ``z = (x - center) / divisor`` as the standardized features.

    ``divisor`` is the population standard deviation, or 1 for a constant feature. ``correlation`` is
    the mean of ``z z'``, and ``target_covariance`` is the mean of ``z y``.
    """

    def __init__(self, sums: MomentSums):
        self.n, mean, products, mins, maxs = sums
        has_variance = mins < maxs
        covariance = products / self.n * np.outer(has_variance, has_variance)
        std = np.sqrt(covariance.diagonal()[:-1])
        self.is_constant = ~has_variance[:-1]
        self.center = np.where(has_variance, mean, mins)[:-1] + 0.0
        self.divisor = np.where(std > 0, std, 1.0)
        self.correlation = covariance[:-1, :-1] / np.outer(self.divisor, self.divisor)
        self.target_covariance = covariance[:-1, -1] / self.divisor
        self.target_mean = float(mean[-1])
        self.target_variance = float(covariance[-1, -1])

    def components(self, n_components: int) -> PrincipalComponents:
        """Return up to ``n_components`` components of z's sample covariance, each with its largest loading positive."""
        n_components = min(n_components, len(self.center), self.n - 1)
        covariance = self.correlation * (self.n / (self.n - 1))
        variances, eigenvectors = np.linalg.eigh(covariance)
        directions = eigenvectors.T[::-1][:n_components]
        top_loadings = directions[
            np.arange(n_components), np.abs(directions).argmax(axis=1)
        ]
        return PrincipalComponents(
            directions * np.sign(top_loadings)[:, None],
            np.maximum(variances[::-1][:n_components], 0),
            float(covariance.trace()),
        )

    def mean_squared_error(self, coef: np.ndarray) -> float:
        """Return the training MSE of the prediction ``target_mean + z . coef``."""
        explained_variance = (
            2 * coef @ self.target_covariance - coef @ self.correlation @ coef
        )
        return max(self.target_variance - float(explained_variance), 0.0)

    def elastic_net(self, alpha: float, l1_ratio: float) -> tuple[np.ndarray, float]:
        """Minimize ``mse / 2 + l1 |b| + l2 |b|^2 / 2`` and return the coefficients on z and the objective value.

        Here ``l1 = alpha * l1_ratio`` and ``l2 = alpha - l1``. Accelerated proximal gradient with adaptive
        restarts (O'Donoghue and Candes, 2015) handles the nearly collinear interaction features far better
        than cyclic coordinate descent.
        """
        l1, l2 = alpha * l1_ratio, alpha * (1 - l1_ratio)
        hessian = self.correlation + l2 * np.eye(len(self.center))
        step_size = 1 / np.linalg.eigvalsh(hessian).max(initial=1)
        tolerance = _ELASTIC_NET_TOLERANCE * np.sqrt(self.target_variance) * step_size
        coef = lookahead = np.zeros(len(self.center))
        steps_since_restart = 0
        for _ in range(_NET_MAX_STEPS):
            updated = lookahead + step_size * (
                self.target_covariance - hessian @ lookahead
            )
            prev_coef = coef
            coef = updated - updated.clip(-step_size * l1, step_size * l1)
            if np.abs(coef - lookahead).max(initial=0) <= tolerance:
                break
            steps_since_restart = (
                0
                if (lookahead - coef) @ (coef - prev_coef) > 0
                else steps_since_restart + 1
            )
            lookahead = coef + steps_since_restart / (steps_since_restart + 3) * (
                coef - prev_coef
            )
        else:
            raise ArithmeticError(
                f"The elastic net with alpha {alpha:g} did not converge in {_NET_MAX_STEPS} steps"
            )
        penalty = l1 * np.abs(coef).sum() + l2 * (coef @ coef) / 2
        return coef, self.mean_squared_error(coef) / 2 + float(penalty)

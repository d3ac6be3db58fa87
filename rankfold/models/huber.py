"""Huber regression with a jointly estimated scale.

Minimizes ``sum(s + s * H(residual / s)) + ridge * |b|^2`` over the intercept, the coefficients b and
the scale s, where H is quadratic up to ``epsilon`` and linear beyond it (Owen, 2007). Interaction
features are nearly collinear, so first-order solvers need hundreds of passes. Here each pass also
aggregates the Hessian, and damped Newton steps converge in a few passes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from rankfold.models.factored import FactoredFeatures
from rankfold.models.moments import Moments
from rankfold.models.shard import Shard
from rankfold.models.training_set import PartialAggregates, TrainingSet
from rankfold.operators.folds import Fold

EPSILON = 1.345
RIDGE = 1e-4

_TOLERANCE = 1e-12
_MAX_PASSES = 300
_MIN_SCALE = 1e-12
_MAX_SCALE_CUT = 0.8
_CENTERING = 0.001


@dataclass(frozen=True)
class HuberProblem:
    """A regression of the fold's target on ``rotation @ ((x[columns] - center) / divisor)``."""

    fold: Fold
    columns: np.ndarray
    center: np.ndarray
    divisor: np.ndarray
    rotation: np.ndarray | None = None
    epsilon: float = EPSILON

    def regressors(self, features: np.ndarray) -> np.ndarray:
        scaled = (features[self.columns] - self.center[:, None]) / self.divisor[:, None]
        return scaled if self.rotation is None else self.rotation @ scaled


@dataclass(frozen=True)
class LinearModel:
    """Predicts ``intercept + coefficients . (x[columns] - center) / divisor``."""

    columns: np.ndarray
    center: np.ndarray
    divisor: np.ndarray
    intercept: float
    coefficients: np.ndarray
    scale: float
    objective: float

    @property
    def raw_intercept(self) -> float:
        """The prediction when all features are 0."""
        return self.intercept - float(self.coefficients @ (self.center / self.divisor))

    def predict(self, features: np.ndarray) -> np.ndarray:
        return self.intercept + (self.coefficients / self.divisor) @ (
            features[self.columns] - self.center[:, None]
        )

    def named_coefficients(self, names: Sequence[str]) -> dict[str, float]:
        return {
            names[column]: float(value)
            for column, value in zip(self.columns, self.coefficients)
        }

    def importances(self, names: Sequence[str]) -> dict[str, float]:
        return {
            name: abs(value) for name, value in self.named_coefficients(names).items()
        }


def fit_huber_models(
    training: TrainingSet, problems: Sequence[HuberProblem]
) -> list[LinearModel]:
    """Fit all problems together, updating every unconverged solver in each pass over the data."""
    moments = training.moments([problem.fold for problem in problems])
    solvers = [_NewtonSolver(problem, moments[problem.fold]) for problem in problems]
    for _ in range(_MAX_PASSES):
        trials = {
            i: (solver.problem, solver.trial)
            for i, solver in enumerate(solvers)
            if solver.trial is not None
        }
        if not trials:
            break
        sums = training.total(
            _loss_sums,
            trials,
            lambda acc, partial: [a + b for a, b in zip(acc, partial)],
        )
        for i in trials:
            solvers[i].advance(*sums[i])
    if any(solver.trial is not None for solver in solvers):
        raise ArithmeticError(f"A robust fit did not converge in {_MAX_PASSES} passes")
    return [solver.model() for solver in solvers]


def _loss_sums(
    shard: Shard, trials: Mapping[int, tuple[HuberProblem, np.ndarray]]
) -> PartialAggregates:
    """Yield the partial loss and derivatives per trial point. Folds share leading rows, so chunks are expanded once."""
    row_counts = {
        key: shard.training(problem.fold).stop for key, (problem, _) in trials.items()
    }
    factored = shard.factored(slice(0, max(row_counts.values())))
    if factored is not None:
        for key, (problem, params) in trials.items():
            if n_rows := row_counts[key]:
                features = (
                    factored
                    if n_rows == max(row_counts.values())
                    else factored.take(np.arange(n_rows))
                )
                yield key, _factored_loss_sums_at(
                    params, problem, features, shard.target[:n_rows]
                )
        return
    start = 0
    for features, target in shard.pieces(slice(0, max(row_counts.values()))):
        for key, (problem, params) in trials.items():
            if (n_rows := row_counts[key] - start) > 0:
                yield key, _loss_sums_at(
                    params,
                    problem.regressors(features[:, :n_rows]),
                    target[:n_rows],
                    problem.epsilon,
                )
        start += len(target)


def _loss_sums_at(
    params: np.ndarray, regressors: np.ndarray, target: np.ndarray, epsilon: float
) -> list:
    """Return the loss, gradient, and inlier and outlier Hessians at ``params`` (intercept, coefficients, scale).

    Only inliers contribute to the true Hessian. Outliers use the iteratively reweighted least squares
    (IRLS) approximation, which the solver adds as damping to keep its steps stable.
    """
    scale = params[-1]
    z = (target - params[0] - params[1:-1] @ regressors) / scale
    clipped = z.clip(-epsilon, epsilon)
    terms = np.vstack([np.ones_like(z), regressors, clipped])
    gradient = -2 * (terms @ clipped)
    gradient[-1] = len(z) - clipped @ clipped
    is_outlier = z != clipped
    inliers = terms.compress(~is_outlier, axis=1)
    outliers = terms.compress(is_outlier, axis=1) * np.sqrt(
        epsilon / np.abs(z[is_outlier])
    )
    loss = scale * (len(z) + clipped @ (2 * z - clipped))
    return [
        loss,
        gradient,
        2 / scale * (inliers @ inliers.T),
        2 / scale * (outliers @ outliers.T),
    ]


def _factored_loss_sums_at(
    params: np.ndarray,
    problem: HuberProblem,
    features: FactoredFeatures,
    target: np.ndarray,
) -> list:
    """Compute :func:`_loss_sums_at` by aggregating the centered features, then mapping to the regressors."""
    center = np.zeros(len(features))
    scale = params[-1]
    center[problem.columns] = problem.center
    centered = features.less(center)
    transform = np.eye(len(features))[problem.columns] / problem.divisor[:, None]
    if problem.rotation is not None:
        transform = problem.rotation @ transform
    z = (target - params[0] - (params[None, 1:-1] @ transform @ centered)[0]) / scale
    clipped = z.clip(-problem.epsilon, problem.epsilon)
    gradient = np.r_[
        -2 * clipped.sum(),
        -2 * transform @ centered.weighted_sums(clipped[None])[0],
        len(z) - clipped @ clipped,
    ]
    augmented = np.pad(transform, 1)
    augmented[0, 0] = augmented[-1, -1] = 1
    weights = (z == clipped).astype(float), np.divide(
        clipped, z, out=np.zeros_like(z), where=z != clipped
    )
    hessians = (
        2 / scale * (augmented @ centered.cross_products(clipped, w) @ augmented.T)
        for w in weights
    )
    return [scale * (len(z) + clipped @ (2 * z - clipped)), gradient, *hessians]


class _NewtonSolver:
    """Levenberg-Marquardt solver initialized from the least-squares fit. ``trial`` is ``None`` once converged."""

    def __init__(self, problem: HuberProblem, moments: Moments):
        self.problem = problem
        # Express the regressors as a linear transform of the standardized features, whose moments are known.
        transform = np.eye(len(moments.center))[problem.columns]
        transform *= (moments.divisor[problem.columns] / problem.divisor)[:, None]
        if problem.rotation is not None:
            transform = problem.rotation @ transform
        ridge = RIDGE * max(np.sqrt(moments.target_variance), _MIN_SCALE) / moments.n
        covariance = transform @ moments.correlation @ transform.T + ridge * np.eye(
            len(transform)
        )
        coef = _solve_scaled(covariance, transform @ moments.target_covariance)
        scale = max(
            np.sqrt(moments.mean_squared_error(coef @ transform)) / 2, _MIN_SCALE
        )

        self.trial: np.ndarray | None = np.r_[moments.target_mean, coef, scale]
        self._penalty = np.r_[0, np.full(len(coef), 2 * RIDGE), 0]
        self._best, self._objective = self.trial, np.inf
        self._derivatives: tuple[np.ndarray, ...] = ()
        self._damping, self._promised = 0.1, 0.0

    def advance(
        self,
        loss: float,
        gradient: np.ndarray,
        inlier_hessian: np.ndarray,
        outlier_hessian: np.ndarray,
    ) -> None:
        """Update the solver with the loss and derivatives at the trial point, then propose the next point."""
        objective = loss + self._penalty @ self.trial**2 / 2
        if not self._derivatives and not np.isfinite(objective):
            raise ArithmeticError("The training rows give a loss that is not finite")
        reduction = self._objective - objective
        if reduction > 0:
            self._best, self._objective = self.trial, objective
            self._derivatives = (
                gradient + self._penalty * self.trial,
                inlier_hessian,
                outlier_hessian,
            )
        if reduction > 0.7 * self._promised:
            self._damping /= 5
        elif not reduction > 0.2 * self._promised:
            self._damping = max(self._damping * 5, 0.01)

        gradient, inlier_hessian, outlier_hessian = self._derivatives
        hessian = (
            max(self._damping, 1) * (inlier_hessian + np.diag(self._penalty))
            + self._damping * outlier_hessian
        )
        step = _newton_step(
            hessian, gradient, _MAX_SCALE_CUT * (self._best[-1] - _MIN_SCALE)
        )
        self._promised = -gradient @ step - step @ hessian @ step / 2
        self.trial = (
            self._best + step if self._promised > _TOLERANCE * self._objective else None
        )

    def model(self) -> LinearModel:
        problem, coef = self.problem, self._best[1:-1]
        feature_coef = coef if problem.rotation is None else coef @ problem.rotation
        intercept = float(self._best[0])
        scale = float(self._best[-1])
        return LinearModel(
            problem.columns,
            problem.center,
            problem.divisor,
            intercept,
            feature_coef,
            scale,
            float(self._objective),
        )


def _newton_step(
    hessian: np.ndarray, gradient: np.ndarray, max_decrease: float
) -> np.ndarray:
    """Compute the Newton step, reducing the scale by at most ``max_decrease``.

    If most rows can be fit exactly, the optimal scale is 0, where the loss is non-smooth and would stall
    the solver. The scale is then held fixed while updating the coefficients offers the greater improvement.
    """
    step = -_solve_scaled(hessian, gradient)
    if step[-1] >= -max_decrease:
        return step
    fixed_scale_step = -_solve_scaled(hessian[:-1, :-1], gradient[:-1])
    if -gradient[:-1] @ fixed_scale_step > _CENTERING * gradient[-1] * max_decrease:
        return np.r_[fixed_scale_step, 0]
    return np.r_[
        fixed_scale_step
        + max_decrease * _solve_scaled(hessian[:-1, :-1], hessian[:-1, -1]),
        -max_decrease,
    ]


def _solve_scaled(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve a poorly scaled positive semi-definite system using diagonal preconditioning."""
    scale = np.sqrt(np.where(matrix.diagonal() > 0, matrix.diagonal(), 1))
    return (
        np.linalg.solve(
            matrix / np.outer(scale, scale) + 1e-12 * np.eye(len(scale)), rhs / scale
        )
        / scale
    )

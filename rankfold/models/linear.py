"""Linear models. All use Huber regression for the final fit and differ only in their regressors."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import product
from typing import ClassVar

import numpy as np

from rankfold.models.huber import EPSILON, HuberProblem, LinearModel, fit_huber_models
from rankfold.models.training_set import TrainingSet
from rankfold.models.tuning import Candidate, chosen, evaluate_candidates
from rankfold.operators.folds import Fold

# A feature is selected if the absolute value of its elastic net coefficient exceeds this threshold.
SELECTION_THRESHOLD = 1e-8


@dataclass(frozen=True)
class HuberRegression:
    """Huber regression on unstandardized features. Uses all by default; unknown names in ``features`` are ignored."""

    sums_only: ClassVar[bool] = True

    features: Sequence[str] | None = None
    epsilon: float = EPSILON

    def fit(
        self, training: TrainingSet, folds: Sequence[Fold]
    ) -> Iterable[tuple[Fold, LinearModel]]:
        feature_index = {name: i for i, name in enumerate(training.layout.names)}
        selected = [
            name
            for name in (feature_index if self.features is None else self.features)
            if name in feature_index
        ]
        columns = np.array([feature_index[name] for name in selected], int)
        if not set(selected) < set(training.layout.characteristics):
            return zip(folds, self._solve(training, folds, columns))
        with training.only(selected) as projected:
            models = self._solve(projected, folds, np.arange(len(selected)))
        return zip(folds, (replace(model, columns=columns) for model in models))

    def _solve(
        self, training: TrainingSet, folds: Sequence[Fold], columns: np.ndarray
    ) -> list[LinearModel]:
        # Centering improves numerical stability and affects only the intercept, which is not penalized.
        problems = [
            HuberProblem(
                fold,
                columns,
                moments.center[columns],
                np.ones(len(columns)),
                epsilon=self.epsilon,
            )
            for fold, moments in training.moments(folds).items()
        ]
        return fit_huber_models(training, problems)


class _TunedLinear:
    """Base class that fits a grid of Huber models in shared passes and selects one per fold by validation."""

    sums_only: ClassVar[bool] = True

    def _grid(
        self, training: TrainingSet, folds: Sequence[Fold]
    ) -> Iterable[tuple[dict, HuberProblem]]:
        raise NotImplementedError

    def candidates(
        self, training: TrainingSet, folds: Sequence[Fold]
    ) -> list[Candidate]:
        grid = list(self._grid(training, folds))
        models = fit_huber_models(training, [problem for _, problem in grid])
        fitted = [
            Candidate(problem.fold, params, model)
            for (params, problem), model in zip(grid, models)
        ]
        return evaluate_candidates(training, fitted)

    def fit(
        self, training: TrainingSet, folds: Sequence[Fold]
    ) -> Iterable[tuple[Fold, LinearModel | None]]:
        candidates = self.candidates(training, folds)
        for fold in folds:
            best = chosen(candidates, fold)
            yield fold, best.model if best else None


@dataclass(frozen=True)
class ComponentRegression(_TunedLinear):
    """Huber regression on the leading principal components.

    Coefficients are mapped back to the standardized features: each is the sum, over the components,
    of the feature's loading times the component's coefficient.
    """

    component_counts: Sequence[int] = (10, 30)
    epsilon: float = EPSILON

    def _grid(
        self, training: TrainingSet, folds: Sequence[Fold]
    ) -> Iterable[tuple[dict, HuberProblem]]:
        for fold, moments in training.moments(folds).items():
            components = moments.components(max(self.component_counts)).directions
            columns = np.arange(len(moments.center))
            for n_components in self.component_counts:
                top_components = components[:n_components]
                problem = HuberProblem(
                    fold,
                    columns,
                    moments.center,
                    moments.divisor,
                    top_components,
                    self.epsilon,
                )
                yield {
                    "candidate": n_components,
                    "n_components": len(top_components),
                }, problem


@dataclass(frozen=True)
class ElasticNetHuber(_TunedLinear):
    """Huber regression on the standardized features selected by a squared-loss elastic net.

    Penalties that select no features are skipped, so a fold may have no model.
    """

    alphas: Sequence[float] = (1e-4, 1e-2)
    l1_ratios: Sequence[float] = (0.5,)
    epsilon: float = EPSILON

    def _grid(
        self, training: TrainingSet, folds: Sequence[Fold]
    ) -> Iterable[tuple[dict, HuberProblem]]:
        for (fold, moments), alpha, l1_ratio in product(
            training.moments(folds).items(), self.alphas, self.l1_ratios
        ):
            coef, _ = moments.elastic_net(alpha, l1_ratio)
            columns = np.flatnonzero(np.abs(coef) > SELECTION_THRESHOLD)
            if len(columns):
                problem = HuberProblem(
                    fold,
                    columns,
                    moments.center[columns],
                    moments.divisor[columns],
                    epsilon=self.epsilon,
                )
                yield {
                    "alpha": alpha,
                    "l1_ratio": l1_ratio,
                    "n_selected": len(columns),
                }, problem

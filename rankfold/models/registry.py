"""Model and learner protocols, and the registry of the seven learners a study uses by default."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Protocol, runtime_checkable

import numpy as np
from pyspark.sql import DataFrame

from rankfold.models.forest import RandomForest
from rankfold.models.linear import ComponentRegression, ElasticNetHuber, HuberRegression
from rankfold.models.neural import NeuralEnsemble
from rankfold.models.training_set import TrainingSet, with_predictions
from rankfold.operators.features import FeatureLayout
from rankfold.operators.folds import Fold


class BroadcastModel(Protocol):
    """A model whose size does not grow with the row count, so it can be broadcast to every task."""

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return one prediction per column of an ``(n_features, n_rows)`` matrix. Runs on executors."""

    def importances(self, names: Sequence[str]) -> Mapping[str, float | None]:
        """Return the importance of each feature the model uses, on a model-specific scale."""


@runtime_checkable
class DistributedModel(Protocol):
    """A model that is stored in a table and implements its own distributed scoring."""

    def score(self, df: DataFrame, layout: FeatureLayout) -> DataFrame:
        """Return the panel rows with ``y_true`` and a single-element ``predictions`` array."""

    def importances(self, names: Sequence[str]) -> Mapping[str, float | None]: ...


Model = BroadcastModel | DistributedModel


def score(model: Model, df: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Return the panel rows with the target ``y_true`` and the model's prediction ``y_pred``."""
    is_distributed = isinstance(model, DistributedModel)
    scored_df = (
        model.score(df, layout)
        if is_distributed
        else with_predictions(df, layout, [model.predict])
    )
    return scored_df.selectExpr("* EXCEPT (predictions)", "predictions[0] AS y_pred")


class Learner(Protocol):
    """A model estimator. Its ``repr`` must include its settings, as it is the cache key for stored folds.

    A learner that does not depend on how rows are assigned to shards may set ``sums_only`` to true.
    """

    def fit(
        self, training: TrainingSet, folds: Sequence[Fold]
    ) -> Iterable[tuple[Fold, Model | None]]:
        """Yield each fold's model as soon as it is fitted, or ``None`` if the learner produces no model."""


LEARNERS: dict[str, Learner] = {
    "OLS+H": HuberRegression(),
    "OLS-3+H": HuberRegression(features=("mvel1", "bm", "mom12m")),
    "PCR": ComponentRegression(),
    "ENet+H": ElasticNetHuber(),
    "RF": RandomForest(),
    "NN2": NeuralEnsemble(widths=(32, 16), batch_rows=20_000, patience=3),
    "NN4": NeuralEnsemble(widths=(32, 16, 8, 4), batch_rows=10_000, patience=5),
}


def learners_named(models: Iterable[str] | Mapping[str, Learner]) -> dict[str, Learner]:
    """Look up built-in learners by name. A mapping of names to learners is used as is."""
    if isinstance(models, Mapping):
        return dict(models)
    names = list(models)
    unknown = [name for name in names if name not in LEARNERS]
    if unknown:
        raise ValueError(
            f"No such model: {', '.join(unknown)}. Known models are {', '.join(LEARNERS)}"
        )
    return {name: LEARNERS[name] for name in names}

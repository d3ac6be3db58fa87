"""Ensembles of feed-forward networks, trained with one Spark pass per epoch.

A fold's rows are split into fixed-size *parts*. In each epoch, every member runs Adam on full-size
batches within each part, and the resulting states are averaged, weighted by row count (McMahan et al.,
2017). With one part, this is ordinary sequential training. The same pass computes the previous epoch's
validation loss. A member's result depends on its seed and the data, not on the cluster or other members.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np

from rankfold.models.factored import FactoredFeatures
from rankfold.models.network import Network
from rankfold.models.shard import Shard
from rankfold.models.training_set import Shards, PartialAggregates, TrainingSet
from rankfold.operators.folds import Fold

# Minimum number of feature values per epoch, summed over members, that justifies a separate task.
_MIN_TASK_VALUES = 6_000_000
_FALLBACK_VALIDATION_ROWS = 100
_PROBE_ROWS = 1000
_TRANSPOSE_BLOCK_COLUMNS = 256


@dataclass
class EnsembleMember:
    """Training progress of one network, including its validation loss per epoch and its best checkpoint."""

    seed: int
    state: np.ndarray
    losses: list[float] = field(default_factory=list)
    improved_epochs: list[int] = field(default_factory=list)
    kept_state: np.ndarray | None = None

    def record(self, loss: float, min_gain: float) -> None:
        if not math.isfinite(loss):
            raise ArithmeticError(f"The network with seed {self.seed} diverged")
        self.losses.append(loss)
        if (
            not self.improved_epochs
            or loss < self.losses[self.improved_epochs[-1] - 1] - min_gain
        ):
            self.improved_epochs.append(len(self.losses))
            self.kept_state = self.state


class Ensemble:
    """Networks in evaluation mode, stacked for vectorized inference."""

    def __init__(self, networks: Sequence[Network]):
        self._layers = [
            tuple(map(np.stack, zip(*layer)))
            for layer in zip(*(net.frozen() for net in networks))
        ]

    def member_predictions(self, features: np.ndarray) -> np.ndarray:
        (weights, bias), *remaining_layers = self._layers
        output = (weights.reshape(-1, len(features)) @ features).reshape(
            *weights.shape[:2], -1
        )
        output += bias
        for weights, bias in remaining_layers:
            output = weights @ np.maximum(output, 0, out=output)
            output += bias
        return output[:, 0]

    def predict(self, features: np.ndarray) -> np.ndarray:
        return self.member_predictions(features).mean(axis=0)

    def sensitivity(self, features: np.ndarray) -> np.ndarray:
        """Return the first member's absolute gradient with respect to each feature, summed over rows."""
        output, relu_masks = features, []
        for weights, bias in self._layers[:-1]:
            output = np.maximum(weights[0] @ output + bias[0], 0)
            relu_masks.append(output > 0)
        grad = self._layers[-1][0][0].T.astype(float)
        for (weights, _), mask in zip(self._layers[-2::-1], reversed(relu_masks)):
            grad = weights[0].T @ (grad * mask)
        return np.abs(grad).sum(axis=1)

    def importances(self, names: Sequence[str]) -> dict[str, float | None]:
        """Return the normalized :meth:`sensitivity` on synthetic standard-normal rows."""
        return _shares(
            names,
            self.sensitivity(
                np.random.default_rng(0).standard_normal((len(names), _PROBE_ROWS))
            ),
        )


def observed_importances(
    training: TrainingSet, fold: Fold, ensemble: Ensemble
) -> dict[str, float | None]:
    """Return the normalized sensitivity on the fold's training rows, which synthetic rows only roughly match."""

    def compute_sensitivities(shard: Shard, model: Ensemble) -> PartialAggregates:
        return (
            ("sum", model.sensitivity(features))
            for features, _ in shard.pieces(shard.training(fold))
        )

    return _shares(
        training.layout.names, training.total(compute_sensitivities, ensemble)["sum"]
    )


def _shares(names: Sequence[str], values: np.ndarray) -> dict[str, float | None]:
    return (
        dict(zip(names, (values / values.sum()).tolist()))
        if values.any()
        else dict.fromkeys(names)
    )


@dataclass(frozen=True)
class NeuralEnsemble:
    """A learner that averages networks with consecutive seeds, each early-stopped on its own validation loss."""

    widths: Sequence[int]
    batch_rows: int
    patience: int
    n_members: int = 10
    first_seed: int = 42
    max_epochs: int = 100
    min_gain: float = 1e-6
    dropout: float = 0.05
    rate: float = 1e-3
    l1_penalty: float = 1e-5
    weight_decay: float = 1e-5
    part_rows: int = 200_000

    def fit(
        self, training: TrainingSet, folds: Sequence[Fold]
    ) -> Iterator[tuple[Fold, Ensemble]]:
        for fold, members in self.train(training, folds):
            yield fold, self.restore(len(training.layout.names), members)

    def restore(self, n_features: int, members: Sequence[EnsembleMember]) -> Ensemble:
        """Build an ensemble from each member's checkpoint at its last improved epoch."""
        return Ensemble(
            [Network(n_features, self.widths, member.kept_state) for member in members]
        )

    def train(
        self, training: TrainingSet, folds: Sequence[Fold]
    ) -> Iterator[tuple[Fold, list[EnsembleMember]]]:
        """Yield each fold's members, in seed order, once all of them have finished training."""
        n_parts = {
            fold: min(math.ceil(fold.n_train / self.part_rows), training.n_shards)
            for fold in folds
        }
        cores_per_part = math.ceil(training.cores / sum(n_parts.values()))
        task_sets, n_tasks = [], 0
        for fold in folds:
            n_values = self.n_members * fold.n_train * len(training.layout.names)
            n_member_groups = min(
                cores_per_part, self.n_members, math.ceil(n_values / _MIN_TASK_VALUES)
            )
            task_sets.append(_FoldTasks(fold, n_tasks, n_parts[fold], n_member_groups))
            n_tasks += n_parts[fold] * n_member_groups
        folds_without_validation = [fold for fold in folds if not fold.n_validation]
        fallback_shards = {
            fold: training.first_rows(fold, _FALLBACK_VALIDATION_ROWS)
            for fold in folds_without_validation
        }

        def route(shard: Shard) -> list[tuple[int, slice]]:
            return [
                assignment
                for task_set in task_sets
                for assignment in task_set.route(shard)
            ]

        # Multiple folds reuse the same rows, which are cheaper to shuffle as blocks of cached shards.
        if len(task_sets) == 1:
            parts = training.parts(
                task_sets[0].fold, task_sets[0].n_parts, task_sets[0].n_teams
            )
        else:
            parts = training.regroup(n_tasks, route, np.float32)
        with parts:
            yield from self._run_epochs(parts, task_sets, fallback_shards)

    def _run_epochs(
        self,
        parts: Shards,
        task_sets: Sequence[_FoldTasks],
        fallback_shards: Mapping[Fold, Shard],
    ) -> Iterator[tuple[Fold, list[EnsembleMember]]]:
        n_features = len(parts.layout.names)
        seeds = range(self.first_seed, self.first_seed + self.n_members)
        members = {
            task_set: [
                EnsembleMember(
                    seed, Network(n_features, self.widths).initialize(seed).state
                )
                for seed in seeds
            ]
            for task_set in task_sets
        }
        running, epochs_done = dict(members), 0
        while running:
            states = {
                task_set: {member.seed: member.state for member in active}
                for task_set, active in running.items()
            }
            totals = parts.total(_run_epoch, (self, epochs_done, states))
            for task_set in states:
                fold = task_set.fold
                if epochs_done:
                    for member in running[task_set]:
                        loss = (
                            _fallback_validation_loss(
                                self, fallback_shards[fold], member
                            )
                            if fold in fallback_shards
                            else totals[fold.test_year, member.seed, "errors"]
                            / fold.n_validation
                        )
                        member.record(loss, self.min_gain)
                    running[task_set] = [
                        member for member in running[task_set] if self._goes_on(member)
                    ]
                for member in running[task_set]:
                    member.state = totals[fold.test_year, member.seed, "state"].astype(
                        np.float32
                    )
                if not running[task_set]:
                    del running[task_set]
                    yield fold, members[task_set]
            epochs_done += 1

    def _goes_on(self, member: EnsembleMember) -> bool:
        epochs = len(member.losses)
        return (
            epochs < self.max_epochs
            and epochs - member.improved_epochs[-1] < self.patience
        )


@dataclass(frozen=True)
class _FoldTasks:
    """A fold's tasks, numbered from ``first``: one per data part for each of the ``n_teams`` member groups."""

    fold: Fold
    first: int
    n_parts: int
    n_teams: int

    def route(self, shard: Shard) -> list[tuple[int, slice]]:
        first_task = self.first + shard.number % self.n_parts * self.n_teams
        n_rows = shard.rows_before(self.fold.test_year)
        return [
            (first_task + member_group, slice(0, n_rows))
            for member_group in range(self.n_teams)
        ]


def _run_epoch(
    shard: Shard,
    request: tuple[NeuralEnsemble, int, Mapping[_FoldTasks, Mapping[int, np.ndarray]]],
) -> PartialAggregates:
    """Yield each member's current validation error sum and row-weighted next state, for one part and member group."""
    learner, epochs_done, states_by_task_set = request
    for task_set, states in states_by_task_set.items():
        fold, (part, member_group) = task_set.fold, divmod(
            shard.number - task_set.first, task_set.n_teams
        )
        if not 0 <= part < task_set.n_parts:
            continue
        n_rows = shard.training(fold).stop
        # Factoring is repeated every epoch, so only use it for folds too large for one part.
        rows = (
            task_set.n_parts > 1 and _FactoredRows.of(shard, fold, learner.batch_rows)
        ) or _DenseRows(shard, fold)
        for seed in list(states)[member_group :: task_set.n_teams]:
            network = Network(len(shard.layout.names), learner.widths, states[seed])
            if epochs_done:
                yield (fold.test_year, seed, "errors"), rows.validation_errors(network)
            if epochs_done < learner.max_epochs:
                rng = np.random.default_rng([seed, epochs_done + 1, part])
                for batch in shuffled_batches(n_rows, learner.batch_rows, rng):
                    rows.backpropagate(network, batch, learner.dropout, rng)
                    network.descend(
                        learner.rate, learner.l1_penalty, learner.weight_decay
                    )
                # Sum weighted states in double precision and round once, regardless of which parts share a task.
                yield (fold.test_year, seed, "state"), (
                    network.state * (n_rows / fold.n_train)
                ).astype(float)


def shuffled_batches(
    n_rows: int, batch_rows: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Shuffle the row indices and split them into batches. The last batch may be smaller."""
    indices = rng.permutation(n_rows)
    return [
        indices[start : start + batch_rows] for start in range(0, n_rows, batch_rows)
    ]


class _DenseRows:
    """A part's rows, expanded to dense features one batch at a time."""

    def __init__(self, shard: Shard, fold: Fold):
        self._shard, self._fold = shard, fold
        # Store one row per observation, because batches are sampled by observation.
        self._observations = np.ascontiguousarray(
            shard.values[1:, shard.training(fold)].T
        )

    def backpropagate(
        self,
        network: Network,
        batch: np.ndarray,
        dropout: float,
        rng: np.random.Generator,
    ) -> None:
        rows = self._observations.take(batch, axis=0).T
        features = self._shard.layout.expand(rows[1:])
        first_output = network.weights[0] @ features
        network.backpropagate(first_output, rows[0], dropout, rng)
        network.weight_slopes[0][:] = first_output @ features.T

    def validation_errors(self, network: Network) -> float:
        return _sum_squared_errors(
            network, self._shard, self._shard.validation(self._fold)
        )


@dataclass(frozen=True)
class _FactoredRows:
    """A part's rows in factored form, so first-layer cost per row does not grow with the number of macro series."""

    shard: Shard
    fold: Fold
    training: FactoredFeatures
    validation: FactoredFeatures | None

    @classmethod
    def of(cls, shard: Shard, fold: Fold, batch_rows: int) -> _FactoredRows | None:
        """Factor the shard's rows, or return ``None`` if too few rows per batch share their macro values."""
        training = shard.factored(shard.training(fold))
        if training is None or not training.suits_batches_of(batch_rows):
            return None
        return cls(shard, fold, training, shard.factored(shard.validation(fold)))

    def backpropagate(
        self,
        network: Network,
        batch: np.ndarray,
        dropout: float,
        rng: np.random.Generator,
    ) -> None:
        features = self.training.take(batch)
        first_output = _transpose_blocked(network.weights[0] @ features)
        network.backpropagate(first_output, self.shard.target[batch], dropout, rng)
        network.weight_slopes[0][:] = features.weighted_sums(first_output)

    def validation_errors(self, network: Network) -> float:
        rows = self.shard.validation(self.fold)
        if self.validation is None:
            return _sum_squared_errors(network, self.shard, rows)
        return float(
            np.square(
                Ensemble([network]).predict(self.validation) - self.shard.target[rows]
            ).sum(dtype=float)
        )


def _transpose_blocked(matrix: np.ndarray) -> np.ndarray:
    """Copy a transposed matrix into row-major order, in column blocks that fit the CPU cache."""
    result = np.empty(matrix.shape, matrix.dtype)
    for start in range(0, matrix.shape[1], _TRANSPOSE_BLOCK_COLUMNS):
        columns = slice(start, start + _TRANSPOSE_BLOCK_COLUMNS)
        result[:, columns] = matrix[:, columns]
    return result


def _sum_squared_errors(network: Network, shard: Shard, rows: slice) -> float:
    model = Ensemble([network])
    chunks = shard.pieces(rows, size=1024, dtype=np.float32)
    return sum(
        float(np.square(model.predict(features) - target).sum())
        for features, target in chunks
    )


def _fallback_validation_loss(
    learner: NeuralEnsemble, shard: Shard, member: EnsembleMember
) -> float:
    network = Network(len(shard.layout.names), learner.widths, member.state)
    return _sum_squared_errors(network, shard, slice(0, len(shard.target))) / len(
        shard.target
    )

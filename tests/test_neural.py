"""Test neural network gradients, early stopping and held-out accuracy."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pytest
from numpy.testing import assert_allclose

from rankfold.models.network import Network
from rankfold.models.neural import (
    Ensemble,
    NeuralEnsemble,
    observed_importances,
    shuffled_batches,
)
from rankfold.models.training_set import Shards
from tests.planted_panel import LAYOUT, SyntheticPanel, r2

FAST_ENSEMBLE = NeuralEnsemble(
    widths=(8, 4),
    batch_rows=128,
    patience=2,
    n_members=3,
    max_epochs=25,
    rate=0.02,
    min_gain=2e-5,
)
NUM_FEATURES = len(LAYOUT.names)


@pytest.fixture(scope="module")
def members(planted, training):
    return dict(FAST_ENSEMBLE.train(training, [planted.fold]))[planted.fold]


def make_float64_network() -> Network:
    network = Network(4, (5, 3), Network(4, (5, 3)).initialize(1).state.astype(float))
    rng = np.random.default_rng(2)
    for values in (
        *network.scales,
        *network.shifts,
        *network.means,
        *network.variances,
    ):
        values += rng.uniform(-0.3, 0.3, values.shape)
    return network


@pytest.mark.parametrize("dropout", [0.0, 0.3])
def test_backpropagation_matches_finite_differences(dropout):
    network = make_float64_network()
    rng = np.random.default_rng(3)
    x = rng.normal(size=(4, 40))
    y = rng.normal(size=40)

    def compute_loss() -> float:
        activations = x
        dropout_rng = np.random.default_rng(9)
        for weights, scale, shift in zip(
            network.weights, network.scales, network.shifts
        ):
            z = weights @ activations
            z = (z - z.mean(axis=1, keepdims=True)) / np.sqrt(
                z.var(axis=1, keepdims=True) + 1e-5
            )
            draws = (
                dropout_rng.bit_generator.random_raw(z.size // 4 + 1)
                .view(np.uint16)[: z.size]
                .reshape(z.shape)
            )
            activations = (
                np.maximum(scale * z + shift, 0)
                * (draws / 2**16 >= dropout)
                / (1 - dropout)
            )
        return np.mean(
            (network.weights[-1] @ activations + network.shifts[-1] - y) ** 2
        )

    first_layer_buffer = network.weights[0] @ x
    network.backpropagate(first_layer_buffer, y, dropout, np.random.default_rng(9))
    network.weight_slopes[0][:] = first_layer_buffer @ x.T
    numeric_gradient = []
    for i in range(len(network.gradient)):
        network.state[i] += 1e-6
        loss_plus = compute_loss()
        network.state[i] -= 2e-6
        numeric_gradient.append((loss_plus - compute_loss()) / 2e-6)
        network.state[i] += 1e-6
    assert_allclose(network.gradient, numeric_gradient, atol=1e-7)


def test_first_step_shrinks_penalized_parameters_by_learning_rate():
    network = make_float64_network()
    initial = make_float64_network()
    network.descend(rate=1e-3, l1_penalty=1.0, weight_decay=0.0)
    for updated, original in zip(
        [*network.weights, *network.scales], [*initial.weights, *initial.scales]
    ):
        assert_allclose(updated, original - 1e-3 * np.sign(original))
    for updated, original in zip(network.shifts, initial.shifts):
        assert_allclose(updated, original)


def test_sensitivity_matches_finite_differences():
    ensemble = Ensemble([make_float64_network()])
    x = np.random.default_rng(4).normal(size=(4, 50))
    steps = np.eye(4)[:, :, None] * 1e-7
    expected = [
        np.abs(ensemble.predict(x + step) - ensemble.predict(x - step)).sum() / 2e-7
        for step in steps
    ]
    assert_allclose(ensemble.sensitivity(x), expected, rtol=1e-5)


def test_members_stop_early_independently_and_restore_best_weights(planted, members):
    x, y = planted.validation()
    member_preds = FAST_ENSEMBLE.restore(NUM_FEATURES, members).member_predictions(x.T)
    assert any(len(member.losses) < FAST_ENSEMBLE.max_epochs for member in members)
    for member, predictions in zip(members, member_preds, strict=True):
        best_epoch = member.improved_epochs[-1]
        assert len(member.losses) == min(
            best_epoch + FAST_ENSEMBLE.patience, FAST_ENSEMBLE.max_epochs
        )
        assert max(np.diff(member.improved_epochs)) <= FAST_ENSEMBLE.patience
        assert (
            min(member.losses) >= member.losses[best_epoch - 1] - FAST_ENSEMBLE.min_gain
        )
        assert np.mean((y - predictions) ** 2) == pytest.approx(
            member.losses[best_epoch - 1], rel=1e-4
        )


def test_ensemble_learns_synthetic_signal(planted, training, members):
    ensemble = FAST_ENSEMBLE.restore(NUM_FEATURES, members)
    x, y = planted.held_out()
    assert r2(ensemble, x, y) > 0.15
    assert len({member.losses[0] for member in members}) == 3
    assert_allclose(ensemble.predict(x[:1].T), ensemble.predict(x.T)[:1])
    assert sum(ensemble.importances(LAYOUT.names).values()) == pytest.approx(1)
    totals = ensemble.sensitivity(planted.train()[0].T)
    assert_allclose(
        list(observed_importances(training, planted.fold, ensemble).values()),
        totals / totals.sum(),
    )


@pytest.mark.parametrize("place", [0, 1])
def test_standalone_network_matches_ensemble_member(planted, training, members, place):
    learner = replace(
        FAST_ENSEMBLE, first_seed=members[place].seed, n_members=1, max_epochs=2
    )
    [standalone] = dict(learner.train(training, planted.folds))[planted.fold]
    assert standalone.losses == members[place].losses[:2]


def test_training_does_not_depend_on_core_count(planted, training, monkeypatch):
    def train_and_get_losses(n_cores: int) -> list:
        monkeypatch.setattr(Shards, "cores", n_cores)
        [(_, trained)] = replace(FAST_ENSEMBLE, max_epochs=2, part_rows=2500).train(
            training, [planted.fold]
        )
        return [member.losses for member in trained]

    monkeypatch.setattr("rankfold.models.neural._MIN_TASK_VALUES", 1)
    assert train_and_get_losses(1) == train_and_get_losses(28)


def test_batches_are_full_and_cover_every_row_once():
    batches = shuffled_batches(45_000, 20_000, np.random.default_rng(0))
    assert list(map(len, batches)) == [20_000, 20_000, 5000]
    assert np.sort(np.concatenate(batches)).tolist() == list(range(45_000))


@pytest.mark.parametrize("n_parts", [1, 4])
def test_batch_size_does_not_depend_on_shard_count(planted, n_parts):
    learner = replace(
        FAST_ENSEMBLE,
        n_members=1,
        max_epochs=1,
        part_rows=math.ceil(planted.fold.n_train / n_parts),
    )
    with planted.training_set(28) as training:
        [(_, [member])] = learner.train(training, [planted.fold])
    full_batches = planted.fold.n_train / n_parts / learner.batch_rows
    assert (
        full_batches
        <= Network(NUM_FEATURES, learner.widths, member.kept_state).n_steps
        < full_batches + 1.1
    )


def test_empty_validation_set_falls_back_to_first_training_rows(spark):
    synthetic = SyntheticPanel(spark, stocks=7, years=[*range(2000, 2005), 2007])
    learner = replace(FAST_ENSEMBLE, n_members=1, max_epochs=1)
    with synthetic.training_set() as training:
        [(_, trained)] = learner.train(training, [synthetic.fold])
    errors = synthetic.y[:100] - learner.restore(NUM_FEATURES, trained).predict(
        synthetic.x[:100].T
    )
    assert trained[0].losses == pytest.approx([np.mean(errors**2)], rel=1e-4)

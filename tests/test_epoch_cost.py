"""Tests that each epoch sends one sum of model states per task rather than one per training partition."""

from __future__ import annotations

from rankfold.models import training_set
from rankfold.models.neural import NeuralEnsemble


def test_task_count_matches_cores_without_changing_averaged_states(
    spark, planted, monkeypatch
):
    estimator = NeuralEnsemble(
        widths=(4,), batch_rows=64, patience=2, n_members=2, max_epochs=2, part_rows=1
    )
    original_total = training_set.Shards.total
    task_counts = []

    def total_spy(shards, *args):
        task_counts.append(shards._blocks.rdd.getNumPartitions())
        return original_total(shards, *args)

    def train_and_get_states(cores: int) -> list:
        monkeypatch.setattr(training_set.Shards, "cores", cores)
        [(_, members)] = estimator.train(training, [planted.fold])
        return [member.state.tolist() for member in members]

    monkeypatch.setattr(training_set.Shards, "total", total_spy)
    with planted.training_set(20) as training:
        assert train_and_get_states(3) == train_and_get_states(4)
    assert task_counts == [3] * 3 + [4] * 3

"""Test that network training data for a single fold is partitioned with one shuffle."""

from __future__ import annotations

import numpy as np

from rankfold.models.neural import NeuralEnsemble, _FoldTasks


def test_single_fold_training_does_not_materialize_shards(planted):
    learner = NeuralEnsemble(
        widths=(4,), batch_rows=512, patience=1, n_members=1, max_epochs=1
    )
    with planted.training_set(5) as training:
        [(_, [member])] = learner.train(training, [planted.fold])
        assert len(member.losses) == 1 and not training._is_cached


def test_direct_partitioning_matches_regrouped_shards(planted):
    def collect_shard_bytes(shards) -> dict:
        with shards:
            return shards.total(
                lambda shard, _: [(shard.number, shard.values.tobytes())], None
            )

    fold = planted.folds[0]
    with planted.training_set(5) as training:
        direct = collect_shard_bytes(training.parts(fold, 2, 3))
        assert len(direct) == 6 and direct == collect_shard_bytes(
            training.regroup(6, _FoldTasks(fold, 0, 2, 3).route, np.float32)
        )

"""Test that models training concurrently on the same rows do not unpersist each other's cache."""

from __future__ import annotations

from dataclasses import replace

import numpy as np

from rankfold.models.neural import NeuralEnsemble
from rankfold.models.training_set import Shards


def test_shards_are_not_recomputed_when_one_consumer_exits_early(spark, planted):
    route_calls = spark.sparkContext.accumulator(0)

    def route(shard):
        route_calls.add(1)
        return [(0, slice(0, len(shard.target)))]

    def count_rows(shards) -> int:
        return shards.total(lambda shard, _: [("rows", len(shard.target))], None)[
            "rows"
        ]

    with planted.training_set(3) as training:
        with training.regroup(1, route, np.float32) as long_lived:
            with training.regroup(1, route, np.float32) as short_lived:
                assert count_rows(short_lived) == count_rows(long_lived)
            calls_before = route_calls.value
            assert (
                count_rows(long_lived)
                == count_rows(long_lived)
                == planted.fold.n_train + planted.fold.n_validation
            )
            assert route_calls.value == calls_before
        count_rows(long_lived)
        assert route_calls.value == calls_before + 3


def test_training_rows_stay_cached_after_another_network_finishes(planted, monkeypatch):
    slow_learner = NeuralEnsemble(
        widths=(4,), batch_rows=512, patience=5, n_members=1, max_epochs=2
    )
    original_total, cache_states = Shards.total, []

    def spy_total(shards, summarize, state):
        if state[0] == slow_learner:
            if not cache_states:
                list(
                    replace(slow_learner, max_epochs=1).train(training, [planted.fold])
                )
            cache_states.append(shards._blocks.storageLevel.useMemory)
        return original_total(shards, summarize, state)

    monkeypatch.setattr(Shards, "total", spy_total)
    with planted.training_set(2) as training:
        list(slow_learner.train(training, [planted.fold]))
    assert cache_states == [True] * 3

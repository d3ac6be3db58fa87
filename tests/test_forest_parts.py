"""Tests that forest training keeps one copy of the binned rows per task and does not shuffle them to every task group."""

from __future__ import annotations

import tracemalloc

import numpy as np

from rankfold.models.forest import _ForestTrainer
from rankfold.models.histograms import (
    BINNED_SCHEMA,
    GrowthConfig,
    OpenNode,
    to_record_batches,
    grow_trees_locally,
)
from tests.support import get_physical_plan

FEATURES, SHARDS, ROWS = 250, 30, 2000


def grow_tree_nodes(shard_order) -> list[dict]:
    def make_shard(shard_id: int) -> tuple:
        rng = np.random.default_rng(shard_id)
        bins = rng.integers(4, size=FEATURES * ROWS, dtype=np.uint8)
        return shard_id, bins.tobytes(), rng.normal(size=ROWS).tobytes(), 0, 0

    config = GrowthConfig(
        [(3, 10_000)], np.tile([0.0, 1.0, 2.0], (FEATURES, 1)), 1, 1, 0
    )
    batches = to_record_batches(
        map(make_shard, shard_order), f"{BINNED_SCHEMA}, part long, team long", 1
    )
    request = config, {0: [OpenNode((), 1, SHARDS * ROWS, (0,))]}
    return [
        node
        for batch in grow_trees_locally(batches, request)
        for node in batch.to_pylist()
    ]


def test_task_holds_one_copy_of_bins_sorted_by_shard():
    expected = grow_tree_nodes(range(SHARDS))
    tracemalloc.start()
    try:
        nodes = grow_tree_nodes(reversed(range(SHARDS)))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.5 * FEATURES * SHARDS * ROWS
    assert len(nodes) > 1 and nodes == expected


def test_task_groups_read_single_partition_in_parallel_without_shuffle(
    planted, monkeypatch
):
    monkeypatch.setattr("rankfold.models.training_set.Shards.cores", 4)
    with planted.training_set(3) as training, _ForestTrainer(
        training, planted.fold, 8, 1
    ) as trainer:
        assert (
            "Exchange"
            not in get_physical_plan(trainer._binned).partition("InMemoryRelation")[0]
        )
        assignments = trainer._binned.selectExpr(
            "spark_partition_id()", "team", "shard"
        ).collect()
        assert trainer._cached.count() == 3
    assert sorted(map(tuple, assignments)) == [
        (group_id, group_id, shard_id) for group_id in range(4) for shard_id in range(3)
    ]

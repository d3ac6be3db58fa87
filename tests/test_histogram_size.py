"""Tests that serialized histograms are smaller than their in-memory form and produce the same split."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from rankfold.models.histograms import (
    GrowthConfig,
    OpenNode,
    compute_node_stats,
    grow_trees_locally,
    split_nodes,
)


def test_node_stats_include_sums_only_for_non_empty_bins():
    rng = np.random.default_rng(0)
    n_rows = 5000
    n_features = 50
    bins = rng.integers(16, size=(n_features, n_rows), dtype=np.uint8)
    target = rng.normal(size=n_rows)
    partition = {
        "shard": [0],
        "bins": [bins.tobytes()],
        "target": [target.tobytes()],
        "part": [0],
        "team": [0],
    }
    config = GrowthConfig(
        [(n_features, 2000)], np.tile(np.arange(31.0), (n_features, 1)), 1, 1, 0
    )
    batches = [pa.record_batch(partition)]
    request = (config, {0: [OpenNode((), 1, n_rows, (0,))]})
    [node_stats] = compute_node_stats(iter(batches), request)
    [distributed_nodes], [local_nodes] = split_nodes(
        iter([node_stats]), request
    ), grow_trees_locally(iter(batches), request)
    assert node_stats.nbytes < n_features * (32 * 2 + 16 * 8) + 400
    assert len(distributed_nodes) == 3 and distributed_nodes.drop_columns(
        "place"
    ).equals(local_nodes.drop_columns("place"))

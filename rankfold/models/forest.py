"""Random forests trained with distributed histogram aggregation.

Features are discretized into quantile bins once. In each pass, tasks build histograms for the open
nodes, Spark shuffles them by node, and the best splits are selected from the merged histograms. For a
small node, a single task builds the whole subtree instead (Panda et al., 2009). Nodes are written directly
to a table. All forests in a tuning grid share the binned rows, the bootstrap samples and the passes.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfold.concurrency import map_concurrently
from rankfold.models.histograms import (
    BINNED_SCHEMA,
    NODE_STATS_SCHEMA,
    NODE_SCHEMA,
    GrowthConfig,
    OpenNode,
    GrowthRequest,
    to_record_batches,
    bin_features,
    compute_node_stats,
    grow_trees_locally,
    split_nodes,
)
from rankfold.models.shard import Shard
from rankfold.models.training_set import PartialAggregates, TrainingSet, broadcast_state
from rankfold.models.trees import Forests
from rankfold.models.tuning import Candidate, chosen, mark_best
from rankfold.operators.folds import Fold
from rankfold.settings import max_broadcast_rows, max_task_rows
from rankfold.storage import scratch_folder

_CONCURRENT_FOLDS = 2
_QUANTILE_SUBSET_ROWS = 8192
# Bin indices that fit in a task's memory budget for one full row. Each takes one byte and is stored once.
_BINS_PER_TASK_ROW = 2048
# Approximate size of an open node, including its path, measured in broadcast rows.
_ROWS_PER_OPEN_NODE = 20
# Below this many bytes per partition, shuffling a node's rows is cheaper than shuffling its histograms.
_SHUFFLE_BYTES_PER_PART = 200_000


@dataclass(frozen=True)
class RandomForest:
    """Tunes ``max_features`` and ``min_leaf`` on small forests, then trains a full forest with the best pair.

    Results depend only on the data and these parameters. Core counts and memory limits only affect how
    the work is partitioned.
    """

    n_trees: int = 300
    n_tuning_trees: int = 50
    max_features: Sequence[int] = (3, 5, 10, 20, 30, 50)
    min_leaf: Sequence[int] = (5000, 10_000)
    n_bins: int = 32
    seed: int = 42

    def __post_init__(self) -> None:
        if not 2 <= self.n_bins <= 256 or min(*self.max_features, *self.min_leaf) < 1:
            raise ValueError(
                "A forest needs between 2 and 256 bins, and at least one feature and row per split"
            )

    def candidates(
        self, training: TrainingSet, fold: Fold
    ) -> tuple[list[Candidate], Forests]:
        """Return a validated candidate for each grid point, along with all their forests as one table."""
        with _ForestTrainer(training, fold, self.n_bins, self.seed) as trainer:
            return self._tune(trainer)

    def tuned(self, training: TrainingSet, fold: Fold) -> Candidate:
        """Return the best hyperparameters with a full-size forest, refit on the training rows only."""
        with _ForestTrainer(training, fold, self.n_bins, self.seed) as trainer:
            params = chosen(self._tune(trainer)[0], fold).settings
            return Candidate(
                fold,
                params,
                trainer.grow([tuple(params.values())], self.n_trees),
                chosen=True,
            )

    def fit(
        self, training: TrainingSet, folds: Sequence[Fold]
    ) -> Iterable[tuple[Fold, Forests]]:
        return map_concurrently(
            training.spark,
            lambda fold: (fold, self.tuned(training, fold).model),
            folds,
            _CONCURRENT_FOLDS,
        )

    def _tune(self, trainer: _ForestTrainer) -> tuple[list[Candidate], Forests]:
        training = trainer.training
        fold = trainer.fold
        grid = list(product(self.max_features, self.min_leaf))
        forests = trainer.grow(grid, self.n_tuning_trees)
        candidates = [
            Candidate(
                fold,
                {"max_features": max_features, "min_leaf": min_leaf},
                forests.only(forest_id),
            )
            for forest_id, (max_features, min_leaf) in enumerate(grid)
        ]
        validation_df = training.rows.filter(
            f"year > {fold.last_train_year} AND year < {fold.test_year}"
        )
        return (
            mark_best(
                candidates, forests.squared_errors(validation_df, training.layout)
            ),
            forests,
        )


class _ForestTrainer:
    """Caches a fold's binned training rows and trains forests on them.

    Histograms are shuffled once per row partition (``part``), so partitions are as large as a task allows.
    If that leaves cores idle, each partition is replicated across tree groups (``team``), each of which
    trains a subset of the trees. A single partition is read only once per forest, so in that case all
    groups read the same cached shards and no shuffle is needed.
    """

    def __init__(self, training: TrainingSet, fold: Fold, n_bins: int, seed: int):
        self.training = training
        self.fold = fold
        self._seed = seed
        edges = training.total(_quantile_sums, (fold, n_bins))["edges"] / fold.n_train
        # Shift edges up so that rounding error from averaging cannot leave one just below a tied value.
        self._edges = edges = edges + 1e-12 * np.abs(edges)
        max_partition_rows = (
            max_task_rows(training.spark) * _BINS_PER_TASK_ROW // max(len(edges), 256)
        )
        self._n_parts = n_partitions = min(
            math.ceil(fold.n_train / max_partition_rows), training.n_shards
        )
        self._n_teams = max(
            min(training.cores, 2 * training.n_shards) // n_partitions, 1
        )
        self._gathered_rows = min(
            max_partition_rows, n_partitions * _SHUFFLE_BYTES_PER_PART // len(edges)
        )

        def bin_shard(shard: Shard) -> tuple[int, bytes, bytes]:
            rows = shard.training(fold)
            bins = np.hstack(
                [bin_features(features, edges) for features, _ in shard.pieces(rows)]
            )
            return shard.number, bins.tobytes(), shard.target[rows].tobytes()

        def bin_shards(shards: Iterator[Shard]) -> Iterator[pa.RecordBatch]:
            return to_record_batches(
                (bin_shard(shard) for shard in shards if shard.training(fold).stop),
                BINNED_SCHEMA,
                1,
            )

        shards_df = training.map_shards(bin_shards, BINNED_SCHEMA).selectExpr(
            "*", f"shard % {n_partitions} AS part"
        )
        if n_partitions == 1:
            self._cached = shards_df.persist()
            tree_groups_df = training.spark.range(
                self._n_teams, numPartitions=self._n_teams
            ).toDF("team")
            self._binned = shards_df.coalesce(1).crossJoin(
                tree_groups_df.hint("shuffle_replicate_nl")
            )
        else:
            self._cached = self._binned = (
                shards_df.selectExpr(
                    "*", f"explode(sequence(0, {self._n_teams - 1})) AS team"
                )
                .repartitionById(
                    n_partitions * self._n_teams,
                    F.expr(f"int(part * {self._n_teams} + team)"),
                )
                .sortWithinPartitions("shard")
                .persist()
            )

    def __enter__(self) -> _ForestTrainer:
        return self

    def __exit__(self, *_: object) -> None:
        self._cached.unpersist()

    def grow(self, grid: Sequence[tuple[int, int]], n_trees: int) -> Forests:
        """Train one forest per ``(max_features, min_leaf)`` pair.

        Each pass pops as many open nodes off a stack as the broadcast limit allows and collects only their
        splits. The stack size is therefore bounded by that limit times the depth, regardless of tree size.
        """
        spark = self.training.spark
        # Materialize the cache up front; otherwise the tree group tasks would bin the shards sequentially.
        self._cached.count()
        config = GrowthConfig(
            grid, self._edges, self._seed, self._n_teams, self._gathered_rows
        )
        nodes_per_pass = max(max_broadcast_rows(spark) // _ROWS_PER_OPEN_NODE, 1)
        root = OpenNode((), 1, self.fold.n_train, tuple(range(len(grid))))
        pending = [(tree, root) for tree in range(n_trees)]
        scratch_dir = scratch_folder(spark)
        output_paths = []
        while pending:
            nodes = defaultdict(list)
            for tree, node in sorted(pending[-nodes_per_pass:]):
                nodes[tree].append(node)
            del pending[-nodes_per_pass:]
            output_paths.append(f"{scratch_dir}/pass{len(output_paths)}")
            with broadcast_state(spark, (config, nodes)) as get_request:
                self._advance(get_request).write.parquet(output_paths[-1])
            splits = (
                spark.read.schema(NODE_SCHEMA)
                .parquet(output_paths[-1])
                .filter("place >= 0")
                .collect()
            )
            splits.sort(key=lambda row: (row.tree, row.place, row.forest))
            for (tree, node_idx), node_splits in groupby(
                splits, key=lambda row: (row.tree, row.place)
            ):
                pending += [
                    (tree, child)
                    for child in config.children(nodes[tree][node_idx], node_splits)
                ]
        return Forests(
            spark.read.schema(NODE_SCHEMA).parquet(*output_paths), len(grid), n_trees
        )

    def _advance(self, get_request: Callable[[], GrowthRequest]) -> DataFrame:
        if self._n_parts == 1:
            return self._binned.mapInArrow(
                lambda batches: grow_trees_locally(batches, get_request()), NODE_SCHEMA
            )
        return (
            self._binned.mapInArrow(
                lambda batches: compute_node_stats(batches, get_request()),
                NODE_STATS_SCHEMA,
            )
            .repartition(self._n_parts * self._n_teams, "tree", "place")
            .sortWithinPartitions("tree", "place", "part")
            .mapInArrow(
                lambda batches: split_nodes(batches, get_request()), NODE_SCHEMA
            )
        )


def _quantile_sums(shard: Shard, request: tuple[Fold, int]) -> PartialAggregates:
    """Yield quantiles of strided row subsets, weighted by row count. Their mean gives the bin edges."""
    fold, n_bins = request
    n_rows = shard.training(fold).stop
    n_subsets = math.ceil(n_rows / _QUANTILE_SUBSET_ROWS)
    for offset in range(n_subsets):
        features = shard.layout.expand(shard.inputs[:, offset:n_rows:n_subsets])
        features.sort(axis=1)
        subset_size = features.shape[1]
        yield "edges", subset_size * features[
            :, np.arange(1, n_bins) * (subset_size - 1) // n_bins
        ]

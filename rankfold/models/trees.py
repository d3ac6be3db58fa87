"""Fitted forests, stored as a DataFrame of nodes because at a fixed leaf size they grow with the data."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfold.models.histograms import MAX_DEPTH
from rankfold.models.shard import CHUNK_ROWS, arrays_to_matrix
from rankfold.models.training_set import with_predictions
from rankfold.operators.cross_section import KEYS
from rankfold.operators.features import FeatureLayout
from rankfold.settings import max_broadcast_rows, max_task_rows

_TREE_KEYS = ["forest", "tree"]
_ROUTING_COLUMNS = [*_TREE_KEYS, "node", "feature", "cut", "mean"]
# Number of nodes a task can hold for each panel row in its row limit.
_NODES_PER_TASK_ROW = 8


@dataclass(frozen=True)
class Forests:
    """The ``nodes`` of ``count`` zero-indexed forests with ``n_trees`` trees each. Each forest is one model."""

    nodes: DataFrame
    count: int
    n_trees: int

    def only(self, forest: int) -> Forests:
        return Forests(
            self.nodes.filter(f"forest = {forest}").withColumn("forest", F.lit(0)),
            1,
            self.n_trees,
        )

    def leaf_counts(self) -> list[int]:
        return [
            n
            for _, n in sorted(
                self.nodes.filter("feature < 0").groupBy("forest").count().collect()
            )
        ]

    def split_counts(self) -> Counter[int]:
        """Count the splits on each feature index across all trees."""
        return Counter(
            dict(self.nodes.filter("feature >= 0").groupBy("feature").count().collect())
        )

    def importances(self, feature_names: Sequence[str]) -> dict[str, float | None]:
        """Return each feature's mean share of a tree's squared error reduction, or None if no tree splits."""
        gains = (
            self.nodes.filter("feature >= 0")
            .groupBy(*_TREE_KEYS, "feature")
            .agg(F.sum("gain").alias("gain"))
        )
        tree_shares = gains.selectExpr(
            "feature", "gain / sum(gain) OVER (PARTITION BY forest, tree) AS share"
        )
        shares = dict(tree_shares.groupBy("feature").sum("share").collect())
        total = math.fsum(shares.values())
        return {
            name: shares.get(i, 0.0) / total if shares else None
            for i, name in enumerate(feature_names)
        }

    def squared_errors(
        self, df: DataFrame, layout: FeatureLayout
    ) -> list[tuple[float, float]]:
        """Return the sum of squared errors and the sum of squared targets for each forest."""
        sse_exprs = [
            f"sum(pow(y_true - predictions[{forest}], 2))"
            for forest in range(self.count)
        ]
        *forest_sse, sst = (
            self.score(df, layout)
            .selectExpr(*sse_exprs, "sum(y_true * y_true)")
            .first()
        )
        return [(sse or 0.0, sst or 0.0) for sse in forest_sse]

    def score(self, df: DataFrame, layout: FeatureLayout) -> DataFrame:
        """Add ``y_true`` and a ``predictions`` array with one element per forest.

        The nodes are broadcast if they fit within the broadcast limit. Otherwise, each block of rows is
        scored against each page of nodes, and the partial predictions are summed per row.
        """
        if self.nodes.count() <= max_broadcast_rows(df.sparkSession):
            return with_predictions(df, layout, [self.in_memory().predict])
        scored_df = df.join(self._score_in_pages(df, layout), list(KEYS))
        return scored_df.withColumn("y_true", F.expr("nvl(ret_excess, 0D)"))

    def in_memory(self) -> FlatTrees:
        return FlatTrees(
            self.nodes.select(_ROUTING_COLUMNS).toArrow(), self.count, self.n_trees
        )

    def _score_in_pages(self, df: DataFrame, layout: FeatureLayout) -> DataFrame:
        rows_per_task = max_task_rows(df.sparkSession)
        n_forests = self.count
        n_trees = self.n_trees
        pages, n_pages = self._pages(rows_per_task * _NODES_PER_TASK_ROW)
        n_blocks = max(1, math.ceil(df.count() / rows_per_task))
        pages = pages.selectExpr(
            "*", f"explode(sequence(0L, {n_blocks - 1}L)) AS block"
        )
        blocks = df.selectExpr(
            *KEYS,
            f"{layout.inputs()} AS inputs",
            f"pmod(xxhash64({', '.join(KEYS)}), {n_blocks}) AS block",
            f"explode(sequence(0L, {n_pages - 1}L)) AS page",
        )

        def score_page(block: pa.Table, page: pa.Table) -> pa.Table:
            trees = FlatTrees(page, n_forests, n_trees)
            batches = filter(len, block.to_batches(CHUNK_ROWS))
            preds = [
                trees.predict(
                    layout.expand(arrays_to_matrix(batch["inputs"]))
                ).T.ravel()
                for batch in batches
            ]
            row_preds = pa.ListArray.from_arrays(
                range(0, len(block) * n_forests + 1, n_forests),
                np.concatenate([[], *preds]),
            )
            return block.select(list(KEYS)).append_column("shares", row_preds)

        cogrouped = blocks.groupBy("block", "page").cogroup(
            pages.groupBy("block", "page")
        )
        partial_df = cogrouped.applyInArrow(
            score_page, "permno bigint, month_end date, shares array<double>"
        )
        sums_sql = ", ".join(f"sum(shares[{forest}])" for forest in range(n_forests))
        return partial_df.groupBy(*KEYS).agg(
            F.expr(f"array({sums_sql}) AS predictions")
        )

    def _pages(self, page_size: int) -> tuple[DataFrame, int]:
        """Split the nodes into pages of about ``page_size`` and return them with the page count.

        Nodes are ordered by tree, then depth-first. A page that starts mid-tree also includes the ancestors
        of its first node, which are the only ancestors missing from that page. Each leaf is on exactly one page.
        """
        depth_sql = "length(bin(node)) - 1"
        dfs_window = f"PARTITION BY forest, tree ORDER BY shiftleft(node, {MAX_DEPTH} - ({depth_sql})), node"
        tree_offsets = self.nodes.groupBy(_TREE_KEYS).count()
        tree_offsets = tree_offsets.selectExpr(
            *_TREE_KEYS, "sum(count) OVER (ORDER BY forest, tree) - count AS start"
        )
        paged_df = self.nodes.join(F.broadcast(tree_offsets), _TREE_KEYS)
        paged_df = paged_df.selectExpr(
            *_ROUTING_COLUMNS,
            f"start + row_number() OVER ({dfs_window}) - 1 AS position",
        )
        paged_df = paged_df.selectExpr("*", f"position DIV {page_size} AS page")
        ancestor_keys = paged_df.filter(
            f"position % {page_size} = 0 AND node > 1"
        ).selectExpr(
            *_TREE_KEYS,
            "page",
            f"explode(transform(sequence(1, {depth_sql}), up -> shiftright(node, up))) AS node",
        )
        ancestors = self.nodes.select(_ROUTING_COLUMNS).join(
            ancestor_keys, [*_TREE_KEYS, "node"]
        )
        return paged_df.drop("position").unionByName(ancestors), math.ceil(
            self.nodes.count() / page_size
        )


class FlatTrees:
    """A set of nodes stored as flat arrays. Traversal is vectorized over rows, so cost scales with tree depth."""

    def __init__(self, nodes: pa.Table, n_forests: int, n_trees: int):
        nodes = nodes.sort_by([(name, "ascending") for name in (*_TREE_KEYS, "node")])
        forest_ids, tree_ids, node_ids, features, thresholds, means = (
            nodes[name].to_numpy() for name in _ROUTING_COLUMNS
        )
        n_nodes, is_leaf = len(node_ids), features < 0
        # Leaves point to themselves, as does a zero-valued sentinel node that represents all missing children.
        children = np.repeat(np.arange(n_nodes + 1), 2).reshape(-1, 2)
        self._roots = []
        tree_offsets = np.flatnonzero(node_ids == 1)
        for start, end in zip(tree_offsets, [*tree_offsets[1:], n_nodes]):
            tree_node_ids = node_ids[start:end]
            internal_idx = start + np.flatnonzero(~is_leaf[start:end])
            child_ids = 2 * node_ids[internal_idx, None] + [0, 1]
            child_idx = tree_node_ids[:-1].searchsorted(child_ids)
            children[internal_idx] = np.where(
                tree_node_ids[child_idx] == child_ids, start + child_idx, n_nodes
            )
            self._roots.append(
                (
                    int(forest_ids[start]),
                    int(start),
                    int(tree_node_ids[-1]).bit_length() - 1,
                )
            )
        self._children = children.ravel()
        self._n_forests = n_forests
        self._features = np.append(features.clip(0), 0)
        self._cuts = np.append(thresholds, 0)
        self._shares = np.append(means * is_leaf / n_trees, 0)

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the stored leaves' contribution to the prediction for each forest and row."""
        n_rows = features.shape[1]
        flat_features = features.ravel()
        row_idx = np.arange(n_rows)
        predictions = np.zeros((self._n_forests, n_rows))
        for forest, node, depth in self._roots:
            for _ in range(depth):
                values = flat_features.take(
                    self._features.take(node, mode="clip") * n_rows + row_idx,
                    mode="clip",
                )
                node = self._children.take(
                    2 * node + (values > self._cuts.take(node, mode="clip")),
                    mode="clip",
                )
            predictions[forest] += self._shares.take(node, mode="clip")
        return predictions

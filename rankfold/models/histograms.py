"""Executor-side tree training: build histograms, select splits, and grow small subtrees locally.

A tree's bootstrap sample is seeded by its tree ID, and a node's feature permutation by its position in
the tree. Trees with the same ID in different forests are therefore identical until their hyperparameters
produce different splits, and histograms for their shared nodes are computed only once.

The root is node 1, and the children of node n are 2n and 2n + 1.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rankfold.functions.frames import field_names

BINNED_SCHEMA = "shard long, bins binary, target binary"
NODE_STATS_SCHEMA = "tree long, place long, part long, evidence binary"
# ``cut`` is the split threshold: values <= cut go left. Leaves have feature -1. ``place`` is the node's index
# among its tree's open nodes in the pass if its children may still need splitting, and -1 otherwise.
NODE_SCHEMA = (
    "forest long, tree long, node long, mean double, feature long, cut double, gain double, "
    "place long, bin long, n_left double, n_right double"
)
MAX_DEPTH = 60

# A per-row gain below this fraction of a node's squared mean is treated as floating-point noise.
_NOISE_FLOOR = 1e-20
# Gains within this relative tolerance are tied, so that summation order cannot affect the chosen split.
_TIE_TOLERANCE = 1e-9
_CACHED_ROWS = 16_384
# Rows per cell above which a joint histogram of two features is worth the cost of zeroing and summing it.
_ROWS_PER_JOINT_CELL = 2
_LEAF = (-1, 0.0, 0.0, -1, 0, 0.0, 0.0)

# Path from the root to a node, as (feature, highest left bin, goes right) for each split.
Path = tuple[tuple[int, int, bool], ...]


class OpenNode(NamedTuple):
    """A node with ``n`` sampled rows that is shared by ``forests`` and has not been split yet."""

    path: Path
    number: int
    n: float
    forests: tuple[int, ...]


class BinnedSample(NamedTuple):
    """Rows stored as one array of bin indices per feature. ``amounts`` packs each row's bootstrap weight
    (real part) and weighted target (imaginary part), so that one addition accumulates both.
    """

    bins: Sequence[np.ndarray]
    amounts: np.ndarray

    def histogram(
        self, features: np.ndarray, rows: np.ndarray, n_bins: int
    ) -> np.ndarray:
        """Build one histogram per feature. For large inputs, use the marginals of pairwise joint histograms."""
        n_pairs = (
            len(features) // 2 if len(rows) > _ROWS_PER_JOINT_CELL * n_bins**2 else 0
        )
        features_a, features_b, unpaired = np.split(features, [n_pairs, 2 * n_pairs])
        joint = np.zeros((n_pairs, n_bins**2), complex)
        single = np.zeros((len(unpaired), n_bins), complex)
        for start in range(0, len(rows), _CACHED_ROWS):
            chunk = rows[start : start + _CACHED_ROWS]
            row_stats = self.amounts.take(chunk, mode="clip")
            for hist, feature_a, feature_b in zip(joint, features_a, features_b):
                cells = self.bins[feature_a].take(chunk, mode="clip") * np.uint16(
                    n_bins
                )
                cells += self.bins[feature_b].take(chunk, mode="clip")
                np.add.at(hist, cells.astype(np.intp), row_stats)
            for hist, feature in zip(single, unpaired):
                np.add.at(
                    hist,
                    self.bins[feature].take(chunk, mode="clip").astype(np.intp),
                    row_stats,
                )
        joint = joint.reshape(n_pairs, n_bins, n_bins)
        return np.concatenate([joint.sum(axis=2), joint.sum(axis=1), single])

    def follow(self, rows: np.ndarray, branch: tuple[int, int, bool]) -> np.ndarray:
        feature, split_bin, goes_right = branch
        bins = self.bins[feature].take(rows, mode="clip")
        return rows.compress(bins > split_bin if goes_right else bins <= split_bin)


@dataclass(frozen=True)
class GrowthConfig:
    """Tree training configuration: each forest's ``(max_features, min_leaf)`` and each feature's bin edges.

    A node with at most ``gathered_rows`` rows is shuffled to a single task, which builds its whole subtree.
    """

    settings: Sequence[tuple[int, int]]
    edges: np.ndarray
    seed: int
    n_teams: int
    gathered_rows: int

    def can_split(self, forest: int, n_rows: float, depth: int) -> bool:
        return n_rows >= 2 * self.settings[forest][1] and depth < MAX_DEPTH

    def features(self, tree: int, node: OpenNode) -> np.ndarray:
        """Sample a node's candidate features; each forest uses a prefix. An unsplittable root needs one for its mean."""
        sizes = (
            self.settings[forest][0]
            for forest in node.forests
            if self.can_split(forest, node.n, len(node.path))
        )
        order = np.random.default_rng([self.seed, tree, 0, node.number]).permutation(
            len(self.edges)
        )
        return order[: max(sizes, default=1)]

    def count(
        self, tree: int, node: OpenNode, sample: BinnedSample, rows: np.ndarray
    ) -> np.ndarray:
        return sample.histogram(
            self.features(tree, node), rows, self.edges.shape[1] + 1
        )

    def split(
        self, tree: int, node: OpenNode, hist: np.ndarray, node_idx: int = -1
    ) -> list[tuple]:
        """Return ``NODE_SCHEMA`` records for each forest's best valid split and any children that cannot be split.

        ``gain`` is the reduction in the sum of squared errors. A node with no gain becomes a leaf.
        """
        features = self.features(tree, node)
        left = hist.cumsum(axis=1)
        records = []
        n_left, total_left = left.real, left.imag
        n, total = n_left[0, -1], total_left[0, -1]
        gains = (
            (total_left - n_left * (total / n)) ** 2
            * n
            / np.maximum(n_left * (n - n_left), 1)
        )
        gains *= gains > _NOISE_FLOOR * total**2 / n
        smaller_child_size = np.minimum(n_left, n - n_left)
        for forest in node.forests:
            max_features, min_leaf = self.settings[forest]
            valid_gains = gains[:max_features] * (
                smaller_child_size[:max_features] >= min_leaf
            )
            feature_idx, split_bin = best = divmod(
                int((valid_gains >= (1 - _TIE_TOLERANCE) * valid_gains.max()).argmax()),
                hist.shape[1],
            )
            if not valid_gains[best]:
                records.append((forest, tree, node.number, total / n, *_LEAF))
                continue
            feature = int(features[feature_idx])
            children = (left[best], left[feature_idx, -1] - left[best])
            best_split = (
                feature,
                self.edges[feature, split_bin],
                valid_gains[best],
                node_idx,
                split_bin,
                children[0].real,
                children[1].real,
            )
            records.append((forest, tree, node.number, total / n, *best_split))
            for goes_right, child in enumerate(children):
                if not self.can_split(forest, child.real, len(node.path) + 1):
                    records.append(
                        (
                            forest,
                            tree,
                            2 * node.number + goes_right,
                            child.imag / child.real,
                            *_LEAF,
                        )
                    )
        return records

    def children(self, node: OpenNode, records: Iterable[Sequence]) -> list[OpenNode]:
        """Return the child nodes that still need splitting, given the records from :meth:`split`."""
        forests_by_child = defaultdict(list)
        for forest, _, _, _, feature, _, _, _, split_bin, *child_sizes in records:
            for goes_right, n in zip((False, True), child_sizes):
                if self.can_split(forest, n, len(node.path) + 1):
                    forests_by_child[
                        (*node.path, (feature, split_bin, goes_right)),
                        2 * node.number + goes_right,
                        n,
                    ].append(forest)
        return [
            OpenNode(*child, tuple(forests))
            for child, forests in forests_by_child.items()
        ]

    def finish(
        self, tree: int, node: OpenNode, sample: BinnedSample, rows: np.ndarray
    ) -> Iterator[tuple]:
        """Recursively build a node's subtrees from all of its rows, yielding ``NODE_SCHEMA`` records."""
        records = self.split(tree, node, self.count(tree, node, sample, rows))
        yield from records
        for child in self.children(node, records):
            yield from self.finish(
                tree, child, sample, sample.follow(rows, child.path[-1])
            )


# The training configuration and one pass's open nodes, keyed by tree ID and sorted by path.
GrowthRequest = tuple[GrowthConfig, Mapping[int, Sequence[OpenNode]]]


def to_record_batches(
    rows: Iterable[tuple], schema: str, batch_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batched(rows, batch_size):
        yield pa.record_batch(
            [list(values) for values in zip(*batch)], names=field_names(schema)
        )


def bin_features(features: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return each value's bin index: the number of its feature's edges that are strictly below it."""
    bins = np.zeros(features.shape, np.uint8)
    for feature_bins, values, thresholds in zip(bins, features, edges):
        (values > thresholds[:, None]).sum(axis=0, dtype=np.uint8, out=feature_bins)
    return bins


def bootstrap_counts(seed: int, tree: int, shard: int, size: int) -> np.ndarray:
    """Return a tree's bootstrap count for each row of a shard. Counts are recomputed every pass, not stored."""
    return np.bincount(
        np.random.default_rng([seed, tree, shard + 1]).integers(size, size=size),
        minlength=size,
    )


def grow_trees_locally(
    batches: Iterator[pa.RecordBatch], request: GrowthRequest
) -> Iterator[pa.RecordBatch]:
    """Build the full subtrees of one tree group's open nodes when a single partition holds all the rows."""
    records = (
        row
        for _, tree, _, *node_data in _iter_node_rows(batches, request)
        for row in request[0].finish(tree, *node_data)
    )
    return to_record_batches(records, NODE_SCHEMA, 10_000)


def compute_node_stats(
    batches: Iterator[pa.RecordBatch], request: GrowthRequest
) -> Iterator[pa.RecordBatch]:
    """Emit each open node's histogram, or its rows if the node is small, for one partition and tree group."""
    config = request[0]

    def build_payload(
        tree: int, node: OpenNode, sample: BinnedSample, rows: np.ndarray
    ) -> object:
        if node.n <= config.gathered_rows:
            return (
                np.stack([feature_bins.take(rows) for feature_bins in sample.bins]),
                sample.amounts[rows],
            )
        return _pack_histogram(config.count(tree, node, sample, rows))

    records = (
        (
            tree,
            node_idx,
            partition_id,
            pickle.dumps(build_payload(tree, node, sample, rows)),
        )
        for partition_id, tree, node_idx, node, sample, rows in _iter_node_rows(
            batches, request
        )
    )
    return to_record_batches(records, NODE_STATS_SCHEMA, 64)


def split_nodes(
    batches: Iterator[pa.RecordBatch], request: GrowthRequest
) -> Iterator[pa.RecordBatch]:
    """Merge each node's per-partition results, then split it once or, if it is small, build its whole subtree."""
    config, nodes = request

    def iter_records() -> Iterator[tuple]:
        stats_rows = (row for batch in batches for row in zip(*batch.columns))
        for (tree, node_idx), group in groupby(
            stats_rows, key=lambda row: (row[0].as_py(), row[1].as_py())
        ):
            node, payloads = nodes[tree][node_idx], (
                pickle.loads(row[-1].as_buffer()) for row in group
            )
            if node.n <= config.gathered_rows:
                sample = BinnedSample(*map(np.hstack, zip(*payloads)))
                yield from config.finish(
                    tree, node, sample, np.arange(len(sample.amounts))
                )
            else:
                yield from config.split(
                    tree,
                    node,
                    sum(_unpack_histogram(*packed) for packed in payloads),
                    node_idx,
                )

    return to_record_batches(iter_records(), NODE_SCHEMA, 10_000)


def _pack_histogram(hist: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Losslessly encode a histogram as counts in the smallest integer dtype and target sums of non-empty bins."""
    counts = hist.real.astype(np.min_scalar_type(int(hist.real.max())))
    return counts, hist.imag[counts > 0].tobytes()


def _unpack_histogram(counts: np.ndarray, sums: bytes) -> np.ndarray:
    hist = counts.astype(complex)
    hist.imag[counts > 0] = np.frombuffer(sums)
    return hist


class _BinnedPart(NamedTuple):
    """One tree group's copy of a partition: bins per feature and targets per shard, in the same row order."""

    number: int
    team: int
    bins: Sequence[np.ndarray]
    targets: Mapping[int, np.ndarray]


def _load_part(
    batches: Iterable[pa.RecordBatch], n_features: int
) -> _BinnedPart | None:
    """Concatenate shards in ID order, regardless of arrival order, without holding two full copies of the bins."""
    bins = [bytearray() for _ in range(n_features)]
    targets = {}
    for batch in batches:
        for row in range(len(batch)):
            partition_id, tree_group, shard = (
                batch[name][row].as_py() for name in ("part", "team", "shard")
            )
            targets[shard] = np.frombuffer(batch["target"][row].as_py())
            for buffer, chunk in zip(
                bins,
                np.frombuffer(batch["bins"][row].as_buffer(), np.uint8).reshape(
                    n_features, -1
                ),
            ):
                buffer += chunk.data
    if not targets:
        return None
    sizes = [len(target) for target in targets.values()]
    spans = [
        slice(end - size, end)
        for _, size, end in sorted(zip(targets, sizes, accumulate(sizes)))
    ]
    for feature, buffer in enumerate(bins):
        bins[feature] = np.frombuffer(buffer, np.uint8)
        bins[feature][:] = np.concatenate([bins[feature][span] for span in spans])
    return _BinnedPart(partition_id, tree_group, bins, dict(sorted(targets.items())))


def _iter_node_rows(
    batches: Iterable[pa.RecordBatch], request: GrowthRequest
) -> Iterator[tuple[int, int, int, OpenNode, BinnedSample, np.ndarray]]:
    """Yield (partition ID, tree, node index, node, sample, row indices) for the tree group's non-empty nodes."""
    config, nodes = request
    partition = _load_part(batches, len(config.edges))
    if partition is None:
        return
    row_stats = 1 + 1j * np.concatenate(list(partition.targets.values()))
    for tree in list(nodes)[partition.team :: config.n_teams]:
        weights = np.concatenate(
            [
                bootstrap_counts(config.seed, tree, shard, len(target))
                for shard, target in partition.targets.items()
            ]
        )
        sample = BinnedSample(partition.bins, row_stats * weights)
        paths = list(enumerate(node.path for node in nodes[tree]))
        for node_idx, rows in _route_rows(paths, sample, np.flatnonzero(weights > 0)):
            yield partition.number, tree, node_idx, nodes[tree][node_idx], sample, rows


def _route_rows(
    paths: Sequence[tuple[int, Path]],
    sample: BinnedSample,
    rows: np.ndarray,
    depth: int = 0,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the rows that reach each indexed path's node. Paths must be sorted; shared splits are applied once."""
    for branch, group in groupby(paths, key=lambda entry: entry[1][depth : depth + 1]):
        if not branch:
            yield from ((node_idx, rows) for node_idx, _ in group)
        elif len(child_rows := sample.follow(rows, branch[0])):
            yield from _route_rows(list(group), sample, child_rows, depth + 1)

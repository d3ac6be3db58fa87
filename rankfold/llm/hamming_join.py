"""Hamming-distance similarity join on 64-bit fingerprints, using a grid index over segment popcounts.

A fingerprint is embedded as the popcounts of its 32 two-bit segments. Flipping a bit changes one count by
one, so the Manhattan distance between embeddings never exceeds the Hamming distance. Points within
distance r differ in at most r coordinates. Each grid has unit cells on half of the coordinates, and the
halves are chosen so that any r coordinates are all excluded by some grid (Pagh, 2016). Matching points
therefore share a cell, and neighbouring cells never need to be probed.

A grid has only a few million likely cells, so cells become oversized on a large corpus. On the grid that
excludes all their differences, two matching points also agree on the underlying bits. An oversized cell is
therefore split on those bits, which preserves every match and bounds the number of comparisons per point.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankfold.operators.joins import broadcast_if_small
from rankfold.storage import materialize

SEGMENTS = 32
MAX_SUPPORTED_DISTANCE = 5

_LOW_BITS = 0x5555_5555_5555_5555
# Oversized cells are detected from a sample with about this many points per full tile.
_SAMPLES_PER_TILE = 32


def segment_popcounts(fingerprint: Column) -> Column:
    """Compute the packed embedding by replacing each two-bit segment with its popcount."""
    low = fingerprint.bitwiseAND(_LOW_BITS)
    high = F.shiftrightunsigned(fingerprint, 1).bitwiseAND(_LOW_BITS)
    return low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def grid_masks(max_distance: int) -> list[int]:
    """Return a signed bitmask per grid that selects its coordinates from the packed embedding.

    Grids and coordinates are both indexed by non-zero vectors of r + 1 bits, and a grid uses the
    coordinates it is not orthogonal to. For any r vectors, some non-zero vector is orthogonal to all of them.
    """
    if not 0 <= max_distance <= MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"The bit distance must be between 0 and {MAX_SUPPORTED_DISTANCE}"
        )
    n_grids = 2 ** (max_distance + 1) - 1
    masks = [
        sum(
            3 << 2 * segment
            for segment in range(SEGMENTS)
            if (grid & (n_grids - segment % n_grids)).bit_count() % 2
        )
        for grid in range(1, n_grids + 1)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def manhattan_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the Manhattan distance between packed embeddings as the Hamming distance of their unary codes."""
    low_mask = np.uint64(_LOW_BITS)
    return np.bitwise_count(
        (left | (left >> 1) & low_mask) ^ (right | (right >> 1) & low_mask)
    )


def find_spanning_edges(
    points: DataFrame, max_distance: int, tile_rows: int = 2048
) -> DataFrame:
    """Return id edges (``a``, ``b``) with the same connected components as all pairs within ``max_distance``.

    ``points`` has one row per ``fingerprint``, with an ``id``. Instead of every matching pair, a cell emits
    one edge from each point to the first point of its connected component.
    """
    tiles = assign_tiles(points, max_distance, tile_rows).repartition("tile")
    sorted_tiles = tiles.sortWithinPartitions("tile", F.bit_count("fingerprint"))
    embedded = sorted_tiles.withColumn(
        "counts", segment_popcounts(F.col("fingerprint"))
    )
    return embedded.mapInArrow(
        lambda batches: _find_tile_edges(batches, max_distance), "a long, b long"
    )


def assign_tiles(points: DataFrame, max_distance: int, tile_rows: int) -> DataFrame:
    """Return (``tile``, ``fingerprint``, ``id``) rows where any two points within ``max_distance`` share a tile.

    A cell with more than about ``tile_rows`` points is split into subcells. A subcell that is still oversized,
    as happens with near duplicates, is split into blocks, and each pair of blocks becomes its own tile.
    Sampling only determines the splits; every point is assigned.
    """
    oversized = _find_oversized_cells(points, max_distance, tile_rows)
    coarse_cells = _assign_cells(points, max_distance).join(oversized, "cell", "left")
    cells = coarse_cells.selectExpr(
        "id", "fingerprint", "IF(blocks IS NULL, cell, subcell) AS cell"
    )
    n_blocks = F.coalesce("blocks", F.lit(1))
    paired = cells.join(oversized, "cell", "left").withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_blocks - 1))
    )
    block = F.pmod(F.hash("fingerprint"), n_blocks)
    tile = F.xxhash64("cell", F.least(block, "partner"), F.greatest(block, "partner"))
    return paired.select(tile.alias("tile"), "fingerprint", "id")


def _assign_cells(points: DataFrame, max_distance: int) -> DataFrame:
    masks = F.expr(
        f"array({', '.join(f'{mask}L' for mask in grid_masks(max_distance))})"
    )
    exploded = points.select("id", "fingerprint", F.explode(masks).alias("mask"))
    cell = F.xxhash64(
        "mask", segment_popcounts(F.col("fingerprint")).bitwiseAND(F.col("mask"))
    )
    subcell = F.xxhash64(cell, F.col("fingerprint").bitwiseAND(F.col("mask")))
    return exploded.select(
        "id", "fingerprint", cell.alias("cell"), subcell.alias("subcell")
    )


def _find_oversized_cells(
    points: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Estimate which cells and subcells exceed ``tile_rows`` and how many ``blocks`` each needs."""
    stride = max(1, tile_rows // _SAMPLES_PER_TILE)
    sample = points.filter(F.pmod(F.xxhash64("fingerprint"), F.lit(stride)) == 0)
    n_blocks = F.ceil(F.count("*") * stride / tile_rows).cast("int")
    sampled_cells = _assign_cells(sample, max_distance).selectExpr(
        "explode(array(cell, subcell)) AS cell"
    )
    oversized = materialize(
        sampled_cells.groupBy("cell").agg(n_blocks.alias("blocks")).filter("blocks > 1")
    )
    return broadcast_if_small(oversized, oversized.count())


def _find_tile_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    pending_rows = np.empty((4, 0), np.int64)
    for batch in batches:
        rows = np.concatenate(
            [pending_rows, [column.to_numpy() for column in batch.columns]], axis=1
        )
        last_tile_start = np.searchsorted(rows[0], rows[0, -1])
        yield _build_spanning_forest(rows[:, :last_tile_start], max_distance)
        pending_rows = rows[:, last_tile_start:]
    yield _build_spanning_forest(pending_rows, max_distance)


def _build_spanning_forest(rows: np.ndarray, max_distance: int) -> pa.RecordBatch:
    """Build a spanning forest over complete, popcount-sorted tiles, comparing only points with close popcounts."""
    tiles = rows[0]
    fingerprints = rows[1].view(np.uint64)
    ids = rows[2]
    embeddings = rows[3].view(np.uint64)
    positions = np.arange(len(ids))
    sort_keys = np.searchsorted(tiles, tiles) * 128 + np.bitwise_count(fingerprints)
    window_sizes = (
        np.searchsorted(sort_keys, sort_keys + max_distance, "right") - positions
    )
    parents, left = positions.copy(), positions
    for gap in range(1, window_sizes.max(initial=0)):
        left = left[window_sizes[left] > gap]
        candidates = left[
            manhattan_distance(embeddings[left], embeddings[left + gap]) <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(fingerprints[candidates] ^ fingerprints[candidates + gap])
            <= max_distance
        ]
        _union_trees(parents, matches, matches + gap)
    is_child = parents != positions
    return pa.record_batch([ids[is_child], ids[parents[is_child]]], ["a", "b"])


def _union_trees(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's union-find trees in place, compressing paths so every node points to its root."""
    while (is_disjoint := parents[left] != parents[right]).any():
        left = parents[left[is_disjoint]]
        right = parents[right[is_disjoint]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := parents[parents]) != parents).any():
            parents[:] = grandparents

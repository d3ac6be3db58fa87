"""Nearest neighbour search by inner product, as a block matrix join over int8 codes.

Vectors are quantized to int8, and tiled matrix products estimate all inner products to within a bound
derived from the quantization errors. Only pairs whose upper bound reaches a query's k-th best lower
bound are rescored in double precision. This never prunes a true neighbour, so recall is 1.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfold.llm.tiles import is_finite, map_tiles, deduplicate_vectors

_MAX_INT8_CODE = 127
_PAIRS_PER_MATMUL = 1 << 19
# Covers the floating-point error of the estimates and of the exact scores, relative to the norms.
_ROUNDING_TOLERANCE = 1e-9
_SHARD_TOP_K_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "ids": pa.list_(pa.int64()),
        "scores": pa.list_(pa.float64()),
    }
)
_NEIGHBOURS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "rank": pa.int32(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_rows: int = 8192,
    shard_rows: int = 8192,
) -> DataFrame:
    """Return up to ``k`` nearest candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``embedding``. The score is the inner product of the original vectors,
    summed in component order. Self-matches are excluded, and ties go to the smaller id. Rows are dropped if
    the id is null or the vector is null, empty, all zeros or has a non-finite value. Shorter vectors are
    zero-padded, rows are deduplicated by id, and empty input returns no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    shard_top_k = map_tiles(
        _filter_valid_vectors(queries),
        _filter_valid_vectors(candidates),
        lambda block, shard: _search_shard(block, shard, k),
        "query_id long, ids array<long>, scores array<double>",
        block_rows,
        shard_rows,
    )
    by_query = shard_top_k.repartition("query_id").sortWithinPartitions("query_id")
    output_schema = "query_id long, rank int, vec_id long, score double"
    return by_query.mapInArrow(lambda batches: _merge_shards(batches, k), output_schema)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    valid = df.filter(is_finite(vector) & F.exists(vector, lambda x: x != 0))
    return deduplicate_vectors(
        valid.select(F.col("vec_id").cast("long").alias("id"), vector.alias("vector"))
    )


class QuantizedVectors:
    """Non-zero vectors quantized to int8, each with its own step size and quantization error norm."""

    def __init__(self, vectors: np.ndarray):
        self.steps = np.abs(vectors).max(axis=1) / _MAX_INT8_CODE
        scaled = vectors / self.steps[:, None]
        codes = np.rint(scaled).astype(np.int8)
        # NumPy has no fast integer matmul. float32 represents these sums exactly while they stay below 2 ** 24.
        self._codes = codes.astype(
            np.float32 if codes.shape[1] * _MAX_INT8_CODE**2 < 2**24 else np.float64
        )
        self._norms = np.linalg.norm(scaled, axis=1) * self.steps
        self._errors = (
            np.linalg.norm(scaled - codes, axis=1) * self.steps
            + _ROUNDING_TOLERANCE * self._norms
        )

    def product_bounds(self, other: QuantizedVectors) -> tuple[np.ndarray, np.ndarray]:
        """Return Cauchy-Schwarz lower and upper bounds on the original vectors' inner products."""
        estimates = (self._codes @ other._codes.T) * np.outer(self.steps, other.steps)
        max_error = np.stack(
            [self._norms + self._errors, self._errors], axis=1
        ) @ np.stack([other._errors, other._norms])
        return estimates - max_error, estimates + max_error


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    lengths = [pc.list_value_length(table["vector"]).to_numpy() for table in tables]
    width = np.concatenate(lengths).max()
    matrices = [np.zeros((len(table), width)) for table in tables]
    for matrix, table, length in zip(matrices, tables, lengths):
        matrix[np.arange(width) < length[:, None]] = pc.list_flatten(
            table["vector"]
        ).to_numpy()
    return matrices


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    if not len(block) or not len(shard):
        return _SHARD_TOP_K_SCHEMA.empty_table()
    query_ids = block["id"].to_numpy()
    candidate_ids = shard["id"].to_numpy()
    query_vectors, candidate_vectors = _to_padded_matrices(block, shard)
    quantized = QuantizedVectors(candidate_vectors)
    results = []
    # Use the (k + 1)-th best lower bound, since the top k may include a self-match.
    cutoff_index = max(0, len(candidate_ids) - k - 1)
    batch_size = max(1, _PAIRS_PER_MATMUL // len(candidate_ids))
    for start in range(0, len(query_vectors), batch_size):
        lower, upper = QuantizedVectors(
            query_vectors[start : start + batch_size]
        ).product_bounds(quantized)
        rescore_masks = (
            upper >= np.partition(lower, cutoff_index, axis=1)[:, cutoff_index, None]
        )
        for query_id, query, mask in zip(
            query_ids[start:], query_vectors[start:], rescore_masks
        ):
            rescore_indices = np.flatnonzero(mask & (candidate_ids != query_id))
            # cumsum fixes the summation order, so identical vectors get identical scores in every tile.
            scores = (
                np.cumsum(candidate_vectors[rescore_indices] * query, axis=1)[:, -1]
                + 0.0
            )
            top_k = heapq.nsmallest(
                k, zip((-scores).tolist(), candidate_ids[rescore_indices].tolist())
            )
            results.append(
                (
                    query_id,
                    [vec_id for _, vec_id in top_k],
                    [-neg_score for neg_score, _ in top_k],
                )
            )
    return pa.table(list(map(list, zip(*results))), schema=_SHARD_TOP_K_SCHEMA)


def _merge_shards(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Merge each query's results from any number of shards by streaming them through a heap of size ``k``."""

    def iter_ranked_rows() -> Iterator[tuple[int, int, int, float]]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for query_id, shard_results in groupby(rows, itemgetter(0)):
            pairs = (
                (-score, vec_id)
                for _, ids, scores in shard_results
                for vec_id, score in zip(ids, scores)
            )
            for rank, (neg_score, vec_id) in enumerate(
                heapq.nsmallest(k, pairs), start=1
            ):
                yield query_id, rank, vec_id, -neg_score

    for rows in batched(iter_ranked_rows(), 10_000):
        yield pa.record_batch(list(map(list, zip(*rows))), schema=_NEIGHBOURS_SCHEMA)

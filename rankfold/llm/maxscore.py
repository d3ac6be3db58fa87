"""Exact top-k search by integer inner product, with MaxScore pruning (Turtle and Flood, 1995).

Each candidate shard is indexed as posting lists. Query terms whose combined upper bounds cannot
exceed the current k-th best score are non-essential. Only the essential terms' postings are traversed;
non-essential postings are probed for a candidate only while it can still reach the top k.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankfold.llm.tiles import is_finite, map_tiles, deduplicate_vectors

# A small first segment sets an initial threshold cheaply; later segments grow geometrically.
_FIRST_SEGMENT_ROWS = 512
_SEGMENT_GROWTH = 32
# Squared norms below this keep every score, and every sum of bounds that is used, within 64 bits.
_MAX_SQUARED_NORM = 2.0**61
_NO_THRESHOLD = -(2**62)


def quantize_to_terms(vector: Column, scale: int) -> Column:
    """Quantize a dense vector to a map of position to ``floor(scale * x)``; null unless all values are finite."""
    entries = F.transform(
        vector,
        lambda x, position: F.struct(position, F.floor(x.cast("double") * scale)),
    )
    return F.when(is_finite(vector), F.map_from_entries(entries))


def top_k_by_score(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_rows: int = 2048,
    shard_rows: int = 12288,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``terms``, a map from integer terms to signed integer weights.
    Self-matches are excluded, and ties go to the smaller id. Candidates that share no terms with the query,
    including empty ones, score 0. Rows with a null id or map are dropped, null weights count as 0, rows are
    deduplicated by id, and empty input returns no rows. Raises an error if weights are large enough for a
    score to overflow 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    shard_top_k = map_tiles(
        _prepare_sparse_vectors(queries),
        _prepare_sparse_vectors(candidates),
        lambda block, shard: _search_shard(block, shard, k),
        "query_id long, vec_id long, score long",
        block_rows,
        shard_rows,
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return shard_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _prepare_sparse_vectors(df: DataFrame) -> DataFrame:
    terms = F.col("terms").cast("map<long, long>")
    vector = F.struct(
        F.map_keys(terms).alias("terms"), F.map_values(terms).alias("weights")
    )
    non_null = df.filter(F.col("terms").isNotNull())
    return deduplicate_vectors(
        non_null.select(
            F.col("vec_id").cast("long").alias("id"), vector.alias("vector")
        )
    )


def _entries(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices, terms and weights of all non-zero entries, in row order."""
    terms, weights = table["vector"].combine_chunks().flatten()
    row_indices = np.repeat(np.arange(len(table)), terms.value_lengths().to_numpy())
    terms = terms.flatten().to_numpy()
    weights = weights.flatten().fill_null(0).to_numpy()
    if (
        np.bincount(row_indices, weights.astype(float) ** 2).max(initial=0)
        >= _MAX_SQUARED_NORM
    ):
        raise OverflowError("A vector's weights are too large for 64-bit scores")
    is_nonzero = weights != 0
    return row_indices[is_nonzero], terms[is_nonzero], weights[is_nonzero]


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    shard = shard.sort_by("id")
    segments = []
    size = _FIRST_SEGMENT_ROWS
    while len(shard):
        segments.append(Segment(shard["id"][:size].to_numpy(), *_entries(shard[:size])))
        shard, size = shard[size:], size * _SEGMENT_GROWTH

    row_indices, terms, weights = _entries(block)
    offsets = np.searchsorted(row_indices, np.arange(len(block) + 1))
    results = [np.empty((3, 0), np.int64)]
    for query_id, start, end in zip(block["id"].to_numpy(), offsets, offsets[1:]):
        ids = scores = np.empty(0, np.int64)
        for segment in segments:
            # Ids increase across segments, so a later candidate loses ties and must exceed the k-th score.
            threshold = scores[-1] if len(scores) == k else _NO_THRESHOLD
            new_ids, new_scores = segment.scores_above(
                threshold, terms[start:end], weights[start:end]
            )
            not_self = new_ids != query_id
            ids = np.append(ids, new_ids[not_self])
            scores = np.append(scores, new_scores[not_self])
            top_k = np.argsort(-scores, kind="stable")[:k]
            ids, scores = ids[top_k], scores[top_k]
        results.append(np.stack([np.full_like(ids, query_id), ids, scores]))
    return pa.table(
        list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
    )


class Segment:
    """An inverted index over rows sorted by id, with each term's minimum and maximum weight."""

    def __init__(
        self,
        ids: np.ndarray,
        row_indices: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
    ):
        order = np.argsort(terms, kind="stable")
        row_indices = row_indices[order]
        weights = weights[order]
        self._ids = ids
        self._terms, starts = np.unique(terms[order], return_index=True)
        self._postings = list(
            zip(np.split(row_indices, starts[1:]), np.split(weights, starts[1:]))
        )
        self._highest = np.maximum.reduceat(weights, starts)
        self._lowest = np.minimum.reduceat(weights, starts)

    def split_terms(
        self, threshold: int, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[list, list]:
        """Split query terms into (non-essential, essential) lists of (bound, term index, weight), sorted ascending."""
        term_indices = np.searchsorted(self._terms, terms)
        is_indexed = term_indices < np.searchsorted(self._terms, terms, "right")
        term_indices = term_indices[is_indexed]
        weights = weights[is_indexed]
        # A term contributes 0 to rows that lack it, so its upper bound is at least 0.
        bounds = np.maximum(
            weights * self._highest[term_indices], weights * self._lowest[term_indices]
        ).clip(min=0)
        ranked = sorted(zip(bounds.tolist(), term_indices.tolist(), weights.tolist()))
        bound_sum = pivot = 0
        while (
            pivot < len(ranked)
            and (bound_sum := bound_sum + ranked[pivot][0]) <= threshold
        ):
            pivot += 1
        return ranked[:pivot], ranked[pivot:]

    def scores_above(
        self, threshold: int, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of all rows that score above the threshold, in id order."""
        non_essential, essential = self.split_terms(threshold, terms, weights)
        scores = np.zeros(len(self._ids), np.int64)
        for _, term_index, weight in essential:
            rows, values = self._postings[term_index]
            np.add.at(scores, rows, weight * values)

        partial_threshold = threshold - sum(bound for bound, _, _ in non_essential)
        candidate_rows = np.flatnonzero(scores > partial_threshold)
        scores = scores[candidate_rows]
        for bound, term_index, weight in reversed(non_essential):
            if not len(candidate_rows):
                break
            rows, values = self._postings[term_index]
            positions = rows[:-1].searchsorted(candidate_rows)
            scores += weight * values[positions] * (rows[positions] == candidate_rows)
            partial_threshold += bound
            is_competitive = scores > partial_threshold
            candidate_rows = candidate_rows[is_competitive]
            scores = scores[is_competitive]
        return self._ids[candidate_rows], scores

"""Assign the rows of each group to quantile buckets by score.

Edge k of q is linearly interpolated at position ``k * (n - 1) / q`` of the n sorted scores, and duplicate
edges are dropped. A row's bucket is the number of distinct edges strictly below its score, with a minimum of
1. Unlike ``ntile``, equal scores always share a bucket, and many ties leave the highest bucket numbers unused.
A group with fewer than q rows or fewer than two distinct scores has no buckets.

Edges are computed per group and joined back, so the input rows are never shuffled by group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from rankfold.functions.names import quote_identifier
from rankfold.functions.numbers import count_below
from rankfold.operators.joins import broadcast_if_small
from rankfold.operators.quantiles import GroupSizes, find_quantile_neighbours
from rankfold.settings import DECILES


def bucket_edges(
    df: DataFrame,
    keys: Sequence[str],
    score_col: str,
    bucket_counts: Sequence[int],
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """Return the keys, ``n_buckets`` and ``edges`` (null if there are none) per group and bucket count.

    An edge between two scores is represented by the lower score, which gives the same comparison for every
    observed score. Two edges count as duplicates only if both fall exactly on that score.
    """
    if min(bucket_counts) < 2:
        raise ValueError("A sort needs at least two buckets")
    denominator = math.lcm(*bucket_counts)
    numerators = sorted(
        {
            k * denominator // n_buckets
            for n_buckets in bucket_counts
            for k in range(n_buckets + 1)
        }
    )

    def build_edges_sql(n_buckets: int) -> str:
        indices_sql = ", ".join(
            str(numerators.index(k * denominator // n_buckets))
            for k in range(n_buckets)
        )
        edge_sql = "struct(low[i] + 0D AS score, IF(low[i] = high[i], -1, i) AS gap)"
        distinct_edges_sql = (
            f"array_distinct(transform(array({indices_sql}), i -> {edge_sql})).score"
        )
        has_buckets_sql = (
            f"n_rows >= {n_buckets} AND low[0] < high[{len(numerators) - 1}]"
        )
        return f"struct({n_buckets} AS n_buckets, IF({has_buckets_sql}, {distinct_edges_sql}, NULL) AS edges)"

    sizes = sizes or GroupSizes.measure(df, keys)
    neighbours_df = find_quantile_neighbours(
        df, keys, score_col, numerators, denominator, sizes
    )
    edges_df = neighbours_df.selectExpr(
        *keys, f"inline(array({', '.join(map(build_edges_sql, bucket_counts))}))"
    )
    return broadcast_if_small(edges_df, sizes.groups * len(bucket_counts))


def assign_buckets(
    df: DataFrame,
    edges_df: DataFrame,
    keys: Sequence[str],
    score_col: str,
    max_buckets: int,
) -> DataFrame:
    """Add ``n_buckets`` and ``bucket`` using precomputed edges that define at most ``max_buckets`` buckets."""
    bucket_sql = (
        f"greatest(1, {count_below('edges', quote_identifier(score_col), max_buckets)})"
    )
    return df.join(edges_df, list(keys), "left").selectExpr(
        *map(quote_identifier, df.columns),
        "n_buckets",
        f"IF(edges IS NULL OR {quote_identifier(score_col)} IS NULL, NULL, {bucket_sql}) AS bucket",
    )


def with_bucket_column(
    df: DataFrame,
    keys: Sequence[str],
    score_col: str,
    n_buckets: int = DECILES,
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """Add ``bucket``, starting at 1 for the lowest scores; null if the score is missing or the group has no buckets."""
    edges_df = bucket_edges(df, keys, score_col, [n_buckets], sizes)
    return assign_buckets(df, edges_df, keys, score_col, n_buckets).drop("n_buckets")

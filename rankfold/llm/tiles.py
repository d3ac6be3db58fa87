"""Partition queries and candidates into bounded-size tiles, each processed by a single task."""

from __future__ import annotations

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Return whether all array elements are non-null and finite, or null for a null array."""
    return F.forall(vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False)))


def deduplicate_vectors(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``id`` or ``vector``, then keep the lexicographically smallest vector per id."""
    return (
        df.dropna(subset=["id", "vector"])
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def map_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    block_rows: int,
    shard_rows: int,
) -> DataFrame:
    """Call ``search(block, shard)`` on every pair of query block and candidate shard.

    Rows are hash-partitioned by ``id``, so identical vectors do not cause skew and each tile holds about
    ``block_rows`` queries and ``shard_rows`` candidates at any scale. Nothing is collected or broadcast.
    """
    n_blocks = max(1, math.ceil(queries.count() / block_rows))
    n_shards = max(1, math.ceil(candidates.count() / shard_rows))

    def hash_bucket(n_buckets: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n_buckets)).cast("int")

    def explode_buckets(n_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))

    blocks = queries.select(
        "id",
        "vector",
        hash_bucket(n_blocks).alias("block"),
        explode_buckets(n_shards).alias("shard"),
    )
    shards = candidates.select(
        "id",
        "vector",
        explode_buckets(n_blocks).alias("block"),
        hash_bucket(n_shards).alias("shard"),
    )
    return (
        blocks.groupBy("block", "shard")
        .cogroup(shards.groupBy("block", "shard"))
        .applyInArrow(search, schema)
    )

"""Deduplicate a feed of duplicate and corrected records to the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfold.functions.names import quote_identifier


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_col: str, **extra_aggs: str
) -> DataFrame:
    """Keep the row with the highest ``order_col`` for each key, preserving nulls in its other columns.

    Rows with the same key and ``order_col`` must be exact duplicates. ``extra_aggs`` maps output column
    names to additional SQL aggregates over all rows of a key. This uses a hash aggregation instead of a
    window: partial aggregation shuffles one row per key per task, however many versions the key has.
    """
    value_cols = [
        name for name in df.columns if name not in keys and name not in extra_aggs
    ]
    return df.groupBy(*keys).agg(
        *(
            F.expr(
                f"max_by({quote_identifier(name)}, {quote_identifier(order_col)}) AS {quote_identifier(name)}"
            )
            for name in value_cols
        ),
        *(
            F.expr(f"{agg_expr} AS {quote_identifier(name)}")
            for name, agg_expr in extra_aggs.items()
        ),
    )


def keep_latest_with_counts(
    df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Apply :func:`keep_latest`, adding each key's ``n_versions`` and ``n_deliveries`` (including duplicates)."""
    versions = df.groupBy(*keys, order_col).agg(
        F.expr("count(*) AS n_deliveries"),
        *(
            F.first(name).alias(name)
            for name in df.columns
            if name not in (*keys, order_col)
        ),
    )
    return keep_latest(
        versions,
        keys,
        order_col,
        n_versions="count(*)",
        n_deliveries="sum(n_deliveries)",
    )

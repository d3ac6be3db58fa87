"""Sketch-based approximations of the exact cross-sectional operators.

All rows are scanned, but only fixed-size sketches are shuffled, and rows are never sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfold.functions.dates import is_valid_month
from rankfold.functions.names import string_array_literal, quote_identifier
from rankfold.functions.numbers import count_below
from rankfold.operators.cross_section import KEYS
from rankfold.operators.joins import broadcast_if_small
from rankfold.operators.quantiles import GroupSizes
from rankfold.settings import DECILES, max_broadcast_numbers, max_task_rows
from rankfold.storage import materialize

# A Greenwald-Khanna sketch with accuracy a has a rank error of at most n / a.
_BOUND_ACCURACY = 2000
_KNOT_ACCURACY = 1000
# With this many evenly spaced quantiles, the error in a scaled rank is at most 0.007.
_KNOTS = 400
# 2 ** 14 registers give distinct counts a standard error of 0.8%.
_HLL_PRECISION = 14


def _approx_quantiles_sql(
    column: str, probabilities: Iterable[float], accuracy: int = _BOUND_ACCURACY
) -> str:
    """Build a SQL aggregate that returns an array of a column's quantiles, or null if it has no values."""
    # Use a single string, because an array of hundreds of literals per column is slow to plan.
    probabilities_sql = (
        f"CAST(split('{','.join(map(str, probabilities))}', ',') AS array<double>)"
    )
    return f"percentile_approx(double({quote_identifier(column)}), {probabilities_sql}, {accuracy})"


def _monthly_sketches(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float], accuracy: int
) -> DataFrame:
    """Compute ``n_observed`` and approximate ``quantiles`` for each month and ``feature`` with non-null values."""
    values_sql = ", ".join(f"double({quote_identifier(name)})" for name in columns)
    return (
        df.selectExpr("month_end", f"posexplode(array({values_sql})) AS (place, value)")
        .filter("value IS NOT NULL")
        .groupBy("month_end", "place")
        .agg(
            F.expr("count(*) AS n_observed"),
            F.expr(
                f"{_approx_quantiles_sql('value', probabilities, accuracy)} AS quantiles"
            ),
        )
        .select(
            "month_end",
            F.get(string_array_literal(columns), "place").alias("feature"),
            "n_observed",
            "quantiles",
        )
    )


def approx_bounds(
    df: DataFrame, columns: Sequence[str], tail: float = 0.01
) -> DataFrame:
    """Compute the exact count and approximate clipping bounds and median per month and column with non-null values."""
    return _monthly_sketches(
        df, columns, [tail, 0.5, 1 - tail], _BOUND_ACCURACY
    ).selectExpr(
        "month_end",
        "feature",
        "n_observed",
        "quantiles[0] AS lower_bound",
        "quantiles[1] AS median_value",
        "quantiles[2] AS upper_bound",
    )


def approx_rank_scale(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale each column to [-1, 1] by its approximate average rank within the month. Nulls are preserved.

    A value's rank is estimated as the number of the month's quantile knots below it plus half of those
    equal to it, which stays accurate for large groups of ties. If the knots exceed the broadcast limit, each
    month's rows are hash-partitioned into blocks, and each block is cogrouped with its month's knots.
    """
    spark = df.sparkSession
    df = df.selectExpr(
        *KEYS, *(f"double({name}) AS {name}" for name in map(quote_identifier, columns))
    )
    month_sizes = GroupSizes.measure(df, ["month_end"])
    schema = df.schema.toNullable()
    sketches = _monthly_sketches(
        df, columns, [(k + 0.5) / _KNOTS for k in range(_KNOTS)], _KNOT_ACCURACY
    )
    if month_sizes.groups * len(columns) * _KNOTS <= max_broadcast_numbers(spark):
        knots = spark.sparkContext.broadcast(_extract_knots(sketches.toArrow()))
        return df.mapInArrow(
            lambda batches: (
                pa.record_batch(_compute_rank_scores(batch, columns, knots.value))
                for batch in batches
            ),
            schema,
        )

    n_blocks = max(math.ceil(month_sizes.largest / max_task_rows(spark)), 1)
    blocks = df.selectExpr(
        "*", f"int(pmod(xxhash64(permno), {n_blocks})) AS _block"
    ).groupBy("month_end", "_block")
    replicated_sketches = sketches.selectExpr(
        "*", f"explode(sequence(0, {n_blocks - 1})) AS _block"
    ).groupBy("month_end", "_block")
    return blocks.cogroup(replicated_sketches).applyInArrow(
        lambda block, block_sketches: pa.table(
            _compute_rank_scores(block, columns, _extract_knots(block_sketches))
        ),
        schema,
    )


def _extract_knots(
    sketches: pa.Table,
) -> dict[tuple[date, str], tuple[int, np.ndarray]]:
    records = zip(
        *sketches.select(["month_end", "feature", "n_observed", "quantiles"]).columns
    )
    return {
        (month.as_py(), name.as_py()): (n.as_py(), knots.values.to_numpy())
        for month, name, n, knots in records
    }


def _compute_rank_scores(
    batch: pa.Table | pa.RecordBatch, columns: Sequence[str], knots: Mapping
) -> dict[str, pa.Array]:
    months = batch["month_end"].to_numpy(zero_copy_only=False)
    indices_by_month = {
        month.item(): np.flatnonzero(months == month) for month in np.unique(months)
    }
    result = {key: batch[key] for key in KEYS}
    for name in columns:
        values = batch[name].to_numpy(zero_copy_only=False).copy()
        null_mask = np.isnan(values)
        for month, indices in indices_by_month.items():
            values[indices] = _scores(
                values[indices], *knots.get((month, name), (0, None))
            )
        result[name] = pa.array(values, mask=null_mask)
    return result


def _scores(
    values: np.ndarray, n_observed: int, knots: np.ndarray | None
) -> np.ndarray:
    if n_observed < 2:
        return values
    doubled_ranks = knots.searchsorted(values, "left") + knots.searchsorted(
        values, "right"
    )
    return ((doubled_ranks - _KNOTS) * (n_observed / (n_observed - 1) / _KNOTS)).clip(
        -1, 1
    )


def approx_buckets(
    df: DataFrame, keys: Sequence[str], score_col: str, n_buckets: int = DECILES
) -> DataFrame:
    """Add ``bucket`` using approximate cut points. Buckets are not renumbered when ties leave some empty."""
    score_sql = quote_identifier(score_col)
    probabilities = [k / n_buckets for k in range(1, n_buckets)]
    cut_points = materialize(
        df.groupBy(*keys)
        .agg(
            F.expr(f"{_approx_quantiles_sql(score_col, probabilities)} AS cuts"),
            F.expr(
                f"count(*) >= {n_buckets} AND min({score_sql}) < max({score_sql}) AS sortable"
            ),
        )
        .filter("sortable")
    )
    bucket_sql = f"1 + {count_below('cuts', score_sql, n_buckets - 1)}"
    return df.join(
        broadcast_if_small(cut_points, cut_points.count()), list(keys), "left"
    ).selectExpr(
        *map(quote_identifier, df.columns),
        f"IF(sortable AND {score_sql} IS NOT NULL, {bucket_sql}, NULL) AS bucket",
    )


def approx_signal_coverage(deliveries: DataFrame) -> DataFrame:
    """Count deliveries (exact) and distinct stocks and stock-months (approximate) per signal and year."""

    def approx_distinct_sql(expr: str) -> str:
        return f"hll_sketch_estimate(hll_sketch_agg({expr}, {_HLL_PRECISION}))"

    return (
        deliveries.filter(is_valid_month("yyyymm"))
        .groupBy("signal_name", F.expr("int(yyyymm DIV 100) AS signal_year"))
        .agg(
            F.expr("count(*) AS n_deliveries"),
            F.expr(f"{approx_distinct_sql('permno')} AS approx_stocks"),
            F.expr(
                f"{approx_distinct_sql('xxhash64(permno, yyyymm)')} AS approx_stock_months"
            ),
        )
    )

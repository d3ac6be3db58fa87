"""Exact quantiles of one column within groups of any size.

A panel grows in stocks rather than months, so sorting a whole month in one task does not scale. Group
sizes are therefore measured first. If the largest exceeds the task limit, groups are range-partitioned
into *slices* and counted per slice. The counts identify the slices containing the target positions, and
only those are shuffled and sorted. Cut points come from a sample, which affects load balance but never
the result. A value frequent enough to overflow a slice becomes a cut point itself, and its rows are
counted without being sorted.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfold.functions.names import quote_identifier
from rankfold.functions.numbers import count_below
from rankfold.operators.joins import broadcast_if_small
from rankfold.settings import max_broadcast_rows, max_task_rows
from rankfold.storage import materialize

_SAMPLES_PER_SLICE = 32
_SEARCH_FAN_OUT = 16


@dataclass(frozen=True)
class GroupSizes:
    groups: int
    largest: int
    total: int

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str]) -> GroupSizes:
        counts = df.groupBy(*keys).count()
        return cls(
            *counts.selectExpr(
                "count(*)", "nvl(max(count), 0)", "nvl(sum(count), 0)"
            ).first()
        )

    @classmethod
    def of(cls, counts: Collection[int]) -> GroupSizes:
        return cls(len(counts), max(counts, default=0), sum(counts))

    def times(self, n_columns: int) -> GroupSizes:
        """Return the sizes after unpivoting ``n_columns`` columns into separate groups."""
        return GroupSizes(self.groups * n_columns, self.largest, self.total * n_columns)


def find_quantile_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    numerators: Sequence[int],
    denominator: int,
    sizes: GroupSizes,
) -> DataFrame:
    """Find the values that bracket each quantile, for every group with non-null values.

    Returns the keys, ``n`` (non-null count), ``n_rows`` (total count) and the arrays ``low`` and ``high``.
    For each k in ``numerators``, the arrays hold the sorted values at the floor and ceiling of the
    zero-based position ``k * (n - 1) / denominator``. Positions use integer arithmetic to avoid
    floating-point error. ``df`` may be read several times, so it should be a scan or be materialized.
    """
    values_df = df.selectExpr(*keys, f"{quote_identifier(value_col)} AS value")
    numerators_sql = f"array({', '.join(f'{k}L' for k in numerators)})"
    lower_pos = f"transform({numerators_sql}, k -> k * (n - 1) DIV {denominator})"
    upper_pos = f"transform({numerators_sql}, k -> (k * (n - 1) + {denominator - 1}) DIV {denominator})"
    if sizes.largest <= max_task_rows(df.sparkSession):
        grouped_df = values_df.groupBy(*keys).agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count(value) AS n"),
            F.expr("sort_array(collect_list(value)) AS sorted"),
        )
        lookup_sql = "sorted[int(position)]"
    else:
        grouped_df = _get_values_at_positions(
            values_df, list(keys), f"array_union({lower_pos}, {upper_pos})", sizes
        )
        lookup_sql = "found[position]"
    return grouped_df.filter("n > 0").selectExpr(
        *keys,
        "n",
        "n_rows",
        f"transform({lower_pos}, position -> {lookup_sql}) AS low",
        f"transform({upper_pos}, position -> {lookup_sql}) AS high",
    )


def with_slices(
    df: DataFrame, keys: list[str], sizes: GroupSizes
) -> tuple[DataFrame, int]:
    """Add the ``slice`` index and ``cut`` for each ``value``, and return the result with the slice count.

    ``cut`` is the slice's inclusive upper bound, or null for a group's last slice. Null values are
    assigned to the first slice.
    """
    cut_points = _compute_cut_points(df, keys, sizes)
    n_cuts, max_cuts_per_group = cut_points.selectExpr(
        "count(*)", "nvl(max(slice) + 1, 0)"
    ).first()
    slice_keys = [*keys, "slice"]

    def maybe_broadcast(lookup_df: DataFrame) -> DataFrame:
        return broadcast_if_small(lookup_df, sizes.groups + n_cuts)

    # Resolve the slice index with a 16-ary search, one level per join, so each row is compared with only
    # a few short arrays of cut points regardless of how many its group has.
    sliced_df = df.withColumn("slice", F.lit(0))
    fan_out = _SEARCH_FAN_OUT
    strides = [1]
    while strides[0] * fan_out <= max_cuts_per_group:
        strides.insert(0, strides[0] * fan_out)
    for stride in strides:
        level_cuts = (
            cut_points.filter(
                f"(slice + 1) % {stride} = 0 AND (slice + 1) % {stride * fan_out} != 0"
            )
            .groupBy(*keys, F.expr(f"int(slice DIV {stride * fan_out}) AS slice"))
            .agg(F.collect_list("cut").alias("signposts"))
        )
        sliced_df = sliced_df.join(
            maybe_broadcast(level_cuts), slice_keys, "left"
        ).selectExpr(
            *df.columns,
            f"slice * {fan_out} + {count_below('signposts', 'value', fan_out - 1)} AS slice",
        )
    return (
        sliced_df.join(maybe_broadcast(cut_points), slice_keys, "left"),
        sizes.groups + n_cuts,
    )


def _get_values_at_positions(
    df: DataFrame, keys: list[str], positions: str, sizes: GroupSizes
) -> DataFrame:
    """Return ``n``, ``n_rows`` and ``found``, a map from each target position to its value, per group."""
    (sliced_df, n_slices), slice_keys = with_slices(df, keys, sizes), [*keys, "slice"]
    partition_by = f"PARTITION BY {', '.join(keys)}"
    target_slices = materialize(
        sliced_df.groupBy(*slice_keys, "cut")
        .agg(F.expr("count(*) AS size"), F.expr("count(value) AS observed"))
        .selectExpr(
            "*",
            f"sum(observed) OVER ({partition_by} ORDER BY slice) - observed AS start",
            f"sum(observed) OVER ({partition_by}) AS n",
            f"sum(size) OVER ({partition_by}) AS n_rows",
        )
        .selectExpr(
            "*",
            f"filter({positions}, position -> position - start BETWEEN 0 AND observed - 1) AS positions",
        )
        .filter("size(positions) > 0")
    )
    values_below_cut = (
        sliced_df.join(
            broadcast_if_small(target_slices.select(*slice_keys), n_slices),
            slice_keys,
            "left_semi",
        )
        .groupBy(*slice_keys)
        .agg(F.expr("sort_array(collect_list(IF(value = cut, NULL, value))) AS sorted"))
    )
    # Positions past the end of the sorted array correspond to values equal to the cut point.
    value_sql = (
        "IF(position - start < size(sorted), sorted[int(position - start)], cut)"
    )
    return (
        target_slices.join(values_below_cut, slice_keys, "left")
        .selectExpr(
            *keys,
            "n",
            "n_rows",
            f"transform(positions, position -> (position, {value_sql})) AS entries",
        )
        .groupBy(*keys, "n", "n_rows")
        .agg(F.expr("map_from_entries(flatten(collect_list(entries))) AS found"))
    )


def _compute_cut_points(df: DataFrame, keys: list[str], sizes: GroupSizes) -> DataFrame:
    """Sample the inclusive upper bound ``cut`` of each ``slice`` per group. A group's last slice is unbounded."""
    spark = df.sparkSession
    # Target half the task limit per slice, going larger only if there would be too many slices to broadcast.
    rows_per_slice = max(
        max_task_rows(spark) // 2,
        sizes.total // max(max_broadcast_rows(spark) // 2, 1000),
        1,
    )
    stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
    row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY cut)"
    return materialize(
        df.filter("value IS NOT NULL")
        .sample(stride / rows_per_slice, seed=0)
        .selectExpr(*keys, "value AS cut")
        .selectExpr("*", f"{row_number_sql} AS sample_no")
        .filter(f"sample_no % {stride} = 0")
        .select(*keys, "cut")
        .distinct()
        .selectExpr("*", f"{row_number_sql} - 1 AS slice")
    )

"""Winsorize, rank and impute columns within each month of a DataFrame keyed by ``(permno, month_end)``.

Results are exact regardless of month size, and all rows are processed in the JVM. NaN is treated as missing,
and unlisted columns pass through unchanged. The input is read several times, so it should be a
scan or a materialized DataFrame.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfold.functions.names import quote_identifier
from rankfold.operators.blocks import MonthBlocks
from rankfold.operators.joins import join_monthly
from rankfold.operators.quantiles import GroupSizes, find_quantile_neighbours
from rankfold.operators.ranks import VALUE_COUNT_KEY, rank_entries

KEYS = ("permno", "month_end")
WINSOR_TAIL = Fraction(1, 100)

_ROW_KEY = ["_block", *KEYS]
# The pivot evaluates every output column's filter on every input row, so wide rows are pivoted in chunks.
_COLUMNS_PER_CHUNK = 24


def winsorize(
    df: DataFrame, columns: Sequence[str], tail: Fraction = WINSOR_TAIL
) -> DataFrame:
    """Clip each column to its monthly ``tail`` and ``1 - tail`` quantiles. Nulls are preserved."""
    clip_template = "IF({x} IS NULL, NULL, least(greatest({x}, {0}), {1}))"
    return _transform_by_quantiles(df, columns, [tail, 1 - tail], clip_template)


def fill_with_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill missing values with the column's monthly median, or with 0 if it has no values that month."""
    return _transform_by_quantiles(
        df, columns, [Fraction(1, 2)], "coalesce({x}, {0}, 0D)"
    )


def rank_scale(
    df: DataFrame,
    columns: Sequence[str],
    tail: Fraction = WINSOR_TAIL,
    fill: bool = True,
    matched_with: DataFrame | None = None,
) -> DataFrame:
    """Winsorize each column by month and scale its average ranks linearly to [-1, 1].

    If a month has only one observed value, it is left unchanged. With ``fill``, missing values are imputed with
    the median of the month's scaled values, or 0 if there are none. If ``matched_with`` is given, all rows are
    ranked and then inner-joined to it on the keys; its rows with the same key must be exact duplicates.

    The input is shuffled once, in wide format. Each output partition holds a few consecutive months.
    """
    if not columns:
        return (
            df
            if matched_with is None
            else df.join(matched_with.dropDuplicates(list(KEYS)), list(KEYS))
        )
    passthrough_cols = [name for name in df.columns if name not in (*KEYS, *columns)]
    aliases = [f"other{i}" for i in range(len(passthrough_cols))]
    blocks = MonthBlocks(df, len(columns))
    packed_df = df.selectExpr(
        *KEYS,
        *(
            f"{quote_identifier(name)} AS {alias}"
            for name, alias in zip(passthrough_cols, aliases)
        ),
        f"{_entries(columns)} AS entries",
    )
    # Sort by month so that the working set of value counts fits in the CPU cache.
    long_df = _unpivot(
        blocks.deal(packed_df).sortWithinPartitions("month_end"), aliases
    )
    score_sql = "IF(n > 1, (bounds - 1) / (n - 1) - 1, nvl(lone, 0D))"
    scores_df = rank_entries(long_df, tail, blocks).select(
        *VALUE_COUNT_KEY,
        F.expr(score_sql if fill else f"IF(isnan(entry), NULL, {score_sql})").alias(
            "score"
        ),
    )
    wide_df = _pivot(
        long_df.join(scores_df.hint("shuffle_hash"), VALUE_COUNT_KEY),
        len(columns),
        aliases,
    )
    scaled_df = wide_df.toDF(*_ROW_KEY, *columns, *passthrough_cols).selectExpr(
        "_block", *map(quote_identifier, df.columns)
    )
    return (
        scaled_df if matched_with is None else _matched(scaled_df, matched_with, blocks)
    ).drop("_block")


def _unpivot(df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Explode each row into one row per ``place`` and ``entry``.

    Nulls become NaN so they match in joins. Passthrough columns are populated only for the first element.
    """
    # A non-outer posexplode would infer a filter on all columns, making constraint propagation take exponential time.
    long_df = df.selectExpr("*", "posexplode_outer(entries) AS (place, entry)")
    passthrough_exprs = (
        f"IF(place = 0, {name}, NULL) AS {name}" for name in passthrough_cols
    )
    return long_df.selectExpr(
        *_ROW_KEY, *passthrough_exprs, "place", "nvl(entry, double('NaN')) AS entry"
    )


def _pivot(
    long_df: DataFrame, n_columns: int, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Pivot to wide format: the row keys, one ``score`` column per position, and the passthrough columns."""
    chunk_size = min(n_columns, _COLUMNS_PER_CHUNK)
    passthrough_aggs = [
        f"any_value({name}, true) AS {name}" for name in passthrough_cols
    ]
    chunk_aggs = [
        f"max(score) FILTER (WHERE slot = {i}) AS score{i}" for i in range(chunk_size)
    ]
    if chunk_size == n_columns:
        return (
            long_df.withColumnRenamed("place", "slot")
            .groupBy(_ROW_KEY)
            .agg(*map(F.expr, chunk_aggs + passthrough_aggs))
        )
    indexed_df = long_df.selectExpr(
        "*", f"place DIV {chunk_size} AS run", f"place % {chunk_size} AS slot"
    )
    chunks_df = indexed_df.groupBy(*_ROW_KEY, "run").agg(
        *map(F.expr, chunk_aggs + passthrough_aggs)
    )
    row_aggs = [
        f"max(score{i % chunk_size}) FILTER (WHERE run = {i // chunk_size})"
        for i in range(n_columns)
    ]
    return chunks_df.groupBy(_ROW_KEY).agg(*map(F.expr, row_aggs + passthrough_aggs))


def _matched(
    scaled_df: DataFrame, right_df: DataFrame, blocks: MonthBlocks
) -> DataFrame:
    """Deduplicate and inner-join ``right_df``, co-partitioning it first to avoid reshuffling the wide rows."""
    cast_df = right_df.withColumn(
        "permno", F.col("permno").cast(scaled_df.schema["permno"].dataType)
    )
    deduped_df = blocks.deal(cast_df.filter("permno IS NOT NULL")).dropDuplicates(
        _ROW_KEY
    )
    aliases = {name: f"_partner_{name}" for name in _ROW_KEY}
    # Use null-safe equality on permno: `=` would push a filter below the shuffle, so the ranking could not reuse it.
    join_condition = F.expr(
        "_block = _partner__block AND month_end = _partner_month_end AND permno <=> _partner_permno"
    )
    return scaled_df.join(
        deduped_df.withColumnsRenamed(aliases).hint("shuffle_hash"), join_condition
    ).drop(*aliases.values())


def _entries(columns: Sequence[str]) -> str:
    return (
        f"array({', '.join(f'double({quote_identifier(name)})' for name in columns)})"
    )


def _transform_by_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[Fraction],
    template: str,
) -> DataFrame:
    """Replace each column with the SQL ``template`` applied to its value ``{x}`` and interpolated monthly quantiles."""
    if not columns:
        return df
    denominator = math.lcm(*(p.denominator for p in probabilities))
    numerators = [int(p * denominator) for p in probabilities]
    long_df = df.selectExpr(
        "month_end", f"posexplode({_entries(columns)}) AS (place, value)"
    )
    sizes = GroupSizes.measure(df, ["month_end"]).times(len(columns))
    quantiles_sql = ", ".join(
        f"IF(low[{i}] = high[{i}], low[{i}], low[{i}] + {k} * (n - 1) % {denominator} / {denominator} * (high[{i}] - low[{i}]))"
        for i, k in enumerate(numerators)
    )
    monthly_quantiles = (
        find_quantile_neighbours(
            long_df.filter("NOT isnan(value)"),
            ["month_end", "place"],
            "value",
            numerators,
            denominator,
            sizes,
        )
        .groupBy("month_end")
        .agg(
            F.expr(
                f"map_from_entries(collect_list((place, array({quantiles_sql})))) AS by_place"
            )
        )
        .selectExpr(
            "month_end",
            f"transform(sequence(0, {len(columns) - 1}), i -> by_place[i]) AS _quantiles",
        )
    )
    # Expanding the template for every column would generate a method too large for the JVM to compile.
    element_sql = template.format(
        *(f"_quantiles[place][{i}]" for i in range(len(probabilities))),
        x="nanvl(value, NULL)",
    )
    joined_df = join_monthly(df, monthly_quantiles).selectExpr(
        "*",
        f"transform({_entries(columns)}, (value, place) -> {element_sql}) AS _rewritten",
    )
    replacements = {name: f"_rewritten[{i}]" for i, name in enumerate(columns)}
    return joined_df.selectExpr(
        *(
            f"{replacements.get(name, quote_identifier(name))} AS {quote_identifier(name)}"
            for name in df.columns
        )
    )

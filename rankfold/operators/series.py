"""Lags, compounding and statistics for monthly time series.

Each series is identified by its key columns and has at most one row per ``month_end``. Window partitions
are therefore bounded by the number of months, and parallelism scales with the number of series.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankfold.operators.joins import join_monthly
from rankfold.settings import MONTHS_PER_YEAR, DateWindow

STATISTICS = (
    "n_months",
    "mean_pct",
    "std_pct",
    "sharpe",
    "t_stat",
    "max_drawdown_pct",
    "skew",
)


def with_lagged_columns(
    df: DataFrame, col_mapping: Mapping[str, str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add a one-row lag of each source column under its mapped name, regardless of gaps between months."""
    window = Window.partitionBy(*keys).orderBy("month_end")
    return df.withColumns(
        {
            lag_col: F.lag(source_col).over(window)
            for source_col, lag_col in col_mapping.items()
        }
    )


def with_wealth(
    df: DataFrame, keys: Sequence[str], ret: str = "ret", start_value: float = 1.0
) -> DataFrame:
    """Add ``wealth``, ``log_wealth``, the running ``peak`` and ``drawdown_pct``, skipping null returns.

    Wealth is a cumulative product rather than a sum of logs, so it handles returns of -100% or worse,
    which a long-short spread can reach. ``start_value`` does not count as a peak, so a loss in the first
    month is not a drawdown.
    """
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("month_end")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.withColumn(
            "wealth", F.product(F.expr(f"1 + {ret}")).over(running_window) * start_value
        )
        .selectExpr("*", "ln(wealth) AS log_wealth")
        .withColumn("peak", F.max("wealth").over(running_window))
        .selectExpr("*", "100 * try_divide(wealth - peak, peak) + 0D AS drawdown_pct")
    )


def compute_max_drawdown(
    df: DataFrame, keys: Sequence[str], ret: str = "ret"
) -> DataFrame:
    """Compute each series' ``max_drawdown_pct`` and the ``trough_month`` in which it is first reached."""
    return (
        with_wealth(df, keys, ret)
        .filter("drawdown_pct IS NOT NULL")
        .groupBy(*keys)
        .agg(
            F.expr(
                "min(struct(drawdown_pct AS max_drawdown_pct, month_end AS trough_month)) AS worst"
            )
        )
        .select(*keys, "worst.*")
    )


def compute_performance(
    df: DataFrame,
    keys: Sequence[str],
    ret: str = "ret",
    periods_per_year: int = MONTHS_PER_YEAR,
    **extra_aggs: str,
) -> DataFrame:
    """Compute :data:`STATISTICS` for each series from its non-null returns.

    The mean, standard deviation and Sharpe ratio are annualized, and the skewness is bias-corrected.
    ``extra_aggs`` maps output column names to additional SQL aggregates over all rows of the series.
    """
    agg_exprs = {
        "n_months": f"count({ret})",
        "_mean": f"avg({ret})",
        "_deviation": f"stddev_samp({ret}) * IF(min({ret}) = max({ret}), 0, 1)",
        "_skewness": f"skewness({ret})",
        "max_drawdown_pct": "min(drawdown_pct)",
        **extra_aggs,
    }
    return (
        with_wealth(df, keys, ret)
        .groupBy(*keys)
        .agg(*(F.expr(f"{agg_expr} AS {name}") for name, agg_expr in agg_exprs.items()))
        .selectExpr(
            *keys,
            "n_months",
            f"{100 * periods_per_year} * _mean AS mean_pct",
            f"100 * sqrt({periods_per_year}) * _deviation AS std_pct",
            f"sqrt({periods_per_year}) * try_divide(_mean, _deviation) AS sharpe",
            "sqrt(n_months) * try_divide(_mean, _deviation) AS t_stat",
            "max_drawdown_pct",
            """CASE WHEN n_months < 3 THEN NULL
                    WHEN _deviation = 0 THEN 0D
                    ELSE _skewness * sqrt(n_months * (n_months - 1)) / (n_months - 2) END AS skew""",
            *extra_aggs,
        )
    )


def get_date_span(df: DataFrame) -> DateWindow | None:
    """Return the earliest and latest ``month_end``, or ``None`` if ``df`` is empty."""
    start, end = df.selectExpr("min(month_end)", "max(month_end)").first()
    return None if start is None else DateWindow(start, end)


def clip_intervals(intervals: DataFrame, span: DateWindow | None) -> DataFrame:
    """Keep the ``(start_date, end_date)`` intervals that overlap ``span`` and add their bounds clipped to it."""
    start, end = (
        (f"DATE '{span.start}'", f"DATE '{span.end}'")
        if span
        else ("date(NULL)", "date(NULL)")
    )
    return intervals.filter(f"end_date >= {start} AND start_date <= {end}").selectExpr(
        "start_date",
        "end_date",
        f"greatest(start_date, {start}) AS clipped_start",
        f"least(end_date, {end}) AS clipped_end",
        f"{start} AS span_start",
        f"{end} AS span_end",
    )


def flag_months(df: DataFrame, intervals: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column indicating whether ``month_end`` falls in any of the closed intervals."""
    flagged_months = (
        intervals.filter("start_date <= end_date")
        .selectExpr(
            "end_date",
            "explode(sequence(trunc(start_date, 'month'), end_date, INTERVAL 1 MONTH)) AS day",
        )
        .filter("last_day(day) <= end_date")
        .selectExpr("last_day(day) AS month_end", f"true AS {flag_col}")
        .distinct()
    )
    return join_monthly(df, flagged_months).fillna(False, [flag_col])

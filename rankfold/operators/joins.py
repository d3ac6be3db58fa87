"""Monthly and date-range joins, with size guards for broadcasts and collects."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rankfold.settings import max_broadcast_rows


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if ``max_rows``, an upper bound on the row count, is within the broadcast limit.

    Above the limit the join shuffles, and adaptive query execution splits any skewed partitions.
    """
    return F.broadcast(df) if max_rows <= max_broadcast_rows(df.sparkSession) else df


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small table that defines columns or folds, raising instead of truncating above ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}")
    return rows


def join_monthly(df: DataFrame, monthly_df: DataFrame, how: str = "left") -> DataFrame:
    """Broadcast-join a time series with one row per ``month_end``.

    The series has at most twelve rows per year regardless of the number of stocks, so it is safe to
    broadcast, which avoids skew from large months.
    """
    return df.join(F.broadcast(monthly_df), "month_end", how)


def join_valid_listing(
    quotes: DataFrame,
    listings: DataFrame,
    how: str = "inner",
    years: tuple[int, int] | None = None,
) -> DataFrame:
    """Range-join quotes to listings on ``permno`` and ``namedt <= trade_date <= nameendt``.

    Overlapping intervals duplicate quotes, and a null end date never matches. If a stock can have many
    rows on both sides, pass the quotes' first and last year as ``years``. This adds the year to the join
    key, which reduces skew and compares each quote only with the intervals that overlap its year.
    """
    listings = listings.filter("namedt <= nameendt").withColumnRenamed(
        "permno", "listed_permno"
    )
    condition = (
        "permno = listed_permno AND namedt <= trade_date AND trade_date <= nameendt"
    )
    if years is not None:
        start_year = f"greatest(year(namedt), {years[0]})"
        end_year = f"least(year(nameendt), {years[1]})"
        listings = listings.selectExpr(
            "*",
            f"explode(IF({start_year} <= {end_year}, sequence({start_year}, {end_year}), NULL)) AS listed_year",
        )
        condition += " AND year(trade_date) = listed_year"
    return quotes.join(listings, F.expr(condition), how).drop(
        "listed_permno", "listed_year"
    )

"""Month keys and date windows. A month is always identified by its last day."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rankfold.settings import DateWindow


def is_valid_month(yyyymm: str) -> str:
    """Return a SQL predicate checking that an integer has six digits and ends in 01 to 12."""
    return f"({yyyymm} BETWEEN 100001 AND 999912 AND {yyyymm} % 100 BETWEEN 1 AND 12)"


def month_end_from_yyyymm(yyyymm: str) -> str:
    """Convert ``yyyymm`` to its month-end date, or null if the month is invalid."""
    year = f"IF({is_valid_month(yyyymm)}, int({yyyymm} DIV 100), NULL)"
    return f"last_day(make_date({year}, {yyyymm} % 100, 1))"


def month_end_from_yyyymmdd(yyyymmdd: str) -> str:
    """Convert an eight-digit date to its month-end date, or null if the date is invalid."""
    iso_date = f"concat_ws('-', left({yyyymmdd}, 4), substr({yyyymmdd}, 5, 2), substr({yyyymmdd}, 7))"
    return rf"IF({yyyymmdd} RLIKE r'\A(?!0000)[0-9]{{8}}\z', last_day(try_cast({iso_date} AS date)), NULL)"


def filter_date_range(
    df: DataFrame, window: DateWindow, date_col: str = "month_end"
) -> DataFrame:
    """Filter to rows whose date falls within the window, inclusive.

    If the DataFrame also has a ``year`` or ``yyyymm`` column, the bounds are applied to that
    column too, which enables partition pruning and row group skipping.
    """
    start, end = window.start, window.end
    conditions = [f"{date_col} >= DATE '{start}' AND {date_col} <= DATE '{end}'"]
    if "year" in df.columns:
        conditions.append(f"year >= {start.year} AND year <= {end.year}")
    if "yyyymm" in df.columns:
        conditions.append(f"yyyymm >= {start:%Y%m} AND yyyymm <= {end:%Y%m}")
    return df.filter(" AND ".join(conditions))

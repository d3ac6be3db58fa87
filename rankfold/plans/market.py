"""Economy-wide monthly series: macro predictors, factors, the risk-free rate and market returns."""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from rankfold.concurrency import run_concurrently
from rankfold.functions.dates import month_end_from_yyyymm, filter_date_range
from rankfold.functions.names import normalize_columns, split_columns_by_presence
from rankfold.operators.portfolios import compute_benchmark_returns
from rankfold.settings import (
    MACRO_SERIES,
    MACRO_WINDOW,
    STUDY_WINDOW,
    THREE_FACTORS,
    DateWindow,
)
from rankfold.sources import RawTables
from rankfold.storage import StoredTable, Workspace

log = logging.getLogger(__name__)

_DATE_COLUMNS = ("month_start", "month", "date")
# Term spread: long minus short government yield. Default spread: Baa minus Aaa corporate yield.
_SPREADS = {"tms": ("lty", "tbl"), "dfy": ("baa", "aaa")}


def build_macro_predictors(
    macro_df: DataFrame, window: DateWindow = MACRO_WINDOW
) -> DataFrame:
    """Return macro predictors keyed by ``month_end``, deriving a spread only if the source lacks it."""
    macro_df = normalize_columns(macro_df)
    columns = set(macro_df.columns)
    date_col = next((name for name in _DATE_COLUMNS if name in columns), None)
    if date_col is None:
        raise ValueError(
            f"The macro series need one of these date columns: {', '.join(_DATE_COLUMNS)}"
        )
    spread_exprs = (
        f"{high} - {low} AS {name}"
        for name, (high, low) in _SPREADS.items()
        if name not in columns and {high, low} <= columns
    )
    macro_df = macro_df.selectExpr(
        "*", f"last_day({date_col}) AS month_end", *spread_exprs
    )
    return filter_date_range(
        macro_df.select(
            "month_end", *split_columns_by_presence(macro_df, MACRO_SERIES)[0]
        ),
        window,
    )


def normalize_factor_returns(factors: DataFrame) -> DataFrame:
    """Convert factor returns from percent to decimals, keyed by ``month_end``, and add the total ``market_ret``."""
    return factors.selectExpr(
        f"{month_end_from_yyyymm('yyyymm')} AS month_end",
        *(f"{name} / 100 AS {name}" for name in (*THREE_FACTORS, "rf")),
        "(mkt_rf + rf) / 100 AS market_ret",
    )


def extract_risk_free_and_market(
    factors: DataFrame, window: DateWindow = STUDY_WINDOW
) -> tuple[DataFrame, DataFrame]:
    """Return ``(month_end, rf)`` and ``(month_end, market_ret)`` DataFrames from the window's start onward."""
    returns = normalize_factor_returns(factors).filter(
        f"month_end >= DATE '{window.start}'"
    )
    return returns.select("month_end", "rf"), returns.select("month_end", "market_ret")


def load_market_benchmark(raw: RawTables) -> DataFrame | None:
    """Return market excess returns, or ``None`` if the factor file is missing so reports can still run."""
    try:
        factors = raw.factors.read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        log.warning("There is no factor file, so the market benchmark is left out")
        return None
    risk_free_df, market_df = extract_risk_free_and_market(factors)
    return compute_benchmark_returns(market_df, risk_free_df)


def store_macro(
    raw: RawTables, workspace: Workspace, window: DateWindow = MACRO_WINDOW
) -> StoredTable:
    """Write the ``macro`` table unless it is up to date for this input and window."""
    return workspace.table("macro").write_unless_current(
        {"macro": raw.macro.stamp, "window": window},
        lambda: build_macro_predictors(raw.macro.read(), window),
    )


def store_risk_free_and_market(
    raw: RawTables, workspace: Workspace, window: DateWindow = STUDY_WINDOW
) -> tuple[StoredTable, StoredTable]:
    """Write ``risk_free`` and ``market``. They share a source file, so both are rebuilt if either is stale."""
    cache_key = {"factors": raw.factors.stamp, "start": window.start}
    risk_free_table = workspace.table("risk_free")
    market_table = workspace.table("market")
    if not (
        risk_free_table.was_made_by(cache_key) and market_table.was_made_by(cache_key)
    ):
        risk_free_df, market_df = extract_risk_free_and_market(
            raw.factors.read(), window
        )
        run_concurrently(
            raw.spark,
            lambda: risk_free_table.write(risk_free_df, recipe=cache_key),
            lambda: market_table.write(market_df, recipe=cache_key),
        )
    return risk_free_table, market_table

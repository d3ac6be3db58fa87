"""Queries for the price feed, the returns table and stock-level performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfold.functions.dates import filter_date_range
from rankfold.operators.features import (
    INDUSTRY_SQL,
    FeatureLayout,
    get_industry_levels,
    with_element_names,
)
from rankfold.operators.joins import join_valid_listing
from rankfold.operators.regression import regress
from rankfold.operators.series import (
    compute_performance,
    with_lagged_columns,
    with_wealth,
)
from rankfold.operators.versions import keep_latest_with_counts
from rankfold.plans import returns
from rankfold.plans.market import normalize_factor_returns
from rankfold.settings import EARLY_WINDOW, THREE_FACTORS
from rankfold.sources import RawTables
from rankfold.storage import Workspace, materialize

# Records loaded up to and including this year form the initial load of the incremental returns table.
FIRST_LOAD_YEAR = 2016


def returns_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and store the returns table from raw prices and the listing valid on each trading date."""
    table = returns.store_returns(RawTables(spark, data_dir), Workspace(spark, out_dir))
    return table.read().select(*returns.RETURN_COLUMNS)


def stored_returns_by_month(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the returns table and read it back with the month end of each trading date."""
    table = returns.store_returns(RawTables(spark, data_dir), Workspace(spark, out_dir))
    return table.read().selectExpr(
        "permno",
        "trade_date",
        "last_day(trade_date) AS month_end",
        "year AS trade_year",
        "ret",
        "me",
    )


def returns_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert records into the returns table by arrival year, resuming after the last loaded batch."""
    raw = RawTables(spark, data_dir)
    table = Workspace(spark, out_dir).table("returns_current")
    returns.upsert_by_arrival_year(raw, table, FIRST_LOAD_YEAR)
    return table.read().select(
        "permno", "trade_date", "record_id", "batch_year", "ret", "prc", "me", "siccd"
    )


def point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each price row to all listings valid on its trading date."""
    raw = RawTables(spark, data_dir)
    return _join_prices_to_listings(raw.prices.read(), raw.listings.read()).select(
        "record_id",
        "permno",
        "trade_date",
        "namedt",
        "nameendt",
        "shrcd",
        "exchcd",
        "siccd",
        "comnam",
    )


def universe_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each record version with a valid price to the eligible listings in effect on its trading date."""
    raw = RawTables(spark, data_dir)
    prices_df = (
        raw.prices.read()
        .filter(returns.VALID_PRICE_FILTER)
        .select("record_id", *returns.QUOTE_KEY, "prc")
        .distinct()
    )
    listings_df = (
        raw.listings.read()
        .filter(returns.ELIGIBLE_LISTING_FILTER)
        .drop("comnam", "siccd")
        .distinct()
    )
    return _join_prices_to_listings(prices_df, listings_df).drop("nameendt")


def _join_prices_to_listings(prices_df: DataFrame, listings_df: DataFrame) -> DataFrame:
    year_range = prices_df.selectExpr(
        "nvl(year(min(trade_date)), 0)", "nvl(year(max(trade_date)), 0)"
    ).first()
    return join_valid_listing(prices_df, listings_df, years=tuple(year_range))


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price record per stock and trading date, with version and delivery counts."""
    prices_df = RawTables(spark, data_dir).prices.read().drop("loaded_at")
    return keep_latest_with_counts(prices_df, returns.QUOTE_KEY, "record_id")


def market_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute price and market equity for each raw price row."""
    prices_df = returns.with_market_equity(RawTables(spark, data_dir).prices.read())
    return prices_df.select(
        "record_id", "permno", "trade_date", "prc", "shrout", "me", "log_me"
    )


def prices_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw price rows per month, and how many are dated before the month end."""
    return (
        RawTables(spark, data_dir)
        .prices.read()
        .groupBy(
            F.expr("last_day(trade_date) AS month_end"),
            F.expr("year(trade_date) AS trade_year"),
        )
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count_if(trade_date < last_day(trade_date)) AS n_rolled"),
        )
    )


def clean_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the returns table to rows with a non-null return and positive market equity."""
    valid_df = returns.filter_valid_returns(
        returns.extract_returns_from_raw(RawTables(spark, data_dir))
    )
    return valid_df.select("permno", "trade_date", "ret", "me")


def excess_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prediction target: each stock's monthly return in excess of the risk-free rate."""
    return returns.targets(RawTables(spark, data_dir))


def early_period_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter returns to the early sample period; the date predicate is pushed down to the price scan."""
    returns_df = filter_date_range(
        returns.extract_returns_from_raw(RawTables(spark, data_dir)),
        EARLY_WINDOW,
        "trade_date",
    )
    return returns_df.select("permno", "trade_date", "ret", "me")


def lagged_market_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the market equity and return from the stock's previous row to each stock-month."""
    monthly_df = returns.get_monthly_returns(
        returns.extract_returns_from_raw(RawTables(spark, data_dir))
    ).drop("siccd")
    return with_lagged_columns(
        monthly_df, {"ret": "previous_ret", "me": "previous_me"}, ["permno"]
    )


def industry_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each return row's two-digit industry code, storing indicator names in column metadata."""
    returns_df = returns.extract_returns_from_raw(RawTables(spark, data_dir))
    industry_df = materialize(
        returns_df.selectExpr("permno", "trade_date", f"{INDUSTRY_SQL} AS industry")
    )
    layout = FeatureLayout(industries=get_industry_levels(industry_df))
    encoded_df = industry_df.selectExpr("*", f"{layout.indicators()} AS indicators")
    return with_element_names(encoded_df, "indicators", layout.indicator_names)


def _load_non_null_targets(raw: RawTables) -> DataFrame:
    return returns.targets(raw).filter("ret_excess IS NOT NULL")


def stock_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annualized return, risk, Sharpe ratio, drawdown and skewness for each stock."""
    return compute_performance(
        _load_non_null_targets(RawTables(spark, data_dir)), ["permno"], "ret_excess"
    )


def stock_wealth_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound each stock's excess returns into a wealth index, with its running peak and drawdown."""
    wealth_df = with_wealth(
        _load_non_null_targets(RawTables(spark, data_dir)), ["permno"], "ret_excess"
    )
    return wealth_df.select(
        "permno", "month_end", "wealth", "log_wealth", "peak", "drawdown_pct"
    )


def stock_alphas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the three-factor alpha and betas for each stock."""
    raw = RawTables(spark, data_dir)
    fits_df = regress(
        returns.targets(raw),
        ["permno"],
        normalize_factor_returns(raw.factors.read()),
        THREE_FACTORS,
        "ret_excess",
    )
    beta_exprs = "beta_mkt_rf AS beta_mkt", "beta_smb", "beta_hml"
    return fits_df.selectExpr("permno", "n_months", "alpha_pct", "t_stat", *beta_exprs)

"""Portfolio sorts on external model forecasts, with risk statistics and factor alphas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankfold.operators import approximate, portfolios, regression, series
from rankfold.operators.buckets import with_bucket_column
from rankfold.plans import reports
from rankfold.plans.characteristics import (
    get_characteristic_columns,
    first_vendor_source,
)
from rankfold.plans.market import normalize_factor_returns, load_market_benchmark
from rankfold.plans.returns import targets
from rankfold.settings import DECILES, THREE_FACTORS
from rankfold.sources import RawTables
from rankfold.storage import materialize

_MODEL_MONTH_KEY = ["model_name", "month_end"]
_FACTOR_SETS = {"market": THREE_FACTORS[:1], "three": THREE_FACTORS}
_MIN_INDUSTRY_MONTHS = 120


def _read_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return RawTables(spark, data_dir).forecasts.read()


def quantile_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each forecast to a predicted-return decile within its model and month."""
    bucketed_df = with_bucket_column(
        _read_forecasts(spark, data_dir), _MODEL_MONTH_KEY, "y_pred"
    )
    return bucketed_df.select("model_name", "permno", "month_end", "bucket")


def approx_quantile_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each forecast to a decile using approximate breakpoints from a quantile sketch."""
    bucketed_df = approximate.approx_buckets(
        _read_forecasts(spark, data_dir), _MODEL_MONTH_KEY, "y_pred"
    )
    return bucketed_df.select("model_name", "permno", "month_end", "y_pred", "bucket")


def bucket_returns_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly returns for each model's decile portfolios, weighted by market equity."""
    return portfolios.compute_bucket_returns(_read_forecasts(spark, data_dir))


def bucket_returns_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-weighted monthly returns for each model's decile portfolios."""
    return portfolios.compute_bucket_returns(
        _read_forecasts(spark, data_dir), weighting="equal"
    )


def long_short(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute long, short and spread returns for each model's value-weighted top-minus-bottom decile portfolio."""
    return portfolios.compute_long_short(bucket_returns_value(spark, data_dir))


def long_short_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's value- and equal-weighted long-short returns for quintiles and deciles."""
    return portfolios.compute_long_short_variants(
        _read_forecasts(spark, data_dir)
    ).drop("n_long", "n_short")


def lagged_weight_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute decile returns using both lagged and same-month market equity weights."""
    return portfolios.compute_lagged_weight_returns(_read_forecasts(spark, data_dir))


def portfolio_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union each model's monthly long-short returns with the market excess returns."""
    raw = RawTables(spark, data_dir)
    return portfolios.union_benchmark(
        portfolios.compute_spread_returns(raw.forecasts.read()),
        load_market_benchmark(raw),
    )


def spreads_over_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join long-short returns to market excess returns by month and compute the active return."""
    raw = RawTables(spark, data_dir)
    return portfolios.with_active_returns(
        portfolios.compute_spread_returns(raw.forecasts.read()),
        load_market_benchmark(raw),
    )


def spread_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return, risk, drawdown and skewness for each model with a long-short series."""
    return series.compute_performance(
        portfolios.compute_spread_returns(_read_forecasts(spark, data_dir)),
        ["model_name"],
    )


def decile_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return, risk and drawdown per decile to check whether performance increases with the prediction."""
    bucket_returns_df = bucket_returns_value(spark, data_dir)
    return series.compute_performance(
        bucket_returns_df,
        ["model_name", "bucket"],
        "port_ret",
        avg_stocks="avg(n_stocks)",
    )


def decile_wealth_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound each decile portfolio's non-null returns into a wealth index."""
    keys = ["model_name", "bucket"]
    non_null_df = bucket_returns_value(spark, data_dir).filter("port_ret IS NOT NULL")
    return series.with_wealth(non_null_df, keys, "port_ret").select(
        *keys, "month_end", "wealth", "log_wealth"
    )


def worst_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each long-short portfolio's maximum drawdown and the first month it was reached."""
    return series.compute_max_drawdown(
        portfolios.compute_spread_returns(_read_forecasts(spark, data_dir)),
        ["model_name"],
    )


def recession_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's long-short return and risk for recession and non-recession months."""
    raw = RawTables(spark, data_dir)
    flagged_df = series.flag_months(
        portfolios.compute_spread_returns(raw.forecasts.read()),
        raw.recessions.read(),
        "in_recession",
    )
    return series.compute_performance(flagged_df, ["model_name", "in_recession"]).drop(
        "max_drawdown_pct", "skew"
    )


def characteristic_sorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each raw characteristic as a signal using a long-short decile portfolio."""
    raw = RawTables(spark, data_dir)
    characteristics_df = first_vendor_source(raw).read()
    return reports.characteristic_sorts(
        targets(raw), characteristics_df, get_characteristic_columns(characteristics_df)
    )


def spreads_with_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join long-short returns to the three factors, dropping months with any missing factor."""
    raw = RawTables(spark, data_dir)
    spreads_df = portfolios.compute_spread_returns(raw.forecasts.read())
    factors_df = normalize_factor_returns(raw.factors.read())
    return regression.align_factors(
        spreads_df, factors_df, THREE_FACTORS, "ret"
    ).select(*spreads_df.columns, *THREE_FACTORS)


def _build_decile_regressions(
    spark: SparkSession, data_dir: str
) -> regression.PortfolioRegressions:
    factors_df = normalize_factor_returns(RawTables(spark, data_dir).factors.read())
    deciles_df = bucket_returns_value(spark, data_dir)
    return regression.PortfolioRegressions(
        deciles_df,
        factors_df,
        THREE_FACTORS,
        "model_name",
        "bucket",
        "port_ret",
        DECILES,
    )


def factor_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate three-factor alphas, betas and alpha t-statistics for each model's decile portfolios."""
    fits_df = _build_decile_regressions(spark, data_dir).fits()
    beta_exprs = "beta_mkt_rf AS beta_mkt", "beta_smb", "beta_hml"
    return fits_df.selectExpr(
        "model_name", "bucket", "n_months", "alpha", *beta_exprs, "resid_var", "t_alpha"
    )


def residual_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the covariance of three-factor residuals between each model's decile portfolios."""
    return _build_decile_regressions(spark, data_dir).residual_covariance()


def joint_alpha_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the alphas of each model's ten decile portfolios are jointly zero."""
    results_df = _build_decile_regressions(spark, data_dir).joint_alpha_test()
    return results_df.select(
        "model_name", "n_months", "factor_sharpe_sq", "f_stat", "p_value"
    )


def named_portfolio_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether alphas are jointly zero, separately for model long-short and industry portfolios.

    Each portfolio set is tested against the market-only and three-factor models. The set-level
    statistic is repeated on each portfolio's row.
    """
    raw = RawTables(spark, data_dir)
    models_df = portfolios.compute_spread_returns(
        raw.forecasts.read()
    ).withColumnRenamed("model_name", "portfolio")
    industries_df = portfolios.compute_industry_returns(
        targets(raw), _MIN_INDUSTRY_MONTHS
    )
    returns_df = materialize(
        models_df.selectExpr("*", "'models' AS portfolio_set").union(
            industries_df.selectExpr("*", "'industries'")
        )
    )
    market_df, three_factor_df = (
        regression.PortfolioRegressions(
            returns_df, normalize_factor_returns(raw.factors.read()), factor_names
        )
        .joint_alpha_test()
        .selectExpr("*", f"'{label}' AS factor_set", "inline(fits)")
        for label, factor_names in _FACTOR_SETS.items()
    )
    statistic_columns = (
        "n_portfolios",
        "n_months",
        "alpha",
        "t_alpha",
        "f_stat",
        "p_value",
    )
    return market_df.unionByName(three_factor_df).select(
        "portfolio_set", "factor_set", "portfolio", *statistic_columns
    )


def alpha_tstat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each long-short portfolio's annualized alpha under the market-only and three-factor models."""
    raw = RawTables(spark, data_dir)
    spreads_df = materialize(portfolios.compute_spread_returns(raw.forecasts.read()))
    factors_df = normalize_factor_returns(raw.factors.read())
    market_df, three_factor_df = (
        regression.regress(
            spreads_df, ["model_name"], factors_df, factor_names
        ).selectExpr(
            "model_name", f"'{label}' AS factor_set", "n_months", "alpha_pct", "t_stat"
        )
        for label, factor_names in _FACTOR_SETS.items()
    )
    return market_df.unionByName(three_factor_df)

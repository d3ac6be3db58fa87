"""Monthly returns of quantile bucket portfolios and their long-short spreads."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfold.operators.buckets import assign_buckets, bucket_edges, with_bucket_column
from rankfold.operators.features import INDUSTRY_SQL
from rankfold.operators.joins import join_monthly
from rankfold.operators.quantiles import GroupSizes
from rankfold.operators.series import with_lagged_columns
from rankfold.settings import DECILES

BY_MODEL = ("model_name",)
BENCHMARK_NAME = "market_excess"


def weighted_return_sql(weight_col: str) -> str:
    """Build the SQL aggregate for a weighted mean return.

    The result is null if any return is null, since skipping that stock would leave its weight in the denominator.
    """
    return f"IF(count(ret_excess) = count(*), try_divide(sum({weight_col} * ret_excess), sum({weight_col})), NULL)"


WEIGHTINGS = {"value": weighted_return_sql("me"), "equal": "avg(ret_excess)"}


def _check_weighting(weighting: str) -> None:
    if weighting not in WEIGHTINGS:
        raise ValueError(
            f"Unknown weighting {weighting!r}; choose from {', '.join(WEIGHTINGS)}"
        )


@dataclass(frozen=True)
class PortfolioConfig:
    """Long-short settings: sort into ``n_buckets`` by prediction, buy ``long`` (default: top) and sell ``short``."""

    n_buckets: int = DECILES
    weighting: str = "value"
    long: int | None = None
    short: int = 1

    def __post_init__(self) -> None:
        _check_weighting(self.weighting)
        if len(set(self.legs) & set(range(1, self.n_buckets + 1))) < 2:
            raise ValueError(
                f"The legs must be two different buckets from 1 to {self.n_buckets}"
            )

    @property
    def legs(self) -> tuple[int, int]:
        return self.n_buckets if self.long is None else self.long, self.short


def compute_bucket_returns(
    df: DataFrame,
    series_keys: Sequence[str] = BY_MODEL,
    score_col: str = "y_pred",
    n_buckets: int = DECILES,
    weighting: str = "value",
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """Compute ``port_ret`` and ``n_stocks`` per series, month and score bucket."""
    _check_weighting(weighting)
    keys = [*series_keys, "month_end"]
    return (
        with_bucket_column(df, keys, score_col, n_buckets, sizes)
        .filter("bucket IS NOT NULL")
        .groupBy(*keys, "bucket")
        .agg(
            F.expr(f"{WEIGHTINGS[weighting]} AS port_ret"),
            F.expr("count(*) AS n_stocks"),
        )
    )


def compute_long_short(
    bucket_returns: DataFrame,
    series_keys: Sequence[str] = BY_MODEL,
    long: int | str = DECILES,
    short: int | str = 1,
) -> DataFrame:
    """Compute the long bucket's return minus the short bucket's, for months where both are non-null.

    Each leg is a bucket number or the name of a column containing one.
    """
    legs = {"long": f"bucket = {long}", "short": f"bucket = {short}"}
    return (
        bucket_returns.groupBy(*series_keys, "month_end")
        .agg(
            *(
                F.expr(f"max(IF({condition}, port_ret, NULL)) AS {leg}_ret")
                for leg, condition in legs.items()
            ),
            *(
                F.expr(f"max(IF({condition}, n_stocks, NULL)) AS n_{leg}")
                for leg, condition in legs.items()
            ),
        )
        .selectExpr(
            *series_keys,
            "month_end",
            "long_ret",
            "short_ret",
            "long_ret - short_ret AS ls_ret",
            "n_long",
            "n_short",
        )
        .filter("ls_ret IS NOT NULL")
    )


def compute_spread_returns(
    predictions: DataFrame, config: PortfolioConfig = PortfolioConfig()
) -> DataFrame:
    """Compute each model's long-short returns as ``(model_name, month_end, ret)``."""
    returns = compute_bucket_returns(
        predictions, n_buckets=config.n_buckets, weighting=config.weighting
    )
    return compute_long_short(returns, BY_MODEL, *config.legs).selectExpr(
        "model_name", "month_end", "ls_ret AS ret"
    )


def compute_industry_returns(targets: DataFrame, min_months: int) -> DataFrame:
    """Compute value-weighted excess returns per industry as ``(portfolio, month_end, ret)``.

    Industries with fewer than ``min_months`` months of data are dropped.
    """
    return (
        targets.filter("siccd IS NOT NULL AND ret_excess IS NOT NULL")
        .groupBy(F.expr(f"'sic2_' || {INDUSTRY_SQL} AS portfolio"), "month_end")
        .agg(F.expr(f"{WEIGHTINGS['value']} AS ret"))
        .selectExpr("*", "count(*) OVER (PARTITION BY portfolio) AS n_months")
        .filter(f"n_months >= {min_months}")
        .drop("n_months")
    )


def compute_long_short_variants(
    predictions: DataFrame, bucket_counts: Sequence[int] = (5, DECILES)
) -> DataFrame:
    """Run :func:`compute_long_short` for each bucket count and weighting, ranking the predictions only once."""
    keys = ["model_name", "month_end"]
    edges = bucket_edges(predictions, keys, "y_pred", bucket_counts)
    map_entries_sql = ", ".join(
        f"'{name}', {agg_expr}" for name, agg_expr in WEIGHTINGS.items()
    )
    bucket_returns = (
        assign_buckets(predictions, edges, keys, "y_pred", max(bucket_counts))
        .groupBy(*keys, "n_buckets", "bucket")
        .agg(
            F.expr(f"map({map_entries_sql}) AS returns"), F.expr("count(*) AS n_stocks")
        )
        .selectExpr("*", "explode(returns) AS (weighting, port_ret)")
    )
    return compute_long_short(
        bucket_returns, ["model_name", "n_buckets", "weighting"], long="n_buckets"
    )


def compute_lagged_weight_returns(
    predictions: DataFrame, n_buckets: int = DECILES
) -> DataFrame:
    """Compute bucket returns weighted by the market equity in each stock's previous row.

    Same-month market equity already reflects the return being weighted, which causes look-ahead bias.
    ``same_month_ret`` applies same-month weights to the same stocks to measure that bias. Each stock's
    first row has no lagged weight and is excluded.
    """
    keys = ["model_name", "month_end"]
    edges = bucket_edges(predictions, keys, "y_pred", [n_buckets])
    weighted_df = with_lagged_columns(
        predictions, {"me": "weight"}, ["model_name", "permno"]
    )
    return (
        assign_buckets(weighted_df, edges, keys, "y_pred", n_buckets)
        .filter("bucket IS NOT NULL AND weight IS NOT NULL")
        .groupBy(*keys, "bucket")
        .agg(
            F.expr(f"{weighted_return_sql('weight')} AS port_ret"),
            F.expr(f"{weighted_return_sql('me')} AS same_month_ret"),
            F.expr("count(*) AS n_stocks"),
        )
    )


def compute_benchmark_returns(
    market: DataFrame, risk_free: DataFrame | None
) -> DataFrame:
    """Compute market excess returns as ``(month_end, ret)``, or raw returns if ``risk_free`` is ``None``."""
    if risk_free is None:
        returns = market.selectExpr("month_end", "market_ret AS ret")
    else:
        returns = join_monthly(market, risk_free, "inner").selectExpr(
            "month_end", "market_ret - rf AS ret"
        )
    return returns.filter("ret IS NOT NULL")


def union_benchmark(spreads: DataFrame, benchmark: DataFrame | None) -> DataFrame:
    """Union the model and benchmark returns as ``(series_name, is_benchmark, month_end, ret)``."""
    model_returns = spreads.selectExpr(
        "model_name AS series_name", "false AS is_benchmark", "month_end", "ret"
    )
    if benchmark is None:
        return model_returns
    return model_returns.unionByName(
        benchmark.selectExpr(
            f"'{BENCHMARK_NAME}' AS series_name",
            "true AS is_benchmark",
            "month_end",
            "ret",
        )
    )


def with_active_returns(spreads: DataFrame, benchmark: DataFrame | None) -> DataFrame:
    """Add ``benchmark_ret`` and ``active_ret`` (return minus benchmark), both null where the benchmark is missing."""
    if benchmark is None:
        joined_df = spreads.selectExpr("*", "double(NULL) AS benchmark_ret")
    else:
        joined_df = join_monthly(
            spreads, benchmark.withColumnRenamed("ret", "benchmark_ret")
        )
    return joined_df.selectExpr(
        *spreads.columns, "benchmark_ret", "ret - benchmark_ret AS active_ret"
    )

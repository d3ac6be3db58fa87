"""Time-series regressions of many return series on a few common factors.

A series has at most one row per month, so group size is bounded by the number of months. All series are
fitted in one shuffle without leaving the JVM: covariances are window aggregates, and the normal
equations (one per factor) are solved by Gaussian elimination unrolled into column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfold.functions.numbers import f_tail_probability
from rankfold.operators.joins import join_monthly
from rankfold.settings import MONTHS_PER_YEAR

# A factor is collinear if the preceding factors leave less than this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-12
# A residual sum of squares below this fraction of the returns' sum of squares is rounding error, treated as zero.
_PERFECT_FIT_TOLERANCE = 1e-26
# Singular values of the residual matrix below this fraction of the largest are treated as zero.
_PINV_TOLERANCE = 1e-7


def align_factors(
    returns: DataFrame, factors: DataFrame, names: Sequence[str], ret: str
) -> DataFrame:
    """Join returns to the named factors, keeping months where the return and all factors are non-null."""
    complete_factors = factors.select("month_end", *names).dropna()
    return join_monthly(returns.where(f"{ret} IS NOT NULL"), complete_factors, "inner")


def with_ols_fit(
    aligned_df: DataFrame, keys: Sequence[str], names: Sequence[str], ret: str
) -> DataFrame:
    """Fit OLS per series, adding the fit statistics and each row's ``residual``.

    The statistics are ``n_months``, ``alpha``, ``beta_<factor>`` and ``mean_distance``, which is
    ``mu' C^-1 mu`` for the factors' means and population covariance. Series with no residual degrees
    of freedom, or with collinear factors, are dropped.
    """
    k = len(names)
    slopes_df = _with_slopes(_with_moments(aligned_df, keys, [*names, ret]), names)
    is_full_rank = " AND ".join(
        f"_upper{i}_{i} > {_COLLINEARITY_TOLERANCE} * _cov{i}_{i}" for i in range(k)
    )
    explained_mean = " + ".join(
        f"beta_{name} * _mean{i}" for i, name in enumerate(names)
    )
    explained_deviation = " + ".join(
        f"beta_{name} * ({name} - _mean{i})" for i, name in enumerate(names)
    )
    distance = " + ".join(
        f"try_divide(pow(_upper{i}_{k + 1}, 2), _upper{i}_{i})" for i in range(k)
    )
    return slopes_df.where(f"n_months > {k + 1} AND {is_full_rank}").selectExpr(
        *aligned_df.columns,
        "n_months",
        f"_mean{k} - ({explained_mean}) AS alpha",
        *(f"beta_{name}" for name in names),
        f"{distance} AS mean_distance",
        f"{ret} - _mean{k} - ({explained_deviation}) AS residual",
    )


def _with_moments(
    df: DataFrame, keys: Sequence[str], variables: Sequence[str]
) -> DataFrame:
    """Add ``n_months``, ``_mean<i>`` and ``_cov<i>_<j>`` per series, where i and j index ``variables``."""
    over_clause = f"OVER (PARTITION BY {', '.join(keys)})"
    pairs = combinations_with_replacement(enumerate(variables), 2)
    return df.selectExpr(
        "*",
        f"count(*) {over_clause} AS n_months",
        *(f"avg({name}) {over_clause} AS _mean{i}" for i, name in enumerate(variables)),
        *(
            f"covar_pop({col_i}, {col_j}) {over_clause} AS _cov{i}_{j}"
            for (i, col_i), (j, col_j) in pairs
        ),
    )


def _with_slopes(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Solve the normal equations for k factors by Gaussian elimination, adding ``beta_<factor>``.

    ``_upper<i>_<j>`` is the resulting upper triangular system. It has two right-hand sides: column k from
    the factors' covariances with the return, and column k + 1 from their means.
    """
    k = len(names)
    for i in range(k):
        upper_exprs = []
        for j in range(i, k + 2):
            initial_term = f"_cov{i}_{j}" if j <= k else f"_mean{i}"
            elimination_terms = (
                f"try_divide(_upper{p}_{i} * _upper{p}_{j}, _upper{p}_{p})"
                for p in range(i)
            )
            upper_exprs.append(
                f"{' - '.join([initial_term, *elimination_terms])} AS _upper{i}_{j}"
            )
        df = df.selectExpr("*", *upper_exprs)
    for i in reversed(range(k)):
        solved_terms = "".join(
            f" - _upper{i}_{j} * beta_{names[j]}" for j in range(i + 1, k)
        )
        df = df.selectExpr(
            "*",
            f"try_divide(_upper{i}_{k}{solved_terms}, _upper{i}_{i}) AS beta_{names[i]}",
        )
    return df


def summarize_fits(
    df: DataFrame, keys: Sequence[str], names: Sequence[str], ret: str, *extra_aggs: str
) -> DataFrame:
    """Aggregate :func:`with_ols_fit` output to one row per series, with ``resid_var`` and two alpha t-statistics.

    ``t_stat`` uses the classical standard error. ``t_alpha`` matches the joint test: it computes the
    factors' squared Sharpe ratio from their sample covariance, and is slightly larger in magnitude.
    SQL aggregates in ``extra_aggs`` are included unchanged.
    """
    raw_rss = "sum(residual * residual)"
    rss = (
        f"IF({raw_rss} > {_PERFECT_FIT_TOLERANCE} * sum({ret} * {ret}), {raw_rss}, 0D)"
    )
    fit_cols = [
        "n_months",
        "alpha",
        *(f"beta_{name}" for name in names),
        "mean_distance",
    ]
    return (
        df.groupBy(*keys)
        .agg(
            *(F.expr(f"first({name}) AS {name}") for name in fit_cols),
            F.expr(f"{rss} / (count(*) - {len(names) + 1}) AS resid_var"),
            *map(F.expr, extra_aggs),
        )
        .selectExpr(
            "*", "mean_distance * (n_months - 1) / n_months AS factor_sharpe_sq"
        )
        .selectExpr(
            "*",
            f"{100 * MONTHS_PER_YEAR} * alpha AS alpha_pct",
            "try_divide(alpha, sqrt(resid_var * (1 + mean_distance) / n_months)) AS t_stat",
            "try_divide(alpha, sqrt(resid_var * (1 + factor_sharpe_sq) / n_months)) AS t_alpha",
        )
    )


def regress(
    returns: DataFrame,
    keys: Sequence[str],
    factors: DataFrame,
    names: Sequence[str],
    ret: str = "ret",
) -> DataFrame:
    """Regress each series on an intercept and the named factors; see :func:`summarize_fits`."""
    fitted_df = with_ols_fit(
        align_factors(returns, factors, names, ret), keys, names, ret
    )
    return summarize_fits(fitted_df, keys, names, ret)


class PortfolioRegressions:
    """Factor regressions for portfolio sets, each fitted on the months where all its portfolios have returns.

    ``returns`` has ``month_end``, a return column ``ret``, a ``group`` column identifying the set, and a
    ``portfolio`` column of names or numbers. ``size`` is the number of portfolios in a complete set and
    defaults to the number of distinct portfolios in each set.
    """

    def __init__(
        self,
        returns: DataFrame,
        factors: DataFrame,
        names: Sequence[str],
        group_col: str = "portfolio_set",
        portfolio: str = "portfolio",
        ret: str = "ret",
        size: int | None = None,
    ):
        self._group = group_col
        self._portfolio = portfolio
        self._names = list(names)
        self._ret = ret
        n_members = (
            size or f"size(collect_set({portfolio}) OVER (PARTITION BY {group_col}))"
        )
        df = returns.repartition(group_col).selectExpr(
            group_col, portfolio, "month_end", ret, f"{n_members} AS n_members"
        )
        balanced_df = (
            align_factors(df, factors, names, ret)
            .selectExpr(
                "*", f"count(*) OVER (PARTITION BY {group_col}, month_end) AS n_known"
            )
            .where("n_known = n_members")
        )
        self._fitted = with_ols_fit(balanced_df, [group_col, portfolio], names, ret)

    def fits(self, *extra_aggs: str) -> DataFrame:
        """Return one row of fit statistics per portfolio; see :func:`summarize_fits`."""
        return summarize_fits(
            self._fitted,
            [self._group, self._portfolio],
            self._names,
            self._ret,
            *extra_aggs,
        )

    def residual_covariance(self) -> DataFrame:
        """Compute the residual covariance for each ordered pair of portfolios within each set."""
        dot_product = "aggregate(zip_with(a.residuals, b.residuals, (x, y) -> x * y), 0D, (total, x) -> total + x)"
        return (
            self._sets()
            .selectExpr("*", "explode(fits) AS a")
            .selectExpr("*", "explode(fits) AS b")
            .selectExpr(
                self._group,
                *(
                    f"{side}.{self._portfolio} AS {self._portfolio}_{side}"
                    for side in "ab"
                ),
                "n_months",
                f"{dot_product} / (n_months - {len(self._names) + 1}) AS covariance",
            )
        )

    def joint_alpha_test(self) -> DataFrame:
        """Run the GRS F-test that all alphas in each set are zero (Gibbons, Ross and Shanken, 1989).

        ``fits`` lists each portfolio with its ``alpha`` and ``t_alpha``. Sets are dropped unless they have more
        months than portfolios and factors combined.
        """
        dof = f"n_months - n_portfolios - {len(self._names)}"
        quad_form_udf = F.pandas_udf(_pinv_quadratic_form, "double")
        quad_form = f"form * (n_months - {len(self._names) + 1})"
        return (
            self._sets()
            .where(f"{dof} > 0")
            .withColumn(
                "form", quad_form_udf("fits.alpha", F.flatten("fits.residuals"))
            )
            .selectExpr(
                "* EXCEPT (form)",
                f"({dof}) / n_portfolios * {quad_form} / (1 + factor_sharpe_sq) AS f_stat",
            )
            .selectExpr(
                "*", f"{f_tail_probability('f_stat', 'n_portfolios', dof)} AS p_value"
            )
        )

    def _sets(self) -> DataFrame:
        """Return one row per set with its counts and a ``fits`` array of alphas and month-ordered residuals."""
        fits = self.fits(
            "sort_array(collect_list(struct(month_end, residual))).residual AS residuals"
        )
        return fits.groupBy(self._group, "n_months").agg(
            F.expr("int(count(*)) AS n_portfolios"),
            F.expr("min(factor_sharpe_sq) AS factor_sharpe_sq"),
            F.expr(
                f"sort_array(collect_list(struct({self._portfolio}, alpha, t_alpha, residuals))) AS fits"
            ),
        )


def _pinv_quadratic_form(vectors: pd.Series, residuals: pd.Series) -> pd.Series:
    """Compute ``v' pinv(E E') v`` for each vector v and flattened matrix E, which has one row per element of v."""
    solutions = (
        np.linalg.pinv(e.reshape(len(v), -1), _PINV_TOLERANCE) @ v
        for v, e in zip(vectors, residuals)
    )
    return pd.Series([weights @ weights for weights in solutions], dtype=float)

"""Tests for series statistics, accuracy, importances and factor regressions against hand-calculated values."""

from __future__ import annotations

import math
import shutil
from datetime import date

import numpy as np
import pytest

from rankfold.functions.frames import create_local_dataframe
from rankfold.operators import accuracy, series
from rankfold.operators.portfolios import (
    compute_benchmark_returns,
    compute_bucket_returns,
)
from rankfold.operators.regression import PortfolioRegressions, regress
from rankfold.queries import common_sql, portfolios, portfolios_sql, prices_sql, reports
from rankfold.settings import THREE_FACTORS, DateWindow
from rankfold.sources import schemas
from tests.support import collect_column, month_end, run_sql

RETURNS = [-0.10, 0.05, -0.02, 0.08, 0.01]
FACTOR = [0.01, -0.02, 0.03, 0.0, 0.02, -0.01, 0.04, -0.03]
PORTFOLIOS = [
    [0.02, -0.01, 0.03, 0.01, 0.04, -0.02, 0.05, -0.02],
    [0.0, -0.02, 0.02, 0.01, 0.01, 0.0, 0.02, -0.03],
]


def approx_six_places(expected):
    return pytest.approx(expected, abs=1e-6)


def make_returns_df(spark, **returns):
    rows = [
        (name, month_end(2000, month), value)
        for name, values in returns.items()
        for month, value in enumerate(values, 1)
    ]
    return create_local_dataframe(
        spark, rows[::-1], "name string, month_end date, ret double"
    )


def make_factors_df(spark):
    rows = [
        (month_end(2000, month), value, 3 * value + 0.1, 0.1)
        for month, value in enumerate(FACTOR, 1)
    ]
    return create_local_dataframe(
        spark, rows, "month_end date, f double, copy double, flat double"
    )


def test_performance_statistics(spark):
    returns_df = make_returns_df(
        spark,
        usual=RETURNS,
        flat=[0.1] * 7,
        single=[0.1],
        unknown=[None],
        ruined=[-1.0, 0.5],
    )
    stats = {
        row.name: row[1:]
        for row in series.compute_performance(returns_df, ["name"]).collect()
    }
    assert stats["usual"] == approx_six_places(
        (5, 4.8, 24.074883, 0.199378, 0.128698, -2.0, -0.747446)
    )
    assert stats["flat"] == approx_six_places((7, 120, 0, None, None, 0, 0))
    assert stats["single"] == approx_six_places((1, 120, None, None, None, 0, None))
    assert stats["unknown"] == (0, *[None] * 6)
    assert stats["ruined"][5] is None


def test_wealth_compounds_through_losses_over_100_percent(spark):
    wealth_df = series.with_wealth(
        make_returns_df(spark, a=[0.5, -2.0, 1.0, -3.0]), ["name"], start_value=2
    )
    assert collect_column(wealth_df, "wealth", "month_end") == [3, -3, -6, 12]
    assert collect_column(wealth_df, "log_wealth", "month_end") == approx_six_places(
        [math.log(3), None, None, math.log(12)]
    )
    assert collect_column(wealth_df, "drawdown_pct", "month_end") == [0, -200, -300, 0]


def test_r2_uses_zero_forecast_baseline(spark):
    months = [month_end(2000, month) for month in (1, 2, 3, 4)]
    outcomes = [(4.0, 0.1, 0.1), (1.0, -0.2, 0.0), (1.0, None, 0.0), (1.0, 0.1, 0.0)]
    forecasts_df = create_local_dataframe(
        spark,
        [("m", 1, month, *outcome) for month, outcome in zip(months, outcomes)],
        schemas.FORECASTS_SCHEMA,
    )
    two_month_r2 = accuracy.oos_r2(
        forecasts_df.where("month(month_end) <= 2"), ["model_name"]
    ).first()
    assert (two_month_r2.r2_equal, two_month_r2.r2_value) == approx_six_places(
        (0.2, 0.5)
    )
    cumulative_df = accuracy.cumulative_r2(
        accuracy.error_sums(forecasts_df, ["model_name", "month_end"])
    )
    assert collect_column(cumulative_df, "r2_pct", "month_end") == approx_six_places(
        [100, 0, None, 0]
    )
    assert collect_column(
        cumulative_df, "r2_to_date_pct", "month_end"
    ) == approx_six_places([100, 50, None, None])


def test_model_selection_breaks_ties_by_name(spark):
    rows = [
        (name, 1, month_end(year, 1), 1.0, 0.1, 0.05)
        for name in ("b", "B", "a")
        for year in (2000, 2001)
    ]
    selection_df = accuracy.select_by_validation(
        create_local_dataframe(spark, rows, schemas.FORECASTS_SCHEMA)
    )
    assert [
        (row.test_year, row.model_name)
        for row in selection_df.where("chosen").collect()
    ] == [(2001, "B")]


def test_intervals_are_clipped_to_date_window(spark):
    intervals_df = create_local_dataframe(
        spark, [(date(2007, 12, 1), date(2009, 6, 1))], schemas.RECESSIONS_SCHEMA
    )
    clipped = series.clip_intervals(
        intervals_df, DateWindow.parse("2008-01-31", "2016-12-31")
    ).first()
    assert (clipped.clipped_start, clipped.clipped_end) == (
        date(2008, 1, 31),
        date(2009, 6, 1),
    )
    assert series.clip_intervals(intervals_df, None).count() == 0


def test_benchmark_uses_raw_market_return_without_risk_free_rate(spark):
    market_df = create_local_dataframe(
        spark, [(month_end(2000, 1), 0.02)], "month_end date, market_ret double"
    )
    assert compute_benchmark_returns(market_df, None).first().ret == 0.02


def test_cumulative_curves_omit_benchmark_without_factor_file(
    spark, small_data, tmp_path
):
    shutil.copy(f"{small_data}/forecasts.parquet", tmp_path)
    assert {
        row.is_benchmark
        for row in reports.cumulative_curves(spark, str(tmp_path)).collect()
    } == {False}


def test_unknown_weighting_is_rejected(spark):
    with pytest.raises(ValueError, match="Unknown weighting"):
        compute_bucket_returns(
            create_local_dataframe(spark, [], schemas.FORECASTS_SCHEMA),
            weighting="price",
        )


def test_alpha_tests_on_two_portfolios(spark):
    rows = [
        ("m", bucket, month_end(2000, month), ret)
        for bucket, returns in enumerate(PORTFOLIOS, 1)
        for month, ret in enumerate(returns, 1)
    ]
    buckets_df = create_local_dataframe(
        spark, rows, "model_name string, bucket int, month_end date, port_ret double"
    )
    regressions = PortfolioRegressions(
        buckets_df, make_factors_df(spark), ["f"], "model_name", "bucket", "port_ret"
    )
    fits = (
        regressions.fits()
        .orderBy("bucket")
        .select("alpha", "beta_f", "t_alpha", "t_stat")
        .collect()
    )
    assert tuple(fits[0]) == approx_six_places((0.007262, 1.047619, 2.120403, 2.114371))
    assert tuple(fits[1]) == approx_six_places(
        (-0.002143, 0.678571, -0.773590, -0.771389)
    )
    assert tuple(
        regressions.joint_alpha_test().select("f_stat", "p_value").first()
    ) == approx_six_places((1.430171, 0.322717))


def test_joint_alpha_test_handles_arbitrary_names_and_duplicate_portfolios(spark):
    portfolio_sets = {
        "renamed": {"z / ü": PORTFOLIOS[0], "": PORTFOLIOS[1]},
        "repeated": dict(zip("abc", [*PORTFOLIOS] * 2)),
    }
    rows = [
        (label, name, month_end(2000, month), ret)
        for label, members in portfolio_sets.items()
        for name, returns in members.items()
        for month, ret in enumerate(returns, 1)
    ]
    returns_df = create_local_dataframe(
        spark,
        rows,
        "portfolio_set string, portfolio string, month_end date, ret double",
    )
    result_df = PortfolioRegressions(
        returns_df, make_factors_df(spark), ["f"]
    ).joint_alpha_test()
    denominator_dof = len(PORTFOLIOS[0]) - 3
    expected = {
        "renamed": 1.430171,
        "repeated": 1.430171 * (denominator_dof - 1) / 3 / (denominator_dof / 2),
    }
    assert dict(
        result_df.select("portfolio_set", "f_stat").collect()
    ) == approx_six_places(expected)


def test_named_portfolios_match_numpy_reference(spark, medium_data):
    sql = f"""
    WITH industries AS (
        SELECT 'sic2_' || floor(siccd / 100)::INT AS portfolio, month_end, sum(me * ret_excess) / sum(me) AS ret
        FROM ({prices_sql.EXCESS_RETURNS}) WHERE siccd IS NOT NULL AND ret_excess IS NOT NULL GROUP BY ALL
    )
    SELECT * FROM (
        SELECT 'models' AS label, model_name AS portfolio, month_end, ls_ret AS ret FROM ({portfolios_sql.LONG_SHORT})
        UNION ALL (SELECT 'industries', * FROM industries QUALIFY count(*) OVER (PARTITION BY portfolio) >= 120)
    ) JOIN ({common_sql.FACTORS}) USING (month_end)
    """
    expected = {}
    for label, group_pdf in run_sql(sql, medium_data).to_pandas().groupby("label"):
        for factor_set, factor_names in (
            ("market", ["mkt_rf"]),
            ("three", list(THREE_FACTORS)),
        ):
            complete_pdf = group_pdf.dropna(subset=factor_names)
            wide_pdf = complete_pdf.pivot(
                index=["month_end", *factor_names], columns="portfolio", values="ret"
            ).dropna()
            (n_months, n_portfolios), factors = (
                wide_pdf.shape,
                wide_pdf.reset_index()[factor_names].to_numpy(),
            )
            design = np.column_stack([np.ones(n_months), factors])
            coefs = np.linalg.lstsq(design, wide_pdf)[0]
            residuals = wide_pdf.to_numpy() - design @ coefs
            factor_means = factors.mean(axis=0)
            sharpe_sq = factor_means @ np.linalg.solve(
                np.atleast_2d(np.cov(factors.T)), factor_means
            )
            covariance = residuals.T @ residuals / (n_months - len(factor_names) - 1)
            f_stat = (
                (n_months - n_portfolios - len(factor_names))
                / n_portfolios
                * coefs[0]
                @ np.linalg.pinv(covariance)
                @ coefs[0]
                / (1 + sharpe_sq)
            )
            for name, alpha, variance in zip(
                wide_pdf.columns, coefs[0], covariance.diagonal()
            ):
                if n_months > n_portfolios + len(factor_names):
                    stats = (
                        n_portfolios,
                        n_months,
                        alpha,
                        alpha / math.sqrt(variance * (1 + sharpe_sq) / n_months),
                        f_stat,
                    )
                    expected[label, factor_set, name] = pytest.approx(stats, rel=1e-9)
    assert {label for label, _, _ in expected} == {"models", "industries"}
    assert {
        row[:3]: row[3:-1]
        for row in portfolios.named_portfolio_test(spark, medium_data).collect()
    } == expected


def test_degenerate_regressions(spark):
    returns_df = make_returns_df(
        spark,
        exact=[0.01 + 0.7 * value for value in FACTOR],
        flat=[0.1] * 7,
        short=[0.1, 0.2],
    )
    fits = (
        regress(returns_df, ["name"], make_factors_df(spark), ["f"])
        .select("name", "alpha", "t_stat")
        .collect()
    )
    assert {row.name: row[1:] for row in fits} == {
        "exact": approx_six_places((0.01, None)),
        "flat": approx_six_places((0.1, None)),
    }
    for collinear_factors in (["f", "copy"], ["flat", "f"]):
        assert (
            regress(
                returns_df, ["name"], make_factors_df(spark), collinear_factors
            ).count()
            == 0
        )


def test_joint_alpha_test_matches_numpy_reference(spark, medium_data):
    sql = f"SELECT * FROM ({portfolios_sql.BUCKET_RETURNS_VALUE}) JOIN ({common_sql.FACTORS}) USING (month_end)"
    expected = {}
    for model_name, group_pdf in (
        run_sql(sql, medium_data).to_pandas().groupby("model_name")
    ):
        wide_pdf = group_pdf.pivot(
            index=["month_end", *THREE_FACTORS], columns="bucket", values="port_ret"
        )
        wide_pdf = wide_pdf.reindex(columns=range(1, 11)).reset_index().dropna()
        if (n_months := len(wide_pdf)) < 14:
            continue
        factors = wide_pdf[list(THREE_FACTORS)].to_numpy()
        returns = wide_pdf[list(range(1, 11))].to_numpy()
        design = np.column_stack([np.ones(n_months), factors])
        coefs = np.linalg.lstsq(design, returns)[0]
        residuals = returns - design @ coefs
        factor_means = factors.mean(axis=0)
        sharpe_sq = factor_means @ np.linalg.solve(np.cov(factors.T), factor_means)
        covariance = residuals.T @ residuals / (n_months - 4)
        f_stat = (
            (n_months - 13)
            / 10
            * coefs[0]
            @ np.linalg.solve(covariance, coefs[0])
            / (1 + sharpe_sq)
        )
        # With 10 numerator degrees of freedom, the F survival function is a sum of five terms.
        x, half_dof = (n_months - 13) / (n_months - 13 + 10 * f_stat), (
            n_months - 13
        ) / 2
        terms = [
            math.gamma(half_dof + j)
            / math.gamma(half_dof)
            / math.factorial(j)
            * (1 - x) ** j
            for j in range(5)
        ]
        expected[model_name] = pytest.approx(
            (n_months, sharpe_sq, f_stat, x**half_dof * sum(terms)), rel=1e-10
        )
    assert expected
    assert {
        row[0]: row[1:]
        for row in portfolios.joint_alpha_test(spark, medium_data).collect()
    } == expected

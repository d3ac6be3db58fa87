"""Tests that sketch-based operators match exact results within their documented error bounds."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from rankfold.operators import approximate
from rankfold.queries.signals import approx_signal_coverage
from rankfold.settings import BROADCAST_ROWS_SETTING
from tests.support import month_end, run_sql, session_settings


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(1)
    monthly_values = [
        rng.standard_cauchy(size) for size in (1, 2, 3, 9, 10, 57, 399, 401, 60_000)
    ]
    monthly_values += [
        rng.integers(0, 2, 30_000),
        np.maximum(rng.normal(size=30_000), 0),
        np.ones(50),
        np.full(20, np.nan),
    ]
    monthly_values += [
        np.where(rng.random(5000) < 0.4, np.nan, rng.integers(0, 700, 5000))
    ]
    columns = {
        "permno": np.concatenate([np.arange(len(values)) for values in monthly_values]),
        "month_end": [
            month_end(2000, month)
            for month, values in enumerate(monthly_values, 1)
            for _ in values
        ],
        "x": pa.array(np.concatenate(monthly_values), from_pandas=True),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(7, "permno")


def test_approx_bounds_within_tolerance(rows):
    estimates = {
        row.month_end: row for row in approximate.approx_bounds(rows, ["x"]).collect()
    }
    values_by_month = rows.toPandas().dropna().groupby("month_end")["x"]
    assert len(estimates) == values_by_month.ngroups
    for month, values in values_by_month:
        sorted_values = np.sort(values)
        last_index = len(values) - 1
        assert estimates[month].n_observed == len(values)
        for quantile, estimate in zip((0.01, 0.5, 0.99), estimates[month][-3:]):
            low = math.floor((quantile - 0.001) * last_index) - 1
            high = math.ceil((quantile + 0.001) * last_index) + 1
            assert (
                sorted_values[max(low, 0)]
                <= estimate
                <= sorted_values[min(high, last_index)]
            )


@pytest.mark.parametrize("broadcast_rows", [1_000_000, 1])
def test_approx_ranks_within_tolerance(spark, rows, broadcast_rows):
    with session_settings(spark, {BROADCAST_ROWS_SETTING: broadcast_rows}):
        scores_df = approximate.approx_rank_scale(rows, ["x"]).withColumnRenamed(
            "x", "score"
        )
    joined_pdf = (
        rows.join(scores_df, ["permno", "month_end"]).toPandas().sort_values("x")
    )
    assert len(joined_pdf) == rows.count() and joined_pdf["score"].isna().equals(
        joined_pdf["x"].isna()
    )
    for _, group in joined_pdf.dropna().groupby("month_end"):
        exact_scores = (
            2 * (group["x"].rank() - 1) / (len(group) - 1) - 1
            if len(group) > 1
            else group["x"]
        )
        assert (group["score"] - exact_scores).abs().max() <= 0.007 and group[
            "score"
        ].nunique() <= 801
        assert (
            group["score"].is_monotonic_increasing
            and group.groupby("x")["score"].nunique().max() == 1
        )


def test_approx_buckets_within_tolerance(rows):
    bucketed_pdf = approximate.approx_buckets(rows, ["month_end"], "x").toPandas()
    for _, group in bucketed_pdf.sort_values("x").groupby("month_end"):
        if len(group) < 10 or group["x"].nunique() < 2:
            assert group["bucket"].isna().all()
            continue
        assert group["bucket"].isna().equals(group["x"].isna())
        group = group.dropna()
        fraction_below = (group["x"].rank(method="min") - 1) / len(group)
        tolerance = 0.001 + 2 / len(group)
        assert (
            group["bucket"]
            .between(
                np.floor(10 * (fraction_below - tolerance)) + 1,
                np.floor(10 * (fraction_below + tolerance)) + 1,
            )
            .all()
        )
        assert group["bucket"].is_monotonic_increasing and group["bucket"].iloc[0] == 1


def test_approx_signal_coverage_within_tolerance(spark, medium_data):
    sql = """
    SELECT signal_name, yyyymm // 100 AS y, count(*) AS n,
           count(DISTINCT permno) AS a, count(DISTINCT (permno, yyyymm)) AS b
    FROM signal_values WHERE regexp_full_match(yyyymm::VARCHAR, '[0-9]{4}(0[1-9]|1[0-2])') GROUP BY ALL
    """
    expected = {
        (name, year): (
            n,
            *(pytest.approx(count, rel=0.05, abs=2) for count in distinct_counts),
        )
        for name, year, n, *distinct_counts in zip(
            *run_sql(sql, medium_data).to_pydict().values()
        )
    }
    assert {
        row[:2]: row[2:] for row in approx_signal_coverage(spark, medium_data).collect()
    } == expected

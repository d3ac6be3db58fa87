"""Tests for winsorization, ranking, imputation and bucketing, whether or not a group fits in one task."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import pandas as pd
import pytest

from rankfold.functions.frames import create_local_dataframe
from rankfold.operators.buckets import with_bucket_column
from rankfold.operators.cross_section import fill_with_median, rank_scale, winsorize
from tests.support import month_end

pytestmark = pytest.mark.usefixtures("any_group_size")


def make_monthly_df(spark, monthly_values: list[list]):
    rows = [
        (
            permno,
            month_end(2000, month),
            None if value is None else float(value),
            f"note {permno}",
        )
        for month, values in enumerate(monthly_values, 1)
        for permno, value in enumerate(values)
    ]
    return create_local_dataframe(
        spark, rows, "permno bigint, month_end date, x double, note string"
    )


def collect_by_month(df, column: str = "x") -> list[list]:
    values_by_month = {}
    for row in sorted(df.collect(), key=lambda row: (row.month_end, row.permno)):
        assert row.note == f"note {row.permno}"
        values_by_month.setdefault(row.month_end, []).append(row[column])
    return list(values_by_month.values())


def approx_by_month(monthly_values: list[list]) -> list:
    return [pytest.approx(values, abs=1e-12) for values in monthly_values]


@pytest.fixture(scope="module")
def varied_months() -> list[list]:
    """Generate continuous, tied and skewed monthly samples. Some sizes put a quantile exactly on a data point."""
    rng = random.Random(3)
    samplers = [
        lambda: rng.gauss(0, 1),
        lambda: rng.randrange(12),
        lambda: rng.choice([0.0, -0.0]) if rng.random() < 0.7 else rng.gauss(0, 1),
        lambda: 1 if rng.random() < 0.995 else rng.gauss(1, 1),
        lambda: None if rng.random() < 0.5 else rng.paretovariate(0.5),
    ]
    return [
        [sampler() for _ in range(size)]
        for sampler in samplers
        for size in (1, 2, 9, 10, 11, 101, 201, 700)
    ]


def test_winsorize_interpolates_bounds_and_preserves_nulls(spark):
    monthly_values = [[1, 2, 2, 4, None, 100], [7, None], [None]]
    expected = [[1.04, 2, 2, 4, None, 96.16], [7, None], [None]]
    assert collect_by_month(
        winsorize(make_monthly_df(spark, monthly_values), ["x"])
    ) == approx_by_month(expected)


def test_rank_scale_matches_known_values(spark):
    monthly_values, expected = zip(
        ([1, 2, 2, 4, None, 100], [-1, -0.25, -0.25, 0.5, -0.25, 1]),
        ([0, 0, 0, 1, None], [-1 / 3, -1 / 3, -1 / 3, 1, -1 / 3]),
        ([7, *[None] * 20], [7] * 21),
        ([None] * 20, [0] * 20),
        ([5] * 20, [0] * 20),
        ([1, math.inf, None], [-1, 1, 0]),
    )
    assert collect_by_month(
        rank_scale(make_monthly_df(spark, monthly_values), ["x"])
    ) == approx_by_month(expected)


def test_operators_match_pandas(spark, varied_months):
    df = make_monthly_df(spark, varied_months)
    series = [pd.Series(values, dtype=float) for values in varied_months]
    clipped = [
        values.clip(values.quantile(0.01), values.quantile(0.99)) for values in series
    ]
    scaled = [
        2 * (x.rank() - 1) / (x.count() - 1) - 1 if x.count() > 1 else x
        for x in clipped
    ]

    def to_approx_lists(monthly_values):
        return approx_by_month(
            [
                [None if math.isnan(value) else value for value in values]
                for values in monthly_values
            ]
        )

    def impute_median(monthly_values):
        return [
            values.fillna(values.median() if values.count() else 0)
            for values in monthly_values
        ]

    assert collect_by_month(rank_scale(df, ["x"], fill=False)) == to_approx_lists(
        scaled
    )
    assert collect_by_month(rank_scale(df, ["x"])) == to_approx_lists(
        impute_median(scaled)
    )
    assert collect_by_month(fill_with_median(df, ["x"])) == to_approx_lists(
        impute_median(series)
    )
    for actual, expected in zip(
        collect_by_month(winsorize(df, ["x"])), clipped, strict=True
    ):
        pd.testing.assert_series_equal(
            pd.Series(actual, dtype=float), expected, rtol=1e-12
        )


def test_buckets_match_known_values(spark):
    monthly_values, expected = zip(
        (range(12), [1, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 10]),
        ([0] * 6 + [1, 2, 3, 4, 5, 6], [1] * 6 + [2, 3, 4, 5, 6, 6]),
        ([1, 2, 3, 4, 5, 6] + [7] * 6, [1, 1, 2, 3, 4, 5] + [6] * 6),
        ([3] * 12, [None] * 12),
        (range(9), [None] * 9),
        ([1, 2, *[None] * 8], [1, 10, *[None] * 8]),
    )
    assert collect_by_month(
        with_bucket_column(make_monthly_df(spark, monthly_values), ["month_end"], "x"),
        "bucket",
    ) == list(expected)


def exact_buckets(values: list, n_buckets: int) -> list:
    sorted_values = sorted(Fraction(value) for value in values if value is not None)
    if len(values) < n_buckets or len(set(sorted_values)) < 2:
        return [None] * len(values)
    positions = [
        Fraction(k * (len(sorted_values) - 1), n_buckets) for k in range(n_buckets + 1)
    ]
    edges = {
        sorted_values[math.floor(pos)] * (1 - pos % 1)
        + sorted_values[math.ceil(pos)] * (pos % 1)
        for pos in positions
    }
    return [
        None if value is None else max(1, sum(edge < value for edge in edges))
        for value in values
    ]


@pytest.mark.parametrize("count", [3, 10])
def test_buckets_match_exact_arithmetic_reference(spark, varied_months, count):
    bucketed_df = with_bucket_column(
        make_monthly_df(spark, varied_months), ["month_end"], "x", count
    )
    assert collect_by_month(bucketed_df, "bucket") == [
        exact_buckets(values, count) for values in varied_months
    ]


def test_results_do_not_depend_on_row_order_or_partitioning(spark, varied_months):
    df = make_monthly_df(spark, varied_months)
    shuffled_df = df.repartition(5, "x").sortWithinPartitions("note")
    assert collect_by_month(rank_scale(shuffled_df, ["x"])) == collect_by_month(
        rank_scale(df, ["x"])
    )


def test_empty_input_produces_empty_output(spark):
    df = make_monthly_df(spark, [])
    assert (
        rank_scale(df, ["x"]).count()
        == with_bucket_column(df, ["month_end"], "x").count()
        == 0
    )

"""Test that ranking shuffles wide rows once and does not materialize a row per value, regardless of month size."""

from __future__ import annotations

import re

import pytest

from rankfold.operators.cross_section import rank_scale
from rankfold.settings import TASK_ROWS_SETTING
from tests.support import assert_same_rows, get_physical_plan, session_settings


@pytest.fixture
def rows(spark):
    """Return three months of data for 40 stocks, with distinct, tied, singleton and missing values."""
    return spark.range(120).selectExpr(
        "nullif(id DIV 3, 7) AS permno",
        "last_day(add_months(DATE '2000-01-01', int(id % 3))) AS month_end",
        "sin(id) AS smooth",
        "IF(id % 11 = 0, NULL, double(id % 4)) AS tied",
        "IF(id = 5, 7D, double('NaN')) AS rare",
    )


def test_oversized_months_are_shuffled_once_and_not_materialized(spark, rows):
    with session_settings(spark, {TASK_ROWS_SETTING: 10}):
        scaled_df = rank_scale(rows, rows.columns[2:])
    assert len(scaled_df.collect()) == 120
    assert scaled_df.inputFiles() == [] and re.search(
        r"ReusedExchange \[[^]]*entries", get_physical_plan(scaled_df)
    )


@pytest.mark.parametrize("task_rows", [10, 3], ids=["split months", "sliced columns"])
def test_ranks_do_not_depend_on_partitioning(spark, rows, task_rows):
    with session_settings(spark, {TASK_ROWS_SETTING: task_rows}):
        scaled_df = rank_scale(rows, rows.columns[2:])
    assert_same_rows(scaled_df, rank_scale(rows, rows.columns[2:]), tolerance=0)


def test_unmatched_rows_affect_ranks_but_are_not_returned(spark, rows):
    returns_df = rows.filter("permno % 2 = 0").selectExpr(
        "permno", "month_end", "permno / 10 AS ret"
    )
    with session_settings(spark, {TASK_ROWS_SETTING: 10}):
        matched_df = rank_scale(
            rows, rows.columns[2:], matched_with=returns_df.union(returns_df)
        )
    assert_same_rows(
        matched_df,
        rank_scale(rows, rows.columns[2:]).join(returns_df, ["permno", "month_end"]),
    )


def test_blocks_are_aggregated_by_month_and_sorted_by_column_first(rows):
    leading_sort_keys = re.findall(
        r"Sort \[(\w+)#", get_physical_plan(rank_scale(rows, rows.columns[2:]))
    )
    assert leading_sort_keys == ["month_end", "place", "month_end"]

"""Test that each input record updates only the aggregate for its own signal."""

from __future__ import annotations

from rankfold.functions.frames import create_local_dataframe
from rankfold.plans.signals import pivot_signals
from tests.support import get_physical_plan


def test_pivot_keeps_latest_version_of_each_signal_independently(spark):
    # Synthetic records. The latest version of B is unparseable, and C has no records.
    rows = [
        (2, "A", "2.5"),
        (1, "A", "1.5"),
        (2, "A", "2.5"),
        (3, "B", "7"),
        (4, "B", "NA"),
        (5, "Other", "9"),
    ]
    signals_df = create_local_dataframe(
        spark, rows, "record_id bigint, signal_name string, raw_value string"
    )
    pivoted_df = pivot_signals(
        signals_df.selectExpr("*", "1L AS permno", "201801 AS yyyymm"), ["A", "B", "C"]
    )
    plan = get_physical_plan(pivoted_df)
    assert (
        all(f"= {position}))" in plan for position in (1, 2, 3))
        and plan.count("FILTER (WHERE") == 6
    )
    assert [(row.signals, row.record_ids) for row in pivoted_df.collect()] == [
        ([2.5, None, None], [2, 4, None])
    ]

"""Test that the sort partition count scales with the panel while partition size stays bounded."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq

from rankfold.plans.panel import export_features
from rankfold.queries import panel
from rankfold.settings import TASK_ROWS_SETTING
from tests.support import session_settings


def test_panel_sort_uses_bounded_partitions(spark, planted, monkeypatch):
    monkeypatch.setattr(panel, "full_panel", lambda *_: planted.panel)
    with session_settings(spark, {TASK_ROWS_SETTING: 300}):
        rows = (
            panel.ordered_panel(spark, "unused")
            .selectExpr("*", "spark_partition_id() AS task")
            .collect()
        )
    keys = [(row.month_end, row.permno) for row in rows]
    assert len(keys) == len(planted.y) and keys == sorted(set(keys))
    assert max(Counter(row.task for row in rows).values()) < 450


def test_wide_panel_export_uses_bounded_partitions(spark, planted, workspace):
    with session_settings(spark, {TASK_ROWS_SETTING: 300}):
        wide_df = export_features(
            planted.panel.rows,
            planted.panel.layout,
            ["permno"],
            workspace.table("wide"),
            {},
        )
    row_counts = [
        pq.read_metadata(path.removeprefix("file:")).num_rows
        for path in wide_df.inputFiles()
    ]
    assert sum(row_counts) == len(planted.y) and max(row_counts) < 450

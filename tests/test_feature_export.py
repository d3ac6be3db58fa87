"""Tests that exported features are stored as separate columns and read back as the original array."""

from __future__ import annotations

import pyarrow.parquet as pq

from rankfold.operators.features import get_element_names
from rankfold.plans.panel import export_features
from tests.planted_panel import LAYOUT
from tests.support import assert_same_rows, get_parquet_mtimes


def test_export_writes_one_parquet_column_per_feature(planted, workspace):
    table = workspace.table("wide")
    keys = ["permno", "month_end"]
    panel_df = planted.panel.rows
    exported_df = export_features(panel_df, LAYOUT, keys, table, {})
    assert {
        pq.read_metadata(path).num_columns for path in get_parquet_mtimes(table.path)
    } == {len(keys) + len(LAYOUT.names)}
    assert get_element_names(exported_df, "features") == LAYOUT.names
    assert_same_rows(
        exported_df.drop("year"),
        panel_df.selectExpr(*keys, f"{LAYOUT.features()} AS features"),
        tolerance=0,
    )

"""Tests that the extended panel summary covers every feature value using codegen-compatible expressions."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from rankfold.queries import panel
from tests.support import get_physical_plan


def test_features_are_summed_without_higher_order_aggregate(
    spark, planted, awkward_data, monkeypatch
):
    stored_panel = replace(
        planted.panel,
        rows=planted.panel.rows.repartition(2).selectExpr("*", "0D AS ret", "0D AS rf"),
    )
    monkeypatch.setattr(panel, "store_panel", lambda *_: stored_panel)
    summary_df = panel.panel_extend(spark, awkward_data)
    yearly_rows = sorted(summary_df.collect())
    expected_sums = [
        np.abs(planted.x[planted.years == year]).sum() for year in range(2000, 2009)
    ]
    assert [row.sum_abs_features for row in yearly_rows] == pytest.approx(
        expected_sums, rel=1e-12
    )
    assert [row.n_null_entries for row in yearly_rows] == [5 * 60] + [0] * 8
    assert "aggregate(features" not in get_physical_plan(summary_df)

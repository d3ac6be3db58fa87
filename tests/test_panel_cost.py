"""Test that month-level columns are neither shuffled nor written to scratch storage."""

from __future__ import annotations

import re

import pyarrow.parquet as pq

from rankfold.plans.panel import PanelBuilder, PanelInputs, PanelOptions
from rankfold.sources.raw import FrameSource
from tests.support import get_physical_plan


def test_risk_free_rate_is_added_after_last_shuffle(spark):
    df = spark.range(18).selectExpr(
        "id DIV 3 AS permno",
        "last_day(make_date(2010, int(id % 3) + 1, 1)) AS month_end",
        "id / 8 AS bm",
    )
    returns_df = df.selectExpr(
        "permno", "month_end AS trade_date", "bm AS ret", "2D AS me", "2000 AS siccd"
    )
    rates_df = df.filter("month(month_end) < 3").selectExpr(
        "month_end", "month(month_end) / 4 AS rf"
    )
    inputs = PanelInputs(
        *(FrameSource(source_df, "made up") for source_df in (returns_df, df, rates_df))
    )
    builder = PanelBuilder(
        inputs, PanelOptions(characteristics=["bm"], interactions=False)
    )
    expected = [
        (i / 8, rate, rate and i / 8 - rate)
        for i, rate in enumerate([0.25, 0.5, None] * 6)
    ]
    panel_df = builder.panel().rows
    for result_df in (builder.members(), panel_df):
        assert (
            sorted((row.ret, row.rf, row.ret_excess) for row in result_df.collect())
            == expected
        )
        columns = {
            name
            for path in result_df.inputFiles()
            for name in pq.read_schema(path.removeprefix("file:")).names
        }
        assert columns == {"permno", "month_end", "ret", "me", "industry"}
    assert re.search(r"ReusedExchange \[[^]]*entries", get_physical_plan(panel_df))

"""Tests for ingesting source tables, quarantining invalid rows and reusing stored output."""

from __future__ import annotations

import gzip
import math
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rankfold.functions.dates import is_valid_month
from rankfold.functions.frames import create_local_dataframe
from rankfold.operators.features import get_element_names
from rankfold.plans import returns, signals
from rankfold.plans.characteristics import build_second_vendor, store_spliced
from rankfold.plans.market import (
    build_macro_predictors,
    store_macro,
    store_risk_free_and_market,
)
from rankfold.sources import FrameSource, RawTables
from rankfold.sources.signal_files import SignalFiles
from tests.awkward_tables import write_table
from tests.support import assert_same_rows


@pytest.fixture
def raw(spark, awkward_data) -> RawTables:
    return RawTables(spark, awkward_data)


def test_macro_spreads_are_derived_only_when_missing_and_inputs_exist(
    spark, tmp_path, workspace
):
    schema = "Month date, ` TMS ` double, lty double, Tbl double, baa double"
    df = create_local_dataframe(spark, [(date(2000, 1, 1), 9.0, 5.0, 1.0, 7.0)], schema)
    expected = [{"month_end": date(2000, 1, 31), "tbl": 1.0, "tms": 9.0}]
    assert build_macro_predictors(df).toArrow().to_pylist() == expected
    df.write.parquet(str(tmp_path / "macro_series.parquet"))
    assert (
        store_macro(RawTables(spark, tmp_path), workspace).read().toArrow().to_pylist()
        == expected
    )


def test_risk_free_and_market_are_reused_only_together(raw, workspace):
    risk_free, market = store_risk_free_and_market(raw, workspace)
    stamp = risk_free.stamp
    assert store_risk_free_and_market(raw, workspace)[0].stamp == stamp
    market.write(market.read().limit(1))
    assert store_risk_free_and_market(raw, workspace)[0].stamp != stamp


def test_dataframe_source_can_replace_raw_table(raw, workspace):
    raw.listings = FrameSource(
        raw.listings.read().filter("permno = 3"), stamp="only stock 3"
    )
    assert {
        row.permno for row in returns.store_returns(raw, workspace).read().collect()
    } == {3}


def test_reports_missing_signals_and_quarantines_invalid_months(raw, workspace):
    table = signals.store_signals(raw, workspace)
    assert table.notes["undelivered"] == ["NeverDelivered"]
    assert {
        row.yyyymm for row in workspace.table("signals_rejected").read().collect()
    } == {201700, 201713, 20171, -1}
    size_df = signals.read_signal(table, "size")
    assert_same_rows(
        size_df, table.read().filter("signal_name = 'size'").drop("signal_no")
    )
    assert size_df.selectExpr("input_file_name()").distinct().count() == 1


def test_ingests_one_table_per_signal(spark, raw, workspace, tmp_path):
    signals_dir = tmp_path / "signals"
    write_table(
        signals_dir,
        "Size",
        "permno int, yyyymm bigint, Size double",
        [(1, 201701, 1e-7), (2, 201701, math.nan)],
    )
    write_table(
        signals_dir,
        "Beta",
        "permno bigint, yyyymm int, Beta string",
        [(1, 201701, " 1.5"), (1, 201612, "2")],
    )
    raw.signals = SignalFiles(spark, signals_dir, ["Size", "Beta", "size"])
    table = signals.store_signals(raw, workspace)
    values = {
        (row.signal_name, row.permno): row.signal_value
        for row in table.read().collect()
    }
    assert values == {("Size", 1): 1e-7, ("Size", 2): None, ("Beta", 1): 1.5}
    assert "size" in table.notes["undelivered"]


def test_splice_reuses_merged_signals_and_reports_coverage(raw, workspace):
    merged = signals.store_merged_signals(raw, workspace)
    merged_stamp = merged.stamp
    assert get_element_names(merged.read(), "signals")[:3] == ["", "B/M ü", "Beta"]
    spliced_stamp = store_spliced(raw, workspace).stamp
    assert (merged.stamp, store_spliced(raw, workspace).stamp) == (
        merged_stamp,
        spliced_stamp,
    )
    coverage = dict(
        workspace.table("splice_coverage")
        .read()
        .select("feature", "coverage_pct")
        .collect()
    )
    assert coverage["mvel1"] > 50 and coverage["ep"] == coverage["turn"] == 0


def test_lagged_signals_match_source_shifted_by_one_month(
    spark, raw, awkward_data, workspace
):
    lagged_df = build_second_vendor(raw, workspace, lag_months=1)
    shifted_raw = RawTables(spark, awkward_data)
    next_month_expr = (
        f"IF({is_valid_month('yyyymm')}, yyyymm + IF(yyyymm % 100 = 12, 89, 1), yyyymm)"
    )
    shifted_raw.signals = FrameSource(
        raw.signals.read().withColumn("yyyymm", F.expr(next_month_expr)),
        stamp="a month later",
    )
    assert_same_rows(
        lagged_df, build_second_vendor(shifted_raw, workspace.subfolder("later"))
    )
    assert lagged_df.selectExpr("min(month_end)").first()[0] == date(2017, 1, 31)


def test_upsert_rewrites_only_affected_month_partition(spark, raw, workspace):
    table = returns.upsert_by_arrival_year(raw, workspace.table("returns"), 2016)
    partitions_before = set(table.folders())
    existing_row = table.read().orderBy("trade_date", "permno").first()
    updates = {
        "record_id": F.lit(10**15),
        "ret": F.lit(0.5),
        "loaded_at": F.expr("TIMESTAMP_NTZ '2030-01-01'"),
    }
    correction_df = (
        raw.prices.read()
        .filter(f"record_id = {existing_row.record_id}")
        .withColumns(updates)
    )
    raw.prices = FrameSource(
        raw.prices.read().unionByName(correction_df), stamp="with a correction"
    )
    n_writes = len(list(Path(table.path, "data").iterdir()))
    returns.upsert_by_arrival_year(raw, table, 2016)
    assert [
        path.rpartition("/")[2] for path in set(table.folders()) - partitions_before
    ] == [f"yyyymm={existing_row.yyyymm}"]
    assert len(list(Path(table.path, "data").iterdir())) == n_writes + 1
    assert_same_rows(
        table.read().drop("batch_year", "yyyymm"), returns.extract_returns_from_raw(raw)
    )


def test_upserts_resume_after_failure_and_are_idempotent(raw, workspace, monkeypatch):
    table = workspace.table("returns")
    original_upsert = returns.upsert_returns
    attempted_batches = []

    def fail_on_third_batch(target, updates_df, metadata):
        attempted_batches.append(*metadata)
        if len(attempted_batches) == 3:
            raise OSError("stopped")
        return original_upsert(target, updates_df, metadata)

    monkeypatch.setattr(returns, "upsert_returns", fail_on_third_batch)
    with pytest.raises(OSError, match="stopped"):
        returns.upsert_by_arrival_year(raw, table, 2016)
    returns.upsert_by_arrival_year(raw, table, 2016)
    assert attempted_batches == [
        "batch 2016",
        "batch 2017",
        "batch 2018",
        "batch 2018",
        "batch 2019",
    ]
    initial_load_df = (
        raw.prices.read()
        .filter("year(loaded_at) <= 2016")
        .selectExpr("*", "2016 AS batch_year")
    )
    original_upsert(
        table,
        returns.extract_returns(
            initial_load_df, raw.listings.read(), carry=["batch_year"]
        ),
    )
    assert_same_rows(
        table.read().drop("batch_year", "yyyymm"), returns.extract_returns_from_raw(raw)
    )

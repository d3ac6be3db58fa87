"""Test panel storage, reuse, incremental builds and fold splitting."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose

from rankfold.operators.features import get_element_names
from rankfold.operators.folds import Fold, FoldConfig
from rankfold.plans.characteristics import (
    resolve_characteristics_source,
    spliced_source,
    store_spliced,
)
from rankfold.plans.panel import (
    PanelInputs,
    PanelOptions,
    export_features,
    load_panel,
    report_size,
    store_panel,
    store_panel_subset,
)
from rankfold.settings import DateWindow
from rankfold.sources import FrameSource, RawTables
from rankfold.storage import Workspace
from tests.support import assert_same_rows, get_parquet_mtimes

NARROW_OPTIONS = PanelOptions(characteristics=("bm", "absent", "mvel1", "bm"))


def make_options_ending_on(end_date: str) -> PanelOptions:
    return replace(NARROW_OPTIONS, window=DateWindow.parse("1971-01-01", end_date))


@pytest.fixture(scope="module")
def inputs(spark, awkward_data) -> PanelInputs:
    raw = RawTables(spark, awkward_data)
    return PanelInputs.from_raw(raw, spliced_source(raw, Workspace(spark)))


@pytest.fixture(scope="module")
def whole(spark, inputs):
    return store_panel(inputs, Workspace(spark).table("panel"), NARROW_OPTIONS)


def test_panel_preserves_feature_order_and_reports_missing_characteristics(whole):
    names = get_element_names(whole.wide(), "features")
    assert names[:3] == ["bm", "mvel1", "macro_dp"]
    assert names[10:13] == ["bm_x_macro_dp", "mvel1_x_macro_dp", "bm_x_macro_ep"]
    assert names[26:] == [
        "sic2_0",
        "sic2_10",
        "sic2_15",
        "sic2_19",
        "sic2_29",
        "sic2_99",
    ]
    assert whole.absent_characteristics == ["absent"]
    assert date(2010, 2, 28) not in whole.month_rows
    assert report_size(whole) == {
        "rows": whole.rows.count(),
        "stocks": 22,
        "months": 107,
        "features": 32,
    }


def test_panel_is_reused_only_for_same_window_and_options(inputs, workspace):
    table = workspace.table("panel")
    initial = store_panel(inputs, table, NARROW_OPTIONS)
    assert store_panel(inputs, table, NARROW_OPTIONS).stamp == initial.stamp
    assert max(
        store_panel(inputs, table, make_options_ending_on("2012-06-29")).month_rows
    ) == date(2012, 5, 31)
    assert (
        store_panel(
            inputs, table, replace(NARROW_OPTIONS, interactions=False)
        ).layout.macro
        == []
    )


@pytest.mark.parametrize("first_end", ["2016-12-31", "2016-06-29", "2005-12-31"])
def test_incremental_build_matches_full_build(inputs, whole, workspace, first_end):
    table = workspace.table("panel")
    assert (
        15
        not in store_panel(
            inputs, table, make_options_ending_on(first_end)
        ).layout.industries
    )
    existing_partitions = {
        path for path in table.folders() if not path.endswith("2016")
    }
    store_panel(inputs, table, NARROW_OPTIONS)
    extended = load_panel(workspace.table("panel"))
    assert existing_partitions <= set(table.folders())
    assert (extended.layout, extended.month_rows) == (whole.layout, whole.month_rows)
    assert_same_rows(extended.wide(), whole.wide())
    assert store_panel(inputs, table, NARROW_OPTIONS).stamp == extended.stamp


def test_panel_subset_matches_direct_build(inputs, whole, workspace):
    options = replace(
        NARROW_OPTIONS, window=DateWindow.parse("2010-01-15", "2016-06-29")
    )
    subset = store_panel_subset(inputs, whole, workspace.table("part"), options)
    direct = store_panel(inputs, workspace.table("alone"), options)
    assert (subset.layout, subset.month_rows) == (
        direct.layout,
        direct.month_rows,
    ) and subset.layout != whole.layout
    assert_same_rows(subset.wide(), direct.wide())


def test_all_numeric_columns_of_wide_source_become_characteristics(
    inputs, whole, workspace
):
    # Synthetic columns: copies of one characteristic with alternating signs.
    exprs = [f"bm * {(-1) ** i} AS x{i}" for i in range(100)]
    source_df = inputs.characteristics.read().selectExpr(
        "permno", "month_end", "sic2", "'text' AS note", *exprs
    )
    wide_inputs = replace(inputs, characteristics=FrameSource(source_df, stamp="wide"))
    panel = store_panel(
        wide_inputs, workspace.table("panel"), PanelOptions(characteristics=None)
    )
    assert panel.layout.characteristics == [f"x{i}" for i in range(100)]
    fold = FoldConfig().folds(panel.month_rows)[-1]
    x_wide, x_narrow = (
        np.stack(p.design_matrix(fold).orderBy("month_end", "permno").toPandas()["x"])
        for p in (panel, whole)
    )
    assert x_wide.shape[1] == 908 + len(whole.layout.industries)
    assert_allclose(
        x_wide[:, :100], x_narrow[:, :1] * (-1) ** np.arange(100), atol=1e-12
    )


@pytest.mark.parametrize("trust_history", [False, True])
def test_changed_inputs_keep_existing_partitions_only_with_trust_history(
    inputs, workspace, trust_history
):
    table = workspace.table("panel")
    store_panel(inputs, table, make_options_ending_on("2009-12-31"))
    [first_partition] = table.folders()
    updated_inputs = replace(
        inputs, returns=FrameSource(inputs.returns.read(), stamp="with later months")
    )
    store_panel(
        updated_inputs, table, make_options_ending_on("2010-12-31"), trust_history
    )
    assert (first_partition in table.folders()) == trust_history


def test_first_month_of_window_has_null_macro_values(inputs, workspace):
    options = replace(
        NARROW_OPTIONS, window=DateWindow.parse("2011-01-15", "2011-03-31")
    )
    panel_df = store_panel(inputs, workspace.table("panel"), options).rows
    null_macro_df = panel_df.where("coalesce(macro_dp, macro_ep, macro_bm) IS NULL")
    assert {row.month_end for row in null_macro_df.collect()} == {date(2011, 1, 31)}


def test_export_features_sorts_rows_and_restores_missing_metadata(whole, workspace):
    table = workspace.table("wide")
    keys = ["permno", "month_end"]
    exported_df = export_features(whole.rows, whole.layout, keys, table, {})
    for path in get_parquet_mtimes(table.path):
        rows = pq.ParquetFile(path).read(keys)
        assert rows.equals(
            rows.sort_by([("month_end", "ascending"), ("permno", "ascending")])
        )
    table.write(exported_df.withMetadata("features", {}), partition_by=["year"])
    assert (
        get_element_names(
            export_features(whole.rows, whole.layout, keys, table, {}), "features"
        )
        == whole.layout.names
    )


def test_spliced_table_is_preferred_when_present(spark, awkward_data, workspace):
    raw = RawTables(spark, awkward_data)

    def get_latest_month():
        return (
            resolve_characteristics_source(raw, workspace)
            .read()
            .selectExpr("max(month_end)")
            .first()[0]
        )

    assert get_latest_month() == date(2017, 2, 28)
    store_spliced(raw, workspace)
    assert get_latest_month() == date(2024, 12, 31)


def make_row_counts(years, count=10):
    return {date(year, 1, 31): count for year in years}


def test_expanding_window_folds_start_in_eighth_year():
    folds = FoldConfig().folds(make_row_counts(range(2006, 2017)))
    assert [fold.test_year for fold in folds] == [2013, 2014, 2015, 2016]
    assert (folds[0], folds[-1]) == (
        Fold(2013, 2010, 50, 20, 10),
        Fold(2016, 2013, 80, 20, 10),
    )


def test_fold_requires_training_rows_but_not_validation_rows():
    assert FoldConfig().folds(make_row_counts([2000, 2007, 2010])) == [
        Fold(2010, 2007, 20, 0, 10)
    ]
    assert (
        FoldConfig().folds({})
        == FoldConfig().folds(make_row_counts(range(2000, 2007)))
        == []
    )


def test_first_test_year_and_validation_years_are_configurable():
    folds = FoldConfig(validation_years=1, first_test_year=2008).folds(
        make_row_counts(range(2006, 2011))
    )
    assert folds == [Fold(2009, 2007, 20, 10, 10), Fold(2010, 2008, 30, 10, 10)]

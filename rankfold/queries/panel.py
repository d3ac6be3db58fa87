"""Queries that build the feature panel, split it into folds and standardize it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfold.functions.frames import create_local_dataframe
from rankfold.functions.names import string_array_literal
from rankfold.operators.blocks import sort_by_keys
from rankfold.operators.cross_section import KEYS
from rankfold.operators.features import (
    profile_array_elements,
    compute_fold_scalers,
    standardize_sql,
    with_element_names,
)
from rankfold.operators.folds import FoldConfig, summarize_fold_roles, with_fold_roles
from rankfold.plans.characteristics import (
    resolve_characteristics_source,
    get_characteristic_columns,
    read_spliced_keys,
    spliced_source,
)
from rankfold.plans.panel import (
    TARGET_COLUMNS,
    Panel,
    PanelBuilder,
    PanelInputs,
    PanelOptions,
    export_features,
    report_size,
    store_panel,
)
from rankfold.plans.returns import compute_attrition, targets
from rankfold.settings import EARLY_WINDOW, STUDY_WINDOW, DateWindow
from rankfold.sources import RawTables
from rankfold.storage import Workspace

_DESIGN_MATRIX_SCHEMA = "permno bigint, month_end date, test_year int, fold_role string, x array<double>, y double, w double"


def _load_panel_inputs(
    data_dir: str, workspace: Workspace, options: PanelOptions = PanelOptions()
) -> PanelInputs:
    raw = RawTables(workspace.spark, data_dir)
    return PanelInputs.from_raw(raw, spliced_source(raw, workspace), options)


def full_panel(
    data_dir: str, workspace: Workspace, window: DateWindow = STUDY_WINDOW
) -> Panel:
    """Store and return the panel built from both vendors, including macro interactions."""
    options = PanelOptions(window)
    return store_panel(
        _load_panel_inputs(data_dir, workspace, options),
        workspace.table("panel"),
        options,
    )


def build_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and store the model-ready panel. Feature names are in the ``features`` column metadata."""
    panel = full_panel(data_dir, Workspace(spark, out_dir))
    report_size(panel)
    return panel.wide()


def build_panel_base(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and store the panel without macro features, falling back to the first vendor if no spliced data exists."""
    raw = RawTables(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    options = PanelOptions(interactions=False)
    inputs = PanelInputs.from_raw(
        raw, resolve_characteristics_source(raw, workspace), options
    )
    panel = store_panel(inputs, workspace.table("panel_base"), options)
    layout = panel.layout
    panel_df = panel.rows.selectExpr(
        *TARGET_COLUMNS, *layout.characteristics, f"{layout.indicators()} AS industries"
    )
    return with_element_names(panel_df, "industries", layout.indicator_names)


def universe_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the observations per year remaining after each step from raw prices to returns with characteristics."""
    raw = RawTables(spark, data_dir)
    return compute_attrition(
        raw.prices.read(), raw.listings.read(), read_spliced_keys(raw)
    )


def returns_with_characteristics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join excess returns to the same month's unscaled characteristics from either vendor."""
    raw = RawTables(spark, data_dir)
    characteristics_df = spliced_source(raw, Workspace(spark, out_dir)).read()
    return (
        targets(raw)
        .join(characteristics_df, list(KEYS))
        .select(*TARGET_COLUMNS, *get_characteristic_columns(characteristics_df))
    )


def panel_members(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the stock-months with both a return and characteristics, in months that meet the minimum stock count."""
    return (
        PanelBuilder(_load_panel_inputs(data_dir, Workspace(spark, out_dir)))
        .members()
        .select(*TARGET_COLUMNS)
    )


def _export_panel(data_dir: str, workspace: Workspace) -> DataFrame:
    panel = full_panel(data_dir, workspace)
    table = workspace.table("panel_wide")
    return export_features(
        panel.rows, panel.layout, TARGET_COLUMNS, table, {"panel": panel.stamp}
    )


def panel_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the wide panel with its feature names, read both back and profile every feature."""
    return profile_array_elements(
        _export_panel(data_dir, Workspace(spark, out_dir)), "features"
    )


def ordered_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the narrow panel sorted by month and stock."""
    panel = full_panel(data_dir, Workspace(spark, out_dir))
    return sort_by_keys(
        panel.rows.drop("year"), sum(panel.month_rows.values()), "month_end", "permno"
    )


def panel_extend(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the panel through 2016, extend it to the end of the study window, and summarize it by year."""
    workspace = Workspace(spark, out_dir)
    inputs = _load_panel_inputs(data_dir, workspace)
    table = workspace.table("panel")
    if not table.is_complete():
        store_panel(inputs, table, PanelOptions(EARLY_WINDOW))
    panel = store_panel(inputs, table)
    panel_df = panel.wide().withColumn("panel_year", F.year("month_end"))
    counts_df = (
        panel_df.groupBy("panel_year", "permno")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("bit_or(shiftleft(1, month(month_end))) AS months"),
        )
        .groupBy("panel_year")
        .agg(
            F.expr(f"panel_year > {EARLY_WINDOW.end.year} AS added"),
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("count(*) AS n_stocks"),
            F.expr("bigint(bit_count(bit_or(months))) AS n_months"),
            F.expr(f"{len(panel.layout.names)} AS n_features"),
        )
    )
    # Explode first: Spark uses codegen for the aggregation, whereas a lambda over an array is interpreted.
    feature_stats_df = (
        panel_df.selectExpr(
            "panel_year", "posexplode_outer(features) AS (place, value)"
        )
        .groupBy("panel_year")
        .agg(
            F.expr("count(place) - count(value) AS n_null_entries"),
            F.expr("sum(nvl(abs(value), 0D)) AS sum_abs_features"),
        )
    )
    return counts_df.join(feature_stats_df, "panel_year")


def panel_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count rows, stocks, months and features for the whole panel and for each role in each fold."""
    builder = PanelBuilder(_load_panel_inputs(data_dir, Workspace(spark, out_dir)))
    return summarize_fold_roles(
        builder.members(), FoldConfig().folds(builder.month_rows)
    ).selectExpr(
        "test_year",
        "fold_role",
        "n_rows",
        "n_stocks",
        "n_months",
        "first_month",
        "last_month",
        "n_missing_targets",
        f"{len(builder.layout.names)} AS n_features",
    )


def walk_forward_splits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign panel rows to train, validation or test in each yearly walk-forward fold."""
    builder = PanelBuilder(_load_panel_inputs(data_dir, Workspace(spark, out_dir)))
    return with_fold_roles(
        builder.members(), FoldConfig().folds(builder.month_rows)
    ).select("test_year", *KEYS, "fold_role")


def design_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the latest fold's imputed features, target and weight. Feature names are in the ``x`` column metadata."""
    panel = full_panel(data_dir, Workspace(spark, out_dir))
    folds = FoldConfig().folds(panel.month_rows)
    return (
        panel.design_matrix(folds[-1])
        if folds
        else create_local_dataframe(spark, [], _DESIGN_MATRIX_SCHEMA)
    )


def fold_scalers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each feature's scaling parameters per fold, using only that fold's training rows."""
    panel = full_panel(data_dir, Workspace(spark, out_dir))
    scalers_df = compute_fold_scalers(
        panel.rows, panel.layout, FoldConfig().folds(panel.month_rows)
    )
    feature_name = F.get(string_array_literal(panel.layout.names), "place").alias(
        "feature"
    )
    return scalers_df.select(
        "test_year", feature_name, "n_train", "center", "divisor", "is_constant"
    )


def standardize(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Standardize all rows of the latest fold using the means and standard deviations of its training rows."""
    panel = full_panel(data_dir, Workspace(spark, out_dir))
    folds = FoldConfig().folds(panel.month_rows)
    if not folds:
        return create_local_dataframe(spark, [], _DESIGN_MATRIX_SCHEMA).selectExpr(
            *KEYS, "fold_role", "x AS z"
        )
    scaler_rows = (
        compute_fold_scalers(panel.rows, panel.layout, folds[-1:])
        .select("place", "center", "divisor")
        .collect()
    )
    _, centers, divisors = zip(*sorted(scaler_rows))
    zscore_expr = standardize_sql("x", centers, divisors)
    standardized_df = panel.design_matrix(folds[-1]).selectExpr(
        *KEYS, "fold_role", f"{zscore_expr} AS z"
    )
    return with_element_names(standardized_df, "z", panel.layout.names)

"""Queries that store external model forecasts and report accuracy, performance and feature importance."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from rankfold.operators import accuracy, importance
from rankfold.operators.portfolios import compute_spread_returns
from rankfold.operators.series import clip_intervals, get_date_span
from rankfold.plans import reports
from rankfold.plans.market import load_market_benchmark
from rankfold.plans.predictions import apply_rerun, store_forecasts, summarize_units
from rankfold.sources import RawTables
from rankfold.storage import Workspace, materialize

_ALL_YEARS = "all"


def prediction_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store all forecasts in one table, read each model back separately, and summarize by model and year."""
    store = store_forecasts(
        RawTables(spark, data_dir).forecasts,
        Workspace(spark, out_dir).table("forecasts"),
    )
    model_dfs = [store.read([model_name]) for model_name in store.models()] or [
        store.read()
    ]
    return summarize_units(reduce(DataFrame.unionByName, model_dfs))


def _store_revised_forecasts(raw: RawTables, workspace: Workspace) -> DataFrame:
    return apply_rerun(
        store_forecasts(raw.forecasts, workspace.table("forecasts_revised")),
        raw.forecast_reruns,
    ).read()


def prediction_store_rerun(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the forecasts, overwrite the model-years that were rerun, and return the updated table."""
    return _store_revised_forecasts(
        RawTables(spark, data_dir), Workspace(spark, out_dir)
    )


def oos_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal- and value-weighted out-of-sample R-squared per model."""
    return accuracy.oos_r2(RawTables(spark, data_dir).forecasts.read(), ["model_name"])


def oos_r2_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal- and value-weighted out-of-sample R-squared per model and year."""
    forecasts_df = (
        RawTables(spark, data_dir)
        .forecasts.read()
        .selectExpr("*", "year(month_end) AS test_year")
    )
    return accuracy.oos_r2(forecasts_df, ["model_name", "test_year"])


def select_best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the best model for each year by validation R-squared over the previous two years."""
    return accuracy.select_by_validation(RawTables(spark, data_dir).forecasts.read())


def _export_and_read_performance(
    data_dir: str, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    performance_df = materialize(
        reports.performance_table(RawTables(workspace.spark, data_dir).forecasts.read())
    )
    return performance_df, reports.read_performance(
        reports.export_performance(performance_df, workspace, _ALL_YEARS)
    )


def performance_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each model's R-squared and long-short statistics, and export them to CSV."""
    return _export_and_read_performance(data_dir, Workspace(spark, out_dir))[0]


def performance_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the performance table to CSV, rounded to three decimals, and read it back."""
    return _export_and_read_performance(data_dir, Workspace(spark, out_dir))[1]


def evaluation_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last month in which any model has a long-short return."""
    spreads_df = compute_spread_returns(RawTables(spark, data_dir).forecasts.read())
    return spreads_df.selectExpr(
        "min(month_end) AS span_start", "max(month_end) AS span_end"
    )


def cumulative_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly wealth index for each model's long-short portfolio and the market over the same period."""
    raw = RawTables(spark, data_dir)
    spreads_df = materialize(compute_spread_returns(raw.forecasts.read()))
    return reports.cumulative_curves(
        spreads_df, load_market_benchmark(raw), get_date_span(spreads_df)
    )


def recession_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recessions that overlap the evaluation period, clipped to its bounds."""
    raw = RawTables(spark, data_dir)
    return clip_intervals(
        raw.recessions.read(),
        get_date_span(compute_spread_returns(raw.forecasts.read())),
    )


def importance_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean importance across a model's yearly folds and its share of the total."""
    return importance.average_importance(RawTables(spark, data_dir).importances.read())


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's top 20 features by importance."""
    return importance.top_features(RawTables(spark, data_dir).importances.read())


def report_from_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all reports from the revised prediction store, and return the exported performance table."""
    raw = RawTables(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    predictions_df = _store_revised_forecasts(raw, workspace)
    span = get_date_span(predictions_df)
    period_label = span.label if span else _ALL_YEARS
    report_outputs = reports.write_reports(
        workspace,
        period_label,
        predictions_df,
        raw.importances.read(),
        load_market_benchmark(raw),
        raw.recessions.read(),
    )
    performance_df = reports.read_performance(report_outputs.files["performance"])
    return performance_df.selectExpr(
        "model_name", f"'{period_label}' AS period_label", *reports.PERFORMANCE_COLUMNS
    )

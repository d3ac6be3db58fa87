"""Ingestion queries for the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankfold.operators.joins import join_monthly
from rankfold.plans.characteristics import parse_lines, store_csv_delivery
from rankfold.plans.landing import describe, land_sources
from rankfold.plans.market import store_macro, store_risk_free_and_market
from rankfold.sources import RawTables
from rankfold.sources.csv_files import split_by_header
from rankfold.storage import Workspace


def csv_lines_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse a table of numbered CSV lines into typed columns and store the result."""
    return store_csv_delivery(
        RawTables(spark, data_dir).characteristic_lines, Workspace(spark, out_dir)
    ).read()


def csv_key_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each well-formed CSV line's stock ID and period as strings, ignoring header case, padding and order."""
    lines_df = split_by_header(
        RawTables(spark, data_dir).characteristic_lines.read(),
        ["permno", "date", "yyyymm"],
    )
    return lines_df.filter("shape_problem IS NULL").selectExpr(
        "file_id",
        "line_no",
        "permno AS permno_text",
        "`date` AS date_text",
        "yyyymm AS yyyymm_text",
    )


def csv_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed month end or the rejection reason for each CSV data line."""
    lines_df = parse_lines(
        RawTables(spark, data_dir).characteristic_lines.read(), characteristics=()
    )
    return lines_df.selectExpr(
        "file_id",
        "line_no",
        "IF(reason IS NULL, month_end, NULL) AS month_end",
        "reason",
    )


def macro_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the eight macro predictors by month end, deriving the term and default spreads."""
    return store_macro(RawTables(spark, data_dir), Workspace(spark, out_dir)).read()


def factor_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the risk-free rate and the market return as decimals, and return them joined by month."""
    risk_free, market = store_risk_free_and_market(
        RawTables(spark, data_dir), Workspace(spark, out_dir)
    )
    return join_monthly(risk_free.read(), market.read())


def acquire_sources(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the two stock-level tables, rerun ingestion for all five, and summarize the stored tables."""
    raw = RawTables(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    land_sources(raw, workspace, datasets=["returns", "characteristics"])
    return describe(land_sources(raw, workspace))

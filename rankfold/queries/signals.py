"""Queries that ingest the second vendor's signals and use them to extend the first vendor's characteristics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfold.functions.numbers import parse_decimal
from rankfold.operators import approximate
from rankfold.operators.features import compute_coverage
from rankfold.plans import signals
from rankfold.plans.characteristics import (
    get_characteristic_columns,
    build_second_vendor,
    spliced_source,
    store_spliced,
)
from rankfold.plans.returns import targets
from rankfold.settings import SIGNAL_WINDOW
from rankfold.sources import RawTables
from rankfold.storage import Workspace


def signal_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse and store the required signals, quarantining rows with invalid months."""
    return (
        signals.store_signals(RawTables(spark, data_dir), Workspace(spark, out_dir))
        .read()
        .drop("signal_no")
    )


def signal_readability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and unparseable raw values per signal and report the range of the parsed values."""
    return (
        RawTables(spark, data_dir)
        .signals.read()
        .selectExpr(
            "signal_name", "raw_value", f"{parse_decimal('raw_value')} AS value"
        )
        .groupBy("signal_name")
        .agg(
            F.expr("count(*) AS n_deliveries"),
            F.expr("count(*) - count(raw_value) AS n_null"),
            F.expr("count(raw_value) - count(value) AS n_unreadable"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
        )
    )


def merge_signals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the required signals into one row per stock and month and store the result."""
    merged_table = signals.store_merged_signals(
        RawTables(spark, data_dir), Workspace(spark, out_dir)
    )
    return signals.count_observed(merged_table.read())


def mapped_signals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Map the second vendor's stock-month signals to the first vendor's schema."""
    return build_second_vendor(RawTables(spark, data_dir), Workspace(spark, out_dir))


def splice_sources(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the first vendor's characteristics, extended past 2016 with the second vendor's signals."""
    return (
        store_spliced(RawTables(spark, data_dir), Workspace(spark, out_dir))
        .read()
        .drop("yyyymm", "year")
    )


def feature_coverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the percentage of non-null, nonzero values per vendor and characteristic."""
    spliced_df = spliced_source(
        RawTables(spark, data_dir), Workspace(spark, out_dir)
    ).read()
    with_source_df = spliced_df.selectExpr(
        "*",
        f"IF(yyyymm < {SIGNAL_WINDOW.start:%Y%m}, 'base', 'signals') AS source_name",
    )
    return compute_coverage(
        with_source_df, get_characteristic_columns(spliced_df), ["source_name"]
    )


def signal_lookahead_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for target leakage by correlating each signal with same-month and next-month returns."""
    raw = RawTables(spark, data_dir)
    targets_df = targets(raw).filter(f"month_end >= DATE '{SIGNAL_WINDOW.start}'")
    return signals.compute_lookahead_correlations(
        signals.get_latest_signals(raw.signals.read()), targets_df
    )


def approx_signal_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct stock and stock-month counts per signal and year across the full feed."""
    return approximate.approx_signal_coverage(RawTables(spark, data_dir).signals.read())

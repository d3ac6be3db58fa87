"""Test that unclustered signal records are pivoted in partitions of bounded size."""

from __future__ import annotations

from pyspark.sql import functions as F

from rankfold.plans.signals import pivot_signals
from rankfold.settings import TASK_ROWS_SETTING
from tests.support import assert_same_rows, session_settings


def test_unclustered_pivot_uses_bounded_partitions_and_matches_default(spark):
    # Synthetic feed: two versions of two signals for each of 5,000 stocks.
    signals_df = spark.range(20_000).selectExpr(
        "id AS record_id",
        "IF(id < 10000, 'a', 'b') AS signal_name",
        "id % 5000 AS permno",
        "201701 + int(id % 2) AS yyyymm",
        "string(id) AS raw_value",
    )
    with session_settings(spark, {TASK_ROWS_SETTING: 1000}):
        pivoted_df = pivot_signals(signals_df, ["a", "b"], scattered=True)
    assert (
        pivoted_df.withColumn("task", F.spark_partition_id())
        .toPandas()
        .groupby("task")
        .size()
        .max()
        < 400
    )
    assert_same_rows(pivoted_df, pivot_signals(signals_df, ["a", "b"]))

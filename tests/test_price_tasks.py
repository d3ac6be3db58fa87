"""Test that the partition count scales with the price feed while partition size stays bounded."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rankfold.operators.series import with_wealth
from rankfold.plans import returns
from rankfold.settings import TASK_ROWS_SETTING
from tests.support import get_physical_plan, session_settings


@pytest.fixture
def feed(spark):
    """Yield synthetic prices and listings for 2,000 stocks over ten months, with tasks limited to 1,000 rows."""
    prices_df = spark.range(20_000).selectExpr(
        "id AS record_id",
        "id DIV 10 AS permno",
        "make_date(2010, int(id % 10) + 1, 28) AS trade_date",
        *(
            f"1 + id / 1e6 AS {name}"
            for name in ("ret", "retx", "prc", "shrout", "vol")
        ),
    )
    interval = "DATE '2000-01-01' AS namedt", "DATE '2020-01-01' AS nameendt"
    listings_df = spark.range(2000).selectExpr(
        "id AS permno", *interval, "10 AS shrcd", "1 AS exchcd", "2000 AS siccd"
    )
    with session_settings(spark, {TASK_ROWS_SETTING: 1000}):
        yield prices_df, listings_df


def test_wealth_series_use_bounded_partitions(feed):
    wealth_df = with_wealth(
        returns.get_monthly_returns(returns.extract_returns(*feed)), ["permno"]
    )
    partition_sizes = (
        wealth_df.withColumn("task", F.spark_partition_id())
        .toPandas()
        .groupby("task")
        .size()
    )
    assert partition_sizes.sum() == 20_000 and partition_sizes.max() < 1500
    assert not any(
        "Exchange" in line and "trade_date" in line
        for line in get_physical_plan(wealth_df).splitlines()
    )


def test_attrition_partition_count_scales_with_input_size(feed):
    counts_df = returns.compute_attrition(
        *feed, feed[0].selectExpr("permno", "last_day(trade_date) AS month_end")
    )
    assert ", 20), REPARTITION_BY_NUM" in get_physical_plan(counts_df)
    assert tuple(counts_df.first()) == (2010, *[20_000] * 7)

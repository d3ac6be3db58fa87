"""Test cluster behavior: physical plans, partition balance under skew, and fault tolerance."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rankfold.models.linear import HuberRegression
from rankfold.operators.buckets import with_bucket_column
from rankfold.operators.cross_section import rank_scale
from rankfold.queries import prices, signals
from rankfold.settings import TASK_ROWS_SETTING
from tests.support import get_physical_plan, session_settings


@pytest.fixture
def lopsided(spark):
    """Yield 30,000 skewed rows (half in one month, a third tied on one value), with tasks limited to 500 rows."""
    settings = {
        TASK_ROWS_SETTING: 500,
        "spark.sql.shuffle.partitions": 40,
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        yield spark.range(30_000).selectExpr(
            "id AS permno",
            "last_day(add_months(DATE '2000-01-01', IF(id < 15000, 0, 1 + int(id % 50)))) AS month_end",
            "IF(id < 10000, 0D, double(id)) AS x",
        )


def test_skewed_month_is_ranked_exactly_across_partitions(lopsided):
    scaled_pdf = (
        rank_scale(lopsided, ["x"], tail=0)
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert scaled_pdf.groupby("task").size().max() < 3000
    skewed_month_values = scaled_pdf[scaled_pdf["permno"] < 15_000].sort_values(
        "permno"
    )["x"]
    ranks = [4999.5] * 10_000 + list(range(10_000, 15_000))
    assert skewed_month_values.tolist() == pytest.approx(
        [2 * rank / 14_999 - 1 for rank in ranks]
    )


def test_sort_partitions_stay_bounded_with_skew_and_ties(lopsided):
    scaled_df = rank_scale(lopsided, ["x"])
    assert not re.search("Python|InArrow|InPandas", get_physical_plan(scaled_df))
    # Each ranking task writes one scratch file. Tied values collapse to one row in each of the month's 30 blocks.
    row_counts = [
        pq.read_metadata(path.removeprefix("file:")).num_rows
        for path in scaled_df.inputFiles()
    ]
    assert sum(row_counts) == 20_000 + 30 and max(row_counts) < 3000


def test_skewed_month_is_bucketed_exactly(lopsided):
    counts_df = (
        with_bucket_column(lopsided, ["month_end"], "x")
        .where("permno < 15000")
        .groupBy("bucket")
        .count()
    )
    assert dict(counts_df.collect()) == {1: 10_500, 2: 1500, 3: 1500, 4: 1500}


def test_evicted_shards_are_recomputed_identically(spark, planted):
    with planted.training_set() as training:
        [(_, before)] = HuberRegression().fit(training, [planted.fold])
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        [(_, after)] = HuberRegression().fit(training, [planted.fold])
    assert after.coefficients.tolist() == before.coefficients.tolist()

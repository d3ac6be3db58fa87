"""Test that shards sharing a task each retain the rows of their own hash partition."""

from __future__ import annotations

from pyspark import TaskContext
from pyspark.sql import functions as F


def test_shards_share_tasks_and_preserve_row_assignment(planted):
    def summarize_shard(shard, _):
        return [
            (shard.number, (TaskContext.get().partitionId(), shard.target.tolist()))
        ]

    with planted.training_set(64) as training:
        summaries = training.total(summarize_shard, None)
        sharded_df = training.rows.repartition(64, "permno", "month_end").withColumn(
            "shard", F.spark_partition_id()
        )
    expected = (
        sharded_df.toPandas()
        .sort_values(["month_end", "permno"])
        .fillna(0)
        .groupby("shard")["ret_excess"]
    )
    assert {
        shard_id: target for shard_id, (_, target) in summaries.items()
    } == expected.agg(list).to_dict()
    assert len({partition_id for partition_id, _ in summaries.values()}) == 32

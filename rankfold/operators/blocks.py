"""Repartitioning helpers that scale the partition count with the row count to keep task sizes stable."""

from __future__ import annotations

import math

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfold.operators.joins import join_monthly
from rankfold.settings import max_task_rows, max_task_values


def repartition_by_keys(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Hash-partition an input of at most ``n_rows`` rows by ``keys``, so later grouping by them needs no shuffle."""
    return rows.repartition(_task_count(rows.sparkSession, n_rows), *keys)


def sort_by_keys(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Sort an input of at most ``n_rows`` rows by ``keys``, using range partitions small enough to sort in memory."""
    return rows.repartitionByRange(
        _task_count(rows.sparkSession, n_rows), *keys
    ).sortWithinPartitions(*keys)


def _task_count(spark: SparkSession, n_rows: int) -> int:
    return max(
        math.ceil(n_rows / max_task_rows(spark)), spark.sparkContext.defaultParallelism
    )


class MonthBlocks:
    """Partitions rows keyed by ``(permno, month_end)`` into blocks ordered by month, one block per task.

    Small months share a block. If any month exceeds the task limit at ``width`` values per row, months are split
    across adjacent blocks by stock. Only monthly row counts are collected, so the number of months bounds driver memory.
    """

    def __init__(self, rows: DataFrame, width: int):
        spark = rows.sparkSession
        months = (
            rows.groupBy("month_end")
            .agg(F.count("*").alias("_size"))
            .dropna()
            .toArrow()
            .sort_by("month_end")
        )
        row_counts = months["_size"]
        offsets = pc.subtract(pc.cumulative_sum(row_counts), row_counts)
        self._months = spark.createDataFrame(months.append_column("_start", offsets))
        total_rows = pc.sum(row_counts).as_py() or 1
        self.largest_month = pc.max(row_counts).as_py() or 0
        max_block_rows = min(
            max_task_rows(spark), math.ceil(max_task_values(spark) / width)
        )
        self.splits_months = self.largest_month > max_block_rows
        self._block_rows = min(
            max_block_rows,
            math.ceil(total_rows / spark.sparkContext.defaultParallelism),
        )
        self._count = math.ceil(total_rows / self._block_rows)

    def deal(self, rows: DataFrame) -> DataFrame:
        """Add ``_block`` and repartition by it. Co-partitioned DataFrames can be joined without another shuffle."""
        position_sql = (
            "_start + pmod(xxhash64(permno), _size)" if self.splits_months else "_start"
        )
        # A non-nullable block ID prevents later joins from pushing an inferred filter below the shuffle.
        block_sql = f"nvl(int(({position_sql}) DIV {self._block_rows}), 0) AS _block"
        return self.gather(
            join_monthly(rows, self._months, "inner").selectExpr(
                "* EXCEPT (_start, _size)", block_sql
            )
        )

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition the rows, using ``_block`` as the partition ID."""
        return rows.repartitionById(self._count, F.col("_block"))

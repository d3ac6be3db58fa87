"""Reader for signals delivered as one table per signal rather than a single long-format feed."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfold.functions.frames import create_local_dataframe
from rankfold.functions.names import quote_identifier
from rankfold.sources.raw import DerivedSource, fingerprint_files
from rankfold.sources.schemas import SIGNAL_VALUES_SCHEMA
from rankfold.storage.files import Folder


class SignalFiles(DerivedSource):
    """A source that unions ``<input_dir>/<name>.parquet`` tables into a long-format signal feed.

    Each table has ``permno``, ``yyyymm`` and a numeric or string column ``<name>``, with one record per
    stock-month. Signals without a table are skipped here and reported as missing downstream.
    """

    def __init__(self, spark: SparkSession, input_dir: str, names: Iterable[str]):
        folder = Folder(spark, input_dir)
        available_names = sorted(
            name for name in set(names) if folder.exists(f"{name}.parquet")
        )

        def append_signal(combined_df: DataFrame, name: str) -> DataFrame:
            signal_df = spark.read.parquet(f"{folder.path}/{name}.parquet").selectExpr(
                "0L AS record_id",
                "bigint(permno) AS permno",
                "int(yyyymm) AS yyyymm",
                f"string({quote_identifier(name)}) AS raw_value",
            )
            return combined_df.unionByName(
                signal_df.withColumn("signal_name", F.lit(name)),
                allowMissingColumns=True,
            )

        def union_signals() -> DataFrame:
            return reduce(
                append_signal,
                available_names,
                create_local_dataframe(spark, [], SIGNAL_VALUES_SCHEMA),
            )

        super().__init__(
            union_signals, fingerprint_files(spark, folder.path), available_names
        )

"""Upsert rows into a stored table, rewriting only the affected monthly partitions."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfold.storage.scratch import materialize, scratch_scope
from rankfold.storage.table import StoredTable


def merge_by_month(
    table: StoredTable,
    updates_df: DataFrame,
    date_col: str,
    dedup_fn: Callable[[DataFrame], DataFrame],
    notes: Mapping[str, Any] | None = None,
) -> StoredTable:
    """Upsert ``updates_df`` into the affected monthly partitions, creating the table if it does not exist.

    The table is partitioned by ``yyyymm``, derived from ``date_col``. ``updates_df`` must have one row per
    key, and ``dedup_fn`` must reduce the union of existing and new rows to one row per key. The rows and
    ``notes`` are committed atomically.
    """

    def add_yyyymm(df: DataFrame) -> DataFrame:
        return df.withColumn("yyyymm", F.year(date_col) * 100 + F.month(date_col))

    if not table.exists():
        return table.write(add_yyyymm(updates_df), partition_by=["yyyymm"], notes=notes)
    with scratch_scope():
        updates_df = materialize(updates_df)
        months = [
            row.yyyymm
            for row in add_yyyymm(updates_df).select("yyyymm").distinct().collect()
        ]
        existing_df = table.read().filter(F.col("yyyymm").isin(months)).drop("yyyymm")
        return table.replace_partitions(
            (
                add_yyyymm(dedup_fn(existing_df.unionByName(updates_df)))
                if months
                else None
            ),
            notes=notes,
        )

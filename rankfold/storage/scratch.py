"""Scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from rankfold.storage.files import TemporaryFolder

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar(
    "scoped scratch folders"
)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory under ``spark.checkpoint.dir`` and return its path.

    It is deleted when the enclosing :func:`scratch_scope` exits, or otherwise on application exit.
    """
    folder = TemporaryFolder(spark, _get_shared_root(spark))
    _scoped_folders.get([]).append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories that the current thread created inside the block."""
    token = _scoped_folders.set([])
    try:
        yield
    finally:
        folders = _scoped_folders.get()
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back to truncate its lineage and avoid recomputation."""
    spark = df.sparkSession
    path = f"{scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

"""SparkSession with defaults tuned for these jobs. The library also works with any existing session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # A study repeatedly runs a few hundred distinct stages, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile larger methods, so very wide stages are faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Sketches and value lists are aggregated per model and month, which exceeds the default of 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
    # Capturing the Python call site of every column operation makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession with the library defaults, overridden by ``conf``."""
    return (
        SparkSession.builder.appName("rankfold")
        .config(map={**_DEFAULT_SPARK_CONF, **(conf or {})})
        .getOrCreate()
    )

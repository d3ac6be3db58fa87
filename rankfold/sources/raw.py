"""Read a study's raw input tables with explicit schemas, converting NaN to null."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField, StructType

from rankfold.functions.names import normalize_name, normalize_columns, quote_identifier
from rankfold.functions.numbers import nan_to_null
from rankfold.sources import schemas
from rankfold.storage.files import Folder


class Source(Protocol):
    """A data source whose fingerprint, ``stamp``, changes with its data and is the cache key for stored results."""

    @property
    def stamp(self) -> str: ...

    def read(self) -> DataFrame: ...


@dataclass(frozen=True)
class FrameSource:
    """A source backed by any DataFrame, such as a catalog or JDBC table, with a caller-supplied version."""

    frame: DataFrame
    stamp: str

    def read(self) -> DataFrame:
        return nan_to_null(self.frame)


class DerivedSource:
    """A lazily built source. ``dependencies`` lists the input fingerprints and options that determine its data."""

    def __init__(self, build_fn: Callable[[], DataFrame], *dependencies: object):
        self.stamp = " | ".join(map(str, dependencies))
        self.read = cache(build_fn)


def fingerprint_files(spark: SparkSession, path: str) -> str:
    """Fingerprint the files at ``path`` by name, size and modification time, without opening them."""
    file_stats = Folder(spark, path).size_and_time()
    if file_stats is None:
        files_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(path)
        )
        file_stats = files_df.selectExpr(
            "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()
    return f"{path}:{file_stats[0]}:{file_stats[1]}"


class ParquetSource:
    """A Parquet file or directory read with an explicit schema."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    @cached_property
    def stamp(self) -> str:
        return fingerprint_files(self.spark, self.path)

    def read(self) -> DataFrame:
        return self._rows

    @cached_property
    def _rows(self) -> DataFrame:
        return nan_to_null(self.spark.read.schema(self.schema).parquet(self.path))


class VendorSource(ParquetSource):
    """A Parquet source that tolerates schema drift.

    Declared columns may be missing or differ in case and surrounding whitespace. Extra numeric columns
    are kept and cast to double.
    """

    @cached_property
    def _rows(self) -> DataFrame:
        declared_types = {
            field.name: field.dataType for field in StructType.fromDDL(self.schema)
        }
        fields, extra_columns = [], {}
        for field in self.spark.read.parquet(self.path).schema:
            name = normalize_name(field.name)
            if name in declared_types:
                fields.append(StructField(field.name, declared_types[name]))
            elif isinstance(field.dataType, NumericType):
                fields.append(field)
                extra_columns[name] = F.expr(f"double({quote_identifier(name)})")
        df = normalize_columns(
            self.spark.read.schema(StructType(fields)).parquet(self.path)
        )
        return nan_to_null(df.withColumns(extra_columns))


class RawTables:
    """The raw input tables in a directory. Assign any :class:`Source` to an attribute to override that input."""

    def __init__(self, spark: SparkSession, input_dir: str):
        def create_source(
            name: str, schema: str, source_cls: type[ParquetSource] = ParquetSource
        ) -> Source:
            return source_cls(
                spark, f"{str(input_dir).rstrip('/')}/{name}.parquet", schema
            )

        self.spark = spark
        self.prices = create_source("monthly_prices", schemas.MONTHLY_PRICES_SCHEMA)
        self.listings = create_source("listing_history", schemas.LISTING_HISTORY_SCHEMA)
        self.characteristics = create_source(
            "stock_characteristics", schemas.STOCK_CHARACTERISTICS_SCHEMA, VendorSource
        )
        self.characteristic_lines = create_source(
            "characteristic_lines", schemas.CHARACTERISTIC_LINES_SCHEMA
        )
        self.signals = create_source("signal_values", schemas.SIGNAL_VALUES_SCHEMA)
        self.crosswalk = create_source(
            "signal_crosswalk", schemas.SIGNAL_CROSSWALK_SCHEMA
        )
        self.macro = create_source(
            "macro_series", schemas.MACRO_SERIES_SCHEMA, VendorSource
        )
        self.factors = create_source("market_factors", schemas.MARKET_FACTORS_SCHEMA)
        self.recessions = create_source("recessions", schemas.RECESSIONS_SCHEMA)
        self.forecasts = create_source("forecasts", schemas.FORECASTS_SCHEMA)
        self.forecast_reruns = create_source(
            "forecast_reruns", schemas.FORECASTS_SCHEMA
        )
        self.importances = create_source(
            "fold_importances", schemas.FOLD_IMPORTANCES_SCHEMA
        )

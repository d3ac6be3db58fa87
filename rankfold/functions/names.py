"""Helpers for column names and path-safe partition values."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def string_array_literal(names: Iterable[str]) -> Column:
    """Build an array literal of arbitrary strings as a single SQL expression, regardless of its length."""
    # Hex literals are unaffected by quoting, escaping and variable substitution.
    literals = (f"string(X'{name.encode().hex()}')" for name in names)
    return F.expr(f"CAST(array({', '.join(literals)}) AS array<string>)")


def normalize_name(name: str) -> str:
    return name.strip().lower()


def normalize_columns(df: DataFrame) -> DataFrame:
    """Trim and lower-case every column name."""
    return df.toDF(*map(normalize_name, df.columns))


def split_columns_by_presence(
    df: DataFrame, requested_cols: Iterable[str]
) -> tuple[list[str], list[str]]:
    """Deduplicate the requested columns and split them into (present, missing), preserving order."""
    available_cols = set(df.columns)
    unique_cols = list(dict.fromkeys(requested_cols))
    missing_cols = [name for name in unique_cols if name not in available_cols]
    if missing_cols:
        log.warning(
            "The input lacks %d wanted columns: %s",
            len(missing_cols),
            ", ".join(missing_cols),
        )
    return [name for name in unique_cols if name in available_cols], missing_cols


def safe_partition_value(name: Column) -> Column:
    """Convert a free-text name to a partition value that is safe on any file system.

    Names may be empty, very long, non-ASCII or differ only in case, so the original name stays in the
    data and the partition directory uses a short slug followed by the name's hash.
    """
    slug = F.translate(F.substring(F.url_encode(name), 1, 40), "%*+", "___")
    return F.concat_ws("-", slug, F.hex(F.xxhash64(name)))

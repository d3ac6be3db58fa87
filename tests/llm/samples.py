"""Synthetic edge-case data and helpers shared by the corpus operator tests."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankfold.functions.frames import create_local_dataframe

LONG_TEXT = " ".join(f"word{i % 977} und Wörter," for i in range(70_000))
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "x",
    "12 345 !?",
    "twice the same",
    "twice the same",
    "  leading and trailing  ",
    "line\n\n break \n",
    "no\u00a0break \u00a0space \u2003wide \u3000 \u0085next",
    "naïve CAFÉ İstanbul ǅ 漢字かな 👩\u200d👩\u200d👧 \U0010ffff",
    "nul\x00inside \x1c\x1f end",
    "it's they'll 'd ''s",
    "a" * 5000,
    LONG_TEXT,
]

# Column names that collide with the operators' internal or output columns, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "id",
    "key",
    "row",
    "path",
    "epoch",
    "score",
    "rank",
    "fingerprint",
    "component_id",
    "n",
    "n_tokens",
    "digest",
    "original",
    "vector",
    "block",
    "shard",
    "found",
    "license",
    "toxic",
    "cut",
    "stays",
    "a.b",
    "odd `name",
)


def make_documents_df(spark, texts: Iterable[str | None]) -> DataFrame:
    return create_local_dataframe(
        spark, enumerate(texts), "doc_id long, text string"
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def evaluate_on_texts(spark, texts: Iterable[str | None], expr: Column) -> list:
    """Evaluate a column expression on each text and return the results in input order."""
    rows = (
        with_conflicting_columns(make_documents_df(spark, texts))
        .select("doc_id", expr)
        .collect()
    )
    return [value for _, value in sorted(rows, key=lambda row: row[0])]

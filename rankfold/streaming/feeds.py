"""Streaming upserts for versioned feeds.

The record with the highest ID is kept for each key, so upserts are idempotent and independent of batch order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rankfold.plans.returns import extract_returns, upsert_returns
from rankfold.plans.signals import pivot_signals, upsert_signals
from rankfold.settings import SIGNAL_WINDOW, STUDY_WINDOW, DateWindow
from rankfold.storage import StoredTable
from rankfold.streaming.deliveries import start_table_stream


def maintain_returns(
    prices_df: DataFrame,
    listings_df: DataFrame,
    table: StoredTable,
    window: DateWindow = STUDY_WINDOW,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert a stream of price records into the returns table, using a static listing history."""

    def write_batch(batch_df: DataFrame, _: int) -> None:
        upsert_returns(table, extract_returns(batch_df, listings_df, window))

    return start_table_stream(prices_df, table, write_batch, interval)


def maintain_signals(
    signals_df: DataFrame,
    signal_names: Sequence[str],
    table: StoredTable,
    window: DateWindow = SIGNAL_WINDOW,
    interval: str | None = None,
) -> StreamingQuery:
    """Pivot the given signals from a long-format stream and upsert them into the wide signals table."""

    def write_batch(batch_df: DataFrame, _: int) -> None:
        upsert_signals(
            table, pivot_signals(batch_df, signal_names, window, scattered=True)
        )

    return start_table_stream(signals_df, table, write_batch, interval)

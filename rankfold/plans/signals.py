"""Process the second vendor's long-format feed, where each row holds one version of a signal value as text."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankfold.concurrency import run_concurrently
from rankfold.functions.dates import is_valid_month, month_end_from_yyyymm
from rankfold.functions.names import string_array_literal
from rankfold.functions.numbers import parse_decimal
from rankfold.operators.blocks import repartition_by_keys
from rankfold.operators.features import get_element_names, with_element_names
from rankfold.operators.joins import collect_at_most
from rankfold.operators.versions import keep_latest
from rankfold.settings import SIGNAL_WINDOW, DateWindow
from rankfold.sources import RawTables
from rankfold.storage import StoredTable, Workspace
from rankfold.storage.merge import merge_by_month

log = logging.getLogger(__name__)

_MAX_FEATURES = 10_000


def read_crosswalk(raw: RawTables) -> dict[str, str]:
    """Read the mapping from characteristic name to signal name."""
    crosswalk_df = raw.crosswalk.read().select("feature", "signal_name")
    return dict(collect_at_most(crosswalk_df, _MAX_FEATURES, "crosswalk rows"))


def get_required_signals(crosswalk: Mapping[str, str]) -> list[str]:
    return sorted(set(crosswalk.values()))


def find_missing_signals(feed_df: DataFrame, signal_names: Sequence[str]) -> list[str]:
    """Log and return the requested signals that have no rows in the feed for any month."""
    present = {
        row.signal_name
        for row in feed_df.select("signal_name")
        .distinct()
        .filter(_signal_name_filter(signal_names))
        .collect()
    }
    missing = [name for name in signal_names if name not in present]
    if missing:
        log.warning("Needed signals were not delivered: %s", ", ".join(missing))
    return missing


def _signal_name_filter(signal_names: Sequence[str]) -> Column:
    return F.col("signal_name").isin(list(signal_names))


def _parse_signal_versions(feed_df: DataFrame, window: DateWindow) -> DataFrame:
    in_window = f"yyyymm >= {window.start:%Y%m} AND yyyymm <= {window.end:%Y%m} AND {is_valid_month('yyyymm')}"
    return feed_df.filter(in_window).selectExpr(
        "signal_name",
        "permno",
        "yyyymm",
        "record_id",
        f"{parse_decimal('raw_value')} AS signal_value",
    )


def get_latest_signals(
    feed_df: DataFrame, window: DateWindow = SIGNAL_WINDOW
) -> DataFrame:
    """Return the latest version for each signal, stock and month in the window; unparseable values become null."""
    return keep_latest(
        _parse_signal_versions(feed_df, window),
        ["signal_name", "permno", "yyyymm"],
        "record_id",
    ).selectExpr(
        "signal_name",
        "permno",
        f"{month_end_from_yyyymm('yyyymm')} AS month_end",
        "signal_value",
    )


def pivot_signals(
    feed_df: DataFrame,
    signal_names: Sequence[str],
    window: DateWindow = SIGNAL_WINDOW,
    scattered: bool = False,
) -> DataFrame:
    """Pivot the feed to one row per stock-month covered by any requested signal, with its ``year``.

    ``signals`` holds each signal's latest value and ``record_ids`` holds the corresponding record id. A single
    aggregation both deduplicates and pivots, avoiding one join per signal.

    Set ``scattered`` if a stock-month's values are spread across files, where partial aggregation would buffer
    a wide row for nearly every input row. The narrow rows are then shuffled into partitions of bounded size first.
    """
    versions = _parse_signal_versions(
        feed_df.filter(_signal_name_filter(signal_names)), window
    ).withColumn(
        "place",
        F.array_position(string_array_literal(signal_names), F.col("signal_name")),
    )
    if scattered:
        versions = repartition_by_keys(versions, feed_df.count(), "permno", "yyyymm")
    agg_specs = [
        ("signal_value", "record_id", f"place = {i + 1}")
        for i in range(len(signal_names))
    ]
    pivoted_df = versions.groupBy("permno", "yyyymm").agg(
        *_build_latest_value_aggs(agg_specs)
    )
    return with_element_names(pivoted_df, "signals", signal_names).selectExpr(
        "permno",
        f"{month_end_from_yyyymm('yyyymm')} AS month_end",
        "signals",
        "record_ids",
        "int(yyyymm DIV 100) AS year",
    )


def _build_latest_value_aggs(agg_specs: Sequence[tuple[str, str, str]]) -> list[Column]:
    """Build aggregates that select the value with the highest id for each (value, record id, condition) SQL tuple.

    A row updates only the array elements whose condition it satisfies.
    """
    values = ", ".join(
        f"max_by({value}, {record_id}) FILTER (WHERE {condition})"
        for value, record_id, condition in agg_specs
    )
    record_ids = ", ".join(
        f"max({record_id}) FILTER (WHERE {condition})"
        for _, record_id, condition in agg_specs
    )
    return [
        F.expr(f"CAST(array({values}) AS array<double>) AS signals"),
        F.expr(f"CAST(array({record_ids}) AS array<bigint>) AS record_ids"),
    ]


def count_observed(pivoted_df: DataFrame) -> DataFrame:
    """Count the non-null signals in each pivoted row, returning ``(permno, month_end, signals, n_observed)``."""
    return pivoted_df.selectExpr(
        "permno", "month_end", "signals", "size(array_compact(signals)) AS n_observed"
    )


def upsert_signals(table: StoredTable, updates_df: DataFrame) -> StoredTable:
    """Upsert rows from :func:`pivot_signals`, keeping the value with the highest record id for each array element."""
    signal_names = get_element_names(updates_df, "signals")
    if table.exists() and get_element_names(table.read(), "signals") != signal_names:
        raise ValueError(f"{table.path} holds other signals than the arriving rows")
    agg_specs = [
        (f"signals[{i}]", f"record_ids[{i}]", "true") for i in range(len(signal_names))
    ]

    def merge_versions(df: DataFrame) -> DataFrame:
        keys = "permno", "month_end", "year"
        return (
            repartition_by_keys(df, df.count(), *keys)
            .groupBy(*keys)
            .agg(*_build_latest_value_aggs(agg_specs))
        )

    return merge_by_month(table, updates_df, "month_end", merge_versions)


def _build_cache_key(raw: RawTables, window: DateWindow) -> dict[str, Any]:
    return {
        "signals": raw.signals.stamp,
        "crosswalk": raw.crosswalk.stamp,
        "window": window,
    }


def store_signals(
    raw: RawTables, workspace: Workspace, window: DateWindow = SIGNAL_WINDOW
) -> StoredTable:
    """Write the ``signals`` table with one partition per required signal.

    Rows of those signals with an invalid month are written to ``signals_rejected``. Required signals missing
    from the feed are listed under ``undelivered`` in the table metadata.
    """
    cache_key = _build_cache_key(raw, window)
    table = workspace.table("signals")
    rejected_table = workspace.table("signals_rejected")
    if table.was_made_by(cache_key) and rejected_table.was_made_by(cache_key):
        return table
    signal_names = get_required_signals(read_crosswalk(raw))
    required_df = raw.signals.read().filter(_signal_name_filter(signal_names))
    rejected_df = required_df.filter(f"NOT {is_valid_month('yyyymm')}").selectExpr(
        "*", "'impossible month' AS reason"
    )
    latest_df = get_latest_signals(required_df, window).withColumn(
        "signal_no",
        F.array_position(string_array_literal(signal_names), F.col("signal_name")),
    )

    def write_signals() -> None:
        metadata = {
            "signals": signal_names,
            "undelivered": find_missing_signals(required_df, signal_names),
        }
        table.write(
            latest_df, partition_by=["signal_no"], recipe=cache_key, notes=metadata
        )

    run_concurrently(
        raw.spark,
        write_signals,
        lambda: rejected_table.write(rejected_df, recipe=cache_key),
    )
    return table


def read_signal(table: StoredTable, name: str) -> DataFrame:
    """Read one signal from a table written by :func:`store_signals`, using partition pruning to skip the others."""
    return (
        table.read()
        .filter(f"signal_no = {table.notes['signals'].index(name) + 1}")
        .drop("signal_no")
    )


def store_merged_signals(
    raw: RawTables, workspace: Workspace, window: DateWindow = SIGNAL_WINDOW
) -> StoredTable:
    """Write the ``signals_merged`` table unless it is up to date for these inputs and window."""

    def build_merged_signals() -> DataFrame:
        return pivot_signals(
            raw.signals.read(), get_required_signals(read_crosswalk(raw)), window
        ).drop("record_ids", "year")

    return workspace.table("signals_merged").write_unless_current(
        _build_cache_key(raw, window), build_merged_signals
    )


def compute_lookahead_correlations(
    signals: DataFrame, targets: DataFrame, offsets: Sequence[int] = (0, 1)
) -> DataFrame:
    """Compute each parsed signal's pooled correlation with the excess return ``month_offset`` months later.

    A signal that correlates far more with its own month's return than with the next month's leaks that return.
    Returns are shifted back instead of shifting signals forward, so the larger side is shuffled only once.
    """
    shifted_targets = (
        targets.filter("ret_excess IS NOT NULL")
        .selectExpr(
            "*", f"explode(array({', '.join(map(str, offsets))})) AS month_offset"
        )
        .withColumn(
            "month_end", F.expr("last_day(add_months(month_end, -month_offset))")
        )
    )
    has_variance = (
        "min(signal_value) < max(signal_value) AND min(ret_excess) < max(ret_excess)"
    )
    pearson_expr = "try_divide(covar_pop(signal_value, ret_excess), stddev_pop(signal_value) * stddev_pop(ret_excess))"
    return (
        signals.filter("signal_value IS NOT NULL")
        .join(shifted_targets, ["permno", "month_end"])
        .groupBy("signal_name", "month_offset")
        .agg(
            F.expr("count(*) AS n_pairs"),
            F.expr(f"IF({has_variance}, {pearson_expr}, NULL) AS correlation"),
        )
    )

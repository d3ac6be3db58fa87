"""Firm characteristics: ingest the first vendor's files, extend them with signals, and rank-scale them."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from rankfold.concurrency import run_concurrently
from rankfold.functions.dates import (
    month_end_from_yyyymm,
    month_end_from_yyyymmdd,
    filter_date_range,
)
from rankfold.functions.names import split_columns_by_presence, quote_identifier
from rankfold.functions.numbers import parse_decimal_array
from rankfold.operators.cross_section import KEYS, rank_scale
from rankfold.operators.features import compute_coverage, get_element_names
from rankfold.operators.versions import keep_latest
from rankfold.plans import signals
from rankfold.settings import CHARACTERISTICS, SIGNAL_WINDOW, DateWindow
from rankfold.sources import DerivedSource, RawTables, Source
from rankfold.sources.csv_files import header_names, split_by_header
from rankfold.storage import StoredTable, Workspace

log = logging.getLogger(__name__)

# SQL templates for characteristics derived from a signal; all others are copied unchanged.
_DERIVED_EXPRESSIONS = {"absacc": "abs({0})", "betasq": "{0} * {0}"}
_NON_CHARACTERISTIC_COLUMNS = {*KEYS, "date", "yyyymm", "year", "sic2"}


def parse_lines(
    lines: DataFrame, characteristics: Sequence[str] = CHARACTERISTICS
) -> DataFrame:
    """Parse CSV data lines into typed columns, with a rejection ``reason`` for invalid lines.

    The period comes from the ``date`` field if the file has one, otherwise from ``yyyymm``. An unparseable
    number becomes null and does not reject the line. Only rejected lines retain their raw text.
    """
    numeric_cols = [*characteristics, "sic2"]
    typed_df = split_by_header(
        lines, ["permno", "date", "yyyymm", *numeric_cols]
    ).withColumns(
        {
            "permno": F.expr(
                r"IF(permno RLIKE r'\A[0-9]{1,18}\z', try_cast(permno AS bigint), NULL)"
            ),
            "month_end": F.expr(month_end_from_yyyymmdd("nvl(`date`, yyyymm || '01')")),
            "numbers": F.expr(
                parse_decimal_array(
                    f"array({', '.join(map(quote_identifier, numeric_cols))})"
                )
            ),
        }
    )
    reason_expr = """CASE WHEN shape_problem IS NOT NULL THEN shape_problem
                     WHEN permno IS NULL THEN 'bad stock id'
                     WHEN month_end IS NULL THEN 'bad period' END"""
    return typed_df.withColumn("reason", F.expr(reason_expr)).selectExpr(
        "file_id",
        "line_no",
        *KEYS,
        *(
            f"numbers[{i}] AS {quote_identifier(name)}"
            for i, name in enumerate(numeric_cols)
        ),
        "reason",
        "IF(reason IS NULL, NULL, line_text) AS line_text",
    )


def store_csv_delivery(
    lines: Source,
    workspace: Workspace,
    characteristics: Sequence[str] | None = CHARACTERISTICS,
) -> StoredTable:
    """Load numbered CSV lines into ``characteristics``, writing invalid ones to ``characteristics_rejected``.

    If ``characteristics`` is ``None``, the columns are inferred from the union of all file headers.
    """
    cache_key = {"lines": lines.stamp, "characteristics": characteristics}
    table = workspace.table("characteristics")
    rejected_table = workspace.table("characteristics_rejected")
    if table.was_made_by(cache_key) and rejected_table.was_made_by(cache_key):
        return table
    if characteristics is None:
        characteristics = [
            name
            for name in header_names(lines.read())
            if name not in _NON_CHARACTERISTIC_COLUMNS
        ]
    parsed_df = parse_lines(lines.read(), characteristics)
    valid_df = parsed_df.filter("reason IS NULL").drop("reason", "line_text")
    rejected_df = parsed_df.filter("reason IS NOT NULL").select(
        "file_id", "line_no", "line_text", "reason"
    )
    run_concurrently(
        workspace.spark,
        lambda: table.write(valid_df, recipe=cache_key),
        lambda: rejected_table.write(rejected_df, recipe=cache_key),
    )
    return table


def normalize_first_vendor(df: DataFrame) -> DataFrame:
    """Normalize the first vendor's rows to have the key columns ``permno``, ``month_end`` and ``yyyymm``.

    Accepts the vendor's typed table or a stored CSV delivery. CSV rows are deduplicated to the last line
    for each stock-month.
    """
    if "line_no" in df.columns:
        numbered_df = df.selectExpr(
            "* EXCEPT (file_id, line_no)", "struct(file_id, line_no) AS line"
        )
        return keep_latest(numbered_df, KEYS, "line").selectExpr(
            "* EXCEPT (line)", f"{_yyyymm_sql('month_end')} AS yyyymm"
        )
    return df.selectExpr(
        "permno", f"{month_end_from_yyyymm('yyyymm')} AS month_end", "* EXCEPT (permno)"
    )


def first_vendor_source(raw: RawTables) -> Source:
    return DerivedSource(
        lambda: normalize_first_vendor(raw.characteristics.read()),
        raw.characteristics.stamp,
    )


def _yyyymm_sql(date_expr: str) -> str:
    return f"year({date_expr}) * 100 + month({date_expr})"


def get_characteristic_columns(df: DataFrame) -> list[str]:
    """Return numeric column names in schema order, excluding keys, dates and the vendor's industry code."""
    numeric_cols = (
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    )
    return [name for name in numeric_cols if name not in _NON_CHARACTERISTIC_COLUMNS]


def select_characteristics(
    df: DataFrame, columns: Sequence[str] = CHARACTERISTICS
) -> tuple[DataFrame, list[str]]:
    """Select the keys and requested characteristics, and also return the names found. Missing ones are logged."""
    present_cols = split_columns_by_presence(df, columns)[0]
    return df.selectExpr(*KEYS, *map(quote_identifier, present_cols)), present_cols


def map_signals(
    pivoted_df: DataFrame,
    characteristics: Sequence[str],
    crosswalk: Mapping[str, str],
    missing_signals: Collection[str],
    lag_months: int = 0,
) -> DataFrame:
    """Map pivoted signals to the first vendor's schema.

    A characteristic defaults to 0 if its signal is unmapped or was never delivered. Signals apply to their
    own month unless ``lag_months`` shifts them later, which avoids look-ahead bias when a signal contains
    that month's return.
    """
    signal_indices = {
        name: i
        for i, name in enumerate(get_element_names(pivoted_df, "signals"))
        if name not in missing_signals
    }

    def build_characteristic_expr(name: str) -> str:
        index = signal_indices.get(crosswalk.get(name))
        return (
            "0D"
            if index is None
            else _DERIVED_EXPRESSIONS.get(name, "{0}").format(f"signals[{index}]")
        )

    return pivoted_df.selectExpr(
        "permno",
        (
            f"last_day(add_months(month_end, {lag_months})) AS month_end"
            if lag_months
            else "month_end"
        ),
        *(
            f"{build_characteristic_expr(name)} AS {quote_identifier(name)}"
            for name in characteristics
        ),
    )


def build_second_vendor(
    raw: RawTables,
    workspace: Workspace,
    window: DateWindow = SIGNAL_WINDOW,
    lag_months: int = 0,
) -> DataFrame:
    """Apply :func:`map_signals` to the merged signals, storing them first so a restarted run can reuse them.

    The window applies after the lag, so its first month uses signals dated before the window starts.
    """
    crosswalk = signals.read_crosswalk(raw)
    merged_table, missing_signals, first_vendor_df = run_concurrently(
        raw.spark,
        lambda: signals.store_merged_signals(
            raw, workspace, window.months_earlier(lag_months)
        ),
        lambda: signals.find_missing_signals(
            raw.signals.read(), signals.get_required_signals(crosswalk)
        ),
        lambda: normalize_first_vendor(raw.characteristics.read()),
    )
    return map_signals(
        merged_table.read(),
        get_characteristic_columns(first_vendor_df),
        crosswalk,
        missing_signals,
        lag_months,
    )


def splice_vendors(
    first_vendor_df: DataFrame,
    second_vendor_df: DataFrame,
    window: DateWindow = SIGNAL_WINDOW,
) -> DataFrame:
    """Union the first vendor's rows from before the signal window with the second vendor's rows."""
    history_df = first_vendor_df.filter(f"yyyymm < {window.start:%Y%m}")
    return history_df.unionByName(
        second_vendor_df.selectExpr("*", f"{_yyyymm_sql('month_end')} AS yyyymm"),
        allowMissingColumns=True,
    )


def spliced_source(raw: RawTables, workspace: Workspace) -> Source:
    """Return a source that combines both vendors' rows without copying the first vendor's table."""
    return DerivedSource(
        lambda: splice_vendors(
            normalize_first_vendor(raw.characteristics.read()),
            build_second_vendor(raw, workspace),
        ),
        raw.characteristics.stamp,
        raw.signals.stamp,
        raw.crosswalk.stamp,
    )


def read_spliced_keys(raw: RawTables) -> DataFrame:
    """Return the stock-month keys covered by either vendor, without reading any value columns."""
    pivoted_df = signals.pivot_signals(
        raw.signals.read(), signals.get_required_signals(signals.read_crosswalk(raw))
    )
    return splice_vendors(
        normalize_first_vendor(raw.characteristics.read()), pivoted_df.select(*KEYS)
    ).select(*KEYS)


def store_spliced(
    raw: RawTables,
    workspace: Workspace,
    window: DateWindow = SIGNAL_WINDOW,
    lag_months: int = 0,
) -> StoredTable:
    """Write ``characteristics_spliced`` and the second vendor's coverage report, ``splice_coverage``."""
    cache_key = {
        "base": raw.characteristics.stamp,
        "signals": raw.signals.stamp,
        "crosswalk": raw.crosswalk.stamp,
        "window": window,
        "lag_months": lag_months,
    }
    table = workspace.table("characteristics_spliced")
    coverage_table = workspace.table("splice_coverage")
    if table.was_made_by(cache_key) and coverage_table.was_made_by(cache_key):
        return table
    second_vendor_df = build_second_vendor(raw, workspace, window, lag_months)
    spliced_df = splice_vendors(
        normalize_first_vendor(raw.characteristics.read()), second_vendor_df, window
    ).withColumn("year", F.year("month_end"))
    run_concurrently(
        raw.spark,
        lambda: table.write(spliced_df, partition_by=["year"], recipe=cache_key),
        lambda: coverage_table.write(
            compute_coverage(
                second_vendor_df, get_characteristic_columns(second_vendor_df)
            ),
            recipe=cache_key,
        ),
    )
    log.info(
        "Spliced characteristics are in %s, and their coverage in %s",
        table.path,
        coverage_table.path,
    )
    return table


def resolve_characteristics_source(raw: RawTables, workspace: Workspace) -> Source:
    """Return the workspace's spliced table if it is complete, falling back to the first vendor's table."""
    spliced_table = workspace.table("characteristics_spliced")
    if spliced_table.is_complete():
        return spliced_table
    log.info(
        "No spliced table in %s; using the first vendor's characteristics",
        workspace.path,
    )
    return first_vendor_source(raw)


def store_scaled(
    source: Source,
    workspace: Workspace,
    window: DateWindow | None = None,
    columns: Sequence[str] = CHARACTERISTICS,
) -> StoredTable:
    """Write ``characteristics_scaled`` unless it is up to date for this input, window and column list."""

    def build_scaled() -> DataFrame:
        df = (
            source.read()
            if window is None
            else filter_date_range(source.read(), window)
        )
        return rank_scale(*select_characteristics(df, columns))

    cache_key = {
        "input": source.stamp,
        "window": window,
        "characteristics": list(columns),
    }
    return workspace.table("characteristics_scaled").write_unless_current(
        cache_key, build_scaled
    )

"""The model-ready panel: one row per stock and month, with its target and its features."""

from __future__ import annotations

import logging
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, timedelta
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rankfold.functions.dates import filter_date_range
from rankfold.functions.names import split_columns_by_presence, quote_identifier
from rankfold.operators.blocks import sort_by_keys
from rankfold.operators.cross_section import KEYS, rank_scale
from rankfold.operators.features import (
    INDUSTRY_SQL,
    MAX_INDUSTRIES,
    FeatureLayout,
    lag_macro_predictors,
    get_element_names,
    with_element_names,
)
from rankfold.operators.folds import Fold
from rankfold.operators.joins import collect_at_most, join_monthly
from rankfold.plans.characteristics import get_characteristic_columns
from rankfold.plans.market import build_macro_predictors, extract_risk_free_and_market
from rankfold.plans.returns import (
    extract_returns_from_raw,
    get_monthly_returns,
    with_excess_returns,
)
from rankfold.settings import (
    CHARACTERISTICS,
    MIN_STOCKS_PER_MONTH,
    MONTHS_PER_YEAR,
    STUDY_WINDOW,
    DateWindow,
)
from rankfold.sources import DerivedSource, RawTables, Source
from rankfold.storage import StoredTable, materialize

log = logging.getLogger(__name__)

TARGET_COLUMNS = (*KEYS, "ret", "me", "rf", "ret_excess")
# Increment whenever the stored panel format changes, so that existing panels are rebuilt.
_FORMAT_VERSION = 2


@dataclass(frozen=True)
class PanelOptions:
    """Panel build options. ``characteristics=None`` selects every numeric characteristic in the input."""

    window: DateWindow = STUDY_WINDOW
    characteristics: Sequence[str] | None = CHARACTERISTICS
    interactions: bool = True
    min_stocks: int = MIN_STOCKS_PER_MONTH


@dataclass(frozen=True)
class PanelInputs:
    """Sources for returns, unscaled characteristics, the risk-free rate and unlagged macro predictors."""

    returns: Source
    characteristics: Source
    risk_free: Source
    macro: Source | None = None

    @classmethod
    def from_raw(
        cls,
        raw: RawTables,
        characteristics: Source,
        options: PanelOptions = PanelOptions(),
    ) -> PanelInputs:
        """Derive inputs directly from the raw tables, for runs that do not need intermediate tables."""
        window = STUDY_WINDOW.including(options.window)
        return cls(
            DerivedSource(
                lambda: extract_returns_from_raw(raw, window),
                raw.prices.stamp,
                raw.listings.stamp,
            ),
            characteristics,
            DerivedSource(
                lambda: extract_risk_free_and_market(raw.factors.read(), window)[0],
                raw.factors.stamp,
            ),
            (
                DerivedSource(
                    lambda: build_macro_predictors(raw.macro.read(), window),
                    raw.macro.stamp,
                )
                if options.interactions
                else None
            ),
        )


@dataclass(frozen=True)
class Panel:
    """Narrow panel rows and the layout used to expand them into feature vectors.

    ``rows`` has :data:`TARGET_COLUMNS`, the layout's characteristics and macro series, ``industry``
    and ``year``. ``stamp`` identifies a stored panel. ``month_industries`` also includes months that
    were dropped for having too few stocks.
    """

    rows: DataFrame
    layout: FeatureLayout
    month_rows: Mapping[date, int]
    absent_characteristics: Sequence[str] = ()
    stamp: str | None = None
    month_industries: Mapping[date, Sequence[int]] = field(default_factory=dict)

    def wide(self) -> DataFrame:
        """Return :data:`TARGET_COLUMNS` and the named array ``features``, leaving missing values as null."""
        df = self.rows.selectExpr(
            *TARGET_COLUMNS, f"{self.layout.features()} AS features"
        )
        return with_element_names(df, "features", self.layout.names)

    def design_matrix(self, fold: Fold) -> DataFrame:
        """Return the fold's rows with their role, features ``x``, target ``y`` and weight ``w``, filling nulls."""
        df = self.layout.without_gaps(
            self.rows.filter(f"year <= {fold.test_year}")
        ).selectExpr(
            *KEYS,
            f"{fold.test_year} AS test_year",
            f"{fold.role()} AS fold_role",
            f"{self.layout.features()} AS x",
            "nvl(ret_excess, 0D) AS y",
            "nvl(me, 1D) AS w",
        )
        return with_element_names(df, "x", self.layout.names)


class PanelBuilder:
    """Joins returns to characteristics for the whole window, or only from ``first_day`` onward.

    The join first runs on the characteristics' keys alone and is materialized to temporary storage. It determines
    which months have enough stocks and which industries occur. Characteristic values are shuffled only once, for
    ranking. Month-level data, such as the risk-free rate, is joined after the last shuffle.
    """

    def __init__(
        self,
        inputs: PanelInputs,
        options: PanelOptions = PanelOptions(),
        first_day: date | None = None,
    ):
        window = DateWindow(first_day or options.window.start, options.window.end)
        returns_df = filter_date_range(
            inputs.returns.read(),
            DateWindow(window.start.replace(day=1), window.end),
            "trade_date",
        )
        targets_df = filter_date_range(
            get_monthly_returns(returns_df), window
        ).selectExpr(*KEYS, "ret", "me", f"{INDUSTRY_SQL} AS industry")
        characteristics_df = filter_date_range(inputs.characteristics.read(), window)
        requested_cols = (
            get_characteristic_columns(characteristics_df)
            if options.characteristics is None
            else options.characteristics
        )
        present_cols, self.absent = split_columns_by_presence(
            characteristics_df, requested_cols
        )
        self._described = characteristics_df.selectExpr(
            *KEYS, *map(quote_identifier, present_cols)
        )
        self._matched = materialize(
            characteristics_df.select(*KEYS).join(targets_df, list(KEYS))
        )
        self._risk_free = inputs.risk_free.read().dropDuplicates(["month_end"])
        self._macro = _load_lagged_macro(inputs, options)
        row_counts, self._month_industries = self._take_census(window)
        macro_cols = self._macro.columns[1:] if options.interactions else []
        self.layout = FeatureLayout(
            present_cols, macro_cols, _get_distinct_industries(self._month_industries)
        )
        self.month_rows = {
            month: n
            for month, n in row_counts.items()
            if n >= max(options.min_stocks, 1)
        }
        self._is_thick = ~F.col("month_end").isin(
            [month for month in row_counts if month not in self.month_rows]
        )

    def _take_census(
        self, window: DateWindow
    ) -> tuple[Counter[date], dict[date, list[int]]]:
        """Collect monthly row counts and distinct industries for rows with both characteristics and a return."""
        counts_df = self._matched.groupBy("month_end", "industry").count()
        max_rows = (
            (window.end.year - window.start.year + 1) * MONTHS_PER_YEAR * MAX_INDUSTRIES
        )
        row_counts = Counter()
        industries = defaultdict(set)
        for month, industry, n_matched in collect_at_most(
            counts_df, max_rows, "pairs of month and industry"
        ):
            row_counts[month] += n_matched
            industries[month].add(industry)
        return row_counts, {
            month: sorted(codes - {None}) for month, codes in industries.items()
        }

    def members(self) -> DataFrame:
        """Return the panel's rows without features, for callers that do not need ranking."""
        df = with_excess_returns(self._matched.filter(self._is_thick), self._risk_free)
        return df.selectExpr(*TARGET_COLUMNS, "industry", "year(month_end) AS year")

    def panel(self) -> Panel:
        """Build the panel lazily, with a few consecutive months in each partition.

        Ranks are computed over all stocks with characteristics, whether or not they are listed.
        """
        characteristics_df = self._described.filter(self._is_thick)
        ranked_df = rank_scale(
            characteristics_df, self.layout.characteristics, matched_with=self._matched
        )
        df = _with_macro(
            with_excess_returns(ranked_df, self._risk_free), self._macro, self.layout
        )
        return Panel(
            df,
            self.layout,
            self.month_rows,
            self.absent,
            month_industries=self._month_industries,
        )


def _load_lagged_macro(inputs: PanelInputs, options: PanelOptions) -> DataFrame | None:
    return (
        lag_macro_predictors(inputs.macro.read(), options.window)
        if options.interactions
        else None
    )


def _with_macro(
    df: DataFrame, macro_df: DataFrame | None, layout: FeatureLayout
) -> DataFrame:
    df = df if macro_df is None else join_monthly(df, macro_df)
    predictor_cols = map(quote_identifier, [*layout.characteristics, *layout.macro])
    return df.selectExpr(
        *TARGET_COLUMNS, *predictor_cols, "industry", "year(month_end) AS year"
    )


def _get_distinct_industries(
    month_industries: Mapping[date, Sequence[int]],
) -> list[int]:
    return sorted(set().union(*month_industries.values()))


def _build_cache_key(inputs: PanelInputs, options: PanelOptions) -> dict[str, Any]:
    fingerprints = {
        name: source.stamp
        for name, source in vars(inputs).items()
        if source is not None
    }
    return {"inputs": fingerprints, "options": options, "format": _FORMAT_VERSION}


def _build_metadata(panel: Panel) -> dict[str, Any]:
    return {
        "layout": panel.layout,
        "feature_names": panel.layout.names,
        "absent_characteristics": list(panel.absent_characteristics),
        "month_rows": {
            month.isoformat(): count
            for month, count in sorted(panel.month_rows.items())
        },
        "month_industries": {
            month.isoformat(): codes
            for month, codes in sorted(panel.month_industries.items())
        },
    }


def load_panel(table: StoredTable) -> Panel:
    """Load a stored panel using only the table's data and metadata."""
    metadata = table.notes
    month_rows, month_industries = (
        {date.fromisoformat(month): value for month, value in metadata[name].items()}
        for name in ("month_rows", "month_industries")
    )
    layout = FeatureLayout(**metadata["layout"])
    return Panel(
        table.read(),
        layout,
        month_rows,
        metadata["absent_characteristics"],
        table.stamp,
        month_industries,
    )


def store_panel(
    inputs: PanelInputs,
    table: StoredTable,
    options: PanelOptions = PanelOptions(),
    assume_append_only: bool = False,
) -> Panel:
    """Update the stored panel to match the inputs and options, incrementally where possible.

    The panel is reused if it is up to date, extended if it differs only by an earlier end date, and otherwise
    rebuilt. Set ``assume_append_only`` if the inputs have only gained later months, so that the panel can be
    extended even though their fingerprints have changed.
    """
    if table.was_made_by(_build_cache_key(inputs, options)):
        return load_panel(table)
    stored_end = _get_stored_end_date(table)
    if stored_end and options.window.start <= stored_end < options.window.end:
        expected_cache_key = _build_cache_key(
            inputs,
            replace(options, window=DateWindow(options.window.start, stored_end)),
        )
        if assume_append_only:
            expected_cache_key["inputs"] = table.recipe["inputs"]
        if table.was_made_by(expected_cache_key):
            return _extend_panel(inputs, table, options, stored_end)
    return _write_panel(
        PanelBuilder(inputs, options).panel(),
        table,
        _build_cache_key(inputs, options),
        rebalance=False,
    )


def store_panel_subset(
    inputs: PanelInputs, full_panel: Panel, table: StoredTable, options: PanelOptions
) -> Panel:
    """Write the same result as :func:`store_panel` by filtering an existing panel.

    ``full_panel`` must have the same inputs and options, with a window that covers the requested one.
    Ranks are computed per month, so they are reused. Only the macro lags and the industries depend on the window.
    """
    if table.was_made_by(_build_cache_key(inputs, options)):
        return load_panel(table)
    month_rows, month_industries = (
        {
            month: value
            for month, value in by_month.items()
            if options.window.start <= month <= options.window.end
        }
        for by_month in (full_panel.month_rows, full_panel.month_industries)
    )
    layout = replace(
        full_panel.layout, industries=_get_distinct_industries(month_industries)
    )
    df = _with_macro(
        filter_date_range(full_panel.rows, options.window).drop(*layout.macro),
        _load_lagged_macro(inputs, options),
        layout,
    )
    subset_panel = Panel(
        df,
        layout,
        month_rows,
        full_panel.absent_characteristics,
        month_industries=month_industries,
    )
    return _write_panel(subset_panel, table, _build_cache_key(inputs, options))


def _write_panel(
    panel: Panel,
    table: StoredTable,
    cache_key: Mapping[str, Any],
    rebalance: bool = True,
) -> Panel:
    sort_cols = ["month_end", "permno"]
    metadata = _build_metadata(panel)
    table.write(
        panel.rows,
        partition_by=["year"],
        sort_by=sort_cols,
        rebalance=rebalance,
        recipe=cache_key,
        notes=metadata,
    )
    return load_panel(table)


def _get_stored_end_date(table: StoredTable) -> date | None:
    if table.is_complete() and "options" in table.recipe:
        return date.fromisoformat(table.recipe["options"]["window"]["end"])
    return None


def _extend_panel(
    inputs: PanelInputs, table: StoredTable, options: PanelOptions, stored_end: date
) -> Panel:
    """Append new months. Earlier partitions stay valid because ranks are per month and indicators are not stored."""
    stored_panel = load_panel(table)
    new_panel = PanelBuilder(
        inputs, options, first_day=stored_end + timedelta(days=1)
    ).panel()
    df = new_panel.rows
    if any(month.year == stored_end.year for month in new_panel.month_rows):
        df = df.unionByName(stored_panel.rows.filter(f"year = {stored_end.year}"))
    combined_panel = replace(
        new_panel,
        layout=replace(
            new_panel.layout,
            industries=sorted(
                {*stored_panel.layout.industries, *new_panel.layout.industries}
            ),
        ),
        month_rows={**stored_panel.month_rows, **new_panel.month_rows},
        month_industries={
            **stored_panel.month_industries,
            **new_panel.month_industries,
        },
    )
    table.replace_partitions(
        df,
        rebalance=False,
        recipe=_build_cache_key(inputs, options),
        notes=_build_metadata(combined_panel),
    )
    return load_panel(table)


def report_size(panel: Panel) -> dict[str, int]:
    """Log and return the row, stock, month and feature counts."""
    counts = {
        "rows": sum(panel.month_rows.values()),
        "stocks": panel.rows.select("permno").distinct().count(),
        "months": len(panel.month_rows),
        "features": len(panel.layout.names),
    }
    log.info(
        "The panel has %s",
        ", ".join(f"{count:,} {unit}" for unit, count in counts.items()),
    )
    return counts


def export_features(
    df: DataFrame,
    layout: FeatureLayout,
    passthrough_cols: Sequence[str],
    table: StoredTable,
    cache_key: Mapping[str, Any],
) -> DataFrame:
    """Write ``passthrough_cols`` and expanded ``features``, for consumers that cannot expand features themselves.

    The table is partitioned by year. Rows are sorted by month and stock before expansion to avoid shuffling
    wide rows. A stored table without its feature names is treated as incomplete. Returns the rows read back
    from storage, with ``features`` as a named array.

    On disk, ``features`` is a struct with fields ``f1``, ``f2`` and so on. This lets Parquet encode each
    feature separately, so indicators, macro series and ranks take a few bits each instead of eight bytes.
    """
    if not (
        table.was_made_by(cache_key)
        and table.read().schema["features"].metadata.get("names") == layout.names
    ):
        struct_fields = ", ".join(
            f"{feature} AS f{i}" for i, feature in enumerate(layout.each_feature(), 1)
        )
        features_expr = (
            f"struct({struct_fields})" if struct_fields else layout.features()
        )
        sorted_df = sort_by_keys(df, df.count(), "year", "month_end", "permno")
        wide_df = sorted_df.selectExpr(
            *passthrough_cols, f"{features_expr} AS features", "year"
        )
        table.write(
            with_element_names(wide_df, "features", layout.names),
            partition_by=["year"],
            rebalance=False,
            recipe=cache_key,
        )
    return read_features(table)


def read_features(table: StoredTable) -> DataFrame:
    """Read a table written by :func:`export_features`, restoring the named array ``features`` from its schema."""
    df = table.read()
    features_type = df.schema["features"].dataType
    if not isinstance(features_type, StructType):
        return df
    features_array = F.expr(
        f"array({', '.join(f'features.{name}' for name in features_type.names)})"
    )
    return with_element_names(
        df.withColumn("features", features_array),
        "features",
        get_element_names(df, "features"),
    )

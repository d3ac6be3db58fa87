"""Define a panel's ordered feature list and derive the features from a few base columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfold.functions.dates import filter_date_range
from rankfold.functions.names import (
    string_array_literal,
    split_columns_by_presence,
    quote_identifier,
)
from rankfold.operators.folds import Fold, with_fold_roles
from rankfold.operators.joins import collect_at_most
from rankfold.operators.series import with_lagged_columns
from rankfold.settings import MACRO_SERIES, DateWindow

INDUSTRY_SQL = "int(floor(siccd / 100))"
MAX_INDUSTRIES = 1000


@dataclass(frozen=True)
class FeatureLayout:
    """Feature vector layout: characteristics, macro series, their interactions and industry indicators.

    Interactions and indicators make up 90% of the features but can be derived. Rows are therefore
    shuffled, stored and cached with only the columns listed here and ``industry``, and are expanded as
    late as possible: by :meth:`features` in a query, and by :meth:`expand` inside a model's tasks.
    """

    characteristics: Sequence[str] = ()
    macro: Sequence[str] = ()
    industries: Sequence[int] = ()

    @property
    def product_names(self) -> list[str]:
        return [
            f"{name}_x_{series}"
            for series in self.macro
            for name in self.characteristics
        ]

    @property
    def indicator_names(self) -> list[str]:
        return [f"sic2_{industry}" for industry in self.industries]

    @property
    def names(self) -> list[str]:
        return [
            *self.characteristics,
            *self.macro,
            *self.product_names,
            *self.indicator_names,
        ]

    def products(self) -> str:
        """Build SQL for the array of interaction terms. A null macro value makes its interactions null."""
        return _double_array_sql(self._each_product())

    def _each_product(self) -> list[str]:
        return [
            f"{quote_identifier(name)} * {quote_identifier(series)}"
            for series in self.macro
            for name in self.characteristics
        ]

    def indicators(self) -> str:
        """Build SQL for the one-hot encoded industry array. A null industry gives all zeros."""
        if not self.industries:
            return _double_array_sql([])
        return f"transform(array({', '.join(map(str, self.industries))}), level -> IF(industry = level, 1D, 0D))"

    def features(self) -> str:
        """Build SQL for the array of all features, in the order of :attr:`names`."""
        exprs = self.each_feature()
        # Aggregating an empty array is a no-op. Like any lambda, it stops Spark's codegen from fusing all the
        # expressions into one method, which would be too large for the JVM to compile.
        exprs[:1] = [
            f"aggregate({_double_array_sql([])}, {expr}, (kept, unused) -> kept)"
            for expr in exprs[:1]
        ]
        return _double_array_sql(exprs)

    def each_feature(self) -> list[str]:
        """Build a separate SQL expression for each element of :meth:`features`."""
        numeric_exprs = [
            *map(quote_identifier, [*self.characteristics, *self.macro]),
            *self._each_product(),
        ]
        return [f"double({x})" for x in numeric_exprs] + [
            f"IF(industry = {level}, 1D, 0D)" for level in self.industries
        ]

    def absolute_sum(self) -> str:
        """Build SQL for the features' L1 norm in rows with no missing values, factoring out the interactions."""
        arrays = (
            _double_array_sql(map(quote_identifier, self.characteristics)),
            _double_array_sql(map(quote_identifier, self.macro)),
            self.indicators(),
        )
        char_sum, macro_sum, indicator_sum = (
            f"aggregate({array}, 0D, (total, x) -> total + abs(x))" for array in arrays
        )
        return f"{char_sum} * (1 + {macro_sum}) + {macro_sum} + {indicator_sum}"

    def without_gaps(self, df: DataFrame) -> DataFrame:
        """Fill missing characteristics and macro values with 0, matching the model inputs."""
        return df.fillna(
            0.0,
            [quote_identifier(name) for name in (*self.characteristics, *self.macro)],
        )

    def inputs(self) -> str:
        """Build SQL for the compact, null-free input array for :meth:`expand`."""
        exprs = [
            f"nvl({quote_identifier(name)}, 0D)"
            for name in (*self.characteristics, *self.macro)
        ]
        return _double_array_sql(
            [
                *exprs,
                "nvl(double(industry), double('NaN'))" if self.industries else "0D",
            ]
        )

    def expand(self, inputs: np.ndarray) -> np.ndarray:
        """Expand a matrix of :meth:`inputs`, with one column per sample, into the full feature matrix."""
        n_characteristics = len(self.characteristics)
        n_rows = inputs.shape[1]
        n_base = n_characteristics + len(self.macro)
        n_numeric = n_base + n_characteristics * len(self.macro)
        expanded = np.empty((n_numeric + len(self.industries), n_rows), inputs.dtype)
        expanded[:n_base] = inputs[:n_base]
        interactions = expanded[n_base:n_numeric].reshape(
            len(self.macro), n_characteristics, n_rows
        )
        np.multiply(
            expanded[n_characteristics:n_base, None],
            expanded[:n_characteristics],
            out=interactions,
        )
        expanded[n_numeric:] = (
            np.array(self.industries, inputs.dtype)[:, None] == inputs[-1]
        )
        return expanded


def _double_array_sql(exprs: Iterable[str]) -> str:
    return f"CAST(array({', '.join(exprs)}) AS array<double>)"


def compute_fold_scalers(
    df: DataFrame, layout: FeatureLayout, folds: Sequence[Fold]
) -> DataFrame:
    """Compute the training mean (``center``) and standard deviation (``divisor``) per fold and feature ``place``.

    Constant features get a divisor of 1. Rows are aggregated once, before feature expansion, and only
    yearly summary statistics are merged for each fold.
    """
    train_df = df.filter(
        f"year <= {max((fold.last_train_year for fold in folds), default=0)}"
    )
    yearly_stats = with_fold_roles(
        _compute_yearly_stats(layout.without_gaps(train_df), layout), folds
    ).filter("fold_role = 'train'")
    return _pool_stats(yearly_stats, "test_year").selectExpr(
        "test_year",
        "place",
        "n AS n_train",
        "lowest = highest AS is_constant",
        "IF(lowest = highest, lowest, mean) + 0D AS center",
        "IF(lowest = highest OR variance = 0, 1D, sqrt(variance)) AS divisor",
    )


def _compute_yearly_stats(df: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Compute ``n``, ``mean``, ``variance``, ``lowest`` and ``highest`` per ``year`` and feature ``place``.

    Among rows with the same macro values and industry, every feature is a constant ``factor`` times either a
    characteristic or 1. All feature statistics can therefore be derived from the characteristics' group statistics.
    """
    char_exprs = [
        f"double({quote_identifier(name)})" for name in layout.characteristics
    ]
    macro_cols = list(map(quote_identifier, layout.macro))
    agg_funcs = ("avg", "var_pop", "min", "max")
    group_stats = df.groupBy(
        "year", *macro_cols, *(["industry"] if layout.industries else [])
    ).agg(
        F.expr("count(*) AS _n"),
        *(
            F.expr(
                f"{_double_array_sql(f'{func}({x})' for x in char_exprs)} AS _{func}"
            )
            for func in agg_funcs
        ),
    )
    char_indices = list(range(len(char_exprs)))
    factors_sql = _double_array_sql(
        ["1D"] * len(char_exprs)
        + macro_cols
        + [x for x in macro_cols for _ in char_exprs]
    )
    source_indices = (
        char_indices
        + [-1] * len(macro_cols)
        + char_indices * len(macro_cols)
        + [-1] * len(layout.industries)
    )
    source_sql = f"get(CAST(array({', '.join(map(str, source_indices))}) AS array<int>), place) AS source"
    mean_sql, min_sql, max_sql = (
        f"factor * nvl(get(_{func}, source), 1D)" for func in ("avg", "min", "max")
    )
    feature_stats = (
        group_stats.selectExpr(
            "*",
            f"posexplode_outer(concat({factors_sql}, {layout.indicators()})) AS (place, factor)",
        )
        .filter("place IS NOT NULL")
        .selectExpr("*", source_sql)
        .selectExpr(
            "year",
            "place",
            "_n AS n",
            f"{mean_sql} AS mean",
            "factor * factor * nvl(get(_var_pop, source), 0D) AS variance",
            f"least({min_sql}, {max_sql}) AS lowest",
            f"greatest({min_sql}, {max_sql}) AS highest",
        )
    )
    return _pool_stats(feature_stats, "year")


def _pool_stats(stats_df: DataFrame, key: str) -> DataFrame:
    """Combine group statistics into pooled statistics per ``key`` and ``place``."""
    feature_window = f"OVER (PARTITION BY {key}, place)"
    return (
        stats_df.selectExpr(
            "*",
            f"sum(n * mean) {feature_window} / sum(n) {feature_window} AS pooled_mean",
        )
        .groupBy(key, "place")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("min(pooled_mean) AS mean"),
            F.expr(
                "sum(n * (variance + pow(mean - pooled_mean, 2))) / sum(n) AS variance"
            ),
            F.expr("min(lowest) AS lowest"),
            F.expr("max(highest) AS highest"),
        )
    )


def standardize_sql(
    features_sql: str, centers: Iterable[float], divisors: Iterable[float]
) -> str:
    """Build SQL that standardizes each array element as ``(value - center) / divisor``."""
    centers_sql, divisors_sql = (
        _double_array_sql(f"{float(value)!r}D" for value in values)
        for values in (centers, divisors)
    )
    return f"transform({features_sql}, (value, i) -> (value - {centers_sql}[i]) / {divisors_sql}[i])"


def with_element_names(df: DataFrame, column: str, names: Sequence[str]) -> DataFrame:
    """Store an array column's element names in its metadata, which is persisted with the table."""
    return df.withMetadata(column, {"names": list(names)})


def get_element_names(df: DataFrame, column: str) -> list[str]:
    """Return the element names stored by :func:`with_element_names`."""
    metadata = df.schema[column].metadata
    if "names" not in metadata:
        raise ValueError(f"Column {column} is incomplete: it has no entry names")
    return metadata["names"]


def lag_macro_predictors(
    macro_df: DataFrame, window: DateWindow, series: Sequence[str] = MACRO_SERIES
) -> DataFrame:
    """Return each series as ``macro_<series>``, lagged one row within the date window to avoid look-ahead bias.

    The macro table is a single time series with at most twelve rows per year, so it is sorted in one partition.
    """
    aliases = {
        name: f"macro_{name}" for name in split_columns_by_presence(macro_df, series)[0]
    }
    return with_lagged_columns(filter_date_range(macro_df, window), aliases).select(
        "month_end", *aliases.values()
    )


def get_industry_levels(df: DataFrame) -> list[int]:
    """Return the distinct non-null values of ``industry`` in ascending order."""
    industries_df = df.select("industry").dropna().distinct()
    return sorted(
        row.industry
        for row in collect_at_most(industries_df, MAX_INDUSTRIES, "industries")
    )


def compute_coverage(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the count and percentage of non-null, non-zero values per group and column."""
    counts_sql = ", ".join(
        f"count_if({quote_identifier(name)} != 0)" for name in columns
    )
    return (
        df.groupBy(*keys)
        .agg(F.expr("count(*) AS n_rows"), F.expr(f"array({counts_sql}) AS counts"))
        .withColumn("names", string_array_literal(columns))
        .selectExpr("*", "inline(arrays_zip(names, counts)) AS (feature, n_covered)")
        .selectExpr(
            *keys,
            "feature",
            "n_rows",
            "n_covered",
            "try_divide(100 * n_covered, n_rows) AS coverage_pct",
        )
    )


def profile_array_elements(df: DataFrame, column: str) -> DataFrame:
    """Compute non-null and null counts, min, max and mean absolute value for each named element of an array column."""
    return (
        df.selectExpr(f"posexplode({column}) AS (place, value)")
        .groupBy("place")
        .agg(
            F.expr("count(value) AS n_values"),
            F.expr("count(*) - count(value) AS n_nulls"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
            F.expr("avg(abs(value)) AS mean_abs"),
        )
        .withColumn("names", string_array_literal(get_element_names(df, column)))
        .selectExpr(
            "place + 1 AS feature_no",
            "names[place] AS feature",
            "* EXCEPT (place, names)",
        )
    )

"""DuckDB reference SQL for :mod:`rankfold.queries.panel`."""

from rankfold.queries.common_sql import IN_STUDY_WINDOW, format_per_characteristic
from rankfold.queries.prices_sql import (
    EXCESS_RETURNS,
    IS_ELIGIBLE,
    LISTING_IS_VALID,
    RETURNS_EXTRACT,
)
from rankfold.queries.scaling_sql import (
    FIRST_VENDOR,
    LAGGED_MACRO,
    INTERACTION_TERMS,
    scale_characteristics_sql,
)
from rankfold.queries.signals_sql import SPLICE_SOURCES
from rankfold.settings import MACRO_SERIES

_TARGET_COLUMNS = "permno, month_end, ret, me, rf, ret_excess"
_CHARACTERISTIC_COLUMNS = format_per_characteristic("{c}")
_MACRO_COLUMNS = ", ".join(f"macro_{name}" for name in MACRO_SERIES)
_NUMERIC_FEATURE_NAMES = ", ".join(
    [
        format_per_characteristic("'{c}'"),
        *(f"'macro_{name}'" for name in MACRO_SERIES),
        *(
            format_per_characteristic(f"'{{c}}_x_macro_{name}'")
            for name in MACRO_SERIES
        ),
    ]
)


def _matched(characteristics_sql: str) -> str:
    """Build SQL that joins excess returns to characteristics, keeping months with at least five stocks.

    Adds the ``industry`` code, all distinct codes as ``levels``, and the one-hot encoding ``industries``.
    """
    return f"""
    WITH matched AS (
        SELECT *, floor(siccd / 100)::INT AS industry
        FROM ({EXCESS_RETURNS}) JOIN ({characteristics_sql}) USING (permno, month_end) WHERE month_end {IN_STUDY_WINDOW}),
    seen AS (
        SELECT coalesce(list(DISTINCT industry ORDER BY industry) FILTER (industry IS NOT NULL), []) AS levels
        FROM matched)
    SELECT *, [coalesce(level = industry, false)::DOUBLE FOR level IN levels] AS industries
    FROM (SELECT *, (SELECT levels FROM seen) AS levels FROM matched
          QUALIFY count(*) OVER (PARTITION BY month_end) >= 5)
    """


_NARROW_PANEL = f"SELECT * FROM ({_matched(scale_characteristics_sql(SPLICE_SOURCES))}) LEFT JOIN ({LAGGED_MACRO}) USING (month_end)"

_FEATURE_NAMES = f"""
SELECT generate_subscripts(all_names, 1)::INT AS feature_no, unnest(all_names) AS feature
FROM (SELECT DISTINCT [{_NUMERIC_FEATURE_NAMES}] || ['sic2_' || level FOR level IN levels] AS all_names
      FROM (SELECT DISTINCT levels FROM ({_matched(SPLICE_SOURCES)})))
"""

BUILD_PANEL = f"SELECT {_TARGET_COLUMNS}, [{_CHARACTERISTIC_COLUMNS}, {_MACRO_COLUMNS}, {INTERACTION_TERMS}] || industries AS features FROM ({_NARROW_PANEL})"

BUILD_PANEL_BASE = f"SELECT {_TARGET_COLUMNS}, {_CHARACTERISTIC_COLUMNS}, industries FROM ({_matched(scale_characteristics_sql(FIRST_VENDOR))})"

UNIVERSE_ATTRITION = f"""
WITH quotes AS (SELECT DISTINCT permno, trade_date FROM monthly_prices),
steps AS (
    SELECT 1 AS step, trade_date AS dated FROM monthly_prices
    UNION ALL SELECT 2, trade_date FROM quotes
    UNION ALL SELECT 3, trade_date FROM quotes p SEMI JOIN listing_history l ON {LISTING_IS_VALID}
    UNION ALL SELECT 4, trade_date FROM quotes p SEMI JOIN listing_history l ON {LISTING_IS_VALID} AND {IS_ELIGIBLE}
    UNION ALL SELECT 5, trade_date FROM ({RETURNS_EXTRACT})
    UNION ALL SELECT 6, month_end FROM ({EXCESS_RETURNS})
    UNION ALL SELECT 7, month_end FROM ({EXCESS_RETURNS}) JOIN ({SPLICE_SOURCES}) USING (permno, month_end))
SELECT year(dated)::INT AS trade_year, count(*) FILTER (step = 1) AS n_delivered,
       count(*) FILTER (step = 2) AS n_quotes, count(*) FILTER (step = 3) AS n_listed,
       count(*) FILTER (step = 4) AS n_eligible, count(*) FILTER (step = 5) AS n_extracted,
       count(*) FILTER (step = 6) AS n_clean, count(*) FILTER (step = 7) AS n_matched
FROM steps GROUP BY ALL
"""

RETURNS_WITH_CHARACTERISTICS = f"""
SELECT {_TARGET_COLUMNS}, {_CHARACTERISTIC_COLUMNS} FROM ({EXCESS_RETURNS}) JOIN ({SPLICE_SOURCES}) USING (permno, month_end)
"""

PANEL_MEMBERS = f"SELECT {_TARGET_COLUMNS} FROM ({_matched(SPLICE_SOURCES)})"

ORDERED_PANEL = f"SELECT {_TARGET_COLUMNS}, {_CHARACTERISTIC_COLUMNS}, {_MACRO_COLUMNS}, industry FROM ({_NARROW_PANEL}) ORDER BY month_end, permno"

_EXPLODED_FEATURES = f"""
SELECT permno, month_end, generate_subscripts(features, 1)::INT AS feature_no, unnest(features) AS v
FROM ({BUILD_PANEL})
"""

PANEL_STORE = f"""
SELECT * FROM ({_FEATURE_NAMES}) JOIN (
    SELECT feature_no, count(v) AS n_values, count(*) FILTER (v IS NULL) AS n_nulls,
           min(v) AS min_value, max(v) AS max_value, favg(abs(v)) AS mean_abs
    FROM ({_EXPLODED_FEATURES}) GROUP BY feature_no) USING (feature_no)
"""

PANEL_EXTEND = f"""
SELECT year(month_end)::INT AS panel_year, year(month_end) > 2016 AS added, count(*) FILTER (feature_no = 1) AS n_rows,
       count(DISTINCT permno) AS n_stocks, count(DISTINCT month_end) AS n_months, max(feature_no) AS n_features,
       count(*) FILTER (v IS NULL) AS n_null_entries, fsum(abs(v)) AS sum_abs_features
FROM ({_EXPLODED_FEATURES}) GROUP BY ALL
"""

_YEAR_ROLES = f"""
WITH years AS (SELECT year(month_end)::INT AS row_year, count(*) AS n FROM ({PANEL_MEMBERS}) GROUP BY ALL)
SELECT t.row_year AS test_year, y.row_year,
       CASE WHEN y.row_year = t.row_year THEN 'test' WHEN y.row_year >= t.row_year - 2 THEN 'validation'
            ELSE 'train' END AS fold_role
FROM years t JOIN years y ON y.row_year <= t.row_year
WHERE t.row_year >= (SELECT min(row_year) + 7 FROM years)
QUALIFY sum(y.n) FILTER (y.row_year <= t.row_year - 3) OVER (PARTITION BY t.row_year) >= 12
"""
_LATEST_ROLES = (
    f"SELECT * FROM ({_YEAR_ROLES}) QUALIFY test_year = max(test_year) OVER ()"
)

WALK_FORWARD_SPLITS = f"""
SELECT test_year, permno, month_end, fold_role FROM ({PANEL_MEMBERS}) JOIN ({_YEAR_ROLES}) ON year(month_end) = row_year
"""

PANEL_SUMMARY = f"""
WITH members AS ({PANEL_MEMBERS})
SELECT test_year, fold_role, count(*) AS n_rows, count(DISTINCT permno) AS n_stocks,
       count(DISTINCT month_end) AS n_months, min(month_end) AS first_month, max(month_end) AS last_month,
       count(*) FILTER (ret_excess IS NULL) AS n_missing_targets,
       (SELECT count(*)::INT FROM ({_FEATURE_NAMES})) AS n_features
FROM (SELECT test_year, fold_role, members.* FROM members JOIN ({_YEAR_ROLES}) ON year(month_end) = row_year
      UNION ALL SELECT 0, 'all', * FROM members)
GROUP BY test_year, fold_role
"""

DESIGN_MATRIX = f"""
SELECT permno, month_end, test_year, fold_role, [coalesce(v, 0) FOR v IN features] AS x,
       coalesce(ret_excess, 0) AS y, me AS w
FROM ({BUILD_PANEL}) JOIN ({_LATEST_ROLES}) ON year(month_end) = row_year
"""


def _scalers_sql(fold_roles_sql: str) -> str:
    return f"""
    SELECT test_year, feature_no, count(*) AS n_train, favg(x) AS center,
           CASE WHEN min(x) = max(x) THEN 1 ELSE stddev_pop(x) END AS divisor, min(x) = max(x) AS is_constant
    FROM (SELECT *, coalesce(v, 0) AS x FROM ({_EXPLODED_FEATURES})) JOIN ({fold_roles_sql}) ON year(month_end) = row_year
    WHERE fold_role = 'train' GROUP BY test_year, feature_no
    """


FOLD_SCALERS = f"""
SELECT test_year, feature, n_train, center, divisor, is_constant
FROM ({_scalers_sql(_YEAR_ROLES)}) JOIN ({_FEATURE_NAMES}) USING (feature_no)
"""

STANDARDIZE = f"""
SELECT permno, month_end, fold_role, [(v - centers[i]) / divisors[i] FOR v, i IN x] AS z
FROM ({DESIGN_MATRIX}) JOIN (
    SELECT test_year, list(center ORDER BY feature_no) AS centers, list(divisor ORDER BY feature_no) AS divisors
    FROM ({_scalers_sql(_LATEST_ROLES)}) GROUP BY test_year) USING (test_year)
"""

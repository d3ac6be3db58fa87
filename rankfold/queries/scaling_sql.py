"""DuckDB SQL equivalents of the queries in :mod:`rankfold.queries.scaling`."""

from rankfold.queries.common_sql import (
    IN_STUDY_WINDOW,
    MONTH_END,
    format_per_characteristic,
    nan_to_null_columns,
)
from rankfold.queries.ingest_sql import MACRO_INGEST
from rankfold.settings import CHARACTERISTICS, MACRO_SERIES

FIRST_VENDOR = f"""
SELECT permno, {MONTH_END} AS month_end, {nan_to_null_columns(*CHARACTERISTICS)}, sic2 FROM stock_characteristics
"""

_CROSS_SECTION = "PARTITION BY month_end, feature"


def _unpivot_sql(wide_sql: str) -> str:
    return f"""
    SELECT permno, month_end, feature, v
    FROM ({wide_sql}) UNPIVOT INCLUDE NULLS (v FOR feature IN ({format_per_characteristic("{c}")}))
    """


def _pivot_sql(unpivoted_sql: str) -> str:
    return f"""
    SELECT permno, month_end, {format_per_characteristic("max(v) FILTER (feature = '{c}') AS {c}")}
    FROM ({unpivoted_sql}) GROUP BY permno, month_end
    """


def _winsorize_sql(unpivoted_sql: str) -> str:
    def percentile_sql(percent: int) -> str:
        low, high = (
            f"ordered[1 + ((n - 1) * {percent} + {offset}) // 100]"
            for offset in (0, 99)
        )
        return f"{low} + ((n - 1) * {percent} % 100) / 100 * ({high} - {low})"

    return f"""
    WITH cells AS ({unpivoted_sql}),
    bounds AS (
        SELECT month_end, feature, {percentile_sql(1)} AS lowest, {percentile_sql(99)} AS highest
        FROM (SELECT month_end, feature, count(*) AS n, list_sort(list(v)) AS ordered
              FROM cells WHERE v IS NOT NULL GROUP BY month_end, feature))
    SELECT permno, month_end, feature, CASE WHEN v < lowest THEN lowest WHEN v > highest THEN highest ELSE v END AS v
    FROM cells LEFT JOIN bounds USING (month_end, feature)
    """


def _rank_scale_sql(unpivoted_sql: str) -> str:
    return f"""
    SELECT permno, month_end, feature, CASE WHEN v IS NULL OR n = 1 THEN v ELSE 2 * (r - 1) / (n - 1) - 1 END AS v
    FROM (SELECT *, count(v) OVER ({_CROSS_SECTION}) AS n, (rank() OVER ranked + count(*) OVER ranked) / 2 AS r
          FROM ({_winsorize_sql(unpivoted_sql)}) WINDOW ranked AS ({_CROSS_SECTION} ORDER BY v NULLS LAST))
    """


def _median_impute_sql(unpivoted_sql: str) -> str:
    return f"SELECT * REPLACE (coalesce(v, median(v) OVER ({_CROSS_SECTION}), 0) AS v) FROM ({unpivoted_sql})"


def scale_characteristics_sql(wide_sql: str) -> str:
    return _pivot_sql(_median_impute_sql(_rank_scale_sql(_unpivot_sql(wide_sql))))


_LAGS = ", ".join(
    f"lag({name}) OVER (ORDER BY month_end) AS macro_{name}" for name in MACRO_SERIES
)
LAGGED_MACRO = (
    f"SELECT month_end, {_LAGS} FROM ({MACRO_INGEST}) WHERE month_end {IN_STUDY_WINDOW}"
)
INTERACTION_TERMS = ", ".join(
    format_per_characteristic(f"{{c}} * macro_{name}") for name in MACRO_SERIES
)

SELECT_FEATURES = f"SELECT * EXCLUDE (sic2) FROM ({FIRST_VENDOR})"
WINSORIZE = _pivot_sql(_winsorize_sql(_unpivot_sql(FIRST_VENDOR)))
RANK_SCALE = _pivot_sql(_rank_scale_sql(_unpivot_sql(FIRST_VENDOR)))
MEDIAN_IMPUTE = _pivot_sql(_median_impute_sql(_unpivot_sql(FIRST_VENDOR)))
SCALE_CHARACTERISTICS = scale_characteristics_sql(FIRST_VENDOR)

ATTACH_MACRO = f"""
SELECT * FROM (SELECT permno, month_end FROM ({FIRST_VENDOR}) WHERE month_end {IN_STUDY_WINDOW})
LEFT JOIN ({LAGGED_MACRO}) USING (month_end)
"""

INTERACTION_FEATURES = f"""
SELECT permno, month_end, [{INTERACTION_TERMS}] AS products
FROM ({ATTACH_MACRO}) JOIN ({SCALE_CHARACTERISTICS}) USING (permno, month_end)
"""

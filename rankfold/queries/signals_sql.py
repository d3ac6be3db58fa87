"""DuckDB SQL equivalents of the queries in :mod:`rankfold.queries.signals`."""

from rankfold.queries.common_sql import (
    MONTH_END,
    parse_decimal,
    format_per_characteristic,
)
from rankfold.queries.prices_sql import EXCESS_RETURNS
from rankfold.queries.scaling_sql import FIRST_VENDOR

_TYPED_SIGNALS = f"""
SELECT signal_name, permno, {MONTH_END} AS month_end, {parse_decimal("raw_value")} AS signal_value
FROM signal_values WHERE yyyymm BETWEEN 201701 AND 202412 AND yyyymm % 100 BETWEEN 1 AND 12
QUALIFY row_number() OVER (PARTITION BY signal_name, permno, yyyymm ORDER BY record_id DESC) = 1
"""

SIGNAL_INGEST = (
    f"SELECT * FROM ({_TYPED_SIGNALS}) SEMI JOIN signal_crosswalk USING (signal_name)"
)

SIGNAL_READABILITY = f"""
SELECT signal_name, count(*) AS n_deliveries, count(*) FILTER (raw_value IS NULL) AS n_null,
       count(raw_value) FILTER (number IS NULL) AS n_unreadable, min(number) AS min_value, max(number) AS max_value
FROM (SELECT *, {parse_decimal("raw_value")} AS number FROM signal_values) GROUP BY ALL
"""

_SIGNALS_BY_NAME = f"""
SELECT permno, month_end, map_from_entries(list((signal_name, signal_value))) AS by_name,
       count(signal_value)::INT AS n_observed
FROM ({SIGNAL_INGEST}) GROUP BY permno, month_end
"""

MERGE_SIGNALS = f"""
SELECT permno, month_end, [by_name[signal] FOR signal IN needed] AS signals, n_observed
FROM (SELECT *, (SELECT list(DISTINCT signal_name ORDER BY signal_name) FROM signal_crosswalk) AS needed
      FROM ({_SIGNALS_BY_NAME}))
"""

_MAPPED_COLUMN_TEMPLATE = "CASE WHEN signal_of['{c}'] IS NULL THEN 0 ELSE by_name[signal_of['{c}']] END AS {c}"

MAPPED_SIGNALS = f"""
WITH delivered AS (
    SELECT map_from_entries(list((feature, signal_name))) AS signal_of
    FROM signal_crosswalk SEMI JOIN signal_values USING (signal_name))
SELECT * REPLACE (abs(absacc) AS absacc, betasq * betasq AS betasq)
FROM (SELECT permno, month_end, {format_per_characteristic(_MAPPED_COLUMN_TEMPLATE)}
      FROM (SELECT *, (SELECT signal_of FROM delivered) AS signal_of FROM ({_SIGNALS_BY_NAME})))
"""

SPLICE_SOURCES = f"""
SELECT * FROM ({FIRST_VENDOR}) WHERE year(month_end) <= 2016
UNION ALL SELECT *, NULL::INT FROM ({MAPPED_SIGNALS})
"""

FEATURE_COVERAGE = f"""
SELECT CASE WHEN year(month_end) <= 2016 THEN 'base' ELSE 'signals' END AS source_name, feature,
       count(*) AS n_rows, count(*) FILTER (v != 0) AS n_covered, 100 * n_covered / n_rows AS coverage_pct
FROM ({SPLICE_SOURCES}) UNPIVOT INCLUDE NULLS (v FOR feature IN ({format_per_characteristic("{c}")}))
GROUP BY source_name, feature
"""

SIGNAL_LOOKAHEAD_CHECK = f"""
SELECT signal_name, date_diff('month', s.month_end, r.month_end)::INT AS month_offset, count(*) AS n_pairs,
       CASE WHEN count(DISTINCT signal_value) > 1 AND count(DISTINCT ret_excess) > 1
            THEN corr(signal_value, ret_excess) END AS correlation
FROM ({_TYPED_SIGNALS}) s JOIN ({EXCESS_RETURNS}) r
  ON s.permno = r.permno AND date_diff('month', s.month_end, r.month_end) IN (0, 1)
WHERE signal_value IS NOT NULL AND ret_excess IS NOT NULL
GROUP BY signal_name, month_offset
"""

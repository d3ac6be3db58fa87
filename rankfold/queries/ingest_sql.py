"""DuckDB reference SQL for :mod:`rankfold.queries.ingest`."""

from rankfold.queries.common_sql import (
    FACTORS,
    parse_decimal,
    format_per_characteristic,
    nan_to_null,
    nan_to_null_columns,
)
from rankfold.queries.prices_sql import RETURNS_EXTRACT


def _field_sql(name: str) -> str:
    return f"fields[list_position(header, '{name}')]"


_SPLIT_LINES = f"""
SELECT *, {_field_sql("permno")} AS permno_text, {_field_sql("date")} AS date_text, {_field_sql("yyyymm")} AS yyyymm_text,
       CASE WHEN header IS NULL THEN 'file has no header'
            WHEN fields IS NULL OR fields = [''] THEN 'empty line'
            WHEN len(fields) != len(header) THEN 'wrong number of fields' END AS shape_problem
FROM (SELECT d.file_id, d.line_no, [trim(field, ' ') FOR field IN string_split(d.line_text, ',')] AS fields,
             [lower(trim(field, ' ')) FOR field IN string_split(h.line_text, ',')] AS header
      FROM characteristic_lines d LEFT JOIN characteristic_lines h ON d.file_id = h.file_id AND h.line_no = 1
      WHERE d.line_no > 1)
"""

_VALIDATED_LINES = f"""
SELECT *, CASE WHEN list_contains(header, 'date') THEN date_text ELSE yyyymm_text || '01' END AS day_text,
       CASE WHEN regexp_full_match(day_text, '[0-9]{{8}}') AND day_text >= '0001'
            THEN last_day(try_strptime(day_text, '%Y%m%d')::DATE) END AS month_end,
       CASE WHEN shape_problem IS NOT NULL THEN shape_problem
            WHEN NOT regexp_full_match(coalesce(permno_text, ''), '[0-9]{{1,18}}') THEN 'bad stock id'
            WHEN month_end IS NULL THEN 'bad period' END AS reason
FROM ({_SPLIT_LINES})
"""

CSV_LINES_INGEST = f"""
SELECT file_id, line_no, permno_text::BIGINT AS permno, month_end,
       {format_per_characteristic(parse_decimal(_field_sql("{c}")) + " AS {c}")}, {parse_decimal(_field_sql("sic2"))} AS sic2
FROM ({_VALIDATED_LINES}) WHERE reason IS NULL
"""

CSV_KEY_FIELDS = f"""
SELECT file_id, line_no, permno_text, date_text, yyyymm_text FROM ({_SPLIT_LINES}) WHERE shape_problem IS NULL
"""

CSV_PERIODS = f"""
SELECT file_id, line_no, CASE WHEN reason IS NULL THEN month_end END AS month_end, reason FROM ({_VALIDATED_LINES})
"""

MACRO_INGEST = f"""
SELECT last_day(month_start) AS month_end, {nan_to_null_columns("dp", "ep", "bm", "ntis", "tbl")},
       {nan_to_null("lty - macro_series.tbl")} AS tms, {nan_to_null("baa - aaa")} AS dfy, {nan_to_null_columns("svar")}
FROM macro_series WHERE year(month_start) BETWEEN 1960 AND 2025
"""

FACTOR_INGEST = (
    f"SELECT month_end, rf, market_ret FROM ({FACTORS}) WHERE year(month_end) >= 1971"
)

ACQUIRE_SOURCES = " UNION ALL ".join(
    f"""SELECT '{dataset}' AS dataset, count(*) AS n_rows, min({date_column}) AS first_date, max({date_column}) AS last_date,
               {reused} AS reused FROM ({source_sql})"""
    for dataset, source_sql, date_column, reused in [
        ("returns", RETURNS_EXTRACT, "trade_date", True),
        ("characteristics", CSV_LINES_INGEST, "month_end", True),
        ("macro", MACRO_INGEST, "month_end", False),
        ("risk_free", FACTOR_INGEST, "month_end", False),
        ("market", FACTOR_INGEST, "month_end", False),
    ]
)

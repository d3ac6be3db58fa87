"""DuckDB SQL equivalents of the queries in :mod:`rankfold.queries.prices`."""

from rankfold.queries.common_sql import (
    FACTORS,
    IN_STUDY_WINDOW,
    nan_to_null_columns,
    statistics_sql,
    three_factor_fits_sql,
    wealth_sql,
)

_PRICES = f"""
SELECT record_id, permno, trade_date, loaded_at, {nan_to_null_columns("ret", "retx", "prc", "shrout", "vol")}
FROM monthly_prices
"""
LISTING_IS_VALID = (
    "p.permno = l.permno AND p.trade_date BETWEEN l.namedt AND l.nameendt"
)
IS_ELIGIBLE = "exchcd = 1 AND shrcd IN (10, 11)"

_PRICES_WITH_MARKET_EQUITY = f"""
SELECT * REPLACE (abs(prc) AS prc), abs(prc) * shrout / 1000 AS me, CASE WHEN me > 0 THEN ln(me) END AS log_me
FROM ({_PRICES})
"""

LATEST_ELIGIBLE_VERSIONS = f"""
SELECT p.*, shrcd, exchcd, siccd FROM ({_PRICES_WITH_MARKET_EQUITY}) p JOIN listing_history l ON {LISTING_IS_VALID}
WHERE trade_date {IN_STUDY_WINDOW} AND {IS_ELIGIBLE} AND prc != 0
QUALIFY row_number() OVER (PARTITION BY p.permno, trade_date ORDER BY record_id DESC, namedt DESC) = 1
"""

RETURNS_EXTRACT = f"""
SELECT permno, trade_date, ret, retx, prc, shrout, me, vol, shrcd, exchcd, siccd, log_me FROM ({LATEST_ELIGIBLE_VERSIONS})
"""

STORED_RETURNS_BY_MONTH = f"""
SELECT permno, trade_date, last_day(trade_date) AS month_end, year(trade_date)::INT AS trade_year, ret, me
FROM ({RETURNS_EXTRACT})
"""

RETURNS_UPSERT = f"""
SELECT permno, trade_date, record_id, greatest(year(loaded_at), 2016)::INT AS batch_year, ret, prc, me, siccd
FROM ({LATEST_ELIGIBLE_VERSIONS})
"""

POINT_IN_TIME_JOIN = f"""
SELECT record_id, p.permno, trade_date, namedt, nameendt, shrcd, exchcd, siccd, comnam
FROM monthly_prices p JOIN listing_history l ON {LISTING_IS_VALID}
"""

UNIVERSE_FILTER = f"""
SELECT DISTINCT record_id, p.permno, trade_date, prc, namedt, shrcd, exchcd
FROM ({_PRICES}) p JOIN listing_history l ON {LISTING_IS_VALID} WHERE {IS_ELIGIBLE} AND prc != 0
"""

LATEST_PRICES = f"""
SELECT permno, trade_date, record_id, ret, retx, prc, shrout, vol,
       count(DISTINCT record_id) OVER quote AS n_versions, count(*) OVER quote AS n_deliveries
FROM ({_PRICES}) WINDOW quote AS (PARTITION BY permno, trade_date)
QUALIFY row_number() OVER (PARTITION BY permno, trade_date ORDER BY record_id DESC) = 1
"""

MARKET_EQUITY = f"SELECT record_id, permno, trade_date, prc, shrout, me, log_me FROM ({_PRICES_WITH_MARKET_EQUITY})"

PRICES_BY_MONTH = """
SELECT last_day(trade_date) AS month_end, year(trade_date)::INT AS trade_year, count(*) AS n_rows,
       count(*) FILTER (trade_date != last_day(trade_date)) AS n_rolled
FROM monthly_prices GROUP BY ALL
"""

_VALID_RETURNS = f"SELECT * FROM ({RETURNS_EXTRACT}) WHERE ret IS NOT NULL AND me > 0"

CLEAN_RETURNS = f"SELECT permno, trade_date, ret, me FROM ({_VALID_RETURNS})"

EXCESS_RETURNS = f"""
SELECT permno, last_day(trade_date) AS month_end, ret, me, siccd, rf, ret - rf AS ret_excess
FROM ({_VALID_RETURNS}) LEFT JOIN ({FACTORS}) f ON last_day(trade_date) = f.month_end
QUALIFY row_number() OVER (PARTITION BY permno, last_day(trade_date) ORDER BY trade_date DESC) = 1
"""

EARLY_PERIOD_RETURNS = f"SELECT permno, trade_date, ret, me FROM ({RETURNS_EXTRACT}) WHERE year(trade_date) <= 2016"

LAGGED_MARKET_EQUITY = f"""
SELECT permno, month_end, ret, me, lag(ret) OVER stock AS previous_ret, lag(me) OVER stock AS previous_me
FROM ({EXCESS_RETURNS}) WINDOW stock AS (PARTITION BY permno ORDER BY month_end)
"""

INDUSTRY_DUMMIES = f"""
WITH coded AS (SELECT permno, trade_date, floor(siccd / 100)::INT AS industry FROM ({RETURNS_EXTRACT})),
seen AS (SELECT coalesce(list(DISTINCT industry ORDER BY industry) FILTER (industry IS NOT NULL), []) AS levels
         FROM coded)
SELECT permno, trade_date, industry, [coalesce(level = industry, false)::DOUBLE FOR level IN levels] AS indicators
FROM (SELECT *, (SELECT levels FROM seen) AS levels FROM coded)
"""

_STOCK_SERIES = f"SELECT permno, month_end, ret_excess AS r FROM ({EXCESS_RETURNS})"

STOCK_PERFORMANCE = statistics_sql(_STOCK_SERIES, "permno")

STOCK_WEALTH_PATHS = f"""
SELECT permno, month_end, wealth, log_wealth, peak, drawdown_pct FROM ({wealth_sql(_STOCK_SERIES, "permno")})
"""

STOCK_ALPHAS = f"""
SELECT permno, n_months, alpha_pct, t_stat, beta_mkt, beta_smb, beta_hml
FROM ({three_factor_fits_sql(_STOCK_SERIES, "permno")})
"""

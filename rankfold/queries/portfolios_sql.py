"""DuckDB SQL equivalents of the queries in :mod:`rankfold.queries.portfolios`."""

from rankfold.queries.common_sql import (
    FACTORS,
    STATISTIC_COLUMNS,
    format_per_characteristic,
    nan_to_null_columns,
    statistics_sql,
    three_factor_fits_sql,
    three_factor_rows_sql,
    wealth_sql,
)
from rankfold.queries.prices_sql import EXCESS_RETURNS
from rankfold.queries.scaling_sql import FIRST_VENDOR


def forecasts(table: str = "forecasts") -> str:
    return f"SELECT model_name, permno, month_end, me, {nan_to_null_columns('ret_excess', 'y_pred')} FROM {table}"


def _assign_buckets_sql(source_sql: str, n_buckets: int = 10) -> str:
    """Build SQL that adds ``bucket``, the number of distinct interpolated breakpoints below ``y_pred`` (at least 1)."""
    low, high = (
        f"ordered[1 + (k * (n - 1) + {offset}) // {n_buckets}]"
        for offset in (0, n_buckets - 1)
    )
    breakpoint_sql = (
        f"{low} + (k * (n - 1) % {n_buckets}) / {n_buckets} * ({high} - {low}) + 0"
    )
    return f"""
    WITH scored AS ({source_sql}),
    sorts AS (
        SELECT model_name, month_end, list_distinct([{breakpoint_sql} FOR k IN range({n_buckets + 1})]) AS edges
        FROM (SELECT model_name, month_end, count(y_pred) AS n, list_sort(list(y_pred), 'ASC', 'NULLS LAST') AS ordered
              FROM scored GROUP BY model_name, month_end HAVING count(*) >= {n_buckets} AND min(y_pred) < max(y_pred)))
    SELECT scored.*, CASE WHEN edges IS NOT NULL AND y_pred IS NOT NULL
                          THEN greatest(1, len([e FOR e IN edges IF e < y_pred]))::INT END AS bucket
    FROM scored LEFT JOIN sorts USING (model_name, month_end)
    """


def _weighted_return_sql(weight: str) -> str:
    return f"CASE WHEN count(ret_excess) = count(*) THEN sum({weight} * ret_excess) / nullif(sum({weight}), 0) END"


def _bucket_returns_sql(
    source_sql: str, n_buckets: int = 10, weighting: str = "value"
) -> str:
    return f"""
    SELECT model_name, month_end, bucket, {_weighted_return_sql("me") if weighting == "value" else "avg(ret_excess)"} AS port_ret,
           count(*) AS n_stocks
    FROM ({_assign_buckets_sql(source_sql, n_buckets)}) WHERE bucket IS NOT NULL GROUP BY model_name, month_end, bucket
    """


def _long_short_sql(
    source_sql: str, n_buckets: int = 10, weighting: str = "value"
) -> str:
    return f"""
    WITH legs AS ({_bucket_returns_sql(source_sql, n_buckets, weighting)})
    SELECT model_name, month_end, l.port_ret AS long_ret, s.port_ret AS short_ret, l.port_ret - s.port_ret AS ls_ret,
           l.n_stocks AS n_long, s.n_stocks AS n_short
    FROM legs l JOIN legs s USING (model_name, month_end) WHERE l.bucket = {n_buckets} AND s.bucket = 1 AND ls_ret IS NOT NULL
    """


def spreads_sql(source_sql: str) -> str:
    """Build SQL that returns value-weighted decile spreads as ``(model_name, month_end, r)``."""
    return f"SELECT model_name, month_end, ls_ret AS r FROM ({_long_short_sql(source_sql)})"


_SPREADS = spreads_sql(forecasts())
_MARKET = f"SELECT month_end, mkt_rf FROM ({FACTORS}) WHERE year(month_end) >= 1971 AND market_ret IS NOT NULL"

QUANTILE_BUCKETS = f"SELECT model_name, permno, month_end, bucket FROM ({_assign_buckets_sql(forecasts())})"
BUCKET_RETURNS_VALUE = _bucket_returns_sql(forecasts())
BUCKET_RETURNS_EQUAL = _bucket_returns_sql(forecasts(), weighting="equal")
LONG_SHORT = _long_short_sql(forecasts())

LONG_SHORT_VARIANTS = " UNION ALL ".join(
    f"""SELECT model_name, {n_buckets} AS n_buckets, '{weighting}' AS weighting, month_end, long_ret, short_ret, ls_ret
        FROM ({_long_short_sql(forecasts(), n_buckets, weighting)})"""
    for n_buckets in (5, 10)
    for weighting in ("value", "equal")
)

LAGGED_WEIGHT_RETURNS = f"""
SELECT model_name, month_end, bucket, {_weighted_return_sql("weight")} AS port_ret, {_weighted_return_sql("me")} AS same_month_ret,
       count(*) AS n_stocks
FROM (SELECT *, lag(me) OVER (PARTITION BY model_name, permno ORDER BY month_end) AS weight
      FROM ({_assign_buckets_sql(forecasts())}))
WHERE bucket IS NOT NULL AND weight IS NOT NULL GROUP BY model_name, month_end, bucket
"""

PORTFOLIO_RETURNS = f"""
SELECT model_name AS series_name, false AS is_benchmark, month_end, r AS ret FROM ({_SPREADS})
UNION ALL SELECT 'market_excess', true, month_end, mkt_rf FROM ({_MARKET})
"""

SPREADS_OVER_MARKET = f"""
SELECT model_name, month_end, r AS ret, mkt_rf AS benchmark_ret, r - mkt_rf AS active_ret
FROM ({_SPREADS}) LEFT JOIN ({_MARKET}) USING (month_end)
"""

SPREAD_PERFORMANCE = statistics_sql(_SPREADS, "model_name")

_DECILE_SERIES = (
    f"SELECT model_name, bucket, month_end, port_ret AS r FROM ({BUCKET_RETURNS_VALUE})"
)

DECILE_PERFORMANCE = f"""
SELECT model_name, bucket, coalesce(n_months, 0) AS n_months, {STATISTIC_COLUMNS}, avg_stocks
FROM (SELECT model_name, bucket, avg(n_stocks) AS avg_stocks FROM ({BUCKET_RETURNS_VALUE}) GROUP BY ALL)
LEFT JOIN ({statistics_sql(_DECILE_SERIES, "model_name, bucket")}) USING (model_name, bucket)
"""

DECILE_WEALTH_PATHS = f"""
SELECT model_name, bucket, month_end, wealth, log_wealth FROM ({wealth_sql(_DECILE_SERIES, "model_name, bucket")})
"""

WORST_DRAWDOWNS = f"""
SELECT model_name, drawdown_pct AS max_drawdown_pct, month_end AS trough_month
FROM ({wealth_sql(_SPREADS, "model_name")}) WHERE drawdown_pct IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY drawdown_pct, month_end) = 1
"""

RECESSION_PERFORMANCE = f"""
WITH flagged AS (
    SELECT *, EXISTS (SELECT 1 FROM recessions WHERE month_end BETWEEN start_date AND end_date) AS in_recession
    FROM ({_SPREADS}))
SELECT * EXCLUDE (max_drawdown_pct, skew) FROM ({statistics_sql("SELECT * FROM flagged", "model_name, in_recession")})
"""

_CHARACTERISTIC_SCORES = f"""
SELECT model_name, permno, month_end, me, ret_excess, y_pred
FROM (SELECT * FROM ({EXCESS_RETURNS}) JOIN ({FIRST_VENDOR}) USING (permno, month_end))
UNPIVOT INCLUDE NULLS (y_pred FOR model_name IN ({format_per_characteristic("{c}")}))
"""

CHARACTERISTIC_SORTS = f"""
SELECT model_name AS feature, coalesce(n_months, 0) AS n_months, {STATISTIC_COLUMNS}
FROM (SELECT unnest([{format_per_characteristic("'{c}'")}]) AS model_name)
LEFT JOIN ({statistics_sql(spreads_sql(_CHARACTERISTIC_SCORES), "model_name")}) USING (model_name)
"""

SPREADS_WITH_FACTORS = f"""
SELECT model_name, month_end, r AS ret, mkt_rf, smb, hml
FROM ({_SPREADS}) JOIN ({FACTORS}) USING (month_end) WHERE mkt_rf + smb + hml IS NOT NULL
"""

_BALANCED_DECILES = f"SELECT * FROM ({_DECILE_SERIES}) QUALIFY count(r) OVER (PARTITION BY model_name, month_end) = 10"

FACTOR_REGRESSION = f"""
SELECT model_name, bucket, n_months, alpha, beta_mkt, beta_smb, beta_hml, resid_var, t_alpha
FROM ({three_factor_fits_sql(_BALANCED_DECILES, "model_name, bucket")})
"""

RESIDUAL_COVARIANCE = f"""
WITH residuals AS ({three_factor_rows_sql(_BALANCED_DECILES, "model_name, bucket")})
SELECT model_name, a.bucket AS bucket_a, b.bucket AS bucket_b, count(*) AS n_months,
       sum(a.residual * b.residual) / (count(*) - 4) AS covariance
FROM residuals a JOIN residuals b USING (model_name, month_end) GROUP BY model_name, bucket_a, bucket_b
"""

ALPHA_TSTAT = f"""
SELECT model_name, 'market' AS factor_set, n AS n_months, 1200 * alpha AS alpha_pct,
       alpha / nullif(sqrt(greatest(syy - sxy * sxy / sxx, 0) / (n - 2) * (1 / n + mean * mean / sxx)), 0) AS t_stat
FROM (SELECT model_name, count(*) AS n, avg(mkt_rf) AS mean, regr_intercept(r, mkt_rf) AS alpha,
             regr_sxx(r, mkt_rf) AS sxx, regr_sxy(r, mkt_rf) AS sxy, regr_syy(r, mkt_rf) AS syy
      FROM ({_SPREADS}) JOIN ({FACTORS}) USING (month_end) WHERE mkt_rf IS NOT NULL GROUP BY model_name)
WHERE n >= 3 AND sxx > 0
UNION ALL
SELECT model_name, 'three', n_months, alpha_pct, t_stat FROM ({three_factor_fits_sql(_SPREADS, "model_name")})
"""

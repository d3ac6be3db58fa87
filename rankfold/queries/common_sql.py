"""Shared DuckDB SQL fragments for the reference queries used in tests."""

from __future__ import annotations

from rankfold.settings import CHARACTERISTICS


def nan_to_null(column: str) -> str:
    # Avoid isnan(): DuckDB constant-folds it to false when the Parquet statistics omit NaN.
    return f"CASE WHEN ({column})::VARCHAR NOT LIKE '%nan' THEN {column} END"


def nan_to_null_columns(*columns: str) -> str:
    return ", ".join(f"{nan_to_null(column)} AS {column}" for column in columns)


def format_per_characteristic(template: str, separator: str = ", ") -> str:
    """Render the template for each characteristic, replacing ``{c}`` with its name, and join the results."""
    return separator.join(template.replace("{c}", name) for name in CHARACTERISTICS)


def parse_decimal(text_expr: str) -> str:
    cast_expr = f"TRY_CAST(trim({text_expr}, ' ') AS DOUBLE)"
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({text_expr}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


MONTH_END = "last_day(make_date(yyyymm // 100, CASE WHEN yyyymm % 100 BETWEEN 1 AND 12 THEN yyyymm % 100 END, 1))"
IN_STUDY_WINDOW = "BETWEEN DATE '1971-01-01' AND DATE '2025-12-31'"

FACTORS = f"""
SELECT {MONTH_END} AS month_end, {nan_to_null("mkt_rf")} / 100 AS mkt_rf, {nan_to_null("smb")} / 100 AS smb,
       {nan_to_null("hml")} / 100 AS hml, {nan_to_null("rf")} / 100 AS rf,
       {nan_to_null("market_factors.mkt_rf + market_factors.rf")} / 100 AS market_ret
FROM market_factors
"""

STATISTIC_COLUMNS = "mean_pct, std_pct, sharpe, t_stat, max_drawdown_pct, skew"


def wealth_sql(returns_sql: str, keys: str) -> str:
    """Build SQL that adds cumulative wealth, running peak and drawdown to non-null ``(keys, month_end, r)`` returns."""
    cumulative_window = (
        f"OVER (PARTITION BY {keys} ORDER BY month_end ROWS UNBOUNDED PRECEDING)"
    )
    return f"""
    SELECT *, CASE WHEN wealth > 0 THEN ln(wealth) END AS log_wealth,
           100 * (wealth - peak) / nullif(peak, 0) AS drawdown_pct
    FROM (SELECT *, max(wealth) {cumulative_window} AS peak
          FROM (SELECT *, product(1 + r) {cumulative_window} AS wealth FROM ({returns_sql}) WHERE r IS NOT NULL))
    """


def statistics_sql(returns_sql: str, keys: str) -> str:
    """Build SQL for the performance statistics of each return series in ``(keys, month_end, r)``."""
    return f"""
    SELECT {keys}, n AS n_months, 1200 * m AS mean_pct, 100 * sqrt(12) * s AS std_pct,
           sqrt(12) * m / nullif(s, 0) AS sharpe, sqrt(n) * m / nullif(s, 0) AS t_stat, max_drawdown_pct,
           CASE WHEN n < 3 THEN NULL WHEN s = 0 THEN 0 ELSE n * cubes / s ** 3 / (n - 1) / (n - 2) END AS skew
    FROM (SELECT {keys}, count(*) AS n, avg(r) AS m, stddev_samp(r) AS s, sum(centered ** 3) AS cubes,
                 min(drawdown_pct) AS max_drawdown_pct
          FROM (SELECT *, r - avg(r) OVER (PARTITION BY {keys}) AS centered FROM ({wealth_sql(returns_sql, keys)}))
          GROUP BY {keys})
    """


def three_factor_rows_sql(returns_sql: str, keys: str) -> str:
    """Build SQL for the three-factor fit (by Cramer's rule) and residuals of each ``(keys, month_end, r)`` series."""
    return f"""
    WITH paired AS (
        SELECT {keys}, month_end, r, mkt_rf AS x, smb AS y, hml AS z
        FROM ({returns_sql}) JOIN ({FACTORS}) USING (month_end) WHERE r + mkt_rf + smb + hml IS NOT NULL),
    moments AS (
        SELECT {keys}, count(*) AS n, avg(r) AS mr, avg(x) AS mx, avg(y) AS my, avg(z) AS mz,
               var_pop(x) AS xx, var_pop(y) AS yy, var_pop(z) AS zz,
               covar_pop(x, y) AS xy, covar_pop(x, z) AS xz, covar_pop(y, z) AS yz,
               covar_pop(x, r) AS xr, covar_pop(y, r) AS yr, covar_pop(z, r) AS zr
        FROM paired GROUP BY {keys}),
    cofactors AS (
        SELECT *, yy * zz - yz * yz AS cxx, xx * zz - xz * xz AS cyy, xx * yy - xy * xy AS czz,
               xz * yz - xy * zz AS cxy, xy * yz - xz * yy AS cxz, xy * xz - xx * yz AS cyz,
               xx * cxx + xy * cxy + xz * cxz AS det
        FROM moments),
    fits AS (
        SELECT {keys}, n AS n_months,
               (cxx * xr + cxy * yr + cxz * zr) / det AS beta_mkt,
               (cxy * xr + cyy * yr + cyz * zr) / det AS beta_smb,
               (cxz * xr + cyz * yr + czz * zr) / det AS beta_hml,
               mr - beta_mkt * mx - beta_smb * my - beta_hml * mz AS alpha,
               (cxx * mx * mx + cyy * my * my + czz * mz * mz
                + 2 * (cxy * mx * my + cxz * mx * mz + cyz * my * mz)) / det AS distance
        FROM cofactors WHERE n >= 5 AND det > 1e-12 * xx * yy * zz)
    SELECT fits.*, month_end, r - alpha - beta_mkt * x - beta_smb * y - beta_hml * z AS residual
    FROM paired JOIN fits USING ({keys})
    """


def three_factor_fits_sql(returns_sql: str, keys: str) -> str:
    """Build SQL that aggregates :func:`three_factor_rows_sql` to one row per return series."""
    return f"""
    SELECT *, 1200 * alpha AS alpha_pct, distance * (n_months - 1) / n_months AS h,
           alpha / nullif(sqrt(resid_var * (1 + distance) / n_months), 0) AS t_stat,
           alpha / nullif(sqrt(resid_var * (1 + h) / n_months), 0) AS t_alpha
    FROM (SELECT {keys}, n_months, alpha, beta_mkt, beta_smb, beta_hml, distance,
                 sum(residual * residual) / (count(*) - 4) AS resid_var
          FROM ({three_factor_rows_sql(returns_sql, keys)}) GROUP BY ALL)
    """

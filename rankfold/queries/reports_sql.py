"""DuckDB SQL equivalents of the queries in :mod:`rankfold.queries.reports`."""

from rankfold.queries.common_sql import (
    STATISTIC_COLUMNS,
    nan_to_null,
    statistics_sql,
    wealth_sql,
)
from rankfold.queries.portfolios_sql import PORTFOLIO_RETURNS, forecasts, spreads_sql


def _r2_sql(weight: str, target: str = "ret_excess") -> str:
    return f"""
    CASE WHEN count({target} - y_pred) = count(*)
         THEN 1 - sum({weight} * ({target} - y_pred) ** 2) / nullif(sum({weight} * {target} ** 2), 0) END
    """


def _accuracy_sql(group_keys: str) -> str:
    return f"""
    SELECT {group_keys}, count(*) AS n_rows, count(*) - count(ret_excess - y_pred) AS n_missing,
           {_r2_sql("1")} AS r2_equal, {_r2_sql("me")} AS r2_value
    FROM ({forecasts()}) GROUP BY ALL
    """


def performance_sql(source_sql: str) -> str:
    """Build the performance table SQL for any query with the forecasts schema."""
    return f"""
    SELECT model_name, r2_pct, coalesce(n_months, 0) AS n_months, {STATISTIC_COLUMNS}
    FROM (SELECT model_name, 100 * {_r2_sql("me")} AS r2_pct FROM ({source_sql}) GROUP BY model_name)
    LEFT JOIN ({statistics_sql(spreads_sql(source_sql), "model_name")}) USING (model_name)
    """


def _round_to_three_decimals(source_sql: str) -> str:
    rounded_columns = ", ".join(
        f"round_even({name}, 3) AS {name}"
        for name in f"r2_pct, {STATISTIC_COLUMNS}".split(", ")
    )
    return f"SELECT * REPLACE ({rounded_columns}) FROM ({source_sql})"


PREDICTION_STORE = f"""
SELECT model_name, year(month_end)::INT AS test_year, count(*) AS n_rows, count(DISTINCT permno) AS n_stocks,
       count(DISTINCT month_end) AS n_months, count(y_pred) AS n_scored, sum(me) AS total_me,
       min(y_pred) AS min_pred, max(y_pred) AS max_pred
FROM ({forecasts()}) GROUP BY ALL
"""

PREDICTION_STORE_RERUN = f"""
SELECT model_name, permno, month_end, year(month_end)::INT AS test_year, me, ret_excess, y_pred,
       coalesce(ret_excess, 0) AS y_true, from_rerun
FROM (SELECT *, false AS from_rerun FROM ({forecasts()}) UNION ALL SELECT *, true FROM ({forecasts("forecast_reruns")}))
QUALIFY from_rerun = bool_or(from_rerun) OVER (PARTITION BY model_name, year(month_end))
"""

OOS_R2 = _accuracy_sql("model_name")
OOS_R2_BY_YEAR = _accuracy_sql("model_name, year(month_end)::INT AS test_year")

SELECT_BEST_CANDIDATE = f"""
SELECT *, val_r2 IS NOT NULL
          AND row_number() OVER (PARTITION BY test_year ORDER BY val_r2 DESC NULLS LAST, model_name) = 1 AS chosen
FROM (SELECT test_year, model_name, count(*) AS n_validation, {_r2_sql("1", "coalesce(ret_excess, 0)")} AS val_r2
      FROM ({forecasts()}) JOIN (SELECT DISTINCT year(month_end)::INT AS test_year FROM forecasts)
        ON year(month_end) BETWEEN test_year - 2 AND test_year - 1
      GROUP BY test_year, model_name)
"""

PERFORMANCE_TABLE = performance_sql(forecasts())
PERFORMANCE_CSV = _round_to_three_decimals(PERFORMANCE_TABLE)

EVALUATION_SPAN = f"SELECT min(month_end) AS span_start, max(month_end) AS span_end FROM ({spreads_sql(forecasts())})"

_SERIES_IN_SPAN = f"""
SELECT series_name, is_benchmark, month_end, ret AS r FROM ({PORTFOLIO_RETURNS})
QUALIFY month_end BETWEEN min(month_end) FILTER (NOT is_benchmark) OVER ()
                      AND max(month_end) FILTER (NOT is_benchmark) OVER ()
"""

CUMULATIVE_CURVES = f"""
SELECT series_name, is_benchmark, month_end, wealth, log_wealth
FROM ({wealth_sql(_SERIES_IN_SPAN, "series_name, is_benchmark")})
"""

RECESSION_OVERLAP = f"""
SELECT start_date, end_date, greatest(start_date, span_start) AS clipped_start,
       least(end_date, span_end) AS clipped_end, span_start, span_end
FROM recessions JOIN ({EVALUATION_SPAN}) ON end_date >= span_start AND start_date <= span_end
"""

IMPORTANCE_AVERAGE = f"""
SELECT *, 100 * mean_importance / nullif(sum(mean_importance) OVER (PARTITION BY model_name), 0) AS share_pct
FROM (SELECT model_name, feature, n_folds, count(reported) AS n_reported,
             coalesce(sum(reported ORDER BY reported), 0) / n_folds AS mean_importance
      FROM (SELECT *, {nan_to_null("importance")} AS reported,
                   count(DISTINCT test_year) OVER (PARTITION BY model_name) AS n_folds
            FROM fold_importances)
      GROUP BY model_name, feature, n_folds)
"""

TOP_FEATURES = f"""
SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY share_pct DESC, feature)::INT AS place,
       feature, share_pct
FROM ({IMPORTANCE_AVERAGE}) WHERE share_pct IS NOT NULL QUALIFY place <= 20
"""

REPORT_FROM_STORE = f"""
WITH stored AS ({PREDICTION_STORE_RERUN})
SELECT model_name, (SELECT min(test_year) || '_' || max(test_year) FROM stored) AS period_label, * EXCLUDE (model_name)
FROM ({_round_to_three_decimals(performance_sql("SELECT * FROM stored"))})
"""

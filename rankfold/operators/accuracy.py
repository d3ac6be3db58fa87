"""Out-of-sample R-squared, measured against a forecast of zero rather than against the mean."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Scores within this tolerance are tied: floating-point sums across partitions vary slightly between runs.
SCORE_TOLERANCE = 1e-12

ERROR_SUMS = (
    "n_rows",
    "n_missing",
    "error_equal",
    "total_equal",
    "error_value",
    "total_value",
)


def error_sums(
    predictions: DataFrame, keys: Sequence[str], target_col: str = "ret_excess"
) -> DataFrame:
    """Compute the :data:`ERROR_SUMS` for R-squared per group. They are additive across groups and batches."""
    squared_error = f"({target_col} - y_pred) * ({target_col} - y_pred)"
    squared_target = f"{target_col} * {target_col}"
    return predictions.groupBy(*keys).agg(
        F.expr("count(*) AS n_rows"),
        F.expr(f"count_if({target_col} IS NULL OR y_pred IS NULL) AS n_missing"),
        F.expr(f"sum({squared_error}) AS error_equal"),
        F.expr(f"sum({squared_target}) AS total_equal"),
        F.expr(f"sum(me * ({squared_error})) AS error_value"),
        F.expr(f"sum(me * ({squared_target})) AS total_value"),
    )


def r2_from_sums(weighting: str) -> str:
    """Build SQL for R-squared from :func:`error_sums`. It is null if any value is missing or all targets are 0."""
    return (
        f"IF(n_missing = 0, 1 - try_divide(error_{weighting}, total_{weighting}), NULL)"
    )


def oos_r2(
    predictions: DataFrame, keys: Sequence[str], target_col: str = "ret_excess"
) -> DataFrame:
    """Compute ``r2_equal`` (unweighted) and ``r2_value`` (weighted by market equity) per group."""
    return error_sums(predictions, keys, target_col).selectExpr(
        *keys,
        "n_rows",
        "n_missing",
        f"{r2_from_sums('equal')} AS r2_equal",
        f"{r2_from_sums('value')} AS r2_value",
    )


def cumulative_r2(monthly_sums: DataFrame) -> DataFrame:
    """Compute each model's monthly and cumulative value-weighted R-squared, in percent."""
    running_window = "OVER (PARTITION BY model_name ORDER BY month_end)"
    return monthly_sums.selectExpr(
        "model_name",
        "month_end",
        "n_rows",
        f"100 * {r2_from_sums('value')} AS r2_pct",
        *(
            f"sum({name}) {running_window} AS {name}"
            for name in ("n_missing", "error_value", "total_value")
        ),
    ).selectExpr(
        "model_name",
        "month_end",
        "n_rows",
        "r2_pct",
        f"100 * {r2_from_sums('value')} AS r2_to_date_pct",
    )


def select_by_validation(
    predictions: DataFrame, validation_years: int = 2
) -> DataFrame:
    """For every year with predictions, score each model on the preceding years and flag the best.

    Missing returns are treated as 0. A model with a null score is never selected, and ties go to the first
    model name. Rows are aggregated once per model and year; only the aggregates are replicated across test years.
    """
    labeled_df = predictions.selectExpr(
        "*", "year(month_end) AS year", "nvl(ret_excess, 0D) AS y_true"
    )
    yearly_sums = error_sums(labeled_df, ["model_name", "year"], "y_true")
    year_window = "OVER (PARTITION BY test_year)"
    return (
        yearly_sums.selectExpr(
            "*", f"explode(sequence(year, year + {validation_years})) AS test_year"
        )
        .selectExpr("*", f"bool_or(year = test_year) {year_window} AS is_observed")
        .filter("is_observed AND year < test_year")
        .groupBy("test_year", "model_name")
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in ERROR_SUMS))
        .selectExpr(
            "test_year",
            "model_name",
            "n_rows AS n_validation",
            f"{r2_from_sums('equal')} AS val_r2",
        )
        .selectExpr(
            "*", f"val_r2 >= max(val_r2) {year_window} - {SCORE_TOLERANCE} AS is_best"
        )
        .selectExpr(
            "*",
            f"model_name <=> min(IF(is_best, model_name, NULL)) {year_window} AS chosen",
        )
        .drop("is_best")
    )

"""Expanding-window train/validation/test splits for annual refits."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Fold:
    """A split that trains through ``last_train_year``, tests on ``test_year`` and validates on the years between."""

    test_year: int
    last_train_year: int
    n_train: int
    n_validation: int
    n_test: int

    def role(self) -> str:
        """Return a SQL expression mapping ``year`` to train, validation or test, or null after the test year."""
        return f"""CASE WHEN year <= {self.last_train_year} THEN 'train'
                        WHEN year < {self.test_year} THEN 'validation'
                        WHEN year = {self.test_year} THEN 'test' END"""


@dataclass(frozen=True)
class FoldConfig:
    """Fold settings. Testing starts in ``first_test_year`` if set, else after the training and validation years."""

    train_years: int = 5
    validation_years: int = 2
    min_train_rows: int = 12
    first_test_year: int | None = None

    def __post_init__(self) -> None:
        if min(self.train_years, self.min_train_rows) < 1 or self.validation_years < 0:
            raise ValueError(
                "A fold needs training years and rows, and validation years cannot be negative"
            )

    def folds(self, rows_per_month: Mapping[date, int]) -> list[Fold]:
        """Build one fold per test year with enough training data, given the panel's monthly row counts."""
        rows_per_year, folds = Counter(), []
        for month, n_rows in rows_per_month.items():
            rows_per_year[month.year] += n_rows
        start_year = (
            self.first_test_year
            or min(rows_per_year, default=0) + self.train_years + self.validation_years
        )
        for year in sorted(rows_per_year):
            last_train_year = year - self.validation_years - 1
            n_train = sum(
                n_rows
                for data_year, n_rows in rows_per_year.items()
                if data_year <= last_train_year
            )
            n_before_test = sum(
                n_rows
                for data_year, n_rows in rows_per_year.items()
                if data_year < year
            )
            if year >= start_year and n_train >= self.min_train_rows:
                folds.append(
                    Fold(
                        year,
                        last_train_year,
                        n_train,
                        n_before_test - n_train,
                        rows_per_year[year],
                    )
                )
        return folds


def with_fold_roles(
    df: DataFrame, folds: Sequence[Fold], whole: bool = False
) -> DataFrame:
    """Explode each row into one row per fold it belongs to, adding ``test_year`` and ``fold_role``.

    If ``whole`` is true, every row also appears once with test year 0 and role ``all``.
    """
    role_exprs = {0: "'all'" if whole else "string(NULL)"} | {
        fold.test_year: fold.role() for fold in folds
    }
    structs_sql = ", ".join(
        f"struct({year} AS test_year, {role} AS fold_role)"
        for year, role in role_exprs.items()
    )
    return df.selectExpr("*", f"inline(array({structs_sql}))").filter(
        "fold_role IS NOT NULL"
    )


def summarize_fold_roles(df: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Compute exact row, stock and month counts for the full panel and for each role in each fold.

    Roles depend only on the year, so rows are pre-aggregated by month and by stock-year before being
    exploded per fold.
    """
    monthly_counts = df.groupBy("year", "month_end").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count_if(ret_excess IS NULL) AS n_missing"),
    )
    role_stats = (
        with_fold_roles(monthly_counts, folds, whole=True)
        .groupBy("test_year", "fold_role")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("count(*) AS n_months"),
            F.expr("min(month_end) AS first_month"),
            F.expr("max(month_end) AS last_month"),
            F.expr("sum(n_missing) AS n_missing_targets"),
        )
    )
    stock_counts = (
        with_fold_roles(df.select("permno", "year").distinct(), folds, whole=True)
        .groupBy("test_year", "fold_role")
        .agg(F.expr("count(DISTINCT permno) AS n_stocks"))
    )
    return role_stats.join(stock_counts, ["test_year", "fold_role"])

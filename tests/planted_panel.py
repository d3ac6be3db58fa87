"""A small synthetic panel with a known signal, available as a Spark DataFrame and as NumPy arrays."""

from __future__ import annotations

from collections import Counter

import numpy as np

from rankfold.functions.frames import create_local_dataframe
from rankfold.models import TrainingSet
from rankfold.operators.features import FeatureLayout
from rankfold.operators.folds import FoldConfig
from rankfold.plans.panel import Panel
from tests.support import month_end

LAYOUT = FeatureLayout(
    ["mvel1", "bm", "noise", "flat"], ["macro_dp", "macro_svar"], [1, 2, 3]
)
_SCHEMA = (
    "permno bigint, month_end date, year int, me double, ret_excess double, mvel1 double, bm double, "
    "noise double, flat double, macro_dp double, macro_svar double, industry int"
)


class SyntheticPanel:
    """Panel whose returns decrease with ``mvel1``, step up where ``bm`` is positive, and have heavy tails.

    ``flat`` is constant, the industry indicators sum to the intercept, the ``macro_dp`` interaction terms are
    nearly collinear with the characteristics, and some targets and macro values are missing.
    """

    def __init__(
        self,
        spark,
        stocks=60,
        years=range(2000, 2009),
        months=range(1, 13),
        alter_target=lambda y, years: y,
    ):
        rng = np.random.default_rng(5)
        dates = [
            month_end(year, month)
            for year in years
            for month in months
            for _ in range(stocks)
        ]
        n = len(dates)
        self.years = np.array([date.year for date in dates])
        characteristics = np.column_stack([rng.uniform(-1, 1, (n, 3)), np.full(n, 0.1)])
        macro = np.repeat(
            rng.normal([-3.9, 0.003], [0.05, 0.001], (n // stocks, 2)), stocks, axis=0
        )
        macro[:stocks, 1] = np.nan
        industry = rng.integers(1, 4, n)
        target = (
            -0.03 * characteristics[:, 0]
            + 0.04 * (characteristics[:, 1] > 0)
            + 0.03 * rng.standard_t(3, n)
        )
        target[::97] = np.nan
        target = alter_target(target, self.years)

        filled_macro = np.nan_to_num(macro)
        indicators = industry[:, None] == [1, 2, 3]
        self.x = np.column_stack(
            [
                characteristics,
                filled_macro,
                characteristics * filled_macro[:, :1],
                characteristics * filled_macro[:, 1:],
                indicators,
            ]
        )
        self.y = np.nan_to_num(target)
        numeric_rows = np.column_stack(
            [rng.lognormal(size=n), target, characteristics, macro]
        ).tolist()
        rows = [
            (
                i % stocks,
                date,
                date.year,
                *(None if value != value else value for value in numeric_rows[i]),
                int(industry[i]),
            )
            for i, date in enumerate(dates)
        ]
        self.panel = Panel(
            create_local_dataframe(spark, rows, _SCHEMA),
            LAYOUT,
            Counter(dates),
            stamp="planted",
        )
        self.folds = FoldConfig().folds(self.panel.month_rows)
        self.fold = self.folds[-1]

    def training_set(self, n_shards: int = 3) -> TrainingSet:
        return TrainingSet(self.panel.rows, LAYOUT, self.fold, n_shards)

    def train(self, fold=None) -> tuple[np.ndarray, np.ndarray]:
        return self._part(self.years <= (fold or self.fold).last_train_year)

    def validation(self) -> tuple[np.ndarray, np.ndarray]:
        return self._part(
            (self.years > self.fold.last_train_year)
            & (self.years < self.fold.test_year)
        )

    def held_out(self) -> tuple[np.ndarray, np.ndarray]:
        return self._part(self.years == self.fold.test_year)

    def _part(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.x[mask], self.y[mask]


def r2(model, x: np.ndarray, y: np.ndarray) -> float:
    return 1 - np.square(y - model.predict(x.T)).sum() / np.square(y).sum()

"""A synthetic shard with macro values shared within each month, and patches to control feature expansion."""

from __future__ import annotations

from unittest.mock import patch

import numpy as np

from rankfold.models.shard import Shard
from rankfold.operators.features import FeatureLayout
from rankfold.operators.folds import Fold, FoldConfig
from tests.support import month_end

LAYOUT = FeatureLayout(["size", "value", "flat"], ["macro_dp", "macro_svar"], [1, 2, 9])
_YEARS = range(2000, 2009)
_MONTHS = (6, 12)
_STOCKS = 400


def make_sample_shard(dtype: type = np.float64) -> Shard:
    """Build a shard with months shuffled within each year.

    ``flat`` is constant, industry 9 never occurs, and some rows have no industry.
    """
    rng = np.random.default_rng(0)
    n_months = len(_YEARS) * len(_MONTHS)
    months = rng.permuted(
        np.repeat(np.arange(n_months), _STOCKS).reshape(len(_YEARS), -1), axis=1
    ).ravel()
    characteristics = np.vstack(
        [rng.uniform(-1, 1, (2, len(months))), np.full(len(months), 0.1)]
    )
    macro = rng.normal([-3.9, 0], [0.05, 0.001], (n_months, 2))[months].T
    target = 0.03 * (characteristics[0] + rng.standard_t(3, len(months)))
    industry = rng.choice([1, 2, np.nan], len(months))
    return Shard(
        0,
        np.vstack(
            [
                _YEARS[0] + months // len(_MONTHS),
                target,
                characteristics,
                macro,
                industry,
            ],
            dtype=dtype,
        ),
        LAYOUT,
    )


def make_sample_fold(index: int = -1) -> Fold:
    return FoldConfig().folds(
        {month_end(year, month): _STOCKS for year in _YEARS for month in _MONTHS}
    )[index]


def forbid_full_expansion():
    """Patch ``FeatureLayout.expand`` to fail if it expands more than a few rows per month in one call."""
    original_expand = FeatureLayout.expand

    def expand_with_limit(layout: FeatureLayout, inputs: np.ndarray) -> np.ndarray:
        assert inputs.shape[1] < 200
        return original_expand(layout, inputs)

    return patch.object(FeatureLayout, "expand", expand_with_limit)


def disable_factoring():
    return patch.object(Shard, "factored", return_value=None)

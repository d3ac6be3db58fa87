"""Test that scaler statistics computed from narrow rows match those of the expanded features."""

from __future__ import annotations

import numpy as np
from numpy.testing import assert_allclose

from rankfold.operators.features import compute_fold_scalers
from tests.planted_panel import LAYOUT
from tests.support import get_physical_plan


def test_rows_are_aggregated_before_feature_expansion(planted):
    scalers_df = compute_fold_scalers(planted.panel.rows, LAYOUT, [planted.fold])
    assert (
        "Aggregate"
        in get_physical_plan(scalers_df).rpartition("Generate posexplode")[2]
    )
    actual = scalers_df.orderBy("place").toPandas()
    x = planted.train()[0]
    is_constant = np.ptp(x, axis=0) == 0
    assert actual["is_constant"].tolist() == is_constant.tolist() and set(
        actual["n_train"]
    ) == {len(x)}
    assert_allclose(actual["center"], x.mean(axis=0), atol=1e-12)
    assert_allclose(
        actual["divisor"], np.where(is_constant, 1, x.std(axis=0)), rtol=1e-10
    )

"""Tests that models which only need sums over the rows are fitted without a shuffle."""

from __future__ import annotations

import numpy as np
import pytest
from numpy.testing import assert_allclose

from rankfold.models import LEARNERS, TrainingSet
from rankfold.operators.features import FeatureLayout
from rankfold.operators.folds import Fold
from tests.planted_panel import LAYOUT
from tests.support import get_physical_plan


@pytest.mark.parametrize("name", ["OLS+H", "OLS-3+H", "PCR", "ENet+H"])
def test_linear_model_predictions_match_without_shuffle(planted, training, name):
    with TrainingSet(
        planted.panel.rows, LAYOUT, planted.fold, 20, sums_only=True
    ) as unshuffled_set:
        assert "Exchange" not in get_physical_plan(unshuffled_set._blocks)
        models = dict(LEARNERS[name].fit(unshuffled_set, planted.folds))
    for fold, expected in LEARNERS[name].fit(training, planted.folds):
        assert_allclose(
            models[fold].predict(planted.x.T),
            expected.predict(planted.x.T),
            rtol=0,
            atol=1e-9,
        )


def test_large_partition_is_split_into_bounded_shards_sorted_by_year(spark):
    df = spark.range(600_000, numPartitions=2).selectExpr(
        "id AS permno",
        "current_date() AS month_end",
        "int(2000 + id % 3) AS year",
        "double(id) AS ret_excess",
    )
    with TrainingSet(
        df, FeatureLayout(), Fold(2003, 2001, 400_000, 200_000, 0), sums_only=True
    ) as training_set:
        shards = training_set.total(
            lambda shard, _: [(shard.number, [shard.values[:2]])], None
        ).values()
    assert all(
        len(years) < 80_000 and (np.diff(years) >= 0).all() for [(years, _)] in shards
    )
    assert np.array_equal(
        np.sort(np.concatenate([target for [(_, target)] in shards])),
        np.arange(600_000),
    )

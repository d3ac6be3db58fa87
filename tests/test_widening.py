"""Tests that each row's features are assembled into one array without intermediate copies."""

from __future__ import annotations

import pytest

from rankfold.operators.features import FeatureLayout
from tests.support import collect_column, get_physical_plan


@pytest.mark.parametrize(
    "layout, expected",
    [
        (
            FeatureLayout(["a"], ["m"], [1, 4]),
            [[None, 3, None, 0, 0], [1, None, None, 1, 0], [2, 5, 10, 0, 0]],
        ),
        (FeatureLayout(industries=[1]), [[0], [1], [0]]),
        (FeatureLayout(), [[], [], []]),
    ],
)
def test_feature_expansion_avoids_array_concat_and_preserves_nulls(
    spark, layout, expected
):
    df = spark.range(3).selectExpr(
        "id",
        "nullif(id, 0) AS a",
        "nullif(id + 3, 4) AS m",
        "nullif(id, 0) AS industry",
    )
    features_df = df.selectExpr("id", f"{layout.features()} AS features")
    assert collect_column(features_df, "features", "id") == expected
    assert "concat(" not in get_physical_plan(
        features_df
    ) and "transform(" not in get_physical_plan(features_df)

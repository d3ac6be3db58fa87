"""Tests that a Huber regression pass computes the same sums from factored and expanded features."""

from __future__ import annotations

import numpy as np
from numpy.testing import assert_allclose

from rankfold.models.huber import HuberProblem, _loss_sums
from tests.narrow_rows import (
    LAYOUT,
    disable_factoring,
    forbid_full_expansion,
    make_sample_fold,
    make_sample_shard,
)


def test_factored_loss_gradient_and_curvatures_match_expanded():
    shard = make_sample_shard()
    rng = np.random.default_rng(2)
    feature_subset = np.array([5, 0, 11, 3])
    center = LAYOUT.expand(shard.inputs).mean(axis=1)
    full_problem = HuberProblem(
        make_sample_fold(), np.arange(len(center)), center, np.ones(len(center))
    )
    rotated_problem = HuberProblem(
        make_sample_fold(0),
        feature_subset,
        center[feature_subset],
        rng.uniform(1, 2, 4),
        rng.normal(size=(2, 4)),
    )
    trials = {
        0: (full_problem, np.r_[rng.normal(0, 0.003, len(center) + 1), 0.03]),
        1: (rotated_problem, np.r_[rng.normal(0, 0.003, 3), 0.02]),
    }
    with forbid_full_expansion():
        factored_sums = dict(_loss_sums(shard, trials))
    with disable_factoring():
        expanded_sums = list(_loss_sums(shard, trials))
    for key in trials:
        partial_sums = zip(
            *(sums for trial_key, sums in expanded_sums if trial_key == key)
        )
        for actual, expected in zip(
            factored_sums[key], map(sum, partial_sums), strict=True
        ):
            assert_allclose(actual, expected, rtol=1e-10, atol=1e-8)


def test_factored_matrix_products_match_expanded():
    shard = make_sample_shard()
    rng = np.random.default_rng(1)
    row_indices = rng.permutation(len(shard.target))[:20]
    expanded = LAYOUT.expand(shard.inputs[:, row_indices])
    factored = shard.factored(slice(None)).take(row_indices)
    feature_weights = rng.normal(size=(3, len(expanded)))
    row_weights = rng.normal(size=(3, len(row_indices)))
    assert_allclose(feature_weights @ factored, feature_weights @ expanded, atol=1e-12)
    assert_allclose(
        factored.weighted_sums(row_weights), row_weights @ expanded.T, atol=1e-12
    )


def test_rows_with_unique_macro_values_are_not_factored():
    shard = make_sample_shard()
    shard.inputs[-2] = np.arange(len(shard.target))
    assert shard.factored(slice(None)) is None and shard.factored(slice(0, 0)) is None

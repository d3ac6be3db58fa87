"""Tests that networks trained on large folds make the same updates without expanding the features."""

from __future__ import annotations

import numpy as np
from numpy.testing import assert_allclose

from rankfold.models.network import Network
from rankfold.models.neural import NeuralEnsemble, _FoldTasks, _run_epoch
from tests.narrow_rows import (
    LAYOUT,
    disable_factoring,
    forbid_full_expansion,
    make_sample_fold,
    make_sample_shard,
)


def test_epoch_on_factored_features_matches_expanded():
    estimator = NeuralEnsemble(widths=(8, 4), batch_rows=1000, patience=1)
    shard = make_sample_shard()
    state = (
        Network(len(LAYOUT.names), estimator.widths).initialize(42).state.astype(float)
    )
    request = estimator, 1, {_FoldTasks(make_sample_fold(), 0, 2, 1): {42: state}}
    with forbid_full_expansion():
        factored_results = dict(_run_epoch(shard, request))
    with disable_factoring():
        expanded_results = dict(_run_epoch(shard, request))
    assert (
        len(expanded_results) == 2
        and factored_results.keys() == expanded_results.keys()
    )
    for key, expected in expanded_results.items():
        assert_allclose(factored_results[key], expected, rtol=1e-7, atol=1e-10)

"""Tests that accumulating features in pairs produces the correct per-feature histograms."""

from __future__ import annotations

from unittest.mock import patch

import numpy as np
import pytest
from numpy.testing import assert_allclose

from rankfold.models.histograms import BinnedSample


@pytest.mark.parametrize("n_rows, n_additions", [(9000, 3), (100, 5)])
def test_large_nodes_accumulate_two_features_per_pass(n_rows, n_additions):
    rng = np.random.default_rng(0)
    features = np.array([6, 1, 4, 0, 3])
    bins = rng.integers(32, size=(7, 2 * n_rows), dtype=np.uint8)
    row_indices = 2 * np.arange(n_rows)
    row_stats = rng.integers(1, 4, 2 * n_rows) * (1 + 1j * rng.normal(size=2 * n_rows))
    with patch(
        "rankfold.models.histograms.np", wraps=np, intp=np.intp, uint16=np.uint16
    ) as numpy_spy:
        histograms = BinnedSample(bins, row_stats).histogram(features, row_indices, 32)
    assert numpy_spy.add.at.call_count == n_additions
    assert_allclose(
        histograms,
        (bins[features][:, None, row_indices] == np.arange(32)[:, None])
        @ row_stats[row_indices],
        atol=1e-10,
    )

"""Test that queries needing only the training set's moments do not cache its rows."""

from __future__ import annotations

import pytest

from rankfold.models.training_set import Shards
from rankfold.queries import models


@pytest.mark.parametrize(
    "query",
    [models.principal_components, models.component_scores, models.elastic_net_select],
)
def test_rows_are_read_once_and_not_cached(spark, planted, monkeypatch, query):
    original_total, cache_states = Shards.total, []

    def spy_total(training, *args):
        sums = original_total(training, *args)
        cache_states.append(training._is_cached or training._blocks.is_cached)
        return sums

    monkeypatch.setattr(models, "full_panel", lambda *_: planted.panel)
    monkeypatch.setattr(Shards, "total", spy_total)
    assert query(spark, "unused").count() > 0
    assert cache_states == [False]

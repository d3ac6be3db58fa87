"""Tests for the predefined studies, using full-size models, against independent reference calculations."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from numpy.testing import assert_allclose

from rankfold.models import LEARNERS
from rankfold.operators.portfolios import PortfolioConfig
from rankfold.plans.returns import targets
from rankfold.plans.signals import read_crosswalk
from rankfold.queries import panel_sql
from tests.brute_force import brute_force_huber
from tests.support import run_sql


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Return a shared output directory so the studies can reuse common stages."""
    return str(tmp_path_factory.mktemp("studies"))


@pytest.fixture(scope="module")
def benchmark(small_data):
    """Return the test rows with predictions from exact Huber fits on three characteristics."""
    design_pdf = run_sql(
        f"SELECT *, year(month_end) AS year FROM ({panel_sql.DESIGN_MATRIX})",
        small_data,
    ).to_pandas()
    feature_names = (
        run_sql(panel_sql.PANEL_STORE, small_data)
        .sort_by("feature_no")["feature"]
        .to_pylist()
    )
    x = np.stack(design_pdf["x"])[
        :, [feature_names.index(name) for name in LEARNERS["OLS-3+H"].features]
    ]
    for year in range(2015, 2019):
        train_mask = design_pdf["year"] <= year - 3
        test_mask = design_pdf["year"] == year
        intercept, slopes, _ = brute_force_huber(
            x[train_mask], design_pdf["y"][train_mask].to_numpy()
        )
        design_pdf.loc[test_mask, "y_pred"] = intercept + x[test_mask] @ slopes
    return design_pdf.dropna(subset="y_pred").sort_values(["month_end", "permno"])


def r2_pct(pdf) -> float:
    return 100 * (
        1
        - (pdf["w"] * (pdf["y"] - pdf["y_pred"]) ** 2).sum()
        / (pdf["w"] * pdf["y"] ** 2).sum()
    )


def test_portfolio_legs_must_be_distinct_valid_buckets():
    for overrides in ({"n_buckets": 5, "long": 6}, {"long": 1}, {"short": 0}):
        with pytest.raises(ValueError, match="two different buckets"):
            PortfolioConfig(**overrides)

"""Tests that need over 100,000 training rows for trees to split and networks to have predictive power."""

from __future__ import annotations

import os

import numpy as np
import pytest

from rankfold.queries import models


@pytest.fixture(scope="module")
def ask(spark, tmp_path_factory):
    """Return a function that runs a query and collects the result as a pandas DataFrame.

    All queries share one output directory, so they reuse the same stored panel.
    """
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    output_dir = str(tmp_path_factory.mktemp("large"))
    return (
        lambda query: query(spark, data_dir, output_dir).drop("member_preds").toPandas()
    )


def mean_monthly_correlation(predictions) -> float:
    monthly_groups = predictions[predictions["fold_role"] == "test"].groupby(
        "month_end"
    )
    return np.mean(
        [group["y_pred"].corr(group["y_true"]) for _, group in monthly_groups]
    )


def test_forest_queries(ask):
    grid = ask(models.forest_tuning).sort_values("grid_position")
    predictions = ask(models.random_forest)
    train = predictions[predictions["fold_role"] == "train"]
    variance = train["y_true"].var(ddof=0)
    assert len(train) > 100_000 and grid["min_leaf"].tolist() == [5000, 10_000] * 6
    assert grid["n_leaves"].between(100, 50 * (len(train) // grid["min_leaf"])).all()
    assert (grid["train_mse"] < variance).all() and (
        grid["chosen"] == (grid["val_r2"] == grid["val_r2"].max())
    ).all()

    param_columns = ["max_features", "min_leaf"]
    assert (
        predictions[param_columns].to_numpy()
        == grid[grid["chosen"]][param_columns].to_numpy()
    ).all()
    assert (
        (train["y_true"] - train["y_pred"]) ** 2
    ).mean() < variance and mean_monthly_correlation(predictions) > 0.1

    importances = ask(models.importance_forest)
    assert importances["importance"].sum() == pytest.approx(1)
    assert ((importances["importance"] > 0) == (importances["n_splits"] > 0)).all()
    assert 300 < importances["n_splits"].sum() <= 300 * (len(train) // 5000 - 1)


def test_both_ensembles_have_positive_out_of_sample_correlation(ask):
    correlations = {
        name: mean_monthly_correlation(predictions)
        for name, predictions in ask(models.neural_ensemble).groupby("model_name")
    }
    assert correlations.keys() == {"NN2", "NN4"} and min(correlations.values()) > 0

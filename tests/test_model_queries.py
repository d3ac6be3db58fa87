"""Test the model queries against the design matrix that DuckDB builds from the same raw tables."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pytest
from numpy.testing import assert_allclose

from rankfold.queries import models, panel_sql
from tests.brute_force import brute_force_huber, huber_objective, standardize
from tests.support import run_sql

SORT_COLUMNS = ["month_end", "permno"]


@pytest.fixture(scope="module")
def design(small_data):
    pdf = run_sql(
        f"SELECT * FROM ({panel_sql.DESIGN_MATRIX}) ORDER BY month_end, permno",
        small_data,
    ).to_pandas()
    names = (
        run_sql(panel_sql.PANEL_STORE, small_data)
        .sort_by("feature_no")["feature"]
        .to_pylist()
    )
    x = np.stack(pdf["x"])
    role = pdf["fold_role"].to_numpy()
    is_train = role == "train"
    years = np.array([month_end.year for month_end in pdf["month_end"]])
    z = standardize(x, x[is_train])
    return SimpleNamespace(
        x=x,
        z=z,
        y=pdf["y"].to_numpy(),
        role=role,
        train=is_train,
        years=years,
        names=names,
    )


@pytest.fixture(scope="module")
def ask(spark, small_data, tmp_path_factory):
    """Return a query runner that collects to pandas. Queries share an output directory to reuse the stored panel."""
    output_dir = str(tmp_path_factory.mktemp("models"))
    return lambda query: query(spark, small_data, output_dir).toPandas()


def align_to_features(pdf, column: str, design) -> np.ndarray:
    return (
        pdf.set_index("feature")[column]
        .reindex(design.names, fill_value=0.0)
        .to_numpy()
    )


def assert_best_chosen(pdf, key: str) -> None:
    scores = {}
    for candidate, group in pdf[pdf["fold_role"] == "validation"].groupby(key):
        scores[candidate] = (
            1
            - np.square(group["y_true"] - group["y_pred"]).sum()
            / np.square(group["y_true"]).sum()
        )
        assert_allclose(group["val_r2"], scores[candidate])
    assert (pdf["chosen"] == (pdf[key] == max(scores, key=scores.get))).all()


def test_huber_regression(ask, design):
    pdf = ask(models.huber_regression).sort_values("feature_no")
    x = design.x[design.train]
    y = design.y[design.train]
    coefs = pdf["coefficient"].to_numpy()
    assert pdf["feature"].tolist() == ["intercept", *design.names]
    assert_allclose(
        pdf["objective"],
        huber_objective(x, y, coefs[0], coefs[1:], pdf["huber_scale"].iloc[0]),
    )
    assert_allclose(
        pdf["objective"], huber_objective(x, y, *brute_force_huber(x, y, 60)), rtol=1e-6
    )


def test_huber_subset(ask, design):
    pdf = ask(models.huber_subset).sort_values("test_year")
    x = design.x[:, [design.names.index(name) for name in ("mvel1", "bm", "mom12m")]]
    assert pdf["test_year"].tolist() == [2015, 2016, 2017, 2018]
    for test_year, *actual in pdf.itertuples(index=False):
        is_train = design.years <= test_year - 3
        intercept, coefs, scale = brute_force_huber(x[is_train], design.y[is_train])
        assert_allclose(actual, [is_train.sum(), intercept, *coefs, scale], atol=5e-7)


def test_principal_components_and_scores(ask, design):
    pdf = ask(models.principal_components)
    loadings = pdf.pivot(index="component", columns="feature", values="loading")[
        design.names
    ].to_numpy()
    variances = (
        pdf.groupby("component")[["explained_variance", "variance_share"]]
        .first()
        .to_numpy()
        .T
    )
    expected = np.linalg.svd(np.cov(design.z[design.train].T), compute_uv=False)
    assert_allclose(variances, [expected[:30], expected[:30] / expected.sum()])
    scores = np.stack(ask(models.component_scores).sort_values(SORT_COLUMNS)["scores"])
    assert_allclose(scores, design.z @ loadings.T, atol=1e-9)
    assert_allclose(np.cov(scores[design.train].T), np.diag(expected[:30]), atol=1e-9)


def test_component_regression_and_importances(ask, design):
    pdf = ask(models.component_regression)
    effects = ask(models.importance_components)
    assert_best_chosen(pdf, "candidate")
    expected = effects["intercept"].iloc[0] + design.z[
        ~design.train
    ] @ align_to_features(effects, "effect", design)
    assert_allclose(
        pdf[pdf["chosen"]].sort_values(SORT_COLUMNS)["y_pred"], expected, atol=1e-9
    )


def test_elastic_net_and_linear_importances(ask, design):
    selection = ask(models.elastic_net_select)
    pdf = ask(models.elastic_net_huber)
    assert_best_chosen(pdf, "alpha")
    n_selected = selection[selection["selected"]].groupby("alpha").size()
    assert pdf.groupby("alpha")["n_selected"].first().to_dict() == n_selected.to_dict()
    importances = dict(list(ask(models.importance_linear).groupby("model_name")))
    assert (len(importances["OLS+H"]), len(importances["OLS-3+H"])) == (
        len(design.names),
        3,
    )
    refit = importances["ENet+H"]
    predictions = refit["intercept"].iloc[0] + design.z @ align_to_features(
        refit, "coefficient", design
    )
    assert_allclose(
        pdf[pdf["chosen"]].sort_values(SORT_COLUMNS)["y_pred"], predictions, atol=1e-9
    )


def test_forests_do_not_split_with_too_few_rows(ask, design):
    grid = ask(models.forest_tuning).sort_values("grid_position")
    assert grid["chosen"].tolist() == [True] + [False] * 11 and set(
        grid["n_leaves"]
    ) == {50}
    predictions = ask(models.random_forest)["y_pred"]
    assert len(predictions) == len(design.y) and predictions.nunique() == 1
    assert predictions[0] == pytest.approx(design.y[design.train].mean(), abs=1e-3)
    assert ask(models.importance_forest)["importance"].isna().all()


def test_neural_queries(ask, design):
    epochs = ask(models.neural_net_training)
    predictions = ask(models.neural_ensemble)
    for name, patience in (("NN2", 3), ("NN4", 5)):
        model_epochs = epochs[epochs["model_name"] == name]
        [checkpoint] = model_epochs[model_epochs["kept"]].itertuples()
        assert sorted(model_epochs["epoch"]) == list(
            range(1, min(checkpoint.epoch + patience, 100) + 1)
        )
        pdf = predictions[predictions["model_name"] == name].sort_values(SORT_COLUMNS)
        member_preds = np.stack(pdf["member_preds"])
        assert member_preds.shape == (len(design.y), 10)
        assert_allclose(pdf["y_pred"], member_preds.mean(axis=1), atol=1e-12)
        errors = (member_preds[:, 0] - design.y)[design.role == "validation"]
        assert np.mean(errors**2) == pytest.approx(checkpoint.val_mse, rel=1e-3)
    totals = (
        ask(models.importance_gradient)
        .groupby("model_name")[["importance", "observed_importance"]]
        .sum()
    )
    assert_allclose(totals, np.ones((2, 2)))

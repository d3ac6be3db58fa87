"""The linear models against brute-force solutions and their optimality conditions."""

from __future__ import annotations

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from rankfold.models import TrainingSet, with_predictions
from rankfold.models.linear import ComponentRegression, ElasticNetHuber, HuberRegression
from tests.brute_force import brute_force_huber, huber_objective, standardize
from tests.planted_panel import LAYOUT, SyntheticPanel, r2


def test_spark_and_tasks_widen_rows_alike(planted):
    design = (
        planted.panel.design_matrix(planted.fold)
        .orderBy("month_end", "permno")
        .toArrow()
    )
    assert_allclose(design["x"].to_pylist(), planted.x)
    assert_allclose(design["y"].to_numpy(), planted.y)
    echoed = with_predictions(
        planted.panel.rows, LAYOUT, [lambda features: features]
    ).orderBy("month_end", "permno")
    assert_allclose(echoed.toArrow()["predictions"].to_pylist(), planted.x)


@pytest.mark.parametrize("n_shards", [1, 150])
def test_moments_do_not_depend_on_sharding(planted, n_shards):
    with planted.training_set(n_shards) as training:
        for fold, moments in training.moments(planted.folds).items():
            x, y = planted.train(fold)
            z = standardize(x, x)
            assert moments.n == fold.n_train == len(y)
            assert moments.is_constant.tolist() == [
                name == "flat" for name in LAYOUT.names
            ]
            assert_allclose(moments.center, x.mean(axis=0), atol=1e-13)
            assert_allclose(moments.correlation, z.T @ z / len(z), atol=1e-11)
            assert_allclose(moments.target_covariance, z.T @ y / len(z), atol=1e-12)


def test_huber_fit_reaches_the_minimum_despite_collinear_features(planted, training):
    for fold, model in HuberRegression().fit(training, planted.folds):
        x, y = planted.train(fold)
        reached = huber_objective(
            x, y, model.raw_intercept, model.coefficients, model.scale
        )
        assert model.objective == pytest.approx(reached, rel=1e-12)
        assert reached == pytest.approx(
            huber_objective(x, y, *brute_force_huber(x, y)), rel=1e-10
        )


def test_huber_subset_ignores_absent_names(planted, training):
    [(_, model)] = HuberRegression(features=("bm", "absent", "mvel1")).fit(
        training, [planted.fold]
    )
    x, y = planted.train()
    intercept, slopes, scale = brute_force_huber(x[:, [1, 0]], y)
    assert_allclose(
        [model.raw_intercept, *model.coefficients, model.scale],
        [intercept, *slopes, scale],
        atol=1e-7,
    )
    assert model.importances(LAYOUT.names) == pytest.approx(
        {"bm": slopes[0], "mvel1": -slopes[1]}, abs=1e-7
    )


EDGE_CASES = {
    "mostly zero targets": {
        "alter_target": lambda y, years: np.where(np.arange(len(y)) % 10 < 7, np.nan, y)
    },
    "huge outliers": {
        "alter_target": lambda y, years: np.where(np.arange(len(y)) % 50 == 1, 1e4, y)
    },
    "about as many rows as features": {"stocks": 5, "months": [6]},
    "fewer rows than features": {"stocks": 2, "months": [6]},
}


@pytest.mark.parametrize("case", EDGE_CASES)
def test_huber_fit_survives_hard_cases(spark, case):
    planted = SyntheticPanel(spark, **{"stocks": 10, **EDGE_CASES[case]})
    with planted.training_set(1) as training:
        [(_, model)] = HuberRegression().fit(training, [planted.fold])
    x, y = planted.train()
    assert model.scale > 0
    assert model.objective == pytest.approx(
        huber_objective(x, y, model.raw_intercept, model.coefficients, model.scale)
    )
    assert model.objective <= huber_objective(x, y, *brute_force_huber(x, y, 3000)) * (
        1 + 1e-4
    )


@pytest.mark.parametrize("level", [0.0, 0.01])
def test_constant_target_is_predicted_exactly(spark, level):
    planted = SyntheticPanel(
        spark, stocks=5, alter_target=lambda y, years: np.full_like(y, level)
    )
    with planted.training_set(1) as training:
        for learner in (HuberRegression(), ComponentRegression()):
            [(_, model)] = learner.fit(training, [planted.fold])
            assert_allclose(model.predict(planted.x.T), level, atol=1e-9)
        assert list(ElasticNetHuber().fit(training, [planted.fold])) == [
            (planted.fold, None)
        ]


def test_components_are_the_leading_eigenvectors(planted, training):
    x, _ = planted.train()
    covariance = np.cov(standardize(x, x).T)
    moments = training.moments([planted.fold])[planted.fold]
    leading = moments.components(6)
    assert_allclose(leading.variances, np.linalg.svd(covariance, compute_uv=False)[:6])
    assert_allclose(
        leading.directions @ covariance,
        leading.variances[:, None] * leading.directions,
        atol=1e-10,
    )
    assert_allclose(leading.directions @ leading.directions.T, np.eye(6), atol=1e-12)
    assert (leading.directions.max(axis=1) >= -leading.directions.min(axis=1)).all()
    assert len(moments.components(1000).variances) == len(LAYOUT.names)


def test_component_regression_equals_a_robust_fit_on_the_scores(planted, training):
    candidates = ComponentRegression(component_counts=(1, 2, 8)).candidates(
        training, [planted.fold]
    )
    x, y = planted.train()
    directions = np.linalg.svd(standardize(x, x), full_matrices=False)[2]
    for candidate in candidates:
        leading = directions[: candidate.settings["n_components"]].T
        intercept, slopes, _ = brute_force_huber(standardize(x, x) @ leading, y)
        expected = intercept + standardize(planted.x, x) @ leading @ slopes
        assert_allclose(candidate.model.predict(planted.x.T), expected, atol=1e-6)
        assert_allclose(
            list(candidate.model.importances(LAYOUT.names).values()),
            np.abs(leading @ slopes),
            atol=1e-7,
        )
        assert candidate.val_r2 == pytest.approx(
            r2(candidate.model, *planted.validation())
        )
    best = max(candidate.val_r2 for candidate in candidates)
    assert [candidate.chosen for candidate in candidates] == [
        candidate.val_r2 == best for candidate in candidates
    ]
    assert not candidates[0].chosen


@pytest.mark.parametrize("alpha, l1_ratio", [(1e-4, 0.5), (1e-2, 0.5), (1e-3, 1.0)])
def test_elastic_net_meets_its_optimality_conditions(
    planted, training, alpha, l1_ratio
):
    slopes, objective = training.moments([planted.fold])[planted.fold].elastic_net(
        alpha, l1_ratio
    )
    x, y = planted.train()
    z = standardize(x, x)
    errors = y - y.mean() - z @ slopes
    pull = z.T @ errors / len(y)
    l1 = alpha * l1_ratio
    l2 = alpha * (1 - l1_ratio)
    used = slopes != 0
    assert used.any() and not used[LAYOUT.names.index("flat")]
    assert_allclose(
        pull[used], l1 * np.sign(slopes[used]) + l2 * slopes[used], atol=1e-9
    )
    assert (np.abs(pull[~used]) <= l1 + 1e-9).all()
    assert objective == pytest.approx(
        np.mean(errors**2) / 2 + l1 * np.abs(slopes).sum() + l2 * slopes @ slopes / 2
    )


def test_selected_features_are_refitted_robustly(planted, training):
    [candidate] = ElasticNetHuber(alphas=(10.0, 1e-2)).candidates(
        training, [planted.fold]
    )
    x, y = planted.train()
    z = standardize(x, x)[:, candidate.model.columns]
    assert candidate.chosen and candidate.settings["alpha"] == 1e-2
    assert candidate.model.objective == pytest.approx(
        huber_objective(z, y, *brute_force_huber(z, y)), rel=1e-10
    )
    assert "noise" not in candidate.model.importances(LAYOUT.names)
    assert r2(candidate.model, *planted.held_out()) > 0.15


def test_first_candidate_wins_without_validation_rows(spark):
    planted = SyntheticPanel(spark, stocks=5, years=[*range(2000, 2005), 2007])
    with planted.training_set(2) as training:
        candidates = ComponentRegression(component_counts=(2, 8)).candidates(
            training, [planted.fold]
        )
    assert [(candidate.val_r2, candidate.chosen) for candidate in candidates] == [
        (None, True),
        (None, False),
    ]


def test_a_subset_of_characteristics_needs_no_other_column(planted):
    unreadable = planted.panel.rows.repartition(2).withColumn(
        "noise", F.expr("double(raise_error('read'))")
    )
    with TrainingSet(unreadable, LAYOUT, planted.fold) as training:
        [(_, model)] = HuberRegression(features=("bm", "mvel1")).fit(
            training, [planted.fold]
        )
    assert r2(model, *planted.held_out()) > 0.15


@pytest.mark.parametrize(
    "limit, learner",
    [
        ("huber._MAX_PASSES", HuberRegression()),
        ("moments._NET_MAX_STEPS", ElasticNetHuber()),
    ],
)
def test_a_fit_that_does_not_converge_fails(
    planted, training, monkeypatch, limit, learner
):
    monkeypatch.setattr(f"rankfold.models.{limit}", 1)
    with pytest.raises(ArithmeticError, match="did not converge"):
        list(learner.fit(training, [planted.fold]))

"""Parameters, tuning results, predictions and feature importances of individual models on the latest fold."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rankfold.concurrency import map_concurrently
from rankfold.functions.frames import create_local_dataframe
from rankfold.models import LEARNERS, Model, TrainingSet, score, with_predictions
from rankfold.models.linear import SELECTION_THRESHOLD
from rankfold.models.neural import observed_importances
from rankfold.models.tuning import Candidate, chosen
from rankfold.operators.folds import Fold, FoldConfig
from rankfold.plans.panel import Panel
from rankfold.queries.panel import full_panel
from rankfold.storage import Workspace

_LINEAR_MODELS = ("OLS+H", "OLS-3+H", "ENet+H")
_NEURAL_MODELS = ("NN2", "NN4")


@dataclass(frozen=True)
class _LatestFoldContext:
    """The stored panel, its folds and the training set for the latest fold."""

    panel: Panel
    folds: Sequence[Fold]
    training: TrainingSet

    @property
    def fold(self) -> Fold:
        return self.folds[-1]

    @property
    def names(self) -> list[str]:
        return self.panel.layout.names

    def fit(self, names: Sequence[str]) -> dict[str, Model]:
        """Fit the named models concurrently, omitting any whose learner returns no model."""
        models = map_concurrently(
            self.training.spark,
            lambda name: dict(LEARNERS[name].fit(self.training, [self.fold]))[
                self.fold
            ],
            names,
        )
        return {name: model for name, model in zip(names, models) if model is not None}

    def score(
        self,
        predictors: Sequence[Callable],
        predictor_metadata: Sequence[dict],
        outputs: int = 1,
    ) -> DataFrame:
        """Return one row per panel row and predictor, with its metadata, ``outputs`` and their mean ``y_pred``."""
        prediction_structs = (
            F.struct(
                F.expr(f"slice(predictions, {i * outputs + 1}, {outputs}) AS outputs"),
                *(F.lit(value).alias(name) for name, value in metadata.items()),
            )
            for i, metadata in enumerate(predictor_metadata)
        )
        return (
            with_predictions(self.panel.rows, self.panel.layout, predictors)
            .withColumn("fold_role", F.expr(self.fold.role()))
            .select(
                "permno",
                "month_end",
                "fold_role",
                "y_true",
                F.inline(F.array(*prediction_structs)),
            )
            .selectExpr(
                "*",
                f"({' + '.join(f'outputs[{i}]' for i in range(outputs))}) / {outputs} AS y_pred",
            )
        )

    def score_candidates(self, candidates: Sequence[Candidate]) -> DataFrame:
        predictor_metadata = [
            {**c.settings, "val_r2": c.val_r2, "chosen": c.chosen} for c in candidates
        ]
        return self.score([c.model.predict for c in candidates], predictor_metadata)


def _run_on_latest_fold(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    compute: Callable[[_LatestFoldContext], DataFrame | Iterable[tuple]],
    schema: str,
    sums_only: bool = False,
    cache: bool = True,
) -> DataFrame:
    """Run ``compute`` and cast its result to ``schema``; return no rows if the panel is too short for a fold."""
    panel = full_panel(data_dir, Workspace(spark, out_dir))
    folds = FoldConfig().folds(panel.month_rows)
    if not folds:
        return create_local_dataframe(spark, [], schema)
    with TrainingSet(
        panel.rows, panel.layout, folds[-1], sums_only=sums_only, cache=cache
    ) as training:
        result = compute(_LatestFoldContext(panel, folds, training))
        if not isinstance(result, DataFrame):
            return create_local_dataframe(spark, result, schema)
    return result.select(
        [F.col(field.name).cast(field.dataType) for field in StructType.fromDDL(schema)]
    )


def huber_regression(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the coefficients of a Huber regression on all features."""

    def compute_coefficients(ctx: _LatestFoldContext) -> Iterable[tuple]:
        model = ctx.fit(["OLS+H"])["OLS+H"]
        fold = ctx.fold
        terms = [
            ("intercept", model.raw_intercept),
            *model.named_coefficients(ctx.names).items(),
        ]
        for feature_no, (name, value) in enumerate(terms):
            yield feature_no, name, fold.test_year, fold.n_train, model.objective, value, model.scale

    schema = (
        "feature_no int, feature string, test_year int, n_train bigint, objective double, coefficient double, "
        "huber_scale double"
    )
    return _run_on_latest_fold(
        spark, data_dir, out_dir, compute_coefficients, schema, sums_only=True
    )


def huber_subset(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the size, value and momentum benchmark model on every fold and return its coefficients."""

    def compute_coefficients(ctx: _LatestFoldContext) -> Iterable[tuple]:
        learner = LEARNERS["OLS-3+H"]
        for fold, model in learner.fit(ctx.training, ctx.folds):
            coefficients = map(
                model.named_coefficients(ctx.names).get, learner.features
            )
            yield fold.test_year, fold.n_train, model.raw_intercept, *coefficients, model.scale

    schema = (
        "test_year int, n_train bigint, intercept double, coef_mvel1 double, coef_bm double, coef_mom12m double, "
        "huber_scale double"
    )
    return _run_on_latest_fold(
        spark, data_dir, out_dir, compute_coefficients, schema, sums_only=True
    )


def principal_components(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the loadings of the leading principal components of the standardized training features."""

    def compute_loadings(ctx: _LatestFoldContext) -> Iterable[tuple]:
        moments = ctx.training.moments([ctx.fold])[ctx.fold]
        pca = moments.components(max(LEARNERS["PCR"].component_counts))
        for component_no, (variance, direction) in enumerate(
            zip(pca.variances.tolist(), pca.directions.tolist()), 1
        ):
            variance_ratio = (
                variance / pca.total_variance if pca.total_variance else None
            )
            for name, loading in zip(ctx.names, direction):
                yield component_no, name, variance, variance_ratio, loading

    schema = "component int, feature string, explained_variance double, variance_share double, loading double"
    return _run_on_latest_fold(
        spark, data_dir, out_dir, compute_loadings, schema, sums_only=True, cache=False
    )


def component_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Project every row onto the leading principal components of the training set."""

    def compute_scores(ctx: _LatestFoldContext) -> DataFrame:
        moments = ctx.training.moments([ctx.fold])[ctx.fold]
        weights = (
            moments.components(max(LEARNERS["PCR"].component_counts)).directions
            / moments.divisor
        )
        center = moments.center[:, None]
        projected_df = with_predictions(
            ctx.panel.rows, ctx.panel.layout, [lambda x: weights @ (x - center)]
        )
        return projected_df.selectExpr(
            "*", f"{ctx.fold.role()} AS fold_role", "predictions AS scores"
        )

    schema = "permno bigint, month_end date, fold_role string, scores array<double>"
    return _run_on_latest_fold(
        spark, data_dir, out_dir, compute_scores, schema, sums_only=True, cache=False
    )


def component_regression(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return validation and test predictions for 10 and 30 principal components, flagging the selected model."""

    def compute_predictions(ctx: _LatestFoldContext) -> DataFrame:
        candidates = LEARNERS["PCR"].candidates(ctx.training, [ctx.fold])
        return ctx.score_candidates(candidates).filter("fold_role != 'train'")

    schema = (
        "candidate int, permno bigint, month_end date, n_components int, fold_role string, y_true double, "
        "y_pred double, val_r2 double, chosen boolean"
    )
    return _run_on_latest_fold(
        spark, data_dir, out_dir, compute_predictions, schema, sums_only=True
    )


def importance_components(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Map the coefficients of the selected principal component regression back to per-feature effects."""

    def compute_effects(ctx: _LatestFoldContext) -> Iterable[tuple]:
        best = chosen(LEARNERS["PCR"].candidates(ctx.training, [ctx.fold]), ctx.fold)
        for name, effect in best.model.named_coefficients(ctx.names).items():
            yield name, ctx.fold.test_year, best.settings[
                "n_components"
            ], best.model.intercept, effect, abs(effect)

    schema = "feature string, test_year int, n_components int, intercept double, effect double, importance double"
    return _run_on_latest_fold(
        spark, data_dir, out_dir, compute_effects, schema, sums_only=True
    )


def elastic_net_select(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return squared-loss elastic net coefficients for each penalty, flagging the selected features."""

    def compute_coefficients(ctx: _LatestFoldContext) -> Iterable[tuple]:
        learner = LEARNERS["ENet+H"]
        moments = ctx.training.moments([ctx.fold])[ctx.fold]
        for alpha in learner.alphas:
            coefficients, objective = moments.elastic_net(alpha, learner.l1_ratios[0])
            for name, coefficient in zip(ctx.names, coefficients.tolist()):
                yield alpha, name, moments.n, objective, coefficient, abs(
                    coefficient
                ) > SELECTION_THRESHOLD

    schema = "alpha double, feature string, n_train bigint, objective double, coefficient double, selected boolean"
    return _run_on_latest_fold(
        spark,
        data_dir,
        out_dir,
        compute_coefficients,
        schema,
        sums_only=True,
        cache=False,
    )


def elastic_net_huber(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return predictions from Huber refits on the features selected at each penalty, flagging the selected model."""

    def compute_predictions(ctx: _LatestFoldContext) -> DataFrame | list:
        candidates = LEARNERS["ENet+H"].candidates(ctx.training, [ctx.fold])
        return ctx.score_candidates(candidates) if candidates else []

    schema = (
        "alpha double, permno bigint, month_end date, fold_role string, y_true double, n_selected int, "
        "y_pred double, val_r2 double, chosen boolean"
    )
    return _run_on_latest_fold(
        spark, data_dir, out_dir, compute_predictions, schema, sums_only=True
    )


def importance_linear(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the coefficients of the three linear models, with their absolute values as feature importances."""

    def compute_coefficients(ctx: _LatestFoldContext) -> Iterable[tuple]:
        for model_name, model in ctx.fit(_LINEAR_MODELS).items():
            intercept = (
                model.intercept if model_name == "ENet+H" else model.raw_intercept
            )
            for name, value in model.named_coefficients(ctx.names).items():
                yield model_name, name, ctx.fold.test_year, intercept, value, abs(value)

    schema = "model_name string, feature string, test_year int, intercept double, coefficient double, importance double"
    return _run_on_latest_fold(
        spark, data_dir, out_dir, compute_coefficients, schema, sums_only=True
    )


def forest_tuning(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the size and error metrics of a small forest at each grid search point, flagging the selected one."""

    def run_grid_search(ctx: _LatestFoldContext) -> Iterable[tuple]:
        fold = ctx.fold
        candidates, forests = LEARNERS["RF"].candidates(ctx.training, fold)
        error_sums = forests.squared_errors(
            ctx.panel.rows.filter(f"year <= {fold.last_train_year}"), ctx.panel.layout
        )
        for position, (candidate, n_leaves, (sse, _)) in enumerate(
            zip(candidates, forests.leaf_counts(), error_sums), 1
        ):
            hyperparams = (
                candidate.settings["max_features"],
                candidate.settings["min_leaf"],
            )
            counts = fold.n_train, fold.n_validation, n_leaves
            yield position, *hyperparams, *counts, sse / fold.n_train, candidate.val_r2, candidate.chosen

    schema = (
        "grid_position int, max_features int, min_leaf int, n_train bigint, n_validation bigint, "
        "n_leaves bigint, train_mse double, val_r2 double, chosen boolean"
    )
    return _run_on_latest_fold(spark, data_dir, out_dir, run_grid_search, schema)


def random_forest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score every row with the full-size random forest, using the tuned hyperparameters."""

    def compute_predictions(ctx: _LatestFoldContext) -> DataFrame:
        best = LEARNERS["RF"].tuned(ctx.training, ctx.fold)
        hyperparam_exprs = (
            f"{value} AS {name}" for name, value in best.settings.items()
        )
        scored_df = score(best.model, ctx.panel.rows, ctx.panel.layout)
        return scored_df.selectExpr(
            "*", f"{ctx.fold.role()} AS fold_role", *hyperparam_exprs
        )

    schema = "permno bigint, month_end date, fold_role string, y_true double, max_features int, min_leaf int, y_pred double"
    return _run_on_latest_fold(spark, data_dir, out_dir, compute_predictions, schema)


def importance_forest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each feature's split count and share of the squared error reduction in the tuned forest."""

    def compute_importances(ctx: _LatestFoldContext) -> Iterable[tuple]:
        forest = ctx.fit(["RF"])["RF"]
        split_counts = forest.split_counts()
        for feature_index, (name, importance) in enumerate(
            forest.importances(ctx.names).items()
        ):
            yield name, ctx.fold.test_year, ctx.fold.n_train, split_counts[
                feature_index
            ], importance

    schema = "feature string, test_year int, n_train bigint, n_splits bigint, importance double"
    return _run_on_latest_fold(spark, data_dir, out_dir, compute_importances, schema)


def neural_net_training(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the per-epoch validation loss for one network of each depth, flagging the best epoch."""

    def compute_loss_history(ctx: _LatestFoldContext) -> Iterable[tuple]:
        def train_network(name: str):
            return dict(
                replace(LEARNERS[name], n_members=1).train(ctx.training, [ctx.fold])
            )[ctx.fold][0]

        for name, member in zip(
            _NEURAL_MODELS, map_concurrently(spark, train_network, _NEURAL_MODELS)
        ):
            improved_epochs = member.improved_epochs
            for epoch, loss in enumerate(member.losses, 1):
                yield name, epoch, ctx.fold.n_train, loss, epoch in improved_epochs, epoch == improved_epochs[
                    -1
                ]

    schema = "model_name string, epoch int, n_train bigint, val_mse double, improved boolean, kept boolean"
    return _run_on_latest_fold(spark, data_dir, out_dir, compute_loss_history, schema)


def neural_ensemble(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score every row with the ten-network ensemble of each depth, returning member predictions and their mean."""

    def compute_predictions(ctx: _LatestFoldContext) -> DataFrame:
        ensembles = ctx.fit(_NEURAL_MODELS)
        scored_df = ctx.score(
            [ensemble.member_predictions for ensemble in ensembles.values()],
            [{"model_name": name} for name in ensembles],
            outputs=LEARNERS["NN2"].n_members,
        )
        return scored_df.withColumnRenamed("outputs", "member_preds")

    schema = (
        "model_name string, permno bigint, month_end date, fold_role string, y_true double, "
        "member_preds array<double>, y_pred double"
    )
    return _run_on_latest_fold(spark, data_dir, out_dir, compute_predictions, schema)


def importance_gradient(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each ensemble's feature importances: its first member's normalized mean absolute input gradients.

    ``importance`` is computed over standard-normal probe inputs, and ``observed_importance`` over all
    training rows. Members train independently, so only the first one is trained here.
    """

    def compute_importances(ctx: _LatestFoldContext) -> Iterable[tuple]:
        def compute_model_importances(name: str) -> tuple[dict, dict]:
            model = dict(
                replace(LEARNERS[name], n_members=1).fit(ctx.training, [ctx.fold])
            )[ctx.fold]
            return model.importances(ctx.names), observed_importances(
                ctx.training, ctx.fold, model
            )

        for model_name, (probed, observed) in zip(
            _NEURAL_MODELS,
            map_concurrently(spark, compute_model_importances, _NEURAL_MODELS),
        ):
            for name in ctx.names:
                yield model_name, name, ctx.fold.test_year, probed[name], observed[name]

    schema = "model_name string, feature string, test_year int, importance double, observed_importance double"
    return _run_on_latest_fold(spark, data_dir, out_dir, compute_importances, schema)

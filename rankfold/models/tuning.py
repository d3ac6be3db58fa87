"""Select each fold's best candidate model by validation R-squared."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

import numpy as np

from rankfold.models.shard import Shard
from rankfold.models.training_set import PartialAggregates, TrainingSet
from rankfold.operators.accuracy import SCORE_TOLERANCE
from rankfold.operators.folds import Fold

_SCORING_ROWS = 16_384


@dataclass(frozen=True)
class Candidate:
    """A model fitted on a fold's training rows with one hyperparameter combination from the grid."""

    fold: Fold
    settings: Mapping[str, Any]
    model: Any
    val_r2: float | None = None
    chosen: bool = False


def evaluate_candidates(
    training_set: TrainingSet, candidates: Sequence[Candidate]
) -> list[Candidate]:
    """Score all candidates in one pass and flag the best in each fold, without refitting."""
    sums = training_set.total(_validation_sums, candidates) if candidates else {}
    return mark_best(candidates, [sums.get(i, (0, 0)) for i in range(len(candidates))])


def mark_best(
    candidates: Sequence[Candidate], sums_of_squares: Sequence[tuple[float, float]]
) -> list[Candidate]:
    """Flag the best candidate in each fold, given the sums of squared validation errors and targets.

    The first candidate is selected on a tie, or when no score can be computed.
    """
    scores = [float(1 - sse / sst) if sst else None for sse, sst in sums_of_squares]
    best_indices = set()
    for fold in {candidate.fold for candidate in candidates}:
        fold_scores = {
            i: scores[i] or 0.0
            for i, candidate in enumerate(candidates)
            if candidate.fold == fold
        }
        best_indices.add(
            min(
                i
                for i, r2 in fold_scores.items()
                if r2 >= max(fold_scores.values()) - SCORE_TOLERANCE
            )
        )
    return [
        replace(candidate, val_r2=scores[i], chosen=i in best_indices)
        for i, candidate in enumerate(candidates)
    ]


def chosen(candidates: Sequence[Candidate], fold: Fold) -> Candidate | None:
    return next(
        (
            candidate
            for candidate in candidates
            if candidate.chosen and candidate.fold == fold
        ),
        None,
    )


def _validation_sums(
    shard: Shard, candidates: Sequence[Candidate]
) -> PartialAggregates:
    for fold in dict.fromkeys(candidate.fold for candidate in candidates):
        for features, target in shard.pieces(shard.validation(fold), _SCORING_ROWS):
            for i, candidate in enumerate(candidates):
                if candidate.fold == fold:
                    residuals = target - candidate.model.predict(features)
                    yield i, np.array([residuals @ residuals, target @ target])

"""Models that predict returns, each fitted in a series of Spark passes over a sharded training set.

Each pass aggregates every shard into sums whose size depends on the model, not on the row count. A single
pass is shared by all grid search candidates, all ensemble members and multiple folds.
"""

from rankfold.models.registry import LEARNERS, Learner, Model, learners_named, score
from rankfold.models.training_set import TrainingSet, with_predictions

__all__ = [
    "LEARNERS",
    "Learner",
    "Model",
    "TrainingSet",
    "learners_named",
    "score",
    "with_predictions",
]

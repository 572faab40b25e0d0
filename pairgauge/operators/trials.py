"""Holdout evaluation and cross-validation of models on labelled pairs."""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairgauge.operators.evaluation import OUTCOMES
from pairgauge.operators.features import TrainTestSplit, assign_fold
from pairgauge.operators.forest import ForestLearner
from pairgauge.operators.logistic import LogisticLearner, LogisticModel
from pairgauge.operators.saved_model import MatchModel
from pairgauge.operators.voting import VotingForest
from pairgauge.session import map_concurrently
from pairgauge.sources.schemas import DOUBLE, LONG, nullable_struct
from pairgauge.sources.scratch import materialize
from pairgauge.sources.small import collect_small, create_small_df

Learner = ForestLearner | LogisticLearner
Model = VotingForest | MatchModel | LogisticModel


@dataclass(frozen=True)
class Trial:
    """A model and its evaluation results. ``cells`` counts test rows by (label, prediction)."""

    model: Model | None
    labelled_rows: int
    match_rows: int
    cells: Mapping[tuple[float, float], int]

    @property
    def test_rows(self) -> int:
        return sum(self.cells.values())

    @property
    def correct_rows(self) -> int:
        return sum(
            count
            for (label, prediction), count in self.cells.items()
            if label == prediction
        )

    def figures(self) -> dict[str, int | float]:
        """Return the trial's counts and accuracy, keyed by output column name."""
        return {
            "labelled_rows": self.labelled_rows,
            "match_rows": self.match_rows,
            "test_rows": self.test_rows,
            "correct_rows": self.correct_rows,
            **{
                name: self.cells.get(divmod(i, 2), 0) for i, name in enumerate(OUTCOMES)
            },
            "accuracy": (
                self.correct_rows / self.test_rows if self.test_rows else float("nan")
            ),
        }

    def cell_table(self, spark: SparkSession, run_id: int) -> DataFrame:
        """Return the confusion matrix in the schema expected by the evaluation operators."""
        rows = [
            {
                "run_id": run_id,
                "label": label,
                "prediction": prediction,
                "row_count": count,
            }
            for (label, prediction), count in self.cells.items()
        ]
        schema = nullable_struct(
            run_id=LONG, label=DOUBLE, prediction=DOUBLE, row_count=LONG
        )
        return create_small_df(spark, rows, schema)


# Placeholder for a trial with no training rows.
UNTRAINED_TRIAL = Trial(model=None, labelled_rows=0, match_rows=0, cells={})


def evaluate_model(model: Model, labelled: DataFrame, is_test: Column) -> Trial:
    """Compute label counts and the test set's confusion matrix in one scan."""
    counts = (
        model.score(labelled)
        .groupBy(is_test.alias("is_test"), "label", "prediction")
        .agg(F.count("*").alias("rows"))
    )
    label_counts, confusion_matrix = Counter(), {}
    for row in collect_small(
        counts, 2 * len(OUTCOMES), "counts of a binary classifier"
    ):
        label_counts[row.label] += row.rows
        if row.is_test:
            confusion_matrix[row.label, row.prediction] = row.rows
    return Trial(model, label_counts.total(), label_counts[1], confusion_matrix)


def run_holdout_trial(
    labelled: DataFrame,
    features: Sequence[str],
    learner: Learner,
    split: TrainTestSplit = TrainTestSplit(),
) -> Trial:
    """Fit a model on the training set and evaluate it on the test set."""
    model = learner.fit(labelled.filter(split.is_training()), features)
    return evaluate_model(model, labelled, ~split.is_training())


def _get_superset_learner(
    learner: ForestLearner, learners: Sequence[ForestLearner]
) -> ForestLearner:
    """Return a learner whose forest can be pruned to each size variant of ``learner``.

    Variants differ only in tree count and depth. A single-tree model uses all rows and features,
    so it cannot be pruned from a larger forest.
    """

    def get_group_key(candidate: ForestLearner) -> ForestLearner:
        return replace(candidate, num_trees=min(candidate.num_trees, 2), max_depth=0)

    variants = [
        other for other in learners if get_group_key(other) == get_group_key(learner)
    ]
    return replace(
        learner,
        num_trees=max(variant.num_trees for variant in variants),
        max_depth=max(variant.max_depth for variant in variants),
    )


def cross_validate(
    labelled: DataFrame,
    features: Sequence[str],
    learners: Sequence[ForestLearner],
    folds: int,
) -> dict[tuple[ForestLearner, int], Trial]:
    """Run k-fold cross-validation, returning one trial per learner and held-out fold.

    Trees are grown independently and top-down, so the first n trees of a forest, pruned to a given
    depth, form a random forest of that size and depth. One fit per fold therefore covers all sizes.
    """
    df = materialize(labelled.select("pair_id", "label", *features))
    is_test = [assign_fold(folds) == fold for fold in range(folds)]
    superset_learners = {
        learner: _get_superset_learner(learner, learners) for learner in learners
    }

    def run_per_fold(
        func: Callable, selected_learners: Iterable[ForestLearner]
    ) -> dict:
        tasks = list(product(dict.fromkeys(selected_learners), range(folds)))
        return dict(
            zip(
                tasks,
                map_concurrently(df.sparkSession, lambda args: func(*args), tasks),
            )
        )

    def fit(learner: ForestLearner, fold: int) -> VotingForest:
        return learner.fit(df.filter(~is_test[fold]), features)

    forests = run_per_fold(fit, superset_learners.values())

    def evaluate(learner: ForestLearner, fold: int) -> Trial:
        model = forests[superset_learners[learner], fold].pruned(
            learner.num_trees, learner.max_depth
        )
        return evaluate_model(model, df, is_test[fold])

    return run_per_fold(evaluate, learners)

"""Tests for the learners on small datasets with known results."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import avg, col, lit, when

from pairgauge.operators.features import (
    EmptyTrainingSetError,
    TrainTestSplit,
    deterministic_rand,
    feature_vector,
    assign_fold,
)
from pairgauge.operators.forest import ForestLearner
from pairgauge.operators.logistic import LogisticLearner
from pairgauge.operators.saved_model import MatchModel
from pairgauge.operators.trials import evaluate_model, cross_validate, run_holdout_trial
from pairgauge.sources.schemas import DOUBLE, LONG, nullable_struct
from pairgauge.sources.scratch import materialize
from pairgauge.sources.small import create_small_df
from pairgauge.spec import Characteristic, LinkageSpec
from tests.support import assert_rows, fit_reference_weights

FEATURES = ["near", "flag", "constant"]
SCHEMA = nullable_struct(pair_id=LONG, **dict.fromkeys(FEATURES, DOUBLE), label=DOUBLE)
SMALL_FOREST = ForestLearner(num_trees=7)


@pytest.fixture(scope="module")
def labelled(spark):
    """Rows that match if ``near`` is below 0.3 and ``flag`` is set, with 5% label noise."""
    rng, rows = random.Random(1), []
    for pair_id in range(3000):
        near = max(0.0, rng.uniform(-0.5, 1))
        flag = float(rng.random() < 0.7)
        label = float((near < 0.3 and flag == 1) != (rng.random() < 0.05))
        rows.append(dict(zip(SCHEMA.names, (pair_id, near, flag, 1.0, label))))
    return materialize(create_small_df(spark, rows, SCHEMA))


@pytest.fixture(scope="module")
def trial(labelled):
    return run_holdout_trial(labelled, FEATURES, SMALL_FOREST)


@pytest.mark.parametrize(("least", "greatest"), [(0.9001, 0.9005), (5_000, 105_000)])
def test_tree_splits_on_feature_regardless_of_scale(spark, least, greatest):
    fraction = col("pair_id") * 7919 % 3000 / 3000
    columns = {
        "value": least + fraction * (greatest - least),
        "label": (fraction > 0.5).cast("double"),
    }
    df = spark.range(3000).toDF("pair_id").withColumns(columns)
    assert (
        run_holdout_trial(df, ["value"], ForestLearner(num_trees=1)).figures()[
            "accuracy"
        ]
        > 0.95
    )


def test_training_and_scoring_handle_infinite_values(labelled):
    infinite_values = when(col("label") == 1, math.inf).when(
        col("pair_id") < 1000, -math.inf
    )
    df = labelled.withColumn("near", infinite_values.otherwise(col("near")))
    metrics = run_holdout_trial(df, FEATURES, ForestLearner(num_trees=1)).figures()
    assert metrics["labelled_rows"] == 3000 and metrics["accuracy"] > 0.97


def test_forest_accuracy_is_close_to_spark_ml_baseline_on_large_dataset(spark):
    feature_columns = {
        name: deterministic_rand(["pair_id"], seed)
        for seed, name in enumerate(FEATURES)
    }
    is_match = (
        feature_columns["near"]
        + feature_columns["flag"] / 2
        + deterministic_rand(["pair_id"], 9) / 2
        > 1
    )
    columns = {**feature_columns, "label": is_match.cast("double")}
    df = materialize(spark.range(90_000).toDF("pair_id").withColumns(columns))
    vectors_df = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(df)
    baseline = RandomForestClassifier(numTrees=24, maxDepth=4, seed=1)
    predictions_df = baseline.fit(
        vectors_df.filter(TrainTestSplit().is_training())
    ).transform(vectors_df)
    is_correct = (col("label") == col("prediction")).cast("int")
    expected = (
        predictions_df.filter(~TrainTestSplit().is_training())
        .agg(avg(is_correct))
        .first()[0]
    )

    full_trial = run_holdout_trial(df, FEATURES, ForestLearner(num_trees=24))
    assert full_trial.figures()["accuracy"] == pytest.approx(expected, abs=0.01)
    capped_learner = ForestLearner(num_trees=24, max_fit_rows=5000)
    with capped_learner.prepared(df, FEATURES) as sampled_df:
        assert sampled_df.count() == pytest.approx(5000, rel=0.06)
    assert (
        run_holdout_trial(df, FEATURES, capped_learner).test_rows
        == full_trial.test_rows
    )


def test_forest_learns_labelling_rule(trial):
    assert trial.figures()["accuracy"] > 0.92


def test_fit_is_independent_of_partitioning_and_test_rows(labelled, trial):
    is_training = TrainTestSplit().is_training()
    corrupted_columns = {
        name: when(is_training, col(name)).otherwise(1.0) for name in ("near", "label")
    }
    rerun = run_holdout_trial(
        labelled.withColumns(corrupted_columns).repartition(5), FEATURES, SMALL_FOREST
    )
    assert rerun.model.listing == trial.model.listing


def test_votes_match_spark_ml_tree_predictions(labelled, trial):
    with SMALL_FOREST.prepared(
        labelled.filter(TrainTestSplit().is_training()), FEATURES
    ) as train_df:
        forest = SMALL_FOREST.grow(train_df)
    vectors_df = labelled.select("pair_id", feature_vector(FEATURES))
    votes = Counter()
    for tree in forest.trees:
        votes.update(
            dict(tree.transform(vectors_df).select("pair_id", "prediction").collect())
        )
    expected = [
        (pair_id, count / SMALL_FOREST.num_trees) for pair_id, count in votes.items()
    ]
    assert_rows(trial.model.score(labelled).select("pair_id", "probability"), expected)


def test_saved_forest_round_trips_and_rejects_overwrite(
    spark, labelled, trial, tmp_path
):
    label, *features = [Characteristic(name, 1.0, 0.0) for name in ["label", *FEATURES]]
    model = MatchModel(trial.model, LinkageSpec("made up", label, tuple(features)))
    model.save(spark, location := str(tmp_path / "model"))
    loaded = MatchModel.load(spark, location)
    assert (loaded.spec, loaded.forest.trees) == (model.spec, trial.model.trees)
    assert_rows(loaded.score(labelled), trial.model.score(labelled).collect())
    with pytest.raises(Exception, match="already exists"):
        model.save(spark, location)


def test_every_row_is_tested_in_exactly_one_fold(labelled):
    learner = ForestLearner(num_trees=1, max_depth=2)
    trials = cross_validate(labelled, FEATURES, [learner], folds=3)
    assert sum(fold_trial.test_rows for fold_trial in trials.values()) == 3000
    assert (
        evaluate_model(trials[learner, 1].model, labelled, assign_fold(3) == 1)
        == trials[learner, 1]
    )


@pytest.mark.parametrize("depth", [1, 2])
def test_pruned_tree_matches_tree_trained_to_same_depth(labelled, depth):
    pruned_model = ForestLearner(num_trees=1).fit(labelled, FEATURES).pruned(1, depth)
    shallow_model = ForestLearner(num_trees=1, max_depth=depth).fit(labelled, FEATURES)
    assert_rows(pruned_model.score(labelled), shallow_model.score(labelled).collect())


def test_cross_validation_reuses_forest_fit_but_fits_single_tree_separately(labelled):
    tree = ForestLearner(num_trees=1)
    stumps = ForestLearner(num_trees=3, max_depth=1)
    trials = cross_validate(labelled, FEATURES, [tree, stumps, SMALL_FOREST], folds=2)
    train_df = labelled.filter(assign_fold(2) != 0)
    for learner in (tree, SMALL_FOREST):
        assert trials[learner, 0].model.trees == learner.fit(train_df, FEATURES).trees
    pruned_trees = trials[stumps, 0].model.trees
    assert len(pruned_trees) == 3 and max(map(max, pruned_trees.values())) <= 3
    assert all(
        pruned_trees[tree_no][1] == trials[SMALL_FOREST, 0].model.trees[tree_no][1]
        for tree_no in pruned_trees
    )


@pytest.mark.parametrize("label", [0.0, 1.0])
def test_forest_trained_on_single_class_always_predicts_that_class(labelled, label):
    model = SMALL_FOREST.fit(labelled.withColumn("label", lit(label)), FEATURES)
    assert_rows(model.score(labelled).select("prediction").distinct(), [(label,)])


def test_logistic_weights_minimise_log_loss_with_constant_feature(labelled):
    model = LogisticLearner(max_iterations=500, tolerance=1e-12).fit(labelled, FEATURES)
    samples = np.array(labelled.select(*FEATURES, "label").collect())
    expected = fit_reference_weights(samples[:, :-1], samples[:, -1])
    assert list(model.weights.values()) == pytest.approx(expected, rel=1e-4)


@pytest.mark.parametrize("learner", [SMALL_FOREST, LogisticLearner()])
def test_empty_training_set_raises(labelled, learner):
    with pytest.raises(EmptyTrainingSetError):
        run_holdout_trial(labelled, FEATURES, learner, TrainTestSplit(train_share=0))

"""Tests for random forests trained on aggregated row counts, with Spark ML as the reference."""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, floor, greatest, lit, when

from pairgauge.operators import counted_forest
from pairgauge.operators.bootstrap import make_histogram_fn
from pairgauge.operators.features import deterministic_rand
from pairgauge.operators.forest import ForestLearner
from pairgauge.operators.trials import run_holdout_trial
from pairgauge.plans.models import experiments
from pairgauge.sources.schemas import DEED_PAIRS, LINKAGE_SPECS
from pairgauge.sources.scratch import materialize
from pairgauge.spec import ADDRESS, APN, BUYER, DEED_LINKAGE
from tests.support import add_rows, collect_by_key, make_spec_rows

FEATURES = ["near", "steps", "wild"]
COUNT_BASED_LEARNER = ForestLearner(num_trees=48, max_row_draws=0)
LARGE_ROW_COUNT = 300_000


@pytest.fixture(scope="module")
def labelled(spark):
    """Build noisily labelled rows with zero-inflated, low-cardinality and non-finite features."""
    near, steps, wild, noise = (
        deterministic_rand(["pair_id"], seed) for seed in range(4)
    )
    columns = {
        "near": greatest(near - 0.3, lit(0.0)),
        "steps": floor(steps * 5) / 5,
        "wild": when(wild > 0.9, math.inf)
        .when(wild < 0.1, -math.inf)
        .otherwise(wild * 1e5),
        "label": (near + (steps + wild + noise) / 2 > 1.3).cast("double"),
    }
    return materialize(spark.range(9001).toDF("pair_id").withColumns(columns))


@pytest.fixture(scope="module")
def many_pairs(spark, tmp_path_factory):
    """Write synthetic pairs. Every third is a match, and the address score predicts the label."""
    data_dir = tmp_path_factory.mktemp("many")
    pair_id = col("id")
    score = when(pair_id % 3 == 0, 0).otherwise(1)
    column_values = dict.fromkeys(DEED_LINKAGE.feature_names, 0)
    column_values |= {"pair_id": pair_id, APN.name: score, ADDRESS.name: score}
    column_values[BUYER.name] = when(pair_id % 10 > 0, score)
    columns = [
        lit(column_values.get(field.name)).cast(field.dataType).alias(field.name)
        for field in DEED_PAIRS.schema
    ]
    spark.range(LARGE_ROW_COUNT).select(*columns).write.parquet(
        str(data_dir / "deed_pairs.parquet")
    )
    spec_rows = make_spec_rows("address", [(APN.name, 0, 1), (ADDRESS.name, 0, 1)])
    return add_rows(data_dir, LINKAGE_SPECS, spec_rows)


@pytest.fixture
def without_row_draws(monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("Every row was to be drawn for every tree.")

    monkeypatch.setattr(ForestLearner, "grow", fail_if_called)


@pytest.fixture
def small_chunks(monkeypatch):
    monkeypatch.setattr(counted_forest, "CELLS_PER_CHUNK", 1000)


@pytest.mark.parametrize(
    ("impurity", "depth"), [("gini", 4), ("entropy", 3), ("gini", 0)]
)
def test_single_tree_matches_spark_ml(labelled, small_chunks, impurity, depth):
    learner = replace(
        COUNT_BASED_LEARNER, num_trees=1, impurity=impurity, max_depth=depth
    )
    actual = learner.fit(labelled, FEATURES)
    expected = replace(learner, max_row_draws=None).fit(labelled, FEATURES)
    assert actual.trees == expected.trees
    assert actual.importances == pytest.approx(expected.importances)


def test_forest_is_deterministic_and_matches_spark_ml_accuracy(labelled, small_chunks):
    actual = run_holdout_trial(labelled, FEATURES, COUNT_BASED_LEARNER)
    assert (
        run_holdout_trial(labelled.repartition(5), FEATURES, COUNT_BASED_LEARNER)
        == actual
    )
    expected = run_holdout_trial(
        labelled, FEATURES, replace(COUNT_BASED_LEARNER, max_row_draws=None)
    )
    assert actual.figures()["accuracy"] == pytest.approx(
        expected.figures()["accuracy"], abs=0.01
    )
    assert actual.model.importances == pytest.approx(
        expected.model.importances, abs=0.05
    )


def test_bootstrap_of_aggregated_cell_matches_row_level_sampling():
    cell = pa.record_batch({"bin": [0], "misses": [990_000], "matches": [10_000]})
    histogram_fn = make_histogram_fn(
        dict.fromkeys(range(2000), ({}, {1: [0]})), ["bin"], seed=11, bootstrap=True
    )
    sampled_counts = pa.Table.from_batches(histogram_fn((pa.scalar(0),), iter([cell])))
    for name, expected_count in {"rows": 1_000_000, "matches": 10_000}.items():
        assert np.mean(sampled_counts[name].to_numpy()) == pytest.approx(
            expected_count, rel=0.001
        )
        assert np.var(sampled_counts[name].to_numpy()) == pytest.approx(
            expected_count, rel=0.15
        )


def test_feature_subset_sizes_match_spark_ml():
    sizes = {
        "auto": 5,
        "all": 20,
        "sqrt": 5,
        "log2": 5,
        "onethird": 7,
        "2": 2,
        "30": 20,
        "0.5": 10,
    }
    assert {
        strategy: counted_forest.get_feature_subset_size(strategy, 20, 256)
        for strategy in sizes
    } == sizes


def test_spec_training_avoids_row_sampling_at_scale(
    spark, many_pairs, without_row_draws, store_dir
):
    (row,) = experiments.train_models_from_specs(spark, many_pairs, store_dir).collect()
    assert (row.labelled_rows, row.match_rows, row.accuracy) == (
        LARGE_ROW_COUNT,
        LARGE_ROW_COUNT // 3,
        1,
    )


def test_cross_validation_avoids_row_sampling_at_scale(
    spark, many_pairs, without_row_draws
):
    rows = experiments.cross_validate_forest(spark, many_pairs).collect()
    assert len(rows) == 12 and sum(row.test_rows for row in rows) == 4 * LARGE_ROW_COUNT
    assert sum(row.correct_rows for row in rows if row.is_chosen) == LARGE_ROW_COUNT


def test_null_policy_comparison_avoids_row_sampling_at_scale(
    spark, many_pairs, without_row_draws
):
    rows_by_policy = collect_by_key(
        experiments.compare_null_policies(spark, many_pairs), "policy"
    )
    metrics = {
        policy: (row.labelled_rows, row.accuracy)
        for policy, row in rows_by_policy.items()
    }
    assert metrics == {
        "zero": (LARGE_ROW_COUNT, 1),
        "one": (LARGE_ROW_COUNT, 1),
        "drop": (LARGE_ROW_COUNT * 9 // 10, 1),
    }

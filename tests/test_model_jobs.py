"""Tests for the model training jobs: holdout accuracy and persisted run artifacts."""

import math
import random
from collections import Counter, defaultdict
from dataclasses import astuple
from datetime import date, datetime
from pathlib import Path
from zoneinfo import ZoneInfo

import numpy as np
import pandas as pd
import pytest

from pairgauge.operators.features import TrainTestSplit
from pairgauge.operators.forest import ForestLearner
from pairgauge.operators.saved_model import MatchModel
from pairgauge.plans.documents.history import logged_label_metrics, unfinished_runs
from pairgauge.plans.documents.intake import (
    archive_metric_documents,
    correct_stored_forest_metrics,
)
from pairgauge.plans.models.experiments import (
    compare_methodologies,
    compare_null_policies,
    cross_validate_forest,
    train_models_from_specs,
)
from pairgauge.plans.models.outputs import (
    forest_feature_importance,
    forest_holdout_scores,
    logistic_match_probabilities,
    score_ambiguous_pairs,
    trained_forest_nodes,
)
from pairgauge.plans.models.promotion import (
    retrain_and_promote_job,
    score_with_live_model,
)
from pairgauge.plans.models.saved import score_with_saved_forest
from pairgauge.plans.models.training import (
    forest_model_job,
    generic_table_model_job,
    logistic_model_job,
    single_tree_job,
)
from pairgauge.plans.pairs.training_sets import train_test_split
from pairgauge.sources.reader import Source
from pairgauge.sources.schemas import (
    DEED_PAIRS,
    LINKAGE_SPECS,
    METRIC_DOCS,
    PAIR_VALUES,
    SAVED_FORESTS,
)
from pairgauge.sources.store import DocumentStore, Store
from pairgauge.sources.tables import Sink
from pairgauge.spec import ADDRESS, APN, BUYER, DEED_LINKAGE, DEED_PAIR_KEY
from tests.support import (
    FEATURES,
    NAN,
    VALUE_COLUMNS,
    add_rows,
    assert_rows,
    fit_reference_weights,
    day,
    collect_by_key,
    find_leaf,
    make_pair,
    read_table_rows,
    make_spec_rows,
)

SMALL_FOREST = ForestLearner(num_trees=15)


def made_up_pair(pair_id: int) -> dict:
    """Generate a synthetic pair with weakly predictive features, address being the strongest.

    Some pairs have an ambiguous parcel number score, and any value may be missing or out of range.
    """
    rng = random.Random(pair_id)
    is_match = rng.random() < 0.4

    def sample_score(hit_rate: float, match_mode: float) -> float:
        if rng.random() < (hit_rate if is_match else 0.05):
            return 0.0
        return round(rng.triangular(0, 1, match_mode if is_match else 1), 2)

    def sample_flag(hit_rate: float) -> int:
        return int(rng.random() < (hit_rate if is_match else 0.2))

    apn = rng.choice([float(not is_match)] * 9 + [0.5])
    scores = [apn, sample_score(0.6, 0), sample_score(0.3, 0.3), sample_score(0.3, 0.5)]
    scores = [rng.choice([score] * 50 + [None, NAN, -1.0, 1.5]) for score in scores]
    flags = [
        rng.choice([flag] * 30 + [None, -1])
        for flag in (sample_flag(0.6), sample_flag(0.4))
    ]
    return make_pair(
        pair_id, *scores, *flags, source_deed_id=pair_id % 1900, target_deed_id=0
    )


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    return add_rows(
        tmp_path_factory.mktemp("pairs"), DEED_PAIRS, map(made_up_pair, range(2000))
    )


@pytest.fixture(scope="module")
def given(data) -> pd.DataFrame:
    pairs = pd.DataFrame(read_table_rows(data, DEED_PAIRS)).set_index("pair_id")[
        VALUE_COLUMNS
    ]
    return pairs.assign(label=(pairs[APN.name] == 0).astype(float))


@pytest.fixture(scope="module")
def filled(given) -> pd.DataFrame:
    return given.fillna(
        {feature.name: feature.fill_value for feature in DEED_LINKAGE.features}
    )


def filter_unambiguous_pairs(pairs: pd.DataFrame) -> pd.DataFrame:
    return pairs[pairs[APN.name].isin([0, 1])]


def compute_best_rule_accuracy(pairs: pd.DataFrame) -> float:
    """Return the best accuracy of any rule that predicts a match from a single feature hit."""
    hits = [
        pairs[feature.name] == feature.hit_score for feature in DEED_LINKAGE.features
    ]
    return max((hit == pairs.label).mean() for hit in hits)


def assert_proportion(count: int, total: int, fraction: float) -> None:
    assert abs(count - fraction * total) <= 4 * math.sqrt(
        total * fraction * (1 - fraction)
    )


def assert_metrics_consistent(row, pairs: pd.DataFrame, test_fraction: float) -> None:
    """Assert that row counts match the input pairs and metrics match the confusion matrix."""
    assert (row.labelled_rows, row.match_rows) == (len(pairs), pairs.label.sum())
    assert_proportion(row.test_rows, len(pairs), test_fraction)
    matrix = np.array([[row.tn, row.fp], [row.fn, row.tp]])
    correct = matrix.diagonal()
    actual = matrix.sum(axis=1)
    predicted = matrix.sum(axis=0)
    assert matrix.sum() == row.test_rows
    metrics = {
        "accuracy": correct / actual,
        "weighted_precision": correct / predicted,
        "weighted_recall": correct / actual,
        "weighted_f1": 2 * correct / (actual + predicted),
        "weighted_fpr": (predicted - correct) / (row.test_rows - actual),
    }
    for name, per_label in metrics.items():
        assert row[name] == pytest.approx(np.average(per_label, weights=actual))


def test_forest_job_persists_model_run_log_and_metric_document(
    spark, data, filled, store_dir
):
    (row,) = forest_model_job(spark, data, store_dir).collect()
    assert_metrics_consistent(row, filter_unambiguous_pairs(filled), 0.4)
    assert row.accuracy >= compute_best_rule_accuracy(filter_unambiguous_pairs(filled))
    assert Path(row.model_location, "metadata").is_dir()

    store = Store(spark, store_dir)
    (document,) = store.documents.read("linkage_models").collect()
    assert (
        document.performance.confusion_matrix == f"{row.tn} {row.fp}\n{row.fn} {row.tp}"
    )
    assert [
        characteristic.name for characteristic in document.characteristic_list
    ] == VALUE_COLUMNS[::-1]
    assert (document.label_info.name, document.label_info.hits) == (
        APN.name,
        row.match_rows,
    )

    entries = store.run_log.read().orderBy("seq").collect()
    assert {entry.run_id for entry in entries} == {document.run_id}
    start_msg, test_error_msg, *_, matrix_msg, trees_msg, save_msg = [
        entry.message for entry in entries
    ]
    assert document.time_stamp in start_msg and test_error_msg.startswith(
        "Test Error = "
    )
    assert matrix_msg.endswith(document.performance.confusion_matrix)
    assert "Tree 255" in trees_msg and f"If ({ADDRESS.name} <= " in trees_msg
    assert save_msg == f"storing model to: {row.model_location}"
    logged_metrics = collect_by_key(
        logged_label_metrics(spark, Source(store_dir, "json")), "label"
    )
    assert logged_metrics[1.0].recall == pytest.approx(row.tp / (row.tp + row.fn))


def test_failed_save_is_logged_and_writes_no_document(
    spark, data, store_dir, monkeypatch
):
    def fail_save(model, spark, location):
        raise OSError("the disk is full")

    monkeypatch.setattr(MatchModel, "save", fail_save)
    with pytest.raises(OSError):
        forest_model_job(spark, data, store_dir, forest=SMALL_FOREST)
    (run,) = unfinished_runs(spark, Source(store_dir, "json")).collect()
    assert (run.stage, run.last_message) == (
        "storing",
        "Error running job: the disk is full",
    )


def test_tree_job_holds_out_20_percent(spark, data, filled, store_dir):
    (row,) = single_tree_job(spark, data, store_dir).collect()
    assert_metrics_consistent(row, filled, 0.2)
    assert row.node_count % 2 == 1 and row.node_count <= 31
    assert row.accuracy >= compute_best_rule_accuracy(filled) - 0.02
    (document,) = Store(spark, store_dir).documents.read("metrics").collect()
    assert document.performance.label_performance.startswith("Precision(0.0) = ")


def test_metrics_are_nan_for_empty_test_set(spark, data):
    (row,) = single_tree_job(
        spark, data, split=TrainTestSplit(train_share=1.0)
    ).collect()
    assert (
        row.test_rows == 0 and math.isnan(row.accuracy) and math.isnan(row.weighted_f1)
    )


def test_logistic_job_reaches_near_optimal_log_loss(spark, data, filled, store_dir):
    (row,) = logistic_model_job(spark, data, store_dir).collect()
    assert_metrics_consistent(row, filled, 0.4)
    features = filled[FEATURES].to_numpy()
    labels = filled.label.to_numpy()

    def log_loss(weights) -> float:
        return np.logaddexp(0, (1 - 2 * labels) * (features @ weights)).mean()

    assert log_loss(row.weights) <= log_loss(
        fit_reference_weights(features, labels)
    ) + 0.002 + 100 / len(labels)
    (document,) = Store(spark, store_dir).documents.read("linkage_metrics").collect()
    assert document.methodology == row.methodology == "LogisticRegressionWithLBFGS"


def test_logistic_probabilities_match_reference_model(spark, data, filled):
    features = filled[FEATURES].to_numpy()
    expected = 1 / (
        1 + np.exp(-features @ fit_reference_weights(features, filled.label.to_numpy()))
    )
    actual = collect_by_key(logistic_match_probabilities(spark, data), "pair_id")
    assert [actual[pair_id].probability for pair_id in filled.index] == pytest.approx(
        expected, rel=1e-3
    )


def test_holdout_accuracy_meets_single_feature_baseline(spark, data, filled):
    scores = forest_holdout_scores(spark, data).toPandas().set_index("pair_id")
    assert sorted(scores.index) == sorted(filter_unambiguous_pairs(filled).index)
    assert (scores.prediction == (scores.probability > 0.5)).all()
    holdout = scores[scores.split == "test"]
    assert_proportion(len(holdout), len(scores), 0.4)
    assert (holdout.prediction == holdout.label).mean() >= compute_best_rule_accuracy(
        filled.loc[holdout.index]
    )


def test_ambiguous_pairs_are_scored_by_saved_forest(spark, data, filled, store_dir):
    result_df = score_ambiguous_pairs(spark, data, store_dir)
    scores = result_df.toPandas().set_index("pair_id")
    labelled = scores.dropna(subset="label")
    assert (len(scores), len(labelled)) == (
        len(filled),
        len(filter_unambiguous_pairs(filled)),
    )
    assert (labelled.prediction == labelled.label).mean() >= compute_best_rule_accuracy(
        filter_unambiguous_pairs(filled)
    )
    assert (
        scores.join(filled[FEATURES]).groupby(FEATURES).probability.nunique().max() == 1
    )
    stored_df = Store(spark, store_dir).snapshot_table("scored_ambiguous_pairs").read()
    assert stored_df.count() == len(scores) - len(labelled)

    (location,) = Path(store_dir).glob("models/RandomForest/*")
    rescored_df = score_ambiguous_pairs(spark, data, model_location=str(location))
    assert_rows(rescored_df, result_df.collect())


def test_exported_nodes_match_logged_forest(spark, data, filled, store_dir):
    nodes = trained_forest_nodes(spark, data, store_dir).collect()
    trees = defaultdict(dict)
    for node in nodes:
        trees[node.tree_no][node.node_no] = node
    assert (
        sorted(trees) == list(range(256)) and max(node.node_no for node in nodes) <= 31
    )

    pairs = filter_unambiguous_pairs(filled)
    votes = [
        sum(tree[find_leaf(tree, row)].node_class for tree in trees.values())
        for row in pairs.to_dict("records")
    ]
    assert (
        (np.array(votes) > 128) == pairs.label
    ).mean() >= compute_best_rule_accuracy(pairs)
    _, entry = Store(spark, store_dir).run_log.read().orderBy("seq").collect()
    split_conditions = {
        f"If ({node.feature} <= {node.threshold})" for node in nodes if node.feature
    }
    assert split_conditions == {
        line.strip() for line in entry.message.splitlines() if "If (" in line
    }


def test_stored_nodes_and_saved_model_produce_same_scores(spark, data, store_dir):
    trained_forest_nodes(spark, data, store_dir)
    source = Source(data, locations={"saved_forests": f"{store_dir}/trained_forest"})
    node_scores_df = score_with_saved_forest(spark, source, forest_name="trained")
    (location,) = Path(store_dir).glob("models/RandomForest/*")
    model_scores_df = score_ambiguous_pairs(spark, data, model_location=str(location))
    assert_rows(
        node_scores_df.drop("match_votes"), model_scores_df.drop("label").collect()
    )


def test_feature_importances_are_ranked_and_sum_to_one(spark, data):
    ranked = forest_feature_importance(spark, data).toPandas().sort_values("rank")
    assert (
        sorted(ranked.feature) == sorted(FEATURES)
        and ranked.feature.iloc[0] == ADDRESS.name
    )
    assert (
        ranked.importance.sum() == pytest.approx(1)
        and ranked.importance.is_monotonic_decreasing
    )


def test_methodologies_are_evaluated_on_same_test_set(spark, data, filled, store_dir):
    results = collect_by_key(compare_methodologies(spark, data, store_dir), "model")
    assert len({(row.tp + row.fn, row.tn + row.fp) for row in results.values()}) == 1
    best_accuracy = max(row.accuracy for row in results.values())
    baseline = compute_best_rule_accuracy(filter_unambiguous_pairs(filled))
    for model, tolerance in {"logistic": 0.08, "tree": 0, "forest": 0}.items():
        assert results[model].accuracy >= baseline - tolerance
        assert results[model].is_best == (results[model].accuracy == best_accuracy)
    assert (
        len(
            collect_by_key(
                Store(spark, store_dir).documents.read("metrics"), "linkage_name"
            )
        )
        == 3
    )


def test_only_drop_policy_removes_rows(spark, data, given):
    pairs = filter_unambiguous_pairs(given)
    complete_pairs = pairs.dropna(subset=FEATURES)
    results = collect_by_key(compare_null_policies(spark, data), "policy")
    counts = {policy: row.labelled_rows for policy, row in results.items()}
    assert counts == {
        "zero": len(pairs),
        "one": len(pairs),
        "drop": len(complete_pairs),
    }
    assert results["zero"].accuracy >= compute_best_rule_accuracy(pairs.fillna(0))
    assert results["drop"].accuracy >= compute_best_rule_accuracy(complete_pairs)


def test_cross_validation_selects_most_accurate_hyperparameters(spark, data, filled):
    folds = cross_validate_forest(
        spark, data, tree_counts=[16], depths=[2, 4]
    ).toPandas()
    depth_totals = folds.groupby("max_depth")[
        ["test_rows", "correct_rows", "is_chosen"]
    ].sum()
    assert (
        len(folds) == 6
        and (depth_totals.test_rows == len(filter_unambiguous_pairs(filled))).all()
    )
    assert depth_totals.is_chosen.to_dict() == {2: 0, 4: 0} | {
        depth_totals.correct_rows.idxmax(): 3
    }
    assert (
        depth_totals.correct_rows / depth_totals.test_rows
    ).max() >= compute_best_rule_accuracy(filter_unambiguous_pairs(filled))


def test_restart_trains_only_remaining_specs(spark, data, filled, tmp_path, store_dir):
    spec_columns = [
        (c.name, c.hit_score, c.fill_value) for c in DEED_LINKAGE.characteristics
    ]
    data_dir = add_rows(tmp_path, DEED_PAIRS, read_table_rows(data, DEED_PAIRS))
    add_rows(tmp_path, LINKAGE_SPECS, make_spec_rows("one", spec_columns))
    (first_result,) = train_models_from_specs(spark, data_dir, store_dir).collect()
    assert (first_result.feature_count, first_result.labelled_rows) == (
        5,
        len(filter_unambiguous_pairs(filled)),
    )
    assert first_result.accuracy >= compute_best_rule_accuracy(
        filter_unambiguous_pairs(filled)
    )

    add_rows(
        tmp_path,
        LINKAGE_SPECS,
        make_spec_rows("two", [(ADDRESS.name, 0, 1), (BUYER.name, 0, 1)]),
    )
    rerun_results = collect_by_key(
        train_models_from_specs(spark, data_dir, store_dir), "spec_name"
    )
    assert rerun_results["one"] == first_result
    assert rerun_results["two"].match_rows == (filled[ADDRESS.name] == 0).sum()
    assert set(
        collect_by_key(Store(spark, store_dir).documents.read(), "linkage_name")
    ) == {"one", "two"}
    assert len(list(Path(store_dir).glob("models/RandomForest/*"))) == 2


def get_confusion_counts(scored_df) -> tuple[int, ...]:
    counts = Counter((row.label, row.prediction) for row in scored_df.collect())
    return tuple(counts[divmod(index, 2)] for index in range(4))


@pytest.mark.parametrize("policy", ["zero", "one", "drop"])
def test_saved_model_reproduces_holdout_results_on_raw_pairs(
    spark, data, given, policy
):
    (row,) = forest_model_job(
        spark, data, forest=SMALL_FOREST, null_policy=policy
    ).collect()
    scored_df = score_ambiguous_pairs(spark, data, model_location=row.model_location)
    assert get_confusion_counts(scored_df.where(~TrainTestSplit().is_training())) == (
        row.tn,
        row.fp,
        row.fn,
        row.tp,
    )
    incomplete_count = given[FEATURES].isna().any(axis=1).sum()
    assert scored_df.where("prediction IS NULL").count() == (
        incomplete_count if policy == "drop" else 0
    )


def test_training_can_use_published_split(spark, data):
    scores_df = forest_holdout_scores(
        spark, data, SMALL_FOREST, TrainTestSplit(keys=DEED_PAIR_KEY)
    )
    splits_df = scores_df.join(train_test_split(spark, data), "pair_id").select(
        "split", "split_60"
    )
    assert_rows(splits_df.distinct(), [("train", "train"), ("test", "test")])


def test_empty_training_set_does_not_block_other_policies_or_specs(
    spark, data, tmp_path, store_dir
):
    pairs = [row | {BUYER.name: None} for row in read_table_rows(data, DEED_PAIRS)]
    data_dir = add_rows(tmp_path, DEED_PAIRS, pairs)
    add_rows(
        tmp_path,
        LINKAGE_SPECS,
        make_spec_rows("sound", [(APN.name, 0, 1), (ADDRESS.name, 0, 1)]),
    )
    add_rows(
        tmp_path,
        LINKAGE_SPECS,
        make_spec_rows("void", [(BUYER.name, 0, 1), (APN.name, 0, 1)]),
    )
    policies = collect_by_key(
        compare_null_policies(spark, data_dir, SMALL_FOREST), "policy"
    )
    result_df = train_models_from_specs(spark, data_dir, store_dir, forest=SMALL_FOREST)
    specs = collect_by_key(result_df, "spec_name")
    for empty_run, valid_run in [
        (policies["drop"], policies["one"]),
        (specs["void"], specs["sound"]),
    ]:
        assert (empty_run.labelled_rows, empty_run.tp) == (0, 0) and math.isnan(
            empty_run.accuracy
        )
        assert valid_run.accuracy > 0.7


def test_training_archive_and_repair_jobs_can_share_a_store(
    spark, data, small_tables, store_dir
):
    forest_model_job(spark, data, store_dir, forest=SMALL_FOREST)
    trained_forest_nodes(spark, data, store_dir, forest=SMALL_FOREST)
    archive_metric_documents(spark, small_tables, store_dir)
    store_source = Source(store_dir, "json")
    assert unfinished_runs(spark, store_source).isEmpty()
    legacy_corrections = correct_stored_forest_metrics(spark, small_tables).collect()
    assert_rows(
        correct_stored_forest_metrics(spark, store_source, store_dir),
        legacy_corrections,
    )
    repaired_source = Source(
        locations={METRIC_DOCS.name: f"{store_dir}/corrected_metric_docs"}
    )
    assert (
        legacy_corrections
        and correct_stored_forest_metrics(spark, repaired_source).isEmpty()
    )


@pytest.mark.parametrize("sink", [Sink("orc"), Sink("csv", {"sep": ";"})])
def test_generic_table_profile_and_metrics_match_wide_table(
    spark, data, given, tmp_path, store_dir, sink
):
    columns = list(map(astuple, DEED_LINKAGE.characteristics))
    data_dir = add_rows(tmp_path, DEED_PAIRS, read_table_rows(data, DEED_PAIRS))
    add_rows(tmp_path, LINKAGE_SPECS, make_spec_rows("scores_and_dates", columns))
    forest = ForestLearner(
        9, max_depth=3, max_bins=8, impurity="entropy", feature_subset="all"
    )
    result_df = generic_table_model_job(
        spark, data_dir, store_dir, forest=forest, sink=sink, time_zone="Asia/Tokyo"
    )
    wide_metrics = (
        forest_model_job(spark, data, forest=forest)
        .select(*result_df.columns[5:])
        .first()
    )
    expected = [
        (ordinal, name, int(given[name].count()), float(given[name].mean()))
        + (int((given[name] == hit_score).sum()), *wide_metrics)
        for ordinal, (name, hit_score, _) in enumerate(columns)
    ]
    assert_rows(result_df, expected)

    store = Store(spark, store_dir, sink)
    for row in [*store.documents.read().collect(), *store.run_log.read().collect()]:
        local_time = datetime.fromtimestamp(
            row.date_time_millis // 1000, ZoneInfo("Asia/Tokyo")
        )
        assert (row.time_stamp, row.time_zone) == (
            f"{local_time:%Y-%m-%dT%H:%M:%S}",
            "JST",
        )


def test_new_characteristic_requires_only_value_and_spec_rows(spark, tmp_path):
    values = [
        {"pair_id": pair_id, "characteristic": name, "value": float(pair_id % 2)}
        for pair_id in range(200)
        for name in ("parcel", "price_match")
    ]
    data_dir = add_rows(tmp_path, PAIR_VALUES, values)
    add_rows(
        tmp_path,
        LINKAGE_SPECS,
        make_spec_rows("new", [("parcel", 0, 1), ("price_match", 1, 0)]),
    )
    path = f"{data_dir}/pair_values.parquet"
    result_df = generic_table_model_job(
        spark, data_dir, None, "new", path, SMALL_FOREST
    )
    expected = [("parcel", 100, 1.0), ("price_match", 100, 1.0)]
    assert_rows(result_df.select("characteristic", "hits", "accuracy"), expected)


def set_up_champion_challenger(
    data_dir: Path, incumbent_threshold: float, months: tuple[int, ...] = (1, 2, 3)
) -> str:
    """Write a production decision stump and 40 pairs per month that match iff their addresses do."""
    pairs = [
        make_pair(100 * month + i, i % 2, i % 2, scored_at=day(9, month))
        for month in months
        for i in range(40)
    ]
    # This pair originally matched, but its latest score is ambiguous.
    rescored_key = {"source_deed_id": 7, "target_deed_id": 7}
    pairs += [make_pair(1, 0, 0, scored_at=day(1, 4), **rescored_key)]
    pairs += [make_pair(2, 0.5, 0, scored_at=day(2, 4), **rescored_key)]
    stump = [
        (1, ADDRESS.name, incumbent_threshold, 0),
        (2, None, None, 1),
        (3, None, None, 0),
    ]
    nodes = [
        dict(zip(SAVED_FORESTS.schema.names, ("production", 0, *node)))
        for node in stump
    ]
    add_rows(data_dir, SAVED_FORESTS, nodes)
    return add_rows(data_dir, DEED_PAIRS, pairs)


def test_better_challenger_is_promoted_unless_job_fails(
    spark, tmp_path, store_dir, monkeypatch
):
    data_dir = set_up_champion_challenger(tmp_path, incumbent_threshold=-1.0)
    tree = ForestLearner(num_trees=1)

    def count_matches() -> int:
        return (
            score_with_live_model(spark, data_dir, store_dir)
            .where("prediction = 1")
            .count()
        )

    with monkeypatch.context() as patch:
        patch.setattr(DocumentStore, "append", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            retrain_and_promote_job(spark, data_dir, store_dir, forest=tree)
    assert count_matches() == 0

    holdout_month = date(2024, 3, 1)
    expected = [
        ("incumbent", holdout_month, 80, 20, 0, 20, 0, 0.5, False),
        ("challenger", holdout_month, 80, 20, 0, 0, 20, 1.0, True),
    ]
    assert_rows(
        retrain_and_promote_job(spark, data_dir, store_dir, forest=tree), expected
    )
    assert (
        count_matches() == 62 and Store(spark, store_dir).documents.read().count() == 2
    )


@pytest.mark.parametrize(("months", "accuracy"), [((1, 2), 1.0), ((2,), NAN)])
def test_incumbent_stays_live_on_tie_or_without_challenger(
    spark, tmp_path, months, accuracy
):
    data_dir = set_up_champion_challenger(
        tmp_path, incumbent_threshold=0.5, months=months
    )
    result_df = retrain_and_promote_job(
        spark, data_dir, forest=ForestLearner(num_trees=1)
    )
    expected = [("incumbent", 1.0, True), ("challenger", accuracy, False)]
    assert_rows(result_df.select("model", "accuracy", "is_live"), expected)

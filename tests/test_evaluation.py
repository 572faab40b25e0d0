"""Tests for classification metrics against Spark's evaluator and hand-computed values."""

import random
from itertools import product

import pytest
from pyspark.mllib.evaluation import MulticlassMetrics
from pyspark.sql.functions import col

from pairgauge.plans.evaluation.comparison import model_disagreement
from pairgauge.plans.evaluation.metrics import (
    confusion_matrix,
    evaluation_run_log,
    label_metrics,
    model_test_error,
    performance_records,
    swapped_role_metrics,
)
from pairgauge.plans.evaluation.probabilities import (
    probability_auc,
    probability_calibration,
    threshold_sweep,
)
from pairgauge.sources.schemas import PAIR_PREDICTIONS
from pairgauge.sources.store import Store
from tests.support import (
    NAN,
    add_rows,
    assert_rows,
    day,
    collect_by_key,
    get_physical_plan,
    predictions,
)

OUTCOME_CASES = {
    "usual": [(0, 0)] * 5 + [(0, 1)] * 2 + [(1, 0)] + [(1, 1)] * 4,
    "five_classes": [(i % 5, i * i % 7 % 5) for i in range(60)],
    "never_a_match": [(0, 0), (0, 0), (1, 0)],
    "one_label": [(1, 1), (1, 1), (1, 0)],
    "stray_class": [(0, 0), (0, 2), (1, 1), (1, 2)],
}
INVALID_OUTCOMES = [(None, 1), (1, None), (NAN, 0), (0, NAN)]


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("predictions")
    for model, outcomes in {**OUTCOME_CASES, "unjudged": []}.items():
        add_rows(
            data_dir, PAIR_PREDICTIONS, predictions(model, outcomes + INVALID_OUTCOMES)
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def by_label(spark, data) -> dict:
    return collect_by_key(label_metrics(spark, data), "model_name", "label")


@pytest.fixture(scope="module")
def by_roles(spark, data) -> dict:
    return collect_by_key(swapped_role_metrics(spark, data), "model_name", "roles")


def build_spark_metrics(spark, outcomes) -> MulticlassMetrics:
    rows = [(float(prediction), float(label)) for label, prediction in outcomes]
    return MulticlassMetrics(spark.sparkContext.parallelize(rows, 1))


def approx_weighted_rates(metrics: MulticlassMetrics):
    rates = (
        metrics.weightedPrecision,
        metrics.weightedRecall,
        metrics.weightedFMeasure(),
        metrics.weightedFalsePositiveRate,
    )
    return pytest.approx(rates, nan_ok=True)


@pytest.mark.parametrize("model", OUTCOME_CASES)
def test_metrics_match_spark_evaluator(spark, by_label, by_roles, model):
    metrics = build_spark_metrics(spark, OUTCOME_CASES[model])
    labels = {float(label) for label, _ in OUTCOME_CASES[model]}
    assert {label for name, label in by_label if name == model} == labels
    for label in labels:
        metric_fns = (
            metrics.precision,
            metrics.recall,
            metrics.falsePositiveRate,
            metrics.fMeasure,
        )
        expected = tuple(metric_fn(label) for metric_fn in metric_fns)
        assert by_label[model, label][-4:] == pytest.approx(expected, nan_ok=True)
    assert by_roles[model, "correct"][-4:] == approx_weighted_rates(metrics)
    swapped_metrics = build_spark_metrics(
        spark, [outcome[::-1] for outcome in OUTCOME_CASES[model]]
    )
    assert by_roles[model, "swapped"][-4:] == approx_weighted_rates(swapped_metrics)


def test_swapped_role_metrics_use_single_scan(spark, data):
    assert get_physical_plan(swapped_role_metrics(spark, data)).count("FileScan") == 1


def test_error_rate_is_nan_without_valid_rows(spark, data):
    errors_df = model_test_error(spark, data).filter(
        col("model_name").isin("usual", "unjudged")
    )
    assert_rows(
        errors_df, [("usual", 12, 4, 3, 0.25, 0.75), ("unjudged", 0, 4, 0, NAN, NAN)]
    )


def test_confusion_matrix_keeps_zero_cells_and_excludes_prediction_only_classes(
    spark, data
):
    cells_df = confusion_matrix(spark, data).filter("model_name = 'stray_class'")
    expected = [(0, 0, 1), (0, 1, 0), (1, 0, 0), (1, 1, 1)]
    assert_rows(cells_df.select("row_index", "column_index", "row_count"), expected)


def test_performance_records_are_appended_with_formatted_metrics(
    spark, data, store_dir
):
    performance_records(spark, data, store_dir)
    records = collect_by_key(performance_records(spark, data, store_dir), "model_name")
    assert set(records) == set(OUTCOME_CASES)
    record = records["usual"]
    assert (
        record.label_performance
        == "Precision(0.0) = 0.833333 Precision(1.0) = 0.666667 "
    )
    assert record.confusion_matrix == "5 2\n1 4"
    assert len(
        collect_by_key(Store(spark, store_dir).documents.read(), "run_id")
    ) == 2 * len(OUTCOME_CASES)


def test_run_log_lists_all_metrics_in_order_and_preserves_history(
    spark, data, store_dir
):
    first_run_count = evaluation_run_log(spark, data, store_dir).count()
    entries_df = evaluation_run_log(spark, data, store_dir).filter(
        "model_name = 'one_label'"
    )
    assert_rows(
        entries_df.select("seq", "measure", "label", "value"),
        [
            (1, "Test Error", None, 1 / 3),
            (2, "Accuracy", None, 2 / 3),
            (3, "Precision", 1.0, 1.0),
            (4, "Recall", 1.0, 2 / 3),
            (5, "FPR", 1.0, NAN),
            (6, "F1-Score", 1.0, 0.8),
            (7, "Weighted precision", None, 1.0),
            (8, "Weighted recall", None, 2 / 3),
            (9, "Weighted F1 score", None, 0.8),
            (10, "Weighted false positive rate", None, NAN),
        ],
    )
    assert collect_by_key(entries_df, "seq")[6].message == "F1-Score(1.0) = 0.8"
    store = Store(spark, store_dir)
    timestamped_df = store.run_log.read().dropna(
        subset=["time_stamp", "time_zone", "date_time_millis"]
    )
    assert (
        timestamped_df.join(store.documents.read(), "run_id").count()
        == 2 * first_run_count
    )


def test_probability_equal_to_threshold_is_not_a_match(spark, tmp_path):
    outcomes = [(1, 0, percent / 100) for percent in range(101)]
    data_dir = add_rows(tmp_path, PAIR_PREDICTIONS, predictions("model", outcomes))
    expected = [(percent, 100 - percent, NAN) for percent in range(101)]
    assert_rows(
        threshold_sweep(spark, data_dir).select("threshold_pct", "tp", "fpr"), expected
    )


def test_auc_matches_pairwise_concordance(spark, tmp_path, without_coalescing):
    rng = random.Random(3)
    positives = [round(rng.triangular(0, 1, 0.8), 2) for _ in range(150)]
    negatives = [round(rng.triangular(0, 1, 0.3), 2) for _ in range(200)]
    outcomes = [(1, 0, score) for score in positives] + [
        (0, 0, score) for score in negatives
    ]
    invalid_outcomes = [
        (2, 0, 0.5),
        (None, 0, 0.5),
        (1, 0, 1.5),
        (0, 0, NAN),
        (0, 0, None),
    ]
    add_rows(
        tmp_path, PAIR_PREDICTIONS, predictions("model", outcomes + invalid_outcomes)
    )
    data_dir = add_rows(
        tmp_path, PAIR_PREDICTIONS, predictions("one_label", [(1, 1, 0.9)])
    )
    concordance = [
        (pos > neg) + (pos == neg) / 2 for pos, neg in product(positives, negatives)
    ]
    expected = [
        ("model", 150, 200, sum(concordance) / len(concordance)),
        ("one_label", 1, 0, None),
    ]
    assert_rows(probability_auc(spark, data_dir), expected)


def test_calibration_reports_predicted_and_observed_match_rates(spark, tmp_path):
    outcomes = [(0, 0, 0.25), (1, 1, 0.5), (0, 1, 1.0)]
    data_dir = add_rows(tmp_path, PAIR_PREDICTIONS, predictions("model", outcomes))
    expected = [("model", 0, 1, 0.25, 0.0, 0.0625), ("model", 1, 2, 0.75, 0.5, 0.625)]
    assert_rows(probability_calibration(spark, data_dir, bands=2), expected)


def test_model_disagreement_uses_latest_valid_predictions(spark, tmp_path):
    rows = predictions("a", [(1, 0), (1, 1), (1, None)]) + predictions(
        "B", [(1, 0)], first_id=3
    )
    rows = [
        row | {"pair_id": 1, "predicted_at": day(1 + row["prediction_id"])}
        for row in rows
    ]
    disagreement_df = model_disagreement(
        spark, add_rows(tmp_path, PAIR_PREDICTIONS, rows)
    )
    assert_rows(disagreement_df, [("B", "a", 1, 1, 0, 0, 1, 0)])

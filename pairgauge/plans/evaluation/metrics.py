"""Classification metrics for each model in the predictions table.

Only rows with both a label and a prediction are evaluated, and duplicates are counted. A model's
labels are the classes observed in its rows; any number of classes is supported.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from pairgauge.functions.log_text import LABEL_METRIC_NAMES, WEIGHTED_METRIC_NAMES
from pairgauge.operators.documents import to_documents, performance_metric_columns
from pairgauge.operators.evaluation import (
    count_confusion_cells,
    build_dense_confusion_matrix,
    compute_error_rates,
    evaluate,
    build_log_entries,
    compute_label_metrics,
    build_performance_struct,
    with_swapped_roles,
)
from pairgauge.run import UTC, Run
from pairgauge.sources.reader import SourceLike, read_table
from pairgauge.sources.schemas import PAIR_PREDICTIONS
from pairgauge.sources.scratch import materialize
from pairgauge.sources.store import TRIALS_INDEX, Store
from pairgauge.sources.tables import JSON_SINK, Sink
from pairgauge.spec import DEED_LINKAGE

MODEL_KEY = ["model_name"]


def _load_confusion_cells(spark: SparkSession, data: SourceLike) -> DataFrame:
    return count_confusion_cells(read_table(spark, data, PAIR_PREDICTIONS), MODEL_KEY)


def _evaluate_models(spark: SparkSession, data: SourceLike, run: Run) -> DataFrame:
    """Evaluate each model, keyed by the linkage name and run ID that its document will use."""
    evaluations = evaluate(
        _load_confusion_cells(spark, data), MODEL_KEY
    ).withColumnRenamed(*MODEL_KEY, "linkage_name")
    return evaluations.select(
        "*", run.id_for("linkage_name").alias("run_id"), build_performance_struct()
    )


def model_test_error(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Return each model's test error, accuracy and count of rows that could not be evaluated."""
    return compute_error_rates(read_table(spark, data, PAIR_PREDICTIONS), MODEL_KEY)


def confusion_matrix(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Return each model's confusion matrix over its labels, one row per cell, including zeros."""
    return build_dense_confusion_matrix(_load_confusion_cells(spark, data), MODEL_KEY)


def label_metrics(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Compute precision, recall, false positive rate and F1 per model and label."""
    metrics = compute_label_metrics(_load_confusion_cells(spark, data), MODEL_KEY)
    return metrics.select(
        *MODEL_KEY, "label", "tp", "actual", "predicted", *LABEL_METRIC_NAMES
    )


def swapped_role_metrics(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Compute each model's weighted metrics with and without label and prediction swapped.

    Older forest documents contain the swapped metrics; this makes them comparable with new ones.
    """
    cells = with_swapped_roles(_load_confusion_cells(spark, data))
    evaluations = evaluate(cells, [*MODEL_KEY, "roles"], with_matrix=False)
    return evaluations.select(
        *MODEL_KEY, "roles", size("labels").alias("labels"), *WEIGHTED_METRIC_NAMES
    )


def performance_records(
    spark: SparkSession,
    data: SourceLike,
    store_dir: str | None = None,
    sink: Sink = JSON_SINK,
    time_zone: str = UTC,
) -> DataFrame:
    """Write one metric document per model and return the stored performance metrics."""
    store = Store(spark, store_dir, sink)
    run = Run(DEED_LINKAGE, time_zone=time_zone)
    store.documents.append(
        run, to_documents(_evaluate_models(spark, data, run), run), TRIALS_INDEX
    )
    documents = store.documents.read(TRIALS_INDEX, month_of=run)
    return documents.filter(col("run_id") == run.id_for("linkage_name")).select(
        col("linkage_name").alias("model_name"),
        *performance_metric_columns(),
        "performance.label_performance",
        "performance.confusion_matrix",
    )


def evaluation_run_log(
    spark: SparkSession,
    data: SourceLike,
    store_dir: str | None = None,
    sink: Sink = JSON_SINK,
    time_zone: str = UTC,
) -> DataFrame:
    """Log all metrics for each model, as a training run does, and return the new log entries.

    Also writes one metric document per model, which its log entries reference by ``run_id``.
    """
    store = Store(spark, store_dir, sink)
    run = Run(DEED_LINKAGE, time_zone=time_zone)
    evaluations = materialize(_evaluate_models(spark, data, run))
    store.run_log.append(
        run, build_log_entries(evaluations, ["run_id", "linkage_name"])
    )
    store.documents.append(run, to_documents(evaluations, run), TRIALS_INDEX)
    log_entries = store.run_log.read(month_of=run).filter(
        col("run_id") == run.id_for("metric.name")
    )
    model_name = col("metric.name").alias("model_name")
    return log_entries.select(model_name, "seq", "measure", "label", "value", "message")

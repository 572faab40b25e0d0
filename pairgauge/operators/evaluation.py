"""Classification metrics for any number of models and classes.

Predictions are aggregated in a single scan into confusion matrix *cells*: a ``row_count`` for each
model, ``label`` and ``prediction``. All metrics are derived from this small aggregate.
``group_cols`` lists the columns that identify a model.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    format_string,
    lit,
    map_from_arrays,
    map_from_entries,
    map_values,
    map_zip_with,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from pairgauge.functions import log_text, rates
from pairgauge.functions.literals import alias_columns, explode_structs, build_struct
from pairgauge.functions.matrix_text import format_matrix
from pairgauge.functions.scores import number
from pairgauge.session import shuffle_partitions

OUTCOMES = ("tn", "fp", "fn", "tp")
BANDS_PER_TASK = 4


def has_label_and_prediction() -> Column:
    """Return whether a row has both a label and a prediction."""
    return number("label").isNotNull() & number("prediction").isNotNull()


def is_outcome(outcome: str, label: Column, prediction: Column) -> Column:
    """Return whether a row has the given outcome from ``OUTCOMES``, treating label 1 as positive."""
    actual, predicted = divmod(OUTCOMES.index(outcome), 2)
    return (label == actual) & (prediction == predicted)


def count_confusion_cells(
    predictions: DataFrame, group_cols: Sequence[Column | str]
) -> DataFrame:
    """Count rows per confusion matrix cell, skipping rows with a missing label or prediction."""
    valid_predictions = predictions.filter(has_label_and_prediction())
    return valid_predictions.groupBy(*group_cols, "label", "prediction").agg(
        F.count("*").alias("row_count")
    )


def compute_error_rates(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute test error and accuracy per model, or NaN if no row has both label and prediction."""
    is_misclassified = has_label_and_prediction() & (col("label") != col("prediction"))
    counts = predictions.groupBy(*group_cols).agg(
        *alias_columns(
            test_rows=count_if(has_label_and_prediction()),
            skipped_rows=count_if(~has_label_and_prediction()),
            wrong_rows=count_if(is_misclassified),
        )
    )
    correct_rows = col("test_rows") - col("wrong_rows")
    return counts.withColumns(
        {
            "test_error": rates.safe_divide("wrong_rows", "test_rows", math.nan),
            "accuracy": rates.safe_divide(correct_rows, "test_rows", math.nan),
        }
    )


def compute_label_metrics(cells: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute counts and metrics per model and actual label.

    ``total`` is the model's row count, and ``line`` is the label's sparse confusion matrix row.
    """
    label = col("label")
    prediction = col("prediction")
    count = col("row_count")
    is_actual = col("is_actual")
    class_roles = explode_structs(
        [
            build_struct(of_class=label, is_actual=True),
            build_struct(of_class=prediction, is_actual=False),
        ]
    )
    class_counts = (
        cells.select("*", class_roles)
        .groupBy(*group_cols, col("of_class").alias("label"))
        .agg(
            *alias_columns(
                tp=F.sum(when(is_actual & (label == prediction), count).otherwise(0)),
                actual=F.sum(when(is_actual, count).otherwise(0)),
                predicted=F.sum(when(is_actual, 0).otherwise(count)),
                line=collect_list(when(is_actual, struct(prediction, count))),
            )
        )
    )
    tp, actual, predicted, total = map(col, ("tp", "actual", "predicted", "total"))
    return (
        class_counts.filter(actual > 0)
        .withColumn("total", F.sum(actual).over(Window.partitionBy(*group_cols)))
        .withColumns(
            {
                "precision": rates.precision(tp, predicted),
                "recall": tp / actual,
                "fpr": rates.false_positive_rate(tp, actual, predicted, total),
                "f1": rates.f1(tp, actual, predicted),
            }
        )
    )


def _confusion_matrix_row(sparse_row: Column, label_set: Column) -> Column:
    """Expand a sparse confusion matrix row into one count per class in ``label_set``."""
    zeros = map_from_arrays(label_set, array_repeat(lit(0), size(label_set)))
    merged = map_zip_with(
        zeros, map_from_entries(sparse_row), lambda _, zero, n: coalesce(n, zero)
    )
    # The merged map lists the label set first, followed by classes that occur only as predictions.
    return F.slice(map_values(merged), 1, size(label_set))


def build_dense_confusion_matrix(
    cells: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Build each model's confusion matrix over its actual labels, with zero counts and cell indices.

    Only the label list is collected into one row per model; matrix rows are expanded in parallel.
    """
    label_set = col("label_set")
    num_partitions = shuffle_partitions(cells.sparkSession)
    sparse_rows = cells.groupBy(*group_cols, "label").agg(
        collect_list(struct("prediction", "row_count")).alias("line")
    )
    salt = pmod(xxhash64("label"), lit(BANDS_PER_TASK * num_partitions))
    label_sets = (
        sparse_rows.groupBy(*group_cols)
        .agg(
            *alias_columns(
                label_set=sort_array(collect_list("label")), band=collect_set(salt)
            )
        )
        .withColumn("band", explode("band"))
    )
    dense_cells = posexplode(_confusion_matrix_row(col("line"), label_set)).alias(
        "column_index", "row_count"
    )
    return (
        sparse_rows.withColumn("band", salt)
        .repartition(num_partitions, *group_cols, "band")
        .join(label_sets, [*group_cols, "band"], "left")
        .withColumn(
            "row_index", array_position(label_set, col("label")).cast("int") - 1
        )
        .select("*", dense_cells)
        .withColumn("prediction", label_set[col("column_index")])
        .select(
            *group_cols, "label", "prediction", "row_index", "column_index", "row_count"
        )
    )


def evaluate(
    cells: DataFrame, group_cols: Sequence[str], with_matrix: bool = True
) -> DataFrame:
    """Return one *evaluation* row per model.

    Each row contains ``test_rows``, ``test_error``, ``accuracy``, the four support-weighted
    ``weighted_`` metrics, and per-label metrics in ``labels``, in ascending label order.
    Confusion matrix cells are collected only if ``with_matrix`` is set, which
    ``build_performance_struct`` requires.
    """
    total_rows = F.sum("actual")
    correct_rows = F.sum("tp")

    def weighted_average(metric: str) -> Column:
        return F.sum(col(metric) * col("actual")) / total_rows

    label_metrics = struct(
        "label", *log_text.LABEL_METRIC_NAMES, *["line"] * with_matrix
    )
    return (
        compute_label_metrics(cells, group_cols)
        .groupBy(*group_cols)
        .agg(
            *alias_columns(
                test_rows=total_rows,
                test_error=(total_rows - correct_rows) / total_rows,
                accuracy=correct_rows / total_rows,
                weighted_precision=weighted_average("precision"),
                weighted_recall=correct_rows / total_rows,
                weighted_f1=weighted_average("f1"),
                weighted_fpr=weighted_average("fpr"),
                labels=sort_array(collect_list(label_metrics)),
            )
        )
    )


def fill_missing_evaluations(evaluations: DataFrame) -> DataFrame:
    """Fill null evaluations (models with no test rows) with NaN metrics and an empty label list."""
    metric_cols = [*log_text.OVERALL_METRIC_NAMES, *log_text.WEIGHTED_METRIC_NAMES]
    labels = coalesce("labels", array())
    return evaluations.fillna(math.nan, metric_cols).withColumn("labels", labels)


def with_swapped_roles(cells: DataFrame) -> DataFrame:
    """Emit each cell twice, unchanged and with label and prediction swapped, tagged by ``roles``."""
    label = col("label")
    prediction = col("prediction")
    variants = [
        build_struct(roles="correct", label=label, prediction=prediction),
        build_struct(roles="swapped", label=prediction, prediction=label),
    ]
    return cells.select(
        *cells.drop("label", "prediction").columns, explode_structs(variants)
    )


def build_performance_struct(model_location: Column | str | None = None) -> Column:
    """Build a metric document's ``performance`` struct from an evaluation row."""
    precisions = transform(
        "labels",
        lambda metrics: format_string(
            "Precision(%.1f) = %.6f ", metrics["label"], metrics["precision"]
        ),
    )
    matrix = transform(
        "labels",
        lambda metrics: _confusion_matrix_row(metrics["line"], col("labels.label")),
    )
    return build_struct(
        accuracy=col("accuracy"),
        precision=col("weighted_precision"),
        recall=col("weighted_recall"),
        f1=col("weighted_f1"),
        false_positive_rate=col("weighted_fpr"),
        label_performance=array_join(precisions, ""),
        confusion_matrix=format_matrix(matrix),
        model_location=lit(model_location).cast("string"),
    ).alias("performance")


def _log_entry_struct(message: Column, measure=None, label=None, value=None) -> Column:
    return build_struct(
        measure=lit(measure).cast("string"),
        label=lit(label).cast("double"),
        value=lit(value).cast("double"),
        message=message,
    )


def build_log_entries(
    evaluations: DataFrame, group_cols: Sequence[str], notes: Sequence[Column] = ()
) -> DataFrame:
    """Build each evaluation's run log entries, one per metric and then per note, numbered by ``seq``."""

    def build_overall_entries(measures: dict[str, str], template: str) -> list[Column]:
        return [
            _log_entry_struct(
                format_string(template, lit(measure), name), measure, value=col(name)
            )
            for name, measure in measures.items()
        ]

    def build_label_entries(name: str, measure: str) -> Column:
        def build_entry(metrics: Column) -> Column:
            message = format_string(
                "%s(%s) = %s", lit(measure), metrics["label"], metrics[name]
            )
            return _log_entry_struct(message, measure, metrics["label"], metrics[name])

        return transform("labels", build_entry)

    entries = concat(
        array(*build_overall_entries(log_text.OVERALL_METRIC_NAMES, "%s = %s")),
        *[
            build_label_entries(name, measure)
            for name, measure in log_text.LABEL_METRIC_NAMES.items()
        ],
        array(
            *build_overall_entries(log_text.WEIGHTED_METRIC_NAMES, "%s: %s"),
            *map(_log_entry_struct, notes),
        ),
    )
    exploded = evaluations.select(
        *group_cols, posexplode(entries).alias("place", "entry")
    )
    return exploded.select(*group_cols, (col("place") + 1).alias("seq"), "entry.*")

"""Message formats for writing and parsing run logs."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract, when

from pairgauge.functions.literals import build_struct

# Messages and metric names of a training run, in the order they are logged. They match the wording
# of existing logs, so old and new runs can be parsed together.
START_MESSAGE = "metrics calculated on: {time_stamp} in time zone: {time_zone}"
TEST_ERROR = "Test Error"
OVERALL_METRIC_NAMES = {"test_error": TEST_ERROR, "accuracy": "Accuracy"}
LABEL_METRIC_NAMES = {
    "precision": "Precision",
    "recall": "Recall",
    "fpr": "FPR",
    "f1": "F1-Score",
}
WEIGHTED_METRIC_NAMES = {
    "weighted_precision": "Weighted precision",
    "weighted_recall": "Weighted recall",
    "weighted_f1": "Weighted F1 score",
    "weighted_fpr": "Weighted false positive rate",
}
CONFUSION_MATRIX_HEADER = "Confusion matrix:"
FOREST_HEADER = "Learned classification forest model:"
WEIGHTS_HEADER = "Learned weights:"
MODEL_SAVE_PREFIX = "storing model to:"
JOB_ERROR_PREFIX = "Error running job:"

# Stages of a run, in execution order.
STAGES = ("training", "evaluating", "storing")

UNSIGNED_NUMBER = r"[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_LABEL_METRIC_PATTERN = (
    rf"\A({'|'.join(map(re.escape, LABEL_METRIC_NAMES.values()))})"
    rf"\(([+-]?{UNSIGNED_NUMBER})\) = ([+-]?{UNSIGNED_NUMBER}|NaN) *\z"
)


def stage_number(message: Column) -> Column:
    """Infer from a log message which stage the run has reached, as an index into ``STAGES``."""
    return (
        when(message.startswith(MODEL_SAVE_PREFIX), STAGES.index("storing"))
        .when(message.startswith(TEST_ERROR), STAGES.index("evaluating"))
        .otherwise(STAGES.index("training"))
    )


def stage_name(stage_index: Column) -> Column:
    return lit(list(STAGES))[stage_index]


def is_label_metric(message: Column) -> Column:
    """Check whether the entire message is a per-label metric, such as ``Recall(1.0) = 0.93``."""
    return message.rlike(_LABEL_METRIC_PATTERN)


def parse_label_metric(message: Column) -> Column:
    """Parse a per-label metric message into a struct of ``measure``, ``label`` and ``value``."""
    metric, label, value = (
        regexp_extract(message, _LABEL_METRIC_PATTERN, group) for group in (1, 2, 3)
    )
    return build_struct(
        measure=metric, label=label.try_cast("double"), value=value.try_cast("double")
    )

"""Parsing of metrics and progress from run logs, independent of line arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, struct, when

from pairgauge.functions import log_text
from pairgauge.functions.literals import alias_columns


def parse_logged_metrics(logs: DataFrame) -> DataFrame:
    """Return the latest logged precision, recall, false positive rate and F1 per run and label."""
    message = col("message")
    log_entry = struct("date_time_millis", "message", "figure.value")
    latest_values = {
        name: F.max(when(col("figure.measure") == logged_name, log_entry))["value"]
        for name, logged_name in log_text.LABEL_METRIC_NAMES.items()
    }
    return (
        logs.filter(log_text.is_label_metric(message))
        .withColumn("figure", log_text.parse_label_metric(message))
        .groupBy("run_id", "figure.label")
        .agg(*alias_columns(**latest_values))
    )


def find_runs_without_document(logs: DataFrame, documents: DataFrame) -> DataFrame:
    """Return runs that have log lines but no metric document, with the stage each reached.

    Logs are aggregated to one row per run before the join, so a run with a very large log does
    not skew a single task.
    """
    message = col("message")
    millis = col("date_time_millis")
    last_line = F.max(when(message.isNotNull(), struct(millis, message)))
    return (
        logs.select("run_id", millis, message)
        .distinct()
        .groupBy("run_id")
        .agg(
            *alias_columns(
                lines=count("*"),
                first_millis=F.min(millis),
                last_millis=F.max(millis),
                stage=log_text.stage_name(F.max(log_text.stage_number(message))),
                last_message=last_line["message"],
            )
        )
        .join(documents.select("run_id").distinct(), "run_id", "left_anti")
    )


def summarise_runs(logs: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the start time, index, accuracy and log size of each run with a document or logs."""
    log_stats = logs.groupBy("run_id").agg(
        *alias_columns(
            first_millis=F.min("date_time_millis"),
            log_lines=count("*"),
            log_chars=F.sum(length("message")),
        )
    )
    doc_summaries = documents.select(
        "run_id", "date_time_millis", "doc_index", "performance.accuracy"
    )
    return (
        doc_summaries.distinct()
        .join(log_stats, "run_id", "full")
        .withColumn("start_millis", coalesce("date_time_millis", "first_millis"))
        .fillna(0, ["log_lines", "log_chars"])
    )


def parse_run_progress(logs: DataFrame) -> DataFrame:
    """Parse each log line into a progress record for its run."""
    return logs.select(
        "run_id",
        *alias_columns(
            linkage_name=col("metric.name"),
            first_millis=col("date_time_millis"),
            last_millis=col("date_time_millis"),
            stage_number=log_text.stage_number(col("message")),
        ),
    )


def reduce_progress(progress: DataFrame) -> DataFrame:
    """Aggregate progress to one row per run. Idempotent and safe to apply incrementally."""
    return progress.groupBy("run_id").agg(
        *alias_columns(
            linkage_name=F.min("linkage_name"),
            first_millis=F.min("first_millis"),
            last_millis=F.max("last_millis"),
            stage_number=F.max("stage_number"),
        )
    )

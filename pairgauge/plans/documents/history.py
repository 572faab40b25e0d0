"""Run history queries over stored metric documents and run logs.

Runs are ordered by start time in epoch milliseconds, then by ID. Duplicate documents and log
lines do not affect the results.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pairgauge.operators.history import (
    compute_hit_rates,
    get_latest_models,
    find_location_collisions,
)
from pairgauge.operators.run_logs import (
    parse_logged_metrics,
    find_runs_without_document,
)
from pairgauge.sources.reader import SourceLike, read_table
from pairgauge.sources.schemas import METRIC_DOCS, RUN_LOGS
from pairgauge.sources.store import MODELS_INDEX


def latest_linkage_models(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Return the latest model per linkage and version, with the previous and best accuracy."""
    documents = read_table(spark, data, METRIC_DOCS)
    return get_latest_models(documents.filter(col("doc_index") == MODELS_INDEX))


def model_location_collisions(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Find documents that reference the wrong model because an earlier run used the same path."""
    return find_location_collisions(read_table(spark, data, METRIC_DOCS))


def hit_rate_history(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Return the hit rate per characteristic and profile, with the linkage's previous rate."""
    return compute_hit_rates(read_table(spark, data, METRIC_DOCS))


def logged_label_metrics(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Parse per-label metrics of past runs from log lines such as ``Recall(1.0) = 0.93``."""
    return parse_logged_metrics(read_table(spark, data, RUN_LOGS))


def unfinished_runs(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Return runs that have log entries but no document, with their stage and last message."""
    run_logs = read_table(spark, data, RUN_LOGS)
    return find_runs_without_document(run_logs, read_table(spark, data, METRIC_DOCS))

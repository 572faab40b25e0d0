"""Ingestion jobs that archive, validate and correct externally produced metric documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, size

from pairgauge.functions.literals import alias_columns
from pairgauge.operators.documents import (
    performance_metric_columns,
    explode_characteristics,
)
from pairgauge.operators.history import correct_transposed_metrics
from pairgauge.operators.id_ranges import build_id_range_filter
from pairgauge.operators.json_documents import validate_json, allow_duplicate_json_keys
from pairgauge.session import run_concurrently
from pairgauge.sources.reader import SourceLike, read_table
from pairgauge.sources.schemas import (
    METRIC_DOCS,
    METRIC_SUBMISSIONS,
    QUARANTINED_SUBMISSIONS,
    SUBMISSION_BODY,
    VALID_SUBMISSIONS,
)
from pairgauge.sources.scratch import cached
from pairgauge.sources.store import Store
from pairgauge.sources.tables import JSON_SINK, Sink


class SubmissionIntake:
    """Routes valid submissions to a typed table and invalid ones to a quarantine table."""

    def __init__(self, store: Store):
        self.valid, self.quarantine = (
            store.append_table(table.name, table.schema)
            for table in (VALID_SUBMISSIONS, QUARANTINED_SUBMISSIONS)
        )

    def load(self, submissions: DataFrame) -> None:
        """Deduplicate, validate and append submissions, skipping any that are already stored."""
        key_cols = ["submission_id"]
        deduplicated = submissions.dropDuplicates(key_cols)
        with (
            allow_duplicate_json_keys(submissions.sparkSession),
            cached(
                validate_json(deduplicated, "body_json", SUBMISSION_BODY)
            ) as validated,
        ):
            id_range_filter = build_id_range_filter(validated, *key_cols)
            is_valid = size("violations") == 0
            run_concurrently(
                submissions.sparkSession,
                lambda: self.valid.append_new(
                    validated.filter(is_valid), key_cols, id_range_filter
                ),
                lambda: self.quarantine.append_new(
                    validated.filter(~is_valid), key_cols, id_range_filter
                ),
            )


def validate_metric_submissions(
    spark: SparkSession, data: SourceLike, store_dir: str | None = None
) -> DataFrame:
    """Validate raw documents against their declared schema and return one row per violation.

    Valid documents are written to a typed table; invalid ones are quarantined with their raw text.
    """
    intake = SubmissionIntake(Store(spark, store_dir))
    submissions = read_table(spark, data, METRIC_SUBMISSIONS)
    intake.load(submissions)
    submission_ids = submissions.select("submission_id").distinct()
    quarantined = intake.quarantine.read().join(
        submission_ids, "submission_id", "left_semi"
    )
    return quarantined.select("submission_id", inline("violations"))


def archive_metric_documents(
    spark: SparkSession,
    data: SourceLike,
    store_dir: str | None = None,
    sink: Sink = JSON_SINK,
) -> DataFrame:
    """Append documents to the store, once per run, and return all stored documents flattened.

    The result has one row per document and characteristic. A document with no characteristics
    gets a single row at position -1.
    """
    documents = Store(spark, store_dir, sink).documents
    documents.append_new(read_table(spark, data, METRIC_DOCS))
    return explode_characteristics(documents.read()).select(
        "run_id",
        "position",
        "doc_index",
        "linkage_name",
        "date_time_millis",
        *alias_columns(
            source_name=col("source_info.name"), label_name=col("label_info.name")
        ),
        "performance.accuracy",
        col("info.name").alias("characteristic"),
        *[f"info.{field}" for field in ("hit_score", "sample", "hits", "avg")],
    )


def correct_stored_forest_metrics(
    spark: SparkSession, data: SourceLike, store_dir: str | None = None
) -> DataFrame:
    """Correct random forest documents that were recorded with label and prediction swapped.

    Metrics are recomputed from the confusion matrix text. Corrected documents are written to a
    separate table, leaving the originals unchanged. Documents written or corrected by this
    library are flagged ``roles_checked`` and skipped.
    """
    needs_correction = (col("methodology") == "RandomForest") & ~col(
        "roles_checked"
    ).eqNullSafe(True)
    documents = read_table(spark, data, METRIC_DOCS).select(
        *METRIC_DOCS.all_columns.names
    )
    forest_documents = documents.filter(needs_correction)
    table = Store(spark, store_dir).snapshot_table("corrected_metric_docs")
    corrected = table.replace(correct_transposed_metrics(forest_documents))
    metrics = corrected.select(
        "run_id", "classes", "test_rows", *performance_metric_columns()
    )
    return metrics.drop("accuracy", "weighted_recall")

"""Export of run history to a configurable sink."""

from pyspark.sql import DataFrame, SparkSession

from pairgauge.functions.literals import alias_columns
from pairgauge.functions.times import (
    MONTH_PATTERN,
    TIMESTAMP_PATTERN,
    ZONE_PATTERN,
    format_in_time_zone,
)
from pairgauge.operators.run_logs import summarise_runs
from pairgauge.operators.skew import lookup_join
from pairgauge.session import run_concurrently
from pairgauge.sources.reader import SourceLike, read_table
from pairgauge.sources.schemas import METRIC_DOCS, RUN_LOGS
from pairgauge.sources.scratch import materialize
from pairgauge.sources.store import Store
from pairgauge.sources.tables import Sink, exclude_stored_rows


def export_run_history(
    spark: SparkSession,
    data: SourceLike,
    store_dir: str | None = None,
    sink: Sink = Sink(),
    time_zone: str = "America/New_York",
) -> DataFrame:
    """Export each run's document and logs once, partitioned by the run's local start month.

    The start time is the document's timestamp, falling back to that of the first log line. Rows
    already in the sink are skipped, so an interrupted export is safe to rerun. The result has one
    row per run, read back from the sink, and is the same for every format.
    """
    documents = read_table(spark, data, METRIC_DOCS).select(
        *METRIC_DOCS.all_columns.names
    )
    logs = read_table(spark, data, RUN_LOGS).select(*RUN_LOGS.schema.names)
    month = format_in_time_zone("start_millis", time_zone, MONTH_PATTERN).alias("month")
    run_months = materialize(summarise_runs(logs, documents).select("run_id", month))
    documents_with_month = documents.dropDuplicates(["run_id"]).join(
        run_months, "run_id"
    )
    logs_with_month = lookup_join(
        logs.distinct(), run_months, ["run_id"], keys_from=logs
    )

    store = Store(spark, store_dir)
    document_table = store.append_table(
        "exported_documents", documents_with_month.schema, sink, ["month"]
    )
    log_table = store.append_table(
        "exported_log", logs_with_month.schema, sink, ["month"]
    )
    run_concurrently(
        spark,
        lambda: document_table.append_new(documents_with_month, ["run_id"]),
        lambda: log_table.append(
            exclude_stored_rows(
                logs_with_month, log_table.read(), RUN_LOGS.schema.names
            )
        ),
    )
    local_time_cols = alias_columns(
        time_stamp=format_in_time_zone("start_millis", time_zone, TIMESTAMP_PATTERN),
        time_zone=format_in_time_zone("start_millis", time_zone, ZONE_PATTERN),
    )
    summary_cols = ["start_millis", "doc_index", "accuracy", "log_lines", "log_chars"]
    return summarise_runs(log_table.read(), document_table.read()).select(
        "run_id", month, *local_time_cols, *summary_cols
    )

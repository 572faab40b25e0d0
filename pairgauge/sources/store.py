"""Storage for the jobs' documents, run log, models and tables under a single root folder."""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from pairgauge.functions import log_text
from pairgauge.functions.literals import conform_to_schema, alias_columns
from pairgauge.functions.times import MONTH_PATTERN, format_in_time_zone
from pairgauge.run import UTC, Run, now_millis, time_fields
from pairgauge.sources import files
from pairgauge.sources.schemas import (
    LOG_ENTRY,
    METRIC_DOCS,
    RUN_LOGS,
    STRING,
    nullable_struct,
)
from pairgauge.sources.scratch import new_unique_folder
from pairgauge.sources.tables import (
    JSON_SINK,
    AppendTable,
    KeyedTable,
    Sink,
    SnapshotTable,
)

logger = logging.getLogger(__name__)

# The indexes of the document store.
MODELS_INDEX = "linkage_models"
PROFILES_INDEX = "linkage_metrics"
TRIALS_INDEX = "metrics"
REGISTRATIONS_INDEX = "metric_test"


def _filter_to_run_month(df: DataFrame, run: Run | None) -> DataFrame:
    """Filter to the run's start month, if a run is given, and drop the partition column."""
    filtered = df if run is None else df.filter(col("run_month") == run.utc_month)
    return filtered.drop("run_month")


class DocumentStore:
    """Nested metric documents, partitioned by index and run start month."""

    def __init__(self, spark: SparkSession, path: str, sink: Sink):
        # Partition values cannot distinguish "" from null, so documents also store doc_index.
        partition_schema = nullable_struct(index=STRING, run_month=STRING)
        schema = StructType([*METRIC_DOCS.all_columns, *partition_schema])
        self._table = AppendTable(spark, path, schema, sink, partition_schema.names)

    def create(self) -> None:
        """Create the table folder so that the store is readable even when empty."""
        files.make_folder(self._table.spark, self._table.path)

    def append(self, run: Run, documents: DataFrame, index: str) -> None:
        """Append a run's documents to an index, creating the index if needed."""
        # Pre-create the partition, or concurrent commits could nest one new folder in the other.
        folder = f"{self._table.path}/index={index}/run_month={run.utc_month}"
        files.make_folder(self._table.spark, folder)
        routing_columns = alias_columns(
            doc_index=index, index=index, run_month=run.utc_month
        )
        self._table.append(documents.drop("doc_index").select("*", *routing_columns))

    def append_new(self, documents: DataFrame) -> None:
        """Idempotently append each document to its ``doc_index``, deduplicating by ``run_id``."""
        month = format_in_time_zone("date_time_millis", UTC, MONTH_PATTERN)
        routed = documents.withColumns({"index": col("doc_index"), "run_month": month})
        self._table.append_new(routed.dropDuplicates(["run_id"]), ["run_id"])

    def read(self, index: str | None = None, month_of: Run | None = None) -> DataFrame:
        """Read documents, optionally filtered by ``index`` and the start month of ``month_of``."""
        documents = _filter_to_run_month(self._table.read(), month_of)
        if index is not None:
            documents = documents.filter(col("index") == index)
        return documents.drop("index")

    def of_run(self, run: Run, index: str) -> DataFrame:
        """Read the stored document for a run."""
        return self.read(index, month_of=run).filter(col("run_id") == run.run_id)


class RunLog:
    """Log entries for all runs, partitioned by start month. Join to documents on ``run_id``."""

    def __init__(self, spark: SparkSession, path: str, sink: Sink):
        schema = StructType([*LOG_ENTRY, *nullable_struct(run_month=STRING)])
        self._table = AppendTable(spark, path, schema, sink, ["run_month"])

    def read(self, month_of: Run | None = None) -> DataFrame:
        """Read log entries. With ``month_of``, read only that run's month partition."""
        return _filter_to_run_month(self._table.read(), month_of)

    def append(self, run: Run, entries: DataFrame) -> None:
        """Add the current time and run metadata to the entries, and append them in one write.

        Entries that belong to other documents supply their own ``run_id`` and ``linkage_name``.
        """
        name = (
            col("linkage_name")
            if "linkage_name" in entries.columns
            else lit(run.spec.name)
        )
        metric_header = struct(
            name, lit(run.spec.version), lit(run.methodology), lit(run.started_millis)
        )
        metadata = {
            "run_id": run.run_id,
            "metric": metric_header,
            "run_month": run.utc_month,
        }
        metadata |= time_fields(now_millis(), run.time_zone)
        files.make_folder(
            self._table.spark, f"{self._table.path}/run_month={run.utc_month}"
        )
        self._table.append(
            entries.select(
                *conform_to_schema(entries.columns, self._table.schema, metadata)
            )
        )

    def note(self, run: Run, message: str, seq: int | None = None) -> None:
        """Append a single log message."""
        single_row = self._table.spark.range(1, numPartitions=1)
        self.append(run, single_row.select(*alias_columns(message=message, seq=seq)))


class Store:
    """All persistent job output, under one folder shared by all executors.

    Jobs that are given the same folder build on each other's results. Without one, a job gets a
    new store in the cluster's shared folder. Read as ``Source(folder, "json")``, or in the format
    of another ``sink``, a store exposes its documents and log as ``metric_docs`` and ``run_logs``.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, sink: Sink = JSON_SINK
    ):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else new_unique_folder(spark, "stores")
        )
        self.documents = DocumentStore(spark, self._path(METRIC_DOCS.name, sink), sink)
        self.run_log = RunLog(spark, self._path(RUN_LOGS.name, sink), sink)
        logger.info("Using the store at %s", self.folder)

    def _path(self, name: str, sink: Sink) -> str:
        return f"{self.folder}/{name}.{sink.format}"

    @contextmanager
    def recording(self, run: Run) -> Iterator[None]:
        """Log the run's start on entry, and log any exception before re-raising it."""
        self.documents.create()
        self.run_log.note(run, log_text.START_MESSAGE.format(**run.start_fields), seq=0)
        try:
            yield
        except Exception as error:
            logger.error("Run %s of %s failed: %s", run.run_id, run.spec.name, error)
            self.run_log.note(run, f"{log_text.JOB_ERROR_PREFIX} {error}")
            raise

    def model_location(self, run: Run) -> str:
        """Return the path for a run's saved model. The path is unique to the run."""
        return (
            f"{self.folder}/models/{run.methodology}/{run.started_millis}-{run.run_id}"
        )

    def checkpoint_location(self, stream_name: str) -> str:
        return f"{self.folder}/checkpoints/{stream_name}"

    def append_table(
        self,
        name: str,
        schema: StructType,
        sink: Sink = Sink(),
        partition_by: Sequence[str] = (),
    ) -> AppendTable:
        """Return an append-only table in the input layout, so the store can serve as a source."""
        return AppendTable(
            self.spark, self._path(name, sink), schema, sink, partition_by
        )

    def snapshot_table(
        self, name: str, schema: StructType | None = None
    ) -> SnapshotTable:
        """Return a table that each run fully replaces."""
        return SnapshotTable(self.spark, f"{self.folder}/{name}", schema)

    def keyed_table(
        self,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        reduce: Callable[[DataFrame], DataFrame],
    ) -> KeyedTable:
        """Return a table with one row per key, into which each run or batch is merged."""
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, keys, reduce)

    def superseded_folders(self) -> list[str]:
        """List all tables' superseded snapshots and deltas. Deletion is left to their owner."""
        tables = map(
            self.snapshot_table, files.list_child_names(self.spark, self.folder, "*")
        )
        return [folder for table in tables for folder in table.superseded_folders()]

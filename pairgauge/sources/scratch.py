"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from pairgauge.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Paths of the scratch tables that this process created and may therefore delete.
_scratch_tables: list[str] = []
_created_in_scope: ContextVar[list[str]] = ContextVar("made_in_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="pairgauge-"))
    return context.getCheckpointDir()


def new_unique_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/pairgauge/{purpose}/{uuid.uuid4().hex}"


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a new scratch path and register it for deletion by ``clean_up_scratch``."""
    path = new_unique_folder(spark, "scratch")
    _scratch_tables.append(path)
    _created_in_scope.get([]).append(path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back.

    The result survives executor loss, has truncated lineage, and gives Spark accurate size
    statistics for choosing a join strategy.
    """
    spark = rows.sparkSession
    path = new_scratch_folder(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete tables returned by ``materialize``. They must not be read again afterwards."""
    for df in dfs:
        folders = {file.split("/")[-2] for file in df.inputFiles()}
        for path in [
            path for path in _scratch_tables if path.split("/")[-1] in folders
        ]:
            _scratch_tables.remove(path)
            files.remove(df.sparkSession, path)


def clean_up_scratch(spark: SparkSession) -> None:
    """Delete all scratch tables written by this process.

    A job's result may still depend on them, so call this only after all results are consumed.
    """
    while _scratch_tables:
        files.remove(spark, _scratch_tables.pop())


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that this thread created inside the block."""
    created_paths: list[str] = []
    token = _created_in_scope.set(created_paths)
    try:
        yield
    finally:
        _created_in_scope.reset(token)
        for path in set(created_paths).intersection(_scratch_tables):
            _scratch_tables.remove(path)
            files.remove(spark, path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions, and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()

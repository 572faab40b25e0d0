"""Crash-safe output tables backed by plain files.

Stored rows are never overwritten or deleted. A write either appends to a table or creates a new
numbered folder, which becomes visible to readers only after Spark writes its ``_SUCCESS`` marker.
"""

import re
import secrets
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, sha2, struct, to_json, unhex, xxhash64
from pyspark.sql.types import StringType, StructType

from pairgauge.sources import files
from pairgauge.sources.small import create_small_df

# Formats without nested or exact types. Each row is serialized as a JSON string, and these options
# ensure that the string round-trips unchanged.
FLAT_FORMAT_OPTIONS = {"csv": {"escape": '"'}, "text": {}}

# A layer of a keyed table is compacted once the newer layers total this fraction of its size.
COMPACTION_SHARE = 0.5


@dataclass(frozen=True)
class Sink:
    """A Spark file format and its read and write options."""

    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)


JSON_SINK = Sink("json")


def row_digest(columns: Sequence[str]) -> Column:
    """Return a SHA-256 digest of the columns for null-safe row comparison."""
    row_json = to_json(
        struct(*columns), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    )
    return unhex(sha2(row_json, 256))


def exclude_stored_rows(
    rows: DataFrame, stored: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Anti-join against ``stored`` on a digest of the columns, shuffling only its digests."""
    incoming, existing = (
        df.withColumn("_digest", row_digest(columns)) for df in (rows, stored)
    )
    return incoming.join(existing.select("_digest"), "_digest", "left_anti").drop(
        "_digest"
    )


class AppendTable:
    """An append-only table stored in one folder, which is created on the first append."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        sink: Sink = Sink(),
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.file_format = sink.format
        self.options = {**FLAT_FORMAT_OPTIONS.get(sink.format, {}), **sink.options}
        self.partition_by = partition_by

    def _load(self, schema: StructType) -> DataFrame:
        return self.spark.read.load(self.path, self.file_format, schema, **self.options)

    def _in_files(self) -> StructType:
        return StructType(
            [col for col in self.schema if col.name not in self.partition_by]
        )

    def read(self) -> DataFrame:
        if not files.list_child_names(self.spark, self.path, "[^_.]*"):
            return create_small_df(self.spark, [], self.schema)
        if self.file_format not in FLAT_FORMAT_OPTIONS:
            return self._load(self.schema)
        partition_schema = StructType([self.schema[name] for name in self.partition_by])
        lines = self._load(partition_schema.add("value", StringType()))
        parsed = from_json("value", self._in_files(), {"mode": "FAILFAST"})
        return lines.withColumn("value", parsed).select("value.*", *self.partition_by)

    def append(self, rows: DataFrame) -> None:
        """Append rows. Safe for concurrent writers."""
        rows = rows.select(*self.schema.names)
        if self.file_format in FLAT_FORMAT_OPTIONS:
            row_json = to_json(struct(*self._in_files().names)).alias("value")
            rows = rows.select(row_json, *self.partition_by)
        # Concurrent writers share a staging directory that the first to commit would delete. Give
        # each writer its own attempt ID and clean up only that attempt's subdirectory.
        attempt_id = secrets.randbits(31)
        staging_options = {
            "mapreduce.job.application.attempt.id": attempt_id,
            "mapreduce.fileoutputcommitter.cleanup.skipped": True,
        }
        writer = rows.write.mode("append").options(**self.options, **staging_options)
        writer.format(self.file_format).partitionBy(*self.partition_by).save(self.path)
        files.remove(self.spark, f"{self.path}/_temporary/{attempt_id}")

    def append_new(
        self, rows: DataFrame, keys: Sequence[str], predicate: Column | None = None
    ) -> None:
        """Append only the rows whose key is not stored yet, making the write idempotent.

        ``predicate`` must hold for all input rows; it lets Spark prune stored files.
        """
        stored = self.read() if predicate is None else self.read().filter(predicate)
        self.append(rows.join(stored.select(*keys), list(keys), "left_anti"))


class Layer(NamedTuple):
    """A snapshot or delta folder that covers table versions ``first`` through ``number``."""

    path: str
    number: int
    first: int
    batch_id: int | None


class SnapshotTable:
    """A Parquet table that is fully replaced on write. Readers see the latest committed snapshot.

    Supports one writer at a time. Without a ``schema`` it cannot be read before the first write.
    """

    FOLDER_NAME = re.compile(r"(\d+)-(full|delta)(?:-from-(\d+))?(?:-batch-(\d+))?")

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = schema

    def _layers(self) -> list[Layer]:
        layers = []
        for name in files.list_child_names(self.spark, self.path, "[0-9]*-*"):
            if match := self.FOLDER_NAME.fullmatch(name):
                version, kind, first_version, batch_id = match.groups()
                first_version = 0 if kind == "full" else int(first_version or version)
                path = f"{self.path}/{name}"
                layers.append(
                    Layer(path, int(version), first_version, batch_id and int(batch_id))
                )
        return layers

    def _live_layers(self) -> list[Layer]:
        live = []
        for layer in reversed(self._layers()):
            is_superseded = live and layer.number >= live[0].first
            if not is_superseded and files.exists(self.spark, f"{layer.path}/_SUCCESS"):
                live.insert(0, layer)
        return live

    def live_folders(self) -> list[str]:
        """List the latest committed snapshot and subsequent deltas, oldest first."""
        return [layer.path for layer in self._live_layers()]

    def superseded_folders(self) -> list[str]:
        """List folders that new readers ignore. They can be deleted once active readers finish."""
        live = self._live_layers()
        older = [
            layer for layer in self._layers() if live and layer.number < live[-1].number
        ]
        return [layer.path for layer in older if layer not in live]

    def read(self) -> DataFrame:
        return self._load(self.live_folders())

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write the rows as a new full snapshot and read it back."""
        return self._load([self._write(rows, "full")])

    def _write(self, rows: DataFrame, kind: str, batch_id: int | None = None) -> str:
        version = max((layer.number for layer in self._layers()), default=0) + 1
        batch_suffix = "" if batch_id is None else f"-batch-{batch_id}"
        folder = f"{self.path}/{version:010d}-{kind}{batch_suffix}"
        rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).parquet(folder)
        self.schema = rows.schema
        return folder

    def _load(self, folders: list[str]) -> DataFrame:
        if folders:
            reader = (
                self.spark.read.schema(self.schema) if self.schema else self.spark.read
            )
            return reader.parquet(*folders)
        if self.schema is None:
            raise FileNotFoundError(f"No table has been written to {self.path}.")
        return create_small_df(self.spark, [], self.schema)


class KeyedTable(SnapshotTable):
    """A merge-on-read table with one row per value of ``keys``, into which batches are upserted.

    ``reduce`` aggregates the rows of each key into one, and must give the same result however they
    are batched. Each batch is committed as one delta proportional to its size. A layer is compacted
    only when the newer layers reach a fraction of its size, so the layer count stays low and each
    row is rewritten a logarithmic number of times.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        reduce: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, schema)
        self.keys = keys
        self.reduce = reduce

    def _fold(self, folders: list[str]) -> DataFrame:
        """Merge the layers. Base rows are reduced only if their key also appears in a delta."""
        base = self._load(folders[:1])
        if not folders[1:]:
            return base
        deltas = self._load(folders[1:])
        key_hash = xxhash64(*self.keys).alias("_key")
        keyed_base = base.select("*", key_hash)
        changed_keys = deltas.select(key_hash).distinct()
        matched, unmatched = (
            keyed_base.join(changed_keys, "_key", how).drop("_key")
            for how in ("left_semi", "left_anti")
        )
        return unmatched.unionByName(self.reduce(matched.unionByName(deltas)))

    def read(self) -> DataFrame:
        return self._fold(self.live_folders())

    def unreduced(self) -> DataFrame:
        """Scan all live layers without merging them. A key may appear once per layer."""
        return super().read()

    def merge(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Upsert a batch, unless ``batch_id`` identifies it as a replay of the last one."""
        layers = self._live_layers()
        if batch_id is not None and layers and layers[-1].batch_id == batch_id:
            # A streaming query commits its state only if the batch is evaluated.
            rows.write.format("noop").mode("overwrite").save()
        else:
            self._write(self.reduce(rows), "delta" if layers else "full", batch_id)
        self.compact()

    def merge_changes(self, rows: DataFrame) -> None:
        """Upsert mostly unchanged input, skipping stored rows. ``reduce`` must ignore duplicates."""
        if self.live_folders():
            rows = exclude_stored_rows(
                self.reduce(rows), self.read(), self.schema.names
            )
        self.merge(rows)

    def compact(self, share: float = COMPACTION_SHARE) -> None:
        """Compact from the oldest layer whose newer layers total at least ``share`` of its size.

        A ``share`` of 0 forces a full compaction.
        """
        layers = self._live_layers()
        sizes = [files.size(self.spark, layer.path) for layer in layers]
        for index, layer in enumerate(layers[:-1]):
            if sum(sizes[index + 1 :]) >= share * sizes[index]:
                compacted = self._fold(
                    [input_layer.path for input_layer in layers[index:]]
                )
                kind = f"delta-from-{layer.first}" if index else "full"
                self._write(compacted.hint("rebalance"), kind, layers[-1].batch_id)
                return

"""Helpers for running streaming queries that checkpoint to the store."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, spark_partition_id
from pyspark.sql.streaming import DataStreamWriter

from pairgauge.session import default_settings
from pairgauge.sources.store import Store

DEDUP_SALT_BUCKETS = 256

# Keep query state in RocksDB on the executors' disks, and checkpoint only each batch's changelog.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def foreach_batch_writer(
    stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build an update-mode writer that calls ``process_batch`` with each micro-batch and its ID.

    After a restart, Spark may replay the last batch with the same ID.
    """
    return stream.writeStream.outputMode("update").foreachBatch(process_batch)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row per key, deduplicating within salt buckets first to avoid hot-key skew."""
    salt = pmod(spark_partition_id(), lit(DEDUP_SALT_BUCKETS))
    pre_deduped = (
        stream.withColumn("_lane", salt).dropDuplicates([key, "_lane"]).drop("_lane")
    )
    return pre_deduped.dropDuplicates([key])


def run_stream(
    writer: DataStreamWriter,
    store: Store,
    name: str,
    interval: str | None = None,
    large_state: bool = False,
) -> None:
    """Run a query over all available input, or trigger it every ``interval`` until it is stopped.

    ``large_state`` keeps the query's state on disk in RocksDB instead of on the executor heap.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.option(
        "checkpointLocation", store.checkpoint_location(name)
    ).trigger(**trigger)
    with default_settings(store.spark, ROCKSDB_STATE_SETTINGS if large_state else {}):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()

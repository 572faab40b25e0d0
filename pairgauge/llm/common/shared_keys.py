"""Filter billions of small hashed records down to those whose key has multiple owners.

A record consists of a 64-bit hash ``key``, an ``owner`` and a ``value``. One Spark row per record
would cost more than the source text, so records are shuffled as packed arrays, one row per batch
and partition. The filter can produce false positives, but never false negatives.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pairgauge.llm.common.arrays import (
    to_list_array,
    coalesce_batches,
    sizes_to_offsets,
    varies_in_run,
)
from pairgauge.session import shuffle_partitions

Batches = Iterator[pa.RecordBatch]

RECORDS_PER_TASK = 2_000_000
PACKED_BYTES = 16 << 20
PACKED_SCHEMA = (
    "part int, key array<int>, owner array<long>, value array<long>, common array<int>"
)

# A key seen at least this many times in one batch is a hot key and bypasses the filter. To avoid
# skew, its records are distributed round-robin under the sentinel key PASSED, and its hash
# partition receives only the key, in the ``common`` column.
COMMON_COUNT = 16
COUNTER_BITS = 21
PASSED = 0


def _truncate_keys(keys: np.ndarray) -> np.ndarray:
    """Return the low 32 bits of each key. The high 32 bits are used for partitioning."""
    return keys.astype(np.uint32).view(np.int32)


def _group_by_partition(
    part_ids: np.ndarray, n_parts: int, *columns: np.ndarray
) -> list[pa.Array]:
    order = np.argsort(part_ids.astype(np.min_scalar_type(n_parts)), kind="stable")
    offsets = sizes_to_offsets(np.bincount(part_ids, minlength=n_parts))
    return [to_list_array(column[order], offsets) for column in columns]


def _pack_records(
    records_of: Callable[[Batches], Batches], n_parts: int, batches: Batches
) -> Batches:
    for records in coalesce_batches(filter(len, records_of(batches)), PACKED_BYTES):
        keys, owners, values = (
            records[name].to_numpy() for name in ("key", "owner", "value")
        )
        hash_part_ids = (keys >> 32).view(np.int64) % n_parts
        bucket_ids = keys.view(np.int64) & ((1 << COUNTER_BITS) - 1)
        is_hot = np.bincount(bucket_ids)[bucket_ids] >= COMMON_COUNT
        round_robin_part_ids = (
            hash_part_ids[0] + (np.arange(len(keys)) >> 8)
        ) % n_parts
        part_ids = np.where(is_hot, round_robin_part_ids, hash_part_ids)
        record_arrays = _group_by_partition(
            part_ids,
            n_parts,
            np.where(is_hot, PASSED, _truncate_keys(keys)),
            owners,
            values,
        )
        hot_keys, first_indices = np.unique(keys[is_hot], return_index=True)
        hot_part_ids = hash_part_ids[is_hot][first_indices]
        hot_key_arrays = _group_by_partition(
            hot_part_ids, n_parts, _truncate_keys(hot_keys)
        )
        packed = pa.record_batch(
            [np.arange(n_parts, dtype=np.int32), *record_arrays, *hot_key_arrays],
            ["part", "key", "owner", "value", "common"],
        )
        yield packed.filter(
            np.bincount(np.append(part_ids, hot_part_ids), minlength=n_parts) > 0
        )


def _filter_packed_records(
    report: Callable[[np.ndarray, np.ndarray], pa.RecordBatch], batches: Batches
) -> Batches:
    for packed in coalesce_batches(batches, math.inf):
        keys, owners, values, hot_keys = (
            column.flatten().to_numpy() for column in packed.columns[1:]
        )
        order = np.argsort(keys)
        is_shared = np.isin(keys, np.append(hot_keys, PASSED))
        is_shared[order[varies_in_run(keys[order], owners[order])]] = True
        yield report(owners[is_shared], values[is_shared])


def process_shared_keys(
    df: DataFrame,
    records_of: Callable[[Batches], Batches],
    report: Callable[[np.ndarray, np.ndarray], pa.RecordBatch],
    schema: str,
    expected_records: int,
) -> DataFrame:
    """Apply ``report`` per partition to the owners and values of records that pass the filter.

    ``records_of`` converts batches of input rows to batches of records. Row order within each
    partition must be deterministic, so that a retried task partitions its records the same way.
    """
    min_parts = math.ceil(expected_records / RECORDS_PER_TASK)
    n_parts = max(shuffle_partitions(df.sparkSession), min_parts)
    packed_df = df.mapInArrow(
        partial(_pack_records, records_of, n_parts), PACKED_SCHEMA
    )
    return packed_df.repartitionById(n_parts, "part").mapInArrow(
        partial(_filter_packed_records, report), schema
    )

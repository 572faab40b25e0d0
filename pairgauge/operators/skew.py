"""Joins that handle data skew by salting hot keys."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    explode,
    expr,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    try_element_at,
    xxhash64,
)

from pairgauge.functions.literals import array_literal
from pairgauge.session import map_concurrently, shuffle_partitions

# Size of the top-k sketch that detects hot keys, and the maximum number of keys to salt.
SKETCH_COUNTERS = 1000
MAX_HOT_KEYS = 200
SALTS_PER_TASK = 8
SALT_COLUMN = "_salt"


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is the file size for a file-based table."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame is within the session's broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def compute_hot_key_salt_counts(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each hot key to the number of salts it needs.

    A key is hot if its rows exceed half an average shuffle partition. Uses one pass and fixed memory.
    """
    top_k = expr(f"approx_top_k(key, {MAX_HOT_KEYS}, {SKETCH_COUNTERS})")
    key_counts, total_rows = (
        df.select(xxhash64(*keys).alias("key")).agg(top_k, F.count("*")).first()
    )
    rows_per_task = total_rows / shuffle_partitions(df.sparkSession)
    hot_keys = {key: count for key, count in key_counts if count > rows_per_task / 2}
    return {
        key: min(count, math.ceil(SALTS_PER_TASK * count / rows_per_task))
        for key, count in hot_keys.items()
    }


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate for rows with a hot key. Triggers one scan of the key columns."""
    return xxhash64(*keys).isin(*compute_hot_key_salt_counts(df, keys))


def _salt_count(salt_counts: Mapping[int, int], keys: Sequence[str]) -> Column:
    counts_by_hash = map_from_arrays(
        array_literal(list(salt_counts), "long"),
        array_literal(list(salt_counts.values()), "int"),
    )
    return coalesce(try_element_at(counts_by_hash, xxhash64(*keys)), lit(1))


def _with_salt(df: DataFrame, salt_col: str, num_salts: Column) -> DataFrame:
    # Hashing the partition ID spreads out duplicate rows. Salts are stable across task retries.
    return df.withColumn(
        salt_col, pmod(F.hash(*df.columns, spark_partition_id()), num_salts)
    )


def _replicate_per_salt(df: DataFrame, salt_col: str, num_salts: Column) -> DataFrame:
    return df.withColumn(salt_col, explode(sequence(lit(0), num_salts - 1)))


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key; ``how`` must be inner or a left join.

    If the lookup table is within the broadcast threshold, broadcasting is left to Spark. Otherwise
    each hot key is salted in proportion to its row count, and only the lookup rows for those keys
    are replicated. ``keys_from`` optionally supplies a DataFrame with the same keys that is cheaper
    to scan than ``df``.
    """
    keys_df = df if keys_from is None else keys_from
    if fits_broadcast(lookup_df) or not (
        salt_counts := compute_hot_key_salt_counts(keys_df, keys)
    ):
        return df.join(lookup_df, list(keys), how)
    num_salts = _salt_count(salt_counts, keys)
    joined = _with_salt(df, SALT_COLUMN, num_salts).join(
        _replicate_per_salt(lookup_df, SALT_COLUMN, num_salts),
        [*keys, SALT_COLUMN],
        how,
    )
    return joined.drop(SALT_COLUMN)


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames, salting keys that are hot on either or both sides."""
    salt_counts = map_concurrently(
        left.sparkSession,
        lambda df: compute_hot_key_salt_counts(df, keys),
        (left, right),
    )
    if not any(salt_counts):
        return left.join(right, list(keys))
    num_left_salts, num_right_salts = (
        _salt_count(counts, keys) for counts in salt_counts
    )
    salt_cols = [f"{SALT_COLUMN}_left", f"{SALT_COLUMN}_right"]
    left = _replicate_per_salt(
        _with_salt(left, salt_cols[0], num_left_salts), salt_cols[1], num_right_salts
    )
    right = _replicate_per_salt(
        _with_salt(right, salt_cols[1], num_right_salts), salt_cols[0], num_left_salts
    )
    return left.join(right, [*keys, *salt_cols]).drop(*salt_cols)

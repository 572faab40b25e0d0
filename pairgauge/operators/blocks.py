"""Validate, merge and aggregate the block table, which maps deeds to blocks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    rank,
    row_number,
    split,
    struct,
    zeroifnull,
)

from pairgauge.functions.json_values import get_json_type
from pairgauge.functions.literals import alias_columns
from pairgauge.functions.scores import concat_matching_names
from pairgauge.operators.filters import filter_without_pushdown
from pairgauge.operators.json_documents import (
    allow_duplicate_json_keys,
    with_json_object,
)
from pairgauge.operators.skew import has_hot_key, lookup_join
from pairgauge.session import shuffle_partitions
from pairgauge.sources.schemas import BLOCK_KEY, BLOCK_MEMBERS, BLOCK_VERSION
from pairgauge.sources.scratch import materialize

BLOCK_KEYS = ("group_type", "group_id")
COUNTER_COLUMNS = ("num_records", "num_parcels", "num_merged_parcels")
TEXT_COLUMNS = ("identity_key", "data_json")


def has_complete_key() -> Column:
    """Check that all three key columns of a block row are non-null."""
    has_group_id, has_entity_id, has_group_type = map(isnotnull, BLOCK_KEY)
    return has_group_id & has_entity_id & has_group_type


def find_invalid_rows(members: DataFrame) -> DataFrame:
    """Return rows with a primary key violation or invalid JSON, along with their ``problems``."""
    duplicate_keys = materialize(
        members.filter(has_complete_key())
        .groupBy(*BLOCK_KEY)
        .agg((count("*") > 1).alias("is_repeated"))
        .filter("is_repeated")
    )
    parsed = with_json_object(
        lookup_join(members, duplicate_keys, BLOCK_KEY, "left"), "data_json", "payload"
    )
    problems = {
        "null_key": ~has_complete_key(),
        "duplicate_key": col("is_repeated"),
        "bad_json": isnotnull("data_json") & isnull("payload"),
    }
    checked = parsed.select(
        *members.columns, concat_matching_names(problems).alias("problems")
    )
    return filter_without_pushdown(checked, col("problems") != "")


def count_problems(invalid_rows: DataFrame) -> DataFrame:
    """Count invalid rows by key and problem."""
    return (
        invalid_rows.withColumn("problem", explode(split("problems", ",")))
        .groupBy(*BLOCK_KEY, "problem")
        .agg(count("*").alias("row_count"))
    )


def members_to_versions(members: DataFrame) -> DataFrame:
    """Convert stored rows to the version schema, with a null ``update_id``."""
    return members.withColumn("update_id", lit(None).cast("long")).select(
        *BLOCK_VERSION.names
    )


def updates_to_versions(updates: DataFrame) -> DataFrame:
    """Convert updates to the version schema, with ``batch_dt`` as the created and modified time."""
    timestamps = dict.fromkeys(("created_at", "modified_at"), col("batch_dt"))
    return updates.withColumns(timestamps).select(*BLOCK_VERSION.names)


def reduce_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each key, with the earliest ``created_at`` of all its versions.

    Ties are broken by the highest ``update_id``, so updates override stored rows, and then by the
    highest counter and text values. The result is deterministic regardless of input order or
    duplicates.
    """
    latest = F.max(struct("modified_at", "update_id", *COUNTER_COLUMNS, *TEXT_COLUMNS))
    return (
        versions.groupBy(*BLOCK_KEY)
        .agg(*alias_columns(winner=latest, created_at=F.min("created_at")))
        .select(*BLOCK_KEY, "created_at", "winner.*")
        .select(*BLOCK_VERSION.names)
    )


def _build_block_aggregates(member_count: Column) -> dict[str, Column]:
    sums = {name: F.sum(zeroifnull(name)) for name in COUNTER_COLUMNS}
    timestamps = {
        "first_created": F.min("created_at"),
        "last_modified": F.max("modified_at"),
    }
    return {"members": member_count, **sums, **timestamps}


def _totals_in_one_shuffle(members: DataFrame) -> DataFrame:
    """Aggregate each block in one task. All windows share one sort, and no hash table is needed."""
    non_key_cols = [name for name in members.columns if name not in BLOCK_KEY]
    member_window = Window.partitionBy(*BLOCK_KEYS, "entity_id").orderBy(*non_key_cols)
    block_window = Window.partitionBy(*BLOCK_KEYS).orderBy("entity_id")
    unbounded_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    member_count = count_if(col("place") == 1)
    aggregates = {
        name: agg.over(unbounded_window)
        for name, agg in _build_block_aggregates(member_count).items()
    }
    return (
        # An explicit partition count stops AQE from coalescing partitions into larger sorts.
        members.repartition(shuffle_partitions(members.sparkSession), *BLOCK_KEYS)
        .withColumns(
            {
                "place": row_number().over(member_window),
                "rank": rank().over(member_window),
            }
        )
        # Deduplicate: identical rows share a rank, which equals the row number of the first one.
        .filter("place = rank")
        .select(
            *BLOCK_KEYS,
            *alias_columns(**aggregates, place_in_block=row_number().over(block_window))
        )
        .filter("place_in_block = 1")
        .drop("place_in_block")
    )


def aggregate_blocks(members: DataFrame) -> DataFrame:
    """Compute each block's member count, counter sums, and first created and last modified times.

    Duplicate rows count once. Blocks too large for one task are aggregated in stages across tasks.
    """
    valid_members = members.filter(has_complete_key()).select(
        *BLOCK_MEMBERS.schema.names
    )
    is_large = has_hot_key(valid_members, BLOCK_KEYS)
    aggregates = alias_columns(**_build_block_aggregates(count_distinct("entity_id")))
    large_block_totals = (
        valid_members.filter(is_large).distinct().groupBy(*BLOCK_KEYS).agg(*aggregates)
    )
    return _totals_in_one_shuffle(valid_members.filter(~is_large)).unionByName(
        large_block_totals
    )


def count_payload_fields(members: DataFrame) -> DataFrame:
    """Count JSON payload objects by block type, top-level field and value type."""
    payload = col("payload")
    payload_map = payload.cast("map<string,variant>")
    fields = posexplode_outer(payload_map).alias("place", "field", "value")
    # Count each object once: at its first field, or at the null row emitted for an empty object.
    with allow_duplicate_json_keys(members.sparkSession):
        counts = materialize(
            with_json_object(members, "data_json", "payload")
            .select("group_type", payload.isNotNull().alias("is_object"), fields)
            .groupBy("group_type", "field", get_json_type(col("value")).alias("kind"))
            .agg(
                count("*").alias("row_count"),
                count_if(col("is_object") & (zeroifnull("place") == 0)).alias(
                    "objects"
                ),
            )
        )
    # Wrap the block type in a struct to make the join null-safe.
    counts = counts.withColumn("type_key", struct("group_type"))
    totals = counts.groupBy("type_key").agg(F.sum("objects").alias("all_objects"))
    share = col("row_count") / col("all_objects")
    return lookup_join(
        counts.filter(col("field").isNotNull()), totals, ["type_key"]
    ).select("group_type", "field", "kind", "row_count", share.alias("share"))

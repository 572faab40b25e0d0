"""Block table maintenance, enforcing the primary key (``group_id``, ``entity_id``, ``group_type``)."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pairgauge.operators.block_building import (
    build_blocks,
    has_no_blocking_key,
    validate_primary_key,
)
from pairgauge.operators.blocks import (
    COUNTER_COLUMNS,
    count_problems,
    has_complete_key,
    find_invalid_rows,
    reduce_versions,
    members_to_versions,
    updates_to_versions,
)
from pairgauge.operators.json_documents import allow_duplicate_json_keys
from pairgauge.run import now_millis, time_fields
from pairgauge.session import run_concurrently
from pairgauge.sources.reader import SourceLike, read_table
from pairgauge.sources.schemas import (
    BLOCK_KEY,
    BLOCK_MEMBERS,
    BLOCK_UPDATES,
    BLOCK_VERSION,
    DEEDS,
)
from pairgauge.sources.scratch import materialize
from pairgauge.sources.store import Store


class BlockTable:
    """A stored block table with one row per key, plus a quarantine table for incomplete keys."""

    def __init__(self, store: Store, name: str):
        self.rows = store.keyed_table(name, BLOCK_VERSION, BLOCK_KEY, reduce_versions)
        self.quarantine = store.keyed_table(
            f"{name}_quarantine",
            BLOCK_VERSION,
            BLOCK_VERSION.names,
            lambda df: df.distinct(),
        )

    def merge(self, versions: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch, tolerating out-of-order and duplicate versions."""
        run_concurrently(
            versions.sparkSession,
            lambda: self.rows.merge(versions.filter(has_complete_key()), batch_id),
            lambda: self.quarantine.merge(
                versions.filter(~has_complete_key()), batch_id
            ),
        )

    def merge_changes(self, versions: DataFrame) -> None:
        """Upsert versions that are mostly already stored, writing only the changed keys."""
        run_concurrently(
            versions.sparkSession,
            lambda: self.rows.merge_changes(versions.filter(has_complete_key())),
            lambda: self.quarantine.merge_changes(versions.filter(~has_complete_key())),
        )


def build_blocks_job(
    spark: SparkSession,
    data: SourceLike,
    store_dir: str | None = None,
    batch_time: str | None = None,
) -> DataFrame:
    """Build the block table from deeds, blocking by parcel, by street, and by buyer and year.

    Blocks never span counties. Rows are timestamped with ``batch_time``, which defaults to the
    current UTC time. The store's ``built_blocks`` table is overwritten only if primary key
    validation passes. Deeds with no blocking key are quarantined.
    """
    deeds = read_table(spark, data, DEEDS)
    store = Store(spark, store_dir)
    timestamp = datetime.fromisoformat(
        batch_time or time_fields(now_millis())["time_stamp"]
    )
    members = materialize(build_blocks(deeds, timestamp))
    validate_primary_key(members)
    stored_blocks, _ = run_concurrently(
        spark,
        lambda: store.snapshot_table("built_blocks").replace(members),
        lambda: store.snapshot_table("unblocked_deeds").replace(
            deeds.filter(has_no_blocking_key())
        ),
    )
    return stored_blocks.select(
        "group_type", "identity_key", "entity_id", "group_id", *COUNTER_COLUMNS
    )


def validate_blocks(
    spark: SparkSession, data: SourceLike, store_dir: str | None = None
) -> DataFrame:
    """Count the block rows with a ``null_key``, a ``duplicate_key`` or ``bad_json``, per key.

    Invalid rows are quarantined. The job fails if a declared column is missing or has the wrong
    type.
    """
    quarantine = Store(spark, store_dir).snapshot_table("quarantined_block_members")
    with allow_duplicate_json_keys(spark):
        invalid_rows = quarantine.replace(
            find_invalid_rows(read_table(spark, data, BLOCK_MEMBERS))
        )
    return count_problems(invalid_rows)


def upsert_blocks(
    spark: SparkSession,
    data: SourceLike,
    store_dir: str | None = None,
    compact: bool = False,
) -> DataFrame:
    """Upsert block members and their updates into the stored block table, and return it.

    The latest version of a key replaces the entire row. ``modified_at`` is that version's timestamp
    and ``created_at`` is the key's earliest timestamp. Rows with a null key field are quarantined.
    Only changed keys are written, unless ``compact`` is set, which writes a single snapshot that
    other jobs can use as input.
    """
    members = members_to_versions(read_table(spark, data, BLOCK_MEMBERS))
    updates = updates_to_versions(read_table(spark, data, BLOCK_UPDATES))
    table = BlockTable(Store(spark, store_dir), "blocks")
    table.merge_changes(members.unionByName(updates))
    if compact:
        table.rows.compact(share=0)
    return table.rows.read().drop("update_id")

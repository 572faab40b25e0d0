"""Build blocks from deeds using parcel, street and buyer-year blocking keys."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    left,
    lit,
    nullif,
    sha2,
    split,
    to_json,
    try_element_at,
    year,
)

from pairgauge.functions.literals import explode_structs, build_struct
from pairgauge.functions.similarity import normalize_text, parcel_number
from pairgauge.operators.blocks import BLOCK_KEYS, has_complete_key
from pairgauge.operators.skew import lookup_join
from pairgauge.sources.schemas import BLOCK_KEY, BLOCK_MEMBERS
from pairgauge.sources.scratch import materialize


def _get_normalized_word(col_name: str, position: int) -> Column:
    """Return the normalized word at a 1-based position, or null if there is none."""
    return try_element_at(
        split(normalize_text(col_name), " +", position + 1), lit(position)
    )


def build_blocking_keys() -> dict[str, Column]:
    """Build the key for each block type. A key is null if any part is null, empty or missing."""

    def build_key(*parts: Column) -> Column:
        first, *rest = (nullif(part, lit("")) for part in (col("county_code"), *parts))
        return concat(first, *[expr for part in rest for expr in (lit("|"), part)])

    return {
        "parcel": build_key(parcel_number()),
        "street": build_key(_get_normalized_word("address", 2)),
        "buyer": build_key(
            _get_normalized_word("buyer_name", 1), year("sale_date").cast("string")
        ),
    }


def has_no_blocking_key() -> Column:
    return coalesce(*build_blocking_keys().values()).isNull()


def _compute_block_counters(assignments: DataFrame) -> DataFrame:
    """Count each block's deeds, distinct parcels and parcels shared by multiple deeds."""
    is_merged = col("parcel").isNotNull() & (col("count") > 1)
    counters = {
        "num_records": F.sum("count"),
        "num_parcels": count("parcel"),
        "num_merged_parcels": count_if(is_merged),
    }
    parcel_counts = assignments.groupBy(*BLOCK_KEYS, "parcel").count()
    return parcel_counts.groupBy(*BLOCK_KEYS).agg(
        *[counter.cast("int").alias(name) for name, counter in counters.items()]
    )


def build_blocks(deeds: DataFrame, batch_time: datetime) -> DataFrame:
    """Build the block table from deeds. ``group_id`` is a hash of the block's identity key."""
    keys = explode_structs(
        build_struct(group_type=block_type, identity_key=key)
        for block_type, key in build_blocking_keys().items()
    )
    assignments = materialize(
        deeds.select("deed_id", "entity_id", parcel_number().alias("parcel"), keys)
        .dropna(subset="identity_key")
        .withColumn("group_id", left(sha2("identity_key", 256), lit(32)))
    )
    payload = to_json(build_struct(first_deed_id=F.min("deed_id"), deeds=count("*")))
    members = assignments.groupBy(*BLOCK_KEY, "identity_key").agg(
        payload.alias("data_json")
    )
    batch_ts = lit(batch_time.isoformat()).cast("timestamp_ntz")
    return (
        lookup_join(
            members,
            materialize(_compute_block_counters(assignments)),
            BLOCK_KEYS,
            keys_from=assignments,
        )
        .withColumns({"created_at": batch_ts, "modified_at": batch_ts})
        .select(*BLOCK_MEMBERS.schema.names)
    )


def validate_primary_key(members: DataFrame) -> None:
    """Fail if the declared key of a block table is null or repeated anywhere."""
    counts = members.groupBy(*BLOCK_KEY).count()
    if violation := counts.filter(~has_complete_key() | (col("count") > 1)).first():
        raise ValueError(
            f"The block key {violation[: len(BLOCK_KEY)]} is null or repeated."
        )

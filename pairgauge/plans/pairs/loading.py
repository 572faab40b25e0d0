"""Jobs that validate, upsert, repair or unpivot the pair table and write it to the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from pairgauge.functions.scores import count_true, concat_matching_names
from pairgauge.operators.id_ranges import build_id_range_filter
from pairgauge.operators.pairs import (
    to_merge_entries,
    reduce_merge_entries,
    to_long_form,
    invalid_value_conditions,
)
from pairgauge.operators.repair import (
    find_discrepancies,
    with_recomputed_characteristics,
)
from pairgauge.session import run_concurrently
from pairgauge.sources.reader import SourceLike, read_table
from pairgauge.sources.schemas import DEED_PAIRS, DEEDS
from pairgauge.sources.scratch import materialize
from pairgauge.sources.store import Store
from pairgauge.spec import DEED_LINKAGE, DEED_PAIR_KEY

VALUE_COLUMNS = [column.name for column in DEED_LINKAGE.characteristics]


def load_valid_pairs(
    spark: SparkSession, data: SourceLike, store_dir: str | None = None
) -> DataFrame:
    """Split the pairs into accepted and quarantined tables and return each row's status.

    A row is quarantined if a score is NaN or outside [0, 1], or a flag is neither 0 nor 1.
    ``bad_columns`` lists the invalid columns. Nulls are allowed and counted in ``missing_values``.
    Pass a ``Source`` as ``data`` to set the format and reader options. The load fails if a declared
    column is missing or has the wrong type.
    """
    pairs = read_table(spark, data, DEED_PAIRS)
    store = Store(spark, store_dir)
    checked_pairs = pairs.withColumn(
        "bad_columns", concat_matching_names(invalid_value_conditions())
    )
    is_valid = col("bad_columns") == ""
    valid_pairs = checked_pairs.filter(is_valid).select(*pairs.columns)
    invalid_pairs = checked_pairs.filter(~is_valid)
    accepted, quarantined = run_concurrently(
        spark,
        lambda: store.snapshot_table("accepted_pairs").replace(valid_pairs),
        lambda: store.snapshot_table("quarantined_pairs").replace(invalid_pairs),
    )
    return (
        accepted.withColumn("bad_columns", lit(""))
        .unionByName(quarantined)
        .select(
            "pair_id",
            when(is_valid, "accepted").otherwise("quarantined").alias("status"),
            "bad_columns",
            count_true(map(isnull, VALUE_COLUMNS)).alias("missing_values"),
        )
    )


def upsert_rescored_pairs(
    spark: SparkSession, data: SourceLike, store_dir: str | None = None
) -> DataFrame:
    """Upsert pairs into the table of latest scores per deed pair and return that table.

    ``times_scored`` counts the distinct rows ever merged for a deed pair. The table also tracks
    their ids, which makes the upsert idempotent. Each batch's scores and ids are written in one
    atomic, batch-sized commit, so an interrupted job stores both or neither.
    """
    pairs = read_table(spark, data, DEED_PAIRS)
    pairs = pairs.select(*DEED_PAIR_KEY, "pair_id", "scored_at", *VALUE_COLUMNS)
    schema = to_merge_entries(pairs).schema
    merge_keys = [*DEED_PAIR_KEY, "merged_id"]
    table = Store(spark, store_dir).keyed_table(
        "merged_pairs", schema, merge_keys, reduce_merge_entries
    )

    if table.live_folders():
        merged_ids = table.unreduced().select(col("merged_id").alias("pair_id"))
        pairs = pairs.join(
            merged_ids.filter(build_id_range_filter(pairs, "pair_id")),
            "pair_id",
            "left_anti",
        )
    table.merge(to_merge_entries(pairs))
    return table.read().filter(isnull("merged_id")).drop("merged_id")


def repair_pair_scores(
    spark: SparkSession, data: SourceLike, store_dir: str | None = None
) -> DataFrame:
    """Recompute each pair's characteristics from its deeds and return the discrepancies.

    The recomputed pairs overwrite the store's ``repaired_pairs`` table, which other jobs can use
    as their ``deed_pairs`` input. Pairs that reference an unknown deed are quarantined.
    ``changes_label`` flags a parcel-number score whose old or new value yields a training label.
    """
    pairs = read_table(spark, data, DEED_PAIRS)
    store = Store(spark, store_dir)
    recomputed = materialize(
        with_recomputed_characteristics(pairs, read_table(spark, data, DEEDS))
    )
    pairs_with_deeds = recomputed.filter(isnotnull("computed"))
    pairs_without_deeds = recomputed.filter(isnull("computed")).drop("computed")
    repaired = pairs_with_deeds.withColumns(
        {name: col("computed")[name] for name in VALUE_COLUMNS}
    )
    run_concurrently(
        spark,
        lambda: store.snapshot_table("repaired_pairs").replace(
            repaired.drop("computed")
        ),
        lambda: store.snapshot_table("pairs_without_deeds").replace(
            pairs_without_deeds
        ),
    )
    return find_discrepancies(pairs_with_deeds)


def pairs_long_form(
    spark: SparkSession, data: SourceLike, store_dir: str | None = None
) -> DataFrame:
    """Store one row per non-missing pair value, so new characteristics need no schema change."""
    pair_values = to_long_form(
        read_table(spark, data, DEED_PAIRS), DEED_LINKAGE.characteristics
    )
    return Store(spark, store_dir).snapshot_table("pair_values").replace(pair_values)

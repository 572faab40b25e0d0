"""Validation, reshaping and deduplication of the pair table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from pairgauge.functions.literals import alias_columns, explode_structs, build_struct
from pairgauge.functions.scores import is_hit, number
from pairgauge.operators.skew import lookup_join
from pairgauge.spec import DEED_PAIR_KEY, FLAGS, SCORES, Characteristic


def invalid_value_conditions() -> dict[str, Column]:
    """Return an invalid-value predicate per characteristic. Nulls count as missing, not invalid."""
    score_conditions = {score.name: ~col(score.name).between(0, 1) for score in SCORES}
    flag_conditions = {flag.name: ~col(flag.name).isin(0, 1) for flag in FLAGS}
    return score_conditions | flag_conditions


def to_long_form(
    pairs_df: DataFrame, characteristics: Sequence[Characteristic]
) -> DataFrame:
    """Unpivot to one row per pair and characteristic, dropping missing values."""
    values = explode_structs(
        build_struct(
            characteristic=column.name, value=number(column.name), is_hit=is_hit(column)
        )
        for column in characteristics
    )
    return pairs_df.select("pair_id", values).filter(col("value").isNotNull())


def unpivot_numeric_columns(pairs_df: DataFrame) -> DataFrame:
    """Unpivot every numeric column except the ids, whether or not a spec declares it."""
    non_id_schema = pairs_df.drop("pair_id", *DEED_PAIR_KEY).schema
    numeric_columns = [
        field.name for field in non_id_schema if isinstance(field.dataType, NumericType)
    ]
    values = explode_structs(
        build_struct(characteristic=name, value=number(name))
        for name in numeric_columns
    )
    return pairs_df.select("pair_id", values).filter(col("value").isNotNull())


def to_wide_form(
    long_df: DataFrame, characteristics: Sequence[Characteristic]
) -> DataFrame:
    """Pivot the long form to one column per characteristic, as profiling and training expect."""
    name = col("characteristic")
    value = col("value")
    filtered_df = long_df.filter(name.isin([column.name for column in characteristics]))
    return filtered_df.groupBy("pair_id").agg(
        *[
            F.max(when(name == column.name, value)).alias(column.name)
            for column in characteristics
        ]
    )


def get_latest_scoring(
    pairs_df: DataFrame, columns: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return ``columns`` from each deed pair's latest row, breaking ties by highest ``pair_id``."""
    latest = F.max(struct("scored_at", "pair_id", *columns)).alias("latest")
    return (
        pairs_df.groupBy(*DEED_PAIR_KEY)
        .agg(latest, *[aggregate.alias(name) for name, aggregate in aggregates.items()])
        .select(*DEED_PAIR_KEY, "latest.*", *aggregates)
        .select(*DEED_PAIR_KEY, "pair_id", "scored_at", *columns, *aggregates)
    )


def to_merge_entries(new_pairs_df: DataFrame) -> DataFrame:
    """Emit two rows per scoring: a candidate for its deed pair's latest, and a ``merged_id`` row."""
    merged_ids_df = new_pairs_df.select(
        *DEED_PAIR_KEY, col("pair_id").alias("merged_id")
    )
    scorings_df = new_pairs_df.withColumn("times_scored", lit(1).cast("long"))
    return scorings_df.unionByName(merged_ids_df, allowMissingColumns=True)


def reduce_merge_entries(entries: DataFrame) -> DataFrame:
    """Return each deed pair's latest scoring with its total ``times_scored``, and all merged ids.

    The ids are sorted within each file to enable data skipping on id lookups.
    """
    is_scoring = col("merged_id").isNull()
    value_columns = entries.drop(
        *DEED_PAIR_KEY, "pair_id", "scored_at", "times_scored", "merged_id"
    ).columns
    latest_df = get_latest_scoring(
        entries.filter(is_scoring), value_columns, times_scored=F.sum("times_scored")
    )
    merged_ids_df = entries.filter(~is_scoring).sortWithinPartitions("merged_id")
    return latest_df.unionByName(merged_ids_df, allowMissingColumns=True)


def compute_rescoring_changes(
    pairs_df: DataFrame, characteristics: Sequence[Characteristic]
) -> DataFrame:
    """Compare the first and latest scorings of rescored deed pairs, aggregated by characteristic."""
    values = [number(column.name).alias(column.name) for column in characteristics]
    scoring = struct("scored_at", "pair_id", *values)

    def build_change_stats(column: Characteristic) -> Column:
        first = col("first")[column.name]
        latest = col("latest")[column.name]
        first_is_hit, latest_is_hit = (
            value.eqNullSafe(column.hit_score) for value in (first, latest)
        )
        return build_struct(
            characteristic=column.name,
            rescored_pairs=count("*"),
            changed=count_if(~first.eqNullSafe(latest)),
            gained_hits=count_if(~first_is_hit & latest_is_hit),
            lost_hits=count_if(first_is_hit & ~latest_is_hit),
            mean_shift=avg(latest - first),
        )

    return (
        pairs_df.groupBy(*DEED_PAIR_KEY)
        .agg(
            *alias_columns(
                first=F.min(scoring), latest=F.max(scoring), times_scored=count("*")
            )
        )
        .filter(col("times_scored") > 1)
        .agg(array(*map(build_change_stats, characteristics)).alias("changes"))
        .select(inline("changes"))
    )


def with_deed_fields(
    pairs_df: DataFrame,
    deeds_df: DataFrame,
    fields: Sequence[str],
    how: str = "left",
    target_deeds: DataFrame | None = None,
) -> DataFrame:
    """Join fields from both deeds onto each pair, as ``source_<field>`` and ``target_<field>``.

    Both sides are looked up in ``deeds_df``, unless ``target_deeds`` is given for the target side.
    """
    deeds_by_side = {
        "source": deeds_df,
        "target": deeds_df if target_deeds is None else target_deeds,
    }
    joined_df = pairs_df
    columns = ["deed_id", *fields]
    for side, side_df in deeds_by_side.items():
        prefixed_df = side_df.select(
            *[col(name).alias(f"{side}_{name}") for name in columns]
        )
        joined_df = lookup_join(
            joined_df, prefixed_df, [f"{side}_deed_id"], how, keys_from=pairs_df
        )
    return joined_df

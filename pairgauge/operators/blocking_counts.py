"""Compute exact candidate pair counts without generating the pairs.

A block's pair count is sources times targets, so the cost is linear in block size. This counts a
pair once per shared block. Overcounting only occurs when both deeds belong to multiple blocks of
the same type, and is corrected by inclusion-exclusion. That takes about 2^n rows for a deed in n
blocks, so for the rare *wide* deeds (those in more than ``MAX_COUNTED_BLOCKS`` blocks), the
overcount is instead computed by grouping deeds by their set of blocks and pairing the groups.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_xor,
    col,
    collect_list,
    concat,
    count,
    explode,
    getbit,
    isnotnull,
    length,
    lit,
    md5,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from pairgauge.functions.literals import alias_columns
from pairgauge.functions.rates import safe_divide
from pairgauge.functions.similarity import trim_to_null
from pairgauge.operators.blocking import (
    pair_within_blocks,
    assign_deeds_to_blocks,
    count_sources_and_targets,
    select_provider_deeds,
)
from pairgauge.operators.blocks import BLOCK_KEYS, has_complete_key
from pairgauge.operators.pairs import with_deed_fields
from pairgauge.operators.skew import lookup_join
from pairgauge.session import run_concurrently
from pairgauge.sources.scratch import materialize
from pairgauge.spec import DEED_PAIR_KEY, LinkageSpec

MAX_COUNTED_BLOCKS = 6
DEED_AND_TYPE = ("deed_id", "group_type")


def _inclusion_exclusion_counts(assignments: DataFrame) -> DataFrame:
    """Count pairs per ``overlap``: positive for an odd number of blocks, negative for an even one.

    Summed over all non-empty subsets of its shared blocks, each pair contributes exactly 1.
    """
    sources = col("sources")
    targets = col("targets")
    sign = 2 * (size("overlap") % 2) - 1
    return (
        assignments.groupBy("group_type", "overlap", "parcel")
        .agg(*count_sources_and_targets())
        .groupBy("group_type", "overlap")
        .agg(
            *alias_columns(
                candidate_pairs=sign * F.sum(sources) * F.sum(targets),
                true_candidates=sign
                * F.sum(when(isnotnull("parcel"), sources * targets)),
            )
        )
        .drop("overlap")
    )


def _explode_overlaps(assignments: DataFrame) -> DataFrame:
    """Emit a row per deed and ``overlap`` of two or more of its blocks. Deeds must not be wide."""

    def select_subset(mask: Column) -> Column:
        return F.filter("group_ids", lambda _, i: getbit(mask, i) == 1)

    masks = sequence(lit(1), F.pow(lit(2), size("group_ids")).cast("int") - 1)
    return (
        assignments.groupBy(*DEED_AND_TYPE, "is_source", "parcel")
        .agg(sort_array(collect_list("group_id")).alias("group_ids"))
        .withColumn("overlap", explode(transform(masks, select_subset)))
        .filter(size("overlap") > 1)
    )


def _group_by_block_set(assignments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Collapse deeds with the same provider and block set into one representative per block type.

    Returns the representatives' block assignments and the number of ``deeds`` each represents.
    Representatives are built both across all deeds (empty ``scope``) and per parcel (``scope`` is
    the parcel).
    """
    hashes = [bit_xor(xxhash64(lit(salt), "group_id")) for salt in range(2)]
    block_sets = assignments.groupBy(*DEED_AND_TYPE).agg(
        array(*hashes).alias("block_set")
    )
    scopes = explode(array_compact(array(lit(""), "parcel")))
    group_key = to_json(struct("group_type", "block_set", "is_source", "scope"))
    representatives = materialize(
        lookup_join(assignments, materialize(block_sets), DEED_AND_TYPE)
        .withColumn("scope", scopes)
        .withColumn("deed_id", md5(group_key))
        .groupBy(*BLOCK_KEYS, "scope", "deed_id", "is_source", "blocks")
        .agg(count("*").alias("deeds"))
    )
    return representatives, representatives.select("deed_id", "deeds").distinct()


def _correct_wide_overcount(assignments: DataFrame, is_wide: Column) -> DataFrame:
    """Return negative corrections for pairs that include a wide deed and share multiple blocks."""
    representatives, group_sizes = _group_by_block_set(assignments)
    # Within a block, pair wide sources with all targets and other sources with wide targets only.
    wide_source_flags = (
        when(col("is_source"), array(is_wide))
        .when(is_wide, lit([True, False]))
        .otherwise(lit([True]))
    )
    flagged = representatives.withColumn("wide_source", explode(wide_source_flags))
    duplicate_pairs = materialize(
        pair_within_blocks(flagged, (*BLOCK_KEYS, "scope", "wide_source"))
        .groupBy("group_type", "scope", *DEED_PAIR_KEY)
        .agg((1 - count("*")).alias("surplus"))
        .filter(col("surplus") < 0)
    )
    correction = col("surplus") * col("source_deeds") * col("target_deeds")
    is_global = col("scope") == ""
    return with_deed_fields(duplicate_pairs, group_sizes, ["deeds"], "inner").select(
        "group_type",
        *alias_columns(
            candidate_pairs=when(is_global, correction),
            true_candidates=when(~is_global, correction),
        ),
    )


def _count_candidates(members: DataFrame, deeds: DataFrame) -> DataFrame:
    """Return signed pair counts that sum to the number of distinct candidates per block type."""
    assignments = materialize(assign_deeds_to_blocks(members, deeds))
    block_count = col("blocks")
    multi_block_deeds = materialize(
        assignments.groupBy(*DEED_AND_TYPE)
        .agg(count("*").alias("blocks"))
        .filter(block_count > 1)
    )
    max_blocks = multi_block_deeds.agg(F.max(block_count)).first()[0] or 1
    counts = _inclusion_exclusion_counts(
        assignments.withColumn("overlap", array("group_id"))
    )
    if max_blocks > 1:
        overlapping = lookup_join(assignments, multi_block_deeds, DEED_AND_TYPE)
        is_wide = block_count > MAX_COUNTED_BLOCKS
        counts = counts.unionByName(
            _inclusion_exclusion_counts(_explode_overlaps(overlapping.filter(~is_wide)))
        )
        if max_blocks > MAX_COUNTED_BLOCKS:
            counts = counts.unionByName(_correct_wide_overcount(overlapping, is_wide))
    return counts


def _count_true_pairs(deeds: DataFrame) -> int:
    parcel_counts = (
        deeds.filter(isnotnull("parcel"))
        .groupBy("parcel")
        .agg(*count_sources_and_targets())
    )
    return parcel_counts.agg(F.sum(col("sources") * col("targets"))).first()[0] or 0


def measure_blocking(
    deeds: DataFrame, members: DataFrame, spec: LinkageSpec
) -> DataFrame:
    """Compute candidate and true pair counts, pair completeness and pair quality per block type.

    A pair is a true match if both deeds have the same county and parcel number.
    """
    # Length-prefix the county code so different (county, parcel number) keys cannot collide.
    parcel_key = concat(
        length("county_code"), lit(":"), "county_code", trim_to_null("apn")
    )
    deeds = select_provider_deeds(deeds, spec, parcel_key.alias("parcel"))
    counts, true_pairs = run_concurrently(
        deeds.sparkSession,
        lambda: _count_candidates(members, deeds),
        lambda: _count_true_pairs(deeds),
    )
    all_types = members.filter(has_complete_key()).select("group_type")
    return (
        counts.unionByName(all_types, allowMissingColumns=True)
        .groupBy("group_type")
        .agg(
            *alias_columns(
                candidate_pairs=zeroifnull(F.sum("candidate_pairs")),
                true_pairs=lit(true_pairs).cast("long"),
                true_candidates=zeroifnull(F.sum("true_candidates")),
            )
        )
        .withColumn("completeness", safe_divide("true_candidates", "true_pairs"))
        .withColumn("quality", safe_divide("true_candidates", "candidate_pairs"))
    )

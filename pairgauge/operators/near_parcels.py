"""Fuzzy matching of a county's parcel numbers within edit distance 1, without a cross join.

A parcel number's *patterns* are the number itself and its single-character deletions. Two numbers
one edit apart share exactly one pattern, so only numbers that share a pattern are compared. These
groups stay small however large the county is: at most one number per position and character.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    explode,
    left,
    length,
    levenshtein,
    lit,
    sequence,
    substr,
    when,
)

from pairgauge.functions.literals import alias_columns
from pairgauge.functions.similarity import parcel_number
from pairgauge.operators.blocking import (
    pair_within_blocks,
    count_sources_and_targets,
    select_provider_deeds,
)
from pairgauge.operators.skew import lookup_join
from pairgauge.session import shuffle_partitions
from pairgauge.sources.scratch import materialize
from pairgauge.spec import DEED_PAIR_KEY, LinkageSpec

PARCEL_KEY = ("county_code", "parcel")
NEIGHBOUR_COLUMNS = ("county_code", "source_parcel", "target_parcel", "distance")

# The partition count scales with the number of patterns, so each task can aggregate in memory.
PATTERNS_PER_TASK = 1_000_000


def _find_single_edit_neighbours(parcels_df: DataFrame) -> DataFrame:
    """Return ``NEIGHBOUR_COLUMNS`` for parcel numbers at edit distance 1.

    Expects distinct parcel numbers with the counts from ``count_sources_and_targets``.
    """
    parcel = col("parcel")
    deletion_pos = col("gap")
    one = lit(1)
    past_end = length(parcel) + 1
    num_patterns = parcels_df.agg(F.sum(past_end)).first()[0] or 0
    num_partitions = (
        shuffle_partitions(parcels_df.sparkSession) + num_patterns // PATTERNS_PER_TASK
    )
    # Deleting any character in a run of repeats gives the same pattern, so only delete the last.
    is_run_end = substr(parcel, deletion_pos, one) != substr(
        parcel, deletion_pos + 1, one
    )
    pattern = concat(left(parcel, deletion_pos - 1), substr(parcel, deletion_pos + 1))
    side_flags = {side: col(side) > 0 for side in ("sources", "targets")}
    return (
        parcels_df.withColumns(side_flags)
        .withColumn("gap", explode(sequence(one, past_end)))
        .filter(is_run_end | (deletion_pos == past_end))
        # Recompute the pattern after the shuffle instead of shuffling it as an extra column.
        .repartition(num_partitions, pattern, "county_code")
        .groupBy(pattern.alias("pattern"), "county_code")
        .agg(
            *[collect_list(when(col(side), parcel)).alias(side) for side in side_flags]
        )
        .withColumn("source_parcel", explode("sources"))
        .withColumn("target_parcel", explode("targets"))
        .filter(col("source_parcel") != col("target_parcel"))
        .withColumn(
            "distance", levenshtein("source_parcel", "target_parcel", threshold=1)
        )
        .filter(col("distance") == 1)
        .select(*NEIGHBOUR_COLUMNS)
    )


def match_deeds_by_near_parcel(deeds: DataFrame, spec: LinkageSpec) -> DataFrame:
    """Pair source and target deeds in the same county whose parcel edit ``distance`` is 0 or 1.

    Distinct parcel numbers are matched first. The deeds of each match then form a block, which is
    paired in tiles so that it can be of any size.
    """
    provider_deeds_df = select_provider_deeds(
        deeds, spec, col("county_code"), parcel_number().alias("parcel")
    )
    valid_df = materialize(provider_deeds_df.drop("entity_id").dropna())
    deeds_by_side = {
        "source": valid_df.filter("is_source"),
        "target": valid_df.filter("not is_source"),
    }
    parcels_df = materialize(
        valid_df.groupBy(*PARCEL_KEY).agg(*count_sources_and_targets())
    )
    exact_match_columns = alias_columns(
        source_parcel=col("parcel"), target_parcel=col("parcel"), distance=0
    )
    exact_matches_df = parcels_df.filter("sources > 0 and targets > 0").select(
        "county_code", *exact_match_columns
    )
    neighbours_df = materialize(
        exact_matches_df.unionByName(_find_single_edit_neighbours(parcels_df))
    )
    sources_df, targets_df = (
        lookup_join(
            df, neighbours_df.withColumn("parcel", col(f"{side}_parcel")), PARCEL_KEY
        )
        for side, df in deeds_by_side.items()
    )
    pairs_df = pair_within_blocks(sources_df.unionByName(targets_df), NEIGHBOUR_COLUMNS)
    return pairs_df.select(*DEED_PAIR_KEY, "county_code", "distance")

"""Generate and score candidate pairs from blocks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    every,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from pairgauge.functions.literals import alias_columns
from pairgauge.functions.similarity import (
    normalize_text,
    normalized_edit_distance,
    within_days,
)
from pairgauge.operators.blocks import BLOCK_KEYS, has_complete_key
from pairgauge.operators.pairs import with_deed_fields
from pairgauge.operators.skew import join_many_to_many, lookup_join
from pairgauge.session import shuffle_partitions
from pairgauge.sources.schemas import BLOCK_KEY
from pairgauge.sources.scratch import materialize
from pairgauge.spec import (
    ADDRESS,
    APN,
    BUYER,
    DATE_EXACT,
    DATE_INTERVAL,
    DEED_PAIR_KEY,
    SELLER,
    LinkageSpec,
)

# The deed field compared by each score, and the sale date tolerance for each flag.
COMPARED_FIELDS = {
    APN: "apn",
    ADDRESS: "address",
    BUYER: "buyer_name",
    SELLER: "seller_name",
}
DATE_TOLERANCE_DAYS = {DATE_INTERVAL: 30, DATE_EXACT: 0}

# Large blocks are split into tiles of roughly this many deeds per provider.
TILE_SIDE = 256
PAIRS_PER_TASK = 4_000_000


def select_provider_deeds(
    deeds: DataFrame, spec: LinkageSpec, *extra_cols: Column
) -> DataFrame:
    """Select the ids, ``is_source`` and any extra columns for source and target provider deeds."""
    provider = col("provider")
    is_source = (provider == spec.source).alias("is_source")
    provider_deeds = deeds.filter(provider.isin(spec.source, spec.target))
    return provider_deeds.select("entity_id", "deed_id", is_source, *extra_cols)


def assign_deeds_to_blocks(members: DataFrame, deeds: DataFrame) -> DataFrame:
    """Return one row per deed and block it belongs to, ignoring duplicates in the block table."""
    keys = materialize(members.filter(has_complete_key()).select(*BLOCK_KEY).distinct())
    return join_many_to_many(keys, deeds, ["entity_id"]).drop("entity_id")


def count_sources_and_targets() -> list[Column]:
    """Return aggregate expressions that count a group's deeds as ``sources`` and ``targets``."""
    is_source = col("is_source")
    return alias_columns(sources=count_if(is_source), targets=count_if(~is_source))


def pair_within_blocks(
    assignments: DataFrame, block_cols: Sequence[str] = BLOCK_KEYS
) -> DataFrame:
    """Generate all source-target pairs per block from rows of block, deed and ``is_source``.

    Every pair is part of the output, so none can be pruned. To limit skew, large blocks are split
    into tiles of bounded size, and they add partitions by pair count rather than member count.
    """
    assignments = materialize(assignments.select(*block_cols, "deed_id", "is_source"))
    block_sizes = assignments.groupBy(*block_cols).agg(*count_sources_and_targets())
    large_blocks = materialize(
        block_sizes.filter(greatest("sources", "targets") > TILE_SIDE)
    )
    large_pair_count = large_blocks.agg(
        F.sum(col("sources").cast("double") * col("targets"))
    ).first()[0]
    num_partitions = shuffle_partitions(assignments.sparkSession) + int(
        (large_pair_count or 0) / PAIRS_PER_TASK
    )
    with_sizes = lookup_join(assignments, large_blocks, block_cols, "left").fillna(
        1, ["sources", "targets"]
    )
    tile_cols = [*block_cols, "source_band", "target_band"]
    # Put the hash first: Spark sorts fastest when the leading key has high cardinality.
    join_keys = ["tile_hash", *tile_cols]

    def assign_tiles(deeds: DataFrame, side: str, other_side: str) -> DataFrame:
        """Hash each deed to one band of its side and replicate it across the other side's bands."""
        num_bands, num_other_bands = (
            ceil(col(f"{name}s") / TILE_SIDE) for name in (side, other_side)
        )
        tiled = deeds.filter(num_other_bands > 0).select(
            *block_cols,
            col("deed_id").alias(f"{side}_deed_id"),
            pmod(xxhash64("deed_id"), num_bands).alias(f"{side}_band"),
            explode(sequence(lit(0), num_other_bands - 1)).alias(f"{other_side}_band"),
        )
        return tiled.withColumn("tile_hash", xxhash64(*tile_cols)).repartition(
            num_partitions, *join_keys
        )

    source_tiles = assign_tiles(with_sizes.filter("is_source"), "source", "target")
    target_tiles = assign_tiles(
        with_sizes.filter(~col("is_source")), "target", "source"
    )
    return source_tiles.join(target_tiles.hint("merge"), join_keys).select(
        *block_cols, *DEED_PAIR_KEY
    )


def candidate_pairs(
    deeds: DataFrame, members: DataFrame, spec: LinkageSpec
) -> DataFrame:
    """Return the source-target deed pairs that share a block, with one row per shared block."""
    return pair_within_blocks(
        assign_deeds_to_blocks(members, select_provider_deeds(deeds, spec))
    )


def exclude_known_pairs(candidates: DataFrame, known_pairs: DataFrame) -> DataFrame:
    """Deduplicate candidate pairs and exclude known pairs in a single aggregation."""
    return (
        candidates.select(*DEED_PAIR_KEY, *alias_columns(is_new=True))
        .unionByName(known_pairs.select(*DEED_PAIR_KEY, *alias_columns(is_new=False)))
        .groupBy(*DEED_PAIR_KEY)
        .agg(every("is_new").alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def normalize_deeds(deeds: DataFrame) -> DataFrame:
    """Select the deed fields used for scoring and normalize the text fields for comparison."""
    text_cols = [
        normalize_text(field).alias(field) for field in COMPARED_FIELDS.values()
    ]
    return deeds.select("deed_id", "county_code", "sale_date", *text_cols)


def compute_characteristics() -> list[Column]:
    """Build the six characteristic columns from a pair's normalized source and target fields."""

    def get_pair_cols(field: str) -> tuple[Column, Column]:
        return col(f"source_{field}"), col(f"target_{field}")

    return [
        *[
            normalized_edit_distance(*get_pair_cols(field)).alias(score.name)
            for score, field in COMPARED_FIELDS.items()
        ],
        *[
            within_days(*get_pair_cols("sale_date"), days).alias(flag.name)
            for flag, days in DATE_TOLERANCE_DAYS.items()
        ],
    ]


def score_candidates(
    candidates: DataFrame, deeds: DataFrame, spec: LinkageSpec
) -> DataFrame:
    """Return each candidate pair with its six characteristics and the source deed's county."""
    sources, targets = (
        normalize_deeds(deeds.filter(col("provider") == provider))
        for provider in (spec.source, spec.target)
    )
    fields = sources.drop("deed_id").columns
    enriched_pairs = with_deed_fields(
        candidates, sources, fields, "inner", target_deeds=targets
    )
    county = col("source_county_code").alias("county_code")
    return enriched_pairs.select(*DEED_PAIR_KEY, county, *compute_characteristics())

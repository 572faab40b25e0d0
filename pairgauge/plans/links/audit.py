"""Jobs that audit linkage coverage and quality, and select pairs for manual review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count_if, lit, when

from pairgauge.functions.scores import is_hit, is_unambiguous, number
from pairgauge.operators.features import fill_features
from pairgauge.operators.links import (
    select_most_uncertain_pairs,
    compute_linkage_coverage,
    find_label_conflicts,
)
from pairgauge.operators.near_parcels import match_deeds_by_near_parcel
from pairgauge.operators.pairs import get_latest_scoring, with_deed_fields
from pairgauge.operators.verdicts import evaluate_matching_methods
from pairgauge.operators.voting import load_forest
from pairgauge.sources.reader import SourceLike, read_table
from pairgauge.sources.schemas import DEED_PAIRS, DEEDS, PAIR_PREDICTIONS, SAVED_FORESTS
from pairgauge.spec import DEED_LINKAGE, DEED_PAIR_KEY


def linkage_coverage(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Count total, eligible, paired and matched deeds per county and provider."""
    deeds = read_table(spark, data, DEEDS)
    return compute_linkage_coverage(
        deeds, read_table(spark, data, DEED_PAIRS), DEED_LINKAGE
    )


def label_conflicts(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Return training pairs whose label conflicts with their features, with deed fields for review.

    A non-match is flagged if three or more features hit; a match is flagged if none do.
    """
    conflicts = find_label_conflicts(read_table(spark, data, DEED_PAIRS), DEED_LINKAGE)
    enriched = with_deed_fields(
        conflicts, read_table(spark, data, DEEDS), ["apn", "address"]
    )
    text_cols = ["source_apn", "target_apn", "source_address", "target_address"]
    return enriched.select("pair_id", "conflict", "feature_hits", *text_cols)


def uncertain_pair_queue(
    spark: SparkSession,
    data: SourceLike,
    forest_name: str = "production",
    per_county: int = 10,
) -> DataFrame:
    """Select each county's most uncertain unlabelled pairs for manual review, using a saved forest.

    Deed pairs are deduplicated to their latest scoring. A pair is unlabelled if none of its
    scorings has an unambiguous parcel number score or a manual label in ``pair_predictions``.
    Labelling these pairs is the most informative for the next model (uncertainty sampling).
    """
    features = DEED_LINKAGE.feature_names
    forest = load_forest(read_table(spark, data, SAVED_FORESTS), forest_name, features)
    manual_labels = read_table(spark, data, PAIR_PREDICTIONS).filter(
        number("label").isNotNull()
    )
    reviewed_pairs = manual_labels.select(
        "pair_id", lit(True).alias("has_verdict")
    ).distinct()
    scorings = read_table(spark, data, DEED_PAIRS).join(
        reviewed_pairs, "pair_id", "left"
    )
    label_count = count_if(col("has_verdict") | is_unambiguous(DEED_LINKAGE.label))
    latest_scores = get_latest_scoring(
        scorings, ["county_code", *features], labels=label_count
    )
    scored = forest.with_votes(
        fill_features(latest_scores.filter("labels = 0"), DEED_LINKAGE)
    )
    review_queue = select_most_uncertain_pairs(
        scored, len(forest.trees), "county_code", per_county
    )
    return review_queue.select(
        "county_code", "rank", "pair_id", *DEED_PAIR_KEY, "match_votes"
    )


def links_against_verdicts(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Compute precision and recall of parcel, link and group matching against manual labels.

    Each deed pair is evaluated once, using the latest 0 or 1 label across its pair IDs. It matches
    by ``parcel_number`` if the parcel number hits in any scoring, by ``link`` if the parcel number
    or address does, and by ``group`` if links, labelled or not, transitively connect its deeds.
    """
    predictions = read_table(spark, data, PAIR_PREDICTIONS)
    return evaluate_matching_methods(read_table(spark, data, DEED_PAIRS), predictions)


def near_parcel_pairs(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Pair source and target deeds in a county whose parcel numbers differ by at most one edit.

    No blocking is applied, so this finds pairs that blocking missed. ``status`` is ``unpaired`` if
    never scored, ``matched`` if the parcel numbers hit in any scoring, and otherwise ``unmatched``.
    """
    near_matches = match_deeds_by_near_parcel(
        read_table(spark, data, DEEDS), DEED_LINKAGE
    )
    status = when(bool_or(is_hit(DEED_LINKAGE.label)), "matched").otherwise("unmatched")
    pair_statuses = (
        read_table(spark, data, DEED_PAIRS)
        .groupBy(*DEED_PAIR_KEY)
        .agg(status.alias("status"))
    )
    return near_matches.join(pair_statuses, list(DEED_PAIR_KEY), "left").fillna(
        {"status": "unpaired"}
    )

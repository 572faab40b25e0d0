"""Building deed links from scored pairs, and validating those links against the deeds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    pmod,
    posexplode,
    row_number,
    struct,
    when,
    xxhash64,
)

from pairgauge.functions.literals import alias_columns
from pairgauge.functions.rates import safe_divide
from pairgauge.functions.scores import (
    count_true,
    is_hit,
    is_disagreement,
    is_unambiguous,
)
from pairgauge.functions.similarity import trim_to_null
from pairgauge.operators.components import connected_components
from pairgauge.operators.documents import is_eligible
from pairgauge.operators.pairs import with_deed_fields
from pairgauge.operators.skew import lookup_join
from pairgauge.session import shuffle_partitions
from pairgauge.sources.scratch import materialize
from pairgauge.spec import DEED_PAIR_KEY, LinkageSpec

# A non-match is flagged as a label conflict if at least this many features agree.
LABEL_CONFLICT_HITS = 3


def compute_linkage_coverage(
    deeds_df: DataFrame, pairs_df: DataFrame, spec: LinkageSpec
) -> DataFrame:
    """Count total, label-eligible, paired and matched deeds per county and provider."""
    paired_deeds_df = (
        pairs_df.select(
            explode(array(*DEED_PAIR_KEY)).alias("deed_id"), spec.label.name
        )
        .groupBy("deed_id")
        .agg(F.max(is_hit(spec.label)).alias("has_match"))
    )
    eligible = is_eligible()
    has_match = col("has_match")
    return (
        deeds_df.select(
            "deed_id", "county_code", "provider", eligible.alias("eligible")
        )
        .join(paired_deeds_df, "deed_id", "left")
        .groupBy("county_code", "provider")
        .agg(
            *alias_columns(
                population=count("*"),
                eligible_population=count_if("eligible"),
                paired=count_if(col("eligible") & has_match.isNotNull()),
                matched=count_if(col("eligible") & has_match),
            )
        )
        .withColumn("match_rate", safe_divide("matched", "eligible_population"))
    )


def select_mutual_best_matches(
    candidates_df: DataFrame, score_column: str
) -> DataFrame:
    """Select candidates ranked first for both deeds, by highest score, then lowest ``pair_id``.

    The best candidate is selected for each deed, and one selected for both deeds becomes a link.
    Both steps are aggregations, so they scale to any number of candidates per deed.
    """
    candidate = struct(
        (-col(score_column)).alias("rank"), "pair_id", *DEED_PAIR_KEY, score_column
    )
    return (
        candidates_df.select(
            candidate.alias("candidate"),
            posexplode(array(*DEED_PAIR_KEY)).alias("side", "deed_id"),
        )
        .groupBy("side", "deed_id")
        .agg(F.min("candidate").alias("best"))
        .groupBy(
            *[f"best.{name}" for name in (*DEED_PAIR_KEY, "pair_id", score_column)]
        )
        .count()
        .filter(col("count") == len(DEED_PAIR_KEY))
        .drop("count")
    )


def with_connected_component(deeds_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Add ``component``, the id of each deed's connected component in the link graph.

    Links that reference an unknown deed id are ignored.
    """
    edges_df = with_deed_fields(
        links_df.select(*DEED_PAIR_KEY), deeds_df, [], "left_semi"
    )
    components_df = connected_components(edges_df).withColumnRenamed("node", "deed_id")
    joined_df = deeds_df.join(components_df, "deed_id", "left")
    return joined_df.withColumn("component", coalesce("component", "deed_id"))


def group_deeds(deeds_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return each deed with its connected component's minimum id, size and distinct parcel count."""
    parcels_df = deeds_df.select("deed_id", trim_to_null("apn").alias("parcel"))
    components_df = materialize(with_connected_component(parcels_df, links_df))
    totals_df = components_df.groupBy("component").agg(
        *alias_columns(
            group_deed_id=F.min("deed_id"),
            num_records=count("*"),
            num_parcels=count_distinct("parcel"),
        )
    )
    return lookup_join(components_df.drop("parcel"), totals_df, ["component"]).drop(
        "component"
    )


def find_label_conflicts(pairs_df: DataFrame, spec: LinkageSpec) -> DataFrame:
    """Find pairs whose features contradict their label, with ``conflict`` and ``feature_hits``."""
    hits = col("feature_hits")
    conflict = when(
        is_disagreement(spec.label) & (hits >= LABEL_CONFLICT_HITS),
        "doubtful_non_match",
    ).when(is_hit(spec.label) & (hits == 0), "doubtful_match")
    return (
        pairs_df.filter(is_unambiguous(spec.label))
        .withColumn("feature_hits", count_true(map(is_hit, spec.features)))
        .select("pair_id", *DEED_PAIR_KEY, conflict.alias("conflict"), "feature_hits")
        .filter(col("conflict").isNotNull())
    )


def select_most_uncertain_pairs(
    votes_df: DataFrame, num_trees: int, group_key: str, limit: int
) -> DataFrame:
    """Select the ``limit`` pairs with the smallest vote margin per group, with their ``rank``.

    Pairs are first ranked within salted subgroups, so a group's final task receives at most
    ``limit`` pairs per salt value, however large the group is.
    """
    margin = F.abs(2 * col("match_votes") - num_trees)
    salt = pmod(xxhash64("pair_id"), lit(shuffle_partitions(votes_df.sparkSession)))
    for partition_keys in ([group_key, salt], [group_key]):
        rank = row_number().over(
            Window.partitionBy(*partition_keys).orderBy(margin, "pair_id")
        )
        votes_df = votes_df.withColumn("rank", rank).filter(col("rank") <= limit)
    return votes_df

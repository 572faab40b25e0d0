"""Jobs that build new candidate pairs, a one-to-one crosswalk and groups of linked deeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from pairgauge.functions.scores import is_hit
from pairgauge.operators.blocking import (
    candidate_pairs,
    score_candidates,
    exclude_known_pairs,
)
from pairgauge.operators.features import fill_features
from pairgauge.operators.links import group_deeds, select_mutual_best_matches
from pairgauge.operators.pairs import get_latest_scoring
from pairgauge.operators.sales import merge_sales
from pairgauge.operators.voting import load_forest
from pairgauge.run import now_millis, time_fields
from pairgauge.session import run_concurrently
from pairgauge.sources.reader import SourceLike, read_table
from pairgauge.sources.schemas import BLOCK_MEMBERS, DEED_PAIRS, DEEDS, SAVED_FORESTS
from pairgauge.sources.scratch import materialize
from pairgauge.sources.store import Store
from pairgauge.spec import (
    ADDRESS,
    APN,
    BUYER,
    DATE_INTERVAL,
    DEED_LINKAGE,
    DEED_PAIR_KEY,
)


def score_new_candidates(
    spark: SparkSession, data: SourceLike, store_dir: str | None = None
) -> DataFrame:
    """Score source-target deed pairs that share a block but are not yet in the pair table.

    New pairs are appended to the store's ``deed_pairs`` table, so the store directory can be used
    as input to the profiling and training jobs. Their IDs are negative and below all existing IDs.
    Reruns do not create duplicates. Returns the stored pairs that are still missing from the input.
    """
    deeds = read_table(spark, data, DEEDS)
    table = Store(spark, store_dir).append_table(DEED_PAIRS.name, DEED_PAIRS.schema)
    input_pairs = read_table(spark, data, DEED_PAIRS)
    stored_pairs = table.read()
    block_members = read_table(spark, data, BLOCK_MEMBERS)
    existing_ids = input_pairs.select("pair_id").union(stored_pairs.select("pair_id"))
    missing_pairs, min_pair_id = run_concurrently(
        spark,
        lambda: materialize(
            exclude_known_pairs(
                candidate_pairs(deeds, block_members, DEED_LINKAGE), input_pairs
            )
        ),
        lambda: existing_ids.filter("pair_id < 0").agg(F.min("pair_id")).first()[0]
        or 0,
    )
    new_pairs = missing_pairs.join(stored_pairs, list(DEED_PAIR_KEY), "left_anti")
    metadata_cols = {
        "pair_id": min_pair_id - 1 - monotonically_increasing_id(),
        "scored_at": lit(time_fields(now_millis())["time_stamp"]).cast("timestamp_ntz"),
    }
    table.append(
        score_candidates(new_pairs, deeds, DEED_LINKAGE).withColumns(metadata_cols)
    )

    # This run's pairs can be filtered by ID, so only pairs from previous runs need a join.
    is_current_run = col("pair_id") < min_pair_id
    previous_pairs = stored_pairs.filter(~is_current_run).join(
        missing_pairs, list(DEED_PAIR_KEY), "left_semi"
    )
    result = table.read().filter(is_current_run).unionByName(previous_pairs)
    return result.select(
        *DEED_PAIR_KEY, *[column.name for column in DEED_LINKAGE.characteristics]
    )


def one_to_one_links(
    spark: SparkSession,
    data: SourceLike,
    store_dir: str | None = None,
    forest_name: str = "compact",
) -> DataFrame:
    """Overwrite the crosswalk that links each deed to at most one deed from the other provider.

    A saved forest votes on each deed pair's latest scores. A pair is linked if it wins a majority
    and is the best match for both deeds. There is no fallback to a deed's second-best match.
    """
    nodes = read_table(spark, data, SAVED_FORESTS)
    forest = load_forest(nodes, forest_name, DEED_LINKAGE.feature_names)
    scored = forest.with_votes(
        fill_features(read_table(spark, data, DEED_PAIRS), DEED_LINKAGE)
    )
    candidates = get_latest_scoring(scored, ["match_votes"]).filter(
        forest.is_majority()
    )
    crosswalk = Store(spark, store_dir).snapshot_table("crosswalk")
    return crosswalk.replace(select_mutual_best_matches(candidates, "match_votes"))


def linked_deed_groups(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Assign each deed to a connected component, linking on equal parcel numbers or addresses.

    Each group is identified by its minimum deed ID and includes record and distinct parcel counts.
    """
    links = read_table(spark, data, DEED_PAIRS).filter(is_hit(APN) | is_hit(ADDRESS))
    return group_deeds(read_table(spark, data, DEEDS), links)


def merge_linked_deeds(
    spark: SparkSession, data: SourceLike, store_dir: str | None = None
) -> DataFrame:
    """Overwrite the sales table with one merged record per connected component of deeds.

    A deed pair is linked if, in its latest scoring, the dates are close and either the parcel
    numbers or both the addresses and buyers are equal. Each text field takes its most frequent
    value, and ``disputed_fields`` counts the fields with conflicting values.
    """
    score_cols = [column.name for column in (APN, ADDRESS, BUYER, DATE_INTERVAL)]
    latest_scores = get_latest_scoring(read_table(spark, data, DEED_PAIRS), score_cols)
    is_link = is_hit(DATE_INTERVAL) & (is_hit(APN) | is_hit(ADDRESS) & is_hit(BUYER))
    links = materialize(latest_scores.filter(is_link).select(*DEED_PAIR_KEY))
    sales = merge_sales(read_table(spark, data, DEEDS), links)
    return Store(spark, store_dir).snapshot_table("merged_sales").replace(sales)

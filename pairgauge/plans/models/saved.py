"""Scoring and evaluation jobs for the models in the ``saved_forests`` table.

Forests predict by majority vote: a pair is a match if more than half of the trees predict one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, inline, trunc

from pairgauge.functions.literals import alias_columns, build_struct
from pairgauge.functions.rates import safe_divide
from pairgauge.operators.evaluation import OUTCOMES, is_outcome
from pairgauge.operators.features import fill_features, label_unambiguous
from pairgauge.operators.leaves import count_rows_per_leaf
from pairgauge.operators.voting import load_forest, load_forests
from pairgauge.sources.reader import SourceLike, read_table
from pairgauge.sources.schemas import DEED_PAIRS, SAVED_FORESTS
from pairgauge.sources.store import Store
from pairgauge.spec import DEED_LINKAGE

FEATURES = DEED_LINKAGE.feature_names


def score_with_saved_forest(
    spark: SparkSession,
    data: SourceLike,
    store_dir: str | None = None,
    forest_name: str = "production",
) -> DataFrame:
    """Score every pair with a saved forest, then write and return the votes and predictions."""
    forest = load_forest(read_table(spark, data, SAVED_FORESTS), forest_name, FEATURES)
    pairs = fill_features(read_table(spark, data, DEED_PAIRS), DEED_LINKAGE)
    vote_share = col("probability").alias("vote_share")
    scored_pairs = forest.score(pairs).select(
        "pair_id", "match_votes", vote_share, "prediction"
    )
    return Store(spark, store_dir).snapshot_table("scored_pairs").replace(scored_pairs)


def evaluate_saved_forests(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Evaluate every saved forest on each month's unambiguous pairs to detect model drift."""
    pairs = label_unambiguous(read_table(spark, data, DEED_PAIRS), DEED_LINKAGE)
    forests = load_forests(read_table(spark, data, SAVED_FORESTS), FEATURES)
    result_structs = []
    for forest_index, (name, forest) in enumerate(forests.items()):
        prediction_col = f"prediction_{forest_index}"
        pairs = forest.with_votes(pairs).withColumn(
            prediction_col, forest.is_majority().cast("int")
        )
        outcome_counts = {
            outcome: count_if(is_outcome(outcome, col("label"), col(prediction_col)))
            for outcome in OUTCOMES
        }
        result_structs.append(build_struct(forest_name=name, **outcome_counts))
    accuracy = (col("tn") + col("tp")) / col("pairs")
    return (
        pairs.groupBy(trunc("scored_at", "month").alias("month"))
        .agg(*alias_columns(pairs=count("*"), results=array(*result_structs)))
        .select("month", "pairs", inline("results"))
        .select("forest_name", "month", *OUTCOMES, accuracy.alias("accuracy"))
    )


def saved_forest_leaf_counts(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Return the number of unambiguous pairs that reach each leaf and their match rate.

    An empty leaf is an unused rule. A leaf is misleading if its match rate contradicts its class.
    """
    forests = load_forests(read_table(spark, data, SAVED_FORESTS), FEATURES)
    pairs = label_unambiguous(read_table(spark, data, DEED_PAIRS), DEED_LINKAGE)
    leaf_counts = count_rows_per_leaf(pairs, forests, FEATURES)
    return leaf_counts.withColumn("match_share", safe_divide("match_rows", "row_count"))

"""Jobs that train a model and output its match probabilities, rules or feature importances."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull, struct, when

from pairgauge.functions.literals import conform_to_schema
from pairgauge.functions.scores import is_hit, is_unambiguous
from pairgauge.operators.documents import to_documents
from pairgauge.operators.features import TrainTestSplit, label_all, label_unambiguous
from pairgauge.operators.forest import ForestLearner, ForestModel
from pairgauge.operators.logistic import LogisticLearner
from pairgauge.operators.saved_model import MatchModel
from pairgauge.run import UTC, Run
from pairgauge.session import run_concurrently
from pairgauge.sources.reader import SourceLike, read_table
from pairgauge.sources.schemas import (
    DEED_PAIRS,
    DOUBLE,
    INT,
    PERFORMANCE,
    STRING,
    nullable_struct,
)
from pairgauge.sources.small import create_small_df
from pairgauge.sources.store import TRIALS_INDEX, Store
from pairgauge.sources.tables import JSON_SINK, Sink
from pairgauge.spec import DEED_LINKAGE

FEATURES = DEED_LINKAGE.feature_names
CONVERGING_LOGISTIC_LEARNER = LogisticLearner(max_iterations=500, tolerance=1e-12)


def _fit_on_unambiguous_pairs(forest: ForestLearner, pairs: DataFrame) -> ForestModel:
    return forest.fit(label_unambiguous(pairs, DEED_LINKAGE), FEATURES)


def forest_holdout_scores(
    spark: SparkSession,
    data: SourceLike,
    forest: ForestLearner = ForestLearner(),
    split: TrainTestSplit = TrainTestSplit(),
) -> DataFrame:
    """Return the forest's match probability and train/test assignment for each unambiguous pair."""
    labelled = label_unambiguous(read_table(spark, data, DEED_PAIRS), DEED_LINKAGE)
    model = forest.fit(labelled.filter(split.is_training()), FEATURES)
    split_col = split.side().alias("split")
    return model.score(labelled).select(
        "pair_id", "label", split_col, "probability", "prediction"
    )


def score_ambiguous_pairs(
    spark: SparkSession,
    data: SourceLike,
    store_dir: str | None = None,
    model_location: str | None = None,
    forest: ForestLearner = ForestLearner(),
) -> DataFrame:
    """Classify pairs with ambiguous parcel numbers using a forest trained on the unambiguous pairs.

    The forest is saved and reloaded so that the scores match what downstream consumers will get.
    If ``model_location`` is given, training is skipped and the model saved there is used, with its
    own spec and null policy. All pairs are returned; ambiguous pairs have a null ``label`` and are
    also written to the store.
    """
    pairs = read_table(spark, data, DEED_PAIRS)
    store = Store(spark, store_dir)
    if model_location is None:
        model_location = store.model_location(Run(DEED_LINKAGE, forest.methodology))
        MatchModel(_fit_on_unambiguous_pairs(forest, pairs), DEED_LINKAGE).save(
            spark, model_location
        )
    model = MatchModel.load(spark, model_location)

    label = when(
        is_unambiguous(model.spec.label), is_hit(model.spec.label).cast("double")
    )
    scored = model.score(pairs).select(
        "pair_id", label.alias("label"), "probability", "prediction"
    )
    ambiguous = scored.filter(isnull("label"))
    labelled = scored.filter(isnotnull("label"))
    return (
        store.snapshot_table("scored_ambiguous_pairs")
        .replace(ambiguous)
        .unionByName(labelled)
    )


def logistic_match_probabilities(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Fit logistic regression to convergence on all pairs and return their match probabilities."""
    labelled = label_all(read_table(spark, data, DEED_PAIRS), DEED_LINKAGE)
    model = CONVERGING_LOGISTIC_LEARNER.fit(labelled, FEATURES)
    return model.score(labelled).select("pair_id", "label", "probability")


def trained_forest_nodes(
    spark: SparkSession,
    data: SourceLike,
    store_dir: str | None = None,
    forest_name: str = "trained",
    forest: ForestLearner = ForestLearner(),
    sink: Sink = JSON_SINK,
    time_zone: str = UTC,
) -> DataFrame:
    """Train the forest, write its rules to the run log as indented text, and return its nodes.

    Nodes are saved to the ``trained_forest`` table, which is compatible with ``saved_forests``.
    The run's document in the ``metrics`` index records the model location but no test metrics.
    """
    store = Store(spark, store_dir, sink)
    run = Run(DEED_LINKAGE, forest.methodology, time_zone)
    location = store.model_location(run)
    table = store.snapshot_table("trained_forest")
    with store.recording(run):
        model = _fit_on_unambiguous_pairs(forest, read_table(spark, data, DEED_PAIRS))
        nodes, *_ = run_concurrently(
            spark,
            lambda: table.replace(model.node_table(spark, forest_name)),
            lambda: store.run_log.note(run, model.listing, seq=1),
            lambda: MatchModel(model, DEED_LINKAGE).save(spark, location),
        )
        performance = struct(
            *conform_to_schema([], PERFORMANCE, {"model_location": location})
        )
        content = spark.range(1, numPartitions=1).select(
            performance.alias("performance")
        )
        store.documents.append(run, to_documents(content, run), TRIALS_INDEX)
    return nodes.drop("forest_name")


def forest_feature_importance(
    spark: SparkSession, data: SourceLike, forest: ForestLearner = ForestLearner()
) -> DataFrame:
    """Train the forest and rank features by their share of the total impurity decrease."""
    importances = _fit_on_unambiguous_pairs(
        forest, read_table(spark, data, DEED_PAIRS)
    ).importances
    ranked = [
        {"feature": feature, "importance": importances[feature], "rank": rank}
        for rank, feature in enumerate(
            sorted(importances, key=importances.get, reverse=True), 1
        )
    ]
    return create_small_df(
        spark, ranked, nullable_struct(feature=STRING, importance=DOUBLE, rank=INT)
    )

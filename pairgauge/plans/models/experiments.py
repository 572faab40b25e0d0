"""Jobs that train multiple models concurrently, for model selection or for multiple linkages."""

import hashlib
import logging
from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from pairgauge.operators.features import (
    EmptyTrainingSetError,
    NullPolicy,
    TrainTestSplit,
    label_unambiguous,
)
from pairgauge.operators.forest import ForestLearner
from pairgauge.operators.logistic import LogisticLearner
from pairgauge.operators.saved_model import MatchModel
from pairgauge.operators.trials import (
    UNTRAINED_TRIAL,
    Trial,
    evaluate_model,
    cross_validate,
    run_holdout_trial,
)
from pairgauge.plans.models.recording import measure, build_outcome_table, record_trial
from pairgauge.run import UTC, Run
from pairgauge.session import map_concurrently
from pairgauge.sources.reader import SourceLike, read_table
from pairgauge.sources.schemas import (
    BOOLEAN,
    DEED_PAIRS,
    INT,
    LINKAGE_SPECS,
    LONG,
    STRING,
    nullable_struct,
)
from pairgauge.sources.small import collect_small, create_small_df
from pairgauge.sources.specs import load_specs
from pairgauge.sources.store import MODELS_INDEX, TRIALS_INDEX, Store
from pairgauge.sources.tables import JSON_SINK, Sink
from pairgauge.spec import DEED_LINKAGE, LinkageSpec, distinct_characteristics

logger = logging.getLogger(__name__)


def _untrained_trial(name: str, labelled: DataFrame) -> Trial:
    """Log a warning and return a placeholder trial for a model with an empty training set."""
    logger.warning(
        "No model for %s: none of its labelled rows is a training row.", name
    )
    row_count, match_count = labelled.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    return replace(UNTRAINED_TRIAL, labelled_rows=row_count, match_rows=match_count)


def compare_methodologies(
    spark: SparkSession,
    data: SourceLike,
    store_dir: str | None = None,
    forest: ForestLearner = ForestLearner(),
    split: TrainTestSplit = TrainTestSplit(),
    sink: Sink = JSON_SINK,
    time_zone: str = UTC,
) -> DataFrame:
    """Compare logistic regression, a decision tree and a random forest on the same 60/40 split.

    Each model gets a document in the ``metrics`` index, with its name appended to the linkage name.
    ``is_best`` flags the highest accuracy.
    """
    spec = DEED_LINKAGE
    store = Store(spark, store_dir, sink)
    tree = replace(forest, num_trees=1)
    learners = {"logistic": LogisticLearner(), "tree": tree, "forest": forest}
    pairs = read_table(spark, data, DEED_PAIRS)
    labelled = label_unambiguous(pairs, spec)
    profiles = measure(pairs, spec.characteristics)

    def run_trial(name: str) -> Trial:
        learner = learners[name]
        run = Run(
            replace(spec, name=f"{spec.name} ({name})"), learner.methodology, time_zone
        )
        with store.recording(run):
            trial = run_holdout_trial(labelled, spec.feature_names, learner, split)
            record_trial(store, run, TRIALS_INDEX, trial, profiles)
        return trial

    trials = dict(zip(learners, map_concurrently(spark, run_trial, learners)))
    rows = [{"model": name, **trial.figures()} for name, trial in trials.items()]
    max_correct_rows = max(trial.correct_rows for trial in trials.values())
    results = build_outcome_table(
        spark, rows, nullable_struct(model=STRING, labelled_rows=LONG)
    )
    return results.withColumn("is_best", col("tn") + col("tp") == max_correct_rows)


def compare_null_policies(
    spark: SparkSession,
    data: SourceLike,
    forest: ForestLearner = ForestLearner(),
    split: TrainTestSplit = TrainTestSplit(),
) -> DataFrame:
    """Evaluate the forest per null policy to show the cost of treating null scores as agreement.

    A policy that leaves no training rows reports zero test counts and NaN accuracy.
    """
    pairs = read_table(spark, data, DEED_PAIRS)

    def evaluate_policy(policy: NullPolicy) -> dict:
        labelled = label_unambiguous(pairs, DEED_LINKAGE, policy)
        try:
            trial = run_holdout_trial(
                labelled, DEED_LINKAGE.feature_names, forest, split
            )
        except EmptyTrainingSetError:
            trial = _untrained_trial(f"policy {policy}", labelled)
        return {"policy": policy.value, **trial.figures()}

    leading_fields = nullable_struct(policy=STRING, labelled_rows=LONG, match_rows=LONG)
    return build_outcome_table(
        spark, map_concurrently(spark, evaluate_policy, NullPolicy), leading_fields
    )


def cross_validate_forest(
    spark: SparkSession,
    data: SourceLike,
    tree_counts: Sequence[int] = (16, 256),
    depths: Sequence[int] = (2, 4),
    folds: int = 3,
    forest: ForestLearner = ForestLearner(),
) -> DataFrame:
    """Grid search over tree count and depth, returning the correct prediction count per fold.

    ``is_chosen`` flags the hyperparameters with the most correct predictions across all folds.
    Ties are broken by fewer trees, then by lower depth.
    """
    labelled = label_unambiguous(read_table(spark, data, DEED_PAIRS), DEED_LINKAGE)
    learners = [
        replace(forest, num_trees=num_trees, max_depth=depth)
        for num_trees, depth in product(sorted(tree_counts), sorted(depths))
    ]
    trials = cross_validate(labelled, DEED_LINKAGE.feature_names, learners, folds)

    def count_correct_rows(learner: ForestLearner) -> int:
        return sum(trials[learner, fold].correct_rows for fold in range(folds))

    best_learner = max(learners, key=count_correct_rows)
    rows = [
        {
            **vars(learner),
            **trial.figures(),
            "fold": fold,
            "is_chosen": learner == best_learner,
        }
        for (learner, fold), trial in trials.items()
    ]
    schema = nullable_struct(
        num_trees=INT,
        max_depth=INT,
        fold=INT,
        labelled_rows=LONG,
        test_rows=LONG,
        correct_rows=LONG,
        is_chosen=BOOLEAN,
    )
    return create_small_df(spark, rows, schema)


def _make_run_for_spec(spec: LinkageSpec, time_zone: str) -> Run:
    """Create a run whose ID is a hash of the spec and version, so it is stable across restarts."""
    digest = hashlib.sha256(repr(spec).encode()).digest()
    return Run(
        spec,
        ForestLearner.methodology,
        time_zone,
        int.from_bytes(digest[:8], "big") >> 1,
    )


def train_models_from_specs(
    spark: SparkSession,
    data: SourceLike,
    store_dir: str | None = None,
    version: str = "1",
    forest: ForestLearner = ForestLearner(),
    split: TrainTestSplit = TrainTestSplit(),
    sink: Sink = JSON_SINK,
    time_zone: str = UTC,
) -> DataFrame:
    """Train, evaluate and save one forest for each spec in ``linkage_specs``.

    If a spec already has a stored document for this ``version``, its saved model is evaluated
    without being retrained or rewritten. An interrupted job therefore resumes with the remaining
    specs, and a new ``version`` retrains everything. A spec with no training rows is logged as
    failed and reports zero test counts and NaN accuracy.
    """
    store = Store(spark, store_dir, sink)
    pairs = read_table(spark, data, DEED_PAIRS)
    specs = load_specs(read_table(spark, data, LINKAGE_SPECS), pairs)
    runs = [
        _make_run_for_spec(replace(spec, version=str(version)), time_zone)
        for spec in specs
    ]
    completed_runs = (
        store.documents.read(MODELS_INDEX)
        .filter(col("run_id").isin([run.run_id for run in runs]))
        .select("run_id", "performance.model_location")
    )
    model_locations = dict(
        collect_small(completed_runs, len(runs), "documents, one for each spec")
    )
    profiles = measure(pairs, distinct_characteristics(specs))

    def train_or_evaluate(run: Run) -> dict:
        spec = run.spec
        labelled = label_unambiguous(pairs, run.spec)
        if run.run_id in model_locations:
            model = MatchModel.load(spark, model_locations[run.run_id])
            trial = evaluate_model(model, labelled, ~split.is_training())
        else:
            try:
                with store.recording(run):
                    trial = run_holdout_trial(
                        labelled, spec.feature_names, forest, split
                    )
                    model = MatchModel(trial.model, spec)
                    record_trial(store, run, MODELS_INDEX, trial, profiles, model)
            except EmptyTrainingSetError:
                trial = _untrained_trial(f"spec {spec.name}", labelled)
        return {
            "spec_name": spec.name,
            "feature_count": len(spec.features),
            **trial.figures(),
        }

    leading_fields = nullable_struct(
        spec_name=STRING, feature_count=INT, labelled_rows=LONG, match_rows=LONG
    )
    return build_outcome_table(
        spark, map_concurrently(spark, train_or_evaluate, runs), leading_fields
    )

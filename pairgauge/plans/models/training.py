"""Jobs that train a match model, evaluate it on held-out pairs and record the run.

Counts come from the trial, with label 1 as the positive class. Rates are read back from the stored
metrics document. The document and log are written to ``sink`` with timestamps in ``time_zone``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pairgauge.functions.log_text import WEIGHTED_METRIC_NAMES
from pairgauge.operators.documents import (
    performance_metric_columns,
    explode_characteristics,
)
from pairgauge.operators.evaluation import OUTCOMES
from pairgauge.operators.features import NullPolicy, TrainTestSplit, label_all
from pairgauge.operators.forest import ForestLearner
from pairgauge.operators.logistic import LogisticLearner
from pairgauge.operators.pairs import unpivot_numeric_columns, to_wide_form
from pairgauge.operators.trials import Trial
from pairgauge.plans.models.recording import train_and_record
from pairgauge.run import UTC, Run
from pairgauge.sources.reader import SourceLike, Source, read_table
from pairgauge.sources.schemas import DEED_PAIRS, LINKAGE_SPECS, PAIR_VALUES
from pairgauge.sources.scratch import materialize
from pairgauge.sources.specs import load_spec
from pairgauge.sources.store import MODELS_INDEX, PROFILES_INDEX, TRIALS_INDEX, Store
from pairgauge.sources.tables import JSON_SINK, Sink
from pairgauge.spec import DEED_LINKAGE, LinkageSpec

TRAINING_COUNTS = ("labelled_rows", "match_rows")
TEST_COUNTS = ("test_rows", *OUTCOMES)
LEADING_COLUMNS = ("methodology", *TRAINING_COUNTS)
TEST_METRICS = (*TEST_COUNTS, "accuracy", *WEIGHTED_METRIC_NAMES)


def _read_stored_metrics(store: Store, run: Run, index: str, trial: Trial) -> DataFrame:
    """Read the run's stored document and add its rates and the trial's counts as columns."""
    metrics = trial.figures()
    count_names = TRAINING_COUNTS + TEST_COUNTS
    count_cols = [lit(metrics[name]).cast("long").alias(name) for name in count_names]
    return store.documents.of_run(run, index).select(
        "*", *count_cols, *performance_metric_columns()
    )


def forest_model_job(
    spark: SparkSession,
    data: SourceLike,
    store_dir: str | None = None,
    spec: LinkageSpec = DEED_LINKAGE,
    forest: ForestLearner = ForestLearner(),
    split: TrainTestSplit = TrainTestSplit(),
    null_policy: str = NullPolicy.ONE,
    sink: Sink = JSON_SINK,
    time_zone: str = UTC,
) -> DataFrame:
    """Train the production forest on unambiguous pairs and save its model, log and document.

    The log records the start time, all metrics, the confusion matrix, the trees and the model
    location. The document is written to the ``linkage_models`` index after the model is saved.
    Failures are logged and re-raised.
    """
    store = Store(spark, store_dir, sink)
    run = Run(spec, forest.methodology, time_zone)
    trial = train_and_record(
        store,
        run,
        partial(read_table, spark, data, DEED_PAIRS),
        learner=forest,
        split=split,
        index=MODELS_INDEX,
        null_policy=null_policy,
    )
    metrics = _read_stored_metrics(store, run, MODELS_INDEX, trial)
    return metrics.select(*LEADING_COLUMNS, *TEST_METRICS, "performance.model_location")


def logistic_model_job(
    spark: SparkSession,
    data: SourceLike,
    store_dir: str | None = None,
    spec: LinkageSpec = DEED_LINKAGE,
    split: TrainTestSplit = TrainTestSplit(),
    null_policy: str = NullPolicy.ONE,
    sink: Sink = JSON_SINK,
    time_zone: str = UTC,
) -> DataFrame:
    """Train a logistic regression on all pairs and save its log and document.

    The model consists of its ``weights``, one per feature. They are logged with the confusion
    matrix and per-label metrics. The document is written to the ``linkage_metrics`` index.
    """
    store = Store(spark, store_dir, sink)
    run = Run(spec, LogisticLearner.methodology, time_zone)
    trial = train_and_record(
        store,
        run,
        partial(read_table, spark, data, DEED_PAIRS),
        learner=LogisticLearner(),
        split=split,
        index=PROFILES_INDEX,
        labelling=label_all,
        null_policy=null_policy,
    )
    weights = lit(list(trial.model.weights.values())).alias("weights")
    return _read_stored_metrics(store, run, PROFILES_INDEX, trial).select(
        *LEADING_COLUMNS, weights, *TEST_METRICS
    )


def single_tree_job(
    spark: SparkSession,
    data: SourceLike,
    store_dir: str | None = None,
    spec: LinkageSpec = DEED_LINKAGE,
    forest: ForestLearner = ForestLearner(num_trees=1),
    split: TrainTestSplit = TrainTestSplit(train_share=0.8),
    null_policy: str = NullPolicy.ONE,
    sink: Sink = JSON_SINK,
    time_zone: str = UTC,
) -> DataFrame:
    """Train one interpretable decision tree on all pairs and save its model, log and document.

    The run is recorded as in ``forest_model_job``, but in the ``metrics`` index.
    """
    store = Store(spark, store_dir, sink)
    run = Run(spec, forest.methodology, time_zone)
    trial = train_and_record(
        store,
        run,
        partial(read_table, spark, data, DEED_PAIRS),
        learner=forest,
        split=split,
        index=TRIALS_INDEX,
        labelling=label_all,
        null_policy=null_policy,
    )
    node_count = lit(trial.model.node_count).alias("node_count")
    return _read_stored_metrics(store, run, TRIALS_INDEX, trial).select(
        *LEADING_COLUMNS, node_count, *TEST_METRICS
    )


def generic_table_model_job(
    spark: SparkSession,
    data: SourceLike,
    store_dir: str | None = None,
    spec_name: str = "scores_and_dates",
    values_path: str | None = None,
    forest: ForestLearner = ForestLearner(),
    split: TrainTestSplit = TrainTestSplit(),
    sink: Sink = JSON_SINK,
    time_zone: str = UTC,
) -> DataFrame:
    """Profile and train from a long-form (``pair_id``, ``characteristic``, ``value``) table.

    The table is read from ``values_path`` if given. Otherwise, it is built by unpivoting every
    score and flag column of the pairs and written to the store. The named spec in
    ``linkage_specs`` determines which characteristics are used, so adding one needs no code change.
    The run is recorded as in ``forest_model_job``. The result has one row per characteristic,
    each including the test metrics.
    """
    spec = load_spec(read_table(spark, data, LINKAGE_SPECS), spec_name)
    store = Store(spark, store_dir, sink)
    run = Run(spec, forest.methodology, time_zone)

    def read_pairs() -> DataFrame:
        if values_path:
            source = Source(locations={PAIR_VALUES.name: values_path})
            pair_values = read_table(spark, source, PAIR_VALUES)
        else:
            wide_pairs = read_table(spark, data, DEED_PAIRS)
            pair_values = store.snapshot_table("generic_pair_values").replace(
                unpivot_numeric_columns(wide_pairs)
            )
        return materialize(to_wide_form(pair_values, spec.characteristics))

    trial = train_and_record(
        store, run, read_pairs, learner=forest, split=split, index=MODELS_INDEX
    )
    return explode_characteristics(
        _read_stored_metrics(store, run, MODELS_INDEX, trial)
    ).select(
        (len(spec.features) - col("position")).alias("ordinal"),
        col("info.name").alias("characteristic"),
        *["info.sample", "info.avg", "info.hits"],
        *TRAINING_COUNTS,
        *OUTCOMES,
        "accuracy",
    )

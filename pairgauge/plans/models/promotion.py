"""Retrain the forest and promote it only if it outperforms the production model."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc

from pairgauge.functions.scores import is_hit, is_unambiguous
from pairgauge.operators.features import label_all
from pairgauge.operators.forest import ForestLearner
from pairgauge.operators.pairs import get_latest_scoring
from pairgauge.operators.saved_model import MatchModel
from pairgauge.operators.trials import UNTRAINED_TRIAL, evaluate_model
from pairgauge.operators.voting import load_forest
from pairgauge.plans.models.recording import measure, build_outcome_table, record_trial
from pairgauge.run import UTC, Run
from pairgauge.session import map_concurrently
from pairgauge.sources.reader import SourceLike, read_table
from pairgauge.sources.schemas import (
    DATE,
    DEED_PAIRS,
    LONG,
    SAVED_FORESTS,
    STRING,
    nullable_struct,
)
from pairgauge.sources.scratch import materialize
from pairgauge.sources.small import create_small_df
from pairgauge.sources.store import MODELS_INDEX, Store
from pairgauge.sources.tables import JSON_SINK, Sink, SnapshotTable
from pairgauge.spec import DEED_LINKAGE

INCUMBENT, CHALLENGER = "incumbent", "challenger"
LIVE_MODEL_SCHEMA = nullable_struct(model=STRING, run_id=LONG, model_location=STRING)


def _live_model_table(store: Store) -> SnapshotTable:
    return store.snapshot_table("live_model", LIVE_MODEL_SCHEMA)


def _load_champion_model(
    spark: SparkSession, data: SourceLike, forest_name: str
) -> MatchModel:
    nodes = read_table(spark, data, SAVED_FORESTS)
    return MatchModel(
        load_forest(nodes, forest_name, DEED_LINKAGE.feature_names), DEED_LINKAGE
    )


def retrain_and_promote_job(
    spark: SparkSession,
    data: SourceLike,
    store_dir: str | None = None,
    forest_name: str = "production",
    forest: ForestLearner = ForestLearner(),
    sink: Sink = JSON_SINK,
    time_zone: str = UTC,
) -> DataFrame:
    """Train a challenger on earlier months and compare it with a saved forest on the latest month.

    Deed pairs are deduplicated to their latest scoring, then dropped if ambiguous. Each model is
    saved with a metric document. The more accurate one (the incumbent on a tie) is reloaded and
    must reproduce its confusion matrix on the raw pairs before it is recorded as the live model,
    so an interrupted job promotes nothing. If there are no earlier months, no challenger is
    trained and its row has no metrics.
    """
    spec = DEED_LINKAGE
    store = Store(spark, store_dir, sink)
    score_cols = [column.name for column in spec.characteristics]
    latest_scores = get_latest_scoring(read_table(spark, data, DEED_PAIRS), score_cols)
    derived_cols = {
        "label": is_hit(spec.label).cast("double"),
        "month": trunc("scored_at", "month"),
    }
    pairs = materialize(
        latest_scores.filter(is_unambiguous(spec.label)).withColumns(derived_cols)
    )
    test_month = pairs.agg(F.max("month")).first()[0]
    is_test = col("month") == lit(test_month)
    train_rows = pairs.filter(~is_test).count()
    profiles = measure(pairs, spec.characteristics)

    models = {INCUMBENT: _load_champion_model(spark, data, forest_name)}
    if train_rows:
        fitted_forest = forest.fit(
            label_all(pairs.filter(~is_test), spec), spec.feature_names
        )
        models[CHALLENGER] = MatchModel(fitted_forest, spec)
    evaluations = map_concurrently(
        spark, lambda model: evaluate_model(model, pairs, is_test), models.values()
    )
    trials, runs = dict(zip(models, evaluations)), {}
    for name, model in reversed(models.items()):
        run = Run(
            replace(spec, name=f"{spec.name} ({name})"), forest.methodology, time_zone
        )
        with store.recording(run):
            trial = replace(trials[name], model=model.forest)
            record_trial(store, run, MODELS_INDEX, trial, profiles, model)
        runs[name] = run

    best_name = max(trials, key=lambda name: trials[name].correct_rows)
    location = store.model_location(runs[best_name])
    if (
        evaluate_model(MatchModel.load(spark, location), pairs, is_test).cells
        != trials[best_name].cells
    ):
        raise RuntimeError(
            f"The model at {location} does not predict as it did in its test."
        )
    live_record = {
        "model": best_name,
        "run_id": runs[best_name].run_id,
        "model_location": location,
    }
    _live_model_table(store).replace(
        create_small_df(spark, [live_record], LIVE_MODEL_SCHEMA)
    )

    common_fields = {"test_month": test_month, "train_rows": train_rows}
    rows = [
        {"model": name, **common_fields, **trials.get(name, UNTRAINED_TRIAL).figures()}
        for name in (INCUMBENT, CHALLENGER)
    ]
    results = build_outcome_table(
        spark, rows, nullable_struct(model=STRING, test_month=DATE, train_rows=LONG)
    )
    return results.withColumn("is_live", col("model") == best_name)


def score_with_live_model(
    spark: SparkSession,
    data: SourceLike,
    store_dir: str | None = None,
    forest_name: str = "production",
) -> DataFrame:
    """Score all pairs with the live model, falling back to a saved forest if the store has none."""
    live_record = _live_model_table(Store(spark, store_dir)).read().first()
    if live_record is None:
        model = _load_champion_model(spark, data, forest_name)
    else:
        model = MatchModel.load(spark, live_record.model_location)
    scored = model.score(read_table(spark, data, DEED_PAIRS))
    return scored.select("pair_id", "probability", "prediction")

"""Shared helpers for persisting a trial's log entries, model and metrics document."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit
from pyspark.sql.types import StructType

from pairgauge.functions import log_text
from pairgauge.operators.documents import (
    to_documents,
    build_characteristics_section,
    combine_parts,
)
from pairgauge.operators.evaluation import (
    OUTCOMES,
    evaluate,
    fill_missing_evaluations,
    build_log_entries,
    build_performance_struct,
)
from pairgauge.operators.features import NullPolicy, TrainTestSplit, label_unambiguous
from pairgauge.operators.profile import profile
from pairgauge.operators.saved_model import MatchModel
from pairgauge.operators.trials import Learner, Trial, run_holdout_trial
from pairgauge.operators.voting import VotingForest
from pairgauge.run import Run
from pairgauge.session import run_concurrently
from pairgauge.sources.schemas import DOUBLE, LONG, nullable_struct
from pairgauge.sources.small import materialize_small, create_small_df
from pairgauge.sources.store import Store
from pairgauge.spec import Characteristic


def measure(pairs: DataFrame, characteristics: Sequence[Characteristic]) -> DataFrame:
    """Profile all pairs and materialize the result so that multiple documents can reuse it."""
    return materialize_small(
        profile(pairs, characteristics), len(characteristics), "profile rows"
    )


def _build_and_log_report(
    store: Store,
    run: Run,
    trial: Trial,
    profiles: DataFrame,
    model_location: str | None,
) -> DataFrame:
    """Log the trial's metrics and return its document fields as a single-row DataFrame."""
    # Coalesce the four confusion matrix cells and the few profile rows to avoid a shuffle.
    cells = trial.cell_table(store.spark, run.run_id).coalesce(1)
    profiles = profiles.coalesce(1)
    evaluation = evaluate(cells, ["run_id"]).drop("run_id")
    characteristics = build_characteristics_section(
        profiles, run.spec.characteristics, run.spec.label
    )
    report = fill_missing_evaluations(combine_parts(evaluation, characteristics))
    report = materialize_small(
        report.select("*", build_performance_struct(model_location)), 1, "report"
    )
    log_messages = [
        concat_ws(
            "\n", lit(log_text.CONFUSION_MATRIX_HEADER), "performance.confusion_matrix"
        ),
        lit(trial.model.listing),
    ]
    if model_location:
        log_messages.append(lit(f"{log_text.MODEL_SAVE_PREFIX} {model_location}"))
    store.run_log.append(run, build_log_entries(report, [], log_messages))
    return report


def record_trial(
    store: Store,
    run: Run,
    index: str,
    trial: Trial,
    profiles: DataFrame,
    model: MatchModel | None = None,
) -> None:
    """Log the trial's metrics, save ``model`` if provided, then write the metrics document.

    The document is written last so that it never references a missing model.
    """
    model_location = store.model_location(run) if model else None
    actions = [
        lambda: _build_and_log_report(store, run, trial, profiles, model_location)
    ]
    if model:
        actions.append(lambda: model.save(store.spark, model_location))
    report, *_ = run_concurrently(store.spark, *actions)
    store.documents.append(run, to_documents(report, run), index)


def train_and_record(
    store: Store,
    run: Run,
    read_pairs: Callable[[], DataFrame],
    *,
    learner: Learner,
    split: TrainTestSplit,
    index: str,
    labelling: Callable[..., DataFrame] = label_unambiguous,
    null_policy: str = NullPolicy.ONE,
) -> Trial:
    """Profile, train, evaluate and record one run. Forest models are saved and failures logged."""
    spec = run.spec
    with store.recording(run):
        pairs = read_pairs()
        labelled_pairs = labelling(pairs, spec, null_policy)
        trial, profiles = run_concurrently(
            store.spark,
            lambda: run_holdout_trial(
                labelled_pairs, spec.feature_names, learner, split
            ),
            lambda: measure(pairs, spec.characteristics),
        )
        is_forest = isinstance(trial.model, VotingForest)
        model = MatchModel(trial.model, spec, null_policy) if is_forest else None
        record_trial(store, run, index, trial, profiles, model)
    return trial


def build_outcome_table(
    spark: SparkSession, rows: Iterable[Mapping], leading_schema: StructType
) -> DataFrame:
    """Build one row per trial with the leading columns, confusion matrix counts and accuracy."""
    outcome_schema = nullable_struct(**dict.fromkeys(OUTCOMES, LONG), accuracy=DOUBLE)
    return create_small_df(spark, rows, StructType([*leading_schema, *outcome_schema]))

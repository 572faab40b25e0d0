"""Streaming metrics: pair score profiles, daily confusion counts per model and run progress."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, to_date

from pairgauge.functions.literals import alias_columns
from pairgauge.functions.log_text import stage_name
from pairgauge.operators.evaluation import (
    count_confusion_cells,
    has_label_and_prediction,
)
from pairgauge.operators.profile import STATISTICS, profile
from pairgauge.operators.run_logs import parse_run_progress, reduce_progress
from pairgauge.sources.reader import SourceLike, read_stream
from pairgauge.sources.schemas import DEED_PAIRS, PAIR_PREDICTIONS, RUN_LOGS
from pairgauge.sources.store import Store
from pairgauge.spec import DEED_LINKAGE
from pairgauge.streaming.runner import (
    foreach_batch_writer,
    deduplicate_stream,
    run_stream,
)


def stream_score_profile(
    spark: SparkSession,
    data: SourceLike,
    store_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a running profile of the six characteristics for each county.

    The streaming state is one row per county. Pair counts only increase, so a county's latest
    stored profile is the one with the highest count.
    """
    keys = ["county_code", "characteristic"]
    stat_columns = [*STATISTICS, "last_scored_at"]
    pairs = read_stream(spark, data, DEED_PAIRS)
    extra_aggs = alias_columns(last_scored_at=F.max("scored_at"))
    profiles = profile(
        pairs, DEED_LINKAGE.characteristics, ["county_code"], also=extra_aggs
    )
    profiles = profiles.select(*keys, "pairs", *stat_columns)

    def get_latest_profiles(df: DataFrame) -> DataFrame:
        latest = max_by(struct("pairs", *stat_columns), "pairs").alias("fullest")
        return df.groupBy(*keys).agg(latest).select(*keys, "fullest.*")

    store = Store(spark, store_dir)
    name = "live_county_profile"
    table = store.keyed_table(name, profiles.schema, keys, get_latest_profiles)
    run_stream(foreach_batch_writer(profiles, table.merge), store, name, interval)
    return table.read().drop("pairs")


def stream_daily_confusion(
    spark: SparkSession,
    data: SourceLike,
    store_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain daily confusion matrix counts per model, deduplicating by ``prediction_id``.

    Duplicates can arrive arbitrarily late, so all seen IDs stay in a disk-backed state store.
    """
    group_columns = [
        "model_name",
        to_date("predicted_at").alias("day"),
        "label",
        "prediction",
    ]
    labeled = read_stream(spark, data, PAIR_PREDICTIONS).filter(
        has_label_and_prediction()
    )
    deduped = deduplicate_stream(
        labeled.select("prediction_id", *group_columns), "prediction_id"
    )
    keys = deduped.drop("prediction_id").columns

    def count_cells(df: DataFrame) -> DataFrame:
        return count_confusion_cells(df, ["model_name", "day"])

    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*keys).agg(F.sum("row_count").alias("row_count"))

    store = Store(spark, store_dir)
    name = "daily_confusion"
    table = store.keyed_table(name, count_cells(deduped).schema, keys, sum_counts)
    writer = foreach_batch_writer(
        deduped, lambda batch, batch_id: table.merge(count_cells(batch), batch_id)
    )
    run_stream(writer, store, name, interval, large_state=True)
    return table.read()


def stream_run_progress(
    spark: SparkSession,
    data: SourceLike,
    store_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Stream the run log to track each run's furthest stage and elapsed time.

    The stored table is the only state, so executors retain no state for finished runs.
    """
    progress = parse_run_progress(read_stream(spark, data, RUN_LOGS))
    store = Store(spark, store_dir)
    name = "run_progress"
    table = store.keyed_table(name, progress.schema, ["run_id"], reduce_progress)
    run_stream(foreach_batch_writer(progress, table.merge), store, name, interval)
    return table.read().select(
        "run_id",
        "linkage_name",
        "first_millis",
        (col("last_millis") - col("first_millis")).alias("elapsed_millis"),
        stage_name(col("stage_number")).alias("stage"),
    )

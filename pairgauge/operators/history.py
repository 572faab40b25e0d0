"""Queries over the stored metric documents. Duplicate documents are counted once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    min_by,
    posexplode,
    row_number,
    size,
    struct,
    when,
)

from pairgauge.functions.literals import alias_columns
from pairgauge.functions.matrix_text import is_square, parse_matrix
from pairgauge.functions.scores import number
from pairgauge.operators.documents import explode_characteristics
from pairgauge.operators.evaluation import evaluate, build_performance_struct
from pairgauge.operators.filters import filter_without_pushdown
from pairgauge.operators.ordered import with_lag_columns
from pairgauge.operators.skew import lookup_join

RUN_ORDER = ("date_time_millis", "run_id")


def _filter_model_runs(documents_df: DataFrame, *fields: str) -> DataFrame:
    """Return the distinct runs that reference a saved model."""
    return (
        documents_df.filter(col("performance.model_location") != "")
        .select(*RUN_ORDER, "performance.model_location", *fields)
        .distinct()
    )


def get_latest_models(documents_df: DataFrame) -> DataFrame:
    """Return the latest model per linkage and version, with the previous and best accuracy."""
    linkage_keys = ["linkage_name", "linkage_version"]
    runs_df = _filter_model_runs(documents_df, *linkage_keys, "performance.accuracy")
    totals_df = runs_df.groupBy(*linkage_keys).agg(
        *alias_columns(best_accuracy=F.max(number("accuracy")), runs=count("*"))
    )
    # Spark also applies the row number filter before the shuffle, so each task emits at most two
    # runs per linkage, however many it reads.
    recency_rank = row_number().over(
        Window.partitionBy(*linkage_keys).orderBy(*map(desc, RUN_ORDER))
    )
    latest_run = min_by(
        struct("run_id", "date_time_millis", "model_location", "accuracy"), "age"
    )
    previous_accuracy = F.max(when(col("age") == 2, col("accuracy")))
    return (
        runs_df.withColumn("age", recency_rank)
        .filter(col("age") <= 2)
        .groupBy(*linkage_keys)
        .agg(*alias_columns(last=latest_run, previous_accuracy=previous_accuracy))
        .select(*linkage_keys, "last.*", "previous_accuracy")
        .join(totals_df, linkage_keys)
    )


def find_location_collisions(documents_df: DataFrame) -> DataFrame:
    """Find runs that reuse a model location. The first run to use a location is its owner."""
    runs_df = _filter_model_runs(documents_df, "linkage_name")
    owner_run_id = min_by("run_id", struct(*RUN_ORDER))
    shared_locations_df = (
        runs_df.groupBy("model_location")
        .agg(*alias_columns(owner_run_id=owner_run_id, runs_sharing=count("*")))
        .filter(col("runs_sharing") > 1)
    )
    return (
        lookup_join(runs_df, shared_locations_df, ["model_location"])
        .filter(col("run_id") != col("owner_run_id"))
        .select(
            "run_id", "linkage_name", "model_location", "owner_run_id", "runs_sharing"
        )
    )


def compute_hit_rates(documents_df: DataFrame) -> DataFrame:
    """Compute each measured characteristic's hit rate and its rate in the linkage's prior profile."""
    series_keys = ["linkage_name", "characteristic"]
    hits = col("info.hits")
    sample_size = col("info.sample")
    hit_rates_df = (
        explode_characteristics(documents_df)
        .withColumn("characteristic", col("info.name"))
        .filter(
            col("characteristic").isNotNull() & hits.isNotNull() & (sample_size > 0)
        )
        .groupBy(*series_keys, *RUN_ORDER)
        .agg(min_by(hits / sample_size, "position").alias("hit_rate"))
    )
    lagged_df = with_lag_columns(
        hit_rates_df, series_keys, RUN_ORDER, ["run_id", "hit_rate"]
    )
    lag_columns = ["previous_run_id", "previous_hit_rate"]
    return lagged_df.select(
        "run_id", "characteristic", "linkage_name", "hit_rate", *lag_columns
    )


def correct_transposed_metrics(documents_df: DataFrame) -> DataFrame:
    """Recompute each document's performance metrics from its transposed confusion matrix.

    Matrix rows are read as predicted classes and columns as actual classes, both indexed from 0.
    Adds ``classes`` and ``test_rows``. Documents without a square matrix of counts with a
    positive total are dropped.
    """
    matrix_text = col("performance.confusion_matrix")
    deduplicated_df = documents_df.filter(matrix_text != "").dropDuplicates(["run_id"])
    parsed_df = deduplicated_df.withColumn("matrix", parse_matrix(matrix_text))
    valid_df = filter_without_pushdown(parsed_df, is_square(col("matrix")))
    cells_df = (
        valid_df.select("run_id", posexplode("matrix").alias("prediction", "line"))
        .select("run_id", "prediction", posexplode("line").alias("label", "row_count"))
        .withColumns(
            {column: col(column).cast("double") for column in ("label", "prediction")}
        )
    )
    corrections = {
        "performance": build_performance_struct(col("performance.model_location")),
        "roles_checked": lit(True),
        "classes": size("matrix"),
        "test_rows": F.round("test_rows").try_cast("long"),
    }
    return (
        valid_df.join(evaluate(cells_df, ["run_id"]), "run_id")
        .withColumns(corrections)
        .select(*documents_df.columns, "classes", "test_rows")
    )

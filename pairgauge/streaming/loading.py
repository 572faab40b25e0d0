"""Streaming jobs that load predicted matches, blocks and metric submissions into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pairgauge.operators.blocks import updates_to_versions
from pairgauge.operators.features import fill_features
from pairgauge.operators.voting import load_forest
from pairgauge.plans.blocks.maintenance import BlockTable
from pairgauge.plans.documents.intake import SubmissionIntake
from pairgauge.sources.reader import SourceLike, read_stream, read_table
from pairgauge.sources.schemas import (
    BLOCK_UPDATES,
    DEED_PAIRS,
    METRIC_SUBMISSIONS,
    PROVIDER_INFO,
    SAVED_FORESTS,
)
from pairgauge.sources.store import Store
from pairgauge.spec import DEED_LINKAGE, DEED_PAIR_KEY
from pairgauge.streaming.runner import foreach_batch_writer, run_stream


def stream_match_pairs(
    spark: SparkSession,
    data: SourceLike,
    store_dir: str | None = None,
    interval: str | None = None,
    forest_name: str = "compact",
) -> DataFrame:
    """Score incoming pairs with a saved forest, and append majority-vote matches to a table.

    The query is stateless and has no shuffle. Spark's file sink writes each batch exactly once.
    """
    nodes = read_table(spark, data, SAVED_FORESTS)
    forest = load_forest(nodes, forest_name, DEED_LINKAGE.feature_names)
    pairs = fill_features(read_stream(spark, data, DEED_PAIRS), DEED_LINKAGE)
    scored = forest.with_votes(pairs).select(
        "pair_id", *DEED_PAIR_KEY, "scored_at", "match_votes"
    )
    matches = scored.filter(forest.is_majority())

    store = Store(spark, store_dir)
    name = "predicted_matches"
    table = store.append_table(name, matches.schema)
    writer = matches.writeStream.format(table.file_format).option("path", table.path)
    run_stream(writer, store, name, interval)
    return table.read()


def stream_upsert_blocks(
    spark: SparkSession,
    data: SourceLike,
    store_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert updates into a block table, tolerating late, out-of-order and duplicate records.

    The update with the latest batch time wins, with ties broken by highest ID. An older update can
    only make ``created_at`` earlier. Updates with a null key field are quarantined.
    """
    versions = updates_to_versions(read_stream(spark, data, BLOCK_UPDATES))
    store = Store(spark, store_dir)
    name = "live_blocks"
    table = BlockTable(store, name)
    run_stream(foreach_batch_writer(versions, table.merge), store, name, interval)
    return table.rows.read()


def stream_load_metric_submissions(
    spark: SparkSession,
    data: SourceLike,
    store_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Load each valid submission once into a typed table; quarantine the rest with their raw text.

    Return the typed table with its nested fields flattened into columns.
    """
    store = Store(spark, store_dir)
    intake = SubmissionIntake(store)
    submissions = read_stream(spark, data, METRIC_SUBMISSIONS)
    writer = foreach_batch_writer(submissions, lambda batch, _: intake.load(batch))
    run_stream(writer, store, METRIC_SUBMISSIONS.name, interval)

    document = col("document")
    characteristic = document["characteristics"]
    return intake.valid.read().select(
        "submission_id",
        document["name"].alias("linkage_name"),
        *[
            document[side][field].alias(f"{side}_{field}")
            for side in ("source", "target")
            for field in PROVIDER_INFO.names
        ],
        characteristic["name"].alias("characteristic"),
        *[
            characteristic[field].alias(field)
            for field in ("hits", "score", "methodology")
        ],
    )

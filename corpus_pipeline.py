"""Pipeline that turns raw documents into token ids for a clean, balanced training corpus.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
All stages except the last return the ``documents`` schema with one row per id. Null text is treated
as an empty string, and empty input produces empty output; see ``pairgauge.llm`` for details.

Usage: ``python corpus_pipeline.py run --data FOLDER --store-dir FOLDER``.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from pairgauge.cli import main
from pairgauge.llm.dedup.lines import drop_repeated_lines
from pairgauge.llm.dedup.near import group_near_copies
from pairgauge.llm.queries import (
    MIX_TARGETS,
    TOXICITY_THRESHOLD,
    encode_with_round_trip_check,
    read_training_labels,
)
from pairgauge.llm.selection.mixing import mix_to_targets, with_size_and_topic
from pairgauge.llm.selection.toxicity import score_toxicity
from pairgauge.llm.stages import content_digest, run_stages
from pairgauge.llm.tables import DOCUMENTS, LABELS
from pairgauge.sources.reader import SourceLike, read_table
from pairgauge.sources.scratch import new_scratch_folder


def _filter_kept_documents(flagged_df: DataFrame) -> DataFrame:
    return flagged_df.filter("kept").select(*DOCUMENTS.schema.names)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: SourceLike) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language."""
    return _filter_kept_documents(
        score_toxicity(docs, read_training_labels(spark, sf_dir), TOXICITY_THRESHOLD)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: SourceLike
) -> DataFrame:
    """Remove lines that appear in an earlier document. Documents left empty are not dropped."""
    deduped_df = drop_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("long")
    )
    return deduped_df.select(*DOCUMENTS.schema.names)


def remove_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: SourceLike
) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return _filter_kept_documents(group_near_copies(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: SourceLike) -> DataFrame:
    """Downsample to half the tokens, rebalancing across sources, languages and topics."""
    return _filter_kept_documents(
        mix_to_targets(with_size_and_topic(docs), MIX_TARGETS)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: SourceLike) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to its text."""
    return encode_with_round_trip_check(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix_sources),
    ("sentencepiece", encode),
]


def run(
    spark: SparkSession, sf_dir: SourceLike, store_dir: str | None = None
) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to Parquet.

    If ``store_dir`` is set, checkpoints are stored there, keyed by a digest of the documents and
    labels. A rerun on the same input resumes after the last completed stage, so use a different
    directory after changing a stage.
    """
    docs = read_table(spark, sf_dir, DOCUMENTS).select(*DOCUMENTS.schema.names)
    if not store_dir:
        return run_stages(docs, sf_dir, STAGES, new_scratch_folder(spark))
    labels_df = read_table(spark, sf_dir, LABELS).select(*LABELS.schema.names)
    return run_stages(
        docs, sf_dir, STAGES, f"{store_dir}/corpus/{content_digest(docs, labels_df)}"
    )


if __name__ == "__main__":
    sys.exit(main(jobs={"run": run}))

"""Jobs that run the corpus operators over full tables with production settings.

Where an operator outputs text or ids, most jobs return a digest of that output so that runs can be
compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2, size, when

from pairgauge.functions.literals import alias_columns
from pairgauge.llm.common.rows import text_or_empty
from pairgauge.llm.dedup.embeddings import link_similar_vectors
from pairgauge.llm.dedup.exact import group_exact_copies, remove_whitespace
from pairgauge.llm.dedup.lines import drop_repeated_lines
from pairgauge.llm.dedup.near import group_near_copies
from pairgauge.llm.dedup.passages import remove_repeated_passages
from pairgauge.llm.selection.mixing import mix_to_targets, with_size_and_topic
from pairgauge.llm.selection.quality import fit_quality, grade_quality
from pairgauge.llm.selection.toxicity import score_toxicity
from pairgauge.llm.tables import DOCUMENTS, EMBEDDINGS, LABELS
from pairgauge.llm.tokens.pieces import encode_pieces
from pairgauge.llm.tokens.token_files import (
    Encoding,
    read_token_files,
    write_token_files,
)
from pairgauge.llm.tokens.vocabulary import read_tokenizer_file
from pairgauge.sources.reader import SourceLike, read_table
from pairgauge.sources.scratch import new_unique_folder

TOXICITY_THRESHOLD = 0.7
# Target shares are proportional to the square root of token counts, upweighting small categories.
MIX_TARGETS = {"topic": 0.5, "lang": 0.5, "source": 0.5}
WORD_TOKENIZER, END_ID = "word_bpe_49k.json", 2
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def is_held_out() -> Column:
    """Return whether a document is in the held-out third, excluded from classifier training."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def read_training_labels(spark: SparkSession, data: SourceLike) -> DataFrame:
    return read_table(spark, data, LABELS).filter(~is_held_out())


def line_dedup(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Drop lines seen in earlier documents; return counts and a digest of each remaining text."""
    deduped_df = drop_repeated_lines(read_table(spark, data, DOCUMENTS))
    digest = sha2("text", 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_lines", "n_dropped", digest)


def near_dedup(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Cluster near-duplicate documents at a similarity threshold of 0.8 on five-word shingles."""
    clusters_df = group_near_copies(read_table(spark, data, DOCUMENTS))
    return clusters_df.select("doc_id", "class_id", "class_size", "kept")


def passage_dedup(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Remove passages of 50+ bytes seen in earlier documents; return counts and output digests."""
    deduped_df = remove_repeated_passages(read_table(spark, data, DOCUMENTS))
    n_spans = size("removed_spans").cast("long")
    digest = sha2("kept_bytes", 256)
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        *alias_columns(n_spans=n_spans, kept_sha256=digest)
    )


def source_mix(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Return sampling probabilities and ``kept`` flags for a rebalanced 50% token sample."""
    mixed_df = mix_to_targets(
        with_size_and_topic(read_table(spark, data, DOCUMENTS)), MIX_TARGETS
    )
    return mixed_df.select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "kept"
    )


def toxicity_scores(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Score each document's toxicity and apply both the fixed 0.7 and per-language thresholds."""
    docs = read_table(spark, data, DOCUMENTS)
    return score_toxicity(
        docs, read_training_labels(spark, data), TOXICITY_THRESHOLD
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "kept",
    )


def exact_dedup(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and flag the document to keep in each group."""
    digest = sha2(remove_whitespace(text_or_empty()), 256)
    docs = read_table(spark, data, DOCUMENTS).withColumn("text_sha256", digest)
    return group_exact_copies(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def embedding_dedup(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Return each vector's link count and connected component at cosine similarity >= 0.95."""
    linked_df = link_similar_vectors(read_table(spark, data, EMBEDDINGS))
    return linked_df.select("vec_id", "n_links", "component_id", "kept")


def token_export(
    spark: SparkSession,
    data: SourceLike,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus to token files, then read back each document's offset and checksum."""
    folder = folder or new_unique_folder(spark, "tokens")
    encoding = Encoding(
        read_tokenizer_file(WORD_TOKENIZER, tokenizer_dir), END_ID, by_word=True
    )
    write_token_files(read_table(spark, data, DOCUMENTS), folder, encoding)
    tokens_df = read_token_files(spark, folder, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_grades(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Predict each document's expected grade and its probability of grade 1 or higher.

    Low-quality text has grade 0, well-written but toxic text 1, and other well-written text 2.
    """
    docs = read_table(spark, data, DOCUMENTS)
    grade = when(col("quality") == 0, 0).when(col("quality") == 1, 2 - col("toxic"))
    model = fit_quality(
        docs, read_training_labels(spark, data).select("doc_id", grade.alias("grade"))
    )
    return grade_quality(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "expected_grade",
        "tail_probability",
        "kept",
    )


def encode_with_round_trip_check(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ``ids`` and whether they decode to its exact text."""
    model = read_tokenizer_file(PIECE_MODEL_FILE, tokenizer_dir)
    n_tokens = size("ids").cast("long").alias("n_tokens")
    return encode_pieces(docs, model, check=True).select(
        "doc_id", "ids", n_tokens, "round_trip"
    )


def piece_ids(
    spark: SparkSession, data: SourceLike, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with SentencePiece and run a round-trip check."""
    return encode_with_round_trip_check(
        read_table(spark, data, DOCUMENTS), tokenizer_dir
    )


JOBS = {
    job.__name__: job
    for job in (
        line_dedup,
        exact_dedup,
        near_dedup,
        passage_dedup,
        embedding_dedup,
        toxicity_scores,
        quality_grades,
        source_mix,
        piece_ids,
        token_export,
    )
}

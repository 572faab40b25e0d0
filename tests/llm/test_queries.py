"""Integration tests for the corpus jobs and pipeline on the provided test datasets."""

import hashlib
import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import avg, col
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from pairgauge.catalog import get_duckdb_sql
from pairgauge.llm import queries
from pairgauge.llm.tables import DOCUMENTS, LABELS
from pairgauge.llm.tokens.vocabulary import read_tokenizer_file
from pairgauge.sources.reader import read_table
from tests.llm.corpus import collect_sorted
from tests.llm.test_passages import (
    brute_force_passage_removal as passages_by_brute_force,
)
from tests.support import assert_matches_sql, read_table_rows


@pytest.fixture(scope="module")
def texts(small_tables) -> list[str]:
    rows = sorted(
        read_table_rows(small_tables, DOCUMENTS), key=lambda row: row["doc_id"]
    )
    return [row["text"] or "" for row in rows]


@pytest.fixture(scope="module")
def large_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


def retention_rate_by_label(
    spark, predictions, data_dir: str, label_col: str
) -> dict[int, float]:
    """Return the fraction of held-out documents retained for each value of `label_col`."""
    labelled = predictions.filter("held_out").join(
        read_table(spark, data_dir, LABELS), "doc_id"
    )
    return dict(labelled.groupBy(label_col).agg(avg(col("kept").cast("int"))).collect())


@pytest.mark.parametrize("job", [queries.line_dedup, queries.exact_dedup])
def test_job_matches_reference_sql(spark, small_tables, job):
    assert_matches_sql(job(spark, small_tables), get_duckdb_sql(job), small_tables)


def test_passage_digests_match_brute_force(spark, small_tables, texts):
    result = queries.passage_dedup(spark, small_tables)
    assert collect_sorted(result, "n_bytes", "n_removed", "n_spans", "kept_sha256") == [
        (n_bytes, n_removed, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for n_bytes, n_removed, spans, kept_bytes in passages_by_brute_force(texts, 50)
    ]


def test_token_checksums_match_reference_tokenizer(spark, small_tables, texts):
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file(queries.WORD_TOKENIZER))
    id_lists = [
        tokenizer.encode(text, add_special_tokens=False).ids + [2] for text in texts
    ]
    checksums = [zlib.crc32(np.array(ids, "<u4").tobytes()) for ids in id_lists]
    actual = collect_sorted(
        queries.token_export(spark, small_tables), "start", "n_tokens", "ids_crc32"
    )
    assert actual == list(
        zip(accumulate(map(len, id_lists), initial=0), map(len, id_lists), checksums)
    )


def test_toxicity_filter_drops_toxic_and_retains_non_toxic_held_out_documents(
    spark, large_tables
):
    scored = queries.toxicity_scores(spark, large_tables)
    retention = retention_rate_by_label(spark, scored, large_tables, "toxic")
    assert retention[0] > 0.98 and retention[1] < 0.1
    # Some low-quality documents are labelled toxic even though they only repeat a few benign words.
    high_quality_ids = (
        read_table(spark, large_tables, LABELS).filter("quality = 1").select("doc_id")
    )
    retention = retention_rate_by_label(
        spark, scored.join(high_quality_ids, "doc_id"), large_tables, "toxic"
    )
    assert retention[1] < 0.05


def test_quality_filter_retains_high_and_drops_low_quality_held_out_documents(
    spark, large_tables
):
    graded = queries.quality_grades(spark, large_tables)
    retention = retention_rate_by_label(spark, graded, large_tables, "quality")
    assert retention[1] > 0.98 and retention[0] < 0.05


def test_pipeline_encodes_sample_without_toxic_documents_or_duplicate_lines(
    spark, small_tables
):
    rows = corpus_pipeline.run(spark, small_tables).collect()
    assert 50 < len(rows) < 150 and all(row.round_trip for row in rows)
    toxic_train_rows = (
        queries.read_training_labels(spark, small_tables).filter("toxic = 1").collect()
    )
    assert not {row.doc_id for row in rows} & {row.doc_id for row in toxic_train_rows}
    tokenizer = SentencePieceProcessor(
        model_proto=read_tokenizer_file(queries.PIECE_MODEL_FILE)
    )
    lines_per_doc = [
        {line.strip() for line in tokenizer.decode(row.ids).split("\n")} for row in rows
    ]
    lines = [
        line for doc_lines in lines_per_doc for line in doc_lines if len(line) >= 10
    ]
    assert len(set(lines)) == len(lines)

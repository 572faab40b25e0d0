"""Tests that operators and stages handle edge-case IDs, column name collisions and empty input."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from pairgauge.llm.common.rows import deduplicate_by_id
from pairgauge.llm.dedup.exact import group_exact_copies
from pairgauge.llm.dedup.lines import drop_repeated_lines
from pairgauge.llm.dedup.near import group_near_copies
from pairgauge.llm.dedup.passages import remove_repeated_passages
from pairgauge.llm.queries import MIX_TARGETS, PIECE_MODEL_FILE, WORD_TOKENIZER
from pairgauge.llm.selection.mixing import mix_to_targets, with_size_and_topic
from pairgauge.llm.selection.quality import fit_quality, grade_quality
from pairgauge.llm.selection.toxicity import score_toxicity
from pairgauge.llm.tables import DOCUMENTS
from pairgauge.llm.tokens.pieces import encode_pieces
from pairgauge.llm.tokens.token_files import (
    Encoding,
    read_token_files,
    write_token_files,
)
from pairgauge.llm.tokens.vocabulary import read_tokenizer_file
from pairgauge.sources.scratch import new_unique_folder, materialize

TEXT = "one two three four five six seven eight nine ten eleven twelve thirteen"
ROWS = [
    (1, TEXT, "en", "web", 70),
    (1, TEXT, "en", "web", 70),
    (2, TEXT, None, None, None),
    (3, None, "en", "web", 0),
    (4, "one version", "fr", "web", 11),
    (4, "another version", "fr", "web", 15),
    (None, TEXT, "en", "web", 70),
    (-(2**63), TEXT, "en", "web", 70),
]
IDS = [-(2**63), 1, 2, 3, 4]
INTERNAL_COLUMN_NAMES = (
    "data offset key size label row number chunk spans fingerprint cell _salt".split()
)
OUTPUT_COLUMN_NAMES = (
    "kept n_lines n_dropped dropped_lines class_id class_size removed_spans kept_bytes n_bytes "
    "n_removed n_tokens topic probability score threshold keep_id group_size expected_grade "
    "tail_probability ids"
).split()


def make_labels(docs):
    return docs.selectExpr(
        "doc_id", "int(doc_id > 2) AS toxic", "int(doc_id > 2) AS grade"
    )


def stored_tokens(docs):
    output_dir = new_unique_folder(docs.sparkSession, "tokens")
    write_token_files(
        docs, output_dir, Encoding(read_tokenizer_file(WORD_TOKENIZER), 2, by_word=True)
    )
    return read_token_files(docs.sparkSession, output_dir)


OPERATORS = {
    "lines": drop_repeated_lines,
    "near": group_near_copies,
    "passages": remove_repeated_passages,
    "mixing": lambda docs: mix_to_targets(with_size_and_topic(docs), MIX_TARGETS),
    "toxicity": lambda docs: score_toxicity(docs, make_labels(docs)),
    "exact": group_exact_copies,
    "token_files": stored_tokens,
    "quality": lambda docs: grade_quality(docs, fit_quality(docs, make_labels(docs))),
    "pieces": lambda docs: encode_pieces(
        docs, read_tokenizer_file(PIECE_MODEL_FILE), chunk_size=32
    ),
}


@pytest.fixture(scope="module")
def odd_docs(spark):
    extra_columns = dict.fromkeys(
        INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES, lit("extra")
    )
    docs = spark.createDataFrame(ROWS, DOCUMENTS.schema)
    return materialize(docs.withColumns(extra_columns).coalesce(2))


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_one_row_per_id_and_preserves_extra_columns(odd_docs, name):
    result = OPERATORS[name](odd_docs)
    rows = result.collect()
    assert sorted(row.doc_id for row in rows) == IDS
    assert len(set(result.columns)) == len(result.columns)
    if name != "token_files":
        assert {row[column] for row in rows for column in INTERNAL_COLUMN_NAMES} == {
            "extra"
        }
    empty_result = OPERATORS[name](odd_docs.limit(0))
    assert empty_result.collect() == [] and empty_result.dtypes == result.dtypes


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_and_empty_input(
    spark, small_tables, odd_docs, name, stage
):
    result = stage(spark, odd_docs, small_tables)
    ids = [row.doc_id for row in result.collect()]
    assert len(set(ids)) == len(ids) and set(ids) <= set(IDS)
    if name != "sentencepiece":
        assert result.dtypes == odd_docs.dtypes[: len(DOCUMENTS.schema)]
    assert stage(spark, odd_docs.limit(0), small_tables).collect() == []


def test_deduplicate_by_id_is_independent_of_row_order(spark):
    forward, backward = (
        deduplicate_by_id(spark.createDataFrame(rows, DOCUMENTS.schema))
        for rows in (ROWS, ROWS[::-1])
    )
    assert set(forward.collect()) == set(backward.collect())

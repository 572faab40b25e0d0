"""Tests for checkpointing and resuming pipeline stages, and running corpus jobs from the CLI."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, concat, lit, raise_error, when

import corpus_pipeline
from pairgauge.cli import main
from pairgauge.llm.common.rows import settle
from pairgauge.llm.queries import JOBS
from pairgauge.llm.stages import content_digest, run_stages
from pairgauge.llm.tables import DOCUMENTS, LABELS
from pairgauge.sources.reader import Source, read_table
from tests.llm.corpus import documents, collect_sorted
from tests.support import read_table_rows


def make_suffix_stage(suffix: str, calls: list[str]):
    def append_suffix(spark, docs, source):
        calls.append(suffix)
        return docs.withColumn("text", concat("text", lit(suffix)))

    return suffix, append_suffix


def test_run_resumes_from_stage_that_failed_during_write(spark, store_dir):
    def failing_stage(spark, docs, source):
        return docs.filter(
            when(col("doc_id") == 1, raise_error("stopped")).otherwise(True)
        )

    docs, calls = documents(spark, ["x", "y"]), []
    stages = [make_suffix_stage(suffix, calls) for suffix in "abc"]
    with pytest.raises(Exception, match="stopped"):
        run_stages(docs, "", [stages[0], ("b", failing_stage), stages[2]], store_dir)
    for _ in range(2):
        assert collect_sorted(run_stages(docs, "", stages, store_dir), "text") == [
            "xabc",
            "yabc",
        ]
        assert calls == ["a", "b", "c"]


def test_intermediate_tables_are_deleted_when_stage_completes(spark, store_dir):
    scratch_files = []

    def copy_stage(spark, docs, source):
        intermediate_df = settle(docs)
        scratch_files.extend(
            Path(urlparse(file).path) for file in intermediate_df.inputFiles()
        )
        return intermediate_df

    docs = settle(documents(spark, ["x"]))
    assert collect_sorted(
        run_stages(docs, "", [("copy", copy_stage)], store_dir), "text"
    ) == ["x"]
    assert scratch_files and not any(file.exists() for file in scratch_files)
    assert collect_sorted(docs, "text") == ["x"]


def test_digest_depends_on_content_but_not_row_order(spark):
    def compute_digest(*rows) -> str:
        return content_digest(
            spark.createDataFrame(rows, "a string, b string").coalesce(2)
        )

    x, y = ("x", None), (None, "x")
    assert compute_digest(x, y) == compute_digest(y, x)
    assert (
        len(
            {
                compute_digest(),
                compute_digest(x),
                compute_digest(y),
                compute_digest(x, x),
            }
        )
        == 4
    )


def test_pipeline_reuses_checkpoints_only_for_identical_input(
    spark, small_tables, store_dir, tmp_path, monkeypatch
):
    calls = []
    filtered_labels_path = str(tmp_path / "labels")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [make_suffix_stage("a", calls)])
    read_table(spark, small_tables, LABELS).filter("toxic = 0").write.parquet(
        filtered_labels_path
    )
    modified_source = Source(
        small_tables, locations={LABELS.name: filtered_labels_path}
    )
    for source, expected_calls in [
        (small_tables, 1),
        (small_tables, 1),
        (modified_source, 2),
    ]:
        corpus_pipeline.run(spark, source, store_dir)
        assert len(calls) == expected_calls


def test_corpus_job_runs_from_cli(spark, small_tables, tmp_path):
    output_path = str(tmp_path / "mixed")
    assert (
        main(["source_mix", "--data", small_tables, "--output", output_path], JOBS) == 0
    )
    assert spark.read.parquet(output_path).count() == len(
        read_table_rows(small_tables, DOCUMENTS)
    )

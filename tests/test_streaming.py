"""Tests for streaming jobs with restarts, replayed batches and late-arriving data."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from pairgauge.catalog import get_duckdb_sql
from pairgauge.plans.blocks.maintenance import BlockTable
from pairgauge.sources import schemas
from pairgauge.sources.store import Store
from pairgauge.streaming.loading import stream_upsert_blocks
from pairgauge.streaming.monitoring import stream_run_progress
from tests.support import (
    add_rows,
    assert_matches_sql,
    assert_rows,
    day,
    make_log_line,
    update,
)

STREAMED_TABLES = {
    "stream_score_profile": schemas.DEED_PAIRS,
    "stream_match_pairs": schemas.DEED_PAIRS,
    "stream_daily_confusion": schemas.PAIR_PREDICTIONS,
    "stream_upsert_blocks": schemas.BLOCK_UPDATES,
    "stream_load_metric_submissions": schemas.METRIC_SUBMISSIONS,
    "stream_run_progress": schemas.RUN_LOGS,
}


def remove_first_commit(store_dir: str) -> None:
    """Clear the commit log to simulate a crash between the first batch's write and its commit."""
    (commits_dir,) = Path(store_dir).glob("checkpoints/*/commits")
    for file in commits_dir.iterdir():
        file.unlink()


def test_late_update_only_backdates_created_at(spark, tmp_path, store_dir):
    data_dir = add_rows(tmp_path, schemas.BLOCK_UPDATES, [update(1, 5, num_records=5)])
    stream_upsert_blocks(spark, data_dir, store_dir)
    add_rows(
        tmp_path,
        schemas.BLOCK_UPDATES,
        [update(2, 3, num_records=3), update(3, 9, None)],
    )
    blocks_df = stream_upsert_blocks(spark, data_dir, store_dir)
    result_df = blocks_df.select(
        "update_id", "created_at", "modified_at", "num_records"
    )
    assert_rows(result_df, [(1, day(3), day(5), 5)])
    quarantine = BlockTable(Store(spark, store_dir), "live_blocks").quarantine
    assert_rows(quarantine.read().select("update_id"), [(3,)])


def test_late_log_line_does_not_regress_run_progress(spark, tmp_path, store_dir):
    data_dir = add_rows(
        tmp_path, schemas.RUN_LOGS, [make_log_line(1, 50, "storing model to: a")]
    )
    stream_run_progress(spark, data_dir, store_dir)
    add_rows(
        tmp_path,
        schemas.RUN_LOGS,
        [make_log_line(1, 20, "Test Error", metric={"name": "deeds"})],
    )
    assert_rows(
        stream_run_progress(spark, data_dir, store_dir),
        [(1, "deeds", 20, 30, "storing")],
    )


def test_single_file_table_can_be_streamed(spark, small_tables):
    result_df = stream_run_progress(spark, small_tables)
    assert_matches_sql(result_df, get_duckdb_sql(stream_run_progress), small_tables)


def test_job_with_trigger_interval_processes_new_files_until_stopped(
    spark, tmp_path, store_dir
):
    data_dir = add_rows(tmp_path, schemas.RUN_LOGS, [make_log_line(1, 20, "started")])
    staging_dir = add_rows(
        tmp_path / "staged", schemas.RUN_LOGS, [make_log_line(1, 50, "Test Error")]
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_run_progress, spark, data_dir, store_dir, "200 milliseconds"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            (file,) = Path(staging_dir).glob("*/*.parquet")
            Path(data_dir, "run_logs.parquet", "later.parquet").hardlink_to(file)
            query.processAllAvailable()
        finally:
            query.stop()
        assert_rows(future.result(), [(1, None, 20, 30, "evaluating")])

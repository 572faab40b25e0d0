"""Tests for output tables and the shared folder under reruns, failures and concurrent writes."""

import os
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from pairgauge.operators.documents import to_documents
from pairgauge.operators.id_ranges import build_id_range_filter
from pairgauge.run import Run
from pairgauge.session import map_concurrently
from pairgauge.sources.schemas import LONG, nullable_struct
from pairgauge.sources.scratch import (
    clean_up_scratch,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from pairgauge.sources.small import collect_small, create_small_df
from pairgauge.sources.store import Store
from pairgauge.sources.tables import KeyedTable
from pairgauge.spec import DEED_LINKAGE
from tests.support import assert_rows, get_physical_plan

SCHEMA = nullable_struct(key=LONG, value=LONG)


@pytest.fixture
def store(spark, store_dir) -> Store:
    return Store(spark, store_dir)


def rows(spark, *records):
    return create_small_df(
        spark, [dict(zip(SCHEMA.names, record)) for record in records], SCHEMA
    )


def test_unwritten_table_reads_as_empty_when_schema_is_given(store):
    assert store.append_table("log", SCHEMA).read().isEmpty()
    assert store.snapshot_table("current", SCHEMA).read().isEmpty()
    with pytest.raises(FileNotFoundError):
        store.snapshot_table("current").read()


def test_concurrent_appends_preserve_all_rows(spark, store):
    table = store.append_table("log", SCHEMA)
    map_concurrently(spark, lambda key: table.append(rows(spark, (key, 0))), range(8))
    assert_rows(table.read(), [(key, 0) for key in range(8)])


def test_append_new_skips_existing_keys(spark, store):
    table = store.append_table("log", SCHEMA)
    table.append_new(rows(spark, (1, 10)), ["key"])
    table.append_new(rows(spark, (1, 11), (2, 20)), ["key"])
    assert_rows(table.read(), [(1, 10), (2, 20)])


def test_failed_replace_preserves_previous_snapshot(spark, store):
    table = store.snapshot_table("current", SCHEMA)
    table.replace(rows(spark, (1, 10)))
    failing_df = spark.range(4).select(
        col("id").alias("key"), expr("1 div id").alias("value")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(failing_df)
    assert_rows(table.read(), [(1, 10)])
    table.replace(rows(spark, (2, 20)))
    assert_rows(table.read(), [(2, 20)])


def create_sum_table(store: Store) -> KeyedTable:
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("value").alias("value"))

    return store.keyed_table("sums", SCHEMA, ["key"], sum_by_key)


def test_keyed_table_merges_and_compacts_batches(spark, store):
    table = create_sum_table(store)
    for batch in ([(1, 5), (2, 5), (None, 1)], [(1, 9)], [(1, 7), (3, 1), (None, 1)]):
        table.merge(rows(spark, *batch))
    assert len(table.live_folders()) == 1
    assert_rows(table.read(), [(1, 21), (2, 5), (3, 1), (None, 2)])
    all_folders = {str(folder) for folder in Path(table.path).iterdir()}
    assert set(store.superseded_folders()) == all_folders - set(table.live_folders())


def test_small_batches_do_not_rewrite_or_shuffle_large_table(spark, store):
    table = create_sum_table(store)
    table.merge(
        spark.range(50_000).select(col("id").alias("key"), col("id").alias("value"))
    )
    (base_folder,) = table.live_folders()
    for key in (1, 2, 1, -1):
        table.merge(rows(spark, (key, 100)))
    assert table.live_folders()[0] == base_folder and len(table.live_folders()) == 2
    merged_df = table.read().filter("key < 4")
    assert_rows(merged_df, [(-1, 100), (0, 0), (1, 201), (2, 102), (3, 3)])
    assert "SortMergeJoin" not in get_physical_plan(merged_df)


def test_batch_replay_is_idempotent_before_and_after_compaction(spark, store):
    table = create_sum_table(store)
    for batch_id, count in [(0, 5), (0, 5), (1, 7), (1, 7), (2, 1)]:
        table.merge(rows(spark, (1, count)), batch_id)
    assert_rows(table.read(), [(1, 13)])


def test_append_cleans_up_staging_folder(spark, store):
    table = store.append_table("log", SCHEMA)
    table.append(rows(spark, (1, 1)))
    assert list(Path(table.path).glob("_temporary/*")) == []


def test_run_document_lookup_ignores_file_modification_times(spark, store):
    run = Run(DEED_LINKAGE)
    store.documents.append(run, to_documents(spark.range(1), run), "metrics")
    for file in Path(store.folder).rglob("*"):
        os.utime(file, (0, 0))
    assert store.documents.of_run(run, "metrics").count() == 1


def test_outlier_id_adds_separate_range_without_widening_others(spark):
    batch_df = rows(spark, (17, 0), *[(key, 0) for key in range(90_000, 90_100)])
    stored_df = spark.range(100_000).toDF("key")
    assert stored_df.filter(build_id_range_filter(batch_df, "key")).count() == 101
    assert stored_df.filter(build_id_range_filter(batch_df.limit(0), "key")).isEmpty()
    int64_bounds_df = rows(spark, (-(2**63), 0), (2**63 - 1, 0))
    assert (
        int64_bounds_df.filter(build_id_range_filter(int64_bounds_df, "key")).count()
        == 2
    )


def test_scratch_cleanup_preserves_stores_in_shared_folder(spark):
    stored_df = Store(spark).snapshot_table("kept").replace(rows(spark, (1, 1)))
    (scratch_file,) = materialize(stored_df.coalesce(1)).inputFiles()
    clean_up_scratch(spark)
    assert not Path(urlparse(scratch_file).path).parent.exists()
    assert_rows(stored_df, [(1, 1)])


def test_scratch_scope_removes_only_its_own_tables_on_error(spark):
    existing_df = materialize(rows(spark, (1, 1)))
    with pytest.raises(ZeroDivisionError), scratch_scope(spark):
        (scratch_file,) = materialize(existing_df.coalesce(1)).inputFiles()
        raise ZeroDivisionError
    assert not Path(urlparse(scratch_file).path).parent.exists()
    assert_rows(existing_df, [(1, 1)])


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        sparkContext=mock_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_folder(configured_spark) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=mock_context, conf={}))


def test_collect_small_raises_instead_of_truncating(spark):
    assert len(collect_small(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_small(spark.range(4), 3, "rows")

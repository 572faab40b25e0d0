"""Tests for reading input tables in multiple formats and validating their schemas."""

import pytest
from pyspark.sql.functions import lit

from pairgauge.plans.blocks.maintenance import validate_blocks
from pairgauge.plans.pairs.loading import load_valid_pairs
from pairgauge.sources.reader import SchemaError, Source, read_stream, read_table
from pairgauge.sources.schemas import BLOCK_MEMBERS, DEED_PAIRS
from tests.support import NAN, add_rows, assert_rows, make_pair


@pytest.fixture
def pairs(spark, tmp_path):
    rows = [make_pair(1, 0.0, 0.5, None, NAN, 1, 0, county_code="a;b"), make_pair(2)]
    return read_table(spark, add_rows(tmp_path / "given", DEED_PAIRS, rows), DEED_PAIRS)


@pytest.mark.parametrize(
    ("file_format", "options"),
    [("orc", {}), ("json", {}), ("csv", {"sep": ";", "header": "true"})],
)
def test_non_parquet_formats_round_trip(spark, tmp_path, pairs, file_format, options):
    pairs.write.format(file_format).options(**options).save(
        f"{tmp_path}/deed_pairs.{file_format}"
    )
    source = Source(str(tmp_path), file_format, options)
    assert_rows(read_table(spark, source, DEED_PAIRS), pairs.collect())


def test_table_name_is_substituted_into_connector_options():
    source = Source(format="jdbc", options={"dbtable": "linkage.{table}"})
    assert source.path_of(DEED_PAIRS) is None
    assert source.options_of(DEED_PAIRS) == {"dbtable": "linkage.deed_pairs"}


def test_load_valid_pairs_reports_all_missing_or_mistyped_columns(
    spark, tmp_path, pairs
):
    invalid_df = pairs.drop("county_code").withColumn("date_exact_match", lit("yes"))
    invalid_df.write.parquet(f"{tmp_path}/deed_pairs.parquet")
    with pytest.raises(
        SchemaError, match="county_code is absent; date_exact_match is string"
    ):
        load_valid_pairs(spark, str(tmp_path))


def test_validate_blocks_rejects_schema_mismatch(spark, tmp_path, pairs):
    pairs.write.parquet(f"{tmp_path}/{BLOCK_MEMBERS.name}.parquet")
    with pytest.raises(SchemaError, match="group_id is absent"):
        validate_blocks(spark, str(tmp_path))


def test_read_stream_accepts_empty_directory_but_rejects_schema_mismatch(
    spark, tmp_path, pairs
):
    (tmp_path / "deed_pairs.parquet").mkdir()
    assert read_stream(spark, str(tmp_path), DEED_PAIRS).isStreaming
    pairs.drop("scored_at").write.mode("append").parquet(
        f"{tmp_path}/deed_pairs.parquet"
    )
    with pytest.raises(SchemaError, match="scored_at is absent"):
        read_stream(spark, str(tmp_path), DEED_PAIRS)


def test_read_table_preserves_undeclared_columns(spark, tmp_path, pairs):
    pairs.withColumn("price_score", lit(0.5)).write.parquet(
        f"{tmp_path}/deed_pairs.parquet"
    )
    assert "price_score" in read_table(spark, str(tmp_path), DEED_PAIRS).columns


def test_read_table_returns_latest_snapshot(spark, tmp_path, store_dir):
    for pair_id in (1, 2):
        data_dir = add_rows(
            tmp_path / str(pair_id), DEED_PAIRS, [make_pair(pair_id), make_pair(9, NAN)]
        )
        load_valid_pairs(spark, data_dir, store_dir)
    source = Source(
        format="csv", locations={"deed_pairs": f"{store_dir}/accepted_pairs"}
    )
    assert_rows(read_table(spark, source, DEED_PAIRS).select("pair_id"), [(2,)])


def test_table_location_overrides_base_path(spark, small_tables):
    source = Source(
        "/nowhere", locations={"deed_pairs": f"{small_tables}/deed_pairs.parquet"}
    )
    assert not read_table(spark, source, DEED_PAIRS).isEmpty()

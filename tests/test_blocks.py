"""Tests for block table validation, upserts and candidate pair generation."""

import random
from datetime import date
from hashlib import sha256
from itertools import product

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

from pairgauge.catalog import get_duckdb_sql
from pairgauge.operators import blocking_counts
from pairgauge.operators.block_building import validate_primary_key
from pairgauge.operators.blocking import TILE_SIDE, pair_within_blocks
from pairgauge.operators.blocking_counts import MAX_COUNTED_BLOCKS
from pairgauge.operators.blocks import _totals_in_one_shuffle, find_invalid_rows
from pairgauge.plans.blocks.maintenance import (
    BlockTable,
    build_blocks_job,
    upsert_blocks,
    validate_blocks,
)
from pairgauge.plans.blocks.reports import (
    block_payload_fields,
    block_totals,
    blocking_quality,
)
from pairgauge.sources.reader import Source, read_table
from pairgauge.sources.schemas import BLOCK_MEMBERS, BLOCK_UPDATES, DEEDS
from pairgauge.sources.store import Store
from tests.support import (
    add_rows,
    assert_matches_sql,
    assert_rows,
    day,
    deed,
    make_block_member,
    get_physical_plan,
    update,
)


def test_validation_reports_all_problems_per_key_and_quarantines_rows(
    spark, tmp_path, store_dir
):
    # The malformed payloads are synthetic.
    members = [
        make_block_member("twice", 1, data_json="{}"),
        make_block_member("twice", 1, data_json='{"a": 1} tail'),
        make_block_member("Twice", 1),
        make_block_member("", 1, data_json="[]"),
        make_block_member(None, 1),
        make_block_member(None, 1),
    ]
    problems_df = validate_blocks(
        spark, add_rows(tmp_path, BLOCK_MEMBERS, members), store_dir
    )
    assert_rows(
        problems_df.select("group_id", "problem", "row_count"),
        [
            ("twice", "duplicate_key", 2),
            ("twice", "bad_json", 1),
            ("", "bad_json", 1),
            (None, "null_key", 2),
        ],
    )
    assert (
        Store(spark, store_dir)
        .snapshot_table("quarantined_block_members")
        .read()
        .count()
        == 5
    )


def test_each_payload_is_parsed_only_once(spark, tmp_path):
    members_df = read_table(
        spark,
        add_rows(tmp_path, BLOCK_MEMBERS, [make_block_member("g", 1)]),
        BLOCK_MEMBERS,
    )
    assert get_physical_plan(find_invalid_rows(members_df)).count("parseJson") == 1


def test_payload_fields_are_decoded_and_duplicate_keys_keep_last_value(spark, tmp_path):
    payloads = [
        '{"a": 1, "\\u0061": "1", "b": null}',
        '{"A": [], "b": {"c": 1}}',
        "{}",
        "7",
        None,
    ]
    members = [
        make_block_member("g", 1, None, data_json=payload)
        for payload in [*payloads, '{"b": 1e400}']
    ]
    fields_df = block_payload_fields(spark, add_rows(tmp_path, BLOCK_MEMBERS, members))
    field_types = [
        ("a", "string"),
        ("A", "array"),
        ("b", "null"),
        ("b", "object"),
        ("b", "number"),
    ]
    assert_rows(fields_df, [(None, *field_type, 1, 0.25) for field_type in field_types])


def test_upsert_is_idempotent(spark, tmp_path, store_dir):
    existing_rows = [
        make_block_member("g", 1, created_at=day(3), modified_at=day(5), num_records=9),
        make_block_member("untimed", 1, num_records=1),
        make_block_member("untimed", 1, num_records=2),
    ]
    updates = [
        update(2, 5),
        update(1, 5, num_records=7),
        update(3, 2),
        update(4, 9, None),
    ]
    add_rows(tmp_path, BLOCK_MEMBERS, existing_rows)
    data_dir = add_rows(tmp_path, BLOCK_UPDATES, updates)
    for _ in range(2):
        merged_df = upsert_blocks(spark, data_dir, store_dir)
        assert_rows(
            merged_df.select("group_id", "created_at", "modified_at", "num_records"),
            [("g", day(2), day(5), None), ("untimed", None, None, 2)],
        )
    quarantine = BlockTable(Store(spark, store_dir), "blocks").quarantine
    assert_rows(quarantine.read().select("update_id"), [(4,)])


def test_large_block_generates_all_pairs_across_multiple_partitions(spark):
    rows_per_side = 6 * TILE_SIDE
    members_df = spark.range(2 * rows_per_side).select(
        lit("g").alias("block"),
        col("id").alias("deed_id"),
        expr("id % 2 = 0 AS is_source"),
    )
    pairs_df = pair_within_blocks(members_df, ["block"])
    checksum = F.sum(col("source_deed_id") * col("target_deed_id"))
    partition_stats = (
        pairs_df.groupBy(spark_partition_id()).agg(count("*"), checksum).collect()
    )
    _, sizes, checksums = zip(*partition_stats)
    assert (
        sum(sizes) == rows_per_side * rows_per_side
        and max(sizes) < rows_per_side * rows_per_side / 3
    )
    assert sum(checksums) == sum(range(0, 2 * rows_per_side, 2)) * sum(
        range(1, 2 * rows_per_side, 2)
    )


@pytest.mark.parametrize("most_blocks", [MAX_COUNTED_BLOCKS, MAX_COUNTED_BLOCKS + 3])
def test_candidate_counts_match_brute_force(spark, tmp_path, most_blocks):
    rng = random.Random(most_blocks)
    ids = {"source": range(30), "target": range(30, 60), "other": range(60, 65)}
    apns = {deed_id: rng.choice(["1", " 1", "2", " ", None]) for deed_id in range(65)}
    blocks = {
        n: set(rng.sample("abcdefghijkl", rng.randint(0, most_blocks))) for n in apns
    }
    deeds = [
        deed(n, provider, county_code="c", apn=apns[n])
        for provider in ids
        for n in ids[provider]
    ]
    members = [
        make_block_member(block, deed_id)
        for deed_id in blocks
        for block in sorted(blocks[deed_id])
    ]
    add_rows(tmp_path, DEEDS, deeds)
    data_dir = add_rows(
        tmp_path,
        BLOCK_MEMBERS,
        [*members, *members, make_block_member("a", 99, "unused")],
    )

    parcels = {deed_id: (apn or "").strip() for deed_id, apn in apns.items()}
    pairs = list(product(ids["source"], ids["target"]))
    candidates = {(a, b) for a, b in pairs if blocks[a] & blocks[b]}
    true_matches = {(a, b) for a, b in pairs if parcels[a] == parcels[b] != ""}
    expected_street = (
        "street",
        len(candidates),
        len(true_matches),
        len(candidates & true_matches),
    )
    counts_df = blocking_quality(spark, data_dir).drop("completeness", "quality")
    assert_rows(counts_df, [expected_street, ("unused", 0, len(true_matches), 0)])


def test_large_overlapping_blocks_are_counted_without_enumerating_deed_pairs(
    spark, tmp_path, monkeypatch
):
    def pair_with_size_check(*args):
        pairs_df = pair_within_blocks(*args)
        assert pairs_df.count() < 1000
        return pairs_df

    monkeypatch.setattr(blocking_counts, "pair_within_blocks", pair_with_size_check)
    providers = ["source", "target"]
    deeds = [
        deed(n, providers[n % 2], county_code="c", apn=str(n % 5))
        for n in range(20_000)
    ]
    add_rows(tmp_path, DEEDS, deeds)
    members = [
        make_block_member(block, deed_id)
        for deed_id in range(20_000)
        for block in "abcdefgh"
    ]
    counts_df = blocking_quality(spark, add_rows(tmp_path, BLOCK_MEMBERS, members))
    assert_rows(counts_df, [("street", 10**8, 2 * 10**7, 2 * 10**7, 1.0, 0.2)])


def test_incremental_upsert_writes_only_changed_keys(spark, tmp_path, store_dir):
    add_rows(
        tmp_path,
        BLOCK_MEMBERS,
        [make_block_member("g", deed_id) for deed_id in range(5000)],
    )
    data_dir = add_rows(tmp_path, BLOCK_UPDATES, [update(1, 5)])
    upsert_blocks(spark, data_dir, store_dir)
    add_rows(tmp_path, BLOCK_UPDATES, [update(2, 6, num_records=3)])
    assert upsert_blocks(spark, data_dir, store_dir).count() == 5000
    _, delta_dir = BlockTable(Store(spark, store_dir), "blocks").rows.live_folders()
    assert_rows(
        spark.read.parquet(delta_dir).select("entity_id", "num_records"), [("e1", 3)]
    )
    upsert_blocks(spark, data_dir, store_dir, compact=True)
    source = Source(locations={BLOCK_MEMBERS.name: f"{store_dir}/blocks"})
    assert read_table(spark, source, BLOCK_MEMBERS).count() == 5000


def test_builds_blocks_and_stores_unblocked_deeds_separately(
    spark, tmp_path, store_dir
):
    sale_fields = {"county_code": "c", "sale_date": date(2024, 5, 1)}
    deeds = [
        deed(1, apn="ab-1", address=" 1  elm st", buyer_name="éva x", **sale_fields),
        deed(2, apn=" AB 1", address="2 Elm", entity_id="e1", **sale_fields),
        deed(3, apn="zz", address="3 ELM", buyer_name="bo", county_code="c"),
        deed(4, apn=" - ", address="nowhere ", buyer_name=" ", **sale_fields),
        deed(5, apn="ab1", address="1 elm", county_code=""),
    ]
    data_dir = add_rows(tmp_path, DEEDS, deeds)
    blocks_df = build_blocks_job(
        spark, data_dir, store_dir, batch_time="2024-01-03T12:00:00"
    )
    expected = [
        ("parcel", "c|AB1", "e1", 2, 1, 1),
        ("parcel", "c|ZZ", "e3", 1, 1, 0),
        ("street", "c|ELM", "e1", 3, 2, 1),
        ("street", "c|ELM", "e3", 3, 2, 1),
        ("buyer", "c|éVA|2024", "e1", 1, 1, 0),
    ]
    assert_rows(blocks_df.drop("group_id"), expected)
    store = Store(spark, store_dir)
    stored_df = store.snapshot_table("built_blocks").read()
    assert stored_df.schema.simpleString() == BLOCK_MEMBERS.schema.simpleString()
    assert_rows(
        stored_df.select("created_at", "modified_at").distinct(), [(day(3), day(3))]
    )
    assert_rows(
        store.snapshot_table("unblocked_deeds").read().select("deed_id"), [(4,), (5,)]
    )
    with pytest.raises(ValueError, match="null or repeated"):
        validate_primary_key(stored_df.union(stored_df))


def make_small_blocks() -> list[dict]:
    return [
        make_block_member(f"small {deed_id % 200}", deed_id, num_records=1)
        for deed_id in range(800)
    ]


def test_small_blocks_are_aggregated_in_one_shuffle(spark, tmp_path):
    totals_df = block_totals(
        spark, add_rows(tmp_path, BLOCK_MEMBERS, make_small_blocks())
    )
    assert len(totals_df.collect()) == 200
    assert get_physical_plan(totals_df).count("Exchange") == 1


def test_skewed_block_bypasses_single_shuffle_aggregation(spark, tmp_path, monkeypatch):
    def aggregate_with_skew_check(df):
        assert df.count() == 800 and df.filter("group_id = 'large'").isEmpty()
        return _totals_in_one_shuffle(df)

    monkeypatch.setattr(
        "pairgauge.operators.blocks._totals_in_one_shuffle", aggregate_with_skew_check
    )
    members = [
        *make_small_blocks(),
        *[make_block_member("large", deed_id) for deed_id in range(200)],
    ]
    totals_df = block_totals(spark, add_rows(tmp_path, BLOCK_MEMBERS, members))
    assert_rows(
        totals_df.filter("members > 4").select("group_id", "members"), [("large", 200)]
    )


@pytest.mark.parametrize("more_members", [0, 400])
def test_edge_case_totals_match_duckdb_for_small_and_large_blocks(
    spark, tmp_path, more_members
):
    overrides = [
        {},
        {"data_json": ""},
        {"identity_key": ""},
        {"created_at": day(2)},
        {"modified_at": day(3)},
        {"num_parcels": 0},
        {"num_merged_parcels": -1},
    ]
    edge_cases = [
        make_block_member("g", 1, num_records=2**31 - 1, **columns)
        for columns in overrides
    ]
    edge_cases += [
        make_block_member("G", 1),
        make_block_member("g ", 1),
        make_block_member("g", 1, ""),
        make_block_member("g", 2),
    ]
    edge_cases += [
        make_block_member(None, 1),
        make_block_member("g", 1, None),
        make_block_member("g", 1, entity_id=None, num_records=5),
    ]
    extra_rows = [
        make_block_member("g", deed_id, num_parcels=1)
        for deed_id in range(more_members)
    ]
    data_dir = add_rows(tmp_path, BLOCK_MEMBERS, [])
    assert block_totals(spark, data_dir).collect() == []
    for rows in (edge_cases, [*edge_cases, *extra_rows, *make_small_blocks()]):
        add_rows(tmp_path, BLOCK_MEMBERS, rows)
    assert_matches_sql(
        block_totals(spark, data_dir), get_duckdb_sql(block_totals), data_dir
    )

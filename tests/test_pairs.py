"""Tests for pair loading, selection and training set generation."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from pairgauge.operators.features import TrainTestSplit
from pairgauge.operators.pairs import to_wide_form
from pairgauge.plans.pairs.loading import (
    load_valid_pairs,
    pairs_long_form,
    upsert_rescored_pairs,
)
from pairgauge.plans.pairs.selection import adhoc_pair_sql, first_thousand_pairs
from pairgauge.plans.pairs.training_sets import (
    binary_label_features,
    floor_label_features,
    spec_label_features,
    train_test_split,
)
from pairgauge.sources.reader import SchemaError
from pairgauge.sources.schemas import DEED_PAIRS, LINKAGE_SPECS
from pairgauge.sources.store import Store
from pairgauge.sources.tables import KeyedTable
from pairgauge.spec import DEED_LINKAGE
from tests.support import (
    NAN,
    add_rows,
    assert_rows,
    day,
    collect_by_key,
    make_pair,
    get_physical_plan,
    make_spec_rows,
)

PAIRS = [
    make_pair(1, 0.0, 0.25, 0.5, 0.75, 1, 0),
    make_pair(2, 1.0, None, NAN, 1.5, None, -1),
    make_pair(3, 0.5, 0.0, 0.0, 0.0, 1, 1),
    make_pair(4, -1.0, 0.0, 0.0, 0.0, 1, 1),
    make_pair(5),
]


@pytest.fixture
def data(tmp_path) -> str:
    return add_rows(tmp_path, DEED_PAIRS, PAIRS)


def test_each_pair_is_either_accepted_or_quarantined(spark, data, store_dir):
    invalid_columns = "buyer_lev_ratio_score,seller_lev_ratio_score,date_exact_match"
    assert_rows(
        load_valid_pairs(spark, data, store_dir),
        [
            (1, "accepted", "", 0),
            (2, "quarantined", invalid_columns, 2),
            (3, "accepted", "", 0),
            (4, "quarantined", "apn_lev_ratio_score", 0),
            (5, "accepted", "", 6),
        ],
    )
    store = Store(spark, store_dir)
    accepted = collect_by_key(store.snapshot_table("accepted_pairs").read(), "pair_id")
    assert accepted[1].asDict() == PAIRS[0] | {"county_code": None}
    assert set(
        collect_by_key(store.snapshot_table("quarantined_pairs").read(), "pair_id")
    ) == {2, 4}


def test_upsert_keeps_latest_scores_despite_late_or_duplicate_rows(
    spark, tmp_path, store_dir
):
    def make_row(pair_id, apn_score, scored_day):
        return make_pair(
            pair_id,
            apn_score,
            source_deed_id=7,
            target_deed_id=8,
            scored_at=day(scored_day),
        )

    def upsert(batch_name, *rows):
        result_df = upsert_rescored_pairs(
            spark, add_rows(tmp_path / batch_name, DEED_PAIRS, rows), store_dir
        )
        return result_df.select("pair_id", "apn_lev_ratio_score", "times_scored")

    assert_rows(
        upsert("first", make_row(1, 0.1, 5), make_row(2, None, 5)), [(2, None, 2)]
    )
    assert_rows(
        upsert("late", make_row(3, 0.3, 4), make_row(2, None, 5)), [(2, None, 3)]
    )
    assert_rows(upsert("newer", make_row(0, NAN, 6)), [(0, NAN, 4)])


@pytest.mark.parametrize("commits_before_stop", [0, 1])
def test_times_scored_stays_correct_after_failure_at_any_commit(
    spark, tmp_path, store_dir, monkeypatch, commits_before_stop
):
    def upsert(pair_id: int, deed_id: int):
        row = make_pair(pair_id, source_deed_id=deed_id, target_deed_id=0)
        data_dir = add_rows(tmp_path / str(pair_id), DEED_PAIRS, [row])
        return upsert_rescored_pairs(spark, data_dir, store_dir).select(
            "pair_id", "times_scored"
        )

    allowed_writes = iter([KeyedTable._write] * commits_before_stop)
    upsert(1, deed_id=1)
    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "_write", lambda *args: next(allowed_writes)(*args))
        with pytest.raises(StopIteration):
            upsert(2, deed_id=1)
    assert_rows(
        upsert(3, deed_id=2),
        [(1 + commits_before_stop, 1 + commits_before_stop), (3, 1)],
    )


def test_long_form_pivots_back_to_wide_form(spark, data):
    assert_rows(
        to_wide_form(pairs_long_form(spark, data), DEED_LINKAGE.characteristics),
        [
            (1, 0.0, 0.25, 0.5, 0.75, 1, 0),
            (2, 1.0, None, None, 1.5, None, -1),
            (3, 0.5, 0.0, 0.0, 0.0, 1, 1),
            (4, -1.0, 0.0, 0.0, 0.0, 1, 1),
        ],
    )


@pytest.mark.parametrize(
    ("policy", "incomplete"),
    [
        ("one", [(2, 0.0, [1.0, 1.0, 1.5, 0.0, -1.0])]),
        ("zero", [(2, 0.0, [0.0, 0.0, 1.5, 0.0, -1.0])]),
        ("drop", []),
    ],
)
def test_null_policies(spark, data, policy, incomplete):
    complete = (1, 1.0, [0.25, 0.5, 0.75, 1.0, 0.0])
    assert_rows(binary_label_features(spark, data, policy), [complete, *incomplete])


def test_training_set_scan_uses_predicate_pushdown_and_column_pruning(spark, data):
    plan = get_physical_plan(binary_label_features(spark, data))
    assert "PushedFilters: [In(apn_lev_ratio_score" in plan
    assert "county_code" not in plan and "Exchange" not in plan


def test_floor_label_features_has_binary_labels_and_registers_view(spark, data):
    labels_df = floor_label_features(spark, data).select("pair_id", "label")
    assert_rows(labels_df, [(1, 1), (2, 0), (3, 0), (4, 0), (5, 0)])
    assert spark.table("analysis").count() == len(PAIRS)


def test_new_spec_requires_no_code_changes(spark, tmp_path, data):
    columns = [("date_exact_match", 1, 0), ("buyer_lev_ratio_score", 0, 9)]
    add_rows(tmp_path, LINKAGE_SPECS, make_spec_rows("by_date", columns))
    expected = [
        ("by_date", 1, 0.0, [0.5]),
        ("by_date", 3, 1.0, [0.0]),
        ("by_date", 4, 1.0, [0.0]),
    ]
    assert_rows(spec_label_features(spark, data), expected)


def test_spec_with_unknown_column_raises_schema_error(spark, tmp_path, data):
    columns = [("apn_lev_ratio_score", 0, 1), ("price_score", 0, 1)]
    add_rows(tmp_path, LINKAGE_SPECS, make_spec_rows("by_price", columns))
    with pytest.raises(SchemaError, match="by_price.*price_score"):
        spec_label_features(spark, data)


def test_sql_parameters_are_bound_as_values(spark, data):
    sql = "SELECT pair_id, :note AS note FROM analysis WHERE apn_lev_ratio_score >= :least"
    # Sample SQL injection payload.
    note = "x' OR '1' = '1"
    result_df = adhoc_pair_sql(spark, data, sql, {"least": 0.5, "note": note})
    assert_rows(result_df, [(2, note), (3, note)])


def test_extract_returns_smallest_ids_without_global_sort(spark, tmp_path):
    extract_df = first_thousand_pairs(
        spark, add_rows(tmp_path, DEED_PAIRS, PAIRS[::-1]), rows=2
    )
    assert_rows(
        extract_df.select("pair_id", "position", "label"), [(1, 1, 1), (2, 2, 0)]
    )
    assert "TakeOrderedAndProject" in get_physical_plan(extract_df)


def test_split_ratios_hold_overall_and_per_source_deed(spark, tmp_path):
    rows = [
        make_pair(pair_id, source_deed_id=pair_id % 3 - 1) for pair_id in range(30_000)
    ]
    split_df = train_test_split(spark, add_rows(tmp_path, DEED_PAIRS, rows))
    train_fractions = [
        avg((col(column) == "train").cast("int")) for column in ("split_60", "split_80")
    ]
    for _, count, *actual in (
        split_df.rollup("source_deed_id").agg(F.count("*"), *train_fractions).collect()
    ):
        assert actual == pytest.approx([0.6, 0.8], abs=2.5 / math.sqrt(count))


def test_split_assignment_depends_only_on_deed_pair_key(spark, tmp_path):
    def get_assignments(name, rows):
        split_df = train_test_split(spark, add_rows(tmp_path / name, DEED_PAIRS, rows))
        return set(split_df.drop("pair_id").collect())

    rows = [
        make_pair(pair_id, source_deed_id=pair_id % 50, target_deed_id=1)
        for pair_id in range(200)
    ]
    all_assignments = get_assignments("whole", rows)
    assert len(all_assignments) == 50
    assert get_assignments("part", rows[:170:-1]) < all_assignments


def test_out_of_range_train_share_raises():
    with pytest.raises(ValueError, match="from 0 to 1"):
        TrainTestSplit(train_share=60)

"""Tests for reports on a four-pair dataset, using hand-calculated expected values."""

import math
from datetime import date

import pytest

from pairgauge.catalog import JOBS
from pairgauge.sources import schemas
from pairgauge.spec import ADDRESS, APN, BUYER, DATE_EXACT, DATE_INTERVAL, SELLER
from tests.support import (
    NAN,
    add_rows,
    assert_rows,
    day,
    deed,
    make_block_member,
    make_pair,
    get_physical_plan,
    predictions,
    make_spec_rows,
)

JANUARY = date(2024, 1, 1)
MARCH = date(2024, 3, 1)
ADDRESS_FILTER = f"characteristic = '{ADDRESS.name}'"


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    pairs = [
        make_pair(1, 0.0, 0.0, 0.5, 0.5, 1, 0, county_code="a"),
        make_pair(2, 0.0, NAN, 0.5, 0.5, 0, 0, county_code="a"),
        make_pair(3, 1.0, 0.0, 0.0, 0.0, 0, None, county_code="b", scored_at=day(1, 3)),
        make_pair(
            4, 0.5, 0.6, None, 0.5, 0, 0, county_code="unlisted", scored_at=day(2, 3)
        ),
    ]
    deeds = [
        deed(1, apn="11", county_code="a"),
        deed(2, apn=" ", address="2 Elm", county_code="a"),
        deed(3, apn="33", county_code="a"),
        deed(5, apn="55", county_code="a"),
        deed(-3, "target", address="3 Oak"),
    ]
    members = [make_block_member("g", 1, num_records=2, created_at=day(4))] * 2
    members += [
        make_block_member("g", 1, num_records=3, created_at=day(2)),
        make_block_member("g", 2),
        make_block_member(None, 3),
    ]
    stump = [(1, ADDRESS.name, 0.0, 0), (2, None, None, 1), (3, None, None, 0)]
    forest_columns = schemas.SAVED_FORESTS.schema.names
    counties = [
        {"county_code": code, "state_code": "S", "county_name": code} for code in "abc"
    ]
    prediction_rows = predictions(
        "m", [(1, 1), (1, 0), (0, 1), (None, 1), (2, 0)], first_id=1
    )
    for table, rows in {
        schemas.DEED_PAIRS: pairs,
        schemas.DEEDS: deeds,
        schemas.BLOCK_MEMBERS: members,
        schemas.SAVED_FORESTS: [
            dict(zip(forest_columns, ("stump", 0, *node))) for node in stump
        ],
        schemas.COUNTIES: counties,
        schemas.PAIR_PREDICTIONS: prediction_rows,
        schemas.LINKAGE_SPECS: make_spec_rows(
            "s", [(ADDRESS.name, 0.6, 1), (DATE_EXACT.name, 0, 1)]
        ),
    }.items():
        add_rows(data_dir, table, rows)
    return lambda job_name: JOBS[job_name](spark, str(data_dir))


def test_pairs_with_hits(report):
    result_df = report("pairs_with_hits")
    pair_1_hits = ",".join([APN.name, ADDRESS.name, DATE_INTERVAL.name])
    pair_3_hits = ",".join([ADDRESS.name, BUYER.name, SELLER.name])
    assert_rows(
        result_df,
        [
            (1, 1, -1, 3, pair_1_hits),
            (2, 2, -2, 1, APN.name),
            (3, 3, -3, 3, pair_3_hits),
        ],
    )
    assert "PushedFilters: [Or(" in get_physical_plan(result_df)


def test_null_policy_effects(report):
    result_df = (
        report("null_policy_effects")
        .filter(f"feature = '{ADDRESS.name}'")
        .drop("feature")
    )
    expected = [
        ("zero", 1.0, 2, 1, 0.0, 2),
        ("one", 1.0, 2, 1, 0.5, 1),
        ("drop", 1.0, 1, 0, 0.0, 1),
        ("zero", 0.0, 1, 0, 0.0, 1),
        ("one", 0.0, 1, 0, 0.0, 1),
    ]
    assert_rows(result_df, expected)


def test_agreement_patterns(report):
    expected = [
        ("10010", 1, 1, 0, 1.0),
        ("?0000", 1, 1, 0, 1.0),
        ("1110?", 1, 0, 1, 0.0),
        ("0?000", 1, 0, 0, None),
    ]
    assert_rows(report("agreement_patterns"), expected)


def test_spec_profiles(report):
    expected = [
        ("s", 0, ADDRESS.name, 0.6, 3, 0.0, 0.6, 0.2, math.sqrt(0.12), 1),
        ("s", 1, DATE_EXACT.name, 0.0, 3, 0.0, 0.0, 0.0, 0.0, 3),
    ]
    assert_rows(report("spec_profiles"), expected)


def test_county_score_profile(report):
    expected = [
        ("county", "S", "a", 2, 1, 0.0, 0.0, 0.0, None, 1),
        ("county", "S", "b", 1, 1, 0.0, 0.0, 0.0, None, 1),
        ("county", "unknown", "unknown", 1, 1, 0.6, 0.6, 0.6, None, 0),
        ("state", "S", "all", 3, 2, 0.0, 0.0, 0.0, 0.0, 2),
        ("state", "unknown", "all", 1, 1, 0.6, 0.6, 0.6, None, 0),
        ("total", "all", "all", 4, 3, 0.0, 0.6, 0.2, math.sqrt(0.12), 2),
    ]
    assert_rows(
        report("county_score_profile").filter(ADDRESS_FILTER).drop("characteristic"),
        expected,
    )


def test_monthly_hit_drift(report):
    result_df = (
        report("monthly_hit_drift").filter(ADDRESS_FILTER).drop("characteristic")
    )
    assert_rows(
        result_df, [(JANUARY, 1, 1, 1.0, 0.5, None), (MARCH, 2, 1, 0.5, 0.0, 1.0)]
    )


def test_evaluate_saved_forests(report):
    expected = [("stump", JANUARY, 0, 0, 1, 1, 0.5), ("stump", MARCH, 0, 1, 0, 0, 0.0)]
    assert_rows(report("evaluate_saved_forests"), expected)


def test_county_model_errors(report):
    expected = [
        ("m", "a", 2, 1, 0, 1, 0.5, 0.75),
        ("m", "b", 1, 1, 1, 0, 1.0, 0.75),
        ("m", None, 1, 1, 0, 0, 1.0, 0.75),
    ]
    assert_rows(report("county_model_errors"), expected)


def test_hit_rule_baselines(report):
    expected = [
        (ADDRESS.name, 1, 1, 1, 0, 1 / 3, 0.5, 0.5, 0.5),
        (BUYER.name, 0, 1, 2, 0, 0.0, 0.0, 0.0, 0.0),
        (SELLER.name, 0, 1, 2, 0, 0.0, 0.0, 0.0, 0.0),
        (DATE_INTERVAL.name, 1, 0, 1, 1, 2 / 3, 1.0, 0.5, 2 / 3),
        (DATE_EXACT.name, 0, 0, 2, 1, 1 / 3, 0.0, 0.0, 0.0),
    ]
    assert_rows(report("hit_rule_baselines"), expected)


def test_block_totals(report):
    assert_rows(report("block_totals"), [("street", "g", 2, 5, 0, 0, day(2), None)])


def test_linkage_coverage(report):
    expected = [("a", "source", 4, 3, 2, 1, 1 / 3), (None, "target", 1, 0, 0, 0, None)]
    assert_rows(report("linkage_coverage"), expected)


def test_label_conflicts(report):
    expected = [
        (2, "doubtful_match", 0, " ", None, "2 Elm", None),
        (3, "doubtful_non_match", 3, "33", None, None, "3 Oak"),
    ]
    assert_rows(report("label_conflicts"), expected)


def test_json_parsing_leaves_session_config_unchanged(spark, report):
    report("validate_blocks").collect()
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys", None) is None

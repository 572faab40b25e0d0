"""Tests for candidate generation, the crosswalk, linked deed groups and the manual review queue."""

import random
import re
from collections import defaultdict
from datetime import date

import pytest

from pairgauge.operators import near_parcels
from pairgauge.operators.components import connected_components
from pairgauge.plans.links.audit import (
    links_against_verdicts,
    near_parcel_pairs,
    uncertain_pair_queue,
)
from pairgauge.plans.links.linking import (
    linked_deed_groups,
    merge_linked_deeds,
    one_to_one_links,
    score_new_candidates,
)
from pairgauge.plans.pairs.loading import repair_pair_scores
from pairgauge.plans.pairs.training_sets import floor_label_features
from pairgauge.sources import schemas
from pairgauge.sources.reader import Source
from pairgauge.sources.schemas import BLOCK_MEMBERS, DEED_PAIRS, DEEDS, SAVED_FORESTS
from pairgauge.sources.scratch import materialize
from pairgauge.sources.small import create_small_df
from pairgauge.sources.store import Store
from pairgauge.spec import ADDRESS, APN, BUYER, DATE_EXACT, DEED_LINKAGE
from tests.support import (
    NAN,
    add_rows,
    assert_rows,
    day,
    deed,
    collect_by_key,
    make_block_member,
    make_pair,
    get_physical_plan,
    predictions,
)


def link(pair_id: int, source: int, target: int, *values: float, **columns) -> dict:
    return make_pair(
        pair_id, *values, source_deed_id=source, target_deed_id=target, **columns
    )


@pytest.fixture
def forest(tmp_path) -> str:
    """Save three trees that predict a match for address scores up to 0.2, 0.4 and 0.6."""
    nodes = [
        ("compact", tree_no, *node)
        for tree_no, threshold in enumerate([0.2, 0.4, 0.6])
        for node in [
            (1, ADDRESS.name, threshold, 0),
            (2, None, None, 1),
            (3, None, None, 0),
        ]
    ]
    add_rows(
        tmp_path,
        SAVED_FORESTS,
        [dict(zip(SAVED_FORESTS.schema.names, n)) for n in nodes],
    )
    return "compact"


def test_new_candidates_are_scored_once_and_stored_for_downstream_jobs(
    spark, tmp_path, store_dir
):
    source = {"apn": " ab-1 ", "address": "é😀ab", "buyer_name": "", "seller_name": " "}
    target = {"apn": "AB-1", "address": "É😀AB", "buyer_name": "x", "seller_name": ""}
    deeds = [
        deed(1, sale_date=date(2024, 1, 1), **source),
        deed(2, "target", sale_date=date(2024, 1, 31), **target),
        deed(3, "target"),
        deed(4, "target"),
    ]
    add_rows(tmp_path, DEEDS, deeds)
    add_rows(tmp_path, DEED_PAIRS, [link(10, 1, 3)])
    members = [
        make_block_member(block, deed_id) for block in "gh" for deed_id in (1, 2, 3)
    ]
    data_dir = add_rows(
        tmp_path, BLOCK_MEMBERS, [*members, make_block_member("g", 4, "buyer")]
    )
    first_pair = (1, 2, 0.0, 0.25, 1.0, None, 1, 0)
    assert_rows(score_new_candidates(spark, data_dir, store_dir), [first_pair])

    add_rows(tmp_path, BLOCK_MEMBERS, [make_block_member("g", 4)])
    assert_rows(
        score_new_candidates(spark, data_dir, store_dir),
        [first_pair, (1, 4, *[None] * 6)],
    )
    stored = collect_by_key(floor_label_features(spark, store_dir), "pair_id")
    assert len(stored) == 2 and max(stored) < 0


def test_one_to_one_links_do_not_fall_back_to_second_best_pair(
    spark, tmp_path, forest, store_dir
):
    pairs = [
        link(1, 1, 10, 0.5, 0.1),
        link(2, 2, 10, 0.5, 0.1),
        link(3, 2, 11, 0.5, 0.3),
        link(4, 3, 12, 0.5, 0.3),
    ]
    data_dir = add_rows(tmp_path, DEED_PAIRS, pairs)
    assert_rows(
        one_to_one_links(spark, data_dir, store_dir, forest),
        [(1, 10, 1, 3), (3, 12, 4, 2)],
    )

    add_rows(tmp_path, DEED_PAIRS, [link(5, 1, 10, 0.5, 0.9, scored_at=day(2))])
    one_to_one_links(spark, data_dir, store_dir, forest)
    crosswalk_df = Store(spark, store_dir).snapshot_table("crosswalk").read()
    assert_rows(crosswalk_df, [(2, 10, 2, 3), (3, 12, 4, 2)])


def test_connected_components_handles_long_chain_and_star_graphs(spark):
    nodes = random.Random(2).sample(range(-1000, 1000), 900)
    chain = nodes[:600]
    star = nodes[600:898]
    pair = nodes[898:]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], leaf) for leaf in star],
        pair,
        pair[::-1],
    ]
    schema = schemas.nullable_struct(a=schemas.LONG, b=schemas.LONG)
    edges_df = create_small_df(spark, [{"a": a, "b": b} for a, b in edges], schema)
    components = defaultdict(set)
    for node, component in connected_components(edges_df).collect():
        components[component].add(node)
    assert sorted(components.values(), key=len) == [set(pair), set(star), set(chain)]


def test_unknown_deed_does_not_connect_groups(spark, tmp_path):
    add_rows(tmp_path, DEEDS, [deed(1, apn=" "), deed(2, apn="7")])
    links = [link(1, 1, 99, 0.0), link(2, 2, 99, 0.0), link(3, 1, 2, 0.5, 0.5)]
    groups_df = linked_deed_groups(spark, add_rows(tmp_path, DEED_PAIRS, links))
    assert_rows(groups_df, [(1, 1, 1, 0), (2, 2, 1, 1)])


def test_review_queue_contains_most_uncertain_unlabelled_pairs(spark, tmp_path, forest):
    scores = [(0.5, 0.9), (None, 0.5), (0.5, 0.3), (0.0, 0.3), (0.5, 0.3), (0.5, 0.1)]
    add_rows(
        tmp_path,
        DEED_PAIRS,
        [
            make_pair(pair_id, *pair_scores)
            for pair_id, pair_scores in enumerate(scores)
        ],
    )
    verdicts = predictions("a", [(1, 1)], first_id=2) + predictions(
        "a", [(None, 1)], first_id=4
    )
    data_dir = add_rows(tmp_path, schemas.PAIR_PREDICTIONS, verdicts)
    queue_df = uncertain_pair_queue(spark, data_dir, forest, per_county=3)
    assert_rows(
        queue_df.select("rank", "pair_id", "match_votes"),
        [(1, 1, 1), (2, 4, 2), (3, 0, 0)],
    )
    assert "row_number(), 3, Partial" in get_physical_plan(queue_df)


def test_review_queue_uses_latest_scores_per_deed_pair(spark, tmp_path, forest):
    rescored = {"scored_at": day(2)}
    pairs = [link(1, 1, 1, 0.5, 0.3), link(2, 1, 1, 0.5, 0.9, **rescored)]
    pairs += [link(3, 2, 2, 0.5, 0.3), link(4, 2, 2, 0.5, 0.3, **rescored)]
    pairs += [link(5, 3, 3, 1.0, 0.3), link(6, 3, 3, 0.5, 0.3, **rescored)]
    add_rows(tmp_path, DEED_PAIRS, pairs)
    data_dir = add_rows(
        tmp_path, schemas.PAIR_PREDICTIONS, predictions("a", [(0, 1)], first_id=3)
    )
    assert_rows(
        uncertain_pair_queue(spark, data_dir, forest).select("rank", "pair_id"),
        [(1, 2)],
    )


def test_new_candidates_get_unused_ids_and_exclude_pairs_added_to_input(
    spark, tmp_path, store_dir
):
    add_rows(
        tmp_path, DEEDS, [deed(1), *(deed(deed_id, "target") for deed_id in (2, 3, 4))]
    )
    add_rows(tmp_path, DEED_PAIRS, [link(-1, 1, 2)])
    data_dir = add_rows(
        tmp_path,
        BLOCK_MEMBERS,
        [make_block_member("g", deed_id) for deed_id in (1, 2, 3, 4)],
    )
    assert score_new_candidates(spark, data_dir, store_dir).count() == 2
    assert max(collect_by_key(floor_label_features(spark, store_dir), "pair_id")) < -1
    add_rows(tmp_path, DEED_PAIRS, [link(8, 1, 3)])
    assert_rows(
        score_new_candidates(spark, data_dir, store_dir).select("target_deed_id"),
        [(4,)],
    )


def test_repair_reports_and_fixes_incorrect_scores(spark, tmp_path, store_dir):
    sale_fields = {"sale_date": date(2024, 1, 1)}
    deeds = [
        deed(1, apn="a1", address="é1", **sale_fields),
        deed(2, apn=" A1", address="e1", **sale_fields),
    ]
    add_rows(tmp_path, DEEDS, deeds)
    pairs = [link(1, 1, 2, 0.5, NAN, 0.2, None, 1, 0)]
    pairs += [link(2, 2, 1, 0, 0.5 + 1e-12, None, None, 1, 1)]
    data_dir = add_rows(tmp_path, DEED_PAIRS, [*pairs, link(3, 1, 99, 0.0)])
    expected = [
        (1, APN.name, "wrong", 0.5, 0.0, True),
        (1, ADDRESS.name, "missing", None, 0.5, False),
        (1, BUYER.name, "unfounded", 0.2, None, False),
        (1, DATE_EXACT.name, "wrong", 0.0, 1.0, False),
    ]
    assert_rows(repair_pair_scores(spark, data_dir, store_dir), expected)
    orphans_df = Store(spark, store_dir).snapshot_table("pairs_without_deeds").read()
    assert_rows(orphans_df.select("pair_id"), [(3,)])
    repaired_source = Source(
        data_dir, locations={"deed_pairs": f"{store_dir}/repaired_pairs"}
    )
    assert repair_pair_scores(spark, repaired_source).isEmpty()
    assert floor_label_features(spark, repaired_source).count() == 2


def test_merge_prefers_most_frequent_then_latest_then_smallest_value(spark, tmp_path):
    deeds = [
        deed(1, apn="x", address="b", buyer_name="old", sale_date=date(2024, 2, 1)),
        deed(2, apn=" X ", address="a", seller_name=" ", sale_date=date(2024, 1, 1)),
        deed(3, apn="y", buyer_name="young", loaded_at=day(2)),
        deed(4),
    ]
    add_rows(tmp_path, DEEDS, deeds)
    parcel_match = (0, 1, 1, 1, 1)
    name_match = (1, 0, 0, 1, 1)
    date_mismatch = (0, 0, 0, 0, 0)
    pairs = [
        link(1, 1, 2, *parcel_match),
        link(2, 3, 2, *name_match),
        link(3, 3, 4, *parcel_match),
    ]
    pairs += [
        link(4, 3, 4, *date_mismatch),
        link(5, 4, 9, *parcel_match),
        link(6, 1, 9, *parcel_match),
    ]
    expected = [
        (1, [1, 2, 3], None, "X", "A", "YOUNG", None, date(2024, 1, 1), 3),
        (4, [4], *[None] * 6, 0),
    ]
    assert_rows(
        merge_linked_deeds(spark, add_rows(tmp_path, DEED_PAIRS, pairs)), expected
    )


def test_link_methods_are_evaluated_against_latest_verdict_across_pair_ids(
    spark, tmp_path
):
    pairs = [
        link(0, 1, 2, 0.0),
        link(1, 1, 2, 1.0),
        link(2, 3, 2, 1.0, 0.0),
        link(3, 1, 4, 1.0),
    ]
    add_rows(tmp_path, DEED_PAIRS, [*pairs, link(4, 5, 6, 1.0), link(5, 3, 4, 0.0)])
    verdicts = predictions("a", [(0, 0), (1, 0), (0, 0), (1, 0), (0, 0), (2, 0)])
    data_dir = add_rows(tmp_path, schemas.PAIR_PREDICTIONS, verdicts)
    expected = [
        ("parcel_number", 1, 0, 1, 2, 1.0, 0.5),
        ("link", 1, 1, 1, 1, 0.5, 0.5),
        ("group", 2, 1, 0, 1, 2 / 3, 1.0),
    ]
    assert_rows(links_against_verdicts(spark, data_dir), expected)


def test_near_parcel_pairs_match_brute_force_comparison(
    spark, tmp_path, without_broadcast
):
    def generate_single_edits(text: str) -> set[str]:
        splits = [
            (text[:i], text[i + num_deleted :])
            for i in range(len(text) + 1)
            for num_deleted in (0, 1)
        ]
        return {
            prefix + char + suffix
            for prefix, suffix in splits
            for char in ("", "A", "1", "😀")
        }

    rng = random.Random(3)
    apns = ["".join(rng.choices("aA1😀 -", k=rng.randint(0, 6))) for _ in range(160)]
    counties = [rng.choice(["c", "d", None]) for _ in apns]
    sides = ["source", "target"]
    deeds = [
        deed(n, sides[n % 2], apn=apns[n], county_code=counties[n]) for n in range(160)
    ]
    normalized_apns = [apn.upper().replace(" ", "").replace("-", "") for apn in apns]
    near_pairs = [
        (a, b, counties[a], int(normalized_apns[a] != normalized_apns[b]))
        for a in range(0, 160, 2)
        for b in range(1, 160, 2)
        if counties[a]
        and counties[a] == counties[b]
        and normalized_apns[a]
        and normalized_apns[b]
        if normalized_apns[b] in generate_single_edits(normalized_apns[a])
    ]
    add_rows(tmp_path, DEEDS, deeds)
    pairs = [
        link(1, *near_pairs[0][:2], 0.0),
        link(2, *near_pairs[0][:2], 0.5),
        link(3, *near_pairs[1][:2], None),
    ]
    statuses = ["matched", "unmatched", *["unpaired"] * len(near_pairs)]
    result_df = near_parcel_pairs(spark, add_rows(tmp_path, DEED_PAIRS, pairs))
    assert_rows(
        result_df, [(*pair, status) for pair, status in zip(near_pairs, statuses)]
    )


def test_near_parcel_matching_shuffles_about_one_row_per_character(
    spark, without_broadcast, monkeypatch, capsys
):
    def explain_and_materialize(df):
        df.collect()
        df.explain("formatted")
        return materialize(df)

    monkeypatch.setattr(near_parcels, "materialize", explain_and_materialize)
    # Synthetic nine-digit parcel numbers; any two differ in at least three digits.
    apns = [f"{number:03}" * 3 for number in range(500)]
    sides = ["source", "target"]
    deeds = [
        deed(n, sides[n % 2], apn=apns[n // 2], county_code="c") for n in range(1000)
    ]
    result_df = near_parcels.match_deeds_by_near_parcel(
        create_small_df(spark, deeds, DEEDS.schema), DEED_LINKAGE
    )
    assert_rows(result_df, [(n, n + 1, "c", 0) for n in range(0, 1000, 2)])
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert len(apns) < sum(map(float, shuffle_row_counts)) <= 12 * len(apns)

"""Tests for forests stored as node tables, using row-by-row tree traversal as the reference."""

import math
import random
from collections import Counter

import pytest

from pairgauge.operators.grid import Grid
from pairgauge.operators.leaves import count_rows_per_leaf
from pairgauge.operators.voting import MAX_TABLE_CELLS, Node, VotingForest
from pairgauge.plans.models.saved import score_with_saved_forest
from pairgauge.sources.schemas import DEED_PAIRS, DOUBLE, SAVED_FORESTS, nullable_struct
from pairgauge.sources.scratch import materialize
from pairgauge.sources.small import create_small_df
from pairgauge.sources.store import Store
from tests.support import (
    FEATURES,
    add_rows,
    assert_rows,
    find_leaf,
    make_pair,
    get_physical_plan,
)

FEW_THRESHOLDS = [0.0, 0.25, 0.5, None, math.inf, -math.inf]
MANY_THRESHOLDS = [step / 64 for step in range(64)] + [None]
VALUES = [
    0.0,
    -0.0,
    0.25,
    math.nextafter(0.25, 1),
    0.5,
    0.7,
    1.0,
    -1.0,
    math.inf,
    -math.inf,
]


def random_forest(thresholds: list, size: int) -> VotingForest:
    rng = random.Random(size)

    def build_subtree(node_no: int) -> dict[int, Node]:
        if node_no >= 16 or rng.random() < 0.15:
            return {node_no: Node(node_class=float(rng.random() < 0.5))}
        split = Node(rng.choice(FEATURES), rng.choice(thresholds))
        return (
            {node_no: split}
            | build_subtree(2 * node_no)
            | build_subtree(2 * node_no + 1)
        )

    return VotingForest(
        FEATURES, {tree_no: build_subtree(1) for tree_no in range(size)}
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(5)
    rows = [
        {name: rng.choice(VALUES) for name in FEATURES} | {"label": float(i % 2)}
        for i in range(400)
    ]
    return materialize(
        create_small_df(
            spark, rows * 2, nullable_struct(**dict.fromkeys(rows[0], DOUBLE))
        )
    )


@pytest.mark.parametrize(
    ("thresholds", "is_tabulated"), [(FEW_THRESHOLDS, True), (MANY_THRESHOLDS, False)]
)
def test_votes_match_reference_traversal(labelled, thresholds, is_tabulated):
    forest = random_forest(thresholds, size=24)
    assert (
        Grid.of_splits(FEATURES, forest.splits).size <= MAX_TABLE_CELLS
    ) == is_tabulated
    votes_df = forest.with_votes(labelled)
    for row in votes_df.collect():
        leaves = [tree[find_leaf(tree, row)] for tree in forest.trees.values()]
        assert row.match_votes == sum(leaf.node_class for leaf in leaves)
    assert "Exchange" not in get_physical_plan(votes_df)


def test_leaf_counts_match_reference_traversal(labelled):
    forests = {
        "few": random_forest(FEW_THRESHOLDS, 9),
        "many": random_forest(MANY_THRESHOLDS, 30),
    }
    rows, expected = labelled.collect(), []
    for name, forest in forests.items():
        for tree_no, tree in forest.trees.items():
            row_counts = Counter(find_leaf(tree, row) for row in rows)
            match_counts = Counter(
                find_leaf(tree, row) for row in rows if row.label == 1
            )
            leaves = [node_no for node_no, node in tree.items() if node.is_leaf]
            expected += [
                (name, tree_no, leaf, row_counts[leaf], match_counts[leaf])
                for leaf in leaves
            ]
    assert_rows(
        count_rows_per_leaf(labelled, forests, FEATURES).drop("depth", "node_class"),
        expected,
    )


def saved(data_dir, *nodes) -> str:
    add_rows(data_dir, DEED_PAIRS, [make_pair(1, 0.5, 0.0), make_pair(2, 0.5, None)])
    rows = [
        dict(zip(SAVED_FORESTS.schema.names, ("production", *node))) for node in nodes
    ]
    return add_rows(data_dir, SAVED_FORESTS, rows)


def test_tied_vote_predicts_non_match_and_scores_are_stored(spark, tmp_path, store_dir):
    stump = [(0, 1, FEATURES[0], 0.0, 0), (0, 2, None, None, 1), (0, 3, None, None, 0)]
    data_dir = saved(tmp_path, *stump, (1, 1, None, None, 1))
    expected = [(1, 2, 1.0, 1.0), (2, 1, 0.5, 0.0)]
    assert_rows(score_with_saved_forest(spark, data_dir, store_dir), expected)
    assert_rows(Store(spark, store_dir).snapshot_table("scored_pairs").read(), expected)


def test_scoring_rejects_invalid_or_missing_forest(spark, tmp_path):
    data_dir = saved(tmp_path, (0, 1, "price_score", 0.5, 0), (0, 2, None, None, 1))
    with pytest.raises(
        ValueError, match="unknown feature price_score; node 1 lacks a child"
    ):
        score_with_saved_forest(spark, data_dir)
    with pytest.raises(ValueError, match="no saved forest named other"):
        score_with_saved_forest(spark, data_dir, forest_name="other")

"""Majority-vote inference for random forests.

Traversal starts at node 1 and moves from node n to 2n if the feature is at most the threshold,
otherwise to 2n + 1, until it reaches a leaf. Only the model is collected to the driver; the data
stays distributed.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, array, col, expr, lit

from pairgauge.functions.literals import array_literal
from pairgauge.functions.log_text import FOREST_HEADER
from pairgauge.operators.grid import Grid, SplitCondition
from pairgauge.sources.schemas import SAVED_FORESTS
from pairgauge.sources.small import collect_small, create_small_df

MAX_NODES = 1_000_000
MAX_TABLE_CELLS = 1 << 19


class Node(NamedTuple):
    """A split node, or a leaf that predicts ``node_class`` if ``feature`` is None."""

    feature: str | None = None
    threshold: float | None = None
    node_class: float | None = None

    @property
    def is_leaf(self) -> bool:
        return self.feature is None


# A tree's nodes, keyed by node ID.
Tree = Mapping[int, Node]


@dataclass(frozen=True)
class VotingForest:
    """A forest's feature names and its trees, keyed by tree ID."""

    features: Sequence[str]
    trees: Mapping[int, Tree]

    @property
    def splits(self) -> set[SplitCondition]:
        """The distinct (feature, threshold) split conditions across all trees."""
        nodes = [node for tree in self.trees.values() for node in tree.values()]
        return {(node.feature, node.threshold) for node in nodes if not node.is_leaf}

    @property
    def node_count(self) -> int:
        return sum(map(len, self.trees.values()))

    @property
    def listing(self) -> str:
        """The trees formatted as indented rules for the run log."""
        lines = [FOREST_HEADER]
        for tree_id, tree in sorted(self.trees.items()):
            lines += [f"  Tree {tree_id}:", *_format_tree_rules(tree)]
        return "\n".join(lines)

    def pruned(self, num_trees: int, max_depth: int) -> "VotingForest":
        """Return a forest of the first ``num_trees`` trees, with nodes at ``max_depth`` as leaves."""
        trees = {
            tree_id: {
                node_id: (
                    Node(node_class=node.node_class) if node_id >> max_depth else node
                )
                for node_id, node in tree.items()
                if node_id >> max_depth <= 1
            }
            for tree_id, tree in sorted(self.trees.items())[:num_trees]
        }
        return VotingForest(self.features, trees)

    def node_table(self, spark: SparkSession, name: str) -> DataFrame:
        """Return the nodes as a DataFrame with the ``saved_forests`` schema."""
        rows = [
            {
                "forest_name": name,
                "tree_no": tree_id,
                "node_no": node_id,
                **node._asdict(),
            }
            for tree_id, tree in self.trees.items()
            for node_id, node in tree.items()
        ]
        return create_small_df(spark, rows, SAVED_FORESTS.schema)

    def with_votes(self, df: DataFrame) -> DataFrame:
        """Add ``match_votes``, the number of trees predicting a match. Features must be imputed.

        Votes are precomputed for every grid cell, so each row needs one lookup instead of a
        traversal of every tree. If the grid is too large, the forest is compiled to nested
        conditionals instead. Both approaches avoid a shuffle and support streaming.
        """
        grid = Grid.of_splits(self.features, self.splits)
        if grid.size > MAX_TABLE_CELLS:
            # Whole-stage codegen would inline the forest into a method too large for the JVM to compile.
            # Adding a higher-order function disables it, so each tree gets its own methods.
            codegen_barrier = aggregate(
                array(self.features[0]), lit(0), lambda acc, _: acc
            )
            votes = expr(_sum_sql([_vote_sql(tree) for tree in self.trees.values()]))
            return df.withColumn("match_votes", codegen_barrier + votes)
        vote_table = np.zeros(grid.shape, dtype=np.int32)
        for tree in self.trees.values():
            for box in _match_boxes(tree, grid):
                vote_table[box] += 1
        votes = array_literal(vote_table.ravel().tolist(), "int")[grid.cell_number()]
        return grid.locate(df).withColumn("match_votes", votes).drop(*grid.bin_columns)

    def is_majority(self) -> Column:
        """Return whether ``match_votes`` is a strict majority; a tie is a non-match."""
        return col("match_votes") * 2 > len(self.trees)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``match_votes``, the vote fraction as ``probability``, and the majority ``prediction``."""
        return self.with_votes(df).withColumns(
            {
                "probability": col("match_votes") / len(self.trees),
                "prediction": self.is_majority().cast("double"),
            }
        )


def _match_boxes(tree: Tree, grid: Grid) -> Iterator[tuple[slice, ...]]:
    """Yield the grid slices covered by each leaf that predicts a match."""
    stack = [(1, [slice(0, num_bins) for num_bins in grid.shape])]
    while stack:
        node_id, box = stack.pop()
        node = tree[node_id]
        if not node.is_leaf:
            axis = grid.features.index(node.feature)
            first_right_bin = grid.bins_up_to(node.feature, node.threshold)
            left, right = list(box), list(box)
            left[axis] = slice(box[axis].start, min(box[axis].stop, first_right_bin))
            right[axis] = slice(max(box[axis].start, first_right_bin), box[axis].stop)
            stack += [(2 * node_id, left), (2 * node_id + 1, right)]
        elif node.node_class == 1:
            yield tuple(box)


def _vote_sql(tree: Tree, node_id: int = 1) -> str:
    """Compile a tree to nested SQL conditionals. SQL text needs one JVM call instead of hundreds."""
    node = tree[node_id]
    if node.is_leaf:
        return "1" if node.node_class == 1 else "0"
    column = node.feature.replace("`", "``")
    left = _vote_sql(tree, 2 * node_id)
    right = _vote_sql(tree, 2 * node_id + 1)
    threshold = "null" if node.threshold is None else f"double('{node.threshold}')"
    return f"if(`{column}` <= {threshold}, {left}, {right})"


def _sum_sql(terms: Sequence[str]) -> str:
    """Build a balanced SQL sum to keep the expression tree shallow."""
    mid = len(terms) // 2
    return f"({_sum_sql(terms[:mid])} + {_sum_sql(terms[mid:])})" if mid else terms[0]


def _format_tree_rules(tree: Tree, node_id: int = 1) -> Iterator[str]:
    node = tree[node_id]
    indent = " " * (3 + node_id.bit_length())
    if node.is_leaf:
        yield f"{indent}Predict: {node.node_class}"
    else:
        yield f"{indent}If ({node.feature} <= {node.threshold})"
        yield from _format_tree_rules(tree, 2 * node_id)
        yield f"{indent}Else ({node.feature} > {node.threshold})"
        yield from _format_tree_rules(tree, 2 * node_id + 1)


def _find_tree_errors(tree: Tree, features: Sequence[str]) -> Iterator[str]:
    if 1 not in tree:
        yield "it has no root"
    for node_id, node in tree.items():
        if node.is_leaf:
            continue
        if node.feature not in features:
            yield f"node {node_id} uses the unknown feature {node.feature}"
        if 2 * node_id not in tree or 2 * node_id + 1 not in tree:
            yield f"node {node_id} lacks a child"


def load_forests(nodes: DataFrame, features: Sequence[str]) -> dict[str, VotingForest]:
    """Load all forests in a node table, keyed by name. Raise ValueError for a malformed tree."""
    trees_by_forest = defaultdict(lambda: defaultdict(dict))
    for row in collect_small(nodes, MAX_NODES, "forest nodes"):
        node = Node(row.feature, row.threshold, row.node_class)
        trees_by_forest[row.forest_name][row.tree_no][row.node_no] = node
    for name, trees in trees_by_forest.items():
        for tree_id, tree in trees.items():
            if errors := "; ".join(_find_tree_errors(tree, features)):
                raise ValueError(
                    f"Tree {tree_id} of forest {name} is broken: {errors}."
                )
    return {
        name: VotingForest(features, dict(trees_by_forest[name]))
        for name in sorted(trees_by_forest)
    }


def load_forest(nodes: DataFrame, name: str, features: Sequence[str]) -> VotingForest:
    """Load the named forest from a node table."""
    forests = load_forests(nodes.filter(col("forest_name") == name), features)
    if not forests:
        raise ValueError(f"There is no saved forest named {name}.")
    return forests[name]

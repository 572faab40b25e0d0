"""Random forest training on pre-aggregated counts, with per-row cost independent of forest size.

Trees cannot distinguish rows in the same bins, so rows are aggregated into grid cells once. Trees
are then grown level by level: tasks draw each tree's bootstrap sample from chunks of cells, and
Spark merges the histograms and selects each node's best split. Binning, feature subsets, gains,
stopping criteria, pruning of redundant splits and importances follow Spark ML's random forest.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    lit,
    log2,
    max_by,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from pairgauge.functions.literals import alias_columns, build_struct
from pairgauge.functions.scores import finite
from pairgauge.operators.bootstrap import HISTOGRAM_COLUMNS, make_rng, make_histogram_fn
from pairgauge.operators.features import deterministic_rand
from pairgauge.operators.grid import Grid
from pairgauge.operators.voting import MAX_NODES, Node, Tree
from pairgauge.sources.schemas import LONG, nullable_struct
from pairgauge.sources.scratch import materialize
from pairgauge.sources.small import collect_small

CELLS_PER_CHUNK = 16_384
# Target sample size for computing bin edges. As in Spark ML, max_bins squared is used if larger.
BINNING_SAMPLE_ROWS = 10_000

# A class's contribution to a node's impurity, given its proportion p of the node's rows.
IMPURITIES = {
    "gini": lambda p: p * (1 - p),
    "entropy": lambda p: when(p > 0, -p * log2(p)).otherwise(0.0),
}

# A tree's best splits (rows from ``_find_best_splits``), keyed by node number.
Splits = Mapping[int, Row]


def get_feature_subset_size(strategy: str, features: int, num_trees: int) -> int:
    """Return the number of candidate features per node for a Spark ML feature subset strategy."""
    sizes = {
        "auto": features if num_trees == 1 else math.sqrt(features),
        "all": features,
        "sqrt": math.sqrt(features),
        "log2": max(1, math.log2(features)),
        "onethird": features / 3,
    }
    if strategy.lower() in sizes:
        return math.ceil(sizes[strategy.lower()])
    size = (
        min(int(strategy), features)
        if strategy.isdigit()
        else float(strategy) * features
    )
    if not 0 < size <= features:
        raise ValueError(f"{strategy} is no number or share of features.")
    return math.ceil(size)


def _compute_bin_edges(counts: Mapping[float, int], max_bins: int) -> list[float]:
    """Return edges for approximately equal-frequency bins, at midpoints between adjacent values."""
    stride = sum(counts.values()) / max_bins
    cumulative_count = 0
    edges = []
    for lower, upper in pairwise(sorted(counts)):
        cumulative_count += counts[lower]
        if len(counts) <= max_bins or cumulative_count + counts[upper] / 2 > stride * (
            len(edges) + 1
        ):
            edges.append(lower / 2 + upper / 2)
    return edges


def build_bin_grid(
    labelled: DataFrame, features: Sequence[str], size: int, max_bins: int, seed: int
) -> Grid:
    """Build the grid of candidate split thresholds from a sample of the ``size`` input rows."""
    sample_size = max(BINNING_SAMPLE_ROWS, max_bins**2)
    value_counts = (
        labelled.filter(
            deterministic_rand(["pair_id", *features], seed) < sample_size / size
        )
        .select(posexplode(array(*map(finite, features))).alias("axis", "value"))
        .groupBy("axis", "value")
        .count()
    )
    counts = {feature: {} for feature in features}
    for axis, value, count in collect_small(
        value_counts, 2 * sample_size * len(features), "feature values"
    ):
        counts[features[axis]][value] = count
    edges = [
        (feature, edge)
        for feature in counts
        for edge in _compute_bin_edges(counts[feature], max_bins)
    ]
    return Grid.of_splits(features, edges)


def count_cells(labelled: DataFrame, grid: Grid) -> DataFrame:
    """Count ``misses`` and ``matches`` per grid cell and hash the cells into deterministic chunks."""
    is_match = col("label") == 1
    cells = materialize(
        grid.locate(
            labelled.withColumns({name: finite(name) for name in grid.features})
        )
        .groupBy(*grid.bin_columns)
        .agg(*alias_columns(misses=count_if(~is_match), matches=count_if(is_match)))
    )
    num_chunks = math.ceil(cells.count() / CELLS_PER_CHUNK)
    chunk_id = pmod(xxhash64(*grid.bin_columns), lit(num_chunks))
    return cells.withColumn("chunk", chunk_id).repartition(num_chunks, "chunk")


def _find_best_splits(histograms: DataFrame, impurity: str) -> DataFrame:
    """Return the split with the highest ``gain`` per node; gain is 0 if the node cannot be split."""
    impurity_fn = IMPURITIES[impurity]
    node_keys = ["tree_no", "node_no"]
    feature_window = Window.partitionBy(*node_keys, "axis")
    candidate_splits = (
        histograms.groupBy(*node_keys, "axis", "bin")
        .agg(*alias_columns(rows=F.sum("rows"), matches=F.sum("matches")))
        .repartition(*node_keys)
        .select(
            *node_keys,
            "axis",
            "bin",
            *alias_columns(
                node_rows=F.sum("rows").over(feature_window),
                node_matches=F.sum("matches").over(feature_window),
                left_rows=F.sum("rows").over(feature_window.orderBy("bin")),
                left_matches=F.sum("matches").over(feature_window.orderBy("bin")),
            ),
        )
    )
    count_cols = ["node_rows", "node_matches", "left_rows", "left_matches"]
    rows, matches, left_rows, left_matches = map(col, count_cols)

    def weighted_impurity(row_count: Column, match_count: Column) -> Column:
        proportions = (row_count - match_count) / row_count, match_count / row_count
        return (
            row_count
            / rows
            * (impurity_fn(proportions[0]) + impurity_fn(proportions[1]))
        )

    child_impurity = weighted_impurity(left_rows, left_matches) + weighted_impurity(
        rows - left_rows, matches - left_matches
    )
    gain = when(
        left_rows < rows, weighted_impurity(rows, matches) - child_impurity
    ).otherwise(0.0)
    sort_key = build_struct(gain=col("gain"), axis=-col("axis"), bin=-col("bin"))
    return (
        candidate_splits.withColumn("gain", gain)
        .groupBy(*node_keys)
        .agg(max_by(struct("axis", "bin", "gain", *count_cols), sort_key).alias("best"))
        .select(*node_keys, "best.*")
    )


def _get_child_counts(split: Row) -> dict[int, tuple[int, int]]:
    """Return row and match counts by child node number, or an empty dict if there is no gain."""
    if split.gain <= 0:
        return {}
    right_counts = (
        split.node_rows - split.left_rows,
        split.node_matches - split.left_matches,
    )
    return {
        2 * split.node_no: (split.left_rows, split.left_matches),
        2 * split.node_no + 1: right_counts,
    }


def find_splits(
    cells: DataFrame,
    grid: Grid,
    *,
    num_trees: int,
    max_depth: int,
    impurity: str,
    feature_subset: str,
    seed: int,
) -> list[Splits]:
    """Find the splits for all trees, with one pass over the cell counts per tree level."""
    if impurity.lower() not in IMPURITIES:
        raise ValueError(
            f"The impurity must be one of {', '.join(IMPURITIES)}, not {impurity}."
        )
    subset_size = get_feature_subset_size(feature_subset, len(grid.features), num_trees)
    tree_splits = [{} for _ in range(num_trees)]

    def build_tree_state(
        tree_no: int, node_numbers: Sequence[int]
    ) -> tuple[dict, dict]:
        split_rules = {
            no: (row.axis, row.bin)
            for no, row in tree_splits[tree_no].items()
            if row.gain > 0
        }
        permutations = {
            no: make_rng(seed, 1, tree_no, no).permutation(len(grid.cuts))
            for no in node_numbers
        }
        return split_rules, {
            no: axes[:subset_size].tolist() for no, axes in permutations.items()
        }

    pending = {tree_no: [1] for tree_no in range(num_trees)}
    while pending:
        tree_states = {
            tree_no: build_tree_state(tree_no, node_numbers)
            for tree_no, node_numbers in pending.items()
        }
        histogram_fn = make_histogram_fn(
            tree_states, grid.bin_columns, seed, bootstrap=num_trees > 1
        )
        histograms = cells.groupBy("chunk").applyInArrow(
            histogram_fn, nullable_struct(**dict.fromkeys(HISTOGRAM_COLUMNS, LONG))
        )
        best_splits, pending = _find_best_splits(histograms, impurity.lower()), {}
        for split in collect_small(
            best_splits, MAX_NODES - sum(map(len, tree_splits)), "further forest nodes"
        ):
            tree_splits[split.tree_no][split.node_no] = split
            for child, (rows, matches) in _get_child_counts(split).items():
                if 0 < matches < rows and not child >> max_depth:
                    pending.setdefault(split.tree_no, []).append(child)
    return tree_splits


def build_tree(splits: Splits, grid: Grid, max_depth: int) -> Tree:
    """Build a tree from its splits, merging sibling leaves that predict the same class."""

    def build_subtree(node_no: int, rows: int, matches: int) -> dict[int, Node]:
        split = splits.get(node_no)
        node_class = float(2 * matches > rows)
        if split is None or split.gain <= 0 or node_no >> max_depth:
            return {node_no: Node(node_class=node_class)}
        left, right = (
            build_subtree(child, *counts)
            for child, counts in _get_child_counts(split).items()
        )
        if left[2 * node_no].is_leaf and left[2 * node_no] == right[2 * node_no + 1]:
            return {node_no: left[2 * node_no]}
        feature = grid.features[split.axis]
        return {
            node_no: Node(feature, grid.cuts[feature][split.bin], node_class),
            **left,
            **right,
        }

    root = splits.get(1)
    return (
        build_subtree(1, root.node_rows, root.node_matches)
        if root
        else build_subtree(1, 0, 0)
    )


def compute_feature_importances(
    trees: Mapping[int, Tree], splits: Sequence[Splits], features: Sequence[str]
) -> dict[str, float]:
    """Return each feature's impurity decrease, normalized per tree and averaged across trees."""
    importances = Counter()
    for tree_no, tree in trees.items():
        gains = Counter()
        for node_no, node in tree.items():
            if not node.is_leaf:
                split = splits[tree_no][node_no]
                gains[node.feature] += split.gain * split.node_rows
        importances.update(
            {feature: gain / gains.total() for feature, gain in gains.items()}
        )
    return {
        feature: importances[feature] / (importances.total() or 1)
        for feature in features
    }

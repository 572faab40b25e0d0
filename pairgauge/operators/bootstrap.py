"""Draw per-tree bootstrap samples from row counts, for one chunk of grid cells within a task.

In a Poisson bootstrap each row has a Poisson(1) weight, so the n identical rows in a cell have a
total weight of Poisson(n). One draw per cell and label is thus equivalent to resampling the rows.
"""

import sys
from collections.abc import Callable, Mapping, Sequence
from typing import Iterator, Tuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HISTOGRAM_COLUMNS = ("tree_no", "node_no", "axis", "bin", "rows", "matches")

# Maps each internal node id to its split: (feature index, last bin routed to the left child).
Routes = Mapping[int, tuple[int, int]]
# Maps the id of each node that can still be split to its candidate feature indices.
OpenNodes = Mapping[int, Sequence[int]]


def make_rng(seed: int, *spawn_key: int) -> np.random.Generator:
    """Create an RNG that depends only on the seed and spawn key, so retries are deterministic."""
    return np.random.default_rng(
        np.random.SeedSequence(seed % 2**64, spawn_key=spawn_key)
    )


def _route_to_leaves(
    routes: Routes, bins: np.ndarray, cells: np.ndarray, node_id: int = 1
) -> Iterator[tuple[int, np.ndarray]]:
    """Route cells down the tree and yield each non-empty leaf's id and cell indices."""
    if not len(cells):
        return
    if node_id not in routes:
        yield node_id, cells
        return
    feature, split_bin = routes[node_id]
    left_mask = bins[feature][cells] <= split_bin
    yield from _route_to_leaves(routes, bins, cells[left_mask], 2 * node_id)
    yield from _route_to_leaves(routes, bins, cells[~left_mask], 2 * node_id + 1)


def make_histogram_fn(
    trees: Mapping[int, tuple[Routes, OpenNodes]],
    bin_columns: Sequence[str],
    seed: int,
    bootstrap: bool,
) -> Callable:
    """Build an ``applyInArrow`` function that computes the histograms for one chunk.

    The histograms count sampled rows and matches per open node, feature and bin.
    """
    sort_keys = [(name, "ascending") for name in bin_columns]

    def compute_histograms(
        key: Tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        chunk = pa.Table.from_batches(batches).sort_by(sort_keys)
        bins = np.stack([chunk[name].to_numpy() for name in bin_columns])
        counts = np.stack([chunk[name].to_numpy() for name in ("misses", "matches")])
        for tree_id, (routes, open_nodes) in trees.items():
            rng = make_rng(seed, 0, tree_id, key[0].as_py())
            non_matches, matches = rng.poisson(counts) if bootstrap else counts
            row_counts, histograms = non_matches + matches, []
            for node_id, cells in _route_to_leaves(
                routes, bins, np.flatnonzero(row_counts)
            ):
                for feature in open_nodes.get(node_id, ()):
                    sums = [
                        np.bincount(bins[feature][cells], weights[cells])
                        for weights in (row_counts, matches)
                    ]
                    nonempty_bins = np.flatnonzero(sums[0])
                    key_cols = np.repeat(
                        [[tree_id], [node_id], [feature]], len(nonempty_bins), axis=1
                    )
                    histograms.append(
                        np.vstack(
                            [
                                key_cols,
                                nonempty_bins,
                                sums[0][nonempty_bins],
                                sums[1][nonempty_bins],
                            ]
                        )
                    )
            if histograms:
                yield pa.record_batch(
                    list(np.hstack(histograms).astype(np.int64)),
                    names=list(HISTOGRAM_COLUMNS),
                )

    return compute_histograms

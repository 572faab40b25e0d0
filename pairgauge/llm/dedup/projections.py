"""Random-hyperplane LSH: sort vectors by hash code and compare neighbours in a sliding window."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

from pairgauge.llm.common.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    get_parent_indices,
)

Batches = Iterator[pa.RecordBatch]

CODE_BITS = 48
CODE_SCHEMA = "vec_id long, dimension int, pass int, code long"
SIGNATURE_BITS = 256
SIGNATURE_SCHEMA = "vec_id long, signature binary"
# These columns locate a vector in a tile. A row with an ``other_id`` is a single candidate pair.
TILE_POSITION_COLUMNS = [
    "dimension",
    "pass",
    "first",
    "second",
    "stretch",
    "vec_id",
    "rank",
    "reach",
]
CANDIDATE_SCHEMA = (
    "dimension int, pass int, first long, second long, stretch long, vec_id long, rank long, "
    "reach long, other_id long"
)
# ``n_links`` counts the neighbours of ``vec_id``; ``other_id`` is in the same connected component.
LINK_SCHEMA = "vec_id long, other_id long, n_links long, is_stray boolean"

# Vectors and hyperplanes are quantized to this many steps per unit. This makes their dot products
# exact, so every machine computes the same sign bits.
GRID_STEPS = 1 << 16
ENCODE_BATCH_SIZE = 1024
# Fraction of the false-negative budget (1 - recall) allocated to signature filtering.
SIGNATURE_MISS_RATE = 0.001
# A vector with more candidate neighbours than this in one tile belongs to a dense group.
MAX_SPARSE_NEIGHBOURS = 4


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize vectors of equal dimension in double precision, avoiding overflow."""
    matrix = flatten_lists(vectors)[0].astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _batch_by_dimension(batches: Batches) -> Batches:
    """Split rows into small batches that each have a single ``embedding`` dimension."""
    for batch in batches:
        dimensions = batch["embedding"].value_lengths().to_numpy()
        for dimension in np.unique(dimensions):
            group = batch.filter(dimensions == dimension)
            for start in range(0, len(group), ENCODE_BATCH_SIZE):
                yield group[start : start + ENCODE_BATCH_SIZE]


def _max_hamming_distance(p_flip: float, miss_rate: float) -> int:
    """Return the smallest Hamming distance exceeded with probability at most ``miss_rate``."""
    p_tail = 0.0
    for n in range(SIGNATURE_BITS, 0, -1):
        p_tail += (
            math.comb(SIGNATURE_BITS, n)
            * p_flip**n
            * (1 - p_flip) ** (SIGNATURE_BITS - n)
        )
        if p_tail > miss_rate:
            return n
    return 0


def _find_window_pairs(
    tile: pa.Table, are_similar: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of similar, in-window pairs between the tile's two blocks."""
    block_ids, ranks, max_ranks = (
        tile[name].to_numpy() for name in ("stretch", "rank", "reach")
    )
    left = np.flatnonzero(block_ids == tile["first"][0].as_py())
    right = np.flatnonzero(block_ids == tile["second"][0].as_py())
    a, b = np.nonzero(are_similar(left, right))
    a, b = left[a], right[b]
    in_window = (ranks[a] < ranks[b]) & (ranks[b] <= max_ranks[a])
    return a[in_window], b[in_window]


def _label_components(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node in its connected component, given edges (a, b)."""
    labels = np.arange(n_nodes)
    while (unmerged := labels[a] != labels[b]).any():
        a, b = labels[a[unmerged]], labels[b[unmerged]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


@dataclass(frozen=True)
class Projections:
    """Multi-pass LSH. In each pass, vectors sharing the first ``run_bits`` bits form a bucket.

    A vector's *signature* holds its sign bits for a separate set of hyperplanes. Neighbours are
    not compared if the Hamming distance between their signatures exceeds ``most_flips``.
    """

    threshold: float
    n_passes: int
    run_bits: int
    most_flips: int
    seed: int
    _planes: dict[int, np.ndarray] = field(
        default_factory=dict, repr=False, compare=False
    )

    @classmethod
    def planned(
        cls, n_vectors: int, threshold: float, window: int, recall: float, seed: int
    ) -> "Projections":
        """Plan buckets of about half a window and enough passes for ``recall`` at the threshold."""
        run_bits = min(CODE_BITS, math.ceil(math.log2(max(1, 2 * n_vectors / window))))
        p_flip = math.acos(threshold) / math.pi
        p_collision = (1 - p_flip) ** run_bits
        p_miss = (1 - recall) * (1 - SIGNATURE_MISS_RATE)
        n_passes = (
            1
            if 1 - p_collision <= p_miss
            else math.log(p_miss) / math.log1p(-p_collision)
        )
        max_distance = _max_hamming_distance(p_flip, (1 - recall) * SIGNATURE_MISS_RATE)
        return cls(threshold, math.ceil(n_passes), run_bits, max_distance, seed)

    def _sides(self, unit_vectors: np.ndarray, plane_slice: slice) -> np.ndarray:
        """Return each vector's sign bits for the given hyperplanes. Signature planes come last."""
        dimension = unit_vectors.shape[1]
        if dimension not in self._planes:
            rng = np.random.default_rng([self.seed, dimension])
            shape = CODE_BITS * self.n_passes + SIGNATURE_BITS, dimension
            self._planes[dimension] = np.rint(rng.standard_normal(shape) * GRID_STEPS)
        return (
            np.rint(unit_vectors * GRID_STEPS) @ self._planes[dimension][plane_slice].T
            > 0
        )

    def _codes(self, unit_vectors: np.ndarray, n_bits: int) -> np.ndarray:
        """Pack the first ``n_bits`` sign bits into one integer code per vector and pass."""
        signs = self._sides(unit_vectors, slice(n_bits * self.n_passes))
        codes = np.zeros((len(unit_vectors), self.n_passes), np.int64)
        for bit in range(n_bits):
            codes = (
                codes << 1 | signs[:, bit * self.n_passes : (bit + 1) * self.n_passes]
            )
        return codes

    def code_rows(self, batches: Batches) -> Batches:
        """Yield each vector's sort key for each pass."""
        for batch in _batch_by_dimension(batches):
            vectors = _normalize_vectors(batch["embedding"])
            codes = self._codes(vectors, CODE_BITS)
            yield pa.record_batch(
                {
                    "vec_id": np.repeat(batch["vec_id"].to_numpy(), self.n_passes),
                    "dimension": np.full(codes.size, vectors.shape[1], np.int32),
                    "pass": np.tile(
                        np.arange(self.n_passes, dtype=np.int32), len(batch)
                    ),
                    "code": codes.ravel(),
                }
            )

    def sign_rows(self, batches: Batches) -> Batches:
        """Yield each vector's signature."""
        for batch in _batch_by_dimension(batches):
            signs = self._sides(
                _normalize_vectors(batch["embedding"]), slice(-SIGNATURE_BITS, None)
            )
            offsets = np.arange(len(batch) + 1) * (SIGNATURE_BITS // 8)
            signatures = to_binary_array(np.packbits(signs), offsets).cast(pa.binary())
            yield pa.record_batch({"vec_id": batch["vec_id"], "signature": signatures})

    def screen_tile(self, tile: pa.Table) -> pa.Table:
        """Filter a tile by signature, returning candidate pairs and dense-group rows to verify.

        A candidate pair is emitted unless both of its vectors are in the dense group, which limits
        the output to a few rows per input row.
        """
        packed = flatten_bytes(tile["signature"].combine_chunks())[0]
        words = packed.view(np.uint64).reshape(len(tile), -1).T

        def are_candidates(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            distances = np.zeros((len(left), len(right)), np.int16)
            for word in words:
                distances += np.bitwise_count(word[left, None] ^ word[right])
            return distances <= self.most_flips

        a, b = _find_window_pairs(tile, are_candidates)
        is_dense = (
            np.bincount(np.append(a, b), minlength=len(tile)) > MAX_SPARSE_NEIGHBOURS
        )
        is_sparse_pair = ~(is_dense[a] & is_dense[b])
        dense_rows = np.flatnonzero(is_dense)
        neighbour_ids = pa.array(tile["vec_id"].to_numpy()[b[is_sparse_pair]])
        other_ids = pa.concat_arrays(
            [neighbour_ids, pa.nulls(len(dense_rows), pa.int64())]
        )
        return (
            tile.select(TILE_POSITION_COLUMNS)
            .take(np.append(a[is_sparse_pair], dense_rows))
            .append_column("other_id", other_ids)
        )

    def link_pairs(self, batches: Batches) -> Batches:
        """Verify distinct candidate pairs, each with the ``passes`` that emitted it; yield links.

        As in ``link_tile``, a pair is assigned to the first pass in which it shares a bucket. If
        that pass did not emit the pair, it is counted there as part of a dense group.
        """
        for pairs in _batch_by_dimension(batches):
            left = _normalize_vectors(pairs["embedding"])
            right = _normalize_vectors(pairs["other_embedding"])
            same_bucket = self._codes(left, self.run_bits) == self._codes(
                right, self.run_bits
            )
            passes, offsets = flatten_lists(pairs["passes"])
            rows = get_parent_indices(offsets)
            in_assigned_pass = (
                np.bincount(rows, passes == same_bucket.argmax(axis=1)[rows]) > 0
            )
            is_cross_bucket = ~same_bucket.any(axis=1)
            is_link = (in_assigned_pass | is_cross_bucket) & (
                (left * right).sum(axis=1) >= self.threshold
            )
            links = pairs.drop_columns(["embedding", "other_embedding"]).filter(is_link)
            for columns in (
                ["vec_id", "other_id", "other_copies"],
                ["other_id", "vec_id", "copies"],
            ):
                yield pa.record_batch(
                    [*links.select(columns).columns, is_cross_bucket[is_link]],
                    ["vec_id", "other_id", "n_links", "is_stray"],
                )

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Aggregate a dense group's links within one block of a pass's sort order, or between two.

        A pair is counted in the first pass in which it shares a bucket, so dense groups need not
        emit every pair. A cross-bucket pair (``is_stray``) shares no bucket in any pass; it is
        emitted explicitly because other passes may find it too.
        """
        vec_ids = tile["vec_id"].to_numpy()
        copy_counts = tile["copies"].to_numpy()
        vectors = _normalize_vectors(tile["embedding"].combine_chunks())
        a, b = _find_window_pairs(
            tile, lambda left, right: vectors[left] @ vectors[right].T >= self.threshold
        )
        is_paired = np.bincount(np.append(a, b), minlength=len(vec_ids)) > 0
        buckets_by_pass = np.zeros((self.n_passes, len(vec_ids)), np.int64)
        buckets_by_pass[:, is_paired] = self._codes(vectors[is_paired], self.run_bits).T
        pairs_by_first_pass = []
        for buckets in buckets_by_pass:
            same_bucket = buckets[a] == buckets[b]
            pairs_by_first_pass.append((a[same_bucket], b[same_bucket]))
            a, b = a[~same_bucket], b[~same_bucket]
        cross_bucket_src = np.append(a, b)
        cross_bucket_dst = np.append(b, a)

        a, b = pairs_by_first_pass[tile["pass"][0].as_py()]
        n_links = np.zeros(len(vec_ids), np.int64)
        np.add.at(n_links, np.append(a, b), copy_counts[np.append(b, a)])
        linked_rows = np.flatnonzero(n_links)
        return pa.table(
            {
                "vec_id": vec_ids[np.append(linked_rows, cross_bucket_src)],
                "other_id": vec_ids[
                    np.append(
                        _label_components(len(vec_ids), a, b)[linked_rows],
                        cross_bucket_dst,
                    )
                ],
                "n_links": np.append(
                    n_links[linked_rows], copy_counts[cross_bucket_dst]
                ),
                "is_stray": np.repeat(
                    [False, True], [len(linked_rows), len(cross_bucket_src)]
                ),
            }
        )

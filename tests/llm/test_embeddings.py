"""Tests for embedding deduplication by cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest

from pairgauge.llm.dedup.embeddings import link_similar_vectors
from pairgauge.llm.dedup.projections import Projections
from tests.llm.corpus import collect_sorted, min_id_components

SCHEMA = "vec_id long, embedding array<double>"


def collect_components(spark, vectors: list, **kwargs) -> list[tuple]:
    vectors_df = spark.createDataFrame(list(enumerate(vectors)), SCHEMA)
    result = link_similar_vectors(vectors_df, **kwargs)
    return collect_sorted(result, "n_links", "component_id", "kept", key="vec_id")


def brute_force_components(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    components = min_id_components(
        range(len(unit_vectors)), zip(*np.nonzero(adjacency))
    )
    return [
        (adjacency[i].sum(), components[i], components[i] == i)
        for i in range(len(unit_vectors))
    ]


def test_links_match_brute_force_for_clusters_much_larger_than_window(
    spark, without_broadcast
):
    rng = np.random.default_rng(3)
    scattered = rng.normal(size=(150, 32))
    cluster = scattered[0] + rng.normal(0, 0.06, (120, 32))
    angles = np.arange(12)[:, None] * 0.2
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    vectors = rng.permutation(
        np.vstack([scattered, cluster, chain, cluster[[0] * 40], scattered[1:4] * 3])
    )
    assert collect_components(
        spark, vectors.tolist(), window=4, stretch=32
    ) == brute_force_components(vectors)


def test_pair_found_in_both_sparse_and_dense_buckets_is_counted_once(spark):
    rng = np.random.default_rng(5)
    centroids = np.repeat(
        rng.normal(size=(36, 24)), np.tile(np.arange(1, 13), 3), axis=0
    )
    perturbed = centroids + rng.normal(0, 0.12, centroids.shape)
    vectors = rng.permutation(np.vstack([perturbed, perturbed[::9]]))
    assert collect_components(
        spark, vectors.tolist(), window=4, stretch=16
    ) == brute_force_components(vectors)


def test_signature_filter_accepts_pairs_at_threshold_and_rejects_dissimilar_pairs():
    plan = Projections.planned(10**6, 0.95, window=32, recall=0.999, seed=1)
    planes = np.linalg.qr(np.random.default_rng(6).normal(size=(5000, 48, 2)))[0]

    def compute_signature_bits(cosine: float) -> np.ndarray:
        vectors = cosine * planes[..., 0] + math.sqrt(1 - cosine**2) * planes[..., 1]
        batch = pa.record_batch(
            {"vec_id": np.arange(len(vectors)), "embedding": list(vectors)}
        )
        signatures = pa.Table.from_batches(plan.sign_rows([batch]))[
            "signature"
        ].to_pylist()
        return np.unpackbits(
            [np.frombuffer(signature, np.uint8) for signature in signatures], axis=1
        )

    assert (compute_signature_bits(1) != compute_signature_bits(0.95)).sum(
        axis=1
    ).max() <= plan.most_flips
    assert (compute_signature_bits(1) != compute_signature_bits(0.4)).sum(
        axis=1
    ).min() > plan.most_flips


def test_links_pairs_just_above_threshold_but_not_just_below(spark):
    planes = np.linalg.qr(np.random.default_rng(4).normal(size=(600, 48, 2)))[0]
    cosines = np.repeat([0.9501, 0.9499], 300)[:, None]
    rotated = cosines * planes[..., 0] + np.sqrt(1 - cosines**2) * planes[..., 1]
    components = collect_components(
        spark, np.vstack([planes[..., 0], rotated]).tolist()
    )
    link_counts = [n_links for n_links, _, _ in components]
    assert (
        sum(link_counts[:300]) >= 297
        and max(link_counts) == 1
        and not any(link_counts[300:600])
    )


def test_invalid_zero_and_dimension_mismatched_vectors_are_not_linked(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [1.0, math.inf]] * 2
    valid = [[1.0, 0.0], [1e300, 1.0], [1.0, -0.0], [1.0, 0.0, 0.0]]
    expected_invalid = [(0, vec_id, True) for vec_id in range(12)]
    expected_valid = [(2, 12, True), (2, 12, False), (2, 12, False), (0, 15, True)]
    assert (
        collect_components(spark, invalid + valid) == expected_invalid + expected_valid
    )


def test_handles_duplicate_and_null_ids_column_collisions_and_empty_input(spark):
    rows = [(1, [1.0], "x", "y")] * 2 + [(None, [1.0], "x", "y"), (2, [2.0], None, "z")]
    vectors_df = spark.createDataFrame(rows, f"{SCHEMA}, n_links string, copies string")
    actual = collect_sorted(
        link_similar_vectors(vectors_df), "n_links", "copies", key="vec_id"
    )
    assert actual == [(1, "y"), (1, "z")]
    assert link_similar_vectors(vectors_df.limit(0)).collect() == []


@pytest.mark.parametrize("n_vectors", [10**3, 10**6, 10**9])
def test_planned_passes_meet_target_recall_at_any_scale(n_vectors):
    plan = Projections.planned(n_vectors, 0.95, window=32, recall=0.999, seed=1)
    collision_prob = (1 - math.acos(0.95) / math.pi) ** plan.run_bits
    assert 1 - (1 - collision_prob) ** plan.n_passes >= 0.999
    assert n_vectors / 2**plan.run_bits <= 16

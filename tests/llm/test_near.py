"""Tests for Order MinHash, banded alignment and near-duplicate clustering."""

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pairgauge.llm.dedup import near
from pairgauge.llm.dedup.alignment import banded_distance, is_within_edit_distance
from pairgauge.llm.dedup.near import group_near_copies
from pairgauge.llm.dedup.order_minhash import label_occurrences, hash_shingles, sketches
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edit_distance,
    apply_random_edits,
    collect_sorted,
    min_id_components,
    random_text,
)

SEQUENCES = st.lists(st.integers(0, 3), max_size=70)


def brute_force_near_duplicates(texts: list[str]) -> list[int]:
    def is_similar(a: list, b: list) -> bool:
        max_len = max(len(a), len(b))
        has_min_overlap = 5 * (Counter(a) & Counter(b)).total() >= 4 * max_len
        return has_min_overlap and 5 * edit_distance(a, b) <= max_len

    tokenized = [
        re.findall(r"[a-z0-9\x80-\U0010ffff]+", text.lower()) for text in texts
    ]
    shingles = [
        [hash(tuple(tokens[i : i + 5])) for i in range(len(tokens) - 4)]
        for tokens in tokenized
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if is_similar(shingles[a], shingles[b])
    ]
    return list(min_id_components(range(len(texts)), edges).values())


@given(SEQUENCES, SEQUENCES, st.integers(0, 8))
def test_banded_distance_is_exact_within_band_and_upper_bound_otherwise(a, b, slack):
    exact = edit_distance(a, b)
    banded = banded_distance(a, b, slack)
    assert (
        banded == exact
        if exact <= abs(len(a) - len(b)) + 2 * slack
        else banded >= exact
    )


@given(SEQUENCES, SEQUENCES)
def test_edit_distance_threshold_is_exact(a, b):
    distance = edit_distance(a, b)
    a = np.array(a)
    b = np.array(b)
    assert is_within_edit_distance(a, b, distance) and not is_within_edit_distance(
        a, b, distance - 1
    )


def test_band_widens_for_large_shift():
    a = np.arange(1000)
    assert is_within_edit_distance(a, a + 100, 200) and not is_within_edit_distance(
        a, a + 100, 199
    )


def test_repeated_shingle_occurrences_are_numbered_per_document():
    labels = label_occurrences(*hash_shingles(pa.array(["a a a", "A, a!"]), 1))
    assert len(set(labels[:3])) == 3 and labels[3:].tolist() == labels[:2].tolist()


def test_sketches_are_order_sensitive(chance):
    parts = [random_text(chance, 200) for _ in range(8)]
    texts = [
        " ".join(parts),
        apply_random_edits(chance, " ".join(parts), 7),
        " ".join(reversed(parts)),
    ]
    original, edited, reordered = sketches(
        *hash_shingles(pa.array(texts), 5), 400, 3, seed=1
    )
    assert (original == edited).mean() > 0.8 and (original == reordered).mean() < 0.1


@pytest.mark.parametrize("block_size", [512, 4])
def test_clusters_match_brute_force(
    spark, chance, without_broadcast, monkeypatch, block_size
):
    monkeypatch.setattr(near, "FEW_BLOCKS", 2)
    base = random_text(chance, 90)
    passage = random_text(chance, 60)
    chain = [random_text(chance, 90)]
    for _ in range(15):
        chain.append(apply_random_edits(chance, chain[-1], 2))
    texts = chain + [apply_random_edits(chance, base, i % 6) for i in range(50)]
    texts += [f"{passage} {random_text(chance, 5 + i)}" for i in range(40)]
    texts += [random_text(chance, 50) for _ in range(20)]
    texts += [chain[3].upper(), texts[-1], f"{base} {passage}", f"{passage} {base}"]
    chance.shuffle(texts)
    expected = brute_force_near_duplicates(texts)
    result = group_near_copies(documents(spark, texts), block_size=block_size)
    assert collect_sorted(result, "class_id", "class_size", "kept") == [
        (label, expected.count(label), label == doc_id)
        for doc_id, label in enumerate(expected)
    ]


def test_handles_edge_case_and_very_long_texts(spark, chance):
    long_text = random_text(chance, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "X.",
        "?!",
        "word " * 29_000,
        long_text,
        apply_random_edits(chance, long_text, 400),
    ]
    class_ids = collect_sorted(group_near_copies(documents(spark, texts)), "class_id")
    assert class_ids == [0, 0, 2, 3, 4, 5, 6, 7, 4, 3, 7, 11, 11]

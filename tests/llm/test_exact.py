"""Tests for exact document deduplication."""

import re

import pytest

from pairgauge.llm.dedup.exact import compute_fingerprints, group_exact_copies
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted, random_text


def brute_force_duplicate_groups(texts: list[str | None]) -> list[tuple]:
    texts = [text or "" for text in texts]
    normalized = [re.sub(r"[\x20\x09-\x0D]", "", text) for text in texts]
    groups = [
        [i for i, other in enumerate(normalized) if other == text]
        for text in normalized
    ]
    keep_ids = [min(group, key=lambda i: (-len(texts[i]), i)) for group in groups]
    return [(keep_ids[i], len(groups[i]), keep_ids[i] == i) for i in range(len(texts))]


def collect_duplicate_groups(spark, texts, **kwargs) -> list[tuple]:
    result = group_exact_copies(documents(spark, texts), **kwargs)
    return collect_sorted(result, "keep_id", "group_size", "kept")


def test_duplicate_groups_match_brute_force(spark, chance, without_broadcast):
    long_text = random_text(chance, 3000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "ab",
        "a\tb",
        "a b",
        "AB",
        long_text,
        f"{long_text}\n",
        long_text[:-1] + "#",
    ]
    texts += ["one hot text"] * 200 + ["word" * 30_000]
    assert collect_duplicate_groups(
        spark, texts, chunk_bytes=1000
    ) == brute_force_duplicate_groups(texts)


def test_fingerprint_is_independent_of_chunk_size(spark, chance):
    docs = documents(
        spark, [None, "abc", "abcd", "abc\x00", "é" * 64, random_text(chance, 400)]
    )
    unchunked, chunked = (
        collect_sorted(compute_fingerprints(docs, size), "fingerprint")
        for size in (1 << 16, 3)
    )
    assert unchunked == chunked
    assert len(set(map(str, unchunked))) == len(unchunked)


def test_fingerprint_collisions_are_resolved_by_comparing_content(spark):
    # Force collisions: modulo 3, these letters are equivalent, as are lengths that differ by two.
    texts = ["cccc", "ccci", "cc cc", "ccci ", "cc", "c c", "cccccc"]
    fingerprints = compute_fingerprints(documents(spark, texts), 2, primes=[3])
    assert fingerprints.select("fingerprint").distinct().count() == 1
    assert collect_duplicate_groups(
        spark, texts, chunk_bytes=2, primes=[3]
    ) == brute_force_duplicate_groups(texts)


def test_rejects_chunk_size_too_large_for_exact_sums(spark):
    with pytest.raises(ValueError, match="chunk_bytes"):
        group_exact_copies(documents(spark, ["a"]), chunk_bytes=1 << 30)

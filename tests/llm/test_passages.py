"""Tests for suffix sorting and removal of passages duplicated from earlier documents."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pairgauge.llm.dedup.passages import remove_repeated_passages
from pairgauge.llm.dedup.suffix_sort import sort_suffixes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    collect_sorted,
    random_text,
)


def brute_force_passage_removal(texts: list[str | None], min_bytes: int) -> list[tuple]:
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        windows = [
            data[start : start + min_bytes]
            for start in range(len(data) - min_bytes + 1)
        ]
        removed_mask = np.zeros(len(data), bool)
        for start, window in enumerate(windows):
            removed_mask[start : start + min_bytes] |= window in seen
        seen.update(windows)
        spans = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        kept_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        results.append(
            (
                len(data),
                removed_mask.sum(),
                list(map(tuple, spans.tolist())),
                kept_bytes,
            )
        )
    return results


def run_passage_removal(spark, texts, **kwargs) -> list[tuple]:
    result = remove_repeated_passages(documents(spark, texts), **kwargs)
    return collect_sorted(result, "n_bytes", "n_removed", "removed_spans", "kept_bytes")


@given(st.text("ab", max_size=40), st.integers(1, 6), st.integers(8, 60))
def test_suffixes_are_sorted_and_bucketed_by_prefix(pattern, repeats, depth):
    data = (pattern * repeats).encode()
    suffixes, bucket_pointers = sort_suffixes(np.frombuffer(data, np.uint8), depth)
    prefixes = [data[start : start + depth] for start in suffixes]
    assert prefixes == sorted(data[start : start + depth] for start in range(len(data)))
    assert bucket_pointers[suffixes].tolist() == [
        prefixes.index(prefix) + 1 for prefix in prefixes
    ]


def test_default_minimum_passage_length_is_50_bytes(spark):
    passage = "".join(f"{i:02d}" for i in range(25))
    texts = [
        f"{passage}-{passage}",
        f"<{passage}>",
        f"[{passage[1:]}]",
        passage[:25],
        passage[25:],
    ]
    assert [spans for _, _, spans, _ in run_passage_removal(spark, texts)] == [
        [],
        [(1, 51)],
        [],
        [],
        [],
    ]


@pytest.mark.parametrize("bucket_size", [1024, 1])
def test_removed_bytes_match_brute_force(spark, chance, small_batches, bucket_size):
    passage = random_text(chance, 30)
    original = random_text(chance, 300)
    long_text = random_text(chance, 14_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "word " * 40,
        "ab" * 3000,
        "x" + "ba" * 100,
        "é" * 30,
        "è" + "é" * 25,
    ]
    texts += [original] + [
        apply_random_edits(chance, original, n_edits) for n_edits in (0, 1, 5, 20, 60)
    ]
    texts += [
        f"{random_text(chance, i % 9)} {passage} {random_text(chance, i % 7)}"
        for i in range(150)
    ]
    texts += [long_text, long_text[50_000:70_000]]
    chance.shuffle(texts)
    assert run_passage_removal(
        spark, texts, bucket_size=bucket_size
    ) == brute_force_passage_removal(texts, 50)


def test_short_repeats_over_binary_alphabet_match_brute_force(spark, chance):
    texts = ["".join(chance.choices("ab", k=chance.randrange(120))) for _ in range(80)]
    assert run_passage_removal(
        spark, texts, min_bytes=13, bucket_size=64
    ) == brute_force_passage_removal(texts, 13)

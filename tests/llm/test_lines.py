"""Tests for line-level deduplication across documents."""

from pairgauge.llm.dedup.lines import drop_repeated_lines
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted
from tests.support import get_physical_plan


def test_drops_duplicate_lines_from_all_but_first_document(spark):
    texts = [
        "All rights reserved\nshort\nAll rights reserved",
        "own words here\n \tALL RIGHTS reserved\r\nshort\nall rights reserved\n",
        "only in this one\nonly in this one",
        "all rights reserved",
    ]
    cleaned = drop_repeated_lines(documents(spark, texts))
    assert collect_sorted(cleaned, "text", "n_lines", "n_dropped", "dropped_lines") == [
        (texts[0], 3, 0, []),
        ("own words here\nshort\n", 5, 2, [1, 3]),
        (texts[2], 2, 0, []),
        ("", 1, 1, [0]),
    ]
    assert "Python" not in get_physical_plan(
        cleaned
    ) and "Arrow" not in get_physical_plan(cleaned)


def test_dedup_keys_count_code_points_and_lowercase_only_ascii(spark):
    texts = [
        "ééééééééé\nÉcole du soir\nÜBER ALLES GUT",
        "ééééééééé\nécole du soir\nÜber alles gut",
    ]
    assert collect_sorted(
        drop_repeated_lines(documents(spark, texts)), "dropped_lines"
    ) == [[], [2]]


def test_threshold_uses_document_frequency_and_keep_first_can_be_disabled(spark):
    texts = ["in two texts\n" * repeats + "in three texts" for repeats in (2, 1, 0)]
    cleaned = drop_repeated_lines(
        documents(spark, texts), min_documents=3, keep_first=False
    )
    assert collect_sorted(cleaned, "dropped_lines") == [[2], [1], [0]]


def test_preserves_edge_case_texts(spark):
    cleaned = drop_repeated_lines(documents(spark, EDGE_CASE_TEXTS))
    assert collect_sorted(cleaned, "text", "n_lines") == [
        (text or "", (text or "").count("\n") + 1) for text in EDGE_CASE_TEXTS
    ]


def test_handles_skewed_line_key_and_documents_with_many_lines(
    spark, without_broadcast
):
    lines = [f"line number {i}" for i in range(60_000)]
    texts = ["\n".join(lines[::2]), "\n".join(lines)] + [
        f"{i}\n{lines[0]}" for i in range(500)
    ]
    cleaned = collect_sorted(drop_repeated_lines(documents(spark, texts)), "text")
    assert cleaned == [texts[0], "\n".join(lines[1::2]), *map(str, range(500))]

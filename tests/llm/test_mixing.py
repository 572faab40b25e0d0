"""Tests for raking (iterative proportional fitting) and sampling documents to target weights."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when

from pairgauge.llm.selection.mixing import mix_to_targets, with_size_and_topic
from pairgauge.llm.selection.raking import Margin, allocate_budget, rake
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted, random_text


@pytest.fixture
def corpus(spark):
    """Build a skewed corpus where a third of the documents come from one mostly English source."""
    doc_id = col("id")
    source = when(doc_id % 3 == 0, "web").when(
        doc_id % 7 > 0, concat(lit("s"), doc_id % 2)
    )
    lang = when((doc_id % 5 < 2) | (doc_id % 6 == 0), "en").otherwise("fr")
    columns = {
        "source": source,
        "lang": lang,
        "topic": doc_id % 11 % 4,
        "n_tokens": doc_id % 97,
    }
    return spark.range(30_000).withColumns(columns).withColumnRenamed("id", "doc_id")


def compute_shares(df, group_col: str, weight) -> dict:
    totals = dict(df.groupBy(group_col).agg(F.sum(col("n_tokens") * weight)).collect())
    return {
        category: total / sum(totals.values()) for category, total in totals.items()
    }


def test_raking_matches_both_margins_and_preserves_odds_ratio():
    tokens = np.array([400.0, 100.0, 200.0, 300.0])
    rows = np.array([0, 0, 1, 1])
    columns = np.array([0, 1, 0, 1])
    probs, error = rake(
        tokens, [Margin(rows, np.array([1, 3])), Margin(columns, np.ones(2))], 200
    )
    assert np.bincount(rows, tokens * probs) == pytest.approx([50, 150])
    assert np.bincount(columns, tokens * probs) == pytest.approx([100, 100])
    assert probs[0] * probs[3] == pytest.approx(probs[1] * probs[2]) and error < 1e-6


def test_budget_shortfall_is_redistributed_to_other_categories():
    allocation = allocate_budget(
        np.array([2.0, 1.0, 1.0, 0.0]), np.array([10.0, 500.0, 500.0, 9.0]), 100
    )
    assert allocation.tolist() == [10, 45, 45, 0]


def test_conflicting_margins_are_reported():
    cells = np.arange(2)
    margins = [Margin(cells, np.array([9, 1])), Margin(cells, np.array([1, 9]))]
    probs, error = rake(np.array([100.0, 100.0]), margins, 50)
    assert probs == pytest.approx([0.05, 0.45]) and error > 0.5


def test_sample_matches_all_three_target_margins(corpus):
    sources = {"web": 0.1, "s0": 0.5, "s1": 0.3, None: 0.1}
    targets = {"source": sources, "lang": {"en": 1, "fr": 1}, "topic": 0.0}
    mixed = mix_to_targets(corpus, targets, token_share=0.3)
    topics = dict.fromkeys(range(4), 0.25)
    expected_shares = {
        "source": sources,
        "lang": {"en": 0.5, "fr": 0.5},
        "topic": topics,
    }
    for margin, expected in expected_shares.items():
        assert compute_shares(mixed, margin, col("probability")) == pytest.approx(
            expected, abs=1e-6
        )
        assert compute_shares(mixed, margin, col("kept").cast("int")) == pytest.approx(
            expected, abs=0.02
        )
    assert compute_shares(mixed, "kept", 1)[True] == pytest.approx(0.3, abs=0.01)


def test_sample_excludes_unweighted_categories_and_is_independent_of_partitioning(
    corpus,
):
    baseline, repartitioned = (
        mix_to_targets(docs, {"source": {"web": 1}})
        for docs in (corpus, corpus.repartition(5))
    )
    assert compute_shares(baseline, "source", col("kept").cast("int"))["web"] == 1
    assert collect_sorted(baseline, "kept") == collect_sorted(repartitioned, "kept")


def test_token_count_and_topic_are_derived_from_words(spark, chance):
    text = random_text(chance, 200)
    texts = [*EDGE_CASE_TEXTS, text, " ".join(reversed(text.upper().split()))]
    enriched = with_size_and_topic(documents(spark, texts))
    token_counts, topics = zip(*collect_sorted(enriched, "n_tokens", "topic"))
    assert token_counts == (0, 0, 0, 0, 1, 2, 2, 30_000, 200, 200)
    assert topics[:5] == (0,) * 5 and topics[-1] == topics[-2]


def test_sample_is_empty_when_corpus_has_no_tokens(spark):
    docs = documents(
        spark, ["", "", ""], source=["a", "a", "b"], n_tokens=[None, 0, -4]
    )
    mixed = mix_to_targets(docs, {"source": 1.0})
    assert collect_sorted(mixed, "probability", "kept") == [(0, False)] * 3

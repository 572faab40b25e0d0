"""Tests for the toxicity CNN, the ordinal quality model and training data sampling."""

import numpy as np
import pyarrow as pa
import pytest

from pairgauge.llm.selection import text_cnn
from pairgauge.llm.selection.ordinal import fit_ordinal, extract_text_features
from pairgauge.llm.selection.quality import fit_quality, grade_quality
from pairgauge.llm.selection.text_cnn import CnnSettings, TextCnn
from pairgauge.llm.selection.toxicity import calibrate_thresholds, score_toxicity
from pairgauge.llm.selection.training_sample import (
    SampleLimits,
    draw_sample,
    deduplicate_labels,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    random_text,
    words,
)

# Nonsense words used as placeholders for insults.
INSULTS = ["blorp", "snarfle", "quux", "zibble"]


def insert_phrases(rng, text: str, phrases: list[str]) -> str:
    tokens = text.split()
    for phrase in phrases:
        tokens.insert(rng.randint(0, len(tokens)), phrase)
    return " ".join(tokens)


def make_toxicity_dataset(rng, n_docs: int) -> tuple[list[str], list[int]]:
    labels = [int(i % 4 == 0) for i in range(n_docs)]
    texts = [random_text(rng, rng.randint(20, 150)) for _ in labels]
    phrases = [rng.choices(INSULTS, k=2 * label) for label in labels]
    return [insert_phrases(rng, *pair) for pair in zip(texts, phrases)], labels


def test_classifies_held_out_texts_regardless_of_insult_position(
    spark, chance, small_batches
):
    texts, labels = make_toxicity_dataset(chance, 600)
    long_text = random_text(chance, 30_000)
    texts += [*EDGE_CASE_TEXTS, long_text, f"{long_text} Blorp! quux"]
    expected = labels[400:] + [0] * (len(EDGE_CASE_TEXTS) + 1) + [1]
    docs = documents(
        spark, texts, lang=[[None, "en", "fr"][i % 3] for i in range(len(texts))]
    )
    labels_df = spark.createDataFrame(
        list(enumerate(labels[:400])), "doc_id long, toxic int"
    )
    scores, kept = zip(
        *collect_sorted(score_toxicity(docs, labels_df), "score", "kept")[400:]
    )
    assert all(0 <= score <= 1 for score in scores)
    assert [int(not is_kept) for is_kept in kept] == expected


def test_wider_filters_learn_toxic_phrase_of_benign_words(chance):
    labels = np.arange(1500) % 2
    doc_phrases = [["red herring"] if label else ["herring", "red"] for label in labels]
    texts = pa.array(
        [
            insert_phrases(chance, random_text(chance, 12), phrases)
            for phrases in doc_phrases
        ]
    )
    settings = CnnSettings(steps=600, embedding_rate=0.02, own_embeddings=4096)
    model = TextCnn(texts[:1200], labels[:1200], settings)
    assert ((model.score(texts[1200:]) > 0.5) == labels[1200:]).mean() > 0.9


def test_cnn_distinguishes_single_from_repeated_word_occurrences(chance):
    labels = np.arange(900) % 2
    doc_phrases = [
        ["blorp"] * (3 if label else chance.randint(0, 1)) for label in labels
    ]
    texts = pa.array(
        [
            insert_phrases(chance, random_text(chance, 80), phrases)
            for phrases in doc_phrases
        ]
    )
    model = TextCnn(texts[:600], labels[:600])
    assert ((model.score(texts[600:]) > 0.5) == labels[600:]).mean() > 0.98


def test_score_is_independent_of_chunk_size(chance, monkeypatch):
    texts, labels = make_toxicity_dataset(chance, 200)
    model = TextCnn(pa.array(texts), np.array(labels), CnnSettings(steps=30))
    baseline_scores = model.score(pa.array(texts))
    monkeypatch.setattr(text_cnn, "WORDS_AT_ONCE", 7)
    assert model.score(pa.array(texts)) == pytest.approx(baseline_scores, abs=1e-5)


def test_cnn_trains_on_texts_without_words():
    model = TextCnn(pa.array(["", "?!"]), np.array([0, 1]), CnnSettings(steps=30))
    assert model.score(pa.array(["", "a word"])) == pytest.approx([0.5, 0.5], abs=0.1)


def test_score_is_independent_of_other_texts_in_batch(chance):
    texts, labels = make_toxicity_dataset(chance, 200)
    model = TextCnn(pa.array(texts), np.array(labels), CnnSettings(steps=30))
    batch = ["", "blorp", "", random_text(chance, 20_000), *texts[:20]]
    unbatched_scores = [model.score(pa.array([text]))[0] for text in batch]
    assert model.score(pa.array(batch)) == pytest.approx(unbatched_scores, abs=1e-5)


def test_calibrates_threshold_per_language(spark):
    rows = [
        ("low", 0.1, 0),
        ("low", 0.42, 1),
        ("high", 0.88, 0),
        ("high", 0.99, 1),
    ] * 20
    rows += [("clear", 0.0, 0), ("clear", 1.0, 1), ("rare", 0.3, 1)]
    scored = spark.createDataFrame(rows, "lang string, score double, label int")
    thresholds = dict(calibrate_thresholds(scored, default=0.7).collect())
    assert thresholds == {"low": 0.4, "high": 0.9, "clear": 0.7, "rare": 0.7}


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0), ([(0, None), (9, 1)], 0), ([(0, 0), (0, 1), (None, 0)], 1)],
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs = documents(spark, ["a", "b"], lang=["en", "en"])
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    assert collect_sorted(score_toxicity(docs, labels_df), "score") == [score, score]


def test_sample_respects_limits_and_reweights_to_class_totals(spark):
    docs = documents(spark, ["x" * 5000] + ["y" * 100] * 199)
    labels = deduplicate_labels(
        docs.selectExpr("doc_id", "int(doc_id < 5) AS rare"), "rare"
    )
    sample = draw_sample(docs, labels, SampleLimits(max_rows=40, max_bytes=3000))
    assert np.bincount(sample.labels).tolist() == [15, 4]
    assert np.bincount(sample.labels, sample.weights) == pytest.approx([195, 5])


def test_oversized_labelled_text_is_scored_but_excluded_from_training(spark, chance):
    texts, labels = make_toxicity_dataset(chance, 200)
    docs = documents(
        spark, [*texts, "word " * 400_000 + "blorp quux"], lang=["en"] * 201
    )
    labels_df = spark.createDataFrame(
        list(enumerate([*labels, 1])), "doc_id long, toxic int"
    )
    assert (
        len(
            draw_sample(
                docs, deduplicate_labels(labels_df, "toxic"), SampleLimits()
            ).texts
        )
        == 200
    )
    assert not collect_sorted(score_toxicity(docs, labels_df), "kept")[-1]


def test_ordinal_fit_recovers_weights_and_thresholds():
    rng = np.random.default_rng(5)
    features = rng.normal(1, 1, (20_000, 3))
    weights = [1.5, -1, 0]
    thresholds = [-1, 0.5, 2.5]
    levels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    model = fit_ordinal(
        features, np.array([1, 2, 4, 5])[levels], np.ones(len(levels)), penalty=0
    )
    assert model.weights == pytest.approx(weights, abs=0.06)
    assert model.thresholds == pytest.approx(thresholds, abs=0.1)
    expected_grades, tail_probs = model.judge(features, min_grade=3)
    assert expected_grades.mean() == pytest.approx(
        model.grades[levels].mean(), abs=0.02
    )
    assert tail_probs.mean() == pytest.approx((levels >= 2).mean(), abs=0.01)


def test_features_are_independent_of_other_texts_in_batch(chance):
    texts = [
        "",
        "ab",
        random_text(chance, 80_000),
        "a a a a",
        "",
        random_text(chance, 9),
    ]
    unbatched_features = np.vstack(
        [extract_text_features(pa.array([text])) for text in texts]
    )
    assert (extract_text_features(pa.array(texts)) == unbatched_features).all()


def test_quality_model_predicts_held_out_grades(spark, chance):
    grades = [i % 4 for i in range(800)]
    # Simulate lower grades by corrupting a larger fraction of words with symbols.
    texts = [
        " ".join(
            word + "#$" * (chance.random() > grade / 3) for word in words(chance, 150)
        )
        for grade in grades
    ]
    docs = documents(spark, texts + EDGE_CASE_TEXTS)
    rating_rows = [*enumerate(grades[:600]), (601, None)]
    ratings = spark.createDataFrame(rating_rows, "doc_id long, grade int")
    graded = grade_quality(docs, fit_quality(docs, ratings), min_grade=2)
    results = collect_sorted(graded, "expected_grade", "tail_probability", "kept")
    predicted, tail_probs, kept = np.array(results).T
    assert np.abs(predicted[600:800] - grades[600:]).mean() < 0.35
    assert (kept[600:800] == (np.array(grades[600:]) >= 2)).mean() > 0.95
    assert (
        (tail_probs >= 0) & (tail_probs <= 1) & (predicted >= 0) & (predicted <= 3)
    ).all()


@pytest.mark.parametrize(
    ("ratings", "outcome"), [([], (0, 0, False)), ([(0, 3)], (3, 1, True))]
)
def test_prediction_is_constant_with_fewer_than_two_grades(spark, ratings, outcome):
    docs = documents(spark, ["a", None])
    model = fit_quality(docs, spark.createDataFrame(ratings, "doc_id long, grade int"))
    graded = grade_quality(docs, model)
    assert (
        collect_sorted(graded, "expected_grade", "tail_probability", "kept")
        == [outcome] * 2
    )

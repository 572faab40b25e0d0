"""Toxicity scoring with a convolutional classifier and per-language thresholds."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    min_by,
    posexplode,
    size,
    struct,
    when,
)

from pairgauge.llm.common.arrays import split_text_arrays
from pairgauge.llm.common.rows import (
    join_results,
    select_with_id,
    deduplicate_by_id,
    valid_utf8_text,
    settle,
)
from pairgauge.llm.common.words import BATCH_BYTES
from pairgauge.llm.selection.text_cnn import CnnSettings, TextCnn
from pairgauge.llm.selection.training_sample import (
    TrainingSample,
    SampleLimits,
    draw_sample,
    deduplicate_labels,
)
from pairgauge.operators.skew import lookup_join

THRESHOLD_STEPS = 20
# Penalty, in misclassifications, per unit of distance from the default threshold.
ERRORS_PER_MOVE = 10.0


def _fit_score_column(sample: TrainingSample, settings: CnnSettings) -> Column:
    """Fit a classifier and return a column scoring ``text``, or a constant if a class is absent."""
    if len(set(sample.labels)) < 2:
        return lit(float(sample.labels.max(initial=0)))
    model = TextCnn(sample.texts, sample.labels, settings)

    @arrow_udf("double")
    def predict_toxicity(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array(model.score(texts))
            for texts in split_text_arrays(arrays, BATCH_BYTES)
        )

    return predict_toxicity(valid_utf8_text())


def calibrate_thresholds(scored: DataFrame, default: float) -> DataFrame:
    """Find the ``threshold`` on ``score`` that minimises errors against ``label`` per ``lang``.

    Deviation from the default is penalised, so ties and languages with few labels stay near it.
    """
    grid = lit(
        sorted({default, *(k / THRESHOLD_STEPS for k in range(1, THRESHOLD_STEPS))})
    )
    n_reached = size(F.filter(grid, lambda threshold: col("score") >= threshold))
    counts = scored.groupBy("lang", "label", n_reached.alias("n_reached")).count()
    candidates = counts.select("*", posexplode(grid).alias("number", "threshold"))
    is_misclassified = (col("number") < col("n_reached")) != (col("label") == 1)
    errors = F.sum(when(is_misclassified, col("count")).otherwise(0))
    penalty = ERRORS_PER_MOVE * F.abs(col("threshold") - default)
    costs = candidates.groupBy("lang", "threshold").agg(
        (errors + penalty).alias("cost")
    )
    best_threshold = min_by("threshold", struct("cost", "threshold"))
    return costs.groupBy("lang").agg(best_threshold.alias("threshold"))


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    default_threshold: float = 0.7,
    limits: SampleLimits = SampleLimits(),
    settings: CnnSettings = CnnSettings(),
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``toxic``: non-zero means toxic) and score every document.

    Adds ``score`` (0 to 1, based only on the text), the ``threshold`` for the document's ``lang``,
    and ``kept``, which is true when the score is below the threshold. The network is fitted on a
    sample capped by ``limits``; the thresholds are calibrated on all labelled documents.

    Null or empty texts are scored as having no words. Null or unlabelled languages use the default
    threshold. Null labels are ignored, and conflicting labels resolve to toxic. With no labels
    every score is 0; with only one class every score is that class's label. Rows with a null id are
    dropped, and the rest are deduplicated by id. Other columns pass through unless an output column
    has the same name. Empty input produces an empty result.
    """
    docs = deduplicate_by_id(docs)
    doc_labels = deduplicate_labels(
        select_with_id(labels, toxic=col("toxic").cast("boolean")), "toxic"
    )
    score = _fit_score_column(draw_sample(docs, doc_labels, limits), settings)
    scored = settle(select_with_id(docs, lang=col("lang"), score=score))
    thresholds = settle(
        calibrate_thresholds(scored.join(doc_labels, "doc_id"), default_threshold)
    )
    joined = join_results(
        docs, lookup_join(scored, thresholds, ["lang"], "left").drop("lang")
    )
    threshold = coalesce("threshold", lit(default_threshold))
    return joined.withColumns(
        {"threshold": threshold, "kept": col("score") < threshold}
    )

"""Score text quality by ordinal regression and select documents likely to meet a minimum grade."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from pairgauge.llm.common.arrays import (
    get_byte_lengths,
    iter_bounded_slices,
    split_text_arrays,
)
from pairgauge.llm.common.rows import deduplicate_by_id, valid_utf8_text
from pairgauge.llm.common.words import BATCH_BYTES
from pairgauge.llm.selection.ordinal import (
    N_FEATURES,
    TEXT_BATCH_SIZE,
    OrdinalModel,
    fit_ordinal,
    extract_text_features,
)
from pairgauge.llm.selection.training_sample import (
    SampleLimits,
    draw_sample,
    deduplicate_labels,
)


def fit_quality(
    docs: DataFrame,
    ratings: DataFrame,
    limits: SampleLimits = SampleLimits(),
    penalty: float = 0.3,
) -> OrdinalModel:
    """Fit a quality model on a sample of the documents in ``ratings``, capped by ``limits``.

    ``ratings`` has a ``doc_id`` and an integer ``grade``; higher is better. Null grades are
    ignored, and the highest grade is used if a document has several. Rare grades are oversampled
    and downweighted, so predicted probabilities reflect the full set of rated documents. With a
    single distinct grade the model always predicts that grade; with none it predicts 0.
    """
    sample = draw_sample(
        deduplicate_by_id(docs), deduplicate_labels(ratings, "grade"), limits
    )
    features = np.empty((len(sample.texts), N_FEATURES), np.float32)
    for rows in iter_bounded_slices(
        get_byte_lengths(sample.texts), BATCH_BYTES, TEXT_BATCH_SIZE
    ):
        features[rows] = extract_text_features(sample.texts[rows])
    return fit_ordinal(features, sample.labels, sample.weights, penalty)


def grade_quality(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: int = 1,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``expected_grade`` and ``tail_probability``, the probability of ``min_grade`` or higher.

    ``kept`` is true if that probability is at least ``min_probability``. Scoring needs no shuffle.
    Null or empty text is scored with all-zero features. Rows with a null id are dropped and the
    rest are deduplicated by id. Other columns pass through unless an output column has the same
    name. Empty input returns an empty result.
    """

    @arrow_udf("expected double, tail double")
    def predict_grades(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in split_text_arrays(arrays, BATCH_BYTES, TEXT_BATCH_SIZE):
            predictions = model.judge(extract_text_features(texts), min_grade)
            yield pa.StructArray.from_arrays(predictions, ["expected", "tail"])

    # Mark the UDF nondeterministic so Spark does not rerun it for each downstream filter.
    graded_df = deduplicate_by_id(docs).withColumn(
        "expected_grade", predict_grades.asNondeterministic()(valid_utf8_text())
    )
    expected, tail_prob = (col("expected_grade")[name] for name in ("expected", "tail"))
    return graded_df.withColumns(
        {
            "expected_grade": expected,
            "tail_probability": tail_prob,
            "kept": tail_prob >= min_probability,
        }
    )

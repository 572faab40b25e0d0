"""Sample documents so that token counts match several target marginal distributions at once."""

import logging
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    greatest,
    isnull,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from pairgauge.llm.common.arrays import get_parent_indices, split_text_arrays
from pairgauge.llm.common.rows import deduplicate_by_id, valid_utf8_text
from pairgauge.llm.common.words import BATCH_BYTES, find_words
from pairgauge.llm.selection.raking import Margin, rake

logger = logging.getLogger(__name__)

# Either weights by category, or an exponent applied to each category's token count: 1 preserves
# the current distribution and 0 makes it uniform.
Target = Mapping[object, float] | float

# The contingency table is fitted on the driver and broadcast, so larger tables are rejected.
MAX_CELLS = 500_000
DEVIATION_THRESHOLD = 0.001
TOPIC_WORD_BYTES = 6


def with_size_and_topic(docs: DataFrame, topic_bits: int = 3) -> DataFrame:
    """Add ``n_tokens`` (a word count) and a coarse ``topic`` to a corpus that has neither.

    The topic is a SimHash: each bit is a majority vote over the hashes of the text's long words,
    so texts with similar vocabulary tend to share a topic. A text with no long words has topic 0.
    """

    @arrow_udf("size long, topic int")
    def compute_size_and_topic(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in split_text_arrays(arrays, BATCH_BYTES):
            words = find_words(texts)
            is_long = words.sizes >= TOPIC_WORD_BYTES
            rows = get_parent_indices(words.offsets)[is_long]
            hashes = words._replace(
                starts=words.starts[is_long], sizes=words.sizes[is_long]
            ).hashes()
            topics = np.zeros(len(texts), np.int32)
            for bit in range(topic_bits):
                topics[
                    np.bincount(rows, (hashes >> bit & 1) - 0.5, len(texts)) > 0
                ] += (1 << bit)
            yield pa.StructArray.from_arrays(
                [np.diff(words.offsets), topics], ["size", "topic"]
            )

    # Mark the UDF nondeterministic so Spark does not rerun it for each downstream filter or join.
    annotated_df = docs.withColumn(
        "topic", compute_size_and_topic.asNondeterministic()(valid_utf8_text())
    )
    return annotated_df.withColumns(
        {"n_tokens": col("topic.size"), "topic": col("topic.topic")}
    )


def _build_margin(
    values: pa.ChunkedArray, token_counts: np.ndarray, target: Target
) -> Margin:
    encoded = values.combine_chunks().dictionary_encode(null_encoding="encode")
    categories = encoded.indices.to_numpy()
    names = encoded.dictionary.to_pylist()
    if isinstance(target, Mapping):
        weights = np.array([target.get(name, 0) for name in names], float)
    else:
        weights = (
            np.maximum(np.bincount(categories, token_counts, len(names)), 1) ** target
        )
    if not (np.isfinite(weights) & (weights >= 0)).all():
        raise ValueError("Target weights must be finite and not negative.")
    return Margin(categories, weights)


def _compute_cell_probabilities(
    docs: DataFrame, cell_key: Column, targets: Mapping[str, Target], token_share: float
) -> pd.DataFrame:
    """Compute each cell's sampling ``probability`` from one aggregation over all documents."""
    margin_cols = [col(name).alias(f"margin_{i}") for i, name in enumerate(targets)]
    token_sum = F.sum(greatest("n_tokens", lit(0))).cast("double")
    totals_df = docs.groupBy(cell_key.alias("cell"), *margin_cols).agg(
        token_sum.alias("tokens")
    )
    cells = totals_df.limit(MAX_CELLS + 1).toArrow().sort_by("cell")
    if len(cells) > MAX_CELLS:
        raise ValueError(
            f"The margins form over {MAX_CELLS} cells; group their rare categories."
        )
    token_counts = cells["tokens"].to_numpy()
    probabilities, deviation = rake(
        token_counts,
        [
            _build_margin(cells[f"margin_{i}"], token_counts, target)
            for i, target in enumerate(targets.values())
        ],
        token_share * token_counts.sum(),
    )
    if deviation > DEVIATION_THRESHOLD:
        logger.warning(
            "The targets conflict; one is missed by %.1f%% of the sample.",
            100 * deviation,
        )
    return pd.DataFrame(
        {"cell": cells["cell"].to_numpy(), "probability": probabilities}
    )


def mix_to_targets(
    docs: DataFrame,
    targets: Mapping[str, Target],
    token_share: float = 0.5,
    seed: int = 11,
) -> DataFrame:
    """Sample about ``token_share`` of total ``n_tokens``, matching each target distribution.

    ``targets`` maps columns, such as source, language and topic, to their ``Target``. Adds each
    document's sampling ``probability`` and a ``kept`` flag, derived from a hash of its id so that
    reruns are reproducible.

    Sampling is without replacement: a category with too few tokens is included in full, and the
    others cover the shortfall. If the targets still conflict, the last takes priority and a warning
    is logged. Null is its own category, categories missing from explicit weights are never sampled,
    and null or negative token counts are treated as 0. Nothing is sampled from a corpus with no
    tokens. Rows with a null id are dropped and the rest are deduplicated by id. Other columns pass
    through unless an output column has the same name. Empty input returns an empty result.
    """
    if not targets or not 0 < token_share <= 1:
        raise ValueError(
            "Give at least one target, and a token_share above 0 and at most 1."
        )
    docs = deduplicate_by_id(docs)
    cell_key = xxhash64(
        *[expr for name in targets for expr in (isnull(name), col(name))]
    )
    cell_probabilities = pa.Table.from_pandas(
        _compute_cell_probabilities(docs, cell_key, targets, token_share)
    )
    # Reuse the output column name "kept" for the join key to avoid colliding with input columns.
    lookup_df = broadcast(
        docs.sparkSession.createDataFrame(cell_probabilities).toDF(
            "kept", "probability"
        )
    )
    keyed_df = docs.withColumn("kept", cell_key).drop("probability")
    uniform_draw = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 11) / float(
        1 << 53
    )
    joined_df = keyed_df.join(lookup_df, keyed_df["kept"] == lookup_df["kept"]).drop(
        "kept"
    )
    return joined_df.withColumn("kept", uniform_draw < col("probability"))

"""Size-limited stratified sampling of labelled texts for classifier training."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from pairgauge.llm.common.rows import select_with_id, valid_utf8_text, settle
from pairgauge.sources.small import collect_small

MAX_LABELS = 32


@dataclass(frozen=True)
class SampleLimits:
    """Row and byte limits for a training sample, split evenly across labels.

    Texts over ``max_text_bytes`` are not sampled, since they would slow down every training step
    that included them. They are still scored in full.
    """

    max_rows: int = 6000
    max_bytes: int = 48 << 20
    max_text_bytes: int = 64 << 10
    seed: int = 11


class TrainingSample(NamedTuple):
    """Full texts sorted by id, with their labels and weights (how many rows each represents)."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def deduplicate_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one integer ``label`` per document, ignoring nulls and keeping the maximum."""
    valid_labels = select_with_id(labels, label=col(column).cast("int")).dropna()
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def _select_within_budget(sizes: np.ndarray, budget: int) -> list[int]:
    """Greedily select row indices in order, skipping rows that exceed the remaining budget."""
    selected = []
    for row, size in enumerate(sizes.tolist()):
        if size <= budget:
            selected.append(row)
            budget -= size
    return selected


def draw_sample(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> TrainingSample:
    """Sample documents for each ``label`` in order of hashed id, up to ``limits``.

    Selection uses only id and size, so no text is shuffled and only sampled texts are collected.
    """
    texts = select_with_id(docs, text=valid_utf8_text())
    sizes = texts.select("doc_id", octet_length("text").alias("size"))
    labelled = settle(sizes.join(labels, "doc_id"))
    counts = dict(
        collect_small(labelled.groupBy("label").count(), MAX_LABELS, "distinct labels")
    )
    sampled: dict[int, tuple[int, float]] = {}
    for label, count in counts.items():
        is_eligible = (col("label") == label) & (col("size") <= limits.max_text_bytes)
        sort_key = xxhash64(lit(limits.seed), "doc_id")
        ordered = labelled.filter(is_eligible).orderBy(sort_key, "doc_id")
        candidates = ordered.limit(limits.max_rows // len(counts)).toArrow()
        rows = _select_within_budget(
            candidates["size"].to_numpy(), limits.max_bytes // len(counts)
        )
        sampled |= {
            candidates["doc_id"][row].as_py(): (label, count / len(rows))
            for row in rows
        }

    ids = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(sampled, pa.int64())})
    )
    fetched = (
        texts.join(broadcast(ids), "doc_id", "left_semi").toArrow().sort_by("doc_id")
    )
    meta = np.array(
        [sampled[doc_id] for doc_id in fetched["doc_id"].to_pylist()]
    ).reshape(-1, 2)
    return TrainingSample(
        fetched["text"].combine_chunks(), meta[:, 0].astype(np.int64), meta[:, 1]
    )

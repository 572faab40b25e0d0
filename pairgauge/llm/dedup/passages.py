"""Exact substring deduplication across documents using a bucketed suffix array.

1. Each suffix is assigned an initial bucket by a q-gram near its start (see ``segments``). Buckets
   confined to one document are pruned, which requires shuffling only hashes.
2. The bytes of the remaining suffixes are partitioned by bucket. Skewed buckets are split by
   full-window hash, which keeps identical windows together.
3. Each task applies bucket pointer refinement (see ``suffix_sort``) until every bucket contains
   identical windows. All windows outside the bucket's first document are duplicates.
"""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    count_distinct,
    desc,
    inline,
    length,
    lit,
    substring,
    zip_with,
)

from pairgauge.llm.common.rows import (
    join_results,
    split_into_byte_chunks,
    disable_broadcast,
    select_with_id,
    deduplicate_by_id,
    settle,
    text_or_empty,
)
from pairgauge.llm.common.shared_keys import process_shared_keys
from pairgauge.llm.dedup import segments
from pairgauge.llm.dedup.spans import (
    SPAN_LIST_TYPE,
    SPAN_SCHEMA,
    collect_spans_by_document,
)
from pairgauge.llm.dedup.suffix_sort import GRAM_BYTES

CHUNK_BYTES = 1 << 16
# Split at most this many of the largest buckets, capping the anchors sent to each task at 16 MB.
# Any remaining buckets are sorted without splitting, which gives the same result.
MAX_SPLIT_BUCKETS = 2_000_000


def _find_candidate_passages(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return passages whose suffixes share an initial bucket with another document."""
    n_bytes = texts.agg(F.sum(length("data"))).first()[0] or 0
    chunks = split_into_byte_chunks(texts, CHUNK_BYTES, overlap=min_bytes - 1)
    shared_spans = process_shared_keys(
        chunks.sortWithinPartitions("doc_id", "offset"),
        partial(segments.anchor_records, min_bytes),
        partial(segments.spans_of_records, min_bytes),
        SPAN_SCHEMA,
        expected_records=2
        * n_bytes
        // (min_bytes - segments.get_qgram_size(min_bytes) + 2),
    )
    spans = settle(collect_spans_by_document(shared_spans, "spans"))
    exploded = texts.join(disable_broadcast(spans), "doc_id").select(
        "doc_id", "data", inline("spans")
    )
    start = col("start")
    passages = exploded.withColumn(
        "data", substring("data", start + 1, col("end") - start)
    )
    return split_into_byte_chunks(passages, CHUNK_BYTES, overlap=min_bytes - 1).select(
        "doc_id", (start + col("offset")).alias("offset"), "data"
    )


def _find_skewed_anchors(
    passages: DataFrame, min_bytes: int, bucket_size: int
) -> np.ndarray:
    """Return anchors estimated by sampling to have at least ``bucket_size`` distinct segments."""
    sample = passages.mapInArrow(
        partial(segments.sampled_segments, min_bytes), "anchor long, content long"
    )
    sizes = sample.groupBy("anchor").agg(count_distinct("content").alias("sampled"))
    skewed = sizes.filter(col("sampled") * segments.SAMPLING_INTERVAL >= bucket_size)
    largest = skewed.orderBy(desc("sampled"), "anchor").limit(MAX_SPLIT_BUCKETS)
    return largest.select("anchor").toArrow()["anchor"].to_numpy()


def _find_repeated_spans(
    passages: DataFrame, min_bytes: int, bucket_size: int
) -> DataFrame:
    skewed_anchors = _find_skewed_anchors(passages, min_bytes, bucket_size)
    segment_rows = passages.mapInArrow(
        partial(segments.folded_segments, min_bytes, skewed_anchors),
        segments.SEGMENT_SCHEMA,
    )
    partitioned = segment_rows.repartition("anchor").sortWithinPartitions("anchor")
    return partitioned.mapInArrow(
        partial(segments.repeated_spans, min_bytes), SPAN_SCHEMA
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Remove sorted ``spans`` from ``data``. The casts reinterpret bytes without decoding them."""
    gaps = zip_with(
        array_prepend(spans["end"], 0),
        array_append(spans["start"], length(data)),
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    return array_join(gaps, "").cast("binary")


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 50, bucket_size: int = 1024
) -> DataFrame:
    """Remove passages of at least ``min_bytes`` that also occur in a document with a smaller id.

    Texts are compared as UTF-8 bytes. Matches never cross document boundaries and are all evaluated
    against the original input. A passage repeated only within its first document is kept.

    Adds ``removed_spans`` (maximal spans with ``start`` and exclusive ``end``), ``n_bytes``,
    ``n_removed`` and ``kept_bytes``. A span may split a multibyte character, so decode
    ``kept_bytes`` leniently. Nothing is removed from text that is null, empty or shorter than
    ``min_bytes``. Rows with a null id are dropped and the rest are deduplicated by id. Other columns
    are preserved unless an output column has the same name. Empty input produces an empty result.

    The result is exact. ``bucket_size`` only sets the segment count at which a bucket is split.
    """
    if min_bytes < GRAM_BYTES:
        raise ValueError(f"min_bytes must be at least {GRAM_BYTES}.")
    docs = deduplicate_by_id(docs)
    data = text_or_empty().cast("binary")
    passages = settle(
        _find_candidate_passages(select_with_id(docs, data=data), min_bytes)
    )
    repeated = _find_repeated_spans(passages, min_bytes, bucket_size)
    annotated = join_results(
        docs, settle(collect_spans_by_document(repeated, "removed_spans"))
    )
    spans = coalesce("removed_spans", array().cast(SPAN_LIST_TYPE))
    n_removed = aggregate(
        spans, lit(0), lambda total, span: total + span.end - span.start
    )
    return annotated.withColumn("kept_bytes", data).withColumns(
        {
            "removed_spans": spans,
            "n_bytes": length("kept_bytes").cast("long"),
            "n_removed": n_removed.cast("long"),
            "kept_bytes": _remove_spans(col("kept_bytes"), spans),
        }
    )

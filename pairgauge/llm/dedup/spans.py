"""Merge half-open byte spans ``[start, end)`` within documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct

from pairgauge.llm.common.arrays import is_run_start

SPAN_SCHEMA = "doc_id long, start int, end int"
SPAN_LIST_TYPE = "array<struct<start: int, end: int>>"


def merge_spans(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Sort spans and merge overlapping or adjacent ones within each document."""
    order = np.lexsort((starts, doc_ids))
    doc_ids = doc_ids[order]
    starts = starts[order]
    ends = ends[order]
    doc_offsets = np.cumsum(is_run_start(doc_ids)) << 32
    running_max_end = np.maximum.accumulate(doc_offsets + ends)
    is_span_start = np.ones(len(order), bool)
    is_span_start[1:] = (doc_offsets + starts)[1:] > running_max_end[:-1]
    return pa.record_batch(
        {
            "doc_id": doc_ids[is_span_start],
            "start": starts[is_span_start].astype(np.int32),
            "end": (running_max_end - doc_offsets)[np.roll(is_span_start, -1)].astype(
                np.int32
            ),
        }
    )


def _merge_sorted_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last_span = []
    for batch in batches:
        spans = merge_spans(
            *(
                column.to_numpy()
                for column in pa.concat_batches([*last_span, batch]).columns
            )
        )
        last_span = [spans[-1:]]
        yield spans[:-1]
    yield from last_span


def collect_spans_by_document(spans: DataFrame, output_col: str) -> DataFrame:
    """Return one row per document, with its merged spans as a sorted array in ``output_col``."""
    sorted_df = spans.repartition("doc_id").sortWithinPartitions("doc_id", "start")
    span_array = sort_array(collect_list(struct("start", "end")))
    return (
        sorted_df.mapInArrow(_merge_sorted_spans, SPAN_SCHEMA)
        .groupBy("doc_id")
        .agg(span_array.alias(output_col))
    )

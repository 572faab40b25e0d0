"""Partition the suffixes of a corpus across tasks and find duplicates within each partition.

A *window* is the first ``length`` bytes of a suffix. Its *anchor* is its minimizer, the minimum
hash of its q-grams, so equal windows have equal anchors. Adjacent windows usually share an anchor
and are shuffled together as one *segment* of bytes. Segments with the same anchor form a bucket,
and each bucket can be sorted independently.

The functions here take batches of passages: ``data`` located at ``offset`` in document ``doc_id``.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from pairgauge.llm.common.arrays import (
    to_binary_array,
    to_list_array,
    split_batches,
    get_byte_lengths,
    sliding_uint64,
    flatten_bytes,
    flatten_lists,
    coalesce_batches,
    hash_ranges,
    get_parent_indices,
    mix64,
    generate_odd_multipliers,
    sizes_to_offsets,
    is_run_start,
    ranges,
    varies_in_run,
)
from pairgauge.llm.dedup.spans import merge_spans
from pairgauge.llm.dedup.suffix_sort import sort_suffixes

Batches = Iterator[pa.RecordBatch]

# A segment and its start offsets in one document. A row with null ``data`` instead represents a
# known duplicate span, with its start and end stored in ``starts``.
SEGMENT_SCHEMA = "anchor long, data binary, doc_id long, starts array<int>"

BATCH_BYTES = 1 << 16
COMBINE_BUFFER_BYTES = 16 << 20
# A segment has at most 2**WINDOW_BITS windows.
WINDOW_BITS = 10
# Bucket sizes are estimated by sampling one in this many distinct segments.
SAMPLING_INTERVAL = 32


class SegmentBatch(NamedTuple):
    """Segments stored as byte ranges of a batch, each with its anchor and document offset."""

    data: np.ndarray
    positions: np.ndarray
    sizes: np.ndarray
    anchors: np.ndarray
    doc_ids: np.ndarray
    starts: np.ndarray


def get_qgram_size(length: int) -> int:
    """Return about half a window: long enough to be rare, short enough to fit in many windows."""
    return max(8, length // 16 * 8)


def _min_qgram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Return the minimum q-gram hash of each window in ``data``."""
    blocks = sliding_uint64(data).copy()
    n_grams = len(data) - get_qgram_size(length) + 1
    hashes = np.zeros(n_grams, np.uint64)
    for i, multiplier in enumerate(
        generate_odd_multipliers(get_qgram_size(length) // 8)
    ):
        hashes += blocks[8 * i : 8 * i + n_grams] * multiplier
    grams_covered = 1
    grams_per_window = length - get_qgram_size(length) + 1
    while grams_covered < grams_per_window:
        step = min(grams_covered, grams_per_window - grams_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        grams_covered += step
    return hashes


def _iter_segment_batches(
    passages: Batches, length: int, crowded: pd.Index | None = None
) -> Iterator[SegmentBatch]:
    """Segment passages. Windows with a skewed anchor (``crowded``) are keyed by their own hash."""
    for batch in split_batches(passages, "data", BATCH_BYTES):
        data, offsets = flatten_bytes(batch["data"])
        if len(data) < length:
            continue
        minimizers = _min_qgram_hashes(data, length)
        if crowded is not None and len(crowded):
            skewed = np.flatnonzero(
                crowded.get_indexer(mix64(minimizers).view(np.int64)) >= 0
            )
            minimizers[skewed] = hash_ranges(data, skewed, np.full(len(skewed), length))
        stops = np.maximum(offsets[1:] - length + 1, offsets[:-1])
        is_boundary = np.append(is_run_start(minimizers), True)
        is_boundary[np.minimum(np.append(offsets, stops), len(minimizers))] = True
        is_boundary[:: 1 << WINDOW_BITS] = True
        boundaries = np.flatnonzero(is_boundary)
        rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        in_passage = boundaries[:-1] < stops[rows]
        positions = boundaries[:-1][in_passage]
        rows = rows[in_passage]
        yield SegmentBatch(
            data,
            positions,
            sizes=np.diff(boundaries)[in_passage] + length - 1,
            anchors=mix64(minimizers[positions]),
            doc_ids=batch["doc_id"].to_numpy()[rows],
            starts=positions - offsets[rows] + batch["offset"].to_numpy()[rows],
        )


def anchor_records(length: int, passages: Batches) -> Batches:
    """Yield each segment's anchor, document id, and packed start and size, omitting its bytes."""
    for segments in _iter_segment_batches(passages, length):
        packed = segments.starts << WINDOW_BITS | segments.sizes - length
        yield pa.record_batch(
            {"key": segments.anchors, "owner": segments.doc_ids, "value": packed}
        )


def spans_of_records(
    length: int, doc_ids: np.ndarray, places: np.ndarray
) -> pa.RecordBatch:
    starts, extra_windows = np.divmod(places, 1 << WINDOW_BITS)
    return merge_spans(doc_ids, starts, starts + extra_windows + length)


def sampled_segments(length: int, passages: Batches) -> Batches:
    """Yield anchors and hashes of segments, sampled by content so duplicates are treated alike."""
    for segments in _iter_segment_batches(passages, length):
        hashes = mix64(
            hash_ranges(segments.data, segments.positions, segments.sizes)
        ).view(np.int64)
        batch = pa.record_batch(
            {"anchor": segments.anchors.view(np.int64), "content": hashes}
        )
        yield batch.filter(hashes % SAMPLING_INTERVAL == 0)


def _build_record_batch(
    anchors: np.ndarray,
    data: pa.Array,
    doc_ids: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "anchor": anchors.view(np.int64),
            "data": data.cast(pa.binary()),
            "doc_id": doc_ids,
            "starts": to_list_array(starts.astype(np.int32), sizes_to_offsets(counts)),
        }
    )


def _to_record_batch(cut: SegmentBatch) -> pa.RecordBatch:
    data = to_binary_array(
        cut.data[ranges(cut.positions, cut.sizes)], sizes_to_offsets(cut.sizes)
    )
    return _build_record_batch(
        cut.anchors, data, cut.doc_ids, cut.starts, np.ones_like(cut.starts)
    )


def _fold(segments: pa.RecordBatch) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Deduplicate segments, keeping the lowest ``doc_id``; also return the duplicates' spans."""
    encoded = segments["data"].dictionary_encode()
    codes = encoded.indices.to_numpy()
    n_distinct = len(encoded.dictionary)
    doc_ids = segments["doc_id"].to_numpy()
    anchors = np.empty(n_distinct, np.int64)
    anchors[codes] = segments["anchor"].to_numpy()
    min_doc_ids = np.full(n_distinct, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)

    starts, offsets = flatten_lists(segments["starts"])
    rows = get_parent_indices(offsets)
    codes, doc_ids = codes[rows], doc_ids[rows]
    is_duplicate = doc_ids > min_doc_ids[codes]
    first_doc_starts = starts[~is_duplicate][
        np.argsort(codes[~is_duplicate], kind="stable")
    ]
    counts = np.bincount(codes[~is_duplicate], minlength=n_distinct)
    ends = starts + get_byte_lengths(encoded.dictionary)[codes]
    return (
        _build_record_batch(
            anchors, encoded.dictionary, min_doc_ids, first_doc_starts, counts
        ),
        merge_spans(doc_ids[is_duplicate], starts[is_duplicate], ends[is_duplicate]),
    )


def folded_segments(length: int, crowded: np.ndarray, passages: Batches) -> Batches:
    """Segment passages and deduplicate map-side, emitting duplicates as spans without bytes."""
    segment_batches = _iter_segment_batches(passages, length, pd.Index(crowded))
    for segments in coalesce_batches(
        map(_to_record_batch, segment_batches), COMBINE_BUFFER_BYTES
    ):
        distinct, duplicates = _fold(segments)
        yield distinct
        doc_ids, starts, ends = (column.to_numpy() for column in duplicates.columns)
        bounds = np.column_stack([starts, ends]).ravel()
        counts = np.full(len(duplicates), 2)
        yield _build_record_batch(
            mix64(doc_ids + starts), pa.nulls(len(duplicates)), doc_ids, bounds, counts
        )


def _find_repeated_windows(segments: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return spans of windows that also occur in an earlier document. Buckets must be complete."""
    in_multi_doc_bucket = varies_in_run(
        segments["anchor"].to_numpy(), segments["doc_id"].to_numpy()
    )
    segments = segments.filter(in_multi_doc_bucket)
    doc_ids = segments["doc_id"].to_numpy()
    data, byte_offsets = flatten_bytes(segments["data"])
    _, pointers = sort_suffixes(data, length)

    n_windows = np.diff(byte_offsets) - length + 1
    windows = ranges(byte_offsets[:-1], n_windows)
    rows = get_parent_indices(sizes_to_offsets(n_windows))
    min_doc_ids = np.full(len(data) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, pointers[windows], doc_ids[rows])
    is_duplicate = doc_ids[rows] > min_doc_ids[pointers[windows]]
    window_offsets = (windows - byte_offsets[rows])[is_duplicate]
    relative_spans = merge_spans(
        rows[is_duplicate], window_offsets, window_offsets + length
    )

    rows, span_starts, span_ends = (
        column.to_numpy() for column in relative_spans.columns
    )
    starts, offsets = flatten_lists(segments["starts"].take(rows))
    span_ids = get_parent_indices(offsets)
    return merge_spans(
        doc_ids[rows[span_ids]],
        starts + span_starts[span_ids],
        starts + span_ends[span_ids],
    )


def repeated_spans(length: int, batches: Batches) -> Batches:
    """Yield duplicate spans from segments sorted by anchor.

    Only one batch and the distinct segments of its last bucket are held in memory at a time.
    """
    last_bucket = []
    for batch in batches:
        known_spans = batch.filter(batch["data"].is_null())
        bounds, _ = flatten_lists(known_spans["starts"])
        yield merge_spans(known_spans["doc_id"].to_numpy(), bounds[::2], bounds[1::2])
        buffered = [bucket.cast(batch.schema) for bucket in last_bucket]
        distinct, duplicates = _fold(pa.concat_batches([*buffered, batch.drop_null()]))
        yield duplicates
        anchors = distinct["anchor"].to_numpy()
        in_last_bucket = anchors == anchors[-1:]
        last_bucket = [distinct.filter(in_last_bucket)]
        yield _find_repeated_windows(distinct.filter(~in_last_bucket), length)
    yield from (_find_repeated_windows(bucket, length) for bucket in last_bucket)

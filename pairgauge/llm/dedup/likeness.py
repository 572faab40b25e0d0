"""Near-duplicate similarity criteria and the matching steps that run within a single task."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

from pairgauge.llm.common.arrays import (
    to_list_array,
    split_batches,
    flatten_lists,
    get_parent_indices,
    sizes_to_offsets,
)
from pairgauge.llm.common.words import BATCH_BYTES
from pairgauge.llm.dedup.alignment import is_within_edit_distance
from pairgauge.llm.dedup.order_minhash import label_occurrences, hash_shingles, sketches

Batches = Iterator[pa.RecordBatch]

SKETCH_SCHEMA = "doc_id long, fingerprint binary, n_shingles long, keys array<long>"
# Prevents floating-point error from rejecting a ratio that is exactly at the threshold.
ROUNDING_TOLERANCE = 1e-9


class _HashSets:
    """A collection of hash sets that supports one-to-many intersection counts."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        codes, uniques = pd.factorize(values)
        self.members = np.split(codes, offsets[1:-1])
        self.sizes = np.diff(offsets)
        self.marked = np.zeros(len(uniques), np.int32)

    def overlaps(self, index: int, others: np.ndarray) -> np.ndarray:
        if not len(others):
            return np.zeros(0, np.int32)
        self.marked[self.members[index]] = 1
        hits = self.marked[
            np.concatenate([self.members[other] for other in others.tolist()])
        ]
        self.marked[self.members[index]] = 0
        return np.add.reduceat(hits, sizes_to_offsets(self.sizes[others])[:-1])


@dataclass(frozen=True)
class NearDuplicateMatcher:
    """Matches texts whose shingle sequences have an edit similarity of at least ``threshold``.

    Edit similarity is 1 - edit distance / longer length. A pair exactly at the default threshold
    shares two thirds of its shingles, so it matches on at least one of 24 three-shingle sketches
    with probability 0.9998. Recall is higher for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_sketches: int = 24
    sample_size: int = 3
    seed: int = 11

    def sketch(self, batches: Batches) -> Batches:
        """Compute each text's sketches as bucket ``keys`` and a ``fingerprint`` of all shingles."""
        for batch in split_batches(batches, "text", BATCH_BYTES):
            hashes, offsets = hash_shingles(batch["text"], self.shingle_words)
            keys = sketches(
                hashes, offsets, self.n_sketches, self.sample_size, self.seed
            )
            fingerprints = [
                xxhash.xxh3_128_digest(seq) for seq in np.split(hashes, offsets[1:-1])
            ]
            key_offsets = np.arange(len(batch) + 1) * self.n_sketches
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": pa.array(fingerprints, pa.binary()),
                    "n_shingles": np.diff(offsets),
                    "keys": to_list_array(keys.view(np.int64).ravel(), key_offsets),
                }
            )

    def shingle_records(self, batches: Batches) -> Batches:
        """Emit a record per labelled shingle, with class id as ``owner`` and doc id as ``value``."""
        for batch in split_batches(batches, "text", BATCH_BYTES):
            hashes, offsets = hash_shingles(batch["text"], self.shingle_words)
            row_indices = get_parent_indices(offsets)
            yield pa.record_batch(
                {
                    "key": label_occurrences(hashes, offsets),
                    "owner": batch["class_id"].take(row_indices),
                    "value": batch["doc_id"].take(row_indices),
                }
            )

    def merge_classes(
        self, docs: pa.RecordBatch, labels: np.ndarray, n_left: int | None = None
    ) -> np.ndarray:
        """Return cluster labels after merging near duplicates that share a bucket key.

        Merged clusters take the smallest label. If ``n_left`` is set, only the first ``n_left``
        documents are compared with the rest. A pair is aligned only if it is still in different
        clusters and shares enough shingles to reach the threshold.
        """
        hashes, offsets = hash_shingles(docs["text"], self.shingle_words)
        sequences = np.split(hashes, offsets[1:-1])
        shingle_sets = _HashSets(label_occurrences(hashes, offsets), offsets)
        key_sets = _HashSets(*flatten_lists(docs["keys"]))
        labels = labels.copy()
        for i in range(n_left or len(docs)):
            candidates = np.arange(n_left or i + 1, len(docs))
            candidates = candidates[labels[candidates] != labels[i]]
            candidates = candidates[key_sets.overlaps(i, candidates) > 0]
            max_lengths = np.maximum(
                shingle_sets.sizes[candidates], shingle_sets.sizes[i]
            )
            limits = (max_lengths * (1 - self.threshold) + ROUNDING_TOLERANCE).astype(
                np.int64
            )
            can_match = max_lengths - shingle_sets.overlaps(i, candidates) <= limits
            for j, limit in zip(
                candidates[can_match].tolist(), limits[can_match].tolist()
            ):
                min_label, max_label = sorted((labels[i], labels[j]))
                if min_label != max_label and is_within_edit_distance(
                    sequences[i], sequences[j], limit
                ):
                    labels[labels == max_label] = min_label
        return labels

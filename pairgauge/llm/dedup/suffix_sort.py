"""Depth-limited suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

import numpy as np

from pairgauge.llm.common.arrays import sliding_uint64, is_run_start

GRAM_BYTES = 8


def sort_suffixes(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``data`` by their first ``depth`` bytes (at least ``GRAM_BYTES``).

    Returns the suffix array and each position's bucket pointer: the 1-based start of its bucket in
    that array. Two positions with at least ``depth`` bytes remaining have the same pointer if and
    only if their first ``depth`` bytes are equal.

    Suffixes are first bucketed by q-gram. Each unresolved bucket is then sorted by the pointers at
    an offset into its suffixes. Each pass reads the pointers updated by the previous pass, so the
    sorted depth doubles. Singleton buckets are skipped in later passes.
    """
    qgrams = sliding_uint64(data).byteswap()
    suffixes = np.argsort(qgrams)
    keys = qgrams[suffixes]
    active_indices = np.arange(len(data))
    pointers = np.zeros(len(data) + depth, np.int64)
    sorted_depth = GRAM_BYTES
    while len(active_indices):
        is_bucket_start = is_run_start(keys)
        pointers[suffixes[active_indices]] = (
            np.maximum.accumulate(active_indices * is_bucket_start) + 1
        )
        if sorted_depth >= depth:
            break
        active_indices = active_indices[
            ~(is_bucket_start & np.append(is_bucket_start[1:], True))
        ]
        unresolved = suffixes[active_indices]
        offset = min(sorted_depth, depth - sorted_depth)
        keys = pointers[unresolved] << 32 | pointers[unresolved + offset]
        order = np.argsort(keys)
        suffixes[active_indices], keys = unresolved[order], keys[order]
        sorted_depth += offset
    return suffixes, pointers[: len(data)]

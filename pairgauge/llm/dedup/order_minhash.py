"""Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019) over word shingles.

A text is represented as a sequence of shingles, each labelled with its occurrence index. A sketch
samples the first few labelled shingles under a random permutation and lists them in text order.
Two sketches match only if the texts share those shingles *and* their order, so the collision
probability reflects edit similarity rather than just set overlap.
"""

import numpy as np
import pyarrow as pa

from pairgauge.llm.common.arrays import (
    GOLDEN_GAMMA,
    flatten_bytes,
    hash_ranges,
    get_parent_indices,
    mix64,
    generate_odd_multipliers,
    sizes_to_offsets,
    is_run_start,
    ranges,
)
from pairgauge.llm.common.words import find_words

POSITION_MASK = np.uint64((1 << 32) - 1)


def hash_shingles(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every shingle of ``n_words`` words and return the hashes with per-text offsets.

    A shorter text produces one shingle. So does a text with no words, hashed from its raw bytes.
    """
    words = find_words(texts)
    word_counts = np.diff(words.offsets)
    padded_offsets = sizes_to_offsets(np.maximum(word_counts, n_words))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[ranges(padded_offsets[:-1], word_counts)] = words.hashes()
    data, byte_offsets = flatten_bytes(texts)
    wordless = np.flatnonzero((word_counts == 0) & (np.diff(byte_offsets) > 0))
    padded[padded_offsets[wordless]] = hash_ranges(
        data, byte_offsets[wordless], np.diff(byte_offsets)[wordless]
    )

    window_hashes = np.zeros(len(padded) - n_words + 1, np.uint64)
    for i, multiplier in enumerate(generate_odd_multipliers(n_words)):
        window_hashes += padded[i : i + len(window_hashes)] * multiplier
    n_shingles = np.diff(padded_offsets) - n_words + 1
    return window_hashes[ranges(padded_offsets[:-1], n_shingles)], sizes_to_offsets(
        n_shingles
    )


def label_occurrences(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each shingle together with its occurrence index within its text."""
    order = np.argsort(hashes, kind="stable")
    run_starts = is_run_start(hashes[order]) | is_run_start(
        get_parent_indices(offsets)[order]
    )
    indices = np.arange(len(hashes), dtype=np.uint64)
    prior_counts = np.empty_like(indices)
    prior_counts[order] = indices - np.maximum.accumulate(indices * run_starts)
    return mix64(hashes + (prior_counts + 1) * GOLDEN_GAMMA)


def sketches(
    hashes: np.ndarray,
    offsets: np.ndarray,
    n_sketches: int,
    sample_size: int,
    seed: int,
) -> np.ndarray:
    """Return one hash of the sampled shingles, in text order, per text and random permutation.

    A text with fewer than ``sample_size`` shingles uses all of them, padded with its first shingle.
    """
    labelled = label_occurrences(hashes, offsets)
    positions = np.arange(len(hashes), dtype=np.uint64)
    multipliers = generate_odd_multipliers(n_sketches, seed)
    sampled = np.empty((len(offsets) - 1, n_sketches, sample_size), np.int64)
    for sketch_idx, multiplier in enumerate(multipliers):
        # The high 32 bits are the sort key; the low 32 bits recover the position of the minimum.
        ranked = labelled * multiplier & ~POSITION_MASK | positions
        for sample_idx in range(sample_size):
            argmins = (np.minimum.reduceat(ranked, offsets[:-1]) & POSITION_MASK).view(
                np.int64
            )
            sampled[:, sketch_idx, sample_idx] = argmins
            ranked[argmins] |= ~POSITION_MASK
    ordered_hashes = hashes[np.sort(sampled)]
    return mix64(
        (ordered_hashes * generate_odd_multipliers(sample_size, seed + 1)).sum(axis=2)
        + multipliers
    )

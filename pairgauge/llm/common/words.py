"""Vectorized word tokenization and hashing for batches of text, with no per-word Python loop.

A word is a lowercased run of ASCII letters, digits and non-ASCII characters.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pairgauge.llm.common.arrays import flatten_bytes, hash_ranges

# Bytes of text per batch, small enough for the working arrays to fit in the CPU cache.
BATCH_BYTES = 1 << 18


class WordSpans(NamedTuple):
    """Word positions in the lowercased bytes, plus the offsets that group words by text."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, using only its first ``max_bytes`` bytes if set."""
        sizes = self.sizes if max_bytes is None else np.minimum(self.sizes, max_bytes)
        return hash_ranges(self.data, self.starts, sizes)


def find_words(texts: pa.Array) -> WordSpans:
    data, text_offsets = flatten_bytes(pc.utf8_lower(texts))
    is_word_byte = (data >= 0x80) | (data - ord("a") < 26) | (data - ord("0") < 10)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return WordSpans(data, starts, ends - starts, np.searchsorted(starts, text_offsets))

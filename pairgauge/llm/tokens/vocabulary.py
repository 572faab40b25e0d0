"""Tokenizer file loading and a per-task cache of encoded words."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pairgauge.llm.common.arrays import to_list_array, split_text_arrays

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Bytes of text to split into words and look up per batch.
LOOKUP_BYTES = 4 << 20
ENCODE_BATCH_BYTES = 1 << 17
MAX_CACHE_BYTES = 64 << 20


def read_tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Read a tokenizer file from ``folder``, which defaults to ``$TOKENIZER_DIR``.

    The contents are shipped with the tasks, so executors do not need a local copy.
    """
    return (Path(folder or os.environ[TOKENIZER_DIR_ENV_VAR]) / name).read_bytes()


class WordCache:
    """A cache of ``encode_words`` results that is cleared when it exceeds ``MAX_CACHE_BYTES``."""

    def __init__(self, encode_words: Callable[[list[str]], pa.Array]):
        self.encode_words = encode_words
        self._forget()

    def _forget(self) -> None:
        self.words, self.ids = pa.array([], pa.large_string()), pa.array(
            [], pa.list_(pa.int32())
        )

    def encode(self, words: pa.Array, offsets: np.ndarray) -> pa.Array:
        """Return token ids per text, given a flat array of words and each text's offset into it."""
        if self.words.nbytes + self.ids.nbytes > MAX_CACHE_BYTES:
            self._forget()
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary.cast(pa.large_string())
        cache_indices = (
            pc.index_in(distinct_words, self.words).fill_null(-1).to_numpy().copy()
        )
        # Arrow would otherwise retain the memory used by both hash tables.
        pa.default_memory_pool().release_unused()
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(new_words))
        new_ids = [
            self.encode_words(batch.to_pylist())
            for batch in split_text_arrays([new_words], ENCODE_BATCH_BYTES)
        ]
        self.words = pa.concat_arrays([self.words, new_words])
        self.ids = pa.concat_arrays([self.ids, *new_ids])
        ids_by_word = self.ids.take(cache_indices[dict_encoded.indices.to_numpy()])
        return to_list_array(
            ids_by_word.values, ids_by_word.offsets.to_numpy()[offsets]
        )

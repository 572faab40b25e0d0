"""Whole-batch steps on numpy and Arrow arrays, for use inside tasks.

Many lists are held as one flat array and its *offsets*: list i is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The constants of the SplitMix64 generator: its step and its two multipliers.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_FACTORS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
HASH_BATCH_SIZE = 1 << 16


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that every bit depends on all others."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * MIX_FACTORS[0]
    values = (values ^ (values >> 27)) * MIX_FACTORS[1]
    return values ^ (values >> 31)


def generate_odd_multipliers(count: int, seed: int = 0) -> np.ndarray:
    """Pseudo-random odd numbers; multiplying by one of them permutes the 64-bit integers."""
    return (
        mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA + np.uint64(seed))
        | 1
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each value, the number of the list that it is in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before; the first does."""
    opens = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=opens[1:])
    return opens


def varies_in_run(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each row's run of equal keys has more than one distinct value."""
    opens = is_run_start(keys)
    run = np.cumsum(opens)
    varies = np.zeros(len(keys) + 1, bool)
    varies[run[is_run_start(values) & ~opens]] = True
    return varies[run]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of strings or binaries without nulls. The bytes are not copied."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets of lists of numbers."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For each position, its next eight bytes as one little-endian number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_ranges(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each of the given ranges of bytes, none of which may be empty."""
    blocks = sliding_uint64(data)
    hashes = np.empty(len(starts), np.uint64)
    for first in range(0, len(starts), HASH_BATCH_SIZE):
        part = slice(first, first + HASH_BATCH_SIZE)
        counts = (sizes[part] + 7) >> 3
        passed = ranges(np.zeros_like(counts), counts) << 3
        left = np.repeat(sizes[part], counts) - passed
        values = blocks[np.repeat(starts[part], counts) + passed]
        values &= LOW_BYTE_MASKS[np.minimum(left, 8)]
        values += left.astype(np.uint64) * GOLDEN_GAMMA
        hashes[part] = np.add.reduceat(mix64(values), sizes_to_offsets(counts)[:-1])
    return hashes


def iter_bounded_slices(
    sizes: np.ndarray, max_size: int, max_rows: int = 1 << 30
) -> Iterator[slice]:
    """Cut rows into slices within both limits. A row beyond the size is a slice of its own."""
    offsets, first = sizes_to_offsets(sizes), 0
    while first < len(sizes):
        fitting = np.searchsorted(offsets, offsets[first] + max_size, "right") - 1
        stop = int(min(max(fitting, first + 1), first + max_rows))
        yield slice(first, stop)
        first = stop


def get_byte_lengths(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def split_text_arrays(
    arrays: Iterable[pa.Array], max_bytes: int, max_rows: int = 1 << 30
) -> Iterator[pa.Array]:
    """The same texts in smaller arrays, which bounds the memory that working on them takes."""
    for texts in arrays:
        yield from (
            texts[rows]
            for rows in iter_bounded_slices(
                get_byte_lengths(texts), max_bytes, max_rows
            )
        )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about ``max_bytes`` in one text or binary column."""
    for batch in batches:
        yield from (
            batch[rows]
            for rows in iter_bounded_slices(get_byte_lengths(batch[column]), max_bytes)
        )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: float
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at least ``min_bytes``, but for the last."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= min_bytes:
            whole, held, size = pa.concat_batches(held), [], 0
            yield whole
    if held:
        yield pa.concat_batches(held)

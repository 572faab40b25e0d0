"""Token id storage using directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Ids are assigned codes by descending frequency, and each code is split into chunks of a few bits.
Level 0 holds the lowest chunk of every token, level 1 the next chunk of those that need one, and so
on. A continuation bitmap per level marks the tokens that have another chunk. The number of set bits
before a token's bit (its rank) is its position in the next level, and a rank directory provides it
in two small reads. Any token can therefore be read without decoding the others.

A file consists of ``MAGIC``, the JSON header size as four bytes, the header, and the sections whose
offsets it lists: ``doc_ids`` and ``doc_offsets`` (64 bits), ``symbols`` (the id for each code, 32
bits), and per level ``chunks``, ``more`` and ``ranks`` (32 bits). All values are little-endian.
"""

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from pairgauge.llm.common.arrays import sizes_to_offsets

MAGIC = b"DAC1"
CHUNK_BITS = (8, 2, 2, 4, 8, 8)
# Number of bitmap bits covered by each rank directory entry.
RANK_BLOCK = 512


def check_chunk_bits(chunk_bits: Sequence[int]) -> None:
    if not set(chunk_bits) <= {1, 2, 4, 8} or sum(chunk_bits) < 32:
        raise ValueError("Chunks must have 1, 2, 4 or 8 bits, and at least 32 in all.")


def _pack_bits(values: np.ndarray, bits: int) -> np.ndarray:
    """Pack the lowest ``bits`` bits of each value into bytes."""
    per_byte = 8 // bits
    fields = np.pad(
        values.astype(np.uint8) & (1 << bits) - 1, (0, -len(values) % per_byte)
    )
    return np.bitwise_or.reduce(
        [fields[k::per_byte] << k * bits for k in range(per_byte)]
    )


def _unpack_bits(packed: np.ndarray, bits: int) -> np.ndarray:
    if bits == 1:
        return np.unpackbits(packed, bitorder="little")
    return np.stack(
        [packed >> shift & (1 << bits) - 1 for shift in range(0, 8, bits)], axis=1
    ).ravel()


def _encode_levels(
    codes: np.ndarray, chunk_bits: Sequence[int]
) -> list[dict[str, np.ndarray]]:
    """Build the sections for as many levels as the codes need. The last level has no bitmap."""
    levels = []
    for bits in chunk_bits:
        levels.append({"chunks": _pack_bits(codes, bits)})
        codes = codes >> bits
        has_more = codes > 0
        if not has_more.any():
            break
        bitmap = np.packbits(has_more, bitorder="little")
        ranks = sizes_to_offsets(np.bitwise_count(bitmap))
        levels[-1] |= {"more": bitmap, "ranks": ranks[:: RANK_BLOCK // 8].astype("<u4")}
        codes = codes.compress(has_more)
    return levels


def write_codes(
    sink: pa.NativeFile,
    doc_ids: np.ndarray,
    token_ids: np.ndarray,
    offsets: np.ndarray,
    chunk_bits: Sequence[int] = CHUNK_BITS,
) -> None:
    """Write documents to ``sink`` from a flat array of token ids and per-document offsets."""
    counts = np.zeros(token_ids.max() + 1, np.int64)
    np.add.at(counts, token_ids, 1)
    symbols = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    id_to_code = np.zeros(len(counts), np.uint32)
    id_to_code[symbols] = np.arange(len(symbols))
    levels = _encode_levels(id_to_code[token_ids], chunk_bits)
    sections = {
        "doc_ids": doc_ids.astype("<i8"),
        "doc_offsets": offsets.astype("<i8"),
        "symbols": symbols.astype("<i4"),
        **{
            f"{name}{n}": data
            for n, level in enumerate(levels)
            for name, data in level.items()
        },
    }
    section_offsets = sizes_to_offsets(
        np.array([data.nbytes for data in sections.values()])
    ).tolist()
    header = {
        "n_documents": len(doc_ids),
        "n_tokens": len(token_ids),
        "chunk_bits": list(chunk_bits[: len(levels)]),
        "sections": dict(zip(sections, section_offsets)),
    }
    header_bytes = json.dumps(header).encode()
    for data in (
        MAGIC,
        len(header_bytes).to_bytes(4, "little"),
        header_bytes,
        *sections.values(),
    ):
        sink.write(data)


class CodeFileReader:
    """Random-access reader for an open code file. Reads only the bytes each lookup needs."""

    def __init__(self, file: pa.NativeFile):
        preamble = file.read_at(len(MAGIC) + 4, 0)
        if not preamble.startswith(MAGIC):
            raise ValueError("This is not a file of directly addressable codes.")
        header_size = int.from_bytes(preamble[len(MAGIC) :], "little")
        self.file = file
        self.body = len(preamble) + header_size
        self.header = json.loads(file.read_at(header_size, len(preamble)))

    def _items(self, section: str, dtype: str, start: int, count: int) -> np.ndarray:
        item_size = np.dtype(dtype).itemsize
        byte_offset = self.body + self.header["sections"][section] + start * item_size
        return np.frombuffer(
            self.file.read_at(count * item_size, byte_offset), dtype, count
        )

    def _fields(self, section: str, bits: int, start: int, count: int) -> np.ndarray:
        start_byte, skipped = divmod(start, 8 // bits)
        packed = self._items(
            section, "u1", start_byte, ((skipped + count) * bits + 7) // 8
        )
        return _unpack_bits(packed, bits)[skipped : skipped + count]

    def _rank(self, level: int, position: int) -> int:
        """Count the tokens before ``position`` that continue to the next level."""
        block, offset = divmod(position, RANK_BLOCK)
        block_rank = int(self._items(f"ranks{level}", "<u4", block, 1)[0])
        return block_rank + int(
            self._fields(f"more{level}", 1, position - offset, offset).sum()
        )

    def documents(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the file's document ids and their token offsets."""
        count = self.header["n_documents"]
        doc_ids = self._items("doc_ids", "<i8", 0, count)
        return doc_ids, self._items("doc_offsets", "<i8", 0, count + 1)

    def _numbers(self, level: int, start: int, count: int) -> np.ndarray:
        """Decode the bits stored at ``level`` and above for ``count`` tokens from ``start``."""
        bits = self.header["chunk_bits"][level]
        codes = self._fields(f"chunks{level}", bits, start, count).astype(np.uint32)
        if f"more{level}" in self.header["sections"]:
            continued_idx = np.flatnonzero(
                self._fields(f"more{level}", 1, start, count).view(bool)
            )
            if len(continued_idx):
                high_bits = self._numbers(
                    level + 1, self._rank(level, start), len(continued_idx)
                )
                codes[continued_idx] |= high_bits << bits
        return codes

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids from position ``start`` (inclusive) to ``stop`` (exclusive)."""
        if not 0 <= start <= stop <= self.header["n_tokens"]:
            raise IndexError(f"The file has no tokens from {start} to {stop}.")
        if start == stop:
            return np.zeros(0, np.int32)
        codes = self._numbers(0, start, stop - start)
        min_code = int(codes.min())
        max_code = int(codes.max())
        return self._items("symbols", "<i4", min_code, max_code - min_code + 1).take(
            codes - min_code
        )

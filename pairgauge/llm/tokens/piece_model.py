"""A SentencePiece model expressed as piece weights, so that a text's encoding is its best path.

In a unigram model, a piece's weight is its log probability. In a BPE model, a piece sequence is the
encoding of its text if and only if every adjacent pair is the encoding of that pair's text. A piece
has weight 0 if it completes such a pair and minus infinity otherwise, leaving exactly one path.

An out-of-vocabulary character is represented as the piece ``size`` plus its code point, and is
encoded as the ids of its bytes. Without byte fallback, each byte maps to the unknown id, and
encoding collapses consecutive unknown ids into one.
"""

from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from pairgauge.llm.common.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    to_list_array,
    flatten_bytes,
    sizes_to_offsets,
    iter_bounded_slices,
)

SPACE = "▁"
NO_PIECE = -1
# Number of bits needed to hold any piece id or code point.
PIECE_BITS = 22
# SentencePiece scores an unknown character this far below the rarest piece.
UNKNOWN_PENALTY = 10.0
# The validity of piece pairs is cached in a hash table of 2**PAIR_SLOT_BITS slots.
PAIR_SLOT_BITS = 21
DECODE_BATCH_SIZE = 1 << 17


class PieceModel:
    """The vocabulary and weights of a serialised model. Pieces must not span words."""

    def __init__(self, serialised: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(serialised)
        kinds = proto.SentencePiece
        trainer = proto.trainer_spec
        entries = [(piece.piece, piece.type, piece.score) for piece in proto.pieces]
        self.texts = [text for text, _, _ in entries]
        self.size = len(entries)
        self.ids = {
            text: n for n, (text, kind, _) in enumerate(entries) if kind == kinds.NORMAL
        }
        if (
            trainer.model_type not in (trainer.UNIGRAM, trainer.BPE)
            or any(kind in (kinds.USER_DEFINED, kinds.UNUSED) for _, kind, _ in entries)
            or any(SPACE in text.lstrip(SPACE) for text in self.ids)
        ):
            raise ValueError(
                "Only unigram and BPE models are supported, without user-defined or unused "
                "pieces and without pieces that span words."
            )
        self.is_bpe = trainer.model_type == trainer.BPE
        self.has_bytes = trainer.byte_fallback
        self.longest = max(map(len, self.ids))
        scores = np.array([score for _, _, score in entries])
        self.scores = np.append(scores, scores.min() - UNKNOWN_PENALTY)

        self.adds_space = proto.normalizer_spec.add_dummy_prefix
        self.processor = SentencePieceProcessor(model_proto=serialised)
        self.unknown = self.processor.unk_id()
        self.byte_ids = [
            self.processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        proto.normalizer_spec.Clear()
        proto.normalizer_spec.add_dummy_prefix = False
        proto.normalizer_spec.remove_extra_whitespaces = False
        self.verbatim = SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.known_pairs = np.zeros(1 << PAIR_SLOT_BITS, np.int64)

    def normalise(self, text: str) -> str:
        """Apply the model's normalisation, which replaces spaces with ``SPACE``."""
        return self.processor.normalize(text)

    def _text(self, piece: int) -> str:
        if piece == NO_PIECE:
            return ""
        return self.texts[piece] if piece < self.size else chr(piece - self.size)

    def _spelling(self, piece: int) -> list[int]:
        if 0 <= piece < self.size:
            return [piece]
        return [self.byte_ids[byte] for byte in self._text(piece).encode()]

    def _pair_spelling(self, first: int, second: int) -> list[int]:
        ids = self._spelling(first) + self._spelling(second)
        if self.has_bytes:
            return ids
        return [
            curr
            for prev, curr in pairwise([None, *ids])
            if {prev, curr} != {self.unknown}
        ]

    def _stay_apart(self, keys: np.ndarray) -> np.ndarray:
        """Check whether BPE encodes each pair's concatenated text as those same two pieces."""
        pairs = [divmod(key, 1 << PIECE_BITS) for key in keys.tolist()]
        pair_texts = [self._text(a) + self._text(b) for a, b in pairs]
        encoded = zip(pairs, self.verbatim.encode(pair_texts, num_threads=1))
        return np.array([ids == self._pair_spelling(*pair) for pair, ids in encoded])

    def weights(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return the weight of each piece given its predecessor, which may be ``NO_PIECE``."""
        if not self.is_bpe:
            return self.scores[np.minimum(pieces, self.size)]
        keys = prev_pieces.astype(np.int64) << PIECE_BITS | pieces
        slots = (keys.view(np.uint64) * GOLDEN_GAMMA >> 64 - PAIR_SLOT_BITS).view(
            np.int64
        )
        # Each cache slot packs the pair's key, an occupied bit, and whether the pair is valid.
        cached = self.known_pairs[slots]
        if len(misses := np.flatnonzero(cached >> 1 != keys << 1 | 1)):
            inverse, unique_keys = pd.factorize(keys[misses])
            cached[misses] = (unique_keys << 2 | 2 | self._stay_apart(unique_keys))[
                inverse
            ]
            self.known_pairs[slots[misses]] = cached[misses]
        return np.where(cached & 1, 0.0, -np.inf)

    @cached_property
    def _is_gap(self) -> np.ndarray:
        """Lookup by 16-bit byte pair: true if the pair never occurs within a character or piece."""
        data, offsets = flatten_bytes(pa.array(list(self.ids)))
        is_boundary = np.ones((256, 256), bool)
        is_boundary[:, 0x80:0xC0] = False
        interior_idx = np.setdiff1d(np.arange(len(data)), offsets)
        is_boundary[data[interior_idx - 1], data[interior_idx]] = False
        return is_boundary.ravel()

    def split(self, normalised: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at boundaries shared by all paths; return segments and per-text offsets."""
        data, offsets = flatten_bytes(normalised)
        first, second, third = SPACE.encode()
        is_space = np.zeros(len(data) + 1, bool)
        is_space[:-3] = (
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        is_boundary = is_space.copy()
        is_boundary[3:] &= ~is_space[:-3]
        is_boundary[1:-1] |= self._is_gap[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)

    def spell(self, pieces: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Convert lists of pieces to lists of token ids."""
        inverse, unique_pieces = pd.factorize(pieces)
        ids_by_piece = pa.array(
            map(self._spelling, unique_pieces.tolist()), pa.list_(pa.int32())
        )
        id_lists = ids_by_piece.take(inverse)
        return to_list_array(id_lists.values, id_lists.offsets.to_numpy()[offsets])


class PieceDecoder:
    """Decodes batches of token ids into texts."""

    def __init__(self, model: PieceModel):
        surfaces = [text.replace(SPACE, " ").encode() for text in model.texts]
        for token_id in set(range(model.size)).difference(model.ids.values()):
            surfaces[token_id] = model.processor.decode([token_id]).encode()
        for byte, token_id in enumerate(model.byte_ids if model.has_bytes else []):
            surfaces[token_id] = bytes([byte])
        # A text's first piece uses a second set of surface forms, without the dummy prefix space.
        initial_surfaces = [
            surface[1:] if model.adds_space and text.startswith(SPACE) else surface
            for text, surface in zip(model.texts, surfaces)
        ]
        self.surfaces = pa.array(surfaces + initial_surfaces, pa.large_binary())
        self.is_silent = np.array([not surface for surface in surfaces])
        self.size = model.size
        self.unknown = model.unknown

    def _bytes(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        ids = np.where((ids >= 0) & (ids < self.size), ids, self.unknown)
        nonempty_idx = np.append(np.flatnonzero(~self.is_silent[ids]), len(ids))
        first_idx = nonempty_idx[np.searchsorted(nonempty_idx, offsets[:-1])]
        ids[first_idx[first_idx < offsets[1:]]] += self.size
        data, byte_offsets = flatten_bytes(self.surfaces.take(ids))
        return to_binary_array(data, byte_offsets[offsets]).to_pylist()

    def decode(self, id_lists: pa.Array) -> pa.Array:
        sizes, texts = id_lists.value_lengths().fill_null(0).to_numpy(), []
        for batch_slice in iter_bounded_slices(sizes, DECODE_BATCH_SIZE):
            ids = id_lists[batch_slice].flatten().fill_null(NO_PIECE).to_numpy()
            texts += self._bytes(ids, sizes_to_offsets(sizes[batch_slice]))
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

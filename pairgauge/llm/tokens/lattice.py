"""Viterbi decoding of piece lattices in the max-plus semiring.

The *state* at a boundary in a text is the piece covering the preceding character. A chunk's
transfer matrix holds the best weight from each state at its start to each at its end. The max-plus
product of adjacent chunks' matrices is the matrix of their concatenation, and is associative.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from pairgauge.llm.common.arrays import sizes_to_offsets
from pairgauge.llm.tokens.piece_model import NO_PIECE, PIECE_BITS, PieceModel

# A permanently unassigned Unicode code point; every path has a boundary on both sides of it.
SENTINEL_CHAR = "\U0010ffff"


class ViterbiPaths(NamedTuple):
    """The best path weight, last piece and piece length at each position in a sequence batch."""

    origins: np.ndarray
    weights: np.ndarray
    pieces: np.ndarray
    sizes: np.ndarray


class BoundaryStates(NamedTuple):
    """The candidate pieces at a chunk boundary, with their start and end positions."""

    pieces: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class Lattice:
    """Matches a model's pieces in normalised texts and finds the best paths through them."""

    def __init__(self, model: PieceModel):
        self.model = model
        nodes, pieces = {}, [NO_PIECE]
        for text, piece in model.ids.items():
            node = 0
            for character in text:
                node = nodes.setdefault(
                    node << PIECE_BITS | ord(character), len(pieces)
                )
                if node == len(pieces):
                    pieces.append(NO_PIECE)
            pieces[node] = piece
        # A trie: the edge at index n leads to node n + 1, and the root is node 0.
        self.edges = pd.Index(list(nodes))
        self.piece_at = np.array(pieces, np.int32)

    def _pieces_ending(self, text: str, offsets: np.ndarray) -> np.ndarray:
        """Build a table where [i, n] is the piece of length n + 1 ending at character i.

        Pieces never cross the text boundaries given by ``offsets``.
        """
        code_points = np.frombuffer(text.encode("utf-32-le"), np.int32)
        table = np.full((len(code_points), self.model.longest), NO_PIECE, np.int32)
        table[:, 0] = self.model.size + code_points
        positions = np.arange(len(code_points))
        nodes = np.zeros(len(code_points), np.int64)
        text_ends = np.repeat(offsets[1:], np.diff(offsets))
        for depth in range(self.model.longest):
            nodes = (
                self.edges.get_indexer(nodes << PIECE_BITS | code_points[positions]) + 1
            )
            pieces = self.piece_at[nodes]
            table[positions[pieces >= 0], depth] = pieces[pieces >= 0]
            can_extend = (nodes > 0) & (positions + 1 < text_ends[positions])
            if not can_extend.any():
                break
            positions = positions[can_extend] + 1
            nodes = nodes[can_extend]
        return table

    def _walk(
        self,
        table: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        prev_pieces: np.ndarray,
    ) -> ViterbiPaths:
        """Run a batched Viterbi forward pass, with ``prev_pieces`` as the initial states."""
        offsets = sizes_to_offsets(lengths + 1)
        pieces, sizes = np.zeros((2, offsets[-1]), np.int32)
        paths = ViterbiPaths(offsets[:-1], np.full(offsets[-1], -np.inf), pieces, sizes)
        paths.weights[paths.origins], paths.pieces[paths.origins] = 0, prev_pieces
        active = np.arange(len(lengths))
        for step in range(1, lengths.max(initial=0) + 1):
            active = active[lengths[active] >= step]
            candidates = table[starts[active] + step - 1, :step]
            row, column = np.nonzero(candidates >= 0)
            pieces = candidates[row, column]
            dst = paths.origins[active[row]] + step
            src = dst - column - 1
            weights = paths.weights[src] + self.model.weights(paths.pieces[src], pieces)
            np.maximum.at(paths.weights, dst, weights)
            # Ties resolve to the longest piece because it is written last.
            best = np.flatnonzero(weights == paths.weights[dst])
            paths.pieces[dst[best]], paths.sizes[dst[best]] = (
                pieces[best],
                column[best] + 1,
            )
        return paths

    def encode(self, texts: Sequence[str]) -> pa.Array:
        """Return the token ids on each text's best path, backtracking from its end."""
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        offsets = sizes_to_offsets(lengths)
        table = self._pieces_ending("".join(texts), offsets)
        paths = self._walk(table, offsets[:-1], lengths, np.full(len(texts), NO_PIECE))
        on_path = np.zeros(len(paths.sizes), bool)
        positions = paths.origins + lengths
        while len(positions := positions[paths.sizes[positions] > 0]):
            on_path[positions] = True
            positions = positions - paths.sizes[positions]
        piece_offsets = sizes_to_offsets(on_path)[
            np.append(paths.origins, len(on_path))
        ]
        return self.model.spell(paths.pieces[on_path], piece_offsets)

    def _states(self, table: np.ndarray, boundary: int) -> BoundaryStates:
        if boundary == 0:
            return BoundaryStates(*np.array([[NO_PIECE], [0], [0]]))
        window = table[boundary - 1 : boundary - 1 + self.model.longest]
        row, column = np.nonzero(np.triu(window >= 0))
        return BoundaryStates(
            window[row, column], boundary + row - column - 1, boundary + row
        )

    def _without_middle(self, chunk: str) -> str:
        """Replace the text between two boundaries shared by all paths with a sentinel.

        That text adds the same weight to every path, so it is safe to drop.
        """
        margin = self.model.longest
        segments, _ = self.model.split(pa.array([chunk[margin:-margin]]))
        if len(segments) < 3:
            return chunk
        head, tail = (segments[i].as_py().decode() for i in (0, -1))
        return chunk[:margin] + head + SENTINEL_CHAR + tail + chunk[-margin:]

    def transfer(
        self, prefix: str, chunk: str, suffix: str
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a chunk's transfer matrix and how far each exit state extends past its end.

        The matrix is exact up to an additive constant. The chunk must be at least twice as long as
        the longest piece, and ``prefix`` and ``suffix`` must supply a piece's length of context.
        """
        chunk = self._without_middle(chunk)
        text = prefix + chunk + suffix
        end = len(prefix) + len(chunk)
        table = self._pieces_ending(text, np.array([0, len(text)]))
        entry_states = self._states(table, len(prefix))
        exit_states = self._states(table, end)
        paths = self._walk(
            table, entry_states.ends, end - entry_states.ends, entry_states.pieces
        )
        idx = (paths.origins - entry_states.ends)[:, None] + exit_states.starts
        exit_weights = self.model.weights(
            paths.pieces[idx].ravel(), np.tile(exit_states.pieces, len(idx))
        )
        return (
            paths.weights[idx] + exit_weights.reshape(idx.shape),
            exit_states.ends - end,
        )


def max_plus_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def find_best_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the best path's exit state for each chunk of a text.

    Adjacent matrices are multiplied in pairs until one remains. As the recursion unwinds, the
    entry and exit states of each product determine the state between its factors.
    """
    if len(matrices) == 1:
        return [int(matrices[0][0].argmax())]
    pairs = [matrices[i : i + 2] for i in range(0, len(matrices), 2)]
    pair_states = find_best_states(
        [max_plus_product(*pair) if pair[1:] else pair[0] for pair in pairs]
    )
    states = []
    for pair, (entry_state, exit_state) in zip(pairs, pairwise([0, *pair_states])):
        if pair[1:]:
            states.append(int((pair[0][entry_state] + pair[1][:, exit_state]).argmax()))
        states.append(exit_state)
    return states

"""A convolutional text classifier in numpy (based on Kim, 2014).

Each word is embedded using its own hash and the hash of its stem. Filters of several widths are
convolved over the embeddings, each keeps its top k activations across the text (k-max pooling;
Kalchbrenner, Grefenstette and Blunsom, 2014), and a logistic layer combines them. A predictive word
or phrase therefore contributes regardless of text length, and a single occurrence can be
distinguished from several.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from pairgauge.llm.common.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    ranges,
    split_text_arrays,
)
from pairgauge.llm.common.words import BATCH_BYTES, find_words

STEM_BYTES = 6
HASHES_PER_WORD = 2
# Embedding rows shared by out-of-vocabulary hashes. The table's last row is for padding.
SHARED_ROWS = 64
PADDING = -1
# Cap on the occurrences of a hash counted per text, so that no single text dominates.
MAX_TERM_COUNT = 3
# Pseudo-count that smooths each hash's positive rate towards the overall positive rate.
PRIOR_COUNT = 4.0
WORDS_AT_ONCE = 1 << 13
# The decay rates (betas) and epsilon of the Adam optimiser.
ADAM_DECAYS, ADAM_FLOOR = (0.9, 0.999), 1e-6


@dataclass(frozen=True)
class CnnSettings:
    """Network architecture and training hyperparameters.

    Pooling keeps the top ``n_maxima`` activations of each filter. The L2 ``penalty`` keeps the
    network from overfitting to mislabelled texts.
    """

    own_embeddings: int = 1 << 15
    dimensions: int = 4
    widths: Sequence[int] = (1, 2, 3)
    filters_per_width: int = 8
    n_maxima: int = 3
    steps: int = 400
    batch_size: int = 32
    learning_rate: float = 0.02
    embedding_rate: float = 0.003
    penalty: float = 0.003
    seed: int = 11


class _Example(NamedTuple):
    """A training text as embedding row indices, with their leave-one-out log odds ratios."""

    rows: np.ndarray
    evidence: np.ndarray


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a two-row array of word and stem hashes, and the offsets of the texts."""
    words = find_words(texts)
    return (
        np.stack([words.hashes(), words.hashes(STEM_BYTES) + GOLDEN_GAMMA]),
        words.offsets,
    )


def _iter_hashes_by_text(texts: pa.Array) -> Iterator[np.ndarray]:
    for batch in split_text_arrays([texts], BATCH_BYTES):
        hashes, offsets = _hash_words(batch)
        yield from np.split(hashes, offsets[1:-1], axis=1)


def _count_hash_occurrences(texts: pa.Array, labels: np.ndarray) -> pd.DataFrame:
    """Count each hash's ``total`` and ``positive`` occurrences and the ``n_texts`` it occurs in."""
    hashes_by_text = [
        pd.unique(hashes.ravel()) for hashes in _iter_hashes_by_text(texts)
    ]
    vocab, n_texts = np.unique(np.concatenate(hashes_by_text), return_counts=True)
    by_label = np.zeros((2, len(vocab)), np.int32)
    for label, hashes in zip(labels, _iter_hashes_by_text(texts)):
        unique_hashes, counts = np.unique(hashes, return_counts=True)
        by_label[label, np.searchsorted(vocab, unique_hashes)] += np.minimum(
            counts, MAX_TERM_COUNT
        )
    columns = {
        "positive": by_label[1],
        "total": by_label.sum(axis=0),
        "n_texts": n_texts,
    }
    return pd.DataFrame(columns, vocab, copy=False)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * values))


def _log_odds_ratio(
    positive: np.ndarray, total: np.ndarray, share: float
) -> np.ndarray:
    """Return each hash's smoothed log odds ratio against the overall positive rate ``share``."""
    odds = (positive + PRIOR_COUNT * share) / (
        total - positive + PRIOR_COUNT * (1 - share)
    )
    return np.log(odds * (1 - share) / share)


def _select_top_hashes(
    stats: pd.DataFrame, share: float, max_hashes: int
) -> pd.DataFrame:
    """Select the hashes that get dedicated embedding rows. Those seen in one text rank last."""
    scores = np.abs(
        _log_odds_ratio(stats["positive"], stats["total"], share)
    ) * np.sqrt(stats["total"])
    return stats.iloc[np.lexsort([-scores, stats["n_texts"] == 1])[:max_hashes]]


class TextCnn:
    """A binary text classifier. The training labels must include both 0 and 1.

    The first embedding dimension is not trained: it holds the hash's log odds ratio, computed from
    counts. Max pooling propagates gradients to only a few positions per text, so rare predictive
    words would otherwise be slow to learn. During training, a text's own occurrences are excluded
    from those counts (leave-one-out).
    """

    def __init__(
        self, texts: pa.Array, labels: np.ndarray, settings: CnnSettings = CnnSettings()
    ):
        stats = _count_hash_occurrences(texts, labels)
        base_rate = (stats["positive"].sum() + 1) / (stats["total"].sum() + 2)
        stats = _select_top_hashes(stats, base_rate, settings.own_embeddings)
        self.hashes = stats.index
        self.n_maxima = settings.n_maxima
        positive, total, n_texts = np.pad(
            stats.to_numpy(), [(0, SHARED_ROWS + 1), (0, 0)]
        ).T
        # A row used by only one text would leak its label, so train a shared row instead.
        row_map = np.arange(len(total), dtype=np.int32)
        row_map[n_texts == 1] = self._shared_rows(
            stats.index[stats["n_texts"] == 1].to_numpy()
        )

        def build_example(hashes: np.ndarray, label: int) -> _Example:
            rows = row_map[self._rows(hashes)]
            _, inverse, counts = np.unique(
                rows, return_inverse=True, return_counts=True
            )
            held_out = np.minimum(counts[inverse], MAX_TERM_COUNT) * (total[rows] > 0)
            log_odds = _log_odds_ratio(
                positive[rows] - label * held_out, total[rows] - held_out, base_rate
            )
            return _Example(rows, log_odds.astype(np.float16))

        rng = np.random.default_rng(settings.seed)
        self._start_weights(settings, rng)
        self._train(
            list(map(build_example, _iter_hashes_by_text(texts), labels)),
            labels,
            settings,
            rng,
        )
        self.embeddings = self.embeddings.take(row_map, axis=1)
        self.embeddings[0] = _log_odds_ratio(positive, total, base_rate)

    def _start_weights(self, settings: CnnSettings, rng: np.random.Generator) -> None:
        widths = np.repeat(settings.widths, settings.filters_per_width)
        self.span = int(widths.max())
        shape = len(widths), self.span, settings.dimensions, HASHES_PER_WORD
        width_mask = np.arange(self.span)[:, None, None] < widths[:, None, None, None]
        # All filters are zero-padded to the maximum width.
        self.filter_mask = np.broadcast_to(width_mask, shape).reshape(len(widths), -1)
        filters = rng.normal(0, 0.2, self.filter_mask.shape) * self.filter_mask
        self.filters, self.biases = filters.astype(np.float32), np.zeros(
            len(widths), np.float32
        )
        n_rows = len(self.hashes) + SHARED_ROWS + 1
        self.embeddings = rng.normal(0, 0.02, (settings.dimensions, n_rows)).astype(
            np.float32
        )
        self.embeddings[:, PADDING] = 0
        self.output = rng.normal(0, 0.1, (self.n_maxima, len(widths)))
        self.intercept = np.zeros(1)

    def _shared_rows(self, hashes: np.ndarray) -> np.ndarray:
        return len(self.hashes) + (hashes.view(np.int64) & SHARED_ROWS - 1)

    def _rows(self, hashes: np.ndarray) -> np.ndarray:
        vocab_rows = self.hashes.get_indexer(hashes.ravel()).reshape(hashes.shape)
        return np.where(vocab_rows >= 0, vocab_rows, self._shared_rows(hashes)).astype(
            np.int32
        )

    def _padded(
        self, rows: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return rows and offsets, padded so that even an empty text has ``n_maxima`` windows."""
        offsets = sizes_to_offsets(lengths + self.span + self.n_maxima - 1)
        padded = np.full((HASHES_PER_WORD, offsets[-1]), PADDING, np.int32)
        padded[:, ranges(offsets[:-1], lengths)] = rows
        return padded, offsets

    def _windows(self, embedded: np.ndarray) -> np.ndarray:
        """Stack the word embeddings of each sliding window into one column (im2col)."""
        flat = embedded.reshape(-1, embedded.shape[-1])
        n_windows = flat.shape[1] - self.span + 1
        return np.concatenate(
            [flat[:, shift : shift + n_windows] for shift in range(self.span)]
        )

    def _best_places(self, activations: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the positions of the top activations, indexed by text, rank and filter."""
        masked = activations.copy()
        filter_idx = np.arange(len(self.filters))
        top_idx = np.empty((len(offsets) - 1, self.n_maxima, len(filter_idx)), np.int64)
        for i, (start, end) in enumerate(pairwise(offsets)):
            for rank in range(self.n_maxima):
                top_idx[i, rank] = start + masked[
                    :, start : end - self.span + 1
                ].argmax(axis=1)
                masked[filter_idx, top_idx[i, rank]] = -np.inf
        return top_idx

    def _chances(self, pooled: np.ndarray) -> np.ndarray:
        return sigmoid(np.tensordot(pooled, self.output) + self.intercept)

    def _gradients(
        self, examples: list[_Example], labels: np.ndarray
    ) -> list[np.ndarray]:
        """Compute the gradients of the mean log loss, in the order of ``_weights``."""
        lengths = np.array([ex.rows.shape[1] for ex in examples])
        rows, offsets = self._padded(np.hstack([ex.rows for ex in examples]), lengths)
        embedded = self.embeddings.take(rows, axis=1)
        embedded[0][rows != PADDING] = np.hstack(
            [ex.evidence for ex in examples]
        ).ravel()
        windows = self._windows(embedded)
        activations = self.filters @ windows
        top_idx = self._best_places(activations, offsets)
        pooled = np.maximum(
            activations[np.arange(len(self.filters)), top_idx] + self.biases, 0
        )

        d_logits = (self._chances(pooled) - labels) / len(labels)
        d_output = np.tensordot(d_logits, pooled, 1)
        d_pooled = d_logits[:, None, None] * self.output * (pooled > 0)
        d_filters = (
            np.einsum("trf,wtrf->fw", d_pooled, windows[:, top_idx]) * self.filter_mask
        )
        kernels = self.filters.reshape(
            len(self.filters), self.span, -1, HASHES_PER_WORD
        )
        d_words = np.einsum("trf,fsdh->dhtrfs", d_pooled, kernels)
        window_rows = rows[:, top_idx[..., None] + np.arange(self.span)]
        d_embeddings = np.zeros(self.embeddings.shape)
        for dim in range(1, len(d_embeddings)):
            np.add.at(d_embeddings[dim], window_rows.ravel(), d_words[dim].ravel())
        d_embeddings[:, PADDING] = 0
        return [
            d_embeddings,
            d_filters,
            d_pooled.sum(axis=(0, 1)),
            d_output,
            d_logits.sum(),
        ]

    def _weights(self) -> list[np.ndarray]:
        return [self.embeddings, self.filters, self.biases, self.output, self.intercept]

    def _train(
        self,
        examples: list[_Example],
        labels: np.ndarray,
        settings: CnnSettings,
        rng: np.random.Generator,
    ) -> None:
        """Train with Adam and class-balanced sampling, decaying the learning rate to zero."""
        sample_probs = 0.5 / np.bincount(labels)[labels]
        batches = rng.choice(
            len(labels), (settings.steps, settings.batch_size), p=sample_probs
        )
        learning_rates = [settings.embedding_rate, *[settings.learning_rate] * 4]
        penalties = [settings.penalty, settings.penalty, 0, settings.penalty, 0]
        moments = [
            np.zeros((2, *weights.shape), weights.dtype) for weights in self._weights()
        ]
        beta1, beta2 = ADAM_DECAYS
        for step, batch in enumerate(batches, 1):
            gradients = self._gradients([examples[i] for i in batch], labels[batch])
            scale = min(1, 2 - 2 * step / settings.steps) * (1 - beta2**step) ** 0.5
            scale /= 1 - beta1**step
            for weights, gradient, lr, penalty, (first_moment, second_moment) in zip(
                self._weights(), gradients, learning_rates, penalties, moments
            ):
                gradient = gradient + penalty * weights
                first_moment += (1 - beta1) * (gradient - first_moment)
                second_moment += (1 - beta2) * (gradient**2 - second_moment)
                weights -= (
                    lr * scale * first_moment / (np.sqrt(second_moment) + ADAM_FLOOR)
                )

    def _maxima(self, rows: np.ndarray) -> np.ndarray:
        """Return one padded text's top activations by rank and filter, using bounded memory."""
        top_k = np.empty((len(self.filters), 0), np.float32)
        for start in range(0, rows.shape[1] - self.span + 1, WORDS_AT_ONCE):
            chunk = rows[:, start : start + WORDS_AT_ONCE + self.span - 1]
            activations = self.filters @ self._windows(
                self.embeddings.take(chunk, axis=1)
            )
            partitioned = np.partition(np.hstack([top_k, activations]), -self.n_maxima)
            top_k = partitioned[:, -self.n_maxima :]
        return np.sort(top_k).T[::-1]

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each full text, assuming balanced classes."""
        hashes, offsets = _hash_words(texts)
        rows, offsets = self._padded(self._rows(hashes), np.diff(offsets))
        maxima = np.array(
            [self._maxima(rows[:, start:end]) for start, end in pairwise(offsets)]
        )
        return self._chances(np.maximum(maxima + self.biases, 0))

"""Cumulative-link ordinal regression (McCullagh, 1980) on hashed text features.

All grades share one weight vector w. Given ascending thresholds t, the probability that a text's
grade lies above threshold k is sigmoid(w . x - t[k]).
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pairgauge.llm.common.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64,
    flatten_bytes,
    get_parent_indices,
    is_run_start,
    ranges,
)
from pairgauge.llm.common.words import BATCH_BYTES, find_words
from pairgauge.llm.selection.text_cnn import sigmoid

HASH_BITS = 11
N_HASH_BUCKETS = 1 << HASH_BITS
REPEAT_BANDS, LENGTH_BANDS = 10, 16
N_FEATURES = 2 * N_HASH_BUCKETS + REPEAT_BANDS + LENGTH_BANDS
# Maximum number of texts converted to dense feature rows at a time.
TEXT_BATCH_SIZE = 256

LBFGS_MEMORY = 10
LBFGS_STEPS = 150
LBFGS_TOLERANCE = 1e-6
PROBABILITY_FLOOR = 1e-12


def _count_hash_buckets(
    rows: np.ndarray, hashes: np.ndarray, n_rows: int
) -> np.ndarray:
    indices = rows << HASH_BITS | (hashes >> 64 - HASH_BITS).view(np.int64)
    return np.bincount(indices, minlength=n_rows * N_HASH_BUCKETS).reshape(
        n_rows, N_HASH_BUCKETS
    )


def _count_trigrams(texts: pa.Array) -> np.ndarray:
    """Count hashed byte trigrams. Those crossing a text boundary go to an extra, discarded row."""
    data, offsets = flatten_bytes(texts)
    tail_sizes = np.minimum(np.diff(offsets), 2)
    crossings = ranges(offsets[1:] - tail_sizes, tail_sizes)
    grams = sliding_uint64(data)
    counts = np.zeros((len(texts) + 1, N_HASH_BUCKETS), np.int64)
    for start in range(0, len(data), BATCH_BYTES):
        stop = start + BATCH_BYTES
        rows = get_parent_indices(np.clip(offsets, start, stop))
        rows[crossings[(crossings >= start) & (crossings < stop)] - start] = len(texts)
        counts += _count_hash_buckets(
            rows, (grams[start:stop] & 0xFFFFFF) * GOLDEN_GAMMA, len(counts)
        )
    return counts[:-1]


def _sqrt_frequencies(counts: np.ndarray) -> np.ndarray:
    return np.sqrt(
        counts / np.maximum(counts.sum(axis=1, keepdims=True), 1), dtype=np.float32
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature row per full text: hashed byte trigrams and words, repetition and length."""
    words = find_words(texts)
    hashes = words.hashes()
    rows = get_parent_indices(words.offsets)
    n_words = np.diff(words.offsets)
    bigram_hashes = (hashes[:-1] * GOLDEN_GAMMA + hashes[1:] >> 24).view(np.int64)
    bigram_keys = np.sort((rows[1:] << 40 | bigram_hashes)[rows[1:] == rows[:-1]])
    n_repeats = np.bincount(
        bigram_keys[~is_run_start(bigram_keys)] >> 40, minlength=len(texts)
    )
    feature_blocks = [
        _sqrt_frequencies(_count_trigrams(texts)),
        _sqrt_frequencies(_count_hash_buckets(rows, hashes, len(texts))),
        n_repeats[:, None] * REPEAT_BANDS > n_words[:, None] * np.arange(REPEAT_BANDS),
        n_words[:, None] >= 2 ** np.arange(LENGTH_BANDS),
    ]
    return np.hstack(feature_blocks, dtype=np.float32)


def _minimise(
    objective: Callable[[np.ndarray], tuple], params: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with backtracking line search. ``objective`` returns the loss and its gradient."""
    (loss, gradient), history = objective(params), deque(maxlen=LBFGS_MEMORY)
    for _ in range(LBFGS_STEPS):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = direction + step * (
                alpha - grad_diff @ direction / (step @ grad_diff)
            )
        while (trial := objective(params + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction = direction / 2
            if np.abs(direction).max() < LBFGS_TOLERANCE:
                return params
        if direction @ (trial[1] - gradient) > 0:
            history.append((direction, trial[1] - gradient))
        params, improvement, (loss, gradient) = (
            params + direction,
            loss - trial[0],
            trial,
        )
        if improvement < LBFGS_TOLERANCE * loss:
            break
    return params


def _decode_thresholds(raw_thresholds: np.ndarray) -> np.ndarray:
    """Build ascending thresholds from the first threshold and unconstrained (pre-softplus) gaps."""
    return np.cumsum(np.append(raw_thresholds[:1], np.logaddexp(0, raw_thresholds[1:])))


class OrdinalModel(NamedTuple):
    """A fitted model: ascending grades, the thresholds between them and a shared weight vector."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def tails(self, features: np.ndarray) -> np.ndarray:
        """Return P(grade >= g) for each row and grade g, followed by a column of zeros."""
        logits = (features @ self.weights)[:, None] - self.thresholds
        return np.pad(sigmoid(logits), [(0, 0), (1, 1)], constant_values=(1, 0))

    def judge(
        self, features: np.ndarray, min_grade: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Predict each row's expected grade and its probability of ``min_grade`` or higher."""
        tail_probs = self.tails(features)
        return (
            -np.diff(tail_probs) @ self.grades,
            tail_probs[:, np.searchsorted(self.grades, min_grade)],
        )


def fit_ordinal(
    features: np.ndarray,
    ratings: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
) -> OrdinalModel:
    """Maximise the weighted log-likelihood with an L2 penalty of ``penalty / 2 * ||w||^2``.

    With a single distinct grade the model always predicts that grade; with none it predicts 0.
    """
    grades, levels = np.unique(ratings, return_inverse=True)
    n_features = features.shape[1]
    n_thresholds = len(grades) - 1
    if n_thresholds < 1:
        return OrdinalModel(np.append(grades, 0)[:1], np.zeros(0), np.zeros(n_features))
    sample_weights = sample_weights / sample_weights.mean()
    # Mean-centre the scores to decouple them from the thresholds.
    feature_means = features.mean(axis=0, dtype=np.float64)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:n_features]
        raw_thresholds = params[n_features:]
        scores = features @ weights.astype(features.dtype) - feature_means @ weights
        thresholds = np.concatenate(
            [[-np.inf], _decode_thresholds(raw_thresholds), [np.inf]]
        )
        p_at_least = sigmoid(scores - thresholds[levels])
        p_above = sigmoid(scores - thresholds[levels + 1])
        likelihoods = np.maximum(p_at_least - p_above, PROBABILITY_FLOOR)
        grad_lower = sample_weights * p_at_least * (1 - p_at_least) / likelihoods
        grad_upper = -sample_weights * p_above * (1 - p_above) / likelihoods
        grad_scores = -(grad_lower + grad_upper)
        grad_weights = (
            grad_scores.astype(features.dtype) @ features
            - grad_scores.sum() * feature_means
        )
        grad_thresholds = (
            np.bincount(levels, grad_lower)[1:] + np.bincount(levels, grad_upper)[:-1]
        )
        grad_raw = np.cumsum(grad_thresholds[::-1])[::-1] * np.append(
            1, sigmoid(raw_thresholds[1:])
        )
        loss = penalty / 2 * weights @ weights - sample_weights @ np.log(likelihoods)
        return loss / len(levels), np.append(
            grad_weights + penalty * weights, grad_raw
        ) / len(levels)

    solution = _minimise(objective, np.zeros(n_features + n_thresholds))
    weights = solution[:n_features]
    return OrdinalModel(
        grades,
        _decode_thresholds(solution[n_features:]) + feature_means @ weights,
        weights,
    )

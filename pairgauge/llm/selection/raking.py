"""Iterative proportional fitting (Deming and Stephan, 1940) of sampling rates to target margins."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

MAX_ITERATIONS = 1000
TOLERANCE = 1e-9


class Margin(NamedTuple):
    """The category index of each cell and the relative weight of each category."""

    categories: np.ndarray
    weights: np.ndarray


def allocate_budget(
    weights: np.ndarray, available: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate a budget by weight, capping at ``available`` and redistributing any shortfall."""
    exhausted = np.zeros(len(weights), bool)
    while (remaining_weight := weights[~exhausted].sum()) > 0:
        allocation = weights * (budget - available[exhausted].sum()) / remaining_weight
        over_capacity = ~exhausted & (allocation > available)
        if not over_capacity.any():
            return np.where(exhausted, available, allocation)
        exhausted |= over_capacity
    return available * exhausted


def rake(
    tokens: np.ndarray, margins: Sequence[Margin], budget: float
) -> tuple[np.ndarray, float]:
    """Fit per-cell sampling rates so that expected token counts match all margins.

    A cell's weight is the product of one factor per margin, and its rate is that weight capped at
    1. Each margin in turn scales its factors by the ratio of target to expected tokens. Returns
    the rates and the maximum error in any category, as a fraction of the budget.
    """
    eligible = np.logical_and.reduce(
        [weights[categories] > 0 for categories, weights in margins]
    )
    tokens = tokens * eligible
    budget = min(budget, tokens.sum())
    if budget <= 0:
        return np.zeros(len(tokens)), 0.0
    targets = [
        allocate_budget(weights, np.bincount(categories, tokens, len(weights)), budget)
        for categories, weights in margins
    ]
    log_weights = np.full(len(tokens), np.log(budget / tokens.sum()))
    for _ in range(MAX_ITERATIONS):
        max_error = 0.0
        for (categories, _), target in zip(margins, targets):
            sampled_tokens = tokens * np.exp(np.minimum(log_weights, 0))
            expected = np.bincount(categories, sampled_tokens, len(target))
            max_error = max(max_error, np.abs(expected - target).max() / budget)
            factors = np.divide(
                target, expected, np.ones(len(target)), where=expected * target > 0
            )
            log_weights += np.log(factors)[categories]
        if max_error < TOLERANCE:
            break
    return np.exp(np.minimum(log_weights, 0)) * eligible, max_error

"""Bit-parallel banded edit distance.

Each column of the band is encoded as two bit vectors of vertical deltas (Myers, 1999), which shift
down one row per column (Hyyrö, 2003).
"""

from collections.abc import Sequence

import numpy as np

INITIAL_SLACK = 12


def banded_distance(a: Sequence[int], b: Sequence[int], slack: int) -> int:
    """Compute the edit distance from ``a`` to ``b``, restricted to a diagonal band.

    The band covers the diagonals between the start and end corners, plus ``slack`` on each side.
    The result is an upper bound on the true edit distance, and is exact if that distance is at
    most the length difference plus ``2 * slack``.
    """
    upper_width = slack + max(0, len(b) - len(a))
    lower_width = slack + max(0, len(a) - len(b))
    bottom_bit = 1 << upper_width + lower_width
    band_mask = 2 * bottom_bit - 1
    # Virtual rows above the first row cost one edit each and never match.
    vn = (2 << upper_width) - 1
    top_cost = upper_width + 1
    vp = band_mask ^ vn
    symbol_masks: dict[int, tuple[int, int]] = {}
    for column in range(1 - lower_width, len(b) + 1):
        if column + lower_width <= len(a):
            symbol = a[column + lower_width - 1]
            mask, last_column = symbol_masks.get(symbol, (0, column))
            symbol_masks[symbol] = mask >> column - last_column | bottom_bit, column
        if column < 1:
            continue
        mask, last_column = symbol_masks.get(b[column - 1], (0, column))
        matches = mask >> column - last_column
        top_cost += 1 + (vp & 1) - (vn & 1)
        vp, vn = vp >> 1 | bottom_bit, vn >> 1
        d0 = ((matches & vp) + vp ^ vp | matches | vn) & band_mask
        hp = (vn | band_mask ^ (d0 | vp)) << 1 | 1
        vp = ((vp & d0) << 1 | ~(d0 | hp)) & band_mask
        vn = d0 & hp
    score_mask = (2 << len(a) - len(b) + upper_width) - 1
    return top_cost + (vp & score_mask).bit_count() - (vn & score_mask).bit_count()


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    min_length = min(len(a), len(b))
    return int(np.argmax(np.append(a[:min_length] != b[:min_length], True)))


def is_within_edit_distance(a: np.ndarray, b: np.ndarray, max_distance: int) -> bool:
    """Check whether the edit distance is at most ``max_distance``, widening the band as needed."""
    for _ in range(2):
        prefix_length = _common_prefix_length(a, b)
        a = a[prefix_length:][::-1]
        b = b[prefix_length:][::-1]
    max_slack = (max_distance - abs(len(a) - len(b))) // 2
    if max_slack < 0:
        return False
    left = a.tolist()
    right = b.tolist()
    slack = min(INITIAL_SLACK, max_slack)
    while banded_distance(left, right, slack) > max_distance:
        if slack == max_slack:
            return False
        slack = min(8 * slack, max_slack)
    return True

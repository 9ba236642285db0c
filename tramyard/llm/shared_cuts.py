"""Align two tokenizations of the same bytes into token groups, by divide and conquer.

An interval is a pair of token ranges, one per tokenization, that cover the same bytes. It is split
at a shared token boundary, found by binary search as close to its middle as possible, and both
halves are processed recursively. An interval with no shared internal boundary is a group. All
intervals at the same recursion depth are processed in one vectorized step.
"""

import numpy as np


def find_group_ends(
    offsets_a: np.ndarray,
    offsets_b: np.ndarray,
    text_bounds_a: np.ndarray,
    text_bounds_b: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a boolean mask per tokenization that marks the last token of each group.

    In each tokenization, token `i` covers the bytes from `offsets[i]` to `offsets[i + 1]`, and text
    `t` covers the tokens from `text_bounds[t]` to `text_bounds[t + 1]`.
    """
    is_end_a = np.zeros(len(offsets_a) - 1, bool)
    is_end_b = np.zeros(len(offsets_b) - 1, bool)

    def split_intervals(intervals: np.ndarray) -> None:
        start_a, end_a, start_b, end_b = intervals
        split_a, split_b = _find_central_boundaries(offsets_a, offsets_b, intervals)
        is_leaf = split_a < 0
        is_end_a[end_a[is_leaf] - 1] = is_end_b[end_b[is_leaf] - 1] = True
        if len(splittable := np.flatnonzero(~is_leaf)):
            halves = (start_a, split_a, start_b, split_b), (
                split_a,
                end_a,
                split_b,
                end_b,
            )
            subintervals = [
                np.stack([bound[splittable] for bound in half]) for half in halves
            ]
            split_intervals(np.stack(subintervals, axis=2).reshape(4, -1))

    text_intervals = np.stack(
        [text_bounds_a[:-1], text_bounds_a[1:], text_bounds_b[:-1], text_bounds_b[1:]]
    )
    split_intervals(text_intervals[:, np.diff(text_bounds_a) > 0])
    return is_end_a, is_end_b


def _find_central_boundaries(
    offsets_a: np.ndarray, offsets_b: np.ndarray, intervals: np.ndarray
) -> np.ndarray:
    """Find each interval's most central shared boundary.

    Returns the index of the token after that boundary in each tokenization, or -1 if there is none.
    A's token boundaries are checked from the middle outwards, in batches that double in size.
    """
    start_a, end_a, start_b, end_b = intervals
    boundaries = np.full((2, len(start_a)), -1)
    n_candidates = end_a - start_a - 1
    pending = np.flatnonzero((n_candidates > 0) & (end_b - start_b > 1))
    n_checked = 0
    while len(pending):
        steps = np.arange(n_checked, 2 * n_checked + 1)
        shift = np.where(steps % 2, 1, -1) * ((steps + 1) // 2)
        start = start_a[pending, None]
        end = end_a[pending, None]
        idx_a = np.clip((start + end) // 2 + shift, start + 1, end - 1)
        idx_b = np.searchsorted(offsets_b, offsets_a[idx_a])
        is_shared = offsets_b[idx_b] == offsets_a[idx_a]

        is_found = is_shared.any(axis=1)
        nearest = np.flatnonzero(is_found), is_shared[is_found].argmax(axis=1)
        boundaries[:, pending[is_found]] = idx_a[nearest], idx_b[nearest]
        n_checked += len(steps)
        pending = pending[~is_found & (n_candidates[pending] > n_checked)]
    return boundaries

"""Find all maximal-scoring segments of texts and estimate their statistical significance.

See Ruzzo and Tompa, "A linear time algorithm for finding all maximal scoring subsequences" (1999),
and Karlin and Altschul, "Methods for assessing the statistical significance of molecular sequence
features by using general scoring schemes" (1990).
"""

from typing import NamedTuple

import numpy as np

from tramyard.llm.arrays import sizes_to_offsets, run_start_mask

# Scores are summed as fixed-point integers so a text's result does not depend on preceding texts.
_STEPS_PER_UNIT = 1024


class Segments(NamedTuple):
    """Ordered word spans from `first` to `last` inclusive, each with its `text` index and `score`."""

    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    score: np.ndarray


class _Candidate(NamedTuple):
    """A candidate segment with the cumulative scores before (`low`) and after (`high`) it.

    `lower` is the index of the nearest earlier candidate with a smaller `low`.
    """

    first: int
    last: int
    low: int
    high: int
    lower: int


def find_maximal_segments(scores: np.ndarray, text_offsets: np.ndarray) -> Segments:
    """Find, in linear time, every segment whose score cannot be raised by extending or trimming it.

    The scores of text `t` run from `text_offsets[t]` to `text_offsets[t + 1]`. The loop only
    iterates over positive scores.
    """
    prefix_sums = sizes_to_offsets(np.rint(scores * _STEPS_PER_UNIT).astype(np.int64))
    positions = np.flatnonzero(prefix_sums[1:] > prefix_sums[:-1])
    is_first_in_text = run_start_mask(
        np.searchsorted(text_offsets, positions, side="right")
    )
    columns = (
        column.tolist()
        for column in (
            positions,
            prefix_sums[positions],
            prefix_sums[positions + 1],
            is_first_in_text,
        )
    )

    candidates, n_finalized = [], 0
    for position, low, high, is_new_text in zip(*columns):
        n_finalized = len(candidates) if is_new_text else n_finalized
        first, lower_idx = position, len(candidates) - 1
        while lower_idx >= n_finalized and candidates[lower_idx].low >= low:
            lower_idx = candidates[lower_idx].lower
        while lower_idx >= n_finalized and candidates[lower_idx].high < high:
            merged = candidates[lower_idx]
            del candidates[lower_idx:]
            first = merged.first
            low = merged.low
            lower_idx = merged.lower
        candidates.append(_Candidate(first, position, low, high, lower_idx))

    first, last, low, high, _ = (
        np.array(candidates, np.int64).reshape(-1, len(_Candidate._fields)).T
    )
    text_idx = np.searchsorted(text_offsets, first, side="right") - 1
    return Segments(text_idx, first, last, (high - low) / _STEPS_PER_UNIT)


class ChanceLaw(NamedTuple):
    """The Karlin-Altschul null model for segment scores.

    In `n` words, the expected number of segments that score at least `s` by chance is
    `density * n * exp(-decay * s)`. The count is Poisson distributed, so a text's maximum score
    follows a Gumbel distribution.
    """

    density: float
    decay: float

    @classmethod
    def fit(cls, scores: np.ndarray, n_words: int) -> "ChanceLaw":
        """Fit by maximum likelihood on segments of benign text, plus one pseudo-segment of score 1."""
        n_segments = len(scores) + 1
        return cls(n_segments / (n_words + 1), n_segments / (scores.sum() + 1))

    def surprise(self, scores: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Return the negative log p-value of each segment score in a text of `n_words` words."""
        log_expected = np.log(self.density * n_words) - self.decay * scores
        log_clamped = np.maximum(log_expected, -30)
        return log_clamped - log_expected - np.log(-np.expm1(-np.exp(log_clamped)))

"""Weighted MinHash via improved consistent weighted sampling, and weighted Jaccard similarity.

See Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching" (2010). The collision
probability of two vectors equals their weighted Jaccard similarity, sum(min(a, b)) / sum(max(a, b)).
"""

import numpy as np

from tramyard.llm.arrays import splitmix64

# A sparse vector is an array of this dtype with unique features and positive weights.
ENTRY_DTYPE = np.dtype([("feature", "<u8"), ("weight", "<f4")])

# Small enough for the intermediate arrays to fit in the CPU cache.
_FEATURE_BATCH_SIZE = 128


def compute_weighted_minhash(vector: np.ndarray, n_samples: int) -> np.ndarray:
    """Return a signature of `n_samples` independent (feature, quantised weight) sample hashes."""
    sample_idx = np.arange(n_samples)
    min_log_a = np.full(n_samples, np.inf, np.float32)
    signature = np.zeros(n_samples, np.uint64)
    seeds = (
        splitmix64(np.arange(5 * n_samples, dtype=np.uint64))
        .view("<u4")
        .reshape(2, 5, 1, -1)
    )
    for start in range(0, len(vector), _FEATURE_BATCH_SIZE):
        entries = vector[start : start + _FEATURE_BATCH_SIZE]
        uniform = _hash_to_uniform(entries["feature"], seeds)
        # Both r and c follow Gamma(2, 1).
        r = -np.log(uniform[0] * uniform[1])
        c = -np.log(uniform[2] * uniform[3])
        beta = uniform[4]
        t = np.floor(np.log(entries["weight"])[:, None] / r + beta)
        log_a = np.log(c) - r * (t - beta + 1)

        min_idx = log_a.argmin(axis=0)
        quantised_weight = t[min_idx, sample_idx].astype(np.int64).view(np.uint64)
        is_new_min = log_a[min_idx, sample_idx] < min_log_a
        min_log_a = np.minimum(min_log_a, log_a[min_idx, sample_idx])
        signature = np.where(
            is_new_min, entries["feature"][min_idx] + quantised_weight, signature
        )
    return signature


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return a signed 64-bit LSH key per signature and band, salted so bands do not share keys."""
    salted = splitmix64(
        signatures ^ splitmix64(np.arange(signatures.shape[1], dtype=np.uint64))
    )
    banded = salted.reshape(len(signatures), n_bands, signatures.shape[1] // n_bands)
    return banded.sum(axis=2).view(np.int64)


def weighted_jaccard(left: np.ndarray, right: np.ndarray) -> float:
    _, left_idx, right_idx = np.intersect1d(
        left["feature"], right["feature"], assume_unique=True, return_indices=True
    )
    overlap = np.minimum(left["weight"][left_idx], right["weight"][right_idx]).sum(
        dtype=float
    )
    return overlap / (
        left["weight"].sum(dtype=float) + right["weight"].sum(dtype=float) - overlap
    )


def compute_weighted_prefix(
    vector: np.ndarray, max_novelty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features and novelty values of the vector's prefix, for prefix filtering.

    A feature's novelty is the weight before it divided by the remaining weight. The prefix holds
    the features with a novelty of at most `max_novelty`. If all vectors use the same feature
    order, the first feature two vectors share gives an upper bound on their similarity:
    `1 / (1 + novelty_a + novelty_b)`.
    """
    suffix_weights = vector["weight"][::-1].cumsum(dtype=float)[::-1]
    novelty = suffix_weights[0] / suffix_weights - 1
    prefix_length = np.searchsorted(novelty, max_novelty, side="right")
    return vector["feature"][:prefix_length].astype(np.int64), novelty[:prefix_length]


class VectorBatch:
    """A contiguous batch of sparse vectors for vectorised one-to-all weighted Jaccard similarity."""

    def __init__(self, entries: np.ndarray, bounds: np.ndarray):
        features, self._feature = np.unique(entries["feature"], return_inverse=True)
        self._weight = entries["weight"].astype(float)
        self._bounds = bounds
        self._totals = np.add.reduceat(self._weight, bounds[:-1])
        self._dense = np.zeros(len(features))

    def similarities(self, row: int) -> np.ndarray:
        row_slice = slice(self._bounds[row], self._bounds[row + 1])
        self._dense[self._feature[row_slice]] = self._weight[row_slice]
        min_weights = np.minimum(self._dense[self._feature], self._weight)
        self._dense[self._feature[row_slice]] = 0
        overlap = np.add.reduceat(min_weights, self._bounds[:-1])
        return overlap / (self._totals + self._totals[row] - overlap)


def _hash_to_uniform(features: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Deterministically hash each (feature, seed) pair to a uniform value strictly in (0, 1)."""
    low = features.astype(np.uint32)[:, None]
    high = (features >> 32).astype(np.uint32)[:, None]
    # The multipliers come from MurmurHash3's 32-bit finaliser.
    bits = (low ^ seeds[0]) * np.uint32(0x85EBCA6B)
    bits ^= bits >> 15
    bits += high ^ seeds[1]
    bits *= np.uint32(0xC2B2AE35)
    bits ^= bits >> 16
    bits *= np.uint32(0x85EBCA6B)
    return (bits >> 8 | 1).astype(np.float32) * np.float32(2**-24)

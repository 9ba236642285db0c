"""An FM-index over one shard of words, with vectorized batch phrase queries.

See Ferragina and Manzini, "Opportunistic data structures with applications" (2000). The wavelet
tree is laid out level by level, as in Claude, Navarro and Ordóñez, "The wavelet matrix" (2015).
"""

import numpy as np

from tramyard.llm.arrays import sizes_to_offsets, run_start_mask


class RankBitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._blocks = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = sizes_to_offsets(np.bitwise_count(self._blocks))
        self.n_zeros = len(bits) - self._before[-1]

    def look_up(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and the number of set bits before it."""
        blocks = self._blocks[positions >> 6]
        bit_mask = np.uint64(1) << (positions & 63).astype(np.uint64)
        n_ones = self._before[positions >> 6] + np.bitwise_count(
            blocks & (bit_mask - 1)
        )
        return blocks & bit_mask != 0, n_ones


class WaveletTree:
    """A symbol sequence stored as one bit vector per bit level."""

    def __init__(self, symbols: np.ndarray):
        alphabet_size = int(symbols.max()) + 1
        self._levels = []
        for level in range(alphabet_size.bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        run_starts = np.flatnonzero(run_start_mask(symbols))
        self._leaf_starts = np.zeros(alphabet_size, np.int64)
        self._leaf_starts[symbols[run_starts]] = run_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. All `symbols` must be in the tree."""
        for level, bits in enumerate(self._levels):
            _, n_ones = bits.look_up(positions)
            positions = np.where(
                symbols >> level & 1, bits.n_zeros + n_ones, positions - n_ones
            )
        return positions - self._leaf_starts[symbols]

    def look_up(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank at that position."""
        symbols = np.zeros_like(positions)
        for level, bits in enumerate(self._levels):
            is_one, n_ones = bits.look_up(positions)
            symbols[is_one] |= 1 << level
            positions = np.where(is_one, bits.n_zeros + n_ones, positions - n_ones)
        return symbols, positions - self._leaf_starts[symbols]


class FmIndex:
    """A phrase index over positive integer symbols, sampling every `sample_rate`-th position."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = 8):
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        self._first_rows = sizes_to_offsets(np.bincount(text))
        self._preceding = WaveletTree(text[suffix_array - 1])
        is_sampled = suffix_array % sample_rate == 0
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first suffix array row and match count of each phrase sliced from `symbols`.

        Uses backward search: each step prepends one symbol to the phrases that still match.
        """
        in_alphabet = np.isin(
            symbols, np.flatnonzero(np.diff(self._first_rows))[1:], kind="table"
        )
        ranges = np.repeat([[0], [self._first_rows[-1]]], len(starts), axis=1)
        for step in range(1, lengths.max(initial=0) + 1):
            active = np.flatnonzero((lengths >= step) & (ranges[0] < ranges[1]))
            positions = starts[active] + lengths[active] - step
            ranges[:, active[~in_alphabet[positions]]] = 0
            active = active[in_alphabet[positions]]
            symbol = symbols[positions[in_alphabet[positions]]]
            ranges[:, active] = self._first_rows[symbol] + self._preceding.rank(
                symbol, ranges[:, active]
            )
        return ranges[0], ranges[1] - ranges[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row, by LF-mapping back to a sampled row."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        n_steps = 0
        while len(rows):
            is_sampled, sample_idx = self._sampled.look_up(rows)
            positions[pending[is_sampled]] = (
                self._samples[sample_idx[is_sampled]] + n_steps
            )
            symbols, ranks = self._preceding.look_up(rows[~is_sampled])
            rows = self._first_rows[symbols] + ranks
            pending = pending[~is_sampled]
            n_steps += 1
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. `text` must end in a unique zero sentinel.

    Each pass sorts only the suffixes that are still tied, which quickly become rare in prose.
    """
    suffix_array = np.arange(len(text))
    tied = np.arange(len(text))
    rank, prefix_len = text.astype(np.int64), 1
    while len(tied):
        suffixes = suffix_array[tied]
        keys = rank[suffixes] << 32 | rank.take(suffixes + prefix_len, mode="clip")
        sort_order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffixes[sort_order]
        is_run_start = run_start_mask(keys[sort_order])
        rank[suffixes] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        prefix_len *= 2
    return suffix_array

"""Vectorised word tokenisation and hashing for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tramyard.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    to_bytes_and_offsets,
    ragged_indices,
    splitmix64,
)

# Lowercases A-Z and maps non-alphanumeric ASCII characters to zero, the delimiter.
_ALNUM_FOLD_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
# Lowercases A-Z, maps ASCII whitespace to zero, and maps NUL to 0xFF, which never occurs in UTF-8.
_WHITESPACE_FOLD_TABLE = bytes(
    0 if bytes([byte]).isspace() else byte or 0xFF for byte in range(256)
).lower()
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Words(NamedTuple):
    """Word `i` is `data[starts[i]:ends[i]]`. Text `t` has words `bounds[t]` to `bounds[t + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def spellings(self) -> pa.Array:
        return to_binary_array(
            self.data[self.data != 0], sizes_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in eight-byte chunks."""
        hashes = splitmix64(self.heads(8))
        word_idx, chunk_idx = ragged_indices((self.ends - self.starts - 1) >> 3)
        chunk_starts = self.starts[word_idx] + 8 * (chunk_idx + 1)
        chunks = self._read(
            chunk_starts, np.minimum(self.ends[word_idx] - chunk_starts, 8)
        )
        np.add.at(
            hashes, word_idx, splitmix64(chunks ^ splitmix64(chunk_idx.view(np.uint64)))
        )
        return hashes

    def heads(self, n_bytes: int) -> np.ndarray:
        """Return the first `n_bytes` (at most eight) of each word, packed into an integer."""
        return self._read(self.starts, np.minimum(self.ends - self.starts, n_bytes))

    def spans(
        self, first_word: np.ndarray, last_word: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the text index and start and end code point offsets of inclusive word ranges."""
        text_idx = np.searchsorted(self.bounds, first_word, side="right") - 1
        continuation_offsets = np.flatnonzero(self.data >> 6 == 2)
        byte_offsets = np.stack(
            [self.text_starts[text_idx], self.starts[first_word], self.ends[last_word]]
        )
        text_start, start, end = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        return text_idx, start - text_start, end - text_start

    def _read(self, starts: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
        unaligned = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return unaligned[starts] & _PREFIX_BYTE_MASKS[n_bytes]


def split_ascii_words(texts: pa.Array) -> Words:
    """Tokenise into runs of ASCII alphanumerics and non-ASCII characters, lowercasing A-Z."""
    return _split_with_fold_table(texts, _ALNUM_FOLD_TABLE)


def spaced_words(texts: pa.Array) -> Words:
    """Tokenise on ASCII whitespace, keeping punctuation and lowercasing A-Z."""
    return _split_with_fold_table(texts, _WHITESPACE_FOLD_TABLE)


def unicode_words(texts: pa.Array) -> Words:
    """Tokenise into lowercase runs of Unicode letters, digits and marks."""
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pN\pM]", " ")
    return split_ascii_words(pc.utf8_lower(cleaned))


def _split_with_fold_table(texts: pa.Array, fold_table: bytes) -> Words:
    """Translate the bytes with `fold_table` and split on those that map to zero."""
    data, offsets = to_bytes_and_offsets(texts)
    text_starts = offsets + np.arange(len(offsets))
    padded = np.insert(data, offsets[1:], ord(" ")).tobytes() + b" " * 8
    folded = np.frombuffer(padded.translate(fold_table), np.uint8)
    boundaries = np.flatnonzero(np.diff(folded != 0, prepend=False))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return Words(
        folded, starts, ends, np.searchsorted(starts, text_starts), text_starts
    )

"""Tokenize texts with the `tokenizers` library, caching the token ids of each distinct word.

Byte-level BPE never merges across the start of a word. Texts are therefore split there, each
distinct piece is encoded once, and the ids are reassembled with array operations. This gives the
same ids at a fraction of the cost. If a tokenizer fails an equivalence check on a probe text, the
encoder falls back to encoding whole texts.
"""

import os
import re
from array import array
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tramyard.llm.arrays import to_binary_array, to_bytes_and_offsets

ID_DTYPE = np.dtype("<u4")

# Latin and Cyrillic letters, whose category and lowercase form are stable across Unicode versions.
_LETTERS = "".join(
    letter
    for letter in map(chr, [*range(0x250), *range(0x400, 0x460)])
    if letter.isalpha() and len(letter.lower()) == 1
)
_PLAIN_WORD = re.compile(f" ?[{_LETTERS}]+")
_PROBE_TEXT = (
    "It's 12345.6 km,\nto Zürich .\n\n  Go...on, x.y b2b e-mail\t, 東京 now    Да. \n"
)
_CACHE_BYTES = 64 << 20


class Vocabulary(NamedTuple):
    """The contents of a tokenizer file and the end-of-sequence (EOS) id that ends each document."""

    definition: str
    end_id: int


def load_vocabulary(name: str, end_id: int, folder: str | None = None) -> Vocabulary:
    """Read a tokenizer file from `folder` (default: TOKENIZER_DIR) on the driver only."""
    path = Path(folder or os.environ["TOKENIZER_DIR"], name)
    return Vocabulary(path.read_text(encoding="utf-8"), end_id)


class Encoder:
    """Per-task text encoder. Special token strings are treated as ordinary text."""

    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = tokenizer = Tokenizer.from_str(vocabulary.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.n_ids = max(tokenizer.get_vocab_size(), vocabulary.end_id + 1)
        self._end_id = vocabulary.end_id
        self._merge = tokenizer.model.tokenize
        self._spellings = _spellings(tokenizer)
        self._ends_letter, self._ends_visible = _build_char_suffix_tables()

        self._by_word = True
        self._forget()
        ids, _ = self.encode(pa.array([_PROBE_TEXT]))
        self._by_word = (
            ids[:-1].tolist()
            == tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts`, each ending in EOS, and their offsets."""
        data, offsets = to_bytes_and_offsets(texts)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[offsets] = True
        if self._by_word:
            is_split[self._safe_cuts(data)] = True
        split_points = np.flatnonzero(is_split)

        pieces = to_binary_array(data, split_points).dictionary_encode()
        ids, piece_offsets = to_bytes_and_offsets(
            self._recall(pieces.dictionary).take(pieces.indices)
        )
        id_offsets = (
            piece_offsets[np.searchsorted(split_points, offsets)] // ID_DTYPE.itemsize
        )
        ids_with_eos = np.insert(ids.view(ID_DTYPE), id_offsets[1:], self._end_id)
        return ids_with_eos, id_offsets + np.arange(len(id_offsets))

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Find offsets where letters end, whitespace begins, or a word follows a single newline."""
        padded = np.pad(data, 2)
        candidates = np.flatnonzero(data < ord("A"))
        prev_bytes = (padded[candidates], padded[candidates + 1])
        is_newline = data[candidates] == ord("\n")
        starts_whitespace = self._ends_visible[prev_bytes] & (
            is_newline | (data[candidates] == ord(" "))
        )
        line_starts = candidates[starts_whitespace & is_newline] + 1
        first_byte = padded[line_starts + 2]
        second_byte = padded[line_starts + 3]
        starts_word = self._ends_letter[
            first_byte, np.where(first_byte < 0x80, first_byte, second_byte)
        ]
        return np.concatenate(
            [
                candidates[starts_whitespace | self._ends_letter[prev_bytes]],
                line_starts[starts_word],
            ]
        )

    def _recall(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of distinct `pieces`, encoding only the cache misses."""
        if self._known_pieces.nbytes + self._known_ids.nbytes > _CACHE_BYTES:
            self._forget()
        matches = pc.index_in(self._known_pieces, pieces).fill_null(-1).to_numpy()
        cache_idx = np.full(len(pieces), -1)
        cache_idx[matches[matches >= 0]] = np.flatnonzero(matches >= 0)

        misses = pieces.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(matches) + np.arange(len(misses))
        encoded = map(
            self._encode_piece, misses.cast(pa.string()).to_numpy(zero_copy_only=False)
        )
        self._known_pieces = pa.concat_arrays([self._known_pieces, misses])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, pa.array(list(encoded), pa.binary())]
        )
        return self._known_ids.take(cache_idx)

    def _forget(self) -> None:
        self._known_pieces = self._known_ids = pa.array([], pa.binary())

    def _encode_piece(self, piece: str) -> bytes:
        if self._by_word and _PLAIN_WORD.fullmatch(piece):
            ids = [token.id for token in self._merge(piece.translate(self._spellings))]
        else:
            ids = self._tokenizer.encode(piece, add_special_tokens=False).ids
        return array("I", ids).tobytes()


def _spellings(tokenizer: Tokenizer) -> list[str]:
    """Map the code points of letters and a leading space to their normalized, pre-tokenized form."""
    translation_table = [""] * (ord(_LETTERS[-1]) + 1)
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    for char in f" {_LETTERS}":
        text = char if normalizer is None else normalizer.normalize_str(char)
        parts = (
            [(text, None)]
            if pre_tokenizer is None
            else pre_tokenizer.pre_tokenize_str(text)
        )
        translation_table[ord(char)] = "".join(part for part, _ in parts)
    return translation_table


def _build_char_suffix_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build conservative letter and non-whitespace tables, keyed by the last two UTF-8 bytes."""
    is_letter, is_visible = np.zeros((2, 256, 256), bool)
    for encoded in map(str.encode, _LETTERS):
        is_letter[encoded[0] if len(encoded) == 2 else slice(None), encoded[-1]] = True
    is_visible[:, ord("!") : ord("~") + 1] = is_visible[0x80:, 0x80:] = True
    # Exclude the second-to-last bytes of all non-ASCII whitespace characters.
    is_visible[[0x80, 0x81, 0x9A, 0xA0, 0xC2], 0x80:] = False
    return is_letter, is_visible

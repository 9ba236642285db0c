"""Encode texts to token ids and token byte lengths with byte-level BPE or SentencePiece.

Both encoders expect texts with a leading space, since SentencePiece prepends one to every input.
"""

import os
import re
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tramyard.llm.arrays import to_binary_array, sizes_to_offsets, to_bytes_and_offsets
from tramyard.llm.tokens import ID_DTYPE, Encoder, Vocabulary

# Bytes that a byte-level vocabulary maps to themselves. The rest map to code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SPACE = ord(" ")


class TokenizerPair(NamedTuple):
    """The contents of a `tokenizers` byte-level BPE file and a SentencePiece model file."""

    byte_level: str
    sentence_piece: bytes


def load_tokenizer_pair(
    byte_level: str, sentence_piece: str, folder: str | None = None
) -> TokenizerPair:
    """Read two tokenizer files from `folder` (default: TOKENIZER_DIR) on the driver only."""
    root = Path(folder or os.environ["TOKENIZER_DIR"])
    definition = (root / byte_level).read_text(encoding="utf-8")
    return TokenizerPair(definition, (root / sentence_piece).read_bytes())


class Spelled(NamedTuple):
    """Token ids and their byte lengths. Text `t` has the tokens `ids[bounds[t]:bounds[t + 1]]`."""

    ids: np.ndarray
    n_bytes: np.ndarray
    bounds: np.ndarray
    is_lossless: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        ids: np.ndarray,
        offsets: np.ndarray,
        token_bytes: pa.Array,
    ) -> "Spelled":
        """Decode `ids` using `token_bytes` and flag the `texts` that round-trip exactly."""
        data, byte_offsets = to_bytes_and_offsets(token_bytes.take(ids))
        is_lossless = pc.equal(
            to_binary_array(data, byte_offsets[offsets]), texts.cast(pa.binary())
        )
        return cls(
            ids,
            np.diff(byte_offsets),
            offsets,
            is_lossless.to_numpy(zero_copy_only=False),
        )

    def only(self, text_mask: np.ndarray) -> "Spelled":
        """Keep only the tokens of texts selected by `text_mask`; other texts become empty."""
        counts = np.diff(self.bounds)
        token_mask = np.repeat(text_mask, counts)
        return Spelled(
            self.ids[token_mask],
            self.n_bytes[token_mask],
            sizes_to_offsets(counts * text_mask),
            text_mask,
        )


class ByteLevelEncoder:
    """Byte-level BPE encoder. Special token strings are treated as ordinary text."""

    def __init__(self, definition: str):
        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE]
        to_latin1 = {0x100 + i: byte for i, byte in enumerate(non_printable)}
        tokenizer = Tokenizer.from_str(definition)
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        token_bytes = [
            token.translate(to_latin1).encode("latin-1", "replace") for token in tokens
        ]
        self.table = pa.array(token_bytes)
        self._encoder = Encoder(Vocabulary(definition, end_id=0))

    def spell(self, texts: pa.Array) -> Spelled:
        ids_with_eos, offsets = self._encoder.encode(texts)
        ids = np.delete(ids_with_eos, offsets[1:] - 1)
        return Spelled.of(texts, ids, offsets - np.arange(len(offsets)), self.table)


class SentencePieceEncoder:
    """Encoder for a SentencePiece model that adds the leading space itself.

    If no piece contains a space after a non-space character, tokens cannot cross the start of a
    word. In that case, each distinct word in a batch is encoded only once.
    """

    def __init__(self, model: bytes):
        self._model = SentencePieceProcessor(model_proto=model)
        pieces = [self._bytes_of(token_id) for token_id in range(len(self._model))]
        self.table = pa.array(pieces)
        self._by_word = not any(re.search(b"[^ ] ", piece) for piece in pieces)

    def spell(self, texts: pa.Array) -> Spelled:
        data, offsets = to_bytes_and_offsets(texts)
        is_split = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_split[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
            # Keep a trailing space with its word, since an empty string encodes to no tokens.
            is_split[offsets[1:] - 1] = False
        is_split[offsets] = True
        split_points = np.flatnonzero(is_split)

        words = to_binary_array(data, split_points).dictionary_encode()
        stripped_words = [word[1:].decode() for word in words.dictionary.to_pylist()]
        encoded = pa.array(
            self._model.encode(stripped_words, num_threads=1),
            pa.large_list(pa.uint32()),
        )
        ids_per_word = encoded.take(words.indices)
        id_offsets = ids_per_word.offsets.to_numpy()[
            np.searchsorted(split_points, offsets)
        ]
        return Spelled.of(
            texts, ids_per_word.values.to_numpy().view(ID_DTYPE), id_offsets, self.table
        )

    def _bytes_of(self, token_id: int) -> bytes:
        piece = self._model.id_to_piece(token_id)
        if self._model.is_byte(token_id):
            return bytes.fromhex(piece[3:5])
        return piece.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()

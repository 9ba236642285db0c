"""Synthetic texts and DataFrames for the corpus tests."""

import os
import random
import struct
import zlib
from collections.abc import Iterable, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tests.builders import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

_SYLLABLES = "ba de fi go hu ja ke li mo nu pa ré si to vü wa".split()


def words(seed: object, n_words: int) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def generate_text(seed: object, n_words: int) -> str:
    return " ".join(words(seed, n_words))


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from tuples of `doc_id`, `text` and an optional `source`."""

    def build_row(
        doc_id: int | None, text: str | None, source: str | None = "web"
    ) -> tuple:
        return doc_id, text, None, source, None if text is None else len(text)

    return make_df(spark, DOCUMENTS_SCHEMA, [build_row(*row) for row in rows])


# Nulls in each column, texts without words, a very long text, duplicate rows and a duplicate id.
EDGE_CASE_ROWS = [
    (1, None, None),
    (2, "", "web"),
    (3, " \n\t?!\n", "web"),
    (None, generate_text("no id", 30), None),
    (None, None, None),
    (4, generate_text("long", 60_000), "web"),
    (5, generate_text("twice", 40), "web"),
    (5, generate_text("twice", 40), "web"),
    (6, "Ein Wort\r\n東京 🚋\x00 <|endoftext|>", "news"),
    (6, generate_text("same id", 20), "news"),
    (-(2**63), "x" * 20_000, "web"),
    (2**63 - 1, "one", "web"),
]


@cache
def _tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(name: str, text: str | None, end_id: int) -> list[int]:
    """Encode the full text with the `tokenizers` library and append `end_id`."""
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]


def pack_token_ids(token_ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def token_checksum(token_ids: Sequence[int]) -> int:
    return zlib.crc32(pack_token_ids(token_ids))

"""Test that word-by-word encoding produces the same token ids as encoding the full text."""

from functools import cache
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import reference_token_ids
from tramyard.llm.tokens import Encoder, load_vocabulary

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r'.,-1aZéßİДΣ東🚋́  　\x85\x1c",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
).map("".join)


@cache
def encoder(name: str) -> Encoder:
    return Encoder(load_vocabulary(name, end_id=7))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=400, deadline=None, derandomize=True)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=5))
def test_token_ids_match_reference_tokenizer(name, texts):
    token_ids, offsets = encoder(name).encode(pa.array(texts))
    actual = [token_ids[start:end].tolist() for start, end in pairwise(offsets)]
    assert actual == [reference_token_ids(name, text, 7) for text in texts]

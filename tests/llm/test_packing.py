"""Test bin packing against brute force, and sequence layouts against the reference tokenizer."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_df
from tests.compare import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    pack_token_ids,
    token_checksum,
    make_documents_df,
    reference_token_ids,
    generate_text,
)
from tramyard.llm import jobs
from tramyard.llm.frames import read_table
from tramyard.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    find_fullest_bin,
    pack_pieces,
    plan_bins,
)
from tramyard.llm.tokens import load_vocabulary

TOKENIZER = "byte_bpe_50k.json"
PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def expected_pieces(rows: list[tuple], capacity: int = 2048) -> Counter:
    pieces = Counter()
    for doc_id, text, *_ in rows:
        token_ids = reference_token_ids(TOKENIZER, text, 0)
        ends = range((len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity)
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            pieces[
                doc_id, piece, start, end - start, token_checksum(token_ids[start:end])
            ] += 1
    return pieces


def assert_valid_layout(layout_df, rows: list[tuple]) -> list[int]:
    """Assert that all pieces are present and contiguous, and return the sequence lengths."""
    columns = "sequence_id", "offset", "doc_id", "piece", "start", "length", "ids_crc32"
    layout_rows = collect_tuples(layout_df, *columns)
    sequence_lengths = defaultdict(int)
    assert Counter(row[2:] for row in layout_rows) == expected_pieces(rows)
    for sequence_id, offset, *_, length, _ in layout_rows:
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= 2048
    return list(sequence_lengths.values())


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=9))
def test_fullest_bin_containing_longest_piece_matches_brute_force(lengths):
    longest, *others = sorted(lengths, reverse=True)
    sums = {
        longest + sum(subset)
        for n in range(len(lengths))
        for subset in combinations(others, n)
    }
    fullest_bin = find_fullest_bin(Counter([longest, *others]), 30)
    assert fullest_bin <= Counter(lengths)
    assert sum(fullest_bin.elements()) == max(total for total in sums if total <= 30)


def test_bin_plan_is_compact_and_complete_for_trillions_of_pieces():
    counts = {length: 10**12 // length for length in range(1, 257)}
    plan = list(plan_bins(counts, 256))
    packed_counts = Counter()
    for combination, n_bins in plan:
        packed_counts.update({length: n * n_bins for length, n in combination.items()})
    assert packed_counts == counts
    assert len(plan) < 4 * 256


def test_uses_fewer_sequences_than_best_fit_decreasing(spark):
    pieces_df = make_df(
        spark,
        PIECES_SCHEMA,
        [(n, 0, size) for n, size in enumerate([5, 4, 4, 3, 2, 2])],
    )
    assert collect_tuples(
        pack_pieces(pieces_df, 10).groupBy("sequence_id").sum("length")
    ) == [(0, 10), (1, 10)]


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="1 pieces have no length"):
        pack_pieces(make_df(spark, PIECES_SCHEMA, [(1, 0, 3), (2, 0, length)]), 10)


def test_sequence_count_is_near_optimal_on_sample(spark, sample_dir):
    rows = collect_tuples(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    sequence_lengths = assert_valid_layout(jobs.packed_pieces(spark, sample_dir), rows)
    assert len(sequence_lengths) <= 1.005 * math.ceil(sum(sequence_lengths) / 2048)


def test_packs_all_edge_case_rows(spark):
    assert_valid_layout(
        jobs.build_packing_layout(make_documents_df(spark, EDGE_CASE_ROWS)),
        EDGE_CASE_ROWS,
    )


def test_assembled_sequences_contain_each_document_at_its_offset(spark):
    texts = {n: generate_text(n, n) for n in range(12)}
    pieces_df = split_into_pieces(
        make_documents_df(spark, texts.items()), load_vocabulary(TOKENIZER, 0), 64
    )
    actual = {}
    for _, packed_ids, doc_ids, offsets in collect_tuples(
        assemble_sequences(pack_pieces(pieces_df, 64))
    ):
        for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], 64]):
            actual[doc_id] = packed_ids[4 * start : 4 * end]
    assert actual == {
        n: pack_token_ids(reference_token_ids(TOKENIZER, text, 0))
        for n, text in texts.items()
    }

"""Test token file round trips and the sequence format read during training."""

from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest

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
from tramyard.llm.token_files import TokenFile, read_token_files, write_token_files
from tramyard.llm.tokens import load_vocabulary
from tramyard.session import temporary_conf

TOKENIZER = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(TOKENIZER, end_id=2)


def test_sample_round_trips_in_doc_id_order(spark, sample_dir):
    expected, start = [], 0
    for doc_id, text in collect_tuples(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        token_ids = reference_token_ids(TOKENIZER, text, 2)
        expected.append((doc_id, start, len(token_ids), token_checksum(token_ids)))
        start += len(token_ids)
    assert collect_tuples(jobs.token_index(spark, sample_dir)) == expected


def test_edge_case_rows_round_trip_across_multiple_files(spark, tmp_path, vocabulary):
    rows = [*EDGE_CASE_ROWS, (7, "the end id stands for #$ in a text", "web")]
    assert 2 in reference_token_ids(TOKENIZER, rows[-1][1], 0)
    with temporary_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        manifest_df = write_token_files(
            make_documents_df(spark, rows), str(tmp_path), vocabulary, 16
        )

    actual = collect_tuples(
        read_token_files(spark, str(tmp_path)), "start", "n_tokens", "doc_id", "ids"
    )
    starts, token_counts, doc_ids, packed_ids = zip(*actual)
    assert manifest_df.count() > 1
    assert starts == (0, *accumulate(token_counts[:-1]))
    assert doc_ids == (None, None, *sorted(doc_ids[2:]))
    assert Counter(zip(doc_ids, packed_ids)) == Counter(
        (doc_id, pack_token_ids(reference_token_ids(TOKENIZER, text, 2)))
        for doc_id, text, _ in rows
    )


def test_sequences_are_fixed_length_and_read_zero_copy(spark, tmp_path, vocabulary):
    text = generate_text(1, 500)
    token_ids = reference_token_ids(TOKENIZER, text, 2)
    write_token_files(
        make_documents_df(spark, [(9, text)]), str(tmp_path), vocabulary, 64
    )
    [path] = tmp_path.glob("*.arrows")

    allocated_before = pa.total_allocated_bytes()
    sequences = list(TokenFile(str(path)))
    assert pa.total_allocated_bytes() <= allocated_before

    def flatten_column(name: str) -> list:
        return [value for sequence in sequences for value in sequence[name].to_pylist()]

    n_padding = -len(token_ids) % 64
    assert pa.ipc.open_stream(path.read_bytes()).schema[0].type == pa.list_(
        pa.uint16(), 64
    )
    assert flatten_column("input_ids") == token_ids + [2] * n_padding
    assert (
        flatten_column("attention_mask")
        == [True] * len(token_ids) + [False] * n_padding
    )
    assert flatten_column("end_mask").index(True) == len(token_ids) - 1
    assert flatten_column("doc_ids") == [9]


def test_write_to_non_empty_directory_raises(spark, tmp_path, vocabulary):
    (tmp_path / "precious").touch()
    with pytest.raises(FileExistsError):
        write_token_files(make_documents_df(spark, []), str(tmp_path), vocabulary)

"""Store token ids as Arrow stream files of fixed-length sequences that a trainer can memory-map.

A directory contains `tokens-000000.arrows`, `tokens-000001.arrows` and so on, plus a Parquet
`manifest`. Documents are packed contiguously in ascending `doc_id` order and may span sequences.
Only the last sequence of each file is padded, using the end-of-sequence (EOS) id. Each row has

- `input_ids`: a fixed-size list of 16-bit ids, or 32-bit ids for larger vocabularies;
- `attention_mask`: a fixed-size list of bits, false on padding;
- `end_mask`: likewise, true on each document's last token, as the EOS id may also occur in a text;
- `doc_ids`: the documents that end in this sequence.
"""

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from tramyard.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    to_list_array,
    slice_texts,
)
from tramyard.llm.files import (
    create_empty_folder,
    repartition_by_file,
    open_file,
    published,
)
from tramyard.llm.frames import materialize, sanitize_text
from tramyard.llm.tokens import ID_DTYPE, Encoder, Vocabulary
from tramyard.locations import Location
from tramyard.operators.ordered import look_back, sum_before
from tramyard.session import materialize_to_parquet

_MANIFEST_SCHEMA = (
    "shard bigint, file string, n_documents bigint, n_tokens bigint, n_sequences bigint"
)
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


class _Tokens(NamedTuple):
    """A contiguous chunk of the token stream and the ids of the documents that end in it."""

    ids: np.ndarray
    is_end: np.ndarray
    doc_ids: pa.Array

    def followed_by(self, other: "_Tokens") -> "_Tokens":
        return _Tokens(
            np.concatenate([self.ids, other.ids]),
            np.concatenate([self.is_end, other.is_end]),
            pa.concat_arrays([self.doc_ids, other.doc_ids]),
        )

    def split(self, n_tokens: int) -> tuple["_Tokens", "_Tokens"]:
        n_docs = np.count_nonzero(self.is_end[:n_tokens])
        head = _Tokens(
            self.ids[:n_tokens], self.is_end[:n_tokens], self.doc_ids[:n_docs]
        )
        return head, _Tokens(
            self.ids[n_tokens:], self.is_end[n_tokens:], self.doc_ids[n_docs:]
        )


def write_token_files(
    docs: DataFrame, folder: str, vocabulary: Vocabulary, sequence_length: int = 2048
) -> DataFrame:
    """Tokenize `docs` into a new `folder`, one file per `doc_id` range, and return the manifest.

    A null or empty text encodes to just the EOS id. Null ids sort first, and rows with duplicate
    ids are all written, ordered by text hash. Other columns are ignored. Empty input produces no
    token files and an empty manifest. Each task holds a few megabytes of text at a time.
    """
    folder_uri = create_empty_folder(docs.sparkSession, folder)

    def write_partition(
        doc_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batches = _encode_sequence_batches(doc_batches, vocabulary, sequence_length)
        if (first := next(batches, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        name = f"tokens-{shard:06}.arrows"
        n_documents = 0
        n_tokens = 0
        n_sequences = 0
        with published(folder_uri, name) as sink, pa.ipc.new_stream(
            sink, first.schema
        ) as writer:
            for batch in chain([first], batches):
                writer.write_batch(batch)
                n_documents += len(batch["doc_ids"].values)
                n_tokens += batch["attention_mask"].values.true_count
                n_sequences += len(batch)
        counts = {
            "n_documents": n_documents,
            "n_tokens": n_tokens,
            "n_sequences": n_sequences,
        }
        yield pa.RecordBatch.from_pylist([{"shard": shard, "file": name, **counts}])

    sort_keys = ["doc_id", xxhash64("text")]
    partitioned_df = docs.select(col("doc_id").cast("long"), "text").repartitionByRange(
        *sort_keys
    )
    sorted_df = partitioned_df.sortWithinPartitions(*sort_keys).withColumn(
        "text", sanitize_text()
    )
    files_df = materialize(
        sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA), "token-files"
    )
    manifest_df = look_back(files_df, [], ["shard"], first_token=sum_before("n_tokens"))
    return materialize_to_parquet(
        manifest_df.fillna({"first_token": 0}), f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    The ids are little-endian 32-bit integers and include the EOS id. Padding is not counted.
    """
    folder_uri = Location(spark, folder).uri()

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{folder_uri}/{entry['file']}") as source:
                end = yield from _split_into_documents(
                    pa.ipc.open_stream(source), entry["first_token"]
                )
            if end != entry["first_token"] + entry["n_tokens"]:
                raise ValueError(
                    f"{entry['file']} does not hold what the manifest says"
                )

    manifest_df = spark.read.parquet(f"{folder}/manifest").select(
        "file", "first_token", "n_tokens"
    )
    return repartition_by_file(manifest_df, "file").mapInArrow(
        read_files, _DOCUMENTS_SCHEMA
    )


class TokenFile:
    """Random access to the sequences in a local token file, with zero-copy ids and masks."""

    def __init__(self, path: str):
        self._batches = list(pa.ipc.open_stream(pa.memory_map(path)))
        self._bounds = sizes_to_offsets([len(batch) for batch in self._batches])

    def __len__(self) -> int:
        return int(self._bounds[-1])

    def __getitem__(self, index: int) -> dict[str, pa.Array]:
        index = range(len(self))[index]
        batch_idx = np.searchsorted(self._bounds, index, side="right") - 1
        batch = self._batches[batch_idx]
        row = index - self._bounds[batch_idx]
        return {name: batch[name][row].values for name in batch.schema.names}


def _encode_sequence_batches(
    doc_batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, length: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents and pack the tokens into fixed-length sequences."""
    encoder, remainder = Encoder(vocabulary), None
    id_dtype = np.uint16 if encoder.n_ids <= 1 << 16 else np.uint32
    for batch in doc_batches:
        for rows in slice_texts(batch["text"]):
            ids, offsets = encoder.encode(batch["text"][rows])
            is_end = np.zeros(len(ids), bool)
            is_end[offsets[1:] - 1] = True
            tokens = _Tokens(ids.astype(id_dtype), is_end, batch["doc_id"][rows])
            tokens = remainder.followed_by(tokens) if remainder else tokens
            complete, remainder = tokens.split(len(tokens.ids) // length * length)
            if len(complete.ids):
                yield _to_sequence_batch(complete, length, vocabulary.end_id)
    if remainder and len(remainder.ids):
        yield _to_sequence_batch(remainder, length, vocabulary.end_id)


def _to_sequence_batch(tokens: _Tokens, length: int, pad_id: int) -> pa.RecordBatch:
    n_padding = -len(tokens.ids) % length

    def pad_and_reshape(values: np.ndarray, pad_value: int) -> pa.Array:
        padded = np.pad(values, (0, n_padding), constant_values=pad_value)
        return pa.FixedSizeListArray.from_arrays(pa.array(padded), length)

    row_offsets = np.arange(0, len(tokens.ids) + n_padding + 1, length)
    doc_offsets = np.searchsorted(np.flatnonzero(tokens.is_end), row_offsets)
    columns = {
        "input_ids": pad_and_reshape(tokens.ids, pad_id),
        "attention_mask": pad_and_reshape(np.ones(len(tokens.ids), bool), False),
        "end_mask": pad_and_reshape(tokens.is_end, False),
        "doc_ids": to_list_array(tokens.doc_ids, doc_offsets),
    }
    return pa.record_batch(columns)


def _split_into_documents(
    sequences: Iterator[pa.RecordBatch], start: int
) -> Iterator[pa.RecordBatch]:
    """Yield the documents in a file's sequences, then return the end offset of the last one."""
    pending_ids = []
    for batch in sequences:
        ids = batch["input_ids"].flatten().to_numpy()
        is_end = batch["end_mask"].flatten().to_numpy(zero_copy_only=False)
        ends = np.flatnonzero(is_end) + 1 + sum(map(len, pending_ids))
        pending_ids.append(ids)
        if len(ends):
            ids = np.concatenate(pending_ids, dtype=ID_DTYPE)
            offsets = np.insert(ends, 0, 0)
            columns = {
                "doc_id": batch["doc_ids"].flatten(),
                "start": start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(ids, offsets),
            }
            yield pa.record_batch(columns)
            start = start + ends[-1]
            pending_ids = [ids[ends[-1] :]]
    return start

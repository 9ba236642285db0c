"""Find and remove benchmark passages in training texts, using one FM-index per shard.

Each task indexes its texts one shard at a time and searches the index for every n-gram of every
benchmark item. The corpus is never shuffled. The benchmark is neither collected nor broadcast:
it is tokenized once, and tasks stream the tokens in blocks from shared storage, so it can be
arbitrarily large. Matching is exact.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, pandas_udf, size, when

from tramyard.llm.arrays import (
    SLICE_BYTES,
    sizes_to_offsets,
    to_list_array,
    ragged_indices,
    slice_texts,
)
from tramyard.llm.files import open_file
from tramyard.llm.fm_index import FmIndex
from tramyard.llm.frames import (
    materialize,
    sanitize_text,
    unpack_row,
    pack_row,
    with_text,
)
from tramyard.llm.words import split_ascii_words

_OVERLAP_SCHEMA = (
    "n_words bigint, n_hit bigint, item_ids array<string>, "
    "spans array<struct<start bigint, end bigint>>"
)
_ITEM_BLOCK_SCHEMA = "ids array<string>, vocabulary array<binary>, words array<int>, n_words array<bigint>"

# Adjacent n-grams are prefiltered as a group, with one search for this many words they all share.
_SHARED_WORDS = 4

# Symbol ids in a shard: the index sentinel (also used for unknown words), the text separator, and
# the first word id.
_UNKNOWN, _END_OF_TEXT, _FIRST_WORD = range(3)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    words_per_hit: int = 20,
    shard_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with the items (`item_id`, `text`) of `benchmark`.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. An item's
    n-grams are its runs of `window` words, or the whole item if it is shorter. A document word is a
    hit if it falls within any n-gram match. The new columns replace any with the same name:

    - `n_words` and `n_hit`: the total and matched word counts;
    - `item_ids`: the distinct items with a matching n-gram, as lexicographically sorted strings;
    - `spans`: the `start` and exclusive `end` of each run of matched words, in code points;
    - `contaminated`: whether there are any hits, and at least one per `words_per_hit` words.

    A null or empty text has no words, in either input. Each row is evaluated independently of its
    id. An item with a null id still matches, but is left out of `item_ids`. An empty benchmark
    matches nothing, and empty `docs` returns no rows.
    """
    items = benchmark.select(
        col("item_id").cast("string"), sanitize_text().alias("text")
    )
    item_files = materialize(
        items.hint("rebalance").mapInArrow(_tokenize_items, _ITEM_BLOCK_SCHEMA), "items"
    ).inputFiles()

    @arrow_udf(_OVERLAP_SCHEMA)
    def compute_overlap(texts: pa.Array) -> pa.Array:
        shards = (
            _IndexShard(texts[row_slice])
            for row_slice in slice_texts(texts, shard_bytes)
        )
        return pa.concat_arrays(
            [shard.overlap(_blocks(item_files), window) for shard in shards]
        )

    # The UDF is deterministic, but marking it otherwise stops Spark re-evaluating it in filters.
    overlap_df = docs.select(
        pack_row(), compute_overlap.asNondeterministic()(sanitize_text()).alias("found")
    )
    columns = {
        name: overlap_df["found"][name]
        for name in overlap_df.schema["found"].dataType.names
    }
    n_words = columns["n_words"]
    n_hit = columns["n_hit"]
    return unpack_row(
        overlap_df,
        **columns,
        contaminated=(n_hit > 0) & (words_per_hit * n_hit >= n_words)
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return the rows of `docs` that `find_contamination` does not flag, unchanged."""
    flagged_df = find_contamination(docs.select(pack_row(), "text"), benchmark)
    return unpack_row(flagged_df.where("NOT contaminated"))


def replace_spans(docs: DataFrame, replacement: str = "\n") -> DataFrame:
    """Replace each of a text's `spans` with `replacement`. Texts without spans are unchanged."""

    @pandas_udf("string")
    def redact_texts(texts: pd.Series, spans: pd.Series) -> pd.Series:
        def redact(text: str, text_spans: Sequence[dict]) -> str:
            starts = [0, *(s["end"] for s in text_spans)]
            ends = [*(s["start"] for s in text_spans), None]
            return replacement.join(text[start:end] for start, end in zip(starts, ends))

        return pd.Series(map(redact, texts, spans))

    has_spans = size("spans") > 0
    redacted_text = redact_texts(
        when(has_spans, sanitize_text()).otherwise(""), "spans"
    )
    return with_text(docs, when(has_spans, redacted_text).otherwise(col("text")))


class _ItemBlock(NamedTuple):
    """A block of benchmark items: `words` as indices into `vocabulary`, and per-item word counts."""

    ids: pa.Array
    vocabulary: pa.Array
    words: np.ndarray
    n_words: np.ndarray


def _tokenize_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokenize and dictionary-encode benchmark items, yielding one row per `_ItemBlock`."""
    for batch in batches:
        for row_slice in slice_texts(batch["text"]):
            words = split_ascii_words(batch["text"][row_slice])
            encoded = words.spellings().dictionary_encode()
            block = (
                batch["item_id"][row_slice],
                encoded.dictionary,
                encoded.indices,
                words.counts,
            )
            yield pa.record_batch(
                [to_list_array(x, [0, len(x)]) for x in block], _ItemBlock._fields
            )


def _blocks(files: Sequence[str]) -> Iterator[_ItemBlock]:
    for uri in files:
        with open_file(uri) as source:
            for row in pq.ParquetFile(source).iter_batches(1, use_threads=False):
                ids, vocabulary, *numeric_columns = (
                    column.flatten() for column in row.columns
                )
                yield _ItemBlock(
                    ids, vocabulary, *(column.to_numpy() for column in numeric_columns)
                )


class _IndexShard:
    """An FM-index over a batch of whole texts, concatenated into one sequence of word ids."""

    def __init__(self, texts: pa.Array):
        self._words = split_ascii_words(texts)
        encoded = self._words.spellings().dictionary_encode()
        self._vocabulary = encoded.dictionary
        symbols = encoded.indices.to_numpy() + _FIRST_WORD
        self._index = FmIndex(np.insert(symbols, self._words.bounds[1:], _END_OF_TEXT))
        self._text_ends = self._words.bounds[1:] + np.arange(len(texts))

    def overlap(self, item_blocks: Iterator[_ItemBlock], window: int) -> pa.Array:
        """Return one `_OVERLAP_SCHEMA` struct per text."""
        words, n_texts = self._words, len(self._text_ends)
        # Difference array: its cumulative sum is the number of matches covering each position.
        coverage_diff = np.zeros(self._text_ends[-1] + 1, np.int64)
        matches = pd.DataFrame(
            {"text": np.empty(0, np.int64), "item_id": np.empty(0, object)}
        )
        for block in item_blocks:
            starts, lengths, block_matches = self._occurrences(block, window)
            np.add.at(coverage_diff, starts, 1)
            np.add.at(coverage_diff, starts + lengths, -1)
            matches = (
                pd.concat([matches, block_matches]).drop_duplicates()
                if len(block_matches)
                else matches
            )

        run_starts, run_ends = (
            np.flatnonzero(np.diff(np.cumsum(coverage_diff) > 0, prepend=False))
            .reshape(-1, 2)
            .T
        )
        n_separators = np.searchsorted(self._text_ends, run_starts)
        text_idx, span_starts, span_ends = words.spans(
            run_starts - n_separators, run_ends - n_separators - 1
        )
        spans = pa.StructArray.from_arrays([span_starts, span_ends], ["start", "end"])
        matches = matches.sort_values(["text", "item_id"])

        def group_by_text(values: pa.Array, text_indices: np.ndarray) -> pa.Array:
            return to_list_array(
                values, np.searchsorted(text_indices, np.arange(n_texts + 1))
            )

        columns = {
            "n_words": words.counts,
            "n_hit": np.bincount(text_idx, run_ends - run_starts, n_texts).astype(
                np.int64
            ),
            "item_ids": group_by_text(
                pa.array(matches["item_id"].tolist(), pa.string()), matches["text"]
            ),
            "spans": group_by_text(spans, text_idx),
        }
        return pa.record_batch(columns).to_struct_array()

    def _possible_windows(
        self, symbols: np.ndarray, n_words: np.ndarray, window: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the item index and start offset of each candidate n-gram.

        A group of adjacent n-grams is kept only if the words they share occur in the shard.
        """
        n_windows = np.maximum(n_words - window + 1, n_words > 0)
        group_size = max(window - _SHARED_WORDS + 1, 1)
        item_idx, group_in_item = ragged_indices(-(-n_windows // group_size))
        group_starts = sizes_to_offsets(n_words)[item_idx] + group_in_item * group_size
        last_offsets = (
            np.minimum(n_windows[item_idx] - group_in_item * group_size, group_size) - 1
        )
        n_shared = np.minimum(n_words, window)[item_idx] - last_offsets
        _, n_matches = self._index.search(
            symbols, group_starts + last_offsets, n_shared
        )
        group_idx, offsets = ragged_indices((last_offsets + 1) * (n_matches > 0))
        return item_idx[group_idx], group_starts[group_idx] + offsets

    def _occurrences(
        self, block: _ItemBlock, window: int
    ) -> tuple[np.ndarray, np.ndarray, pd.DataFrame]:
        """Return each n-gram match's start and length, and the matched (`text`, `item_id`) pairs."""
        word_ids = pc.index_in(block.vocabulary, self._vocabulary)
        symbols = (
            pc.add(word_ids, _FIRST_WORD).fill_null(_UNKNOWN).to_numpy()[block.words]
        )
        item_idx, ngram_starts = self._possible_windows(symbols, block.n_words, window)
        lengths = np.minimum(block.n_words, window)[item_idx]
        first_rows, n_matches = self._index.search(symbols, ngram_starts, lengths)

        # Identical n-grams share a suffix array range and length, so deduplicate before locating.
        matched_idx = np.flatnonzero(n_matches)
        keys = first_rows[matched_idx] * (window + 1) + lengths[matched_idx]
        _, first_idx, phrase_ids = np.unique(
            keys, return_index=True, return_inverse=True
        )
        distinct_idx = matched_idx[first_idx]
        phrase_idx, row_offsets = ragged_indices(n_matches[distinct_idx])
        starts = self._index.locate(first_rows[distinct_idx][phrase_idx] + row_offsets)

        ids = block.ids.take(item_idx[matched_idx]).to_numpy(zero_copy_only=False)
        phrase_items = (
            pd.DataFrame({"phrase": phrase_ids, "item_id": ids})
            .dropna()
            .drop_duplicates()
        )
        phrase_texts = pd.DataFrame(
            {"phrase": phrase_idx, "text": np.searchsorted(self._text_ends, starts)}
        )
        matches = phrase_texts.drop_duplicates().merge(phrase_items)[
            ["text", "item_id"]
        ]
        return starts, lengths[distinct_idx][phrase_idx], matches

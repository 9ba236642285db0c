"""Compute word shingles and their exact document frequencies across the corpus.

One row per shingle would shuffle many times the corpus size. Instead, texts are grouped into
bounded-size **blocks** and shingle hashes are partitioned into **ranges**. Each block sends one
array of counts to each range, which sums them and returns one array of totals per block. A shingle
therefore costs about six bytes, and even the most frequent one needs only one entry per block.

With thousands of ranges those arrays would be tiny, so a block only sends to a few coarse ranges.
There, **pools** pre-aggregate the counts of several senders and forward them to finer ranges.
"""

import hashlib
import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit, pmod, shiftright, xxhash64

from tramyard.llm.arrays import (
    sizes_to_offsets,
    ragged_indices,
    run_start_mask,
    splitmix64,
)
from tramyard.llm.words import Words, unicode_words

_REQUESTS_SCHEMA = "hash_range bigint, sender bigint, shingles binary, counts binary"
_REPLIES_SCHEMA = "hash_range bigint, sender bigint, totals binary"
_BYTES_PER_SHINGLE = 4

# Maximum fan-out: a block or pool sends to at most 2**FAN_BITS ranges.
FAN_BITS = 8

Splitter = Callable[[pa.Array], Words]


class Postings(NamedTuple):
    """A block's texts and one posting per distinct (`text`, `shingle`) pair, in that sort order."""

    texts: pa.Array
    text: np.ndarray
    shingle: np.ndarray
    n_times: np.ndarray
    n_texts: np.ndarray

    def fingerprints(self, rows: np.ndarray) -> pa.Array:
        """Return the fingerprints of the texts at `rows`, matching `frames.fingerprint`."""
        contents = self.texts.take(rows).cast(pa.binary()).to_pylist()
        return pa.array(
            [hashlib.sha256(text).digest()[:16] for text in contents], pa.binary()
        )


def map_postings(
    texts: DataFrame,
    n_bytes: int,
    shingle_size: int,
    block_bytes: int,
    func: Callable[[Postings], pa.Table],
    schema: str,
    splitter: Splitter = unicode_words,
) -> DataFrame:
    """Apply `func` to the postings of each block of distinct `text` values (`n_bytes` in total)."""
    n_blocks = max(math.ceil(n_bytes / block_bytes), 1)
    range_bits = max((n_blocks // _BYTES_PER_SHINGLE).bit_length(), 1)
    initial_bits = min(range_bits, FAN_BITS)

    def build_requests(key: tuple, block: pa.Table) -> pa.Table:
        _, hashes, _ = _build_sorted_postings(
            _flatten_texts(block), shingle_size, splitter
        )
        starts = np.flatnonzero(run_start_mask(hashes))
        return _build_count_requests(
            hashes[starts], np.diff(starts, append=len(hashes)), key[0], initial_bits
        )

    def process_block(block: pa.Table, replies: pa.Table) -> pa.Table:
        block_texts = _flatten_texts(block)
        text_idx, hashes, term_freq = _build_sorted_postings(
            block_texts, shingle_size, splitter
        )
        doc_freq = _concat_reply_totals(replies)[np.cumsum(run_start_mask(hashes)) - 1]
        order = np.argsort(
            text_idx.astype(np.min_scalar_type(len(block_texts))), kind="stable"
        )
        return func(
            Postings(
                block_texts,
                *(x[order] for x in (text_idx, hashes, term_freq, doc_freq)),
            )
        )

    # Using an aggregate deduplicates texts both before and after the shuffle.
    block_id = pmod(xxhash64("text"), lit(n_blocks)).alias("block")
    blocks = (
        texts.groupBy(block_id).agg(collect_set("text").alias("texts")).groupBy("block")
    )
    replies_df = _totals(
        blocks.applyInArrow(build_requests, _REQUESTS_SCHEMA), initial_bits, range_bits
    )
    return blocks.cogroup(replies_df.groupBy("sender")).applyInArrow(
        process_block, schema
    )


def hash_shingles(
    texts: pa.Array, shingle_size: int, splitter: Splitter = unicode_words
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and 64-bit hash of every shingle of `shingle_size` words.

    A shorter text yields a single shingle of all its words, if it has any.
    """
    words = splitter(texts)
    word_hashes = words.hashes()
    text_idx, offset = ragged_indices(
        np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    )
    starts = words.bounds[text_idx] + offset
    n_words = words.counts[text_idx]
    hashes = np.zeros(len(text_idx), np.uint64)
    for pos, factor in enumerate(
        splitmix64(np.arange(shingle_size, dtype=np.uint64)) | 1
    ):
        hashes += word_hashes.take(starts + pos, mode="clip") * factor * (pos < n_words)
    return text_idx, splitmix64(hashes)


def _flatten_texts(block: pa.Table) -> pa.Array:
    return pc.list_flatten(block["texts"]).combine_chunks()


def _build_sorted_postings(
    texts: pa.Array, shingle_size: int, splitter: Splitter
) -> tuple[np.ndarray, ...]:
    """Return text indices, shingle hashes and occurrence counts, sorted by shingle hash."""
    text_idx, hashes = hash_shingles(texts, shingle_size, splitter)
    order = np.argsort(hashes, kind="stable")
    text_idx, hashes = text_idx[order], hashes[order]
    starts = np.flatnonzero(run_start_mask(hashes) | run_start_mask(text_idx))
    return text_idx[starts], hashes[starts], np.diff(starts, append=len(text_idx))


def _totals(requests_df: DataFrame, prefix_bits: int, range_bits: int) -> DataFrame:
    """Return the corpus-wide shingle counts for each request.

    Requests are keyed by a hash prefix of `prefix_bits`, recursively refined up to `range_bits`.
    """

    def build_replies(requests: pa.Table) -> pa.Table:
        merged = _ShingleCounts(requests)
        return merged.replies(merged.counts)

    if prefix_bits == range_bits:
        return requests_df.groupBy("hash_range").applyInArrow(
            build_replies, _REPLIES_SCHEMA
        )
    finer_bits = min(prefix_bits + FAN_BITS, range_bits)

    def forward_requests(key: tuple, requests: pa.Table) -> pa.Table:
        merged = _ShingleCounts(requests)
        return _build_count_requests(merged.shingles, merged.counts, key[1], finer_bits)

    def relay_replies(requests: pa.Table, replies: pa.Table) -> pa.Table:
        return _ShingleCounts(requests).replies(_concat_reply_totals(replies))

    pool_id = col("sender") % 2 ** (range_bits - prefix_bits)
    pools = requests_df.withColumn("pool", pool_id).groupBy("hash_range", "pool")
    replies_df = _totals(
        pools.applyInArrow(forward_requests, _REQUESTS_SCHEMA), finer_bits, range_bits
    )
    keyed_df = replies_df.withColumn(
        "coarse_range", shiftright("hash_range", finer_bits - prefix_bits)
    )
    return pools.cogroup(keyed_df.groupBy("coarse_range", "sender")).applyInArrow(
        relay_replies, _REPLIES_SCHEMA
    )


def _build_count_requests(
    shingles: np.ndarray, counts: np.ndarray, sender: pa.Scalar, prefix_bits: int
) -> pa.Table:
    """Pack sorted, distinct `shingles` and their `counts` into one row per hash range."""
    ranges, starts = np.unique(shingles >> 64 - prefix_bits, return_index=True)
    parts = list(map(slice, starts, [*starts[1:], None]))
    columns = {
        "hash_range": ranges.astype(np.int64),
        "sender": pa.repeat(sender, len(ranges)),
        "shingles": pa.array(
            [_delta_encode(shingles[part]) for part in parts], pa.binary()
        ),
        "counts": pa.array(
            [_encode_counts(counts[part]) for part in parts], pa.binary()
        ),
    }
    return pa.table(columns)


class _ShingleCounts:
    """The sorted, distinct `shingles` of a group of requests and their summed `counts`."""

    def __init__(self, requests: pa.Table):
        requested = [
            _delta_decode(packed.as_buffer()) for packed in requests["shingles"]
        ]
        self._addresses = requests.select(["hash_range", "sender"])
        self._bounds = sizes_to_offsets([len(shingles) for shingles in requested])
        self.shingles, self._number = np.unique(
            np.concatenate(requested), return_inverse=True
        )
        self.counts = np.bincount(
            self._number, _decode_counts(requests["counts"])
        ).astype(np.int64)

    def replies(self, totals: np.ndarray) -> pa.Table:
        """Return one reply per request, containing the `totals` of the requested shingles."""
        request_indices = np.split(self._number, self._bounds[1:-1])
        encoded = pa.array(
            [_encode_counts(totals[idx]) for idx in request_indices], pa.binary()
        )
        return self._addresses.append_column("totals", encoded)


def _concat_reply_totals(replies: pa.Table) -> np.ndarray:
    return _decode_counts(replies.sort_by("hash_range")["totals"])


def _delta_encode(ascending: np.ndarray) -> bytes:
    """Delta-encode sorted values, transposing bytes so shuffle compression shrinks the high ones."""
    deltas = np.diff(ascending, prepend=np.uint64(0)).astype("<u8")
    return deltas.view(np.uint8).reshape(-1, 8).T.tobytes()


def _delta_decode(packed: pa.Buffer) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(8, -1).T.copy().view("<u8").cumsum()


def _encode_counts(counts: np.ndarray) -> bytes:
    """Encode `counts` at the smallest integer width that fits, after a one-byte width header."""
    width = np.min_scalar_type(counts.max()).itemsize
    return bytes([width]) + counts.astype(f"<u{width}").tobytes()


def _decode_counts(column: pa.ChunkedArray) -> np.ndarray:
    rows = [
        np.frombuffer(packed, f"<u{packed[0]}", offset=1)
        for packed in column.to_pylist()
    ]
    return np.concatenate(rows, dtype=np.int64)

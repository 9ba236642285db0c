"""Pack documents into training sequences using the minimum bin slack heuristic.

See Gupta and Ho, "A new heuristic algorithm for the one-dimensional bin-packing problem" (1999),
and Fleszar and Hindi (2002), who start each bin with the longest item. Pieces of equal length are
interchangeable, so the plan only needs a histogram of lengths: at most `capacity` counts for a
corpus of any size. Packing is therefore global across the corpus rather than per partition.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    sort_array,
    struct,
    when,
)

from tramyard.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    ragged_indices,
    slice_texts,
)
from tramyard.llm.frames import (
    materialize,
    sanitize_text,
    unpack_row,
    pack_row,
    with_position,
)
from tramyard.llm.tokens import Encoder, Vocabulary

CAPACITY = 2048

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "n_pieces",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize the documents, splitting only those longer than `capacity` tokens.

    Returns `doc_id`, 0-based `piece`, `start` within the document, `length`, and `ids` as
    little-endian 32-bit integers. The first piece holds the remainder; all others are full. A null
    or empty text gives one piece containing the end-of-text token. Rows with null or duplicate ids
    are all kept, and other columns are ignored.
    """

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            for row_slice in slice_texts(batch["text"]):
                token_ids, doc_offsets = encoder.encode(batch["text"][row_slice])
                n_full, remainder = np.divmod(np.diff(doc_offsets) - 1, capacity)
                doc_idx, piece_idx = ragged_indices(n_full + 1)
                lengths = np.where(piece_idx == 0, remainder[doc_idx] + 1, capacity)
                piece_offsets = sizes_to_offsets(lengths)
                columns = {
                    "doc_id": batch["doc_id"][row_slice].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_offsets[:-1] - doc_offsets[doc_idx],
                    "length": lengths,
                    "ids": to_binary_array(token_ids, piece_offsets),
                }
                yield pa.record_batch(columns)

    texts_df = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts_df.mapInArrow(encode_and_split, _PIECES_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a 0-based `sequence_id` and an `offset` within it, contiguous from 0.

    `pieces` has `doc_id`, `piece` and a `length` from 1 to `capacity`; other columns are kept.
    Pieces of equal length are placed in a deterministic pseudorandom order, and duplicate rows each
    get their own position. Empty input gives an empty result.
    """
    spark = pieces.sparkSession
    pieces = materialize(
        pieces.select(pack_row(), "doc_id", "piece", "length"), "pieces"
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    length_counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length from 1 to {capacity}"
        )

    plan = np.array(list(_plan_placements(length_counts, capacity)), np.int64).reshape(
        -1, len(_PLACEMENT_COLUMNS)
    )
    placements_df = broadcast(
        spark.createDataFrame(pa.table(list(plan.T), _PLACEMENT_COLUMNS))
    )
    packed_df = (
        with_position(pieces, "length", ["doc_id", "piece"], "rank")
        .join(placements_df, "length")
        .withColumn("turn", expr("rank - first_rank"))
        .filter("turn >= 0 AND turn < n_pieces")
    )
    return unpack_row(
        packed_df,
        sequence_id=expr("first_sequence + turn DIV per_sequence"),
        offset=expr("first_offset + turn % per_sequence * length"),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence, with `ids`, `doc_ids` and `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences_df.select(
        "sequence_id",
        expr("aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids))").alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def plan_bins(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield (combination of lengths, number of bins) pairs that together cover `length_counts`.

    A combination is repeated until too few pieces of one length remain. This at least halves that
    length's count and leaves less than one bin's worth, so there are fewer than `4 * capacity`
    combinations.
    """
    remaining = dict(sorted(length_counts.items(), reverse=True))
    while remaining:
        combination = find_fullest_bin(remaining, capacity)
        n_bins = min(
            remaining[length] // count for length, count in combination.items()
        )
        yield combination, n_bins
        for length, count in combination.items():
            remaining[length] -= count * n_bins
            if not remaining[length]:
                del remaining[length]


def find_fullest_bin(length_counts: Mapping[int, int], capacity: int) -> Counter:
    """Return the combination of lengths that includes the longest piece and leaves the least slack.

    `length_counts` must be ordered by descending length. This is a bitset subset-sum search: bit
    `s` of `sums` is set if a subset of the pieces tried so far adds up to `s`. It stops at the
    first exact fit, which saves short pieces for the bins that need them.
    """
    longest = next(iter(length_counts))
    free_space = capacity - longest
    sums = 1
    capacity_mask = (2 << free_space) - 1
    history = []
    for length, count in length_counts.items():
        for _ in range(min(count - (length == longest), free_space // length)):
            history.append((length, sums))
            sums |= (sums << length) & capacity_mask
        if sums >> free_space:
            break

    combination = Counter([longest])
    remaining_sum = sums.bit_length() - 1
    for length, previous_sums in reversed(history):
        if not previous_sums >> remaining_sum & 1:
            combination[length] += 1
            remaining_sum -= length
    return combination


def _plan_placements(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield `_PLACEMENT_COLUMNS` rows mapping each length's rank ranges to sequences and offsets."""
    n_placed, n_sequences = Counter(), 0
    for combination, n_bins in plan_bins(length_counts, capacity):
        offset = 0
        for length, count in sorted(combination.items(), reverse=True):
            yield length, n_placed[length], count * n_bins, count, n_sequences, offset
            n_placed[length] += count * n_bins
            offset += count * length
        n_sequences += n_bins

"""Align the output of two tokenizers, and count how often their ids are linked across a corpus.

Distilling one model into another with a different vocabulary requires knowing which tokens cover
the same bytes. Each text is split at the token boundaries that both sides share. The tokens between
two such boundaries form a **group**, and each side A token is **linked** to each side B token in
its group.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, concat, lit

from tramyard.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    to_bytes_and_offsets,
    to_list_array,
    ragged_indices,
    run_start_mask,
    slice_texts,
)
from tramyard.llm.frames import content_key, materialize, sanitize_text
from tramyard.llm.shared_cuts import find_group_ends
from tramyard.llm.spelled_tokens import (
    ByteLevelEncoder,
    SentencePieceEncoder,
    TokenizerPair,
)
from tramyard.llm.tokens import ID_DTYPE
from tramyard.operators.basics import aggregate_by, summarize_for_join
from tramyard.session import temporary_conf

TOKEN_COLUMNS = ("ids_a", "ends_a", "ids_b", "ends_b")
SCORE_COLUMNS = ("n_links", "n_best", "count_sum")

_COUNT_COLUMNS = ("n_a", "n_b", "n_groups")
_ID_BITS = 20
_PAIR_KEY_EXPR = f"shiftleft(bigint(id_a), {_ID_BITS}) + id_b AS pair"

# Intermediate arrays take about 100 bytes per byte of text, or 200 bytes per token.
_SLICE_BYTES = 1 << 20
_SLICE_TOKENS = 1 << 18


def align_tokens(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Return `doc_id`, `n_a`, `n_b`, `n_groups` and both sides' tokens for each row of `docs`.

    Side A is the byte-level tokenizer and side B is SentencePiece; both get the text with a leading
    space. `ids_a` and `ids_b` hold little-endian unsigned 32-bit ids. `ends_a` and `ends_b` hold
    one byte per token, which is 1 for the last token of a group.

    A text has no tokens if it is null or empty, or if either side does not encode it losslessly.
    Texts are never truncated, ids may be null or duplicated, other columns are ignored, and empty
    input gives empty output. The result is materialized, so reusing it does not retokenize.
    """

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = (
            ByteLevelEncoder(tokenizers.byte_level),
            SentencePieceEncoder(tokenizers.sentence_piece),
        )
        if any(len(encoder.table) > 1 << _ID_BITS for encoder in encoders):
            raise ValueError(f"A vocabulary has more than {1 << _ID_BITS} ids")
        for batch in batches:
            for rows in slice_texts(batch["text"], _SLICE_BYTES):
                texts = batch["text"][rows]
                a, b = (encoder.spell(texts) for encoder in encoders)
                has_text = pc.binary_length(texts).to_numpy() > 1
                is_aligned = has_text & a.is_lossless & b.is_lossless
                a, b = a.only(is_aligned), b.only(is_aligned)
                ends = find_group_ends(
                    sizes_to_offsets(a.n_bytes),
                    sizes_to_offsets(b.n_bytes),
                    a.bounds,
                    b.bounds,
                )
                counts = map(
                    np.diff, (a.bounds, b.bounds, sizes_to_offsets(ends[0])[a.bounds])
                )
                tokens = (
                    to_binary_array(values, side.bounds)
                    for side, flags in zip((a, b), ends)
                    for values in (side.ids, flags)
                )
                columns = [batch["doc_id"][rows], *counts, *tokens]
                yield pa.record_batch(
                    columns, ["doc_id", *_COUNT_COLUMNS, *TOKEN_COLUMNS]
                )

    schema = ", ".join(
        [
            f"doc_id {docs.select('doc_id').dtypes[0][1]}",
            *(f"{name} bigint" for name in _COUNT_COLUMNS),
            *(f"{name} binary" for name in TOKEN_COLUMNS),
        ]
    )
    prefixed = docs.select("doc_id", concat(lit(" "), sanitize_text()).alias("text"))
    with temporary_conf(
        docs.sparkSession, {"spark.sql.parquet.compression.codec": "zstd"}
    ):
        return materialize(prefixed.mapInArrow(align_batches, schema), "alignments")


def count_links(aligned: DataFrame) -> DataFrame:
    """Return each linked `id_a`, `id_b` pair with the number of rows of `aligned` that contain it.

    `is_best` marks the pairs with the highest `n_documents` for their `id_a`, including ties.
    Duplicate rows count separately. The row count is at most the product of the vocabulary sizes.
    """

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_bits = 63 - 2 * _ID_BITS
        for batch in batches:
            for _, a, b in _iter_slices(batch):
                links = _build_links(a, b)
                keys = np.sort(links.pair << row_bits | links.row)
                pairs, n_rows = np.unique(
                    keys[run_start_mask(keys)] >> row_bits, return_counts=True
                )
                yield pa.record_batch({"pair": pairs, "n": n_rows})

    partial_counts = aligned.select(*TOKEN_COLUMNS).mapInArrow(
        count_pairs, "pair bigint, n bigint"
    )
    pairs = aggregate_by(partial_counts, ["pair"], n_documents="sum(n)").selectExpr(
        f"int(shiftright(pair, {_ID_BITS})) AS id_a",
        f"int(pair % {1 << _ID_BITS}) AS id_b",
        "n_documents",
    )
    is_best = "n_documents = max(n_documents) OVER (PARTITION BY id_a) AS is_best"
    return materialize(pairs.selectExpr("*", is_best), "link-counts")


def score_links(
    aligned: DataFrame,
    counts: DataFrame,
    transform_groups: Callable[[pa.Array], pa.Array] = lambda groups: groups,
    max_broadcast: int = 2_000_000,
) -> DataFrame:
    """Score each row of `aligned` against the corpus link `counts`, keeping its id and sizes.

    `n_links` is the row's number of links, `n_best` is how many of them are best pairs, and
    `count_sum` is the sum of `n_documents` over its links. Pairs missing from `counts` and rows
    without tokens score 0. `groups` is the result of `transform_groups` on the groups formatted as
    decimal ids, `a1,a2|b1;a3|b2,b3`. Up to `max_broadcast` pairs are broadcast; larger tables are
    joined instead, with the same result.
    """
    pairs = counts.selectExpr(_PAIR_KEY_EXPR, "n_documents", "is_best")
    use_broadcast = pairs.count() <= max_broadcast
    lookup = (
        [column.to_numpy() for column in pairs.toArrow().columns]
        if use_broadcast
        else None
    )
    lookup_bc = aligned.sparkSession.sparkContext.broadcast(lookup)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = _Lexicon(*lookup_bc.value) if use_broadcast else None
        for batch in batches:
            for rows, a, b in _iter_slices(batch):
                scores = (
                    lexicon.scores(_build_links(a, b), len(rows)) if lexicon else {}
                )
                columns = {**dict(zip(rows.column_names, rows.columns)), **scores}
                yield pa.record_batch(
                    columns | {"groups": transform_groups(_format_groups(a, b))}
                )

    join_keys = [] if use_broadcast else [content_key("ids_a").alias("key")]
    input_df = aligned.select("doc_id", *_COUNT_COLUMNS, *join_keys, *TOKEN_COLUMNS)
    score_fields = [f"{name} bigint" for name in SCORE_COLUMNS if use_broadcast]
    schema = ", ".join(
        [
            *map(" ".join, input_df.drop(*TOKEN_COLUMNS).dtypes),
            *score_fields,
            "groups string",
        ]
    )
    result_df = input_df.mapInArrow(score_batches, schema)
    if not use_broadcast:
        scores = _score_with_join(
            input_df.select("key", *TOKEN_COLUMNS).dropDuplicates(["key"]), pairs
        )
        result_df = result_df.join(scores, "key", "left").fillna(0, SCORE_COLUMNS)
    return result_df.select("doc_id", *_COUNT_COLUMNS, *SCORE_COLUMNS, "groups")


def project_token_values(values: Column | str, to_side: str = "b") -> Column:
    """Project an aligned row's array of per-token values from one side onto the other.

    Each group's values are summed and split evenly across its tokens on `to_side`, `a` or `b`. This
    turns a teacher's log-probabilities into student targets that give each group's bytes the same
    probability. A null value makes only its own group's results NaN. An array that is null, or does
    not match its side's token count, gives null; a row without tokens expects an empty array.
    """
    if to_side not in ("a", "b"):
        raise ValueError("to_side must be 'a' or 'b'")

    def project(
        token_values: pa.Array, from_ends: pa.Array, to_ends: pa.Array
    ) -> pa.Array:
        is_valid = pc.equal(
            pc.list_value_length(token_values), pc.binary_length(from_ends)
        ).fill_null(False)
        (from_flags, _), (to_flags, offsets) = (
            to_bytes_and_offsets(e.filter(is_valid)) for e in (from_ends, to_ends)
        )
        weights = token_values.filter(is_valid).flatten().to_numpy(zero_copy_only=False)
        group_ids = sizes_to_offsets(to_flags)[:-1]
        shares = np.bincount(sizes_to_offsets(from_flags)[:-1], weights) / np.bincount(
            group_ids
        )
        valid_mask = is_valid.to_numpy(zero_copy_only=False)
        indices = pa.array(sizes_to_offsets(valid_mask)[:-1], mask=~valid_mask)
        return to_list_array(shares[group_ids], offsets).take(indices)

    values_col = (col(values) if isinstance(values, str) else values).cast(
        "array<double>"
    )
    from_side = "a" if to_side == "b" else "b"
    return arrow_udf(project, "array<double>")(
        values_col, f"ends_{from_side}", f"ends_{to_side}"
    )


class _Side(NamedTuple):
    """One side's tokens for a slice of rows. Row `r` spans `bounds[r]` to `bounds[r + 1]`."""

    ids: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, ids: pa.Array, ends: pa.Array) -> "_Side":
        return cls(
            to_bytes_and_offsets(ids)[0].view(ID_DTYPE), *to_bytes_and_offsets(ends)
        )

    def groups_before(self) -> np.ndarray:
        """Return the number of groups that end before each token, followed by the total."""
        return sizes_to_offsets(self.ends)

    def distinct(self) -> tuple[np.ndarray, ...]:
        """Return each group's distinct ids as arrays of group index, id and occurrence count."""
        keys = self.groups_before()[:-1] << _ID_BITS | self.ids
        keys, counts = np.unique(keys, return_counts=True)
        return keys >> _ID_BITS, keys & (1 << _ID_BITS) - 1, counts


class _Links(NamedTuple):
    """Each group's distinct id pairs and their link counts, in ascending `row` order."""

    row: np.ndarray
    pair: np.ndarray
    n_times: np.ndarray


class _Lexicon:
    """Lookup table of corpus pairs. Unknown pairs map to index -1, a sentinel with zero values."""

    def __init__(self, pairs: np.ndarray, n_documents: np.ndarray, is_best: np.ndarray):
        self._index = pd.Index(pairs)
        self._values = np.append(is_best, 0), np.append(n_documents, 0)

    def scores(self, links: _Links, n_rows: int) -> dict[str, np.ndarray]:
        indices = self._index.get_indexer(links.pair)
        row_offsets = np.searchsorted(links.row, np.arange(n_rows + 1))
        weights = 1, *(values[indices] for values in self._values)
        sums = (
            np.diff(sizes_to_offsets(links.n_times * weight)[row_offsets])
            for weight in weights
        )
        return dict(zip(SCORE_COLUMNS, sums))


def _iter_slices(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, _Side, _Side]]:
    """Yield bounded slices of aligned rows as their non-token columns and both sides' tokens."""
    for rows in slice_texts(batch["ends_a"], _SLICE_TOKENS):
        a, b = (
            _Side.of(batch[f"ids_{side}"][rows], batch[f"ends_{side}"][rows])
            for side in "ab"
        )
        yield batch[rows].drop_columns(TOKEN_COLUMNS), a, b


def _build_links(a: _Side, b: _Side) -> _Links:
    """Cross join each group's ids, deduplicated first so a long run does not blow up the output."""
    (group_a, id_a, count_a), (group_b, id_b, count_b) = a.distinct(), b.distinct()
    group_sizes_b = np.bincount(group_b)
    left, position = ragged_indices(group_sizes_b[group_a])
    group = group_a[left]
    right = sizes_to_offsets(group_sizes_b)[group] + position
    row_of_group, _ = ragged_indices(np.diff(a.groups_before()[a.bounds]))
    pair = id_a[left] << _ID_BITS | id_b[right]
    return _Links(row_of_group[group], pair, count_a[left] * count_b[right])


def _score_with_join(keyed_df: DataFrame, pairs: DataFrame) -> DataFrame:
    def explode_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, a, b in _iter_slices(batch):
                row, pair, counts = _build_links(a, b)
                yield pa.record_batch(
                    {"key": rows["key"].take(row), "pair": pair, "n": counts}
                )

    links_df = keyed_df.mapInArrow(
        explode_links, "key array<bigint>, pair bigint, n bigint"
    )
    return summarize_for_join(
        aggregate_by(links_df, ["key", "pair"], n="sum(n)").join(pairs, "pair", "left"),
        ["key"],
        n_links="sum(n)",
        n_best="sum(n) FILTER (WHERE is_best)",
        count_sum="sum(n * n_documents)",
    )


def _format_groups(a: _Side, b: _Side) -> pa.Array:
    """Format each row's groups as `a1,a2|b1;a3|b2,b3` by interleaving both sides' token ids."""
    separators = [",", "|", ";", ""]
    n_ids = int(max(a.ids.max(initial=0), b.ids.max(initial=0))) + 1
    id_strings = pa.array(np.arange(n_ids)).cast(pa.string())
    dictionary = pa.concat_arrays(
        [pc.binary_join_element_wise(id_strings, "", s) for s in separators]
    )

    a_group_ends = np.flatnonzero(a.ends) + 1
    b_group_starts = np.append(0, np.flatnonzero(b.ends) + 1)
    codes = np.empty(len(a.ids) + len(b.ids), np.int64)
    for side, other_offsets, separator_idx in (
        (a, b_group_starts, 1),
        (b, a_group_ends, 2),
    ):
        positions = np.arange(len(side.ids)) + other_offsets[side.groups_before()[:-1]]
        codes[positions] = side.ids + np.int64(separator_idx * n_ids) * side.ends
    row_offsets = a.bounds + b.bounds
    codes[row_offsets[1:][np.diff(row_offsets) > 0] - 1] += n_ids
    data, offsets = to_bytes_and_offsets(dictionary.take(codes))
    return to_binary_array(data, offsets[row_offsets]).view(pa.string())

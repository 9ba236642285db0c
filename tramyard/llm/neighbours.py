"""Approximate nearest neighbour search by inner product, using a hierarchical k-means tree.

The top of the tree is fitted on a bounded sample and assigns every vector to a leaf. Executors then
split oversized leaves, so the tree grows with the table. A query visits leaves in best-bin-first
order. The number of visits is calibrated on trial queries: it is the smallest that reaches the
target recall against their true neighbours, found by brute force over all vectors.

Neither vectors nor queries are broadcast. Adjacent leaves are grouped into **blocks** of bounded
size, and a **tile** pairs a block with a bounded, salted subset of the queries that visit it.
"""

import math
from collections import Counter
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    desc,
    exists,
    explode,
    expr,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from tramyard.llm.arrays import slice_by_size, ragged_indices, run_start_mask
from tramyard.llm.frames import broadcast_model, deterministic_sample, materialize
from tramyard.llm.kmeans_tree import KMeansTree
from tramyard.operators.basics import summarize_for_join

_HITS_SCHEMA = "query bigint, query_id bigint, vec_id bigint, leaf int, is_same boolean, score double"
_SUBTREES_SCHEMA = (
    "leaf bigint, centres array<double>, reach array<double>, spans array<bigint>"
)

# Accounts for internal nodes and for leaves being about half full on average.
_NODES_PER_FULL_LEAF = 3

# Maximum number of elements in a task's intermediate array.
_MAX_MATRIX_CELLS = 1 << 21

# (query indices, row indices) pairs. Each query is compared with every row in the same pair.
_Pairings = list[tuple[np.ndarray, np.ndarray]]


class VectorIndex(NamedTuple):
    """The broadcast `tree`, the indexed `rows` with their `leaf`, and the row count per node."""

    tree: Broadcast
    rows: DataFrame
    sizes: np.ndarray


def build_index(
    vectors: DataFrame,
    branching: int = 32,
    leaf_size: int = 128,
    sample_values: int = 1 << 22,
    tree_values: int = 1 << 23,
) -> VectorIndex:
    """Index every row (`vec_id`, `embedding`) in a tree with about `leaf_size` rows per leaf.

    The top of the tree is fitted on a deterministic sample of `sample_values` components in total.
    Executors then split every leaf over twice the target size, each using a sample no larger than
    that, until only leaves of identical vectors remain oversized. The centroids never exceed
    `tree_values` components in total; a table too large for that limit gets larger leaves.

    Rows are dropped if the id is null or the vector is null, zero, or has a null or non-finite
    component. The tree's dimension is the median vector length. Shorter vectors are zero-padded;
    longer ones are truncated for leaf assignment but scored in full. Duplicate rows are all
    indexed, other columns are ignored, and empty input gives an empty index.
    """
    valid_df = _filter_valid_vectors(vectors)
    dim = valid_df.selectExpr("coalesce(int(median(size(embedding))), 1)").first()[0]
    sample_size, max_nodes = (
        max(budget // dim, 1) for budget in (sample_values, tree_values)
    )
    truncated_df = valid_df.withColumn("embedding", F.slice("embedding", 1, dim))
    sample_table = deterministic_sample(
        truncated_df, col("identity"), sample_size
    ).toArrow()
    sample = (
        _to_matrix(sample_table["embedding"], dim)
        if len(sample_table)
        else np.zeros((1, dim))
    )
    index = _assign_to_leaves(
        valid_df, KMeansTree.fit(sample, branching, leaf_size, max_nodes - 1)
    )

    rows_per_leaf = max(
        leaf_size, math.ceil(_NODES_PER_FULL_LEAF * index.sizes.sum() / max_nodes)
    )
    attempted = np.empty(0, int)
    while len(
        oversized := np.setdiff1d(
            np.flatnonzero(index.sizes > 2 * rows_per_leaf), attempted
        )
    ):
        node_budget = max_nodes - len(index.sizes)
        attempted = np.union1d(attempted, oversized)
        if subtrees := _fit_subtrees(
            index, oversized, branching, rows_per_leaf, sample_size, node_budget
        ):
            old_tree = index.tree
            index = _assign_to_leaves(index.rows, index.tree.value.grafted(subtrees))
            old_tree.unpersist()
    return index


def _assign_to_leaves(valid_df: DataFrame, tree: KMeansTree) -> VectorIndex:
    broadcast_tree = broadcast_model(valid_df.sparkSession, tree)
    dim = tree.centres.shape[1]

    @arrow_udf("int")
    def find_leaf(embeddings: pa.Array) -> pa.Array:
        return pa.array(broadcast_tree.value.leaf_of(_to_matrix(embeddings, dim)))

    indexed_df = materialize(
        valid_df.withColumn("leaf", find_leaf("embedding")), "vector-index"
    )
    counts = indexed_df.groupBy("leaf").count().toArrow()
    sizes = np.zeros(len(tree.reach), int)
    sizes[counts["leaf"].to_numpy()] = counts["count"].to_numpy()
    return VectorIndex(broadcast_tree, indexed_df, sizes)


def _fit_subtrees(
    index: VectorIndex,
    leaves: np.ndarray,
    branching: int,
    rows_per_leaf: int,
    sample_size: int,
    node_budget: int,
) -> dict[int, KMeansTree]:
    """Fit a subtree for each splittable leaf in `leaves`, on up to about `sample_size` of its rows.

    `node_budget` is divided among the leaves in proportion to size, which bounds the task output.
    """
    sizes = index.sizes[leaves]
    dim = index.tree.value.centres.shape[1]
    split_plan = {
        "leaf": leaves,
        "one_in": -(-sizes // sample_size),
        "room": node_budget * sizes // sizes.sum(),
    }
    split_plan_df = index.rows.sparkSession.createDataFrame(pa.table(split_plan))
    sample_df = (
        index.rows.join(broadcast(split_plan_df), "leaf")
        .filter("room > 1 AND pmod(xxhash64(identity, leaf), one_in) = 0")
        .select(
            *split_plan, "identity", F.slice("embedding", 1, dim).alias("embedding")
        )
        .dropDuplicates(["identity"])
    )

    def fit_subtree(group: pa.Table) -> pa.Table:
        leaf, downsample_factor, leaf_budget = (
            group[name][0].as_py() for name in ("leaf", "one_in", "room")
        )
        sample = _to_matrix(group.sort_by("identity")["embedding"], dim)
        # Split a sparse sample only coarsely; the next pass samples more rows from each new leaf.
        leaf_size = max(
            rows_per_leaf // downsample_factor,
            min(rows_per_leaf, len(sample) // branching),
            1,
        )
        subtree = KMeansTree.fit(sample, branching, leaf_size, leaf_budget)
        fields = {name: [field.ravel()] for name, field in subtree._asdict().items()}
        return pa.table({"leaf": [leaf], **fields})

    subtrees = (
        sample_df.groupBy("leaf")
        .applyInArrow(fit_subtree, _SUBTREES_SCHEMA)
        .filter("size(reach) > 1")
        .toArrow()
    )
    fields = (
        [cell.values.to_numpy() for cell in subtrees[name]]
        for name in KMeansTree._fields
    )
    return {
        leaf: KMeansTree(centres.reshape(-1, dim), reach, spans.reshape(-1, 2))
        for leaf, centres, reach, spans in zip(subtrees["leaf"].to_pylist(), *fields)
    }


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    n_trials: int = 256,
    tile_values: int = 1 << 22,
) -> DataFrame:
    """Return each query's approximate top `k` as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Queries have the same columns and validation rules as indexed rows, and duplicate queries each
    get their own results. A query's own row is excluded, but duplicates of it are not. If there are
    fewer than `k` other rows, all are returned. Scores are exact double-precision inner products,
    with ties broken by the smaller id. At most `n_trials` queries are used for calibration. Each
    side of a tile is limited to about `tile_values` components, however skewed the leaves are.
    """
    queries_df = materialize(_filter_valid_vectors(queries), "queries")
    n_visits = calibrate_leaf_visits(
        index, queries_df.orderBy("identity").limit(n_trials).toArrow(), k, recall
    )

    tile_rows = max(tile_values // index.tree.value.centres.shape[1], 1)
    n_cores = queries.sparkSession.sparkContext.defaultParallelism
    blocks = _Blocks.of(index, min(tile_rows, index.sizes.sum() // n_cores + 1))
    visits_df = materialize(
        _route_queries(index, queries_df, blocks, n_visits, k + 1), "visits"
    )
    salt_counts_df = materialize(
        summarize_for_join(
            visits_df, ["block"], n_shares=f"ceil(count(*) / {tile_rows})"
        ),
        "shares",
    )
    salted_queries_df = visits_df.join(salt_counts_df, "block").withColumn(
        "share", _hash_bucket("n_shares")
    )
    replicated_rows_df = (
        blocks.place(index.rows)
        .join(
            salt_counts_df.toDF("held_block", "n_shares"),
            col("block") == col("held_block"),
        )
        .withColumn("held_share", explode(sequence(lit(0), col("n_shares") - 1)))
    )

    def scan_tile(tile_queries: pa.Table, rows: pa.Table) -> pa.Table:
        leaves = tile_queries["leaves"].combine_chunks()
        query_idx = pc.list_parent_indices(leaves).to_numpy()
        leaf_ids = leaves.flatten().to_numpy()
        rows_by_leaf = _group_indices_by_key(rows["leaf"].to_numpy())
        pairings = [
            (query_idx[idx], rows_by_leaf[leaf])
            for leaf, idx in _group_indices_by_key(leaf_ids).items()
            if leaf in rows_by_leaf
        ]
        return _find_hits(tile_queries, rows, pairings, k + 1)

    tiles = salted_queries_df.groupBy("block", "share").cogroup(
        replicated_rows_df.groupBy("held_block", "held_share")
    )
    return _select_top_k(tiles.applyInArrow(scan_tile, _HITS_SCHEMA), k).select(
        "query_id", "rank", "vec_id", "score"
    )


def calibrate_leaf_visits(
    index: VectorIndex, trial_queries: pa.Table, k: int, recall: float
) -> int:
    """Return the minimum number of leaf visits at which `trial_queries` reach the target `recall`."""

    def brute_force_scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (pa.table(batch) for batch in batches):
            all_pairs = [(np.arange(len(trial_queries)), np.arange(len(rows)))]
            yield from _find_hits(trial_queries, rows, all_pairs, k + 1).to_batches()

    ground_truth = (
        _select_top_k(index.rows.mapInArrow(brute_force_scan, _HITS_SCHEMA), k)
        .select("query", "leaf")
        .toArrow()
    )
    tree = index.tree.value
    true_leaves = ground_truth["leaf"].to_numpy()
    hits_by_query = _group_indices_by_key(ground_truth["query"].to_numpy())
    visits_needed = []
    vectors = _to_matrix(trial_queries["embedding"], tree.centres.shape[1])
    for serial, vector in zip(trial_queries["serial"].to_pylist(), vectors):
        remaining_by_leaf = Counter(true_leaves[hits_by_query.get(serial, [])].tolist())
        for n_visited, leaf in enumerate(tree.best_bins(vector), 1):
            visits_needed.extend([n_visited] * remaining_by_leaf.pop(leaf, 0))
            if not remaining_by_leaf:
                break
    return (
        sorted(visits_needed)[math.ceil(recall * len(visits_needed)) - 1]
        if visits_needed
        else 1
    )


class _Blocks(NamedTuple):
    """Per node, the `first` block that holds its rows and the `number` of blocks they span."""

    first: np.ndarray
    number: np.ndarray

    @classmethod
    def of(cls, index: VectorIndex, block_rows: int) -> "_Blocks":
        """Group consecutive leaves into blocks of about `block_rows` rows.

        A group that contains an oversized leaf is spread over several blocks.
        """
        leaves = np.fromiter(index.tree.value.leaves(), int)
        n_blocks = 0
        blocks = cls(*np.zeros((2, len(index.sizes)), np.int64))
        for group in (
            leaves[chunk] for chunk in slice_by_size(index.sizes[leaves], block_rows)
        ):
            n_splits = max(index.sizes[group].sum() // block_rows, 1)
            blocks.first[group], blocks.number[group], n_blocks = (
                n_blocks,
                n_splits,
                n_blocks + n_splits,
            )
        return blocks

    def place(self, df: DataFrame) -> DataFrame:
        """Add a `block` column to indexed rows by broadcasting a lookup with one row per node."""
        lookup = pa.table({"leaf": np.arange(len(self.first)), **self._asdict()})
        joined_df = df.join(broadcast(df.sparkSession.createDataFrame(lookup)), "leaf")
        return joined_df.select(
            *df.columns, (col("first") + _hash_bucket("number")).alias("block")
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep valid rows, adding a content hash (`identity`) and a unique row id (`serial`)."""
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    vec_id = col("vec_id").cast("long")
    return vectors.filter(vec_id.isNotNull() & is_finite & is_nonzero).select(
        vec_id,
        "embedding",
        xxhash64(vec_id, col("embedding").cast("array<double>")).alias("identity"),
        monotonically_increasing_id().alias("serial"),
    )


def _hash_bucket(n_buckets_col: str) -> Column:
    return pmod(xxhash64("serial"), n_buckets_col)


def _route_queries(
    index: VectorIndex,
    queries: DataFrame,
    blocks: _Blocks,
    n_visits: int,
    min_rows: int,
) -> DataFrame:
    """Return one row per query and visited `block`, with the `leaves` to scan in that block.

    A query continues past `n_visits` leaves if needed to cover at least `min_rows` indexed rows.
    """
    tree = index.tree
    sizes = index.sizes
    dim = index.tree.value.centres.shape[1]
    cells_per_query = dim * (blocks.first + blocks.number).max() + n_visits

    def route_query(vector: np.ndarray) -> dict[int, list[int]]:
        leaves_by_block, n_candidates = {}, 0
        for n_visited, leaf in enumerate(tree.value.best_bins(vector), 1):
            for block in range(
                blocks.first[leaf], blocks.first[leaf] + blocks.number[leaf]
            ):
                leaves_by_block.setdefault(block, []).append(leaf)
            n_candidates += sizes[leaf]
            if n_visited >= n_visits and n_candidates >= min_rows:
                break
        return leaves_by_block

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(
                np.full(len(batch), cells_per_query), _MAX_MATRIX_CELLS
            ):
                routes = enumerate(
                    map(route_query, _to_matrix(batch["embedding"][chunk], dim))
                )
                query_idx, block, leaves = zip(
                    *((i, *visit) for i, route in routes for visit in route.items())
                )
                visits = (
                    batch[chunk]
                    .take(pa.array(query_idx))
                    .append_column("block", pa.array(block))
                )
                yield visits.append_column("leaves", pa.array(leaves))

    return queries.mapInArrow(
        route_batches, f"{queries.schema.toDDL()}, block bigint, leaves array<bigint>"
    )


def _find_hits(
    queries: pa.Table, rows: pa.Table, pairings: _Pairings, top_n: int
) -> pa.Table:
    """Return each query's `top_n` rows per vector length group, among the rows it is paired with.

    Lengths within a group differ by less than a factor of two, so a single long vector does not
    force padding on all the others.
    """
    hits = []
    for (query_group, query_map), (row_group, row_map) in product(
        _group_by_length(queries), _group_by_length(rows)
    ):
        remapped = (
            (query_map[query_idx], row_map[row_idx]) for query_idx, row_idx in pairings
        )
        group_pairings = [
            (query_idx[query_idx >= 0], row_idx[row_idx >= 0])
            for query_idx, row_idx in remapped
        ]
        hits.append(
            _find_hits_in_length_group(query_group, row_group, group_pairings, top_n)
        )
    return pa.concat_tables(hits)


def _group_by_length(rows: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield each vector length group with every input row's index in it, or -1 if absent.

    Empty input yields one empty group.
    """
    _, n_bits = np.frexp(_vector_lengths(rows["embedding"]))
    for is_member in [n_bits == value for value in np.unique(n_bits)] or [n_bits > 0]:
        yield rows.filter(is_member), np.where(is_member, np.cumsum(is_member), 0) - 1


def _find_hits_in_length_group(
    queries: pa.Table, rows: pa.Table, pairings: _Pairings, top_n: int
) -> pa.Table:
    dim = min(
        _vector_lengths(table["embedding"]).max(initial=1) for table in (queries, rows)
    )
    query_matrix = _to_matrix(queries["embedding"], dim)
    row_matrix = _to_matrix(rows["embedding"], dim)
    ids = rows["vec_id"].to_numpy()
    _, duplicate_group = np.unique(
        row_matrix.view(f"V{row_matrix.itemsize * dim}").ravel(), return_inverse=True
    )
    is_candidate = np.isin(
        np.arange(len(row_matrix)), _top_n_indices(duplicate_group, [ids], top_n)
    )
    pairings = [
        (query_indices, row_indices[is_candidate[row_indices]])
        for query_indices, row_indices in pairings
    ]

    query_idx, row_idx, scores = _find_top_pairs(
        query_matrix, row_matrix, ids, pairings, top_n
    )
    columns = {
        "query": queries["serial"].take(query_idx),
        "query_id": queries["vec_id"].take(query_idx),
        "vec_id": ids[row_idx],
        "leaf": rows["leaf"].take(row_idx),
        "is_same": pc.equal(
            queries["identity"].take(query_idx), rows["identity"].take(row_idx)
        ),
        "score": scores,
    }
    return pa.table(columns)


def _find_top_pairs(
    query_matrix: np.ndarray,
    row_matrix: np.ndarray,
    ids: np.ndarray,
    pairings: _Pairings,
    top_n: int,
) -> tuple[np.ndarray, ...]:
    """Return the query indices, row indices and scores of each query's `top_n` pairs.

    Rounding in a matrix product depends on its shape, so products are only used to select
    candidates. These are rescored in a fixed summation order, which gives identical vectors
    identical scores in every task.
    """
    tolerance = (
        1e-12
        * np.linalg.norm(query_matrix, axis=1)
        * np.linalg.norm(row_matrix, axis=1).max(initial=0)
    )
    top_scores = np.full((len(query_matrix), top_n), -np.inf)

    def rerank(candidates: list[tuple]) -> tuple[np.ndarray, ...]:
        query_idx, row_idx, scores = map(np.concatenate, zip(*candidates))
        meets_cutoff = scores >= (top_scores[:, 0] - tolerance)[query_idx]
        query_idx = query_idx[meets_cutoff]
        row_idx = row_idx[meets_cutoff]
        scores = scores[meets_cutoff]
        for chunk in slice_by_size(
            np.full(len(query_idx), row_matrix.shape[1]), _MAX_MATRIX_CELLS
        ):
            scores[chunk] = (
                query_matrix[query_idx[chunk]] * row_matrix[row_idx[chunk]]
            ).cumsum(axis=1)[:, -1]
        top_idx = _top_n_indices(query_idx, [-scores, ids[row_idx]], top_n)
        return query_idx[top_idx], row_idx[top_idx], scores[top_idx]

    candidates, n_candidates = [(np.empty(0, int), np.empty(0, int), np.empty(0))], 0
    for query_indices, row_indices in pairings:
        vectors = row_matrix[row_indices].T
        for chunk in slice_by_size(
            np.full(len(query_indices), len(row_indices)), _MAX_MATRIX_CELLS
        ):
            chunk_idx = query_indices[chunk]
            scores = query_matrix[chunk_idx] @ vectors
            top_scores[chunk_idx] = np.partition(
                np.hstack([top_scores[chunk_idx], scores]), -top_n
            )[:, -top_n:]
            query_idx, row_idx = np.nonzero(
                scores >= (top_scores[chunk_idx, 0] - tolerance[chunk_idx])[:, None]
            )
            candidates.append(
                (chunk_idx[query_idx], row_indices[row_idx], scores[query_idx, row_idx])
            )
            if (n_candidates := n_candidates + len(query_idx)) > _MAX_MATRIX_CELLS:
                candidates, n_candidates = [rerank(candidates)], 0
    return rerank(candidates)


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    """Return each query's top `k` hits, excluding its own row.

    Spark applies the window's row limit before the shuffle.
    """
    rank_window = Window.partitionBy("query").orderBy(
        desc("score"), "vec_id", "is_same"
    )
    cumulative_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        hits.withColumn("place", row_number().over(rank_window))
        .filter(f"place <= {k + 1}")
        .withColumn("n_same", count_if("is_same").over(cumulative_window))
        .filter("NOT (is_same AND n_same = 1)")
        .withColumn("rank", expr("place - int(n_same > 0)"))
        .filter(f"rank <= {k}")
    )


def _vector_lengths(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(embeddings).to_numpy()


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to a float64 matrix with `dim` columns, zero-padding or truncating each.

    Truncation is safe because the dropped components would only be multiplied by zero padding.
    """
    lengths = _vector_lengths(embeddings)
    values = pc.list_flatten(embeddings).to_numpy()
    if lengths.max(initial=0) > dim:
        values = values[ragged_indices(lengths)[1] < dim]
    matrix = np.zeros((len(lengths), dim))
    matrix[np.arange(dim) < lengths[:, None]] = values
    return matrix


def _group_indices_by_key(keys: np.ndarray) -> dict[int, np.ndarray]:
    """Map each distinct key to the indices where it occurs."""
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(run_start_mask(keys[order]))
    return dict(zip(keys[order[starts]].tolist(), np.split(order, starts[1:])))


def _top_n_indices(
    group_ids: np.ndarray, order_by: list[np.ndarray], n: int
) -> np.ndarray:
    """Return the indices of the first `n` elements of each group, sorted by `order_by`."""
    order = np.lexsort([*reversed(order_by), group_ids])
    _, rank_in_group = ragged_indices(np.unique(group_ids, return_counts=True)[1])
    return order[rank_in_group < n]

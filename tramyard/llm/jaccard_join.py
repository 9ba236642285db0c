"""An exact self-join of texts on the Jaccard similarity of their word n-grams.

Every link is found by traversing a prefix tree of globally ordered sets (`prefix_tree`). This
module assigns sets to trees so that each tree stays small and no link is missed.

1. Identical texts are deduplicated, and shingles are ordered by document frequency. Two similar
   sets must share one of their rarest shingles (prefix filtering), so those are a set's **buckets**.
2. Each set is joined with its **hub**, the most central set in its buckets, and with a bounded
   **chunk** of the other sets with that hub. This resolves a near-duplicate cluster of any size in
   linear time.
3. If a bucket still contains multiple components, its chunks are joined pairwise, except where the
   lengths remaining after the bucket's shingle rule out a link (positional filtering).

A tree emits one link per merge of two components, so similar pairs are never enumerated.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, octet_length

from tramyard.llm.arrays import (
    SLICE_BYTES,
    to_binary_array,
    sizes_to_offsets,
    to_bytes_and_offsets,
    to_list_array,
)
from tramyard.llm.frames import fingerprint, materialize, sanitize_text
from tramyard.llm.prefix_tree import PrefixTree, RankedSets, merge_similar
from tramyard.llm.shingles import Postings, map_postings
from tramyard.llm.words import spaced_words
from tramyard.operators.basics import aggregate_by, summarize_for_join
from tramyard.operators.components import connected_components
from tramyard.operators.ordered import look_back, sum_before

_SETS_SCHEMA = (
    "node binary, size bigint, n_shared bigint, centrality double, buckets array<bigint>, "
    "shingles binary"
)
_LINKS_SCHEMA = "a binary, b binary"
_TREE_KEYS = ("anchor", "probing", "probed")


@dataclass(frozen=True)
class JaccardConfig:
    """Texts are linked if their word shingle sets satisfy `100 * intersection >= percent * union`.

    The size limits only bound task memory. A chunk has about `chunk_shingles` shingles and at most
    `chunk_sets` sets, and each tree traversal covers one or two chunks.
    """

    percent: int = 80
    shingle_words: int = 5
    block_bytes: int = SLICE_BYTES
    chunk_shingles: int = 1 << 19
    chunk_sets: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be from 1 to 100")

    @property
    def weight(self) -> str:
        """The SQL expression for how much of a chunk's capacity a set uses."""
        return f"greatest(n_shared, {-(-self.chunk_shingles // self.chunk_sets)})"


def find_jaccard_components(
    docs: DataFrame, config: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `component_size` for each row of `docs`.

    A component is a set of transitively linked documents, identified by its smallest `doc_id`.
    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle counts
    as a single shingle, and long texts are never truncated. A text that is null or has no words
    is never linked, even to its duplicates. Rows with null or duplicate ids are linked by text like
    any others; a component with only null ids has a null `component_id`. Other columns are ignored,
    and empty input returns no rows.
    """
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    # Add a fixed per-text overhead so that blocks of short texts are bounded too.
    metadata_columns = {
        "node": fingerprint(col("text")),
        "n_bytes": octet_length("text") + 16,
    }
    doc_nodes = materialize(texts.withColumns(metadata_columns).drop("text"), "texts")
    (n_bytes,) = (
        doc_nodes.select("node", "n_bytes").distinct().agg(F.sum("n_bytes")).first()
    )
    size_args = n_bytes or 0, config.shingle_words, config.block_bytes
    build_sets = partial(_build_ordered_sets, percent=config.percent)
    sets = materialize(
        map_postings(texts, *size_args, build_sets, _SETS_SCHEMA, spaced_words), "sets"
    )

    singletons = sets.withColumn("component", col("node"))
    hub_links = _find_links(
        singletons, _assign_hub_trees(singletons, config), config.percent
    )
    hub_components = _with_component(sets, hub_links)
    cross_links = _find_links(
        hub_components, _assign_chunk_pair_trees(hub_components, config), config.percent
    )
    components = _with_component(
        sets, connected_components(hub_links.union(cross_links))
    )

    members = materialize(
        doc_nodes.join(components, "node").select("doc_id", "size", "component"),
        "members",
    )
    component_stats = summarize_for_join(
        members, ["component"], first_id="min(doc_id)", n="count(*)"
    )
    return members.join(component_stats, "component").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "IF(size > 0, first_id, doc_id) AS component_id",
        "IF(size > 0, n, 1) AS component_size",
    )


def _with_component(sets: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each node's `component` from `labels`, defaulting to the node itself."""
    labelled = sets.join(labels.toDF("node", "component"), "node", "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def _build_ordered_sets(postings: Postings, percent: int) -> pa.Table:
    """Return each text's set `size` and, if it shares enough to link, its ordered shared shingles.

    A shingle's key is its quantized log frequency followed by its hash, so keys sort rarest first
    consistently across tasks.
    """
    text_idx = postings.text
    n_local_texts = len(postings.texts)
    is_shared = postings.n_texts > 1
    size = np.bincount(text_idx, minlength=n_local_texts)
    n_shared = np.bincount(text_idx[is_shared], minlength=n_local_texts)
    min_overlap = np.maximum(-(-percent * size // 100), 1)
    n_buckets = np.maximum(n_shared - min_overlap + 1, 0)

    candidate_idx = np.flatnonzero(is_shared & (n_buckets > 0)[text_idx])
    mantissa, exponent = np.frexp(postings.n_texts[candidate_idx])
    log_frequency = (4 * exponent + 8 * mantissa - 4).astype(np.uint64)
    keys = log_frequency << 56 | postings.shingle[candidate_idx] >> 8
    keys = keys[np.lexsort((log_frequency, text_idx[candidate_idx]))]
    key_text_idx = text_idx[candidate_idx]
    offsets = np.searchsorted(key_text_idx, np.arange(n_local_texts + 1))
    is_bucket = np.arange(len(keys)) < (offsets[:-1] + n_buckets)[key_text_idx]

    # Highest for texts with many common shingles and few others, such as a widely copied original.
    centrality = np.bincount(
        text_idx, np.log(postings.n_texts), n_local_texts
    ) / np.sqrt(size + 1)
    columns = {
        "node": postings.fingerprints(np.arange(n_local_texts)),
        "size": size,
        "n_shared": n_shared,
        "centrality": centrality,
        "buckets": to_list_array(
            keys[is_bucket].view(np.int64), sizes_to_offsets(n_buckets)
        ),
        "shingles": to_binary_array(keys, offsets),
    }
    return pa.table(columns)


def _explode_buckets(sets: DataFrame, percent: int) -> DataFrame:
    """Return one row per set and bucket.

    `room` is the maximum size of a matching set whose first shared shingle is that bucket.
    """
    max_match_size_expr = (
        f"(n_shared - place) * {100 + percent} DIV {percent} - size AS room"
    )
    exploded = sets.selectExpr(
        "* EXCEPT (shingles)", "posexplode(buckets) AS (place, bucket)"
    )
    return exploded.selectExpr("* EXCEPT (buckets, place)", max_match_size_expr)


def _assign_hub_trees(sets: DataFrame, config: JaccardConfig) -> DataFrame:
    """Assign a tree to each chunk of sets with the same hub, and replicate the hub to each tree."""
    bucketed = _explode_buckets(sets, config.percent)
    n_chunks_expr = f"ceil(sum({config.weight}) / {config.chunk_shingles})"
    hub_expr = (
        f"struct(max(struct(centrality, node)) AS hub, {n_chunks_expr} AS n_chunks)"
    )
    bucket_stats = summarize_for_join(
        bucketed, ["bucket"], choice=hub_expr, n="count(*)"
    )
    members = aggregate_by(
        bucketed.join(bucket_stats, "bucket").filter("choice.hub.node <> node"),
        ["node"],
        best="max(struct(choice, n, bucket))",
    )
    chunk_expr = "pmod(xxhash64(node), best.choice.n_chunks)"
    return members.selectExpr(
        "best.bucket AS anchor",
        *(f"{chunk_expr} AS {name}" for name in ("probing", "probed", "chunk")),
        "explode(array(node, best.choice.hub.node)) AS node",
    ).distinct()


def _assign_chunk_pair_trees(sets: DataFrame, config: JaccardConfig) -> DataFrame:
    """Assign a tree to each pair of chunks in a neighbourhood that could link two components.

    A set is sent only to trees whose other chunk could contain a match of compatible size.
    """
    members = _assign_chunks(
        _build_neighbourhoods(_explode_buckets(sets, config.percent)), config
    )
    bounds_expr = "struct(min(size) AS least_size, max(room) AS most_room)"
    chunk_stats = aggregate_by(
        members,
        ["anchor", "chunk"],
        bounds=bounds_expr,
        sole_component="IF(min(component) = max(component), min(component), NULL)",
        has_outsiders="any(NOT is_insider)",
    )
    left, right = (
        side.selectExpr("anchor", f"struct(chunk, bounds, sole_component) AS {name}")
        for side, name in (
            (chunk_stats.filter("has_outsiders"), "one"),
            (chunk_stats, "other"),
        )
    )
    side_exprs = (
        f"struct({this_side}.chunk AS chunk, {other_side}.bounds AS partners)"
        for this_side, other_side in (("one", "other"), ("other", "one"))
    )
    pair_sides = (
        left.join(right, "anchor")
        .filter("one.chunk <= other.chunk")
        .filter("(one.sole_component = other.sole_component) IS NOT TRUE")
        .filter("one.bounds.least_size <= other.bounds.most_room")
        .filter("other.bounds.least_size <= one.bounds.most_room")
        .selectExpr(
            "anchor",
            "one.chunk AS probing",
            "other.chunk AS probed",
            f"inline(array_distinct(array({', '.join(side_exprs)})))",
        )
    )
    candidates = members.join(pair_sides, ["anchor", "chunk"])
    assignments = candidates.filter(
        "partners.least_size <= room AND size <= partners.most_room"
    )
    return assignments.select(*_TREE_KEYS, "chunk", "node")


def _build_neighbourhoods(bucketed: DataFrame) -> DataFrame:
    """Group the members of buckets that contain multiple components by `anchor`.

    A bucket's anchor is the most central set of its largest component, whose members are flagged
    `is_insider`. Buckets with the same anchor overlap heavily, so they are searched together.
    """
    component_stats = aggregate_by(
        bucketed,
        ["bucket", "component"],
        n="count(*)",
        leader="max(struct(centrality, node))",
        size="min(size)",
        room="max(room)",
    )
    bucket_stats = summarize_for_join(
        component_stats,
        ["bucket"],
        n_parts="count(*)",
        largest="max(struct(n, leader, component))",
        least_size="min(size)",
        most_room="max(room)",
    )
    unresolved = bucketed.join(bucket_stats.filter("n_parts > 1"), "bucket")
    anchor_exprs = (
        "largest.leader.node AS anchor",
        "component = largest.component AS is_insider",
    )
    return aggregate_by(
        unresolved.filter("least_size <= room AND size <= most_room"),
        [*anchor_exprs, "node", "size", "n_shared", "component"],
        room="max(room)",
    )


def _assign_chunks(members: DataFrame, config: JaccardConfig) -> DataFrame:
    """Split each anchor's members into bounded chunks, ordered by `is_insider` and then by size."""
    hash_bits = 20
    sort_key_expr = (
        f"shiftleft(bigint(is_insider), 62) + shiftleft(size, {hash_bits}) "
        f"+ pmod(xxhash64(node), {1 << hash_bits}) AS place"
    )
    keyed = materialize(members.selectExpr("*", sort_key_expr), "neighbours")
    preceding_weight = sum_before(config.weight)
    running_totals = look_back(
        keyed, ["anchor"], ["place", "node"], hash_bits - 8, before=preceding_weight
    )
    chunk_expr = f"coalesce(before, 0) DIV {config.chunk_shingles} AS chunk"
    return materialize(
        running_totals.selectExpr("* EXCEPT (place, before)", chunk_expr), "chunks"
    )


def _find_links(sets: DataFrame, assignments: DataFrame, percent: int) -> DataFrame:
    """Link each component `a` to the most central component `b` that it merges with in a tree."""

    def traverse(group: pa.Table) -> pa.Table:
        sort_keys = [("centrality", "descending"), ("node", "descending")]
        return _probe_tree(group.sort_by(sort_keys), percent)

    linkable = sets.filter("size(buckets) > 0").drop("buckets", "n_shared")
    tree_groups = assignments.join(linkable, "node").groupBy(*_TREE_KEYS)
    return materialize(tree_groups.applyInArrow(traverse, _LINKS_SCHEMA), "links")


def _probe_tree(group: pa.Table, percent: int) -> pa.Table:
    """Build a prefix tree from the `probed` chunk and probe it with the `probing` chunk."""
    chunk_ids = group["chunk"].to_numpy()
    probe_idx, build_idx = (
        np.flatnonzero(chunk_ids == group[side][0].as_py()) for side in _TREE_KEYS[1:]
    )
    components = group["component"].combine_chunks()
    old_labels = new_labels = components.dictionary_encode().indices.to_numpy()
    if len(probe_idx) and len(build_idx):
        data, offsets = to_bytes_and_offsets(group["shingles"].combine_chunks())
        sets = RankedSets(data.view(np.uint64), offsets // 8)
        tree = PrefixTree(sets, build_idx)
        sizes = group["size"].to_numpy()
        new_labels = merge_similar(sets, tree, probe_idx, sizes, old_labels, percent)
    _, first_idx = np.unique(old_labels, return_index=True)
    _, root_idx, merged_into = np.unique(
        new_labels, return_index=True, return_inverse=True
    )
    source_idx = first_idx[root_idx[merged_into[first_idx]] != first_idx]
    target_idx = root_idx[merged_into[source_idx]]
    return pa.table(
        {"a": components.take(source_idx), "b": components.take(target_idx)}
    )

"""Near-duplicate detection using weighted MinHash LSH over TF-IDF shingles.

1. Deduplicate identical texts and represent each text as a TF-IDF vector of its shingles.
2. Compute a signature by consistent weighted sampling and band it into LSH buckets.
3. Verify each bucket member against the bucket's hub, its most central text. This resolves a group
   of near duplicates of any size in linear time.
4. If a bucket still spans several connected components, verify all its cross-component pairs in
   bounded-size tiles that emit only the links that merge components. An exact bound first prunes
   texts with too much unique content to match any other, such as filled-in forms.
5. If those pairs do not fit in one tile, first regroup the texts by their rarest shingles with an
   exact prefix filter. Pages from one template are then compared only if they share filled-in text.

Every similar pair that shares a bucket ends up in the same class, without enumerating all pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, explode, octet_length

from tramyard.llm.arrays import SLICE_BYTES, to_bytes_and_offsets, to_list_array
from tramyard.llm.frames import (
    fingerprint,
    row_key,
    materialize,
    sanitize_text,
    unpack_row,
    pack_row,
)
from tramyard.llm.shingles import Postings, map_postings
from tramyard.llm.weighted_minhash import (
    ENTRY_DTYPE,
    VectorBatch,
    compute_band_keys,
    compute_weighted_minhash,
    weighted_jaccard,
    compute_weighted_prefix,
)
from tramyard.operators.basics import aggregate_by, summarize_for_join
from tramyard.operators.components import connected_components

_VECTORS_SCHEMA = (
    "node binary, centrality double, novelty double, size bigint, buckets array<bigint>, "
    "vector binary"
)
_LINKS_SCHEMA = "a binary, b binary"

# Prevents rounding errors from rejecting a pair whose similarity is exactly the threshold.
_TOLERANCE = 1e-7

# Fixed overhead per tile member, in vector entries, so that tiles of short texts are bounded too.
_ENTRIES_PER_MEMBER = 128


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    A shingle occurring n times in a text has weight
    `(1 + ln n) * ln(1 + 1 / (doc_freq + idf_smoothing))`, where `doc_freq` is the fraction of
    distinct texts that contain it. This downweights shingles common across the corpus, while the
    smoothing stops a large group of near duplicates from downweighting its shared text so much that
    the group splits. The default bands have a false negative rate of 1 in 14,000 at the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    idf_smoothing: float = 0.05
    n_bands: int = 24
    band_rows: int = 5
    block_bytes: int = SLICE_BYTES
    tile_entries: int = 1 << 18

    @property
    def least(self) -> float:
        return self.threshold - _TOLERANCE

    @property
    def most_novelty(self) -> float:
        """Upper bound on the combined novelty of two near duplicates.

        A text's novelty is the weight of its unique shingles divided by that of its shared ones.
        Unique shingles count towards a pair's union but never its intersection, which weighs no
        more than the shared ones. The similarity is thus at most `1 / (1 + novelty_a + novelty_b)`.
        """
        return 1 / (self.least - _TOLERANCE) - 1


def find_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `class_id` and `class_size` for each row of `docs`.

    A class is a connected component of the near-duplicate graph, identified by its smallest
    `doc_id`. Words are compared in lower case, without punctuation. A text shorter than a shingle
    is treated as one shingle. A text without words matches only its exact duplicates, and null text
    is treated as empty. Rows with null or duplicate ids are grouped by text like any others; a
    class with only null ids has a null `class_id`. Other columns are ignored, and empty input
    produces empty output.
    """
    members = _assign_class_roots(docs, similarity)
    classes = summarize_for_join(
        members, ["root"], class_id="min(doc_id)", class_size="count(*)"
    )
    return members.join(classes, "root").select("doc_id", "class_id", "class_size")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each class from `find_duplicate_classes`.

    Rows are returned unchanged. Null ids sort last, and identical rows are deduplicated. Empty
    input produces empty output.
    """
    first_key = "min(struct(doc_id IS NULL, doc_id, row_key)).row_key"
    keys_to_keep = aggregate_by(
        _assign_class_roots(docs, similarity), ["root"], row_key=first_key
    ).select("row_key")
    distinct_docs = docs.select(pack_row(), row_key().alias("row_key")).dropDuplicates(
        ["row_key"]
    )
    return unpack_row(distinct_docs.join(keys_to_keep, "row_key", "semi"))


def _assign_class_roots(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's `doc_id`, `row_key` and `root`, the representative node of its class."""
    texts = docs.select(
        "doc_id", row_key().alias("row_key"), sanitize_text().alias("text")
    )
    # Add a fixed overhead per text so that blocks of short texts are bounded too.
    derived_cols = {
        "node": fingerprint(col("text")),
        "n_bytes": octet_length("text") + 16,
    }
    rows = materialize(texts.withColumns(derived_cols).drop("text"), "texts")
    n_texts, n_bytes = (
        rows.select("node", "n_bytes")
        .distinct()
        .selectExpr("count(*)", "sum(n_bytes)")
        .first()
    )
    vectorize = partial(
        _build_vectors_and_buckets, n_texts=n_texts, similarity=similarity
    )
    size_args = n_bytes or 0, similarity.shingle_words, similarity.block_bytes
    vectors = materialize(
        map_postings(texts, *size_args, vectorize, _VECTORS_SCHEMA), "vectors"
    )

    bucketed = vectors.select("node", "centrality", explode("buckets").alias("bucket"))
    hub_components = connected_components(
        _find_hub_links(bucketed, vectors, similarity)
    )
    bucketed = _with_component(
        vectors.drop("vector"), hub_components, "node", "component"
    ).select(
        "node",
        "centrality",
        "novelty",
        "size",
        "component",
        explode("buckets").alias("bucket"),
    )
    merged = connected_components(_find_tile_links(bucketed, vectors, similarity))
    rows = _with_component(
        _with_component(rows, hub_components, "node", "part"), merged, "part", "root"
    )
    return materialize(rows.select("doc_id", "row_key", "root"), "classes")


def _with_component(
    df: DataFrame, components: DataFrame, node: str, name: str
) -> DataFrame:
    """Add column `name` with the component of column `node`; isolated nodes map to themselves."""
    labels = components.select(col("node").alias(node), col("component").alias(name))
    return df.join(labels, node, "left").withColumn(name, coalesce(name, node))


def _build_vectors_and_buckets(
    postings: Postings, n_texts: int, similarity: SimilarityConfig
) -> pa.Table:
    """Build the TF-IDF vector and LSH buckets of each text in a block that could have a match.

    Shingles unique to one text can never match, so merging them into a single feature preserves all
    similarities. Texts with too much unique weight to reach the threshold need no signature and are
    skipped. Vector features are ordered by ascending document frequency.
    """
    text_idx = postings.text
    n_block = len(postings.texts)
    idf = np.log1p(1 / (postings.n_texts / n_texts + similarity.idf_smoothing))
    weight = (1 + np.log(postings.n_times)) * idf
    is_shared = postings.n_texts > 1
    total = np.bincount(text_idx, weight, n_block)
    shared = np.bincount(text_idx, weight * is_shared, n_block)
    rows = np.flatnonzero((total > 0) & (shared >= similarity.least * total))
    offsets = np.searchsorted(text_idx, np.arange(n_block + 1))
    entries = np.rec.fromarrays([postings.shingle, weight], ENTRY_DTYPE).view(
        np.ndarray
    )

    n_samples = similarity.n_bands * similarity.band_rows
    vectors = []
    signatures = np.empty((len(rows), n_samples), np.uint64)
    for i, row in enumerate(rows):
        row_slice = slice(offsets[row], offsets[row + 1])
        unique_entry = entries[row_slice][~is_shared[row_slice]][:1]
        unique_entry["weight"] = total[row] - shared[row]
        shared_idx = row_slice.start + np.flatnonzero(is_shared[row_slice])
        rarest_first = shared_idx[
            np.lexsort([postings.shingle[shared_idx], postings.n_texts[shared_idx]])
        ]
        vectors.append(np.concatenate([unique_entry, entries[rarest_first]]))
        signatures[i] = compute_weighted_minhash(vectors[-1], n_samples)

    # Highest for texts with many common shingles and few rare ones, such as a copied original.
    centrality = np.bincount(text_idx, np.log(postings.n_texts), n_block)[rows]
    band_keys = compute_band_keys(signatures, similarity.n_bands)
    columns = {
        "node": postings.fingerprints(rows),
        "centrality": centrality / np.sqrt(np.diff(offsets)[rows]),
        "novelty": total[rows] / shared[rows] - 1,
        "size": pa.array(
            [len(vector) + _ENTRIES_PER_MEMBER for vector in vectors], pa.int64()
        ),
        "buckets": to_list_array(
            band_keys.ravel(), np.arange(len(rows) + 1) * similarity.n_bands
        ),
        "vector": pa.array([vector.tobytes() for vector in vectors], pa.binary()),
    }
    return pa.table(columns)


def _find_hub_links(
    bucketed: DataFrame, vectors: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified links from each text to its buckets' hubs, at most one per band."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [
                (np.frombuffer(v.as_buffer(), ENTRY_DTYPE) for v in batch[f"of_{n}"])
                for n in "ab"
            ]
            is_similar = (
                np.fromiter(map(weighted_jaccard, *sides), float) >= similarity.least
            )
            yield batch.select(["a", "b"]).filter(is_similar)

    hubs = summarize_for_join(
        bucketed, ["bucket"], b="max(struct(centrality, node)).node"
    )
    pairs = (
        bucketed.join(hubs, "bucket")
        .selectExpr("node AS a", "b")
        .filter("a <> b")
        .distinct()
    )
    for side in "ab":
        pairs = pairs.join(
            vectors.selectExpr(f"node AS {side}", f"vector AS of_{side}"), side
        )
    return materialize(pairs.mapInArrow(verify_pairs, _LINKS_SCHEMA), "hub-links")


def _find_tile_links(
    bucketed: DataFrame, vectors: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find links between components that share a bucket by comparing their members in that bucket.

    A neighbourhood's insiders (members of the anchor's component) and outsiders (all others) are
    chunked separately. A tile pairs an outsider chunk with any later chunk. Insiders are already
    connected, so they need not be compared with each other. There is always at least one insider
    chunk, even if empty, so that the last outsider chunk is also assigned to a tile.
    """
    # Skip buckets of two: their only pair includes the hub and has already been verified.
    members = materialize(
        _build_neighbourhoods(bucketed, similarity, min_members=3), "neighbourhoods"
    )
    members = _split_large_neighbourhoods(members, vectors, similarity)

    def chunk_count_sql(condition: str) -> str:
        by_size = f"ceil(2 * sum(IF({condition}, size, 0)) / {similarity.tile_entries})"
        return f"int(least({by_size}, count_if({condition})))"

    chunk_counts = summarize_for_join(
        members,
        ["anchor"],
        n_outer=chunk_count_sql("NOT is_insider"),
        n_inner=f"greatest({chunk_count_sql('is_insider')}, 1)",
    ).filter("n_outer > 0")
    chunk_sql = "IF(is_insider, n_outer + pmod(xxhash64(node), n_inner), pmod(xxhash64(node), n_outer))"
    partners_sql = "sequence(0, n_outer + IF(is_insider, 0, n_inner) - 1)"
    tiled = (
        members.join(chunk_counts, "anchor")
        .join(vectors.select("node", "vector"), "node")
        .selectExpr("*", f"{chunk_sql} AS chunk", f"explode({partners_sql}) AS partner")
        .filter("chunk <> partner")
        .selectExpr(
            "anchor",
            "least(chunk, partner) AS first",
            "greatest(chunk, partner) AS second",
            "component",
            "is_insider",
            "vector",
        )
    )

    def find_links(tile: pa.Table) -> pa.Table:
        return _spanning_links(tile, similarity.least)

    return materialize(
        tiled.groupBy("anchor", "first", "second").applyInArrow(
            find_links, _LINKS_SCHEMA
        ),
        "links",
    )


def _split_large_neighbourhoods(
    members: DataFrame, vectors: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Use prefix filtering to regroup neighbourhoods whose outsiders do not fit in one tile.

    Each prefix shingle becomes a bucket, in which all of a text's rarer shingles count towards its
    novelty. Two near duplicates satisfy the novelty bound in their rarest shared shingle's bucket.
    """
    outsider_sizes = summarize_for_join(
        members.filter("NOT is_insider"), ["anchor"], size="sum(size)"
    )
    oversized = materialize(
        outsider_sizes.filter(f"size > {similarity.tile_entries}"), "crowded"
    )
    if oversized.isEmpty():
        return members

    @arrow_udf("struct<bucket array<bigint>, novelty array<double>>")
    def compute_prefix(serialized: pa.Array) -> pa.Array:
        decoded = (
            np.frombuffer(vector.as_buffer(), ENTRY_DTYPE) for vector in serialized
        )
        fields = zip(
            *(
                compute_weighted_prefix(vector, similarity.most_novelty)
                for vector in decoded
            )
        )
        return pa.StructArray.from_arrays(
            [pa.array(f) for f in fields], ["bucket", "novelty"]
        )

    texts = (
        members.join(oversized, "anchor", "semi").select("node", "component").distinct()
    )
    member_cols = "node", "component", "centrality", "size"
    prefixes = texts.join(vectors, "node").select(
        *member_cols, compute_prefix("vector").alias("prefix")
    )
    bucketed = materialize(prefixes, "prefixes").selectExpr(
        *member_cols,
        "inline(arrays_zip(prefix.bucket, prefix.novelty)) AS (bucket, novelty)",
    )
    regrouped = _build_neighbourhoods(bucketed, similarity, min_members=2)
    within_limit = members.join(oversized, "anchor", "anti")
    return materialize(within_limit.unionByName(regrouped).distinct(), "regrouped")


def _build_neighbourhoods(
    bucketed: DataFrame, similarity: SimilarityConfig, min_members: int
) -> DataFrame:
    """Return the members of multi-component buckets of at least `min_members`, keyed by `anchor`.

    A bucket's anchor is the most central text of its largest component, whose members are flagged
    `is_insider`. Buckets with the same anchor overlap heavily, so they are searched as one
    neighbourhood. A member is pruned if its novelty is too high to match even the bucket's
    lowest-novelty text.
    """
    component_stats = aggregate_by(
        bucketed,
        ["bucket", "component"],
        n="count(*)",
        leader="max(struct(centrality, node))",
        least_novelty="min(novelty)",
    )
    bucket_stats = summarize_for_join(
        component_stats,
        ["bucket"],
        n_parts="count(*)",
        n="sum(n)",
        main="max(struct(n, leader, component))",
        least_novelty="min(least_novelty)",
    )
    unresolved_buckets = bucket_stats.filter(f"n_parts > 1 AND n >= {min_members}")
    anchor_exprs = (
        "main.leader.node AS anchor",
        "component = main.component AS is_insider",
    )
    can_match = col("novelty") + col("least_novelty") <= similarity.most_novelty
    members = bucketed.join(unresolved_buckets, "bucket").filter(can_match)
    return members.selectExpr("node", "size", "component", *anchor_exprs).distinct()


def _spanning_links(tile: pa.Table, least: float) -> pa.Table:
    """Compare each outsider with all members of the tile; return one link per component merge."""
    data, offsets = to_bytes_and_offsets(tile["vector"].combine_chunks())
    batch = VectorBatch(data.view(ENTRY_DTYPE), offsets // ENTRY_DTYPE.itemsize)
    components = tile["component"].combine_chunks().dictionary_encode()
    labels = components.indices.to_numpy().copy()
    roots = np.arange(len(components.dictionary))
    for row in np.flatnonzero(~tile["is_insider"].to_numpy()):
        row_roots = roots[labels]
        if (row_roots == row_roots[row]).all():
            break
        matched_roots = row_roots[batch.similarities(row) >= least]
        roots[np.isin(roots, matched_roots)] = row_roots[row]
    merged = np.flatnonzero(roots != np.arange(len(roots)))
    component_ids = components.dictionary
    return pa.table(
        {"a": component_ids.take(merged), "b": component_ids.take(roots[merged])}
    )

"""Deterministic surrogate keys that need no central sequence and are stable across retries.

The new loads in a batch are numbered in `load_id` order, and each is allocated a block of keys.
Within a block, a snapshot's rows are numbered in file order, each entity followed by its children.
Both primary and parent keys can thus be derived from the load's own row, for arbitrary load IDs.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from tramyard.feeds import ENTITY_FIELD_BY_FEED, FEEDS
from tramyard.functions.times import feed_time
from tramyard.ingest.flatten import CHILD_ARRAY_BY_FEED, FlattenOptions, flatten
from tramyard.operators.ordered import look_back, sum_before
from tramyard.schemas import FEED_TABLES, FeedTable

# Exceeds any snapshot's row count: a snapshot is one Spark row of at most 2 GiB, and each nested
# row takes more than 32 bytes.
BLOCK_SIZE = 2**26

_N_RANGES = 4096

_ENTITY_OID = "first_oid + e.key_offset"
_ROW_OID = f"{_ENTITY_OID} + child_pos + 1"


class IdRange(NamedTuple):
    """The minimum and maximum `load_id` in a DataFrame. Both are None if it has no load IDs."""

    low: int | None
    high: int | None

    @classmethod
    def of(cls, df: DataFrame) -> "IdRange":
        return cls(*df.selectExpr("min(load_id)", "max(load_id)").first())


def allocate_key_blocks(
    incoming: DataFrame,
    start: int = 1,
    existing: DataFrame | None = None,
    id_range: IdRange | None = None,
) -> DataFrame:
    """Return each distinct `load_id` not in `existing`, with the `first_oid` of its key block.

    Keys begin at `start`. The IDs are split into a fixed number of ranges, however sparse they are,
    and the ranges are numbered in parallel. Passing `id_range` avoids an extra scan.
    """
    low, high = id_range or IdRange.of(incoming)
    range_bits = 0 if low is None else ((high - low) // _N_RANGES).bit_length()
    ids = incoming.select("load_id").distinct()
    new_ids = ids if existing is None else ids.join(existing, "load_id", "anti")
    numbered = look_back(new_ids, [], ["load_id"], range_bits, n_before=sum_before("1"))
    first_oid = f"{start}L + coalesce(n_before, 0) * {BLOCK_SIZE} AS first_oid"
    return numbered.selectExpr("load_id", first_oid)


def _child_count_expr(feed: str) -> str:
    return (
        f"coalesce(array_size({CHILD_ARRAY_BY_FEED[feed]}), 0)"
        if feed in CHILD_ARRAY_BY_FEED
        else "0"
    )


def _key_offsets_expr(child_counts: str) -> str:
    """Compute each entity's offset among the flattened rows, as a linear-time prefix sum."""
    slots = f"flatten(transform({child_counts}, n -> sequence(0, n)))"
    return (
        f"array_compact(transform({slots}, (slot, place) -> IF(slot = 0, place, NULL)))"
    )


def build_keyed_rows(
    loads: DataFrame, table: FeedTable, options: FlattenOptions, *extra_exprs: str
) -> DataFrame:
    """Flatten decoded loads that have a `first_oid` into rows of `table` with keys and positions."""
    feed = table.feed
    entity_field = ENTITY_FIELD_BY_FEED[table.feed]
    offsets = _key_offsets_expr(
        f"transform({feed}.entity, e -> {_child_count_expr(feed)})"
    )
    snapshots = loads.selectExpr("*", f"{offsets} AS key_offset").selectExpr(
        "load_id",
        "source_id",
        "first_oid",
        f"'{feed}' AS feed",
        f"{feed}.header_time",
        f"arrays_zip({feed}.entity.id, {feed}.entity.{entity_field}, key_offset) AS entity",
    )
    columns = [f"{_ROW_OID} AS oid", *extra_exprs]
    if table.parent:
        columns.append(f"{_ENTITY_OID} AS {table.parent_key}")
        columns.append(f"{feed_time('header_time')} AS feed_time")
    return flatten(snapshots, table, options, *columns)


def compute_row_keys(messages: DataFrame, start: int = 1) -> DataFrame:
    """Compute only the keys (`oid`, `parent_oid`) for `messages`, for all tables in one pass."""
    count_cases = " ".join(
        f"WHEN '{feed}' THEN {_child_count_expr(feed)}" for feed in FEEDS
    )
    child_counts = f"transform(entity, e -> CASE feed {count_cases} END)"
    table_cases = " ".join(
        f"WHEN feed = '{t.feed}' AND child_pos {'>=' if t.parent else '<'} 0 THEN '{t.name}'"
        for t in FEED_TABLES
    )
    return (
        messages.selectExpr("load_id", "feed", f"{child_counts} AS n")
        .dropDuplicates(["load_id", "feed"])
        .join(allocate_key_blocks(messages, start), "load_id")
        .selectExpr("*", f"{_key_offsets_expr('n')} AS key_offset")
        .selectExpr("*", "posexplode(arrays_zip(n, key_offset)) AS (entity_pos, e)")
        .selectExpr("*", "explode(sequence(-1, e.n - 1)) AS child_pos")
        .selectExpr(
            f"CASE {table_cases} END AS table_name",
            "load_id",
            "entity_pos",
            "child_pos",
            f"{_ROW_OID} AS oid",
            f"IF(child_pos >= 0, {_ENTITY_OID}, NULL) AS parent_oid",
        )
    )

"""Normalize raw feed rows, which may be duplicated or missing, into a consistent shape."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tramyard.feeds import ENTITY_FIELD_BY_FEED, FEEDS
from tramyard.operators.basics import aggregate_by, estimate_num_partitions
from tramyard.sources.protobuf import build_decoder

HAS_ALL_FEEDS = " AND ".join(f"{feed} IS NOT NULL" for feed in FEEDS)

# Target payload size per task. Decoded payloads take several times this much memory.
_BYTES_PER_TASK = 16 << 20

# Estimated payload size of an entity and its children, for input that is already decoded.
_BYTES_PER_ENTITY = 512

# Any value of these fields can be stored, so validation never reads them.
_UNVALIDATED_FIELDS = (
    "Event.delay",
    "Event.uncertainty",
    "VehiclePosition.position",
    "Selector.route_type",
)


def group_by_load(raw_df: DataFrame, sizes: DataFrame | None = None) -> DataFrame:
    """Return one row per load, with a struct column per feed that is null if the feed is missing.

    The number of partitions scales with the payload size. Later steps validate, key and flatten
    each load within its own row, so the much larger decoded snapshots are never shuffled. If a feed
    has several files, the latest non-empty one is used.

    Estimating the payload size takes an extra scan, unless `sizes` provides it in `n_bytes`.
    """
    fields = ", ".join(
        name for name in raw_df.columns if name not in ("load_id", "source_id")
    )
    feed_agg, size_expr = (
        f"first(struct({fields}))",
        f"array_size(entity.id) * {_BYTES_PER_ENTITY}L",
    )
    if "content" in raw_df.columns:
        feed_agg = (
            f"max_by(struct({fields}), struct(length(content) > 0, fetched_at, path))"
        )
        size_expr = "length(content)"
    if sizes is None:
        sizes = raw_df.selectExpr(f"{size_expr} AS n_bytes")
    return aggregate_by(
        raw_df.repartition(
            estimate_num_partitions(sizes, "n_bytes", _BYTES_PER_TASK), "load_id"
        ),
        ["load_id"],
        source_id="min(source_id)",
        first_fetched_at="min(fetched_at)",
        loaded_at="max(fetched_at)",
        **{feed: f"{feed_agg} FILTER (WHERE feed = '{feed}')" for feed in FEEDS},
    )


def decode_feeds(
    loads: DataFrame, with_entities: bool = True, in_full: Collection[str] = FEEDS
) -> DataFrame:
    """Decode each load's feed files and move the raw files to the `files` array column.

    Entities are pruned to their id and the field for their feed type. Feeds not listed in
    `in_full` are pruned to the fields needed for validation.
    """
    excluded = {}
    for feed in FEEDS:
        excluded[feed] = [
            f"Entity.{field}"
            for other, field in ENTITY_FIELD_BY_FEED.items()
            if other != feed
        ]
        excluded[feed] += () if feed in in_full else _UNVALIDATED_FIELDS
    payloads = struct(*(col(f"{feed}.content").alias(feed) for feed in FEEDS))
    decoded = loads.withColumn(
        "decoded", build_decoder(excluded, with_entities)(payloads)
    )
    return decoded.selectExpr(
        *(name for name in loads.columns if name not in FEEDS),
        *(f"decoded.{feed} AS {feed}" for feed in FEEDS),
        f"array_compact(array({', '.join(FEEDS)})) AS files",
    )


def drop_entities(loads: DataFrame) -> DataFrame:
    """Drop the entities from decoded loads, leaving only the lightweight feed metadata."""
    return loads.withColumns({feed: loads[feed].dropFields("entity") for feed in FEEDS})


def get_feed_snapshots(messages: DataFrame, feed: str) -> DataFrame:
    """Return one feed's deduplicated snapshots without reading other feeds' entity fields."""
    entity_field = ENTITY_FIELD_BY_FEED[feed]
    entity_expr = f"arrays_zip(entity.id, entity.{entity_field}) AS entity"
    return (
        messages.filter(f"feed = '{feed}'")
        .selectExpr("load_id", "source_id", "feed", "header_time", entity_expr)
        .dropDuplicates(["load_id", "feed"])
    )

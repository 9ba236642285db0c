"""Import historical loads, delete stored snapshots and compact small files.

Deletes are evaluated per snapshot, against an inventory with one row per snapshot. Parts with no
deletes are skipped, fully deleted parts are dropped without reading their child rows, and only
partially deleted parts are rewritten.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame

from tramyard.functions.fields import literal
from tramyard.functions.times import EPOCH
from tramyard.operators.basics import (
    force_shuffle_join,
    aggregate_by,
    summarize_for_join,
    union_all,
)
from tramyard.schemas import FEED_TABLES, PARENT_TABLES, FeedTable
from tramyard.session import cached, materialize, run_concurrently
from tramyard.storage.compaction import (
    TARGET_FILE_BYTES,
    rewrite,
    find_parts_to_compact,
)
from tramyard.storage.feed_store import FEED_DATE, SNAPSHOT_KEY, FeedStore
from tramyard.storage.table_set import ADOPTED, PART_NAME, Change, View

# Adds a boolean `keep` column to an inventory of `table_name`, `source_id`, `load_id`, `feed_time`.
RetentionPolicy = Callable[[DataFrame], DataFrame]

# Matches loads rejected with no feed missing, so no later file can change the outcome.
IS_PERMANENTLY_REJECTED = (
    "(NOT accepted AND NOT exists(reasons, reason -> endswith(reason, ':missing')))"
)


def import_loads(
    store: FeedStore, loads: DataFrame, tables: Mapping[str, DataFrame]
) -> View:
    """Commit the `loads` not yet in the store, with their rows from `tables`, preserving keys.

    Use this to backfill history that was flattened elsewhere. Its keys must not already exist in
    the store.
    """
    change = store.begin()
    new_loads = materialize(
        loads.join(change.base.read("feed_loads"), "load_id", "anti")
    )
    writes = [partial(change.append, "feed_loads", new_loads)]
    for table in FEED_TABLES:
        df = tables[table.parent or table.name].join(new_loads, "load_id", "semi")
        if table.parent:
            df = _join_to_parents(df, table, tables[table.name])
        writes.append(partial(change.append, table.name, df, FEED_DATE))
    run_concurrently(store.spark, writes)
    change.counters.pop("next_oid", None)
    return change.commit()


def _join_to_parents(
    parents: DataFrame, table: FeedTable, children: DataFrame
) -> DataFrame:
    parent_times = parents.selectExpr(f"oid AS {table.parent_key}", "feed_time")
    return children.join(force_shuffle_join(parent_times), table.parent_key)


def remove_snapshots(
    change: Change, policy: RetentionPolicy, until: datetime | None = None
) -> None:
    """Delete snapshots not retained by `policy` from the feed tables, including their child rows.

    If `until` is given, partitions with later dates are pruned from the scan.
    """
    base = change.base
    partition_filter = until and (
        lambda feed_date: feed_date <= until.date().isoformat()
    )
    parents = [
        base.read(table.name, parts).selectExpr(
            f"'{table.name}' AS table_name", f"{PART_NAME} AS part", *SNAPSHOT_KEY
        )
        for table in PARENT_TABLES
        if (parts := base.parts(table.name, partition_filter))
    ]
    if not parents:
        return

    with cached(policy(union_all(parents).distinct())) as inventory:
        parts_with_deletes = defaultdict(set)
        parts_with_retained = defaultdict(set)
        known_parts = {table: set(parts) for table, parts in base.tables.items()}
        keep_flags = inventory.select("table_name", "part", "keep").distinct()
        for table, part_name, keep in keep_flags.collect():
            part = part_name if part_name in known_parts[table] else ADOPTED
            (parts_with_retained if keep else parts_with_deletes)[table].add(part)

        rewrites = []
        for table in FEED_TABLES:
            parent = table.parent or table.name
            change.drop(table.name, parts_with_deletes[parent])
            if (
                parts_to_rewrite := parts_with_deletes[parent]
                & parts_with_retained[parent]
            ):
                retained = inventory.filter(f"keep AND table_name = '{parent}'")
                rewrites.append(
                    partial(_rewrite_parts, change, table, parts_to_rewrite, retained)
                )
        run_concurrently(inventory.sparkSession, rewrites)


def _rewrite_parts(
    change: Change, table: FeedTable, parts: set[str], kept: DataFrame
) -> None:
    existing = change.base.read(table.parent or table.name, parts)
    df = existing.join(force_shuffle_join(kept), [*SNAPSHOT_KEY], "semi")
    if table.parent:
        df = _join_to_parents(df, table, change.base.read(table.name, parts))
    change.append(table.name, df, FEED_DATE, label="kept")


def get_current_loads(loads: DataFrame) -> DataFrame:
    """Return the highest `load_id` per source. Header times are ignored as they can go backwards."""
    return aggregate_by(loads, ["source_id"], load_id="max(load_id)")


def get_latest_new_loads(new_loads: DataFrame, committed: DataFrame) -> DataFrame:
    """Return the latest of `new_loads` per source, if it is newer than all its `committed` loads."""
    all_loads = union_all(
        loads.select("source_id", "load_id") for loads in (committed, new_loads)
    )
    return get_current_loads(all_loads).join(committed, "load_id", "anti")


def _mark_snapshots_to_keep(
    inventory: DataFrame, view: View, condition: str
) -> DataFrame:
    current = get_current_loads(view.read("feed_loads")).selectExpr(
        "load_id", "true AS is_current"
    )
    return inventory.join(current, "load_id", "left").selectExpr(
        "*", f"is_current IS NOT NULL OR {condition} AS keep"
    )


def keep_current_loads(store: FeedStore) -> View:
    """Delete all snapshots except those of each source's current load, even if that load is empty."""
    change = store.begin()
    remove_snapshots(
        change, lambda df: _mark_snapshots_to_keep(df, change.base, "false")
    )
    return change.commit()


def expire_history(store: FeedStore, interval: str = "7 days") -> datetime | None:
    """Delete snapshots dated more than `interval` before the latest load and return that cutoff.

    Each source's current load is always retained, so a stalled source keeps its last known state.
    """
    change = store.begin()
    cutoff_expr = f"max(loaded_at) - INTERVAL {literal(interval)}"
    (cutoff,) = change.base.read("feed_loads").selectExpr(cutoff_expr).first()
    if cutoff:
        is_recent = f"feed_time >= TIMESTAMP_NTZ '{cutoff}'"
        remove_snapshots(
            change,
            lambda df: _mark_snapshots_to_keep(df, change.base, is_recent),
            cutoff,
        )
        change.counters["expired_before"] = (
            cutoff - datetime.min
        ) // timedelta.resolution
        change.commit()
    return cutoff


def get_last_cutoff(view: View) -> datetime:
    """Return the last retention cutoff, or `datetime.min` if history has never been expired."""
    return datetime.min + view.counters.get("expired_before", 0) * timedelta.resolution


def deduplicate_history(store: FeedStore) -> None:
    """Deduplicate snapshots by table, source and header time, keeping the earliest load.

    Current loads are always retained, as are snapshots without a header time, which cannot be
    compared.
    """
    change = store.begin()

    def keep_first(inventory: DataFrame) -> DataFrame:
        dedup_key = ["table_name", "source_id", "feed_time"]
        first_loads = summarize_for_join(
            inventory, dedup_key, first_load_id="min(load_id)"
        )
        keep_condition = f"load_id = first_load_id OR feed_time = {EPOCH}"
        joined = inventory.join(force_shuffle_join(first_loads), dedup_key)
        return _mark_snapshots_to_keep(joined, change.base, keep_condition)

    remove_snapshots(change, keep_first)
    change.commit()


def get_processed_loads(view: View) -> DataFrame:
    """Return the `load_id` of every committed or rejected load."""
    return union_all(
        view.read(table).select("load_id") for table in ("feed_loads", "faulty_loads")
    )


def get_finalized_loads(view: View) -> DataFrame:
    """Return `load_id` and `is_committed` for every committed or permanently rejected load."""
    committed = view.read("feed_loads").selectExpr("load_id", "true AS is_committed")
    rejected = view.read("faulty_loads").filter(IS_PERMANENTLY_REJECTED)
    return union_all(
        [committed, rejected.selectExpr("load_id", "false AS is_committed")]
    )


def compact(
    store: FeedStore, target_bytes: int = TARGET_FILE_BYTES, min_parts: int = 2
) -> None:
    """Compact every partition with at least `min_parts` parts into files of about `target_bytes`.

    Runs as a single commit. The only data change is dropping the `waiting_files` rows of finalized
    loads. Ingestion skips those anyway, so compaction never affects the outcome of a load.
    """
    change = store.begin()
    base = change.base
    parents = {table.name: table.parent for table in FEED_TABLES if table.parent}

    def filter_pending(files: DataFrame) -> DataFrame:
        return files.join(get_finalized_loads(base), "load_id", "anti")

    rewrites = []
    for table in store.schemas:
        # Rewrite child tables together with their parents so that their part names stay aligned.
        if parts := find_parts_to_compact(
            base.parts(parents.get(table, table)), min_parts
        ):
            filters = [filter_pending] if table == "waiting_files" else []
            rewrites.append(
                partial(rewrite, change, table, parts, target_bytes, *filters)
            )
    if rewrites:
        run_concurrently(store.spark, rewrites)
        change.commit()

"""Built-in post-load routines. Each takes the committed store and the configured interval.

`tramyard.ingest.maintenance:expire_history` can also be configured as a routine.
"""

from pyspark.sql import DataFrame

from tramyard.analytics.alerts import find_affected_runs
from tramyard.analytics.arrivals import HAS_RUN_KEY, RUN_KEY, join_stop_updates
from tramyard.analytics.vehicles import HAS_VALID_POSITION
from tramyard.functions.fields import literal
from tramyard.ingest.maintenance import expire_history, get_last_cutoff
from tramyard.operators.basics import (
    latest,
    empty_dataframe,
    aggregate_by,
    summarize_for_join,
    union_all,
)
from tramyard.schemas import SCHEMAS
from tramyard.session import cached
from tramyard.storage.feed_store import FeedStore
from tramyard.storage.merged_table import MergeOnReadTable
from tramyard.storage.table_set import View

_SUMMARY_SCHEMA = (
    "source_id bigint, n_trip_updates bigint, latest_feed_time timestamp_ntz, "
    "n_within_interval bigint"
)

# Both structs sort by timestamp and then by key, so max() returns the latest.
_STATUS_SCHEMA = """
    source_id bigint, trip_id string, trip_start_date string,
    last_update struct<
        updated_at: timestamp_ntz, trip_oid: bigint, route_id: string, vehicle_id: string,
        schedule_relationship: string, next_stop_id: string, next_arrival_time: bigint,
        next_arrival_delay: int, n_alerts: bigint>,
    last_position struct<
        located_at: timestamp_ntz, position_oid: bigint,
        position_latitude: double, position_longitude: double>"""


def source_summary_table(store: FeedStore) -> MergeOnReadTable:
    """Return the table that `summarize_sources` writes under the store's root."""
    return MergeOnReadTable(
        store.spark, str(store.root / "source_summary"), _SUMMARY_SCHEMA
    )


def summarize_sources(store: FeedStore, interval: str) -> None:
    """Overwrite the source summary table with trip update statistics per source.

    Each row holds the total count, the latest feed time and the count within `interval` of it.
    """
    updates = store.view().read("trip_updates")
    snapshot_counts = aggregate_by(updates, ["source_id", "feed_time"], n="count(*)")
    latest_feed_times = summarize_for_join(
        snapshot_counts, ["source_id"], latest_feed_time="max(feed_time)"
    )
    is_recent = f"feed_time >= latest_feed_time - INTERVAL {literal(interval)}"
    summary = aggregate_by(
        snapshot_counts.join(latest_feed_times, "source_id"),
        ["source_id", "latest_feed_time"],
        n_trip_updates="sum(n)",
        n_within_interval=f"sum(IF({is_recent}, n, 0))",
    )
    source_summary_table(store).overwrite(summary)


def run_status_table(store: FeedStore) -> MergeOnReadTable:
    """Return the table that `align_tables` maintains under the store's root."""
    since_cutoff = f">= TIMESTAMP_NTZ '{get_last_cutoff(store.view())}'"

    def merge_versions(versions: DataFrame) -> DataFrame:
        return aggregate_by(
            versions,
            RUN_KEY,
            last_update=f"max(last_update) FILTER (WHERE last_update.updated_at {since_cutoff})",
            last_position=f"max(last_position) FILTER (WHERE last_position.located_at {since_cutoff})",
        ).filter("last_update IS NOT NULL OR last_position IS NOT NULL")

    return MergeOnReadTable(
        store.spark, str(store.root / "run_status"), _STATUS_SCHEMA, merge_versions
    )


def align_tables(store: FeedStore, interval: str) -> None:
    """Expire history older than `interval` and upsert one status row per run from the three feeds.

    Each row holds the run's latest position and its latest trip update, with the next stop and the
    number of alerts affecting the run at that time. Keys increase with every commit, so each call
    reads and writes only the rows added since the previous call. Expired data is also dropped from
    the status table.
    """
    expire_history(store, interval)
    view = store.view()
    table = run_status_table(store)
    first_new_oid = table.last_batch_id()
    is_new = "true" if first_new_oid is None else f"oid >= {first_new_oid}"

    trip_updates = view.read("trip_updates").filter(f"{is_new} AND {HAS_RUN_KEY}")
    value_columns = [column for column in trip_updates.columns if column not in RUN_KEY]
    positions = view.read("vehicle_positions").filter(
        f"{is_new} AND {HAS_RUN_KEY} AND {HAS_VALID_POSITION}"
    )
    position_fields = "feed_time AS located_at, oid AS position_oid, position_latitude, position_longitude"
    with cached(
        latest(trip_updates, RUN_KEY, ["feed_time", "oid"], value_columns)
    ) as latest_updates:
        upserts = [
            _enrich_updates(view, latest_updates, is_new),
            positions.selectExpr(
                *RUN_KEY, f"struct({position_fields}) AS last_position"
            ),
        ]
        table.merge(union_all(upserts), view.counters.get("next_oid"))


def _enrich_updates(view: View, updates: DataFrame, is_new: str) -> DataFrame:
    stop_updates, alerts, selectors = (
        view.read(table).filter(is_new)
        for table in ("stop_time_updates", "alerts", "entity_selectors")
    )
    next_stops = latest(
        join_stop_updates(updates, stop_updates.filter("arrival_time > 0")),
        RUN_KEY,
        ["~oid"],
        [
            f"{name} AS next_{name}"
            for name in ("stop_id", "arrival_time", "arrival_delay")
        ],
    )
    # The store has no timetable, so selectors that target a whole agency or mode match nothing.
    empty_routes = empty_dataframe(updates.sparkSession, SCHEMAS["routes"])
    affected_runs = find_affected_runs(
        alerts, selectors, updates, stop_updates, empty_routes
    )
    update_fields = """feed_time AS updated_at, oid AS trip_oid, route_id, vehicle_id,
        schedule_relationship, next_stop_id, next_arrival_time, next_arrival_delay,
        coalesce(n_alerts, 0) AS n_alerts"""
    return (
        updates.join(next_stops, [*RUN_KEY], "left")
        .join(
            aggregate_by(affected_runs, RUN_KEY, n_alerts="count(*)"),
            [*RUN_KEY],
            "left",
        )
        .selectExpr(*RUN_KEY, f"struct({update_fields}) AS last_update")
    )

"""Retention for the store's metadata tables, which otherwise grow with every poll.

Without it, incomplete loads keep their payloads, dropped rows outlive the history they came from,
and every commit file lists every part of the journal. `feed_loads` and `faulty_loads` are never
expired: they hold one small row per load, which prevents a load from being stored twice.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tramyard.feeds import FEEDS
from tramyard.functions.fields import matching_labels, literal
from tramyard.functions.times import EPOCH, utc_now
from tramyard.ingest.maintenance import (
    get_current_loads,
    get_processed_loads,
    get_finalized_loads,
)
from tramyard.operators.basics import aggregate_by, union_all
from tramyard.session import materialize, run_concurrently
from tramyard.storage.compaction import keep_rows
from tramyard.storage.feed_store import FeedStore
from tramyard.storage.table_set import Change, View

# Filters a table to the rows to retain.
RetentionFilter = Callable[[DataFrame], DataFrame]


def expire_records(
    store: FeedStore,
    interval: str = "7 days",
    as_of: datetime | None = None,
    still_landed: DataFrame | None = None,
) -> dict[str, int]:
    """Delete records older than `interval` in one commit and return the deleted count per table.

    - A pending load with no new file within `interval` is abandoned: it is recorded in
      `faulty_loads` with its missing feeds, and its waiting files are removed. It can then only be
      completed by replaying the archive.
    - Dropped rows expire with their load, unless it is the current load of its source.
    - All journal entries of a run expire together, and only after its log is archived.
      Routine failures expire by failure time.
    - Landed file records expire only if `still_landed` is given and does not contain their `path`,
      since the files would otherwise be ingested again.

    The age of loads and files is relative to the latest committed load, so neither a backfill nor
    an outage expires them. Runs and failures use wall-clock time. `as_of` overrides both. As with
    other deletes, no files are physically removed. Can be used as a post-load routine.
    """
    change = store.begin()
    view = change.base
    latest_load_time = (
        as_of or view.read("feed_loads").selectExpr("max(loaded_at)").first()[0]
    )
    load_cutoff, clock_cutoff = (
        f"TIMESTAMP_NTZ '{reference_time}' - INTERVAL {literal(interval)}"
        for reference_time in (latest_load_time or datetime.min, as_of or utc_now())
    )
    failed_at = f"timestampadd(SECOND, unix_seconds(failed_at), {EPOCH})"
    rules: dict[str, RetentionFilter] = {
        "waiting_files": _make_anti_join_filter(
            _abandon_stale_loads(change, load_cutoff)
        ),
        "dropped_rows": _make_anti_join_filter(_get_expired_loads(view, load_cutoff)),
        "run_journal": _make_anti_join_filter(_get_expired_runs(view, clock_cutoff)),
        "routine_failures": lambda df: df.filter(f"{failed_at} >= {clock_cutoff}"),
    }
    if still_landed is not None:
        expired = _get_expired_keys(
            view.read("landed_files"), "path", "modified_at", load_cutoff
        )
        rules["landed_files"] = _make_anti_join_filter(
            materialize(expired.join(still_landed, "path", "anti"))
        )

    deleted_counts = run_concurrently(
        store.spark, [partial(keep_rows, change, *rule) for rule in rules.items()]
    )
    if any(deleted_counts):
        change.commit()
    return dict(zip(rules, deleted_counts))


def get_pending_loads(view: View) -> DataFrame:
    """Return the loads still waiting for a file, with the `reasons` they would now be rejected for.

    `n_feeds` counts the feeds with a non-empty file, and `last_fetched_at` is the latest fetch time.
    """
    missing_conditions = {
        f"{feed}:missing": f"count_if(feed = '{feed}' AND length(content) > 0) = 0"
        for feed in sorted(FEEDS)
    }
    return aggregate_by(
        view.read("waiting_files"),
        ["load_id"],
        source_id="min(source_id)",
        last_fetched_at="max(fetched_at)",
        reasons=matching_labels(missing_conditions),
        n_feeds="size(collect_set(feed) FILTER (WHERE length(content) > 0))",
    ).join(get_finalized_loads(view), "load_id", "anti")


def _abandon_stale_loads(change: Change, cutoff: str) -> DataFrame:
    """Reject unprocessed stale loads and return all load IDs whose waiting files can be removed."""
    stale = materialize(
        get_pending_loads(change.base).filter(f"last_fetched_at < {cutoff}")
    )
    unprocessed = stale.join(get_processed_loads(change.base), "load_id", "anti")
    if not unprocessed.isEmpty():
        change.append("faulty_loads", unprocessed.selectExpr("*", "false AS accepted"))
    return union_all(
        loads.select("load_id") for loads in (stale, get_finalized_loads(change.base))
    )


def _get_expired_loads(view: View, cutoff: str) -> DataFrame:
    loads = view.read("feed_loads")
    expired = loads.filter(f"loaded_at < {cutoff}").select("load_id")
    return expired.join(get_current_loads(loads), "load_id", "anti")


def _get_expired_runs(view: View, cutoff: str) -> DataFrame:
    archived_runs = view.read("run_journal").filter(
        f"run_no <= {view.counters.get('logged_run', 0)}"
    )
    return _get_expired_keys(archived_runs, "run_no", "recorded_at", cutoff)


def _get_expired_keys(
    df: DataFrame, key_col: str, time_col: str, cutoff: str
) -> DataFrame:
    last_seen = aggregate_by(df, [key_col], last_seen=f"max({time_col})")
    return last_seen.filter(f"last_seen < {cutoff}").select(key_col)


def _make_anti_join_filter(keys: DataFrame) -> RetentionFilter:
    return lambda df: df.join(keys, keys.columns, "anti")

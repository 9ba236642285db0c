"""Test retention, deduplication, compaction and routines on an incrementally loaded store."""

import pytest

from tests.builders import after_noon, files, messages, table
from tests.compare import collect_tuples
from tramyard.derived import routines
from tramyard.derived.upserts import LastPositions
from tramyard.storage.feed_store import FeedStore

SECONDS_PER_DAY = 86400


def assert_stored_loads(store: FeedStore, *load_ids: int) -> None:
    view = store.view()
    for name in ("trip_updates", "alerts", "vehicle_positions"):
        assert collect_tuples(view.read(name), "load_id") == [
            (load_id,) for load_id in load_ids
        ]
    trip_oids, alert_oids = (
        collect_tuples(view.read(name), "oid") for name in ("trip_updates", "alerts")
    )
    assert collect_tuples(view.read("stop_time_updates"), "trip_update_id") == trip_oids
    assert collect_tuples(view.read("entity_selectors"), "alert_id") == alert_oids


def test_last_positions_upsert_ignores_stale_updates(spark, tmp_path):
    positions = LastPositions(spark, str(tmp_path))

    def merge_and_collect(rows: list[dict]) -> list[tuple]:
        positions.merge_messages(table(spark, "feed_messages", rows))
        return collect_tuples(positions.read(), "action", "load_id")

    assert merge_and_collect(messages(1)) == [("inserted", 1)]
    assert merge_and_collect(messages(2, at=after_noon(5))) == [("updated", 2)]
    assert merge_and_collect([]) == [("unchanged", 2)]
    assert merge_and_collect(messages(3, at=after_noon(5)) + messages(4)) == [
        ("unchanged", 2)
    ]

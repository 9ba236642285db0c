"""Streaming tests for cross-batch duplicates, late data, restarts and batch replays."""

from pathlib import Path

import pytest

from tests.builders import (
    NOON,
    after_noon,
    files,
    messages,
    make_trip_entity,
    write_table,
)
from tests.compare import collect_tuples
from tramyard.ingest.settings import Settings
from tramyard.schemas import SCHEMAS
from tramyard.storage.archive import FileArchive
from tramyard.storage.feed_store import FeedStore
from tramyard.streaming.alert_monitors import AlertRegistry
from tramyard.streaming.base import StreamJob
from tramyard.streaming.delay_monitors import LateRunAlarms, RouteDelayWindows
from tramyard.streaming.feed_monitors import SnapshotDeduplicator, LoadCompleteness
from tramyard.streaming.ingestion import IngestStream
from tramyard.streaming.vehicle_monitors import TripVehicleMatches, VehicleSessions


class MicroBatchRunner:
    """Run a job one micro-batch at a time, restarting it from its checkpoint for each batch."""

    def __init__(self, job: StreamJob, folder: Path, *tables: str):
        self.job = job
        self.inboxes = {name: folder / "inbox" / name for name in tables}
        self.n_batches = 0

    def feed(self, *batches: list[dict]) -> None:
        for (name, input_dir), batch in zip(self.inboxes.items(), batches):
            write_table(input_dir / f"{self.n_batches}.parquet", name, batch)
        self.n_batches += 1
        self._run()

    def repeat_last_batch(self) -> None:
        """Replay the last batch, simulating a crash between its write and its checkpoint commit."""
        commits_dir = Path(self.job.progress_folder, "commits")
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)
        self._run()

    def _run(self) -> None:
        streams = [
            self.job.spark.readStream.schema(SCHEMAS[name]).parquet(str(input_dir))
            for name, input_dir in self.inboxes.items()
        ]
        self.job.start(*streams).awaitTermination()


def make_position_row(oid: int, at: float, vehicle_id: str | None = "V1") -> dict:
    run_key = {"source_id": 1, "trip_id": "T1", "trip_start_date": "20250310"}
    return run_key | {"oid": oid, "feed_time": after_noon(at), "vehicle_id": vehicle_id}


def make_trip_message(load_id: int, *delays: int, at: float = 0) -> dict:
    return messages(load_id, at=after_noon(at), trip=[make_trip_entity(delays=delays)])[
        0
    ]


def test_load_commits_once_when_all_files_arrive(spark, tmp_path):
    store = FeedStore(spark, f"{tmp_path}/store")
    settings = Settings(create_tables=True, file_archive=f"{tmp_path}/files")
    runner = MicroBatchRunner(
        IngestStream(store, settings, str(tmp_path)), tmp_path, "feed_files"
    )
    delayed_files, corrupt_files = files(1), files(2)
    corrupt_files[0]["content"] = b"made-up garbage"

    runner.feed([delayed_files[2], *corrupt_files[:2]])
    runner.feed([delayed_files[2], delayed_files[0], corrupt_files[2], *files(3)])
    assert collect_tuples(store.view().read("trip_updates"), "load_id") == [(3,)]
    runner.feed([delayed_files[1], *corrupt_files, *files(3)])
    runner.repeat_last_batch()

    view = store.view()
    assert collect_tuples(view.read("trip_updates"), "load_id") == [(1,), (3,)]
    assert collect_tuples(view.read("faulty_loads"), "load_id", "reasons") == [
        (2, ["trip:undecodable"])
    ]
    assert FileArchive(spark, settings.file_archive).read().count() == 9


@pytest.mark.parametrize("lenient", [False, True])
def test_incomplete_load_is_finalized_after_timeout(spark, tmp_path, lenient):
    store = FeedStore(spark, f"{tmp_path}/store")
    settings = Settings(
        create_tables=True, drop_bad_rows=lenient, wait_at_most="1 hour"
    )
    runner = MicroBatchRunner(
        IngestStream(store, settings, str(tmp_path)), tmp_path, "feed_files"
    )

    runner.feed(files(1)[:2] + files(2, at=after_noon(1))[:2])
    runner.feed(files(3, at=after_noon(3600)))
    runner.repeat_last_batch()

    view = store.view()
    assert collect_tuples(view.read("faulty_loads")) == [
        (1, 1, lenient, ["vehicle:missing"])
    ]
    assert collect_tuples(view.read("trip_updates"), "load_id") == [(1,)] * lenient + [
        (3,)
    ]


@pytest.mark.parametrize(
    ("remember", "expected"), [(None, [1, 3]), ("1 hour", [1, 3, 4])]
)
def test_deduplicates_snapshots(spark, tmp_path, remember, expected):
    monitor = SnapshotDeduplicator(spark, str(tmp_path), remember)
    runner = MicroBatchRunner(monitor, tmp_path, "feed_files")
    original = files(1)[0]

    runner.feed([original] * 50)
    runner.feed([original | {"load_id": 2}, files(3, at=after_noon(90_000))[0]])
    runner.feed([original | {"load_id": 4, "fetched_at": after_noon(90_030)}])
    runner.repeat_last_batch()

    assert collect_tuples(monitor.read(), "load_id") == [
        (load_id,) for load_id in expected
    ]
    assert collect_tuples(monitor.read().filter("load_id = 1"), "content") == [
        (original["content"],)
    ]


def test_completeness_updates_as_files_arrive(spark, tmp_path):
    monitor = LoadCompleteness(spark, str(tmp_path))
    runner = MicroBatchRunner(monitor, tmp_path, "feed_files")

    runner.feed(files(1)[:1] + files(2)[:2])
    assert collect_tuples(monitor.read(), "missing_feeds") == [
        (["alert", "vehicle"],),
        (["vehicle"],),
    ]
    runner.feed(files(1, at=after_noon(60))[1:] + files(2, at=after_noon(60.5))[2:])
    assert collect_tuples(monitor.read(), "load_id", "status") == [
        (1, "complete"),
        (2, "late"),
    ]


@pytest.mark.parametrize(
    ("lateness", "expected"), [(None, (3, 200.0)), ("1 hour", (2, 250.0))]
)
def test_windows_deduplicate_and_respect_allowed_lateness(
    spark, tmp_path, lateness, expected
):
    monitor = RouteDelayWindows(spark, str(tmp_path), lateness=lateness)
    runner = MicroBatchRunner(monitor, tmp_path, "feed_messages")

    runner.feed([make_trip_message(1, 100, 400), make_trip_message(9, 0, at=90_000)])
    runner.feed([make_trip_message(1, 100, 400), make_trip_message(2, 100)])
    runner.repeat_last_batch()

    windows = collect_tuples(
        monitor.read(), "window_start", "n_predictions", "mean_delay"
    )
    assert windows[:3] == [(after_noon(start), *expected) for start in (-600, -300, 0)]


def test_out_of_order_reading_splits_alarm(spark, tmp_path):
    monitor = LateRunAlarms(spark, str(tmp_path))
    runner = MicroBatchRunner(monitor, tmp_path, "feed_messages")
    columns = "opened_load_id", "cleared_load_id", "n_readings", "peak_delay"

    runner.feed(
        [
            make_trip_message(1, 299),
            make_trip_message(2, None, 300),
            make_trip_message(3, 241),
            make_trip_message(5, 500),
        ]
    )
    assert collect_tuples(monitor.read(), *columns) == [(2, None, 3, 500)]
    runner.feed([make_trip_message(4, 240), make_trip_message(5, 500)])
    runner.repeat_last_batch()
    assert collect_tuples(monitor.read(), *columns) == [
        (2, 4, 2, 300),
        (5, None, 1, 500),
    ]


def test_in_order_readings_do_not_rescan_history(spark, tmp_path, monkeypatch):
    monitor = LateRunAlarms(spark, str(tmp_path))
    runner = MicroBatchRunner(monitor, tmp_path, "feed_messages")
    monkeypatch.setattr(monitor.readings, "versions", None)

    runner.feed(
        [
            make_trip_message(1, 300),
            make_trip_message(2, 0),
            make_trip_message(3, 400),
            make_trip_message(4, 250),
        ]
    )
    runner.feed(
        [
            make_trip_message(5, 241),
            make_trip_message(6, 240),
            make_trip_message(7, 300),
        ]
    )

    alarms = collect_tuples(
        monitor.read(), "opened_load_id", "cleared_load_id", "n_readings", "peak_delay"
    )
    assert alarms == [(1, 2, 1, 300), (3, 6, 3, 400), (7, None, 1, 300)]


def test_late_position_merges_sessions_across_midnight(spark, tmp_path):
    monitor = VehicleSessions(spark, str(tmp_path))
    midnight = 12 * 3600
    runner = MicroBatchRunner(monitor, tmp_path, "vehicle_positions")

    runner.feed(
        [
            make_position_row(1, midnight - 310),
            make_position_row(2, midnight + 290),
            make_position_row(3, midnight + 591),
        ]
    )
    assert monitor.read().count() == 3
    runner.feed([make_position_row(4, midnight - 10)])
    runner.repeat_last_batch()

    sessions = collect_tuples(monitor.read(), "ended_at", "n_reports")
    assert sessions == [
        (after_noon(midnight + 290), 3),
        (after_noon(midnight + 591), 1),
    ]


@pytest.mark.parametrize("lateness", [None, "1 hour"])
def test_stream_join_matches_in_either_arrival_order(spark, tmp_path, lateness):
    monitor = TripVehicleMatches(spark, str(tmp_path), lateness=lateness)
    runner = MicroBatchRunner(monitor, tmp_path, "trip_updates", "vehicle_positions")

    runner.feed([make_position_row(1, 0)], [make_position_row(20, 600, "V2")])
    runner.feed(
        [make_position_row(2, 630)],
        [
            make_position_row(10, -30),
            make_position_row(11, 31),
            make_position_row(12, 30, ""),
        ],
    )
    runner.repeat_last_batch()

    matches = collect_tuples(
        monitor.read(), "trip_oid", "position_oid", "lag_seconds", "same_vehicle"
    )
    assert matches == [(1, 10, -30, True), (1, 12, 30, None), (2, 20, -30, False)]


def test_late_listing_counts_once_and_keeps_latest_text(spark, tmp_path):
    monitor = AlertRegistry(spark, str(tmp_path))
    runner = MicroBatchRunner(monitor, tmp_path, "alerts")
    listing = {"source_id": 1, "id_entity": 7, "feed_time": NOON}

    runner.feed([listing | {"oid": 1, "load_id": 5, "header_text": None}])
    runner.feed([listing | {"oid": 2, "load_id": 3, "header_text": "older"}])
    runner.repeat_last_batch()

    columns = "first_load_id", "last_load_id", "n_listings", "header_text"
    assert collect_tuples(monitor.read(), *columns) == [(3, 5, 2, None)]

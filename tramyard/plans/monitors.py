"""Jobs that run the streaming monitors on stored data.

Each job replays its input tables out of order in several batches, restarting the monitor before
each batch, and returns the final contents of the monitor's output table.
"""

from pyspark.sql import DataFrame, SparkSession

from tramyard.session import create_scratch_dir
from tramyard.sources.dataset import Dataset
from tramyard.streaming.alert_monitors import AlertRegistry
from tramyard.streaming.delay_monitors import LateRunAlarms, RouteDelayWindows
from tramyard.streaming.feed_monitors import SnapshotDeduplicator, LoadCompleteness
from tramyard.streaming.replay import StreamReplay
from tramyard.streaming.vehicle_monitors import TripVehicleMatches, VehicleSessions

_SNAPSHOT_KEYS = ["load_id", "feed"]


def stream_snapshot_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate snapshots, dropping redelivered files and unchanged feeds."""
    monitor = SnapshotDeduplicator(spark, create_scratch_dir(spark, "snapshots"))
    StreamReplay([Dataset(spark, data_dir)["feed_files"]], _SNAPSHOT_KEYS).run(monitor)
    return monitor.read().select("source_id", "feed", "sha256", "n_bytes", "load_id")


def stream_load_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each load as complete, completed late or still missing a feed."""
    monitor = LoadCompleteness(spark, create_scratch_dir(spark, "completeness"))
    StreamReplay([Dataset(spark, data_dir)["feed_files"]], _SNAPSHOT_KEYS).run(monitor)
    return monitor.read()


def stream_route_delay_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate predicted arrival delay per route over 15-minute sliding windows."""
    monitor = RouteDelayWindows(spark, create_scratch_dir(spark, "windows"))
    StreamReplay([Dataset(spark, data_dir)["feed_messages"]], _SNAPSHOT_KEYS).run(
        monitor
    )
    return monitor.read()


def stream_late_run_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alarm each time a run's delay reaches five minutes, and record when it recovers."""
    monitor = LateRunAlarms(spark, create_scratch_dir(spark, "alarms"))
    StreamReplay([Dataset(spark, data_dir)["feed_messages"]], _SNAPSHOT_KEYS).run(
        monitor
    )
    return monitor.read()


def stream_vehicle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vehicle's positions into periods of continuous reporting."""
    monitor = VehicleSessions(spark, create_scratch_dir(spark, "sessions"))
    StreamReplay([Dataset(spark, data_dir)["vehicle_positions"]], ["oid"]).run(monitor)
    return monitor.read()


def stream_trip_vehicle_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join trip updates to positions from the same run, and flag whether the vehicles match."""
    dataset = Dataset(spark, data_dir)
    monitor = TripVehicleMatches(spark, create_scratch_dir(spark, "matches"))
    StreamReplay([dataset["trip_updates"], dataset["vehicle_positions"]], ["oid"]).run(
        monitor
    )
    return monitor.read()


def stream_alert_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each alert's first-seen time, last-seen time and latest text."""
    monitor = AlertRegistry(spark, create_scratch_dir(spark, "register"))
    StreamReplay([Dataset(spark, data_dir)["alerts"]], ["oid"]).run(monitor)
    return monitor.read()

"""Jobs that analyze trip updates and stop time updates."""

from pyspark.sql import DataFrame, SparkSession

from tramyard.analytics import messages, timetable, trips
from tramyard.sources.dataset import Dataset


def trip_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join trip updates to their stop time updates, keeping trip updates that have none."""
    dataset = Dataset(spark, data_dir)
    return trips.left_join_stop_updates(
        dataset["trip_updates"], dataset["stop_time_updates"]
    )


def trip_stop_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each trip update's stops into an ordered list, for consumers of whole trips."""
    dataset = Dataset(spark, data_dir)
    return trips.with_stop_lists(dataset["trip_updates"], dataset["stop_time_updates"])


def stop_updates_keep_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract raw stop time updates, leaving missing values null and marking skipped stops."""
    return messages.extract_raw_stop_updates(Dataset(spark, data_dir)["feed_messages"])


def snapshot_trip_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff full snapshots into a change feed of added, removed and updated runs."""
    dataset = Dataset(spark, data_dir)
    return trips.detect_run_changes(dataset["trip_updates"], dataset["feed_loads"])


def current_departure_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next three departures per stop from each source's current load."""
    dataset = Dataset(spark, data_dir)
    return trips.build_departure_board(
        dataset["feed_loads"],
        dataset["trip_updates"],
        dataset["stop_time_updates"],
        dataset["stops"],
    )


def stop_reference_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing stop IDs and stop sequences in stop time updates from the timetable."""
    dataset = Dataset(spark, data_dir)
    return timetable.fill_missing_stop_keys(
        dataset["trip_updates"], dataset["stop_time_updates"], dataset["route_stops"]
    )


def timetable_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scheduled and expected times for a trip update's upcoming stops, reported or not."""
    dataset = Dataset(spark, data_dir)
    return timetable.align_to_timetable(
        dataset["trip_updates"], dataset["stop_time_updates"], dataset["route_stops"]
    )


def trip_cancellations_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cancelled and added runs per route and service day."""
    return trips.count_cancellations(Dataset(spark, data_dir)["trip_updates"])

"""Data quality checks on the feeds, run logs and stored tables."""

from pyspark.sql import DataFrame, SparkSession

from tramyard.analytics import loads, logs, messages, timetable, trips
from tramyard.sources.dataset import Dataset


def feed_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each entity's type and numeric ID, to find invalid IDs or entities in the wrong feed."""
    return messages.explode_entities(Dataset(spark, data_dir)["feed_messages"])


def feed_version_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feed format versions used by each source, flagging any other than 1.0."""
    return messages.versions(Dataset(spark, data_dir)["feed_messages"])


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feed's age at fetch time and how often its timestamp stalls or regresses."""
    return messages.compute_freshness(Dataset(spark, data_dir)["feed_messages"])


def field_presence_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile which fields each source omits and which it explicitly sets to zero or empty."""
    return messages.profile_field_presence(Dataset(spark, data_dir)["feed_messages"])


def polling_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each source's load history, and whether ingest runs failed or never ran."""
    dataset = Dataset(spark, data_dir)
    return loads.polling_gaps(dataset["feed_loads"], dataset["run_logs"])


def run_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the run logs into timestamped records, keeping multiline messages together."""
    return logs.log_records(Dataset(spark, data_dir)["run_logs"])


def run_log_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the entity counts logged by each ingest run against the stored row counts."""
    dataset = Dataset(spark, data_dir)
    return logs.reconcile_counts(
        dataset["run_logs"],
        dataset["feed_loads"],
        dataset["trip_updates"],
        dataset["alerts"],
        dataset["vehicle_positions"],
    )


def stop_time_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stop time updates inconsistent internally or with earlier stops in their trip update."""
    return trips.find_stop_update_violations(
        Dataset(spark, data_dir)["stop_time_updates"]
    )


def timetable_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find route and stop IDs missing from the timetable, and suggest a likely correction."""
    dataset = Dataset(spark, data_dir)
    return timetable.find_unknown_ids(
        dataset["trip_updates"],
        dataset["stop_time_updates"],
        dataset["entity_selectors"],
        dataset["vehicle_positions"],
        dataset["routes"],
        dataset["stops"],
    )


def trip_vehicle_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the active runs in the trip feed against those in the vehicle feed."""
    dataset = Dataset(spark, data_dir)
    return trips.reconcile_feeds(
        dataset["feed_loads"], dataset["trip_updates"], dataset["vehicle_positions"]
    )

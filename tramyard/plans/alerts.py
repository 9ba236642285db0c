"""Jobs that analyze service alerts."""

from pyspark.sql import DataFrame, SparkSession

from tramyard.analytics import alerts, messages
from tramyard.sources.dataset import Dataset


def alert_selectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored alert to the routes, stops and trips it affects, including their names."""
    data = Dataset(spark, data_dir)
    return alerts.join_selectors(
        data["alerts"], data["entity_selectors"], data["routes"], data["stops"]
    )


def alert_translations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each alert's text as displayed to Italian and English readers."""
    return messages.extract_alert_texts(Dataset(spark, data_dir)["feed_messages"])


def alert_active_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all active periods of each alert; the stored table keeps only the first."""
    return messages.extract_alert_periods(Dataset(spark, data_dir)["feed_messages"])


def alert_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse alerts repeated across snapshots into versions, each with the loads it spans."""
    data = Dataset(spark, data_dir)
    return alerts.build_version_history(data["alerts"], data["feed_loads"])


def current_active_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active alerts in each source's current load, with their routes and stops."""
    data = Dataset(spark, data_dir)
    return alerts.get_active_alerts(
        data["feed_loads"], data["alerts"], data["entity_selectors"]
    )


def alert_affected_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the runs affected by each alert while it was active."""
    data = Dataset(spark, data_dir)
    return alerts.find_affected_runs(
        data["alerts"],
        data["entity_selectors"],
        data["trip_updates"],
        data["stop_time_updates"],
        data["routes"],
    )


def alert_delay_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the delay on each alert's routes during and outside its active period."""
    data = Dataset(spark, data_dir)
    return alerts.compute_delay_impact(
        data["alerts"],
        data["entity_selectors"],
        data["trip_updates"],
        data["stop_time_updates"],
    )


def route_disruption_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the continuous time intervals during which each route was disrupted."""
    data = Dataset(spark, data_dir)
    return alerts.compute_disruption_intervals(data["alerts"], data["entity_selectors"])


def disruption_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster alerts that overlap in time and location, directly or transitively, into incidents."""
    data = Dataset(spark, data_dir)
    return alerts.cluster_incidents(data["alerts"], data["entity_selectors"])

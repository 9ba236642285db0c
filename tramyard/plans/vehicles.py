"""Jobs that analyze vehicle positions."""

from pyspark.sql import DataFrame, SparkSession

from tramyard.analytics import passages, vehicles
from tramyard.sources.dataset import Dataset


def vehicle_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance driven per vehicle and day."""
    return vehicles.compute_daily_distance(
        Dataset(spark, data_dir)["vehicle_positions"]
    )


def vehicle_standstills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect where and for how long vehicles were stationary (layovers, delays, breakdowns)."""
    return vehicles.detect_standstills(Dataset(spark, data_dir)["vehicle_positions"])


def vehicle_nearest_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest timetable stop for each vehicle position."""
    dataset = Dataset(spark, data_dir)
    return vehicles.find_nearest_stops(dataset["vehicle_positions"], dataset["stops"])


def vehicle_bunching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of vehicles running close together on the same route."""
    return vehicles.find_bunched_pairs(Dataset(spark, data_dir)["vehicle_positions"])


def trip_position_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each trip update to its vehicle's last known position."""
    dataset = Dataset(spark, data_dir)
    return vehicles.join_positions_as_of(
        dataset["trip_updates"], dataset["vehicle_positions"]
    )


def observed_stop_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when each run passed the stops on its route, including between position reports."""
    dataset = Dataset(spark, data_dir)
    return passages.detect_stop_passages(
        dataset["vehicle_positions"], dataset["route_stops"], dataset["stops"]
    )


def speed_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate in-service vehicle speeds by grid cell and hour of day, to map congestion."""
    return vehicles.speed_grid(Dataset(spark, data_dir)["vehicle_positions"])

"""Jobs that compute service performance metrics: delay, regularity and travel times."""

from pyspark.sql import DataFrame, SparkSession

from tramyard.analytics import arrivals, connections, network, service, sketches
from tramyard.session import create_scratch_dir, materialize_to_parquet
from tramyard.sources.dataset import Dataset


def route_delay_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank routes by total predicted arrival delay."""
    dataset = Dataset(spark, data_dir)
    return service.route_delay_ranking(
        dataset["trip_updates"], dataset["stop_time_updates"]
    )


def route_punctuality_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up on-time performance of distinct arrivals by route and hour, by route and overall."""
    dataset = Dataset(spark, data_dir)
    return service.compute_punctuality(
        dataset["trip_updates"], dataset["stop_time_updates"]
    )


def stop_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headways, bunching and expected wait time per route and stop."""
    dataset = Dataset(spark, data_dir)
    return service.compute_headways(
        dataset["trip_updates"], dataset["stop_time_updates"]
    )


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scheduled transfers missed because of delays, per stop and route pair."""
    dataset = Dataset(spark, data_dir)
    return connections.missed_connections(
        dataset["trip_updates"], dataset["stop_time_updates"]
    )


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrival prediction accuracy by source and prediction horizon."""
    dataset = Dataset(spark, data_dir)
    return service.prediction_accuracy(
        dataset["trip_updates"], dataset["stop_time_updates"]
    )


def segment_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical and high-percentile travel times between adjacent stops."""
    dataset = Dataset(spark, data_dir)
    return arrivals.segment_travel_times(
        dataset["trip_updates"], dataset["stop_time_updates"]
    )


def vehicle_knock_on_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how delay at the end of one run propagates to the vehicle's next run."""
    dataset = Dataset(spark, data_dir)
    return service.find_propagated_delays(
        dataset["trip_updates"], dataset["stop_time_updates"]
    )


def fastest_times_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest in-vehicle time from the timetable's busiest stop to all other stops."""
    dataset = Dataset(spark, data_dir)
    origin = network.find_hub_stop(dataset["route_stops"])
    return network.compute_shortest_travel_times(
        dataset["trip_updates"], dataset["stop_time_updates"], origin
    )


def hourly_reach_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the earliest arrival at each stop from the busiest stop, per departure hour."""
    dataset = Dataset(spark, data_dir)
    origin = network.find_hub_stop(dataset["route_stops"])
    return network.compute_hourly_reachability(
        dataset["feed_loads"],
        dataset["trip_updates"],
        dataset["stop_time_updates"],
        origin,
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delay percentiles per route over all predictions."""
    dataset = Dataset(spark, data_dir)
    return sketches.estimate_delay_quantiles(
        dataset["trip_updates"], dataset["stop_time_updates"]
    )


def approx_distinct_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a cardinality sketch per stop and day, then estimate the distinct runs per stop."""
    dataset = Dataset(spark, data_dir)
    output_dir = output or create_scratch_dir(spark, "sketches")
    daily_sketches_df = sketches.build_daily_run_sketches(
        dataset["trip_updates"], dataset["stop_time_updates"]
    )
    return sketches.estimate_distinct_runs(
        materialize_to_parquet(daily_sketches_df, f"{output_dir}/run_sketches")
    )


def approx_busiest_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent stops (heavy hitters) in the predictions, without a full count."""
    return sketches.find_busiest_stops(Dataset(spark, data_dir)["stop_time_updates"])

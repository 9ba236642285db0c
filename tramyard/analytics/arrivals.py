"""Run and arrival datasets used by most service reports.

A run is a trip identified by source, trip ID and start date. Every poll updates the predictions for
its upcoming stops. The latest one for a stop, its final arrival, best estimates the actual arrival.
"""

from pyspark.sql import DataFrame

from tramyard.operators.basics import (
    latest,
    force_shuffle_join,
    aggregate_by,
    estimate_num_partitions,
)
from tramyard.operators.ordered import last_before, look_back

RUN_KEY = ("source_id", "trip_id", "trip_start_date")
HAS_RUN_KEY = "trip_id <> '' AND trip_start_date <> ''"

STOP_CALL_KEY = (*RUN_KEY, "stop_sequence")
PREDICTION_ORDER = ("feed_time", "oid")

# A final arrival counts as observed if it was at most this many seconds ahead when last reported.
OBSERVED_WITHIN_SECONDS = 90

# Delays outside this range come from clocks that are off by an hour or a day.
IS_PLAUSIBLE_DELAY = "arrival_delay BETWEEN -3000 AND 3000"

MAX_TRAVEL_SECONDS = 3600

# A stop update takes a few bytes in a shuffle, but hundreds when sorted with its run's columns.
_STOPS_PER_TASK = 400_000


def join_stop_updates(trip_updates: DataFrame, stop_updates: DataFrame) -> DataFrame:
    """Join stop updates to their parent trip updates, keeping the stop update's `oid`."""
    parent_updates = trip_updates.withColumnRenamed("oid", "trip_update_id").drop(
        "schedule_relationship"
    )
    return stop_updates.join(parent_updates, "trip_update_id")


def get_predictions(trip_updates: DataFrame, stop_updates: DataFrame) -> DataFrame:
    """Return the stop updates that have a run key, a stop sequence and an arrival time.

    Stop updates are counted first so that a longer history produces more partitions, not larger ones.
    """
    num_partitions = estimate_num_partitions(stop_updates, "1", _STOPS_PER_TASK)
    runs = trip_updates.filter(HAS_RUN_KEY).repartition(num_partitions, "oid")
    valid_stop_updates = stop_updates.filter("arrival_time > 0 AND stop_sequence > 0")
    return join_stop_updates(
        force_shuffle_join(runs),
        valid_stop_updates.repartition(num_partitions, "trip_update_id"),
    )


def get_final_arrivals(
    trip_updates: DataFrame, stop_updates: DataFrame, *columns: str
) -> DataFrame:
    """Return `arrival_time` and `columns` from the latest prediction per run and stop sequence."""
    predictions = get_predictions(trip_updates, stop_updates)
    return latest(
        predictions, STOP_CALL_KEY, PREDICTION_ORDER, ["arrival_time", *columns]
    )


def segment_travel_times(trip_updates: DataFrame, stop_updates: DataFrame) -> DataFrame:
    """Compute the count, mean, exact median and exact p90 of travel times between adjacent stops.

    Times under one second or over one hour are dropped as noise. That leaves at most 3600 distinct
    values per segment, so percentiles come from a histogram without collecting a segment's rows.
    """
    arrivals = get_final_arrivals(trip_updates, stop_updates, "stop_id")
    previous_arrival = last_before("struct(stop_id, arrival_time)")
    travel_times = (
        look_back(arrivals, RUN_KEY, ["stop_sequence"], previous=previous_arrival)
        .selectExpr(
            "previous.stop_id AS from_stop_id",
            "stop_id AS to_stop_id",
            "arrival_time - previous.arrival_time AS seconds",
        )
        .filter("from_stop_id <> '' AND to_stop_id <> ''")
        .filter(f"seconds BETWEEN 1 AND {MAX_TRAVEL_SECONDS}")
    )
    segment_key = ["from_stop_id", "to_stop_id"]
    segment_window = "PARTITION BY from_stop_id, to_stop_id"
    histogram = aggregate_by(
        travel_times, [*segment_key, "seconds"], n="count(*)"
    ).selectExpr(
        "*",
        f"sum(n) OVER ({segment_window} ORDER BY seconds) AS n_up_to",
        f"sum(n) OVER ({segment_window}) AS n_all",
    )
    return aggregate_by(
        histogram,
        segment_key,
        n_times="sum(n)",
        mean_seconds="sum(n * seconds) / sum(n)",
        median_seconds="min(seconds) FILTER (WHERE 2 * n_up_to >= n_all)",
        p90_seconds="min(seconds) FILTER (WHERE 10 * n_up_to >= 9 * n_all)",
    )

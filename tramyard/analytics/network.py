"""Shortest paths and reachability across the network, based on observed travel times."""

from pyspark.sql import DataFrame

from tramyard.analytics.arrivals import (
    RUN_KEY,
    get_final_arrivals,
    segment_travel_times,
)
from tramyard.functions.times import (
    SECONDS_PER_HOUR,
    epoch_seconds,
    floor_to,
    from_epoch_seconds,
)
from tramyard.operators.basics import aggregate_by
from tramyard.operators.search import earliest_arrivals, shortest_paths

# Minimum time between arriving at a stop and departing on a vehicle.
BOARDING_SECONDS = 60


def find_hub_stop(route_stops: DataFrame) -> DataFrame:
    """Return the `stop_id` with the most scheduled calls, breaking ties by the smallest ID."""
    call_counts = aggregate_by(route_stops, ["stop_id"], n_calls="count(*)")
    ranked_stops = call_counts.orderBy(["n_calls", "stop_id"], ascending=[False, True])
    return ranked_stops.limit(1).select("stop_id")


def compute_shortest_travel_times(
    trip_updates: DataFrame, stop_updates: DataFrame, origin: DataFrame
) -> DataFrame:
    """Compute the shortest travel time from `origin` to each stop and the fewest hops achieving it.

    Each edge is weighted by its median observed travel time. Waiting time is excluded.
    """
    edges = segment_travel_times(trip_updates, stop_updates).selectExpr(
        "from_stop_id AS stop_id", "to_stop_id", "median_seconds AS cost"
    )
    return shortest_paths(edges, origin).withColumnRenamed("cost", "travel_seconds")


def compute_hourly_reachability(
    loads: DataFrame,
    trip_updates: DataFrame,
    stop_updates: DataFrame,
    origin: DataFrame,
    horizon: int = 2 * SECONDS_PER_HOUR,
) -> DataFrame:
    """Compute the earliest arrival at each stop from a single `origin`, with unlimited transfers.

    One search runs for every hour that has a load, starting at that hour's first load and covering
    at most `horizon` seconds. Each arrival is replicated only to the hourly searches it can affect.
    """
    load_time = epoch_seconds("loaded_at")
    search_starts = aggregate_by(
        loads,
        [f"{floor_to(load_time, SECONDS_PER_HOUR)} AS search_id"],
        start=f"min({load_time})",
    )
    first_hour = floor_to(f"arrival_time - {horizon}", SECONDS_PER_HOUR)
    last_hour = floor_to("arrival_time", SECONDS_PER_HOUR)
    calls = (
        get_final_arrivals(trip_updates, stop_updates, "stop_id")
        .filter("stop_id <> ''")
        .selectExpr(
            "*",
            f"explode(sequence({first_hour}, {last_hour}, {SECONDS_PER_HOUR})) AS search_id",
        )
        .join(search_starts, "search_id")
        .selectExpr("* EXCEPT (arrival_time, start)", "arrival_time - start AS seconds")
        .filter(f"seconds BETWEEN {BOARDING_SECONDS} AND {horizon}")
    )
    search_origins = search_starts.withColumn("stop_id", origin.scalar()).dropna()
    initial_frontier = search_origins.selectExpr(
        "search_id", "stop_id", "0L AS travel_seconds"
    )
    return earliest_arrivals(
        calls, initial_frontier, RUN_KEY, BOARDING_SECONDS
    ).selectExpr(
        f"{from_epoch_seconds('search_id')} AS start_hour", "stop_id", "travel_seconds"
    )

"""Cluster routes by their time-of-day delay profiles."""

from math import dist

from pyspark.sql import DataFrame

from tramyard.analytics.arrivals import IS_PLAUSIBLE_DELAY, join_stop_updates
from tramyard.functions.times import hour_of_day
from tramyard.operators.basics import aggregate_by
from tramyard.operators.ordered import look_back, sum_before
from tramyard.session import materialize

_HOUR_BANDS = {
    "morning_delay": "hour BETWEEN 6 AND 10",
    "midday_delay": "hour BETWEEN 11 AND 14",
    "evening_delay": "hour BETWEEN 15 AND 20",
    "night_delay": "hour NOT BETWEEN 6 AND 20",
}

# Convergence tolerance that absorbs floating-point differences caused by summation order.
_ROUNDING_TOLERANCE = 1e-8


def build_delay_profiles(trip_updates: DataFrame, stop_updates: DataFrame) -> DataFrame:
    """Compute each route's mean delay per hour band, filling empty bands with its overall mean."""
    valid_updates = stop_updates.filter(f"arrival_time > 0 AND {IS_PLAUSIBLE_DELAY}")
    delays = join_stop_updates(
        trip_updates.filter("route_id <> ''"), valid_updates
    ).selectExpr("route_id", "arrival_delay", f"{hour_of_day('arrival_time')} AS hour")
    mean_exprs = {
        band: f"coalesce(avg(arrival_delay) FILTER (WHERE {condition}), avg(arrival_delay))"
        for band, condition in _HOUR_BANDS.items()
    }
    return aggregate_by(delays, ["route_id"], **mean_exprs)


def cluster_profiles(profiles: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Add `cluster_id` by running k-means until the centroids converge.

    Clusters are initialised as equal-sized buckets ordered by total delay, not from random
    centroids. The result is therefore deterministic and, since no iteration can increase the
    within-cluster sum of squares, at least as compact as the initial buckets.
    """
    profiles = materialize(profiles)
    total_delay = " + ".join(_HOUR_BANDS)
    order_by = [f"floor(({total_delay}) * 100)", total_delay, "route_id"]
    ranked = look_back(profiles, [], order_by, n_before=sum_before("1"))
    initial_cluster = (
        f"int(coalesce(n_before, 0) * {n_clusters} DIV {max(profiles.count(), 1)})"
    )
    clustered = ranked.selectExpr(*profiles.columns, f"{initial_cluster} AS cluster_id")

    centroids: dict[int, list[float]] = {}
    while True:
        means = clustered.groupBy("cluster_id").avg(*_HOUR_BANDS).collect()
        new_centroids = {cluster_id: centroid for cluster_id, *centroid in means}
        if all(
            c in centroids
            and dist(centroids[c], new_centroids[c]) <= _ROUNDING_TOLERANCE
            for c in new_centroids
        ):
            return clustered
        centroids = new_centroids
        clustered = profiles.selectExpr(
            "*", f"{_nearest_cluster_sql(centroids)} AS cluster_id"
        )


def _nearest_cluster_sql(centroids: dict[int, list[float]]) -> str:
    candidates = []
    for cluster_id, centroid in centroids.items():
        squared_distance = " + ".join(
            f"pow({band} - {mean}D, 2)" for band, mean in zip(_HOUR_BANDS, centroid)
        )
        candidates.append(
            f"struct({squared_distance} AS distance, {cluster_id} AS cluster)"
        )
    return f"array_min(array({', '.join(candidates)})).cluster"

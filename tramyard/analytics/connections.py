"""Scheduled connections between routes and how often delays cause them to be missed."""

from pyspark.sql import DataFrame

from tramyard.analytics.arrivals import get_final_arrivals
from tramyard.operators.basics import latest, aggregate_by
from tramyard.operators.ordered import forward_as_of_join
from tramyard.session import materialize


def get_planned_calls(trip_updates: DataFrame, stop_updates: DataFrame) -> DataFrame:
    """Return final arrivals that have a route, stop and delay, with `planned` and `left_at` times."""
    columns = "oid", "route_id", "stop_id", "arrival_delay", "departure_time"
    return (
        get_final_arrivals(trip_updates, stop_updates, *columns)
        .filter("arrival_delay IS NOT NULL AND stop_id <> '' AND route_id <> ''")
        .selectExpr(
            "oid",
            "route_id",
            "stop_id",
            "arrival_time",
            "arrival_time - arrival_delay AS planned",
            "greatest(arrival_time, departure_time) AS left_at",
        )
    )


def missed_connections(
    trip_updates: DataFrame,
    stop_updates: DataFrame,
    min_wait: int = 120,
    max_wait: int = 900,
    walk_seconds: int = 60,
) -> DataFrame:
    """Count scheduled and missed connections per stop and route pair.

    An arrival connects to another route's earliest call at the same stop, from any source, that is
    scheduled `min_wait` to `max_wait` seconds later. Ties go to the lowest `oid`. The connection is
    missed if that vehicle departs before the arrival time plus `walk_seconds`.

    Calls scheduled for the same second are aggregated before the join, which is partitioned by stop
    and short time bucket. This spreads busy stops over many tasks and produces only the pairs that
    are connections.
    """
    calls = materialize(get_planned_calls(trip_updates, stop_updates))
    inbound_calls = aggregate_by(
        calls,
        ["stop_id", "route_id AS from_route_id", "planned", "arrival_time"],
        n="count(*)",
    )
    outbound_calls = latest(
        calls, ["stop_id", "route_id", "planned"], ["~oid"], ["left_at"]
    )
    connections = forward_as_of_join(
        inbound_calls,
        outbound_calls,
        ["stop_id"],
        "route_id",
        "planned",
        min_wait,
        max_wait,
    )
    counts = aggregate_by(
        connections.filter("match.route_id <> from_route_id"),
        ["stop_id", "from_route_id", "match.route_id AS to_route_id"],
        n_connections="sum(n)",
        n_missed=f"sum(IF(match.left_at < arrival_time + {walk_seconds}, n, 0))",
    )
    return counts.selectExpr("*", "n_missed / n_connections AS missed_share")

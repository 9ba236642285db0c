"""Service performance metrics: delay, punctuality, headways and prediction accuracy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import grouping_id

from tramyard.analytics.arrivals import (
    STOP_CALL_KEY,
    OBSERVED_WITHIN_SECONDS,
    RUN_KEY,
    get_final_arrivals,
    get_predictions,
)
from tramyard.functions.times import epoch_seconds, hour_of_day
from tramyard.operators.basics import aggregate_by
from tramyard.operators.ordered import last_before, look_back, sum_before, with_previous
from tramyard.session import materialize

# Any number of runs can share a placeholder vehicle id, so bucket them by minute to limit skew.
_MINUTE_BITS = 6


def route_delay_ranking(trip_updates: DataFrame, stop_updates: DataFrame) -> DataFrame:
    """Rank routes by total predicted arrival delay; ties share a rank."""
    update_delays = aggregate_by(
        stop_updates,
        ["trip_update_id AS oid"],
        n_stops="count(*)",
        total="sum(coalesce(arrival_delay, 0))",
        worst="max(coalesce(arrival_delay, 0))",
    )
    route_delays = materialize(
        aggregate_by(
            trip_updates.join(update_delays, "oid"),
            ["coalesce(route_id, '') AS route_id"],
            n_trip_updates="count(*)",
            n_stop_updates="sum(n_stops)",
            total_arrival_delay="sum(total)",
            max_arrival_delay="max(worst)",
        )
    )
    route_counts = aggregate_by(
        route_delays, ["total_arrival_delay"], n_routes="count(*)"
    )
    ranks = look_back(
        route_counts, [], ["~total_arrival_delay"], n_worse=sum_before("n_routes")
    )
    return route_delays.join(ranks, "total_arrival_delay").selectExpr(
        *route_delays.columns, "int(coalesce(n_worse, 0) + 1) AS delay_rank"
    )


def compute_punctuality(
    trip_updates: DataFrame,
    stop_updates: DataFrame,
    min_delay: int = -60,
    max_delay: int = 300,
) -> DataFrame:
    """Compute the on-time share of final arrivals by route and hour, by route, and overall.

    An arrival is on time if its delay is between `min_delay` and `max_delay` seconds, inclusive.
    """
    arrivals = get_final_arrivals(
        trip_updates, stop_updates, "route_id", "arrival_delay"
    )
    hourly = aggregate_by(
        arrivals.filter("arrival_delay IS NOT NULL"),
        [
            "coalesce(route_id, '') AS route_id",
            f"{hour_of_day('arrival_time')} AS arrival_hour",
        ],
        n="count(*)",
        early=f"count_if(arrival_delay < {min_delay})",
        late=f"count_if(arrival_delay > {max_delay})",
        delay="sum(arrival_delay)",
    )
    totals = hourly.rollup("route_id", "arrival_hour").agg(
        grouping_id().alias("level"),
        *(F.sum(name).alias(name) for name in hourly.columns[2:]),
    )
    return totals.filter("n > 0").selectExpr(
        "CASE level WHEN 0 THEN 'route_hour' WHEN 1 THEN 'route' ELSE 'all' END AS grain",
        "route_id",
        "arrival_hour",
        "n AS n_arrivals",
        "early AS n_early",
        "late AS n_late",
        "(n - early - late) / n AS on_time_share",
        "delay / n AS mean_delay",
    )


def compute_headways(
    trip_updates: DataFrame,
    stop_updates: DataFrame,
    bunching_threshold: int = 120,
    max_gap: int = 3600,
) -> DataFrame:
    """Compute headway statistics and the expected passenger wait for each stop of a route.

    Gaps over `max_gap` seconds are treated as service breaks and excluded. A passenger arriving at
    random is more likely to hit a long gap, so the expected wait is sum(gap^2) / (2 * sum(gap)).
    """
    stop_key = ["source_id", "route_id", "stop_sequence"]
    arrivals = get_final_arrivals(trip_updates, stop_updates, "route_id").filter(
        "route_id <> ''"
    )
    distinct_arrivals = aggregate_by(
        arrivals, [*stop_key, "arrival_time"], n_ties="count(*) - 1"
    )
    gaps = with_previous(
        distinct_arrivals, stop_key, "arrival_time", max_gap
    ).selectExpr(*stop_key, "n_ties", "arrival_time - previous.arrival_time AS gap")
    n_headways = "(count(gap) + sum(n_ties))"
    return aggregate_by(
        gaps.filter("gap IS NOT NULL OR n_ties > 0"),
        stop_key,
        n_headways=n_headways,
        mean_headway=f"coalesce(sum(gap), 0) / {n_headways}",
        max_headway="coalesce(max(gap), 0)",
        n_bunched=f"count_if(gap < {bunching_threshold}) + sum(n_ties)",
        expected_wait="sum(gap * gap) / (2 * sum(gap))",
    )


def prediction_accuracy(
    trip_updates: DataFrame,
    stop_updates: DataFrame,
    bucket_minutes: int = 5,
    max_minutes: int = 30,
) -> DataFrame:
    """Compute the error of earlier predictions against observed arrivals, by source and horizon.

    Identical predictions are pre-aggregated, so each window partition (one stop of one run) holds
    about one row per poll.
    """
    prediction_counts = aggregate_by(
        get_predictions(trip_updates, stop_updates),
        [*STOP_CALL_KEY, "feed_time", "arrival_time"],
        n="count(*)",
        oid="max(oid)",
    )
    final_prediction = f"max(struct(feed_time, oid, arrival_time)) OVER (PARTITION BY {', '.join(STOP_CALL_KEY)})"
    errors = (
        prediction_counts.selectExpr("*", f"{final_prediction} AS final")
        .filter(
            f"final.arrival_time <= {epoch_seconds('final.feed_time')} + {OBSERVED_WITHIN_SECONDS}"
        )
        .filter("feed_time < final.feed_time")
        .selectExpr(
            "source_id",
            "n",
            f"final.arrival_time - {epoch_seconds('feed_time')} AS horizon",
            "double(arrival_time - final.arrival_time) AS error",
        )
        .filter(f"horizon >= 0 AND horizon < {60 * max_minutes}")
    )
    return aggregate_by(
        errors,
        [
            "source_id",
            f"int(horizon DIV {60 * bucket_minutes}) * {bucket_minutes} AS horizon_minutes",
        ],
        n_predictions="sum(n)",
        mean_error="sum(n * error) / sum(n)",
        mean_abs_error="sum(n * abs(error)) / sum(n)",
        within_minute_share="sum(IF(abs(error) <= 60, n, 0)) / sum(n)",
    )


def find_propagated_delays(
    trip_updates: DataFrame, stop_updates: DataFrame, max_turnaround: int = 3600
) -> DataFrame:
    """Find runs that start within `max_turnaround` seconds of their vehicle's previous run ending.

    Each row holds the delay at the end of the previous run and at the start of the current one.
    """
    arrivals = get_final_arrivals(
        trip_updates, stop_updates, "arrival_delay", "vehicle_id"
    )
    run_endpoints = aggregate_by(
        arrivals,
        RUN_KEY,
        start="min_by(struct(arrival_time, arrival_delay), stop_sequence)",
        finish="max_by(struct(arrival_time, arrival_delay, vehicle_id, trip_id), stop_sequence)",
    )
    runs = run_endpoints.selectExpr("*", "finish.vehicle_id").filter("vehicle_id <> ''")
    with_previous_run = look_back(
        runs,
        ["source_id", "vehicle_id"],
        ["start.arrival_time", "trip_start_date", "trip_id"],
        _MINUTE_BITS,
        previous=last_before("finish"),
    )
    return with_previous_run.selectExpr(
        *RUN_KEY,
        "vehicle_id",
        "previous.trip_id AS previous_trip_id",
        "start.arrival_time - previous.arrival_time AS turnaround_seconds",
        "previous.arrival_delay AS previous_end_delay",
        "start.arrival_delay AS start_delay",
    ).filter(f"turnaround_seconds BETWEEN 0 AND {max_turnaround}")

"""Infer when runs passed the stops on their routes, using only vehicle positions."""

from pyspark.sql import DataFrame

from tramyard.analytics.arrivals import HAS_RUN_KEY, RUN_KEY
from tramyard.analytics.vehicles import (
    MAX_STEP_SECONDS,
    STEP_METRES,
    MAX_SPEED_MPS,
    filter_valid_positions,
)
from tramyard.functions.geo import (
    EARTH_RADIUS_METRES,
    haversine_metres,
    is_valid_position,
)
from tramyard.functions.times import from_epoch_seconds
from tramyard.operators.basics import latest
from tramyard.operators.ordered import merge_spans, with_previous


def get_run_steps(positions: DataFrame) -> DataFrame:
    """Return each run's GPS fixes with the `previous` fix and the distance from it in `metres`.

    Steps that span a reporting gap or imply an impossible speed are dropped, since the path taken
    is unknown.
    """
    fixes = latest(
        filter_valid_positions(positions.filter(HAS_RUN_KEY)),
        [*RUN_KEY, "second"],
        ["oid"],
        ["lat", "lon", "route_id"],
    )
    steps = with_previous(fixes, RUN_KEY, "second", MAX_STEP_SECONDS, ["lat", "lon"])
    with_distance = steps.selectExpr("*", f"{STEP_METRES} AS metres")
    return with_distance.filter(
        f"metres <= {MAX_SPEED_MPS} * (second - previous.second)"
    )


def detect_stop_passages(
    positions: DataFrame,
    route_stops: DataFrame,
    stops: DataFrame,
    max_detour_metres: float = 100,
) -> DataFrame:
    """Return one row per run, stop and contiguous sequence of steps that pass the stop.

    A step passes a stop on its later fix's route if travelling via the stop adds at most
    `max_detour_metres`. A loop route may pass the same stop several times. The passing time is
    interpolated from the distances to and from the stop.

    `started_at` and `ended_at` are the times of the sequence's first and last fix.
    `first_pass_seconds` and `last_pass_seconds` are the offsets from `started_at` at which its
    first and last step pass the stop. Each step is joined only to the stops of one route, so the
    cost is linear in the number of positions.
    """
    valid_stops = stops.filter(is_valid_position("stop_lat", "stop_lon"))
    stops_by_route = (
        route_stops.select("route_id", "stop_id")
        .distinct()
        .join(valid_stops, "stop_id")
    )
    # Prefilter on the latitude difference, a lower bound on distance that is far cheaper to compute.
    in_range = f"{EARTH_RADIUS_METRES} * radians(abs(stop_lat - lat)) <= metres + {max_detour_metres} + 1"
    distance_exprs = (
        f"{haversine_metres(f'{prefix}lat', f'{prefix}lon', 'stop_lat', 'stop_lon')} AS {alias}"
        for prefix, alias in (("previous.", "to_stop"), ("", "from_stop"))
    )
    pass_offset = "IF(to_stop = 0, 0, (second - previous.second) * to_stop / (to_stop + from_stop))"
    pass_struct = f"struct(previous.second, {pass_offset} AS delay)"
    passes = (
        get_run_steps(positions)
        .join(stops_by_route, "route_id")
        .filter(in_range)
        .selectExpr("*", *distance_exprs)
        .filter(f"to_stop + from_stop - metres <= {max_detour_metres}")
        .selectExpr(
            *RUN_KEY,
            "stop_id",
            "previous.second AS span_start",
            "second AS span_end",
            f"{pass_struct} AS first_pass",
            f"{pass_struct} AS last_pass",
        )
    )
    return merge_spans(
        passes, [*RUN_KEY, "stop_id"], first_pass="min", last_pass="max"
    ).selectExpr(
        *RUN_KEY,
        "stop_id",
        f"{from_epoch_seconds('span_start')} AS started_at",
        f"{from_epoch_seconds('span_end')} AS ended_at",
        "first_pass.delay AS first_pass_seconds",
        "last_pass.second - span_start + last_pass.delay AS last_pass_seconds",
    )

"""Analytics on vehicle locations and movement.

A fix is a vehicle's valid GPS position at one feed time; duplicates resolve to the last row.
A step is the movement between two consecutive fixes.
"""

from pyspark.sql import DataFrame

from tramyard.functions.geo import haversine_metres, is_valid_position
from tramyard.functions.times import epoch_seconds, hour_of_day, from_epoch_seconds
from tramyard.operators.basics import latest, aggregate_by, summarize_for_join
from tramyard.operators.ordered import as_of_join, merge_spans, with_previous
from tramyard.operators.proximity import with_grid_cell, explode_nearby_cells

VEHICLE_KEY = ("source_id", "vehicle_id")
HAS_VALID_POSITION = is_valid_position("position_latitude", "position_longitude")

# After a longer reporting gap, the path between two fixes is unknown.
MAX_STEP_SECONDS = 300
# Speeds above this, in metres per second, are treated as GPS errors.
MAX_SPEED_MPS = 40

STEP_METRES = haversine_metres("previous.lat", "previous.lon", "lat", "lon")


def filter_valid_positions(positions: DataFrame) -> DataFrame:
    """Keep rows with a valid position, adding `lat`, `lon` and the epoch feed time as `second`."""
    return positions.filter(HAS_VALID_POSITION).selectExpr(
        "*",
        "position_latitude AS lat",
        "position_longitude AS lon",
        f"{epoch_seconds('feed_time')} AS second",
    )


def get_gps_fixes(positions: DataFrame, *columns: str) -> DataFrame:
    """Return one fix per vehicle and epoch `second`, with `lat`, `lon` and `columns`."""
    valid_positions = filter_valid_positions(positions.filter("vehicle_id <> ''"))
    return latest(
        valid_positions, [*VEHICLE_KEY, "second"], ["oid"], ["lat", "lon", *columns]
    )


def _get_vehicle_steps(positions: DataFrame, *columns: str) -> DataFrame:
    """Return fixes with the `previous` fix and distance in `metres`, null after a reporting gap."""
    fixes = get_gps_fixes(positions, *columns)
    steps = with_previous(
        fixes, VEHICLE_KEY, "second", MAX_STEP_SECONDS, ["lat", "lon", *columns]
    )
    return steps.selectExpr("*", f"{STEP_METRES} AS metres")


def compute_daily_distance(positions: DataFrame) -> DataFrame:
    """Compute the metres driven per vehicle and day, excluding reporting gaps and GPS jumps."""
    is_jump = f"metres > {MAX_SPEED_MPS} * (second - previous.second)"
    return aggregate_by(
        _get_vehicle_steps(positions),
        [*VEHICLE_KEY, f"date({from_epoch_seconds('second')}) AS feed_date"],
        n_fixes="count(*)",
        n_jumps=f"count_if({is_jump})",
        metres=f"coalesce(sum(metres) FILTER (WHERE NOT {is_jump}), 0)",
    )


def detect_standstills(
    positions: DataFrame, max_metres: int = 25, min_seconds: int = 180
) -> DataFrame:
    """Find periods of at least `min_seconds` in which no step is longer than `max_metres`."""
    stationary_steps = (
        _get_vehicle_steps(positions, "trip_id")
        .filter(f"metres <= {max_metres}")
        .selectExpr(
            *VEHICLE_KEY,
            "previous.second AS span_start",
            "second AS span_end",
            "previous AS first_fix",
            "1 AS n_steps",
            "lat",
            "lon",
        )
    )
    spans = merge_spans(
        stationary_steps,
        VEHICLE_KEY,
        first_fix="min",
        n_steps="sum",
        lat="sum",
        lon="sum",
    )
    return spans.filter(f"span_end - span_start >= {min_seconds}").selectExpr(
        *VEHICLE_KEY,
        f"{from_epoch_seconds('span_start')} AS started_at",
        f"{from_epoch_seconds('span_end')} AS ended_at",
        "n_steps + 1 AS n_fixes",
        "(lat + first_fix.lat) / (n_steps + 1) AS latitude",
        "(lon + first_fix.lon) / (n_steps + 1) AS longitude",
        "first_fix.trip_id",
    )


def find_nearest_stops(
    positions: DataFrame, stops: DataFrame, radius: int = 200
) -> DataFrame:
    """Find the nearest stop within `radius` metres of each valid position, or null if none.

    The few stops in range of each grid cell are collected into an array. Each position joins to
    one array and selects from it, which avoids join fan-out and aggregating the positions.
    """
    stop_locations = aggregate_by(
        stops.filter(is_valid_position("stop_lat", "stop_lon")),
        ["stop_lat", "stop_lon"],
        stop_id="min(stop_id)",
    )
    stops_by_cell = summarize_for_join(
        explode_nearby_cells(stop_locations, "stop_lat", "stop_lon", radius),
        ["cell"],
        stops="collect_list(struct(stop_id, stop_lat, stop_lon))",
    )
    distance = haversine_metres("lat", "lon", "s.stop_lat", "s.stop_lon")
    stop_distances = f"transform(stops, s -> struct({distance} AS metres, s.stop_id))"
    nearest = f"array_min(filter({stop_distances}, s -> s.metres <= {radius}))"
    return (
        with_grid_cell(filter_valid_positions(positions), "lat", "lon", radius)
        .join(stops_by_cell, "cell", "left")
        .selectExpr("oid", f"{nearest} AS nearest")
        .select("oid", "nearest.stop_id", "nearest.metres")
    )


def find_bunched_pairs(positions: DataFrame, radius: int = 150) -> DataFrame:
    """Find pairs of vehicles on the same route within `radius` metres of each other in any load.

    Only vehicles in neighbouring grid cells are compared, which avoids a cross join per route.
    """
    in_service = filter_valid_positions(
        positions.filter("vehicle_id <> '' AND route_id <> ''")
    )
    latest_positions = latest(
        in_service, [*VEHICLE_KEY, "load_id"], ["oid"], ["route_id", "lat", "lon"]
    )
    join_keys = ["load_id", "source_id", "route_id", "cell"]
    vehicle_struct = "struct(vehicle_id, lat, lon)"
    left = with_grid_cell(latest_positions, "lat", "lon", radius).selectExpr(
        *join_keys, f"{vehicle_struct} AS a"
    )
    right = explode_nearby_cells(latest_positions, "lat", "lon", radius).selectExpr(
        *join_keys, f"{vehicle_struct} AS b"
    )
    nearby_pairs = (
        left.join(right, join_keys)
        .filter("a.vehicle_id < b.vehicle_id")
        .selectExpr(
            "*", f"{haversine_metres('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS metres"
        )
        .filter(f"metres <= {radius}")
    )
    return aggregate_by(
        nearby_pairs,
        [
            "source_id",
            "route_id",
            "a.vehicle_id AS vehicle_a",
            "b.vehicle_id AS vehicle_b",
        ],
        n_loads="count(*)",
        first_load_id="min(load_id)",
        last_load_id="max(load_id)",
        min_metres="min(metres)",
    )


def join_positions_as_of(
    trip_updates: DataFrame, positions: DataFrame, max_age: int = 120
) -> DataFrame:
    """As-of join each trip update to its vehicle's latest fix, if at most `max_age` seconds old."""
    updates = trip_updates.selectExpr(
        "oid AS trip_oid", *VEHICLE_KEY, f"{epoch_seconds('feed_time')} AS second"
    )
    return as_of_join(
        updates, get_gps_fixes(positions, "oid"), VEHICLE_KEY, "second", max_age
    ).selectExpr(
        "trip_oid",
        "match.oid AS position_oid",
        "match.lat AS position_latitude",
        "match.lon AS position_longitude",
        "second - match.second AS age_seconds",
    )


def speed_grid(positions: DataFrame, cells_per_degree: int = 200) -> DataFrame:
    """Aggregate the speeds of in-service vehicles by grid cell and hour.

    A speed of 0 may mean that none was reported, so zeros are excluded from the mean.
    """
    in_service = get_gps_fixes(positions, "trip_id", "position_speed").filter(
        f"trip_id <> '' AND position_speed BETWEEN 0 AND {MAX_SPEED_MPS}"
    )
    return aggregate_by(
        in_service,
        [
            f"int(floor(lat * {cells_per_degree})) AS cell_lat",
            f"int(floor(lon * {cells_per_degree})) AS cell_lon",
            f"{hour_of_day('second')} AS feed_hour",
        ],
        n_fixes="count(*)",
        n_vehicles="count(DISTINCT source_id, vehicle_id)",
        n_moving="count_if(position_speed > 0)",
        mean_speed="avg(nullif(position_speed, 0))",
    )

"""Infer each route's actual shape from GPS fixes and detect runs that deviated from it.

The timetable only provides straight legs between stops. Each fix is matched to the nearest leg of
its route, which gives a short slice of that leg and a lateral offset (positive to the left). The
inferred shape is the median offset across runs per slice, making it robust to noise and occasional
detours. Sparse slices are smoothed with their neighbours, and slices with no observations within
the smoothing radius are interpolated.
"""

from math import radians

from pyspark.sql import DataFrame

from tramyard.analytics.arrivals import HAS_RUN_KEY, RUN_KEY
from tramyard.analytics.vehicles import (
    MAX_STEP_SECONDS,
    STEP_METRES,
    MAX_SPEED_MPS,
    filter_valid_positions,
)
from tramyard.functions.geo import EARTH_RADIUS_METRES, is_valid_position
from tramyard.operators.basics import (
    latest,
    aggregate_by,
    summarize_for_join,
    union_all,
)
from tramyard.operators.ordered import with_previous

SLICE_METRES = 50
TOLERANCE_METRES = 75

# Number of neighbouring slices on each side used for smoothing.
_SMOOTHING_RADIUS = 2

_SLICE_KEYS = ["route_id", "stop_sequence", "slice"]
_METRES_PER_DEGREE = f"{radians(EARTH_RADIUS_METRES)}D"


def build_route_legs(route_stops: DataFrame, stops: DataFrame) -> DataFrame:
    """Build straight legs between a route's consecutive stops, skipping stops without a position.

    A leg starts at `stop_sequence`, `lat` and `lon`, and extends `metres` along the unit vector
    (`east`, `north`) in a local planar projection, where a degree of longitude is `scale` metres.
    """
    located_stops = route_stops.join(
        stops.filter(is_valid_position("stop_lat", "stop_lon")), "stop_id"
    )
    route_window = "OVER (PARTITION BY route_id ORDER BY stop_sequence)"
    scale = f"{_METRES_PER_DEGREE} * cos(radians(stop_lat))"
    leg_vectors = located_stops.selectExpr(
        "route_id",
        "stop_sequence",
        "stop_lat AS lat",
        "stop_lon AS lon",
        f"{scale} AS scale",
        f"(lead(stop_lon) {route_window} - stop_lon) * {scale} AS dx",
        f"(lead(stop_lat) {route_window} - stop_lat) * {_METRES_PER_DEGREE} AS dy",
    )
    return leg_vectors.filter("hypot(dx, dy) > 0").selectExpr(
        "* EXCEPT (dx, dy)",
        "hypot(dx, dy) AS metres",
        "dx / hypot(dx, dy) AS east",
        "dy / hypot(dx, dy) AS north",
        f"int(ceil(hypot(dx, dy) / {SLICE_METRES})) AS n_slices",
    )


def match_fixes_to_legs(positions: DataFrame, legs: DataFrame) -> DataFrame:
    """Match each run's fixes to the nearest leg of its route, with nulls if the route has no legs.

    `offset` is the distance in metres to the left of the leg, and `overshoot` the distance past
    either end. `drivable` is whether the speed implied by the previous fix is plausible, and is
    null if there is no recent previous fix.
    """
    valid_positions = filter_valid_positions(positions.filter(HAS_RUN_KEY))
    run_fixes = latest(
        valid_positions, [*RUN_KEY, "second"], ["oid"], ["route_id", "lat", "lon"]
    )
    drivable = (
        f"{STEP_METRES} <= {MAX_SPEED_MPS} * (second - previous.second) AS drivable"
    )
    steps = with_previous(
        run_fixes, RUN_KEY, "second", MAX_STEP_SECONDS, ["lat", "lon"]
    )
    legs_by_route = aggregate_by(
        legs, ["route_id"], legs="collect_list(struct(* EXCEPT (route_id)))"
    )

    x = "(lon - leg.lon) * leg.scale"
    y = f"(lat - leg.lat) * {_METRES_PER_DEGREE}"
    distance_along = f"({x} * leg.east + {y} * leg.north)"
    offset = f"({y} * leg.east - {x} * leg.north)"
    overshoot = f"greatest(abs({distance_along} - leg.metres / 2) - leg.metres / 2, 0)"
    squared_distances = (
        f"transform(legs, leg -> pow({offset}, 2) + pow({overshoot}, 2))"
    )
    nearest_leg = "element_at(legs, int(array_position(squares, array_min(squares))))"
    slice_index = f"int({distance_along} / leg.metres * leg.n_slices)"
    return (
        steps.selectExpr(*run_fixes.columns, drivable)
        .join(legs_by_route, "route_id", "left")
        .selectExpr("*", f"{squared_distances} AS squares")
        .selectExpr("* EXCEPT (legs, squares)", f"{nearest_leg} AS leg")
        .selectExpr(
            "* EXCEPT (leg)",
            "leg.stop_sequence",
            f"least(greatest({slice_index}, 0), leg.n_slices - 1) AS slice",
            f"{offset} AS offset",
            f"{overshoot} AS overshoot",
        )
    )


def infer_shapes(matched_fixes: DataFrame, legs: DataFrame) -> DataFrame:
    """Infer one shape point per slice; `stop_sequence` and `slice` give the order along the route.

    `n_runs` counts the runs observed near a slice. If there are none, the point is interpolated
    between the nearest estimated slices or stops on either side. `is_confirmed` is true if several
    runs were observed and they are not evenly split between different paths.
    """

    def build_anchor_expr(function: str, frame_bounds: str, stop_position: str) -> str:
        estimate = "IF(offset IS NULL, NULL, struct(double(slice) AS at, offset))"
        window = f"PARTITION BY route_id, stop_sequence ORDER BY slice ROWS BETWEEN {frame_bounds}"
        stop_anchor = f"struct({stop_position} AS at, 0D AS offset)"
        return f"coalesce({function}({estimate}, true) OVER ({window}), {stop_anchor})"

    distance_along = "(slice + 0.5D) / n_slices * metres"
    interpolated_offset = (
        "a.offset + (b.offset - a.offset) * (slice - a.at) / (b.at - a.at)"
    )
    return (
        legs.selectExpr("*", "explode(sequence(0, n_slices - 1)) AS slice")
        .join(_estimate_slice_offsets(matched_fixes), _SLICE_KEYS, "left")
        .selectExpr(
            "*",
            f"{build_anchor_expr('last', 'UNBOUNDED PRECEDING AND 1 PRECEDING', '-0.5D')} AS a",
            f"{build_anchor_expr('first', '1 FOLLOWING AND UNBOUNDED FOLLOWING', 'n_slices - 0.5D')} AS b",
        )
        .selectExpr("*", f"coalesce(offset, {interpolated_offset}) AS offset_metres")
        .selectExpr(
            *_SLICE_KEYS,
            f"lat + ({distance_along} * north + offset_metres * east) / {_METRES_PER_DEGREE} AS latitude",
            f"lon + ({distance_along} * east - offset_metres * north) / scale AS longitude",
            "offset_metres",
            "coalesce(n_runs, 0) AS n_runs",
            "coalesce(is_confirmed, false) AS is_confirmed",
        )
    )


def _estimate_slice_offsets(matched_fixes: DataFrame) -> DataFrame:
    """Estimate the `offset` of each slice that has observations in or near it.

    Each run contributes one sample per slice, regardless of dwell time. The neighbourhood median
    counts as two samples, so it outweighs a single run but has little effect when there are many.
    """
    valid_fixes = matched_fixes.filter("overshoot = 0 AND drivable IS NOT FALSE")
    run_offsets = aggregate_by(
        valid_fixes, [*_SLICE_KEYS, *RUN_KEY], offset="avg(offset)"
    )
    nearby_offsets = aggregate_by(
        run_offsets.selectExpr(
            "*",
            f"explode(sequence(-{_SMOOTHING_RADIUS}, {_SMOOTHING_RADIUS})) AS shift",
        ),
        [*_SLICE_KEYS[:-1], "slice + shift AS slice", *RUN_KEY],
        offset="min_by(offset, struct(abs(shift), shift))",
    )
    # For an even number of samples, these percentiles give the lower and upper median.
    median_bounds = "percentile_approx(offset, array(0.5, 0.5001))"
    smoothed_offsets = aggregate_by(
        nearby_offsets, _SLICE_KEYS, n_runs="count(*)", middle=median_bounds
    ).selectExpr(
        *_SLICE_KEYS,
        "n_runs",
        f"n_runs > 1 AND middle[1] - middle[0] <= {TOLERANCE_METRES} AS is_confirmed",
        "explode(array_repeat(middle[int(abs(middle[1]) < abs(middle[0]))], 2)) AS offset",
    )
    return summarize_for_join(
        union_all([run_offsets, smoothed_offsets]),
        _SLICE_KEYS,
        offset="percentile_approx(offset, 0.5)",
        n_runs="max(n_runs)",
        is_confirmed="max(is_confirmed)",
    )


def detect_route_deviations(
    matched_fixes: DataFrame, shapes: DataFrame, tolerance: int = TOLERANCE_METRES
) -> DataFrame:
    """Measure the deviation from the inferred shape per run and route, and flag `left_route`.

    A single fix more than `tolerance` metres off is treated as GPS noise. A run is flagged only if
    two consecutive fixes exceed the tolerance and the speed between them is plausible. Fixes are
    evaluated only where the shape is confirmed; `left_route` is null for a run with no such fixes.
    """
    deviations = matched_fixes.join(
        shapes.filter("is_confirmed"), _SLICE_KEYS, "left"
    ).selectExpr(
        *RUN_KEY,
        "route_id",
        "second",
        "drivable",
        "hypot(offset - offset_metres, overshoot) AS off",
    )
    is_off_route = f"off > {tolerance} AND previous.off > {tolerance} AND drivable"
    return aggregate_by(
        with_previous(deviations, RUN_KEY, "second", MAX_STEP_SECONDS, ["off"]),
        [*RUN_KEY, "route_id"],
        n_fixes="count(*)",
        n_judged="count(off)",
        n_off_path=f"count_if(off > {tolerance})",
        mean_metres_off=f"avg(off) FILTER (WHERE off <= {tolerance})",
        max_metres_off="max(off)",
        left_route=f"IF(count(off) > 0, count_if({is_off_route}) > 0, NULL)",
    )

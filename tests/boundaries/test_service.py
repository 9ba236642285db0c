"""Boundary tests for the delay, regularity and travel time reports."""

from itertools import pairwise

from tests.boundaries.rows import (
    T,
    make_loads,
    make_route_stops,
    stop,
    update,
    make_trip_update_tables,
)
from tests.builders import after_noon


def make_segment_update(
    from_stop: str, to_stop: str, travel_seconds: int, at: int = 0
) -> dict:
    return update(
        f"{from_stop}{to_stop}{travel_seconds}",
        stop(1, from_stop, at),
        stop(5, to_stop, at + travel_seconds),
    )


def test_route_delay_ranking(report):
    route_delays = [
        ("A", [30, -20]),
        ("a", [10]),
        (None, [-5, None]),
        ("", [-1]),
        ("B", []),
    ]
    tables = make_trip_update_tables(
        *(
            update(
                "T",
                *(stop(1, arrival_delay=delay) for delay in delays),
                route_id=route_id,
            )
            for route_id, delays in route_delays
        )
    )
    actual = report("route_delay_ranking", "*", **tables)
    assert actual == [
        ("", 2, 3, -6, 0, 3),
        ("A", 1, 2, 10, 30, 1),
        ("a", 1, 1, 10, 10, 1),
    ]


def test_route_punctuality_rollup(report):
    delays = [-61, -60, 300, 301, 999]
    stops = [
        stop(i + 1, at=3598 + i, arrival_delay=delay) for i, delay in enumerate(delays)
    ]
    tables = make_trip_update_tables(update("A", *stops, stop(5, at=4000)))
    assert report("route_punctuality_rollup", "*", **tables) == [
        ("all", None, None, 4, 1, 1, 0.5, 120.0),
        ("route", "R1", None, 4, 1, 1, 0.5, 120.0),
        ("route_hour", "R1", 12, 2, 1, 0, 0.5, -60.5),
        ("route_hour", "R1", 13, 2, 0, 1, 0.5, 300.5),
    ]


def test_stop_headways(report):
    arrivals = [
        (1, 0),
        (1, 0),
        (1, 119),
        (1, 239),
        (1, 3839),
        (1, 7440),
        (2, 5),
        (2, 5),
        (3, 0),
    ]
    tables = make_trip_update_tables(
        *(
            update(f"T{i}", stop(sequence, at=at))
            for i, (sequence, at) in enumerate(arrivals)
        )
    )
    assert report("stop_headways", "*", **tables) == [
        (1, "R1", 1, 4, 3839 / 4, 3600, 2, (119**2 + 120**2 + 3600**2) / (2 * 3839)),
        (1, "R1", 2, 1, 0.0, 0, 1, None),
    ]


def test_prediction_accuracy(report):
    predictions = [(-1800, 0), (-1799, -61), (-300, 60), (-300, 60), (-300, -90)]
    predictions += [(-299, 0), (-90, 7), (-90, 0)]
    tables = make_trip_update_tables(
        *(
            update("seen", stop(1, at=at), feed_time=after_noon(feed_offset))
            for feed_offset, at in predictions
        ),
        *(
            update("unseen", stop(1, at=0), feed_time=after_noon(feed_offset))
            for feed_offset in (-200, -91)
        ),
    )
    assert report("prediction_accuracy", "*", **tables) == [
        (1, 0, 1, 0.0, 0.0, 1.0),
        (1, 5, 3, 10.0, 70.0, 2 / 3),
        (1, 25, 1, -61.0, 61.0, 0.0),
    ]


def test_segment_travel_times(report):
    tables = make_trip_update_tables(
        *(
            make_segment_update("A", "B", seconds)
            for seconds in (*range(10), 3600, 3601)
        ),
        make_segment_update("", "B", 5),
    )
    assert report("segment_travel_times", "*", **tables) == [
        ("A", "B", 10, 364.5, 5, 9)
    ]


def test_vehicle_knock_on_delay(report):
    def make_vehicle_trip(trip_id: str, start: int) -> dict:
        stops = stop(1, at=start, arrival_delay=start), stop(
            2, at=start + 10, arrival_delay=-start
        )
        return update(trip_id, *stops, vehicle_id="V1")

    tables = make_trip_update_tables(
        make_vehicle_trip("A", 1),
        make_vehicle_trip("B", 11),
        make_vehicle_trip("C", 3621),
        make_vehicle_trip("D", 7232),
        make_vehicle_trip("E", 7241),
    )
    columns = (
        "trip_id previous_trip_id turnaround_seconds previous_end_delay start_delay"
    )
    actual = report("vehicle_knock_on_delay", columns, **tables)
    assert actual == [("B", "A", 0, -1, 11), ("C", "B", 3600, -11, 3621)]


def test_fastest_times_from_hub_on_long_path_with_tied_costs(report):
    stop_ids = [f"S{i:02}" for i in range(21)]
    segments = [
        make_segment_update(from_stop, to_stop, 10)
        for from_stop, to_stop in pairwise(stop_ids)
    ]
    segments += [
        make_segment_update("S00", "S03", 30),
        make_segment_update("S00", "S20", 201),
        make_segment_update("S05", "S00", 1),
    ]
    tables = make_trip_update_tables(
        *segments, make_segment_update("unreached", "S01", 1)
    )
    actual = report(
        "fastest_times_from_hub",
        "*",
        route_stops=make_route_stops("S07", "S00"),
        **tables,
    )
    assert actual == [
        (stop_id, 10 * i, i if i < 3 else i - 2) for i, stop_id in enumerate(stop_ids)
    ]


def test_hourly_reach_from_hub(report):
    tables = make_trip_update_tables(
        make_segment_update("A", "just missed", 10, at=59),
        make_segment_update("A", "B", 40, at=60),
        make_segment_update("B", "missed change", 10, at=159),
        make_segment_update("B", "C", 7040, at=160),
        make_segment_update("B", "too far", 7041, at=160),
    )
    tables |= {"feed_loads": make_loads(1), "route_stops": make_route_stops("A", "B")}
    actual = report("hourly_reach_from_hub", "stop_id travel_seconds", **tables)
    assert actual == [("A", 0), ("B", 100), ("C", 7200)]


def test_missed_connections(report):
    def make_arrival(
        route_id: str, scheduled_offset: int, delay: int | None = 0, **fields
    ) -> dict:
        arrival = stop(
            1, "S", scheduled_offset + (delay or 0), arrival_delay=delay, **fields
        )
        return update(
            f"{route_id}{scheduled_offset}{delay}", arrival, route_id=route_id
        )

    tables = make_trip_update_tables(
        make_arrival("feeder", 0, 100),
        *(
            make_arrival("too soon", 119),
            make_arrival("too late", 901),
            make_arrival("no delay", 500, None),
        ),
        *(
            make_arrival("soonest", 120),
            make_arrival("soonest", 300),
            make_arrival("latest", 900),
        ),
        *(
            make_arrival("caught", 160),
            make_arrival("missed", 159),
            make_arrival("waits", 130, departure_time=T + 160),
        ),
        *(make_arrival("tie", 200, -50), make_arrival("tie", 200, 50)),
    )
    actual = report(
        "missed_connections", "from_route_id to_route_id n_missed", **tables
    )
    assert {
        to_route: n_missed
        for from_route, to_route, n_missed in actual
        if from_route == "feeder"
    } == {
        **dict.fromkeys(["soonest", "missed", "tie"], 1),
        **dict.fromkeys(["latest", "caught", "waits"], 0),
    }

"""Boundary tests for the trip and stop reports."""

from tests.boundaries.rows import (
    T,
    make_loads,
    make_route_stops,
    stop,
    update,
    make_trip_update_tables,
)
from tests.builders import after_noon, messages


def test_trip_stops(report):
    tables = make_trip_update_tables(update("A", stop(0, ""), stop(None)), update("A"))
    actual = report("trip_stops", "trip_oid stop_oid stop_sequence stop_id", **tables)
    assert actual == [(1, 1, 0, ""), (1, 2, None, None), (2, None, None, None)]


def test_trip_stop_lists(report):
    tables = make_trip_update_tables(
        update("A", stop(3), stop(None), stop(1), stop(1)), update("B")
    )
    actual = report("trip_stop_lists", "oid n_stops stop_list.stop_sequence", **tables)
    assert actual == [(1, 4, [3, None, 1, 1]), (2, 0, [])]


def test_stop_updates_keep_absent(report):
    stops = [
        {"arrival": {"delay": 0}, "schedule_relationship": 1},
        {"schedule_relationship": 9},
    ]
    entity = {
        "trip_update": {"trip": {"schedule_relationship": 2}, "stop_time_update": stops}
    }
    columns = "entity_pos stop_pos arrival_delay trip_relationship stop_relationship"
    rows = messages(1, trip=[{}, entity]) * 2
    assert report("stop_updates_keep_absent", columns, feed_messages=rows) == [
        (1, 0, 0, "UNSCHEDULED", "SKIPPED"),
        (1, 1, None, "UNSCHEDULED", "SCHEDULED"),
    ]


def test_snapshot_trip_changes(report):
    states = [(1, None), (2, "V9"), (2, ""), (3, "V1"), (5, "V1")]
    tables = make_trip_update_tables(
        *(
            update("A", load_id=load_id, vehicle_id=vehicle_id)
            for load_id, vehicle_id in states
        )
    )
    columns = "load_id change_type vehicle_id"
    assert report(
        "snapshot_trip_changes", columns, feed_loads=make_loads(1, 2, 3, 4, 5), **tables
    ) == [
        (1, "added", ""),
        (3, "changed", "V1"),
        (4, "removed", "V1"),
        (5, "added", "V1"),
    ]


def test_current_departure_board(report):
    def make_departure(trip_id: str | None, offset: int, **fields) -> dict:
        return (
            update(trip_id, stop(1, "S", departure_time=T + offset), load_id=2) | fields
        )

    tables = make_trip_update_tables(
        make_departure("old load", 1, load_id=1),
        make_departure("cancelled", 1, schedule_relationship="DELETED"),
        make_departure("gone", -1),
        make_departure("z", 5),
        make_departure("a", 5, schedule_relationship=None),
        make_departure(None, 0),
        make_departure(None, 0),
        make_departure("fourth", 6),
    )
    tables["feed_loads"] = make_loads(1, 2)
    actual = report("current_departure_board", "board_rank trip_id", **tables)
    assert actual == [(1, None), (2, "z"), (3, "a")]


def test_stop_reference_fill(report):
    stops = (
        stop(2, ""),
        stop(0, "B"),
        stop(None, "A"),
        stop(9),
        stop(0, ""),
        stop(1, "B"),
    )
    tables = make_trip_update_tables(
        update("T1", *stops), update("T2", stop(1), route_id=None)
    )
    assert report(
        "stop_reference_fill",
        "*",
        route_stops=make_route_stops("A", "B", "A"),
        **tables
    ) == [
        (1, "filled", 2, "B"),
        (2, "filled", 2, "B"),
        (3, "ambiguous", None, "A"),
        (4, "unknown", 9, None),
        (7, "unknown", 1, None),
    ]


def test_timetable_alignment(report):
    stops = stop(2, at=999), stop(2, at=130), stop(3), stop(4, at=295), stop(9, at=900)
    tables = make_trip_update_tables(
        update("A", *stops, trip_start_date="20250309", trip_start_time="36:00:00"),
        update("B", *stops, trip_start_time="11:60:00"),
        update("C", *stops, trip_start_time="12:00:00", schedule_relationship="ADDED"),
    )
    assert report(
        "timetable_alignment", "*", route_stops=make_route_stops(*"ABCDE"), **tables
    ) == [
        (1, 2, "B", T + 100, 30, T + 130, True),
        (1, 3, "C", T + 200, 30, T + 230, False),
        (1, 4, "D", T + 300, -5, T + 295, True),
        (1, 5, "E", T + 400, -5, T + 395, False),
    ]


def test_trip_cancellations_daily(report):
    tables = make_trip_update_tables(
        update("midway", schedule_relationship="CANCELED", feed_time=after_noon(1)),
        update("midway"),
        update("outright", schedule_relationship="DELETED"),
        update("restored", schedule_relationship="CANCELED"),
        update("restored"),
        update("extra", schedule_relationship="ADDED"),
        update("", schedule_relationship="ADDED"),
    )
    actual = report("trip_cancellations_daily", "*", **tables)
    assert actual == [(1, "20250310", "R1", 4, 2, 1, 1, 0.5)]

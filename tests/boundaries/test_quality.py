"""Boundary tests for the feed quality reports."""

from datetime import date, datetime

from tests.boundaries.rows import (
    T,
    make_position_row,
    make_position_tables,
    make_alert_row,
    make_alert_tables,
    make_loads,
    stop,
    update,
    make_trip_update_tables,
)
from tests.builders import after_noon, make_alert_entity, make_vehicle_entity

MAX_EPOCH_SECONDS = 253402300799


def make_snapshot(load_id: int, *entities: dict, **fields) -> dict:
    defaults = {
        "source_id": 1,
        "feed": "trip",
        "fetched_at": after_noon(0.9),
        "header_time": T,
    }
    return defaults | {"load_id": load_id, "entity": list(entities)} | fields


def log(load_id: int, text: str | None = None, source_id: int = 1) -> dict:
    return {"load_id": load_id, "source_id": source_id, "log_text": text}


def test_feed_entities(report):
    entities = [
        {"id": " -007 ", "vehicle": {}, "alert": {}},
        {"id": "2147483647"},
        {},
        {},
    ]
    entities += [{"id": "2147483648", "alert": {}}] * 2
    rows = [make_snapshot(1, *entities, header_time=MAX_EPOCH_SECONDS)] * 2
    rows += [
        make_snapshot(load_id, {"id": "1.5"}, header_time=time)
        for load_id, time in ((2, -1), (3, None))
    ]
    max_timestamp = datetime(9999, 12, 31, 23, 59, 59)
    columns = "load_id entity_pos id_entity id_repeated kind feed_time"
    assert report("feed_entities", columns, feed_messages=rows) == [
        (1, 0, -7, False, "vehicle", max_timestamp),
        (1, 1, 2147483647, False, "none", max_timestamp),
        (1, 2, None, False, "none", max_timestamp),
        (1, 3, None, False, "none", max_timestamp),
        (1, 4, None, True, "alert", max_timestamp),
        (1, 5, None, True, "alert", max_timestamp),
        (2, 0, None, False, "none", None),
        (3, 0, None, False, "none", datetime(1970, 1, 1)),
    ]


def test_feed_version_check(report):
    versions = ["1.0", "1.0 ", None, "", "1.0"]
    rows = [
        make_snapshot(i, *[{}] * i, feed_version=version)
        for i, version in enumerate(versions)
    ]
    columns = (
        "feed_version unexpected n_snapshots n_entities first_load_id last_load_id"
    )
    assert report("feed_version_check", columns, feed_messages=rows * 2) == [
        ("", True, 2, 5, 2, 3),
        ("1.0", False, 2, 4, 0, 4),
        ("1.0 ", True, 1, 1, 1, 1),
    ]


def test_feed_freshness(report):
    header_times = [
        T - 90,
        0,
        T - 90,
        T + 10,
        T - 91,
        T - 9,
        MAX_EPOCH_SECONDS + 1,
        None,
    ]
    rows = [make_snapshot(i, header_time=time) for i, time in enumerate(header_times)]
    columns = "n_snapshots n_untimed n_unchanged n_late n_stale mean_age max_age"
    assert report("feed_freshness", columns, feed_messages=rows * 2) == [
        (8, 3, 1, 2, 1, 54.0, 91)
    ]


def test_field_presence_profile(report):
    selectors = [{"route_type": 0}, {"route_type": 3}, {}]
    rows = [
        make_snapshot(
            1,
            {"trip_update": {"trip": {"trip_id": "", "route_id": " "}}},
            make_vehicle_entity(),
        ),
        make_snapshot(1, make_vehicle_entity(latitude=0.0), feed="vehicle"),
        make_snapshot(1, make_alert_entity(informed_entity=selectors), feed="alert"),
    ]
    columns = "field_name n_records n_absent n_default"
    assert report("field_presence_profile", columns, feed_messages=rows * 2) == [
        ("bearing", 1, 1, 0),
        ("latitude", 1, 0, 1),
        ("route_id", 2, 1, 0),
        ("route_type", 3, 1, 1),
        ("speed", 1, 1, 0),
        ("start_date", 2, 2, 0),
        ("trip_id", 2, 1, 1),
    ]


def test_polling_gaps(report):
    load_offsets = {10: 0, 20: 90.9, 30: 181.1}
    loads = [
        row | {"loaded_at": after_noon(load_offsets[row["load_id"]])}
        for row in make_loads(*load_offsets)
    ]
    logs = [*map(log, (20, 21, 21, 29, 30)), log(25, source_id=2)]
    actual = report("polling_gaps", "*", feed_loads=loads, run_logs=logs)
    assert actual == [(20, 1, 30, after_noon(90.9), after_noon(181.1), 91, 2)]


def test_run_log_parse(report):
    text = (
        "preamble\n29/02/2024 23:59:59 - ERROR: a:b \n01/03/2024 00:00:00 - info:c\n"
        "29/02/2025 00:00:00 - X:\n\n"
    )
    logs = [log(1, text), log(1, text), log(2, ""), log(3)]
    assert report(
        "run_log_parse", "record_pos logged_at log_level message", run_logs=logs
    ) == [
        (
            0,
            datetime(2024, 2, 29, 23, 59, 59),
            "ERROR",
            " a:b \n01/03/2024 00:00:00 - info:c",
        ),
        (1, None, "X", "\n"),
    ]


def test_run_log_reconcile(report):
    lines = "01 trip updates", "5 trip updates", "2 alerts", "0 vehicles"
    logs = [log(1, "\n".join(f"INFO:Adding {line}" for line in lines))] * 2 + [log(3)]
    tables = {
        "run_logs": logs,
        "feed_loads": make_loads(1, 2),
        **make_trip_update_tables(update("T1")),
    }
    assert report("run_log_reconcile", "*", **tables) == [
        (1, "alert", 2, 0, "mismatch"),
        (1, "trip", 1, 1, "match"),
        (1, "vehicle", None, 0, "no_count"),
        *((2, feed, None, 0, "no_log") for feed in ("alert", "trip", "vehicle")),
        *((3, feed, None, 0, "not_committed") for feed in ("alert", "trip", "vehicle")),
    ]


def test_stop_time_consistency(report):
    stops = [
        stop(2, at=10, departure_time=T + 10, arrival_delay=10800),
        stop(0, "", arrival_time=0),
        stop(2, at=10, departure_delay=-10801),
        stop(None, "A", at=9, departure_time=T + 8),
    ]
    tables = make_trip_update_tables(update("T1", *stops), update("T1", stop(1, at=0)))
    assert report("stop_time_consistency", "oid rule", **tables) == [
        (2, "no_stop"),
        (3, "sequence_order"),
        (3, "wild_delay"),
        (4, "leaves_before_arrival"),
        (4, "time_order"),
    ]


def test_timetable_reference_check(report):
    tables = make_trip_update_tables(
        *(
            update("T1", stop(1, ""), route_id=route_id)
            for route_id in ("R1", " r1 ", " r1 ", None)
        )
    )
    tables |= make_alert_tables(make_alert_row(1, {"stop_id": "é"}))
    timetable = {
        "routes": [{"route_id": "r1"}, {"route_id": "R1"}],
        "stops": [{"stop_id": "É"}],
    }
    assert report("timetable_reference_check", "*", **tables, **timetable) == [
        ("entity_selectors", "stop_id", "é", 1, None),
        ("trip_updates", "route_id", " r1 ", 2, "R1"),
    ]


def test_trip_vehicle_coverage(report):
    loads = make_loads(1, 2) + [make_loads(3)[0] | {"loaded_at": datetime(2025, 3, 11)}]
    tables = make_trip_update_tables(update("A"), update("A"), update("B"), update(""))
    tables |= make_position_tables(
        make_position_row(trip_id="A"),
        make_position_row(trip_id="b"),
        make_position_row(trip_id="B", load_id=2),
    )
    assert report("trip_vehicle_coverage", "*", feed_loads=loads, **tables) == [
        (1, date(2025, 3, 10), 2, 1, 1, 2),
        (1, date(2025, 3, 11), 1, 0, 0, 0),
    ]

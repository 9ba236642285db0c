"""Boundary tests for the alert reports."""

from tests.boundaries.rows import (
    T,
    make_alert_row,
    make_alert_tables,
    make_loads,
    stop,
    update,
    make_trip_update_tables,
)
from tests.builders import make_alert_entity, messages

R1, R2 = {"route_id": "R1"}, {"route_id": "R2"}


def test_alert_selectors(report):
    tables = make_alert_tables(
        make_alert_row(7, R1, R1, {"route_id": "r1", "stop_id": "S"}), make_alert_row(8)
    )
    tables["routes"] = [R1 | {"route_name": "One"}]
    tables["stops"] = [{"stop_id": "S", "stop_name": "Dock"}]
    assert report(
        "alert_selectors", "alert_oid selector_oid route_name stop_name", **tables
    ) == [
        (1, 1, "One", None),
        (1, 2, "One", None),
        (1, 3, None, "Dock"),
        (2, None, None, None),
    ]


def test_alert_translations(report):
    def make_translated_alert(*translations: tuple) -> dict:
        return make_alert_entity(
            header_text={
                "translation": [
                    {"language": lang, "text": text} for lang, text in translations
                ]
            }
        )

    entities = [
        make_translated_alert(("de", " lone ")),
        make_translated_alert(
            ("IT", "a"), (None, "b"), ("", "c"), ("en", None), ("en", "d")
        ),
        make_translated_alert(),
    ]
    columns = "entity_pos lang header_text header_or_untagged"
    assert report(
        "alert_translations", columns, feed_messages=messages(1, alert=entities) * 2
    ) == [
        (0, "en", " lone ", " lone "),
        (0, "it", " lone ", " lone "),
        (1, "en", "", ""),
        (1, "it", None, "c"),
        (2, "en", None, None),
        (2, "it", None, None),
    ]


def test_alert_active_periods(report):
    periods = [{"start": T}, {"end": T}, {"start": T + 1}, {"end": T + 1}]
    rows = messages(
        1,
        alert=[
            make_alert_entity(active_period=[]),
            make_alert_entity(active_period=periods, cause=99),
        ],
    )
    columns = "entity_pos period_pos cause active_start active_end in_force"
    assert report("alert_active_periods", columns, feed_messages=rows * 2) == [
        (1, 0, "UNKNOWN_CAUSE", T, 0, True),
        (1, 1, "UNKNOWN_CAUSE", 0, T, False),
        (1, 2, "UNKNOWN_CAUSE", T + 1, 0, False),
        (1, 3, "UNKNOWN_CAUSE", 0, T + 1, True),
    ]


def test_alert_version_history(report):
    tables = make_alert_tables(
        make_alert_row(7, load_id=1, period=(None, None)),
        make_alert_row(7, load_id=2, url="overruled"),
        make_alert_row(7, load_id=2),
        make_alert_row(7, load_id=3, url=""),
        make_alert_row(7, load_id=5, url=""),
        make_alert_row(None, load_id=4),
    )
    columns = "version_no first_load_id last_load_id n_loads closed_load_id"
    actual = report(
        "alert_version_history", columns, feed_loads=make_loads(1, 2, 3, 4, 5), **tables
    )
    assert actual == [(1, 1, 2, 2, 3), (2, 3, 3, 1, 4), (3, 5, 5, 1, None)]


def test_current_active_alerts(report):
    selectors = R2, R2 | {"trip_route_id": "R1"}, {"stop_id": ""}
    tables = make_alert_tables(
        make_alert_row(1, load_id=1),
        make_alert_row(2, *selectors, load_id=2, period=(T, T + 1)),
        make_alert_row(3, load_id=2, period=(0, T)),
        make_alert_row(4, load_id=2, period=(T + 1, None)),
        make_alert_row(5, load_id=2, period=(None, None)),
    )
    columns = "id_entity route_ids stop_ids"
    actual = report(
        "current_active_alerts", columns, feed_loads=make_loads(1, 2), **tables
    )
    assert actual == [(2, ["R1", "R2"], []), (5, [], [])]


def test_alert_affected_runs(report):
    tables = make_alert_tables(
        make_alert_row(1, {"route_type": 0, "route_id": ""}),
        make_alert_row(2, R1 | {"stop_id": "S"}, R1 | {"trip_id": "A"}),
        make_alert_row(3, {"route_type": 3, "agency_id": "city"}),
        make_alert_row(4, R1 | {"trip_route_id": "R2"}),
        make_alert_row(5, R1, period=(0, T)),
        make_alert_row(6, R1, load_id=2),
    )
    tables |= make_trip_update_tables(
        update("A", stop(1, "S")), update("B"), update("C", stop(1, "S"), **R2)
    )
    tables["routes"] = [R1 | {"route_type": 3, "agency_id": "city"}]
    actual = report("alert_affected_runs", "id_entity trip_id n_loads", **tables)
    assert actual == [(2, "A", 1), (3, "A", 1), (3, "B", 1)]


def test_alert_delay_impact(report):
    stops = [
        stop(i + 1, at=offset, arrival_delay=10**i)
        for i, offset in enumerate((-1, 0, 9, 10))
    ]
    tables = make_trip_update_tables(
        update("A", *stops, stop(5, at=5)), update("B", *stops, source_id=2)
    )
    tables |= make_alert_tables(
        make_alert_row(1, R1, R1, period=(T, T + 10)),
        make_alert_row(2, R1),
        make_alert_row(3, R2, load_id=2),
        make_alert_row(3, R1),
    )
    columns = "id_entity n_inside n_outside delay_inside delay_outside"
    actual = report("alert_delay_impact", columns, **tables)
    assert actual == [(1, 2, 2, 55.0, 500.5), (2, 4, 0, 277.75, None)]


def test_route_disruption_spans(report):
    periods = [
        (10, 50),
        (20, 30),
        (50, 60),
        (61, 70),
        (70, 70),
        (0, 99),
        (T - 1, 0),
        (T, None),
    ]
    tables = make_alert_tables(
        *(
            make_alert_row(i, R1, R1, period=period, effect="DETOUR")
            for i, period in enumerate(periods)
        ),
        make_alert_row(99, R1, period=(60, 61), effect="STOP_MOVED"),
    )
    actual = report("route_disruption_spans", "span_start span_end n_alerts", **tables)
    assert actual == [(10, 60, 3), (61, 70, 1), (T - 1, T, 1)]


def test_disruption_clusters(report):
    tables = make_alert_tables(
        make_alert_row(1, R1, period=(10, 20)),
        make_alert_row(2, {"stop_id": "S"}, period=(29, 40)),
        make_alert_row(3, R1, {"stop_id": "S"}, period=(19, 30)),
        make_alert_row(4, R1, period=(30, 50)),
        make_alert_row(5, R1, period=(10, 0)),
        make_alert_row(6, {"stop_id": "R1"}, period=(10, 20)),
    )
    actual = report(
        "disruption_clusters", "id_entity cluster_id cluster_size", **tables
    )
    assert actual == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1), (6, 6, 1)]

"""Row builders for the stored tables. Each table's `oid` is assigned in input order, from 1."""

import math

from tests.builders import NOON, after_noon, to_epoch_seconds

# Noon in epoch seconds.
T = to_epoch_seconds(NOON)

_SNAPSHOT_DEFAULTS = {"source_id": 1, "load_id": 1, "feed_time": NOON}
_RUN_DEFAULTS = {"trip_start_date": "20250310", "route_id": "R1"}


def metres_to_degrees(metres: float) -> float:
    """Convert a distance along a meridian to degrees of latitude."""
    return math.degrees(metres / 6_371_000)


def make_loads(*load_ids: int) -> list[dict]:
    return [
        {"load_id": load_id, "source_id": 1, "loaded_at": NOON} for load_id in load_ids
    ]


def update(trip_id: str | None, *stops: dict, **fields) -> dict:
    defaults = (
        _SNAPSHOT_DEFAULTS | _RUN_DEFAULTS | {"schedule_relationship": "SCHEDULED"}
    )
    return defaults | {"trip_id": trip_id, "children": stops} | fields


def stop(
    sequence: int | None, stop_id: str | None = None, at: int | None = None, **fields
) -> dict:
    """Build a stop time update row with an arrival time `at` seconds after noon."""
    arrival_time = None if at is None else T + at
    return {
        "stop_sequence": sequence,
        "stop_id": stop_id,
        "arrival_time": arrival_time,
    } | fields


def make_alert_row(
    id_entity: int | None, *selectors: dict, period: tuple = (0, 0), **fields
) -> dict:
    bounds = dict(zip(("active_start", "active_end"), period))
    return (
        _SNAPSHOT_DEFAULTS
        | bounds
        | {"id_entity": id_entity, "children": selectors}
        | fields
    )


def make_position_row(
    at: float = 0, north: float = 0, vehicle_id: str | None = "V1", **fields
) -> dict:
    """Build a vehicle position row `at` seconds after noon, `north` metres north of the equator."""
    coordinates = {
        "position_latitude": metres_to_degrees(north),
        "position_longitude": 8.0,
    }
    return (
        _SNAPSHOT_DEFAULTS
        | _RUN_DEFAULTS
        | coordinates
        | {"feed_time": after_noon(at), "vehicle_id": vehicle_id}
        | fields
    )


def make_trip_update_tables(*trip_updates: dict) -> dict[str, list[dict]]:
    return dict(
        zip(
            ("trip_updates", "stop_time_updates"),
            _build_parent_child_rows(trip_updates, "trip_update_id"),
        )
    )


def make_alert_tables(*alerts: dict) -> dict[str, list[dict]]:
    return dict(
        zip(
            ("alerts", "entity_selectors"), _build_parent_child_rows(alerts, "alert_id")
        )
    )


def make_position_tables(*rows: dict) -> dict[str, list[dict]]:
    return {"vehicle_positions": _assign_oids(rows)}


def make_route_stops(*stop_ids: str) -> list[dict]:
    """Build `route_stops` rows for route R1, with stops 100 seconds apart."""
    return [
        {
            "route_id": "R1",
            "stop_sequence": i + 1,
            "stop_id": stop_id,
            "offset_seconds": 100 * i,
        }
        for i, stop_id in enumerate(stop_ids)
    ]


def _assign_oids(rows) -> list[dict]:
    return [row | {"oid": oid} for oid, row in enumerate(rows, 1)]


def _build_parent_child_rows(
    parents, foreign_key: str
) -> tuple[list[dict], list[dict]]:
    parents = _assign_oids(parents)
    return parents, _assign_oids(
        child | {foreign_key: parent["oid"]}
        for parent in parents
        for child in parent["children"]
    )

"""Pure-Python reference implementation of the loading rules, applied one file at a time."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from functools import cache

from tests import wire
from tests.compare import query_duckdb
from tramyard.feeds import CAUSE, EFFECT, FEEDS, TRIP_RELATIONSHIP
from tramyard.schemas import FEED_TABLES

TABLE_NAMES = [table.name for table in FEED_TABLES]
MAX_EPOCH_SECONDS = 253402300799

_COLUMNS_BY_NAME = {
    column.name: column for table in FEED_TABLES for column in table.columns
}


@dataclass
class Load:
    """A load's decoded messages by feed, rows by table, and rejection reasons."""

    load_id: int
    source_id: int
    files: dict[str, dict]
    messages: dict[str, dict] = field(default_factory=dict)
    rows: dict[str, list[dict]] = field(
        default_factory=lambda: {name: [] for name in TABLE_NAMES}
    )
    reasons: set[str] = field(default_factory=set)

    def sizes(self) -> dict[str, int]:
        return {f"n_{table}": len(rows) for table, rows in self.rows.items()}

    def status(self, feed: str) -> str:
        errors = [
            name
            for name in ("missing", "undecodable")
            if f"{feed}:{name}" in self.reasons
        ]
        return errors[0] if errors else "decoded"


@cache
def loads_in(folder: str) -> list[Load]:
    """Decode and validate every load in the folder's `feed_files` table, ordered by load ID."""
    files_by_load = defaultdict(dict)
    for row in query_duckdb(folder, "FROM feed_files ORDER BY load_id"):
        files_by_load[row["load_id"], row["source_id"]][row["feed"]] = row
    loads = [Load(*key, files_by_feed) for key, files_by_feed in files_by_load.items()]
    for load in loads:
        for feed in FEEDS:
            load.reasons.update(
                f"{feed}:{violation}" for violation in _read_feed(load, feed)
            )
    return loads


def read_valid_loads(folder: str) -> list[Load]:
    return [load for load in loads_in(folder) if not load.reasons]


def header_time(message: dict) -> datetime | None:
    seconds = _get_nested(message, "header.time", 0)
    return (
        datetime(1970, 1, 1) + timedelta(seconds=seconds)
        if seconds <= MAX_EPOCH_SECONDS
        else None
    )


def _get_nested(message: dict, path: str, default=""):
    for name in path.split("."):
        if name not in message:
            return default
        message = message[name]
    return message


def _read_feed(load: Load, feed: str) -> set[str]:
    content = load.files.get(feed, {}).get("content")
    if not content:
        return {"missing"}
    try:
        message = load.messages[feed] = wire.decode(content)
    except ValueError:
        return {"undecodable"}

    violations = set() if header_time(message) else {"header_time"}
    parent_table, *child_tables = [
        table.name for table in FEED_TABLES if table.feed == feed
    ]
    for position, entity in enumerate(message.get("entity", [])):
        raw_id = entity.get("id", "")
        entity_id = int(raw_id) if re.fullmatch(r" *[+-]?[0-9]+ *", raw_id) else None
        if entity_id is None or not -(2**31) <= entity_id < 2**31:
            violations.add("entity_id")
        if feed == "alert" and not _get_nested(entity, "alert.active_period"):
            violations.add("no_period")

        entity_key = {"load_id": load.load_id, "entity_pos": position}
        parent, children = {
            "trip": _flatten_trip,
            "alert": _flatten_alert,
            "vehicle": _flatten_vehicle,
        }[feed](entity)
        parent |= {"source_id": load.source_id, "id_entity": entity_id}
        load.rows[parent_table].append(
            entity_key | parent | {"feed_time": header_time(message)}
        )
        for child in children:
            load.rows[child_tables[0]].append(entity_key | child)
        for row in [parent, *children]:
            violations |= _get_size_violations(row)
    return violations


def _get_size_violations(row: dict) -> set[str]:
    violations = set()
    for name, value in row.items():
        column = _COLUMNS_BY_NAME.get(name)
        if column and column.width and len(value or "") > column.width:
            violations.add("too_long")
        if column and column.fits_32_bits and not -(2**31) <= value < 2**31:
            violations.add("out_of_range")
    return violations


def _run(message: dict) -> dict:
    return {
        "trip_id": _get_nested(message, "trip.trip_id"),
        "route_id": _get_nested(message, "trip.route_id"),
        **{
            f"trip_{name}": _get_nested(message, f"trip.{name}")
            for name in ("start_time", "start_date")
        },
        **{
            f"vehicle_{n}": _get_nested(message, f"vehicle.{n}")
            for n in ("id", "label", "license_plate")
        },
    }


def _flatten_trip(entity: dict) -> tuple[dict, list[dict]]:
    update = entity.get("trip_update", {})
    relationship_code = _get_nested(update, "trip.schedule_relationship", 0)
    relationship = {"schedule_relationship": TRIP_RELATIONSHIP.names[relationship_code]}
    stops = [
        {
            "stop_pos": position,
            "stop_sequence": stop.get("stop_sequence", 0),
            "stop_id": stop.get("stop_id", ""),
            **{
                f"{event}_{name}": _get_nested(stop, f"{event}.{name}", 0)
                for event in ("arrival", "departure")
                for name in ("delay", "time", "uncertainty")
            },
            **relationship,
        }
        for position, stop in enumerate(update.get("stop_time_update", []))
    ]
    return _run(update) | relationship, stops


def _flatten_alert(entity: dict) -> tuple[dict, list[dict]]:
    alert = entity.get("alert", {})
    period = alert.get("active_period", [{}])[0]
    row = {f"active_{bound}": period.get(bound, 0) for bound in ("start", "end")}
    for name, enum_type in (("cause", CAUSE), ("effect", EFFECT)):
        row[name] = enum_type.names.get(alert.get(name), enum_type.default)
    for name in ("url", "header_text", "description_text"):
        translations = _get_nested(alert, f"{name}.translation", [])
        candidates = (
            t.get("text", "")
            for t in translations
            if len(translations) == 1 or t.get("language") == "it"
        )
        row[name] = next(candidates, None)
    trip_fields = ("route_id", "start_time", "start_date")
    selectors = [
        {
            "selector_pos": position,
            "route_type": selector.get("route_type", 0),
            "trip_id": _get_nested(selector, "trip.trip_id"),
            **{
                name: selector.get(name, "")
                for name in ("agency_id", "route_id", "stop_id")
            },
            **{
                f"trip_{name}": _get_nested(selector, f"trip.{name}")
                for name in trip_fields
            },
        }
        for position, selector in enumerate(alert.get("informed_entity", []))
    ]
    return row, selectors


def _flatten_vehicle(entity: dict) -> tuple[dict, list[dict]]:
    field_names = ("latitude", "longitude", "bearing", "speed")
    position = {
        f"position_{n}": _get_nested(entity, f"vehicle.position.{n}", 0.0)
        for n in field_names
    }
    return _run(entity.get("vehicle", {})) | position, []

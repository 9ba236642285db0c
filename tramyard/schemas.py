"""Schemas of the five feed tables and their supporting tables."""

from typing import NamedTuple

from tramyard.feeds import to_spark_type


class Column(NamedTuple):
    """A column definition with the constraints that values must satisfy to be loaded.

    Storage types are wider than the constraints, so invalid values are reported, never truncated.
    """

    name: str
    type: str
    width: int | None = None
    fits_32_bits: bool = False


class FeedTable(NamedTuple):
    """A table definition with one row per feed entity, or per child record if `parent` is set."""

    name: str
    feed: str
    columns: tuple[Column, ...]
    parent: str | None = None
    parent_key: str | None = None

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def schema(self) -> str:
        return ", ".join(f"{column.name} {column.type}" for column in self.columns)


# Column names and widths of the five feed tables, as downstream consumers expect them.
_OID = Column("oid", "bigint")
_ID_ENTITY = Column("id_entity", "bigint")
_RELATIONSHIP = Column("schedule_relationship", "string", 9)
_TRIP_COLUMNS = (
    Column("trip_id", "string", 100),
    Column("route_id", "string", 10),
    Column("trip_start_time", "string", 8),
    Column("trip_start_date", "string", 10),
)
_VEHICLE_COLUMNS = (
    Column("vehicle_id", "string", 20),
    Column("vehicle_label", "string", 15),
    Column("vehicle_license_plate", "string", 10),
)
_SNAPSHOT_COLUMNS = (
    Column("feed_time", "timestamp_ntz"),
    Column("load_id", "bigint"),
    Column("source_id", "bigint"),
)

TRIP_UPDATES = FeedTable(
    "trip_updates",
    "trip",
    (
        _OID,
        _ID_ENTITY,
        *_TRIP_COLUMNS,
        _RELATIONSHIP,
        *_VEHICLE_COLUMNS,
        *_SNAPSHOT_COLUMNS,
    ),
)
STOP_TIME_UPDATES = FeedTable(
    "stop_time_updates",
    "trip",
    (
        _OID,
        Column("stop_sequence", "bigint", fits_32_bits=True),
        Column("stop_id", "string", 10),
        Column("arrival_delay", "int"),
        Column("arrival_time", "bigint", fits_32_bits=True),
        Column("arrival_uncertainty", "int"),
        Column("departure_delay", "int"),
        Column("departure_time", "bigint", fits_32_bits=True),
        Column("departure_uncertainty", "int"),
        _RELATIONSHIP,
        Column("trip_update_id", "bigint"),
    ),
    parent="trip_updates",
    parent_key="trip_update_id",
)
ALERTS = FeedTable(
    "alerts",
    "alert",
    (
        _OID,
        _ID_ENTITY,
        Column("active_start", "bigint", fits_32_bits=True),
        Column("active_end", "bigint", fits_32_bits=True),
        Column("cause", "string", 20),
        Column("effect", "string", 20),
        Column("url", "string", 300),
        Column("header_text", "string", 1000),
        Column("description_text", "string", 4000),
        *_SNAPSHOT_COLUMNS,
    ),
)
ENTITY_SELECTORS = FeedTable(
    "entity_selectors",
    "alert",
    (
        _OID,
        Column("agency_id", "string", 15),
        Column("route_id", "string", 10),
        Column("route_type", "int"),
        Column("stop_id", "string", 10),
        Column("trip_id", "string", 100),
        Column("trip_route_id", "string", 10),
        Column("trip_start_time", "string", 8),
        Column("trip_start_date", "string", 10),
        Column("alert_id", "bigint"),
    ),
    parent="alerts",
    parent_key="alert_id",
)
VEHICLE_POSITIONS = FeedTable(
    "vehicle_positions",
    "vehicle",
    (
        _OID,
        _ID_ENTITY,
        *_TRIP_COLUMNS,
        *_VEHICLE_COLUMNS,
        Column("position_latitude", "double"),
        Column("position_longitude", "double"),
        Column("position_bearing", "double"),
        Column("position_speed", "double"),
        *_SNAPSHOT_COLUMNS,
    ),
)

FEED_TABLES = (
    TRIP_UPDATES,
    STOP_TIME_UPDATES,
    ALERTS,
    ENTITY_SELECTORS,
    VEHICLE_POSITIONS,
)
PARENT_TABLES = tuple(table for table in FEED_TABLES if not table.parent)

SCHEMAS = {
    **{table.name: table.schema for table in FEED_TABLES},
    "feed_loads": "load_id bigint, source_id bigint, loaded_at timestamp_ntz",
    "feed_files": (
        "load_id bigint, source_id bigint, feed string, path string, fetched_at timestamp_ntz, "
        "content binary"
    ),
    "feed_messages": (
        "load_id bigint, source_id bigint, feed string, fetched_at timestamp_ntz, "
        f"feed_version string, header_time bigint, entity {to_spark_type('Entity', repeated=True)}"
    ),
    "run_logs": (
        "load_id bigint, source_id bigint, log_name string, closed_at timestamp_ntz, "
        "log_text string"
    ),
    "routes": "route_id string, agency_id string, route_name string, route_type int",
    "stops": "stop_id string, stop_name string, stop_lat double, stop_lon double",
    "route_stops": "route_id string, stop_sequence bigint, stop_id string, offset_seconds int",
}

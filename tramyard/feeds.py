"""The supported subset of the GTFS-Realtime schema: feeds, messages and enums."""

from collections.abc import Collection
from typing import NamedTuple

FEEDS = ("trip", "alert", "vehicle")
EXPECTED_VERSION = "1.0"

# The entity field that holds each feed's payload.
ENTITY_FIELD_BY_FEED = {"trip": "trip_update", "vehicle": "vehicle", "alert": "alert"}


class Enumeration(NamedTuple):
    """A mapping of enum numbers to names, with a default name for missing or unknown numbers."""

    default: str
    names: dict[int, str]


class WireField(NamedTuple):
    """A protobuf field; `type` is the name of a scalar, enum or message type."""

    number: int
    name: str
    type: str
    repeated: bool = False


# Enum numbers and names from the GTFS-Realtime specification.
TRIP_RELATIONSHIP = Enumeration(
    "SCHEDULED",
    {
        0: "SCHEDULED",
        1: "ADDED",
        2: "UNSCHEDULED",
        3: "CANCELED",
        5: "REPLACEMENT",
        6: "DUPLICATED",
        7: "DELETED",
    },
)
STOP_RELATIONSHIP = Enumeration(
    "SCHEDULED", {0: "SCHEDULED", 1: "SKIPPED", 2: "NO_DATA", 3: "UNSCHEDULED"}
)
CAUSE = Enumeration(
    "UNKNOWN_CAUSE",
    {
        1: "UNKNOWN_CAUSE",
        2: "OTHER_CAUSE",
        3: "TECHNICAL_PROBLEM",
        4: "STRIKE",
        5: "DEMONSTRATION",
        6: "ACCIDENT",
        7: "HOLIDAY",
        8: "WEATHER",
        9: "MAINTENANCE",
        10: "CONSTRUCTION",
        11: "POLICE_ACTIVITY",
        12: "MEDICAL_EMERGENCY",
    },
)
EFFECT = Enumeration(
    "UNKNOWN_EFFECT",
    {
        1: "NO_SERVICE",
        2: "REDUCED_SERVICE",
        3: "SIGNIFICANT_DELAYS",
        4: "DETOUR",
        5: "ADDITIONAL_SERVICE",
        6: "MODIFIED_SERVICE",
        7: "OTHER_EFFECT",
        8: "UNKNOWN_EFFECT",
        9: "STOP_MOVED",
        10: "NO_EFFECT",
        11: "ACCESSIBILITY_ISSUE",
    },
)
ENUMERATIONS = {
    "TripRelationship": TRIP_RELATIONSHIP,
    "StopRelationship": STOP_RELATIONSHIP,
    "Cause": CAUSE,
    "Effect": EFFECT,
}

# Field numbers and types from the specification, in the field order of the decoded structs.
MESSAGES = {
    "Message": (
        WireField(1, "header", "Header"),
        WireField(2, "entity", "Entity", repeated=True),
    ),
    "Header": (WireField(1, "version", "string"), WireField(3, "time", "uint64")),
    "Entity": (
        WireField(1, "id", "string"),
        WireField(3, "trip_update", "TripUpdate"),
        WireField(4, "vehicle", "VehiclePosition"),
        WireField(5, "alert", "Alert"),
    ),
    "TripUpdate": (
        WireField(1, "trip", "Trip"),
        WireField(3, "vehicle", "Vehicle"),
        WireField(2, "stop_time_update", "Stop", repeated=True),
    ),
    "Stop": (
        WireField(1, "stop_sequence", "uint32"),
        WireField(4, "stop_id", "string"),
        WireField(2, "arrival", "Event"),
        WireField(3, "departure", "Event"),
        WireField(5, "schedule_relationship", "StopRelationship"),
    ),
    "Event": (
        WireField(1, "delay", "int32"),
        WireField(2, "time", "int64"),
        WireField(3, "uncertainty", "int32"),
    ),
    "Trip": (
        WireField(1, "trip_id", "string"),
        WireField(5, "route_id", "string"),
        WireField(2, "start_time", "string"),
        WireField(3, "start_date", "string"),
        WireField(4, "schedule_relationship", "TripRelationship"),
    ),
    "Vehicle": (
        WireField(1, "id", "string"),
        WireField(2, "label", "string"),
        WireField(3, "license_plate", "string"),
    ),
    "VehiclePosition": (
        WireField(1, "trip", "Trip"),
        WireField(8, "vehicle", "Vehicle"),
        WireField(2, "position", "Position"),
    ),
    "Position": (
        WireField(1, "latitude", "float"),
        WireField(2, "longitude", "float"),
        WireField(3, "bearing", "float"),
        WireField(5, "speed", "float"),
    ),
    "Alert": (
        WireField(1, "active_period", "Period", repeated=True),
        WireField(5, "informed_entity", "Selector", repeated=True),
        WireField(6, "cause", "Cause"),
        WireField(7, "effect", "Effect"),
        WireField(8, "url", "Translated"),
        WireField(10, "header_text", "Translated"),
        WireField(11, "description_text", "Translated"),
    ),
    "Period": (WireField(1, "start", "uint64"), WireField(2, "end", "uint64")),
    "Selector": (
        WireField(1, "agency_id", "string"),
        WireField(2, "route_id", "string"),
        WireField(3, "route_type", "int32"),
        WireField(5, "stop_id", "string"),
        WireField(4, "trip", "Trip"),
    ),
    "Translated": (WireField(1, "translation", "Translation", repeated=True),),
    "Translation": (WireField(1, "text", "string"), WireField(2, "language", "string")),
}

_SCALAR_TYPES = {
    "string": "string",
    "float": "float",
    "int32": "int",
    "int64": "bigint",
    "uint32": "bigint",
    "uint64": "bigint",
}


def to_spark_type(
    wire_type: str, repeated: bool = False, without: Collection[str] = ()
) -> str:
    """Return the Spark DDL type for a protobuf scalar, enum or message type.

    `without` lists the fields to exclude, each as 'Message.field'.
    """
    if repeated:
        return f"array<{to_spark_type(wire_type, without=without)}>"
    if wire_type in MESSAGES:
        included = (
            f for f in MESSAGES[wire_type] if f"{wire_type}.{f.name}" not in without
        )
        fields = (
            f"`{f.name}`: {to_spark_type(f.type, f.repeated, without)}"
            for f in included
        )
        return f"struct<{', '.join(fields)}>"
    return "int" if wire_type in ENUMERATIONS else _SCALAR_TYPES[wire_type]

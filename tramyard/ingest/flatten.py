"""Flatten nested snapshots into rows of the five feed tables.

The target table depends on the snapshot's feed, not on each entity's type: a vehicle entity in the
trip feed becomes a trip update with all fields missing.

Expressions here alias the entity as `e` and a child element as `c`. They work both on exploded rows
and inside lambdas over the arrays, so validation sees exactly the values that are stored.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tramyard.feeds import CAUSE, EFFECT, STOP_RELATIONSHIP, TRIP_RELATIONSHIP
from tramyard.functions.fields import (
    parse_entity_id,
    enum_name,
    literal,
    select_translation,
)
from tramyard.functions.times import feed_time
from tramyard.schemas import FeedTable

TRIP_STATUS = enum_name("e.trip_update.trip.schedule_relationship", TRIP_RELATIONSHIP)
ALERT_TEXT_FIELDS = ("url", "header_text", "description_text")

# The repeated entity field that holds each feed's child rows.
CHILD_ARRAY_BY_FEED = {
    "trip": "e.trip_update.stop_time_update",
    "alert": "e.alert.informed_entity",
}


@dataclass(frozen=True)
class FlattenOptions:
    """Options for mapping fields to columns. Each flag preserves data that is otherwise lost.

    language: the preferred language for alert texts.
    fallback_untagged: fall back to the last untagged translation if none matches `language`.
    keep_absent: store missing fields as null instead of '' or 0.
    own_stop_status: use each stop's own schedule relationship instead of its trip's.
    """

    language: str = "it"
    fallback_untagged: bool = False
    keep_absent: bool = False
    own_stop_status: bool = False


def _prefix_fields(prefix: str, message: str, *fields: str) -> dict[str, str]:
    return {f"{prefix}{field}": f"{message}.{field}" for field in fields}


def _run_fields(message: str) -> dict[str, str]:
    return {
        **_prefix_fields("", f"{message}.trip", "trip_id", "route_id"),
        **_prefix_fields("trip_", f"{message}.trip", "start_time", "start_date"),
        **_prefix_fields(
            "vehicle_", f"{message}.vehicle", "id", "label", "license_plate"
        ),
    }


_COPIED_FIELDS = {
    "trip_updates": _run_fields("e.trip_update"),
    "stop_time_updates": {
        **_prefix_fields("", "c", "stop_sequence", "stop_id"),
        **_prefix_fields("arrival_", "c.arrival", "delay", "time", "uncertainty"),
        **_prefix_fields("departure_", "c.departure", "delay", "time", "uncertainty"),
    },
    "alerts": _prefix_fields(
        "active_", "get(e.alert.active_period, 0)", "start", "end"
    ),
    "entity_selectors": {
        **_prefix_fields("", "c", "agency_id", "route_id", "route_type", "stop_id"),
        **_prefix_fields("", "c.trip", "trip_id"),
        **_prefix_fields("trip_", "c.trip", "route_id", "start_time", "start_date"),
    },
    "vehicle_positions": {
        **_run_fields("e.vehicle"),
        **_prefix_fields(
            "position_",
            "e.vehicle.position",
            "latitude",
            "longitude",
            "bearing",
            "speed",
        ),
    },
}


def build_column_expressions(
    table: FeedTable, options: FlattenOptions
) -> dict[str, str]:
    """Return the SQL expression for each column of `table` that is derived from the snapshot."""
    use_stop_status = table.parent and options.own_stop_status
    language = literal(options.language)
    conversions = {
        "id_entity": parse_entity_id("e.id"),
        "feed_time": feed_time("header_time"),
        "schedule_relationship": (
            enum_name("c.schedule_relationship", STOP_RELATIONSHIP)
            if use_stop_status
            else TRIP_STATUS
        ),
        "cause": enum_name("e.alert.cause", CAUSE),
        "effect": enum_name("e.alert.effect", EFFECT),
        **{
            name: select_translation(
                f"e.alert.{name}", language, options.fallback_untagged
            )
            for name in ALERT_TEXT_FIELDS
        },
    }
    exprs = {}
    for column in table.columns:
        if column.name in conversions:
            exprs[column.name] = conversions[column.name]
        elif field := _COPIED_FIELDS[table.name].get(column.name):
            default = (
                "NULL"
                if options.keep_absent
                else "''" if column.type == "string" else "0"
            )
            exprs[column.name] = f"coalesce(CAST({field} AS {column.type}), {default})"
    return exprs


def explode_rows(snapshots: DataFrame, table: FeedTable) -> DataFrame:
    """Explode snapshots to the grain of `table`.

    Adds entity `e` at `entity_pos` and, for child tables, child `c` at `child_pos`.
    For parent tables, `child_pos` is -1.
    """
    entities = snapshots.filter(f"feed = '{table.feed}'").selectExpr(
        "* EXCEPT (entity)", "posexplode(entity) AS (entity_pos, e)"
    )
    if table.parent:
        return entities.selectExpr(
            "*", f"posexplode({CHILD_ARRAY_BY_FEED[table.feed]}) AS (child_pos, c)"
        )
    return entities.selectExpr("*", "-1 AS child_pos")


def flatten(
    snapshots: DataFrame, table: FeedTable, options: FlattenOptions, *extra_exprs: str
) -> DataFrame:
    """Flatten snapshots into unkeyed rows of `table`, with position columns and `extra_exprs`."""
    exprs = (
        f"{expr} AS {name}"
        for name, expr in build_column_expressions(table, options).items()
    )
    return explode_rows(snapshots, table).selectExpr(
        "load_id", "source_id", "entity_pos", "child_pos", *exprs, *extra_exprs
    )

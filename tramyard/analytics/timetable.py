"""Validate and enrich the real-time tables using the static timetable."""

from pyspark.sql import DataFrame

from tramyard.analytics.arrivals import join_stop_updates
from tramyard.functions.fields import ascii_upper
from tramyard.functions.times import service_start
from tramyard.operators.basics import force_shuffle_join, aggregate_by, union_all


def find_unknown_ids(
    trip_updates: DataFrame,
    stop_updates: DataFrame,
    selectors: DataFrame,
    positions: DataFrame,
    routes: DataFrame,
    stops: DataFrame,
) -> DataFrame:
    """Find route and stop ids that are missing from the timetable.

    If a known id differs only in case or padding, it is returned as `suggested_id`.
    """
    foreign_keys = (
        ("trip_updates", trip_updates, "route_id"),
        ("vehicle_positions", positions, "route_id"),
        ("entity_selectors", selectors, "route_id"),
        ("entity_selectors", selectors, "stop_id"),
        ("stop_time_updates", stop_updates, "stop_id"),
    )
    referenced_ids = union_all(
        df.selectExpr(
            f"'{table}' AS table_name", f"'{column}' AS column_name", f"{column} AS id"
        )
        for table, df, column in foreign_keys
    )
    known_ids = union_all(
        df.selectExpr(f"'{column}' AS column_name", f"{column} AS id")
        for df, column in ((routes, "route_id"), (stops, "stop_id"))
    )
    normalized_id = f"{ascii_upper('trim(id)')} AS folded"
    id_variants = aggregate_by(
        known_ids, ["column_name", normalized_id], known_ids="collect_set(id)"
    )
    return (
        aggregate_by(
            referenced_ids.filter("id <> ''"),
            ["table_name", "column_name", "id"],
            n_rows="count(*)",
        )
        .selectExpr("*", normalized_id)
        .join(id_variants, ["column_name", "folded"], "left")
        .filter("array_contains(known_ids, id) IS NOT TRUE")
        .selectExpr(
            "table_name",
            "column_name",
            "id AS unknown_id",
            "n_rows",
            "array_min(known_ids) AS suggested_id",
        )
    )


def fill_missing_stop_keys(
    trip_updates: DataFrame, stop_updates: DataFrame, route_stops: DataFrame
) -> DataFrame:
    """Look up the missing key for stop updates that have a stop id or a stop sequence, not both."""
    sequence_key = "concat('sequence ', stop_sequence)"
    id_key = "concat('id ', stop_id)"
    candidates = aggregate_by(
        route_stops.selectExpr(
            "*", f"explode(array({sequence_key}, {id_key})) AS given"
        ),
        ["route_id", "given"],
        n_candidates="count(*)",
        only="IF(count(*) = 1, min(struct(stop_sequence, stop_id)), NULL)",
    )
    incomplete_updates = stop_updates.selectExpr(
        "oid",
        "trip_update_id",
        "nullif(stop_sequence, 0) AS stop_sequence",
        "nullif(stop_id, '') AS stop_id",
    ).filter("(stop_sequence IS NULL) <> (stop_id IS NULL)")
    return (
        join_stop_updates(trip_updates, incomplete_updates)
        .selectExpr("*", f"coalesce({sequence_key}, {id_key}) AS given")
        .join(candidates, ["route_id", "given"], "left")
        .selectExpr(
            "oid",
            """CASE WHEN n_candidates = 1 THEN 'filled'
                    WHEN n_candidates > 1 THEN 'ambiguous'
                    ELSE 'unknown' END AS status""",
            "coalesce(stop_sequence, only.stop_sequence) AS stop_sequence",
            "coalesce(stop_id, only.stop_id) AS stop_id",
        )
    )


def align_to_timetable(
    trip_updates: DataFrame, stop_updates: DataFrame, route_stops: DataFrame
) -> DataFrame:
    """Return each trip update's scheduled and expected times from its first reported stop onward.

    Delays are forward-filled from the last reported stop. Each report is exploded into only the
    stops it covers, so the cost is proportional to the output size. Window partitions contain only
    timetable stops, so each holds at most one route's worth of rows.
    """
    timetable = route_stops.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY route_id ORDER BY stop_sequence) AS place",
        "int(count(*) OVER (PARTITION BY route_id)) AS last_place",
    )
    scheduled_trips = (
        trip_updates.filter("schedule_relationship = 'SCHEDULED'")
        .selectExpr(
            "oid AS trip_oid",
            "route_id",
            f"{service_start('trip_start_date', 'trip_start_time')} AS start",
        )
        .filter("start IS NOT NULL")
    )
    reported_stops = aggregate_by(
        stop_updates.filter("arrival_time > 0"),
        ["trip_update_id AS trip_oid", "stop_sequence"],
        arrival_time="max_by(arrival_time, oid)",
    )
    next_reported_index = "lead(place) OVER (PARTITION BY trip_oid ORDER BY place)"
    fill_ranges = (
        reported_stops.join(force_shuffle_join(scheduled_trips), "trip_oid")
        .join(timetable, ["route_id", "stop_sequence"])
        .selectExpr(
            "trip_oid",
            "route_id",
            "start",
            "arrival_time - start - offset_seconds AS delay_seconds",
            "place AS first_place",
            f"coalesce({next_reported_index} - 1, last_place) AS until_place",
        )
    )
    return (
        fill_ranges.selectExpr(
            "*", "explode(sequence(first_place, until_place)) AS place"
        )
        .join(timetable, ["route_id", "place"])
        .selectExpr(
            "trip_oid",
            "stop_sequence",
            "stop_id",
            "start + offset_seconds AS scheduled_time",
            "delay_seconds",
            "start + offset_seconds + delay_seconds AS expected_time",
            "place = first_place AS is_reported",
        )
    )

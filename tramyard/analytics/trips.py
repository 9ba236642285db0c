"""Analytics on trip updates and their stop predictions."""

from pyspark.sql import DataFrame

from tramyard.analytics.arrivals import HAS_RUN_KEY, RUN_KEY
from tramyard.analytics.loads import filter_to_current_loads, detect_state_changes
from tramyard.functions.fields import matching_labels
from tramyard.functions.times import epoch_seconds
from tramyard.operators.basics import (
    latest,
    prefilter_by_key_ranges,
    aggregate_by,
    union_all,
    with_children,
)
from tramyard.operators.ordered import last_before, look_back
from tramyard.session import materialize

_CANCELLED_STATUSES = "('CANCELED', 'DELETED')"


def left_join_stop_updates(
    trip_updates: DataFrame, stop_updates: DataFrame
) -> DataFrame:
    """Left join trip updates to their stop updates; stop columns are null if there are none."""
    stops = stop_updates.withColumnsRenamed(
        {"oid": "stop_oid", "trip_update_id": "trip_oid"}
    )
    updates = trip_updates.withColumnRenamed("oid", "trip_oid").drop(
        "schedule_relationship"
    )
    return with_children(updates, stops, "trip_oid").select(
        "trip_oid",
        "stop_oid",
        "source_id",
        "trip_id",
        "route_id",
        "vehicle_id",
        "feed_time",
        "stop_sequence",
        "stop_id",
        "arrival_delay",
        "arrival_time",
        "departure_delay",
        "departure_time",
    )


def with_stop_lists(trip_updates: DataFrame, stop_updates: DataFrame) -> DataFrame:
    """Return each trip update with its stops collected into an array in file order.

    Each array holds the child rows of one entity, so its size is bounded by the source file.
    """
    stop_struct = "struct(stop_sequence, stop_id, arrival_time, departure_time)"
    stop_lists = aggregate_by(
        stop_updates,
        ["trip_update_id"],
        stops=f"sort_array(collect_list(struct(oid, {stop_struct} AS stop))).stop",
    ).withColumnRenamed("trip_update_id", "oid")
    return trip_updates.join(stop_lists, "oid", "left").selectExpr(
        "oid",
        "trip_id",
        "route_id",
        "feed_time",
        "coalesce(array_size(stops), 0) AS n_stops",
        "coalesce(stops, array()) AS stop_list",
    )


def detect_run_changes(trip_updates: DataFrame, loads: DataFrame) -> DataFrame:
    """Return the runs that each load added, removed or changed.

    All runs in a source's first load count as added.
    """
    fields = ("route_id", "vehicle_id", "schedule_relationship")
    state_columns = ", ".join(f"coalesce({field}, '') AS {field}" for field in fields)
    changes = detect_state_changes(
        trip_updates.filter(HAS_RUN_KEY), loads, RUN_KEY[1:], f"struct({state_columns})"
    )
    return changes.filter("load_id IS NOT NULL").selectExpr(
        "load_id",
        *RUN_KEY,
        """CASE WHEN before IS NULL THEN 'added'
                WHEN after IS NULL THEN 'removed'
                ELSE 'changed' END AS change_type""",
        *(f"coalesce(after, before).{field} AS {field}" for field in fields),
    )


def build_departure_board(
    loads: DataFrame,
    trip_updates: DataFrame,
    stop_updates: DataFrame,
    stops: DataFrame,
    top_n: int = 3,
) -> DataFrame:
    """Return the next `top_n` departures at each stop, based on each source's current load."""
    active_trips = materialize(
        filter_to_current_loads(trip_updates, loads)
        .filter(f"coalesce(schedule_relationship, '') NOT IN {_CANCELLED_STATUSES}")
        .selectExpr(
            "oid AS trip_update_id", "source_id", "trip_id", "route_id", "feed_time"
        )
    )
    upcoming = (
        prefilter_by_key_ranges(stop_updates, active_trips, "trip_update_id")
        .filter("stop_id <> '' AND departure_time > 0")
        .join(active_trips, "trip_update_id")
        .filter(f"departure_time >= {epoch_seconds('feed_time')}")
    )
    departure_key = ["source_id", "stop_id", "trip_id", "departure_time"]
    deduplicated = latest(
        upcoming, departure_key, ["~oid"], ["oid", "route_id", "departure_delay"]
    )
    # Spark pushes down the rank limit, so each task shuffles only its top N rows per stop.
    rank = "row_number() OVER (PARTITION BY source_id, stop_id ORDER BY departure_time, oid)"
    return (
        deduplicated.selectExpr("*", f"{rank} AS board_rank")
        .filter(f"board_rank <= {top_n}")
        .join(stops, "stop_id", "left")
        .select(
            "source_id",
            "stop_id",
            "board_rank",
            "stop_name",
            "trip_id",
            "route_id",
            "departure_time",
            "departure_delay",
        )
    )


def find_stop_update_violations(
    stop_updates: DataFrame, max_abs_delay: int = 10800
) -> DataFrame:
    """Return one row per stop update and data quality rule it violates.

    Rules check each row on its own or against earlier rows of the same trip update.
    """
    normalized = stop_updates.selectExpr(
        "oid",
        "trip_update_id",
        "nullif(stop_sequence, 0) AS sequence",
        "nullif(arrival_time, 0) AS arrival",
        "nullif(departure_time, 0) AS departure",
        "coalesce(stop_id, '') = '' AS lacks_id",
        "greatest(abs(bigint(arrival_delay)), abs(bigint(departure_delay))) AS delay",
    )
    with_previous_values = look_back(
        normalized,
        ["trip_update_id"],
        ["oid"],
        last_sequence=last_before("sequence"),
        last_arrival=last_before("arrival"),
    )
    rules = {
        "no_stop": "sequence IS NULL AND lacks_id",
        "sequence_order": "sequence <= last_sequence",
        "time_order": "arrival < last_arrival",
        "leaves_before_arrival": "departure < arrival",
        "wild_delay": f"delay > {max_abs_delay}",
    }
    return with_previous_values.selectExpr(
        "oid", f"explode({matching_labels(rules)}) AS rule", "trip_update_id"
    )


def reconcile_feeds(
    loads: DataFrame, trip_updates: DataFrame, positions: DataFrame
) -> DataFrame:
    """Count the runs each load has in both feeds or in only one, summed by source and day."""
    feed_rows = union_all(
        df.filter(HAS_RUN_KEY).selectExpr(
            "load_id", "trip_id", "trip_start_date", f"{is_trip} AS is_trip"
        )
        for df, is_trip in ((trip_updates, "true"), (positions, "false"))
    )
    runs = aggregate_by(
        feed_rows,
        ["load_id", "trip_id", "trip_start_date"],
        in_trips="bool_or(is_trip)",
        in_vehicles="bool_or(NOT is_trip)",
    )
    count_exprs = {
        "n_both": "count_if(in_trips AND in_vehicles)",
        "n_trip_only": "count_if(NOT in_vehicles)",
        "n_vehicle_only": "count_if(NOT in_trips)",
    }
    return aggregate_by(
        loads.join(aggregate_by(runs, ["load_id"], **count_exprs), "load_id", "left"),
        ["source_id", "date(loaded_at) AS load_date"],
        n_loads="count(*)",
        **{name: f"coalesce(sum({name}), 0)" for name in count_exprs},
    )


def count_cancellations(trip_updates: DataFrame) -> DataFrame:
    """Count cancelled and added runs by source, service day and route.

    Each run's status and route are taken from its latest update.
    """
    runs = aggregate_by(
        trip_updates.filter(HAS_RUN_KEY),
        RUN_KEY,
        final="max_by(struct(route_id, schedule_relationship AS status), struct(feed_time, oid))",
        was_scheduled="bool_or(schedule_relationship = 'SCHEDULED')",
    )
    is_cancelled = f"final.status IN {_CANCELLED_STATUSES}"
    return aggregate_by(
        runs,
        ["source_id", "trip_start_date", "coalesce(final.route_id, '') AS route_id"],
        n_runs="count(*)",
        n_canceled=f"count_if({is_cancelled})",
        n_added="count_if(final.status = 'ADDED')",
        n_canceled_midway=f"count_if({is_cancelled} AND was_scheduled)",
        canceled_share=f"count_if({is_cancelled}) / count(*)",
    )

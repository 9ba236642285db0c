"""Service alert analytics: affected entities, version history and delay impact.

A source republishes an alert in every load under the same `id_entity`; each such row is a listing.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tramyard.analytics.arrivals import (
    HAS_RUN_KEY,
    get_final_arrivals,
    join_stop_updates,
)
from tramyard.analytics.loads import filter_to_current_loads, detect_state_changes
from tramyard.functions.times import epoch_seconds
from tramyard.operators.basics import (
    latest,
    prefilter_by_key_ranges,
    force_shuffle_join,
    aggregate_by,
    summarize_for_join,
    union_all,
    with_children,
)
from tramyard.operators.components import connected_components
from tramyard.operators.ordered import (
    TIME_BITS,
    last_before,
    look_back,
    max_before,
    merge_spans,
    sum_before,
)
from tramyard.session import materialize

ALERT_KEY = ("source_id", "id_entity")
ALERT_VERSION_ORDER = ("load_id", "oid")

_DISRUPTIVE_EFFECTS = (
    "('NO_SERVICE', 'REDUCED_SERVICE', 'SIGNIFICANT_DELAYS', 'DETOUR')"
)

# A null or 0 start or end means the active period is unbounded on that side.
_ALWAYS, _FOREVER = -(2**62), 2**62
_ACTIVE_START = f"coalesce(nullif(active_start, 0), {_ALWAYS})"
_ACTIVE_END = f"coalesce(nullif(active_end, 0), {_FOREVER})"
IS_ACTIVE = f"{_ACTIVE_START} <= {epoch_seconds('feed_time')} AND {epoch_seconds('feed_time')} < {_ACTIVE_END}"

# Trip update fields a selector can filter on, each mapped to the value that matches anything.
_WILDCARDS = {
    "stop_id": "''",
    "route_id": "''",
    "trip_id": "''",
    "trip_start_date": "''",
    "trip_start_time": "''",
    "agency_id": "''",
    "route_type": "0",
}
_FIELD_BITS = {field: 1 << index for index, field in enumerate(_WILDCARDS)}


def get_latest_alerts(alerts: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` from each alert's latest listing, with its `oid` aliased to `alert_id`."""
    alerts_with_id = alerts.filter("id_entity IS NOT NULL")
    return latest(
        alerts_with_id, ALERT_KEY, ALERT_VERSION_ORDER, ["oid AS alert_id", *columns]
    )


def join_selectors(
    alerts: DataFrame, selectors: DataFrame, routes: DataFrame, stops: DataFrame
) -> DataFrame:
    """Left join listings to their selectors and add route and stop names from the timetable."""
    renamed_selectors = selectors.withColumnsRenamed(
        {"oid": "selector_oid", "alert_id": "alert_oid"}
    )
    return (
        with_children(
            alerts.withColumnRenamed("oid", "alert_oid"), renamed_selectors, "alert_oid"
        )
        .join(routes.select("route_id", "route_name"), "route_id", "left")
        .join(stops, "stop_id", "left")
        .select(
            "alert_oid",
            "id_entity",
            "cause",
            "effect",
            "header_text",
            "feed_time",
            "selector_oid",
            "agency_id",
            "route_id",
            "stop_id",
            "trip_id",
            "route_name",
            "stop_name",
        )
    )


def get_active_alerts(
    loads: DataFrame, alerts: DataFrame, selectors: DataFrame
) -> DataFrame:
    """Return the active listings in each source's current load, with their route and stop IDs."""
    alert_columns = ["oid", "source_id", "id_entity", "cause", "effect", "header_text"]
    active_alerts = materialize(
        filter_to_current_loads(alerts, loads)
        .filter(IS_ACTIVE)
        .selectExpr(*alert_columns)
    )
    targets = selectors.selectExpr(
        "alert_id AS oid", "route_id", "trip_route_id", "stop_id"
    )
    route_ids_expr = "array_union(collect_set(route_id), collect_set(trip_route_id))"
    return aggregate_by(
        with_children(
            active_alerts, prefilter_by_key_ranges(targets, active_alerts, "oid"), "oid"
        ),
        alert_columns,
        route_ids=f"sort_array(array_remove({route_ids_expr}, ''))",
        stop_ids="sort_array(array_remove(collect_set(stop_id), ''))",
    )


def build_version_history(alerts: DataFrame, loads: DataFrame) -> DataFrame:
    """Return one row per alert version: a range of consecutive loads with unchanged content."""
    # The URL and description are only compared, so shuffle their hashes instead of the full text.
    content_expr = """struct(
        coalesce(active_start, 0) AS active_start, coalesce(active_end, 0) AS active_end,
        cause, effect, header_text,
        unhex(sha2(url, 256)) AS url, unhex(sha2(description_text, 256)) AS description)"""
    changes = detect_state_changes(
        alerts.filter("id_entity IS NOT NULL"), loads, ["id_entity"], content_expr
    )
    versioned_changes = look_back(
        changes,
        ALERT_KEY,
        ["step"],
        opened=last_before("struct(load_id, step)"),
        n_opened=sum_before("int(after IS NOT NULL)"),
    )
    return versioned_changes.filter("before IS NOT NULL").selectExpr(
        *ALERT_KEY,
        "int(n_opened) AS version_no",
        "opened.load_id AS first_load_id",
        "previous_load_id AS last_load_id",
        "step - opened.step AS n_loads",
        "load_id AS closed_load_id",
        "before.active_start",
        "before.active_end",
        "before.effect",
        "before.header_text",
    )


def find_affected_runs(
    alerts: DataFrame,
    selectors: DataFrame,
    trip_updates: DataFrame,
    stop_updates: DataFrame,
    routes: DataFrame,
) -> DataFrame:
    """Find the runs matched by each alert's selectors while it was active, and in which loads.

    A selector is a pattern with wildcards, and its `shape` is a bitmask of the fields it sets. Each
    trip update is masked with every shape in its load (at most 127), so an equi-join returns
    exactly the matching rows.
    """
    active_alerts = alerts.filter(f"id_entity IS NOT NULL AND {IS_ACTIVE}")
    listings = active_alerts.select("oid", "load_id", *ALERT_KEY)
    patterns = materialize(_build_selector_patterns(selectors).join(listings, "oid"))

    updates = trip_updates.filter(HAS_RUN_KEY)
    selector_stops = (
        patterns.filter("stop_id <> ''").select("load_id", "stop_id").distinct()
    )
    stop_calls = join_stop_updates(updates, stop_updates).join(
        selector_stops, ["load_id", "stop_id"], "semi"
    )
    updates_with_stops = updates.join(
        stop_calls.selectExpr("trip_update_id AS oid", "stop_id").distinct(), "oid"
    )
    masked_fields = (
        f"IF(shape & {_FIELD_BITS[field]} > 0, {field}, {wildcard}) AS {field}"
        for field, wildcard in _WILDCARDS.items()
    )
    candidates = (
        union_all([updates, updates_with_stops])
        .join(
            summarize_for_join(patterns, ["load_id"], shapes="collect_set(shape)"),
            "load_id",
        )
        .join(routes, "route_id", "left")
        .selectExpr("*", "explode(shapes) AS shape")
        .filter(f"(shape & {_FIELD_BITS['stop_id']} > 0) = (stop_id IS NOT NULL)")
        .selectExpr(
            "load_id",
            "shape",
            *masked_fields,
            "struct(trip_id, trip_start_date) AS run",
        )
    )

    join_keys = ["load_id", "shape", *_WILDCARDS]
    return aggregate_by(
        candidates.join(patterns.select(*join_keys, *ALERT_KEY).distinct(), join_keys),
        [*ALERT_KEY, "run.trip_id", "run.trip_start_date"],
        n_loads="count(DISTINCT load_id)",
        first_load_id="min(load_id)",
        last_load_id="max(load_id)",
    )


def _build_selector_patterns(selectors: DataFrame) -> DataFrame:
    """Return non-empty, non-contradictory selectors with their `shape` and listing `oid`."""
    field_exprs = (
        f"coalesce({field}, {wildcard}) AS {field}"
        for field, wildcard in _WILDCARDS.items()
    )
    bit_exprs = (
        f"IF({field} = {wildcard}, 0, {_FIELD_BITS[field]})"
        for field, wildcard in _WILDCARDS.items()
    )
    return (
        selectors.filter(
            "(nullif(route_id, '') <> nullif(trip_route_id, '')) IS NOT TRUE"
        )
        .withColumn("route_id", expr("coalesce(nullif(route_id, ''), trip_route_id)"))
        .selectExpr("alert_id AS oid", *field_exprs)
        .selectExpr("*", f"{' + '.join(bit_exprs)} AS shape")
        .filter("shape > 0")
    )


def _on_routes(listings: DataFrame, selectors: DataFrame) -> DataFrame:
    """Return one row per listing and distinct route referenced by its selectors."""
    alert_routes = (
        selectors.filter("route_id <> ''").select("alert_id", "route_id").distinct()
    )
    return listings.join(force_shuffle_join(alert_routes), "alert_id")


def compute_delay_impact(
    alerts: DataFrame,
    selectors: DataFrame,
    trip_updates: DataFrame,
    stop_updates: DataFrame,
) -> DataFrame:
    """Compute the mean delay on each alert's routes inside and outside its active period.

    To avoid joining alerts to individual arrivals, compute running totals of arrivals per route and
    look them up at three points: the alert's start, its end, and `_FOREVER` for the overall total.
    """
    route_key = ["source_id", "route_id"]
    listings = get_latest_alerts(alerts, "effect", "active_start", "active_end")
    # Each lookup point has signed weights for the in-period total and the overall total.
    lookup_points_expr = (
        f"stack(3, {_ACTIVE_START}, -1, 0, {_ACTIVE_END}, 1, 0, {_FOREVER}, 0, 1)"
    )
    lookup_points = materialize(
        _on_routes(listings, selectors).selectExpr(
            *ALERT_KEY,
            "route_id",
            "effect",
            f"{lookup_points_expr} AS (moment, inside, overall)",
        )
    )
    arrivals = (
        get_final_arrivals(trip_updates, stop_updates, "route_id", "arrival_delay")
        .filter("arrival_delay IS NOT NULL AND route_id <> ''")
        .selectExpr(*route_key, "arrival_time AS moment", "arrival_delay")
    )
    timeline = materialize(
        aggregate_by(
            union_all([arrivals, lookup_points.select(*route_key, "moment")]),
            [*route_key, "moment"],
            n="count(arrival_delay)",
            delay="sum(arrival_delay)",
            is_read="bool_or(arrival_delay IS NULL)",
        )
    )
    running_aggs = {"n_before": sum_before("n"), "delay_before": sum_before("delay")}
    running_totals = look_back(
        timeline, route_key, ["moment"], TIME_BITS, **running_aggs
    )
    alert_totals = aggregate_by(
        lookup_points.join(running_totals.filter("is_read"), [*route_key, "moment"]),
        [*ALERT_KEY, "effect"],
        n_inside="sum(inside * n_before)",
        n_outside="sum((overall - inside) * n_before)",
        total_inside="sum(inside * delay_before)",
        total_outside="sum((overall - inside) * delay_before)",
    )
    return alert_totals.filter("n_inside > 0").selectExpr(
        "* EXCEPT (total_inside, total_outside)",
        "total_inside / n_inside AS delay_inside",
        "try_divide(total_outside, n_outside) AS delay_outside",
    )


def compute_disruption_intervals(alerts: DataFrame, selectors: DataFrame) -> DataFrame:
    """Merge the active periods of disruptive alerts into contiguous intervals per route.

    An open-ended alert ends at the feed time of its latest listing.
    """
    periods = (
        get_latest_alerts(alerts, "effect", "active_start", "active_end", "feed_time")
        .filter(f"active_start > 0 AND effect IN {_DISRUPTIVE_EFFECTS}")
        .selectExpr(
            "alert_id",
            "active_start AS span_start",
            f"coalesce(nullif(active_end, 0), {epoch_seconds('feed_time')}) AS span_end",
        )
        .filter("span_end > span_start")
    )
    periods_by_start = aggregate_by(
        _on_routes(periods, selectors),
        ["route_id", "span_start"],
        span_end="max(span_end)",
        n_alerts="count(*)",
    )
    return merge_spans(periods_by_start, ["route_id"], n_alerts="sum")


def cluster_incidents(alerts: DataFrame, selectors: DataFrame) -> DataFrame:
    """Transitively cluster each source's alerts that overlap in time on the same route or stop."""
    listings = materialize(get_latest_alerts(alerts, "active_start", "active_end"))
    components = connected_components(
        _build_overlap_edges(listings, selectors), ["source_id"]
    )
    members = components.withColumnsRenamed(
        {"node": "id_entity", "component": "cluster_id"}
    )
    cluster_sizes = summarize_for_join(
        members, ["source_id", "cluster_id"], n_others="count(*)"
    )
    return (
        listings.join(members, [*ALERT_KEY], "left")
        .selectExpr(*ALERT_KEY, "coalesce(cluster_id, id_entity) AS cluster_id")
        .join(cluster_sizes, ["source_id", "cluster_id"], "left")
        .selectExpr(
            *ALERT_KEY, "cluster_id", "coalesce(n_others, 0) + 1 AS cluster_size"
        )
    )


def _build_overlap_edges(listings: DataFrame, selectors: DataFrame) -> DataFrame:
    """Build one edge per alert and route or stop, preserving the full overlap graph's components.

    An alert that overlaps any earlier alert on a route or stop also overlaps the one that ends
    last, so it is linked to that one. Otherwise it is linked to the longest alert with the same
    start time.
    """
    targets = selectors.selectExpr(
        "alert_id", "stack(2, 'route', route_id, 'stop', stop_id) AS (kind, place)"
    ).filter("place <> ''")
    bounded_alerts = listings.filter("0 < active_start AND active_start < active_end")
    alert_targets = bounded_alerts.join(targets, "alert_id")
    target_key = ["source_id", "kind", "place"]
    longest_by_start = aggregate_by(
        alert_targets,
        [*target_key, "active_start"],
        longest="max(struct(active_end, id_entity))",
    )
    neighbours = look_back(
        longest_by_start,
        target_key,
        ["active_start"],
        TIME_BITS,
        earlier=max_before("longest"),
    )
    neighbour_id_expr = (
        "IF(active_start < earlier.active_end, earlier, longest).id_entity"
    )
    return alert_targets.join(neighbours, [*target_key, "active_start"]).selectExpr(
        "source_id", "id_entity AS a", f"{neighbour_id_expr} AS b"
    )

"""Reports on decoded snapshots, which retain details that the stored tables drop."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tramyard.feeds import CAUSE, EFFECT, ENTITY_FIELD_BY_FEED, EXPECTED_VERSION
from tramyard.functions.fields import (
    parse_entity_id,
    enum_name,
    literal,
    select_translation,
)
from tramyard.functions.times import MAX_EPOCH_SECONDS, epoch_seconds, feed_time
from tramyard.ingest.flatten import (
    ALERT_TEXT_FIELDS,
    TRIP_STATUS,
    FlattenOptions,
    explode_rows,
    flatten,
)
from tramyard.ingest.snapshots import get_feed_snapshots
from tramyard.operators.basics import aggregate_by
from tramyard.operators.ordered import last_before, look_back, max_before
from tramyard.schemas import ALERTS, STOP_TIME_UPDATES

_SNAPSHOT_KEY = ["load_id", "feed"]

_TRIPS_EXPR = "entity.trip_update.trip"
_STOPS_EXPR = "flatten(array_compact(entity.trip_update.stop_time_update))"
_POSITIONS_EXPR = "entity.vehicle.position"
_SELECTORS_EXPR = "flatten(array_compact(entity.alert.informed_entity))"

# One entry per record type: its feed, its array expression, and the profiled fields mapped to the
# defaults that ingestion stores when they are absent.
_PROFILED_FIELDS = (
    ("trip", _TRIPS_EXPR, {"trip_id": "''", "route_id": "''", "start_date": "''"}),
    (
        "trip",
        _STOPS_EXPR,
        {
            "stop_id": "''",
            "stop_sequence": "0",
            "arrival.delay": "0",
            "arrival.time": "0",
            "departure.delay": "0",
            "departure.time": "0",
        },
    ),
    ("vehicle", _POSITIONS_EXPR, {"latitude": "0", "bearing": "0", "speed": "0"}),
    ("alert", _SELECTORS_EXPR, {"route_type": "0"}),
)


def explode_entities(messages: DataFrame) -> DataFrame:
    """Return one row per entity with its type, numeric ID and a per-snapshot duplicate ID flag."""
    kind_cases = " ".join(
        f"WHEN e.{kind} IS NOT NULL THEN '{kind}'"
        for kind in ENTITY_FIELD_BY_FEED.values()
    )
    summary_expr = f"transform(entity, e -> struct(e.id, CASE {kind_cases} ELSE 'none' END AS kind))"
    return (
        messages.selectExpr(*_SNAPSHOT_KEY, "header_time", f"{summary_expr} AS outline")
        .dropDuplicates(_SNAPSHOT_KEY)
        .selectExpr(
            *_SNAPSHOT_KEY, "header_time", "posexplode(outline) AS (entity_pos, e)"
        )
        .selectExpr(
            *_SNAPSHOT_KEY,
            "entity_pos",
            "e.id AS entity_id",
            f"{parse_entity_id('e.id')} AS id_entity",
            # Rows are already partitioned by snapshot, so this window needs no extra shuffle.
            "count(e.id) OVER (PARTITION BY load_id, feed, e.id) > 1 AS id_repeated",
            "e.kind",
            f"{feed_time('header_time', earliest=0)} AS feed_time",
        )
    )


def versions(messages: DataFrame) -> DataFrame:
    """Return snapshot and entity counts and the load range per source, feed and format version."""
    snapshots = messages.selectExpr(
        *_SNAPSHOT_KEY,
        "source_id",
        "coalesce(feed_version, '') AS feed_version",
        "size(entity.id) AS n",
    ).distinct()
    return aggregate_by(
        snapshots,
        ["source_id", "feed", "feed_version"],
        unexpected=f"feed_version <> '{EXPECTED_VERSION}'",
        n_snapshots="count(*)",
        n_entities="sum(n)",
        first_load_id="min(load_id)",
        last_load_id="max(load_id)",
    )


def compute_freshness(messages: DataFrame, stale_after: int = 90) -> DataFrame:
    """Compute age at fetch and counts of unchanged or out-of-order timestamps per source and feed."""
    snapshots = messages.selectExpr(
        *_SNAPSHOT_KEY,
        "source_id",
        f"{epoch_seconds('fetched_at')} AS fetched",
        f"IF(header_time BETWEEN 1 AND {MAX_EPOCH_SECONDS}, header_time, NULL) AS published",
    ).distinct()
    with_previous_times = look_back(
        snapshots,
        ["source_id", "feed"],
        ["load_id"],
        previous=last_before("published"),
        highest=max_before("published"),
    )
    return aggregate_by(
        with_previous_times,
        ["source_id", "feed"],
        n_snapshots="count(*)",
        n_untimed="count_if(published IS NULL)",
        n_unchanged="count_if(published = previous)",
        n_late="count_if(published < highest)",
        n_stale=f"count_if(fetched - published > {stale_after})",
        mean_age="avg(fetched - published)",
        max_age="max(fetched - published)",
    )


def profile_field_presence(messages: DataFrame) -> DataFrame:
    """Count, per source and field, the records where it is absent or explicitly set to 0 or ''.

    Each snapshot is reduced to counts on the map side, so only counts are shuffled.
    """
    array_exprs, count_exprs = [], []
    for index, (feed, records_expr, defaults) in enumerate(_PROFILED_FIELDS):
        array_column = f"records_{index}"
        array_exprs.append(
            f"IF(feed = '{feed}', {records_expr}, NULL) AS {array_column}"
        )
        for field, default in defaults.items():
            values_expr = f"{array_column}.{field}"
            count_exprs.append(
                f"struct('{field}' AS field_name, array_size({array_column}) AS n_records, "
                f"array_size(array_compact({values_expr})) AS n_present, "
                f"array_size(filter({values_expr}, v -> v = {default})) AS n_default)"
            )
    snapshot_counts = (
        messages.selectExpr(*_SNAPSHOT_KEY, "source_id", *array_exprs)
        .selectExpr(
            *_SNAPSHOT_KEY, "source_id", f"inline(array({', '.join(count_exprs)}))"
        )
        .filter("n_records > 0")
        .distinct()
    )
    return aggregate_by(
        snapshot_counts,
        ["source_id", "field_name"],
        n_records="sum(n_records)",
        n_absent="sum(n_records - n_present)",
        n_default="sum(n_default)",
    )


def extract_alert_texts(
    messages: DataFrame, languages: Sequence[str] = ("it", "en")
) -> DataFrame:
    """Return each alert's texts per language, plus a header that falls back to untagged text."""
    alerts = explode_rows(get_feed_snapshots(messages, "alert"), ALERTS)
    language_expr = f"explode(array({', '.join(map(literal, languages))})) AS lang"
    header_with_fallback = select_translation(
        "e.alert.header_text", "lang", fallback_untagged=True
    )
    return alerts.selectExpr("*", language_expr).selectExpr(
        "load_id",
        "entity_pos",
        "lang",
        *(
            f"{select_translation(f'e.alert.{field}', 'lang')} AS {field}"
            for field in ALERT_TEXT_FIELDS
        ),
        f"{header_with_fallback} AS header_or_untagged",
    )


def extract_alert_periods(messages: DataFrame) -> DataFrame:
    """Return one row per alert active period, flagging those that contain the header timestamp."""
    alerts = explode_rows(get_feed_snapshots(messages, "alert"), ALERTS)
    start = "coalesce(period.start, 0)"
    end = "coalesce(period.end, 0)"
    is_active = f"{start} <= header_time AND ({end} = 0 OR header_time < {end})"
    periods = alerts.selectExpr(
        "*", "posexplode(e.alert.active_period) AS (period_pos, period)"
    )
    return periods.selectExpr(
        "load_id",
        "entity_pos",
        "period_pos",
        "e.id AS entity_id",
        f"{enum_name('e.alert.cause', CAUSE)} AS cause",
        f"{enum_name('e.alert.effect', EFFECT)} AS effect",
        f"{start} AS active_start",
        f"{end} AS active_end",
        f"IF(header_time IS NULL, NULL, {is_active}) AS in_force",
    )


def extract_raw_stop_updates(messages: DataFrame) -> DataFrame:
    """Return stop updates with nulls for absent values and both trip and stop schedule relationships."""
    options = FlattenOptions(keep_absent=True, own_stop_status=True)
    trip_columns = ("e.trip_update.trip.trip_id", f"{TRIP_STATUS} AS trip_relationship")
    stop_updates = flatten(
        get_feed_snapshots(messages, "trip"), STOP_TIME_UPDATES, options, *trip_columns
    )
    return stop_updates.selectExpr(
        "load_id",
        "entity_pos",
        "child_pos AS stop_pos",
        "trip_id",
        *(
            name
            for name in stop_updates.columns
            if name.startswith(("stop_", "arrival_", "departure_"))
        ),
        "trip_relationship",
        "schedule_relationship AS stop_relationship",
    )

"""Detect loads that deviate from their source's baseline for that time of day.

Baselines use the median and a quantile-based estimate of the standard deviation, which makes them
robust to outliers in the historical data.
"""

from pyspark.sql import DataFrame

from tramyard.analytics.arrivals import IS_PLAUSIBLE_DELAY
from tramyard.functions.fields import matching_labels
from tramyard.functions.times import EPOCH, epoch_seconds
from tramyard.operators.basics import aggregate_by, summarize_for_join, union_all

# Maps each load metric to its minimum standard deviation. Without this floor, any change in a
# zero-variance source would be flagged as an anomaly.
MEASURES = {
    "n_trips": 2,
    "n_alerts": 2,
    "n_vehicles": 2,
    "feed_age": 15,
    "mean_delay": 45,
}

# The interdecile range (p10 to p90) of a normal distribution, in standard deviations.
_SIGMAS_IN_MIDDLE_80 = 2.563

_HOUR_BAND = "hour(loaded_at) DIV 3"
_ALL_DAY = -1
_ALL_SOURCES = -2

# Prior strength for shrinkage: at this many loads, a baseline and its prior have equal weight.
_PRIOR_LOADS = 3


def compute_load_metrics(
    loads: DataFrame,
    trip_updates: DataFrame,
    stop_updates: DataFrame,
    alerts: DataFrame,
    positions: DataFrame,
) -> DataFrame:
    """Add each load's per-feed row counts, age of its oldest timestamped feed, and mean delay."""
    delays = aggregate_by(
        stop_updates.filter(f"arrival_time > 0 AND {IS_PLAUSIBLE_DELAY}"),
        ["trip_update_id AS oid"],
        delay="sum(arrival_delay)",
        n_delays="count(*)",
    )
    trips = trip_updates.join(delays, "oid", "left")
    feed_rows = union_all(
        [
            trips.selectExpr("load_id", "feed_time", "1 AS trip", "delay", "n_delays"),
            alerts.selectExpr("load_id", "feed_time", "1 AS alert"),
            positions.selectExpr("load_id", "feed_time", "1 AS vehicle"),
        ]
    )
    count_exprs = {
        "n_trips": "count(trip)",
        "n_alerts": "count(alert)",
        "n_vehicles": "count(vehicle)",
    }
    per_load = aggregate_by(
        feed_rows,
        ["load_id"],
        **count_exprs,
        oldest=f"min(nullif(feed_time, {EPOCH}))",
        mean_delay="sum(delay) / sum(n_delays)",
    )
    return loads.join(per_load, "load_id", "left").selectExpr(
        *loads.columns,
        *(f"coalesce({column}, 0) AS {column}" for column in count_exprs),
        f"{epoch_seconds('loaded_at')} - {epoch_seconds('oldest')} AS feed_age",
        "mean_delay",
    )


def fit_baselines(load_metrics: DataFrame) -> DataFrame:
    """Compute metric baselines (`usual`) per source and three-hour band, per source and globally."""
    baseline_exprs = []
    for metric in MEASURES:
        deciles = f"percentile_approx(double({metric}), array(0.1, 0.5, 0.9), 1000)"
        spread = f"({deciles}[2] - {deciles}[0]) / {_SIGMAS_IN_MIDDLE_80} AS spread"
        baseline_exprs.append(
            f"struct(count({metric}) AS n, {deciles}[1] AS centre, {spread}) AS {metric}"
        )
    grouping_levels = (
        f"source_id, {_HOUR_BAND}, source_id, {_ALL_DAY}L, NULL, {_ALL_SOURCES}L"
    )
    stacked = load_metrics.selectExpr(
        *MEASURES, f"stack(3, {grouping_levels}) AS (source_id, band)"
    )
    return aggregate_by(
        stacked, ["source_id", "band"], usual=f"struct({', '.join(baseline_exprs)})"
    )


def score_loads(
    load_metrics: DataFrame, baselines: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Add `anomaly_score`, the largest absolute z-score of a load, `is_anomaly` and `reasons`.

    `reasons` holds labels such as 'n_trips:low' for the metrics beyond `threshold`. Each band's
    baseline is shrunk towards the source baseline, which is shrunk towards the global one, so every
    load gets a score. `anomaly_score` and `is_anomaly` are null only if there are no baselines.
    """
    global_baseline = (
        baselines.filter(f"band = {_ALL_SOURCES}").select("usual").scalar()
    )
    source_baselines = summarize_for_join(
        baselines,
        ["source_id"],
        bands="map_from_entries(collect_list(struct(band, usual)))",
    )
    baseline_levels = f"array(try_element_at(bands, {_ALL_DAY}L), try_element_at(bands, {_HOUR_BAND}))"
    z_scores, reasons = {}, {}
    for metric, min_spread in MEASURES.items():
        z_scores[
            f"z_{metric}"
        ] = f"""aggregate(
            filter({baseline_levels}.{metric}, own -> own.n > 0), overall.{metric},
            (wider, own) -> {_shrink_baseline("own", "wider")},
            usual -> ({metric} - usual.centre) / greatest(usual.spread, {min_spread}))"""
        reasons[f"{metric}:low"] = f"z_{metric} < -{threshold}"
        reasons[f"{metric}:high"] = f"z_{metric} > {threshold}"
    max_abs_z = f"greatest({', '.join(f'abs({column})' for column in z_scores)})"
    return (
        load_metrics.join(source_baselines, "source_id", "left")
        .withColumn("overall", global_baseline)
        .selectExpr("*", *(f"{expr} AS {column}" for column, expr in z_scores.items()))
        .selectExpr(
            *load_metrics.columns,
            f"{max_abs_z} AS anomaly_score",
            f"{max_abs_z} > {threshold} AS is_anomaly",
            f"{matching_labels(reasons)} AS reasons",
        )
    )


def _shrink_baseline(baseline: str, prior: str) -> str:
    """Build SQL that shrinks `baseline` towards `prior`, more strongly for smaller samples.

    The squared shift of the centre is added to the variance, so a new source is not flagged just
    for differing from the others.
    """
    prior_weight = f"({_PRIOR_LOADS} / ({baseline}.n + {_PRIOR_LOADS}))"
    shift = f"{prior_weight} * ({prior}.centre - {baseline}.centre)"
    variance = f"(1 - {prior_weight}) * pow({baseline}.spread, 2) + {prior_weight} * pow({prior}.spread, 2)"
    spread = f"sqrt({variance} + pow({shift}, 2))"
    return f"struct({baseline}.n AS n, {baseline}.centre + {shift} AS centre, {spread} AS spread)"

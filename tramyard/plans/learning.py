"""Jobs that train models on historical data and apply them."""

from pyspark.sql import DataFrame, SparkSession

from tramyard.analytics.alerts import ALERT_KEY, get_latest_alerts
from tramyard.analytics.arrivals import RUN_KEY
from tramyard.models import anomalies, route_shapes
from tramyard.models.alert_cause import HAS_CAUSE, CauseModel
from tramyard.models.route_profiles import cluster_profiles, build_delay_profiles
from tramyard.models.run_delay import DelayModel, get_completed_runs
from tramyard.session import materialize
from tramyard.sources.dataset import Dataset

# The most recent data is held out from training so that predictions can be evaluated on it.
HOLDOUT_INTERVAL = "INTERVAL 72 HOURS"


def run_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the final delay of each run in the last three days from its first report."""
    data = Dataset(spark, data_dir)
    cutoff = (
        data["feed_loads"].selectExpr(f"max(loaded_at) - {HOLDOUT_INTERVAL}").scalar()
    )
    runs = get_completed_runs(
        data["trip_updates"], data["stop_time_updates"], data["route_stops"]
    )
    runs = materialize(runs.withColumn("held_out", runs.feed_time > cutoff))
    model = DelayModel.fit(runs.filter("NOT held_out"))
    predictions = model.predict(runs.filter("held_out"))
    return predictions.select(
        *RUN_KEY, "first_delay", "actual_delay", "predicted_delay"
    )


def alert_cause_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cause from the alert text, for unlabelled alerts and a test set of recent ones."""
    alert_snapshots = Dataset(spark, data_dir)["alerts"]
    cutoff = alert_snapshots.selectExpr(f"max(feed_time) - {HOLDOUT_INTERVAL}").scalar()
    subset = f"""CASE WHEN NOT ({HAS_CAUSE}) THEN 'unlabelled'
                      WHEN feed_time > cutoff THEN 'test'
                      ELSE 'training' END AS subset"""
    alerts = get_latest_alerts(
        alert_snapshots, "cause", "header_text", "description_text", "feed_time"
    )
    alerts = materialize(alerts.withColumn("cutoff", cutoff).selectExpr("*", subset))
    model = CauseModel.fit(alerts.filter("subset = 'training'"))
    predictions = model.predict(alerts.filter("subset <> 'training'"))
    return predictions.select(*ALERT_KEY, "subset", "cause", "predicted_cause")


def route_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster routes into four groups by their time-of-day delay profile."""
    data = Dataset(spark, data_dir)
    return cluster_profiles(
        build_delay_profiles(data["trip_updates"], data["stop_time_updates"])
    )


def feed_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each load's size, age and delay against the baseline for its source and hour."""
    data = Dataset(spark, data_dir)
    tables = (
        "feed_loads",
        "trip_updates",
        "stop_time_updates",
        "alerts",
        "vehicle_positions",
    )
    load_metrics = materialize(
        anomalies.compute_load_metrics(*(data[table] for table in tables))
    )
    return anomalies.score_loads(
        load_metrics, materialize(anomalies.fit_baselines(load_metrics))
    )


def route_shape_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each route's shape from vehicle positions, with a point about every 50 metres."""
    data = Dataset(spark, data_dir)
    legs = route_shapes.build_route_legs(data["route_stops"], data["stops"])
    matched_fixes = materialize(
        route_shapes.match_fixes_to_legs(data["vehicle_positions"], legs)
    )
    return route_shapes.infer_shapes(matched_fixes, legs)


def route_shape_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each run's deviation from its route's inferred shape, and flag off-route runs."""
    data = Dataset(spark, data_dir)
    legs = route_shapes.build_route_legs(data["route_stops"], data["stops"])
    matched_fixes = materialize(
        route_shapes.match_fixes_to_legs(data["vehicle_positions"], legs)
    )
    return route_shapes.detect_route_deviations(
        matched_fixes, route_shapes.infer_shapes(matched_fixes, legs)
    )

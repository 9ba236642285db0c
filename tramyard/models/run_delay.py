"""Predict a run's final delay from its first report.

Delay accumulates at a rate (`pace`) that depends on the route and the time of day. The model
therefore predicts the change from the first delay (`drift`) as a linear function of the remaining
scheduled time.
"""

from dataclasses import dataclass
from math import pi

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tramyard.analytics.arrivals import (
    OBSERVED_WITHIN_SECONDS,
    IS_PLAUSIBLE_DELAY,
    RUN_KEY,
    get_predictions,
)
from tramyard.functions.times import SECONDS_PER_DAY, epoch_seconds
from tramyard.operators.basics import aggregate_by
from tramyard.session import materialize

# Prior strength: after this many runs, a route or feature estimate has the same weight as its prior.
_PRIOR_RUNS = 3

_DAY_ANGLE = f"pmod(arrival_time, {SECONDS_PER_DAY}) * {2 * pi / SECONDS_PER_DAY}D"
_FEATURES = (
    "first_delay",
    "to_go",
    "to_go * pace",
    *(
        f"to_go * {trig_fn}({n} * {_DAY_ANGLE})"
        for n in (1, 2)
        for trig_fn in ("sin", "cos")
    ),
)


def get_completed_runs(
    trip_updates: DataFrame, stop_updates: DataFrame, route_stops: DataFrame
) -> DataFrame:
    """Return runs tracked across multiple loads to an observed arrival, with its `actual_delay`.

    The other columns come from the first report; `to_go` is the remaining scheduled time in
    thousands of seconds. Delays of 0 are excluded because missing delays are also stored as 0.
    """
    reports = get_predictions(trip_updates, stop_updates).filter(
        f"arrival_delay <> 0 AND {IS_PLAUSIBLE_DELAY}"
    )
    report_struct = "struct(load_id, oid, feed_time, route_id, stop_sequence, arrival_time, arrival_delay)"
    runs = (
        aggregate_by(
            reports,
            RUN_KEY,
            opening=f"min({report_struct})",
            closing=f"max({report_struct})",
        )
        .filter("closing.load_id > opening.load_id")
        .filter(
            f"closing.arrival_time <= {epoch_seconds('closing.feed_time')} + {OBSERVED_WITHIN_SECONDS}"
        )
        .selectExpr(*RUN_KEY, "opening.*", "closing.arrival_delay AS actual_delay")
        .withColumnRenamed("arrival_delay", "first_delay")
    )
    remaining_seconds = (
        "max(offset_seconds) OVER (PARTITION BY route_id) - offset_seconds"
    )
    schedule = route_stops.selectExpr(
        "route_id", "stop_sequence", f"({remaining_seconds}) / 1000 AS to_go"
    )
    return runs.join(schedule, ["route_id", "stop_sequence"], "left").fillna(
        {"to_go": 0.0}
    )


@dataclass(frozen=True)
class DelayModel:
    """A linear delay model, with the per-route totals used to compute its `pace` feature."""

    overall_pace: float
    route_totals: DataFrame
    regression: LinearRegressionModel | None

    @classmethod
    def fit(cls, runs: DataFrame, num_refits: int = 2) -> "DelayModel":
        """Train on completed runs. Each fit accumulates the normal equations in a single pass.

        Refits use iteratively reweighted least squares: weighting each run by its inverse error
        approximates least absolute error, so a few outliers such as breakdowns do not inflate every
        prediction. Regularization is stronger with fewer runs. With no runs, the model predicts
        that the first delay stays unchanged.
        """
        runs = runs.selectExpr("*", "double(actual_delay - first_delay) AS drift")
        sum_exprs = {"gain": "sum(drift * to_go)", "exposure": "sum(to_go * to_go)"}
        route_totals = aggregate_by(runs, ["route_id"], **sum_exprs)
        totals = runs.selectExpr("count(*)", "stddev_pop(drift)", *sum_exprs.values())
        n_runs, drift_stddev, gain, exposure = totals.first()
        overall_pace = gain / exposure if exposure else 0.0
        if not n_runs:
            return cls(overall_pace, route_totals, None)

        # Exclude each run from its own route's pace to avoid target leakage.
        leave_one_out = runs.join(route_totals, "route_id", "left").withColumns(
            {
                "gain": expr("gain - drift * to_go"),
                "exposure": expr("exposure - to_go * to_go"),
            }
        )
        training_data = materialize(
            _with_features(leave_one_out, overall_pace).select("features", "drift")
        )
        reg_param = drift_stddev * _PRIOR_RUNS / n_runs
        estimator = LinearRegression(
            labelCol="drift", weightCol="weight", solver="normal", regParam=reg_param
        )
        regression = estimator.fit(training_data.withColumn("weight", lit(1.0)))
        for _ in range(num_refits):
            weight = "1 / greatest(abs(drift - prediction), 10) AS weight"
            weighted_data = regression.transform(training_data).selectExpr(
                "features", "drift", weight
            )
            regression = estimator.fit(weighted_data)
        return cls(overall_pace, route_totals, regression)

    def predict(self, runs: DataFrame) -> DataFrame:
        """Add `predicted_delay`, using only data from each run's first report."""
        if self.regression is None:
            return runs.selectExpr("*", "double(first_delay) AS predicted_delay")
        features_df = _with_features(
            runs.join(self.route_totals, "route_id", "left"), self.overall_pace
        )
        return self.regression.transform(features_df).selectExpr(
            *runs.columns, "first_delay + prediction AS predicted_delay"
        )


def _with_features(runs: DataFrame, overall_pace: float) -> DataFrame:
    prior_gain = _PRIOR_RUNS * overall_pace
    pace = f"(coalesce(gain, 0) + {prior_gain}D) / (coalesce(exposure, 0) + {_PRIOR_RUNS}) AS pace"
    features = array_to_vector(expr(f"array({', '.join(_FEATURES)})"))
    return runs.selectExpr("*", pace).withColumn("features", features)

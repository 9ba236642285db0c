"""Approximate aggregations using sketches whose size is independent of the data volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tramyard.analytics.arrivals import HAS_RUN_KEY, RUN_KEY, join_stop_updates
from tramyard.functions.fields import literal
from tramyard.operators.basics import aggregate_by


def estimate_delay_quantiles(
    trip_updates: DataFrame, stop_updates: DataFrame, accuracy: int = 5000
) -> DataFrame:
    """Estimate each route's p50, p90 and p99 delay, with a rank error of about 1 / `accuracy`."""
    predictions = stop_updates.filter("arrival_time > 0 AND arrival_delay IS NOT NULL")
    return aggregate_by(
        join_stop_updates(trip_updates, predictions),
        ["coalesce(route_id, '') AS route_id"],
        n_predictions="count(*)",
        delays=f"percentile_approx(arrival_delay, array(0.5, 0.9, 0.99), {accuracy})",
    ).selectExpr(
        "route_id",
        "n_predictions",
        "delays[0] AS p50_delay",
        "delays[1] AS p90_delay",
        "delays[2] AS p99_delay",
    )


def build_daily_run_sketches(
    trip_updates: DataFrame, stop_updates: DataFrame, precision: int = 13
) -> DataFrame:
    """Build a HyperLogLog sketch of the runs that served each stop on each day.

    A sketch has at most 2 ** `precision` registers; the default gives an error of about 1.2%.
    """
    runs = trip_updates.filter(HAS_RUN_KEY).selectExpr(
        "oid", "date(feed_time) AS feed_date", f"xxhash64({', '.join(RUN_KEY)}) AS run"
    )
    stop_calls = join_stop_updates(runs, stop_updates.filter("stop_id <> ''"))
    return aggregate_by(
        stop_calls, ["stop_id", "feed_date"], sketch=f"hll_sketch_agg(run, {precision})"
    )


def estimate_distinct_runs(sketches: DataFrame) -> DataFrame:
    """Estimate distinct runs per stop, by day and across all days, from the daily sketches."""
    labelled = sketches.selectExpr(
        "*", "explode(array(string(feed_date), 'all')) AS day_label"
    )
    merged = aggregate_by(
        labelled, ["stop_id", "day_label"], sketch="hll_union_agg(sketch)"
    )
    # Union each sketch with itself, as an unmerged sketch's estimate depends on insertion order.
    estimate = "hll_sketch_estimate(hll_union(sketch, sketch))"
    return merged.selectExpr("stop_id", "day_label", f"{estimate} AS approx_runs")


def find_busiest_stops(stop_updates: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Find the stops that account for at least `min_share` of the stop updates with a stop id.

    The first pass uses 1 / `min_share` counters to find a superset of these heavy hitters. The
    second pass counts each candidate and groups all other stops together, so the counts are exact.
    """
    with_stop_id = stop_updates.filter("stop_id <> ''")
    (candidates,) = with_stop_id.freqItems(["stop_id"], min_share).first()
    is_candidate = f"stop_id IN ({', '.join(map(literal, candidates or ['']))})"
    counts = aggregate_by(
        with_stop_id, [f"IF({is_candidate}, stop_id, NULL) AS stop_id"], n="count(*)"
    )
    return (
        counts.withColumn("n_total", counts.select(F.sum("n")).scalar())
        .filter(f"stop_id IS NOT NULL AND n >= {min_share} * n_total")
        .withColumnRenamed("n", "approx_rows")
    )

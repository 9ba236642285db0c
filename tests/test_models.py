"""Test the models on held-out data and on synthetic cases with known results."""

import math
import random
from collections import Counter
from itertools import islice, product
from string import ascii_lowercase

import pytest

from tests.builders import after_noon, make_df, table, write_dataset
from tests.compare import assert_same_rows, query_duckdb, collect_dicts, collect_tuples
from tramyard.models.alert_cause import CauseModel
from tramyard.models.route_profiles import cluster_profiles
from tramyard.models.run_delay import DelayModel, get_completed_runs
from tramyard.plans import learning
from tramyard.plans.statements import load_statement
from tramyard.sources.dataset import Dataset

DELAY_BAND_COLUMNS = ["morning_delay", "midday_delay", "evening_delay", "night_delay"]
METRES_PER_DEGREE = 111_195
RARE_WORDS = "nevischio grandine bufera gelicidio burrasca nebbia alluvione temporale"


def test_delay_model_scores_exactly_the_recent_completed_runs(spark, data_dir):
    expected_sql = f"""
        SELECT source_id, trip_id, trip_start_date,
               opening.arrival_delay AS first_delay, closing.arrival_delay AS actual_delay
        FROM (SELECT p.source_id, p.trip_id, p.trip_start_date,
                     first(p ORDER BY load_id, p.oid) AS opening,
                     last(p ORDER BY load_id, p.oid) AS closing
              FROM ({load_statement("shared/predictions")}) p
              JOIN trip_updates t ON t.oid = p.trip_update_id
              WHERE arrival_delay <> 0 AND arrival_delay BETWEEN -3000 AND 3000
              GROUP BY ALL HAVING max(load_id) > min(load_id))
        WHERE closing.arrival_time <= epoch(closing.feed_time) + 90
          AND opening.feed_time > (SELECT max(loaded_at) - INTERVAL 72 HOURS FROM feed_loads)"""
    rows = collect_dicts(learning.run_delay_model(spark, data_dir))
    assert all(math.isfinite(row.pop("predicted_delay")) for row in rows)
    assert_same_rows(rows, query_duckdb(data_dir, expected_sql))


def test_delay_model_beats_first_delay_baseline(spark, large_sample_dir):
    [(model_mae, baseline_mae)] = collect_tuples(
        learning.run_delay_model(spark, large_sample_dir),
        "avg(abs(predicted_delay - actual_delay))",
        "avg(abs(first_delay - actual_delay))",
    )
    assert model_mae < 0.9 * baseline_mae


def test_delay_prediction_is_independent_of_label_and_other_runs(spark, sample_dir):
    dataset = Dataset(spark, sample_dir)
    runs_df = get_completed_runs(
        dataset["trip_updates"], dataset["stop_time_updates"], dataset["route_stops"]
    )
    model = DelayModel.fit(runs_df.where("source_id = 1"))
    expected_df = model.predict(runs_df).where("source_id = 2").drop("actual_delay")
    assert model.regression is not None
    assert_same_rows(
        model.predict(runs_df.where("source_id = 2").drop("actual_delay")), expected_df
    )


def test_delay_model_handles_identical_training_rows(spark):
    schema = "route_id string, arrival_time bigint, to_go double, first_delay int, actual_delay int"
    runs_df = make_df(spark, schema, [(None, 1000, 0.0, 10, 40)] * 60)
    predictions_df = DelayModel.fit(runs_df).predict(runs_df.limit(1))
    assert predictions_df.first().predicted_delay == pytest.approx(40)


def test_delay_model_learns_from_small_training_sets(spark):
    schema = "route_id string, arrival_time bigint, to_go double, first_delay int, actual_delay int"
    rows = [(f"R{n % 3}", 4000 * n, n % 7 / 2, n, n + 50 * (n % 7)) for n in range(40)]
    holdout_df = make_df(spark, schema, rows[20:])

    def compute_mae(training_rows: list[tuple]) -> float:
        predictions_df = DelayModel.fit(make_df(spark, schema, training_rows)).predict(
            holdout_df
        )
        return collect_tuples(
            predictions_df, "avg(abs(predicted_delay - actual_delay))"
        )[0][0]

    assert 3 * compute_mae(rows[:20]) < compute_mae(rows[3:4]) < compute_mae([])


def test_cause_model_retains_rare_words_in_large_vocabulary(spark):
    words = ("".join(letters) for letters in product(ascii_lowercase, repeat=4))
    common_text = " ".join(islice(words, 270_000))
    labelled_rows = [
        {"cause": cause, "description_text": common_text}
        for cause in ("STRIKE", "WEATHER")
    ]
    labelled_rows += [{"cause": "STRIKE"}] * 2 + [
        {"cause": "WEATHER", "header_text": RARE_WORDS}
    ]
    unlabelled_df = table(spark, "alerts", [{"header_text": RARE_WORDS}])
    predictions_df = CauseModel.fit(table(spark, "alerts", labelled_rows)).predict(
        unlabelled_df
    )
    assert collect_tuples(predictions_df, "predicted_cause") == [("WEATHER",)]


def test_cause_model_scores_recent_and_unlabelled_alerts(spark, data_dir):
    expected_sql = f"""
        SELECT source_id, id_entity, cause,
               CASE WHEN cause IS NULL OR cause IN ('', 'UNKNOWN_CAUSE') THEN 'unlabelled'
                    WHEN feed_time > (SELECT max(feed_time) - INTERVAL 72 HOURS FROM alerts)
                    THEN 'test' END AS subset
        FROM ({load_statement("shared/latest_alerts")}) WHERE subset IS NOT NULL"""
    predictions_df = learning.alert_cause_classifier(spark, data_dir).where(
        "predicted_cause <> ''"
    )
    assert_same_rows(
        predictions_df.drop("predicted_cause"), query_duckdb(data_dir, expected_sql)
    )


def test_cause_model_beats_majority_class_baseline(spark, large_sample_dir):
    test_df = learning.alert_cause_classifier(spark, large_sample_dir).where(
        "subset = 'test'"
    )
    pairs = collect_tuples(test_df, "cause", "predicted_cause")
    majority_count = max(Counter(cause for cause, _ in pairs).values())
    assert sum(
        cause == predicted for cause, predicted in pairs
    ) > majority_count + 0.4 * len(pairs)


def test_cause_model_ignores_case_and_predicts_null_without_training_data(spark):
    labelled_rows = [
        {"cause": "WEATHER", "description_text": "neve e ghiaccio"},
        {"cause": "STRIKE", "header_text": "sciopero del personale"},
        {"cause": "STRIKE"},
    ]
    texts = ["NEVE 🌨", "Sciopero!", None]
    unlabelled_df = table(
        spark, "alerts", [{"oid": n, "header_text": t} for n, t in enumerate(texts)]
    )
    for training_rows, expected_causes in (
        (labelled_rows, ["WEATHER", "STRIKE", "STRIKE"]),
        ([], [None] * 3),
    ):
        predictions_df = CauseModel.fit(table(spark, "alerts", training_rows)).predict(
            unlabelled_df
        )
        assert collect_tuples(predictions_df, "oid", "predicted_cause") == list(
            enumerate(expected_causes)
        )


def test_profiles_match_sql_and_cluster_at_least_as_tightly_as_quartiles(
    spark, data_dir
):
    profiles_sql = """
        SELECT route_id,
               coalesce(avg(delay) FILTER (hour BETWEEN 6 AND 10), avg(delay)) AS morning_delay,
               coalesce(avg(delay) FILTER (hour BETWEEN 11 AND 14), avg(delay)) AS midday_delay,
               coalesce(avg(delay) FILTER (hour BETWEEN 15 AND 20), avg(delay)) AS evening_delay,
               coalesce(avg(delay) FILTER (hour < 6 OR hour > 20), avg(delay)) AS night_delay
        FROM (SELECT route_id, arrival_delay AS delay, arrival_time // 3600 % 24 AS hour
              FROM trip_updates t JOIN stop_time_updates ON trip_update_id = t.oid
              WHERE arrival_time > 0 AND delay BETWEEN -3000 AND 3000 AND route_id <> '')
        GROUP BY 1"""
    clustered_df = learning.route_profile_clusters(spark, data_dir)
    assert_same_rows(
        clustered_df.drop("cluster_id"), query_duckdb(data_dir, profiles_sql)
    )

    routes = clustered_df.toPandas()
    routes = routes.assign(total=routes[DELAY_BAND_COLUMNS].sum(axis=1)).sort_values(
        ["total", "route_id"]
    )
    routes["quartile"] = [4 * n // len(routes) for n in range(len(routes))]

    def compute_inertia(group_col: str) -> float:
        return (
            (
                (
                    routes[DELAY_BAND_COLUMNS]
                    - routes.groupby(group_col)[DELAY_BAND_COLUMNS].transform("mean")
                )
                ** 2
            )
            .sum()
            .sum()
        )

    assert set(routes.cluster_id) <= {0, 1, 2, 3}
    assert compute_inertia("cluster_id") <= compute_inertia("quartile")
    centroids = routes.groupby("cluster_id")[DELAY_BAND_COLUMNS].mean()
    for _, route in routes.iterrows():
        distances = ((centroids - route[DELAY_BAND_COLUMNS].astype(float)) ** 2).sum(
            axis=1
        )
        assert distances.idxmin() == route.cluster_id


def test_identical_profiles_share_a_cluster(spark):
    schema = ", ".join(
        ["route_id string", *(f"{band} double" for band in DELAY_BAND_COLUMNS)]
    )
    profiles_df = make_df(
        spark, schema, [(f"R{n}", -1e-7, 2.0, 3.0, 4.0) for n in range(9)]
    )
    assert cluster_profiles(profiles_df).select("cluster_id").distinct().count() == 1


def test_anomaly_baseline_is_per_source_and_time_of_day(spark, tmp_path):
    loads, trips = [], []

    def add_load(
        source_id: int, offset_seconds: float, n_trips: int, age: int = 5
    ) -> int:
        load = {"load_id": len(loads), "source_id": source_id}
        loads.append(load | {"loaded_at": after_noon(offset_seconds)})
        for _ in range(n_trips):
            trips.append(
                load
                | {"oid": len(trips), "feed_time": after_noon(offset_seconds - age)}
            )
        return load["load_id"]

    midnight_offset = 12 * 3600
    for n in range(60):
        add_load(1, 30 * n, 40 + n % 5)
        add_load(1, midnight_offset + 30 * n, n % 3)
        add_load(2, 30 * n, 2)
    expected = [
        (add_load(1, 2000, 2), ["n_trips:low"]),
        (add_load(1, midnight_offset + 2000, 40), ["n_trips:high"]),
        (add_load(2, 2000, 2, age=900), ["feed_age:high"]),
    ]
    add_load(3, 0, 500)
    for n in range(9):
        add_load(4, 30 * n, 300 + n)
    expected.append((add_load(4, 300, 300, age=600), ["feed_age:high"]))

    dataset_dir = write_dataset(tmp_path, feed_loads=loads, trip_updates=trips)
    scored_df = learning.feed_anomaly_detection(spark, dataset_dir)

    assert scored_df.count() == len(loads)
    assert (
        collect_tuples(scored_df.where("is_anomaly"), "load_id", "reasons") == expected
    )
    assert scored_df.where("anomaly_score IS NULL").isEmpty()


def test_anomaly_rate_is_low_on_sample_data(spark, large_sample_dir):
    scored_df = learning.feed_anomaly_detection(spark, large_sample_dir)
    [(anomaly_rate,)] = collect_tuples(scored_df, "avg(int(is_anomaly))")
    assert 0 < anomaly_rate < 0.1


def curve_offset(east: float) -> float:
    return 300 * math.sin(math.pi * east / 2000)


def write_curved_route_dataset(
    output_dir, offsets_by_trip: dict[str, dict[int, float]], steps: range = range(10)
) -> str:
    """Write runs along a curve between two stops, with per-step northward offsets in metres."""
    rng, positions = random.Random(2), []
    for (trip_id, offsets), step in product(offsets_by_trip.items(), steps):
        east = 200 * (step + rng.random())
        north = curve_offset(east) + rng.gauss(0, 4) + offsets.get(step, 0)
        positions.append(
            {
                "oid": len(positions),
                "source_id": 1,
                "trip_id": trip_id,
                "trip_start_date": "20250310",
                "route_id": "R9" if trip_id == "unknown" else "R1",
                "feed_time": after_noon(30 * step),
                "position_latitude": north / METRES_PER_DEGREE,
                "position_longitude": 8 + east / METRES_PER_DEGREE,
            }
        )
    stop_longitudes = {"A": 8.0, "unplaced": None, "B": 8 + 2000 / METRES_PER_DEGREE}
    return write_dataset(
        output_dir,
        vehicle_positions=positions,
        stops=[
            {"stop_id": s, "stop_lat": 0.0, "stop_lon": lon}
            for s, lon in stop_longitudes.items()
        ],
        route_stops=[
            {"route_id": "R1", "stop_sequence": n, "stop_id": s}
            for n, s in enumerate(stop_longitudes, 1)
        ],
    )


def compute_max_shape_error(spark, dataset_dir: str) -> float:
    points = collect_tuples(
        learning.route_shape_points(spark, dataset_dir), "longitude - 8", "latitude"
    )
    assert len(points) == 40
    return max(
        abs(y * METRES_PER_DEGREE - curve_offset(x * METRES_PER_DEGREE))
        for x, y in points
    )


@pytest.mark.parametrize(("n_clean", "metres"), [(60, 15), (8, 75)])
def test_shape_inference_fits_curve_and_distinguishes_detours_from_gps_outliers(
    spark, tmp_path, n_clean, metres
):
    off_path_trips = {
        "detour": {4: -400, 5: -450, 6: -400},
        "glitch": {3: 6000, 4: -5000, 8: 500},
    }
    on_path_trips = {f"T{n}": {} for n in range(n_clean)} | {"unknown": {}}
    dataset_dir = write_curved_route_dataset(tmp_path, off_path_trips | on_path_trips)
    assert compute_max_shape_error(spark, dataset_dir) <= metres

    runs_df = learning.route_shape_inference(spark, dataset_dir)
    *clean, detour, glitch, unknown = collect_tuples(
        runs_df, "trip_id", "n_off_path", "left_route"
    )
    assert [run[1:] for run in clean] == [(0, False)] * n_clean
    assert (detour, glitch) == (("detour", 3, True), ("glitch", 3, False))
    assert unknown == ("unknown", 0, None)


def test_shape_inference_interpolates_gaps_and_leaves_single_run_unclassified(
    spark, tmp_path
):
    dataset_dir = write_curved_route_dataset(
        tmp_path, {"lone": {}}, steps=range(1, 10, 3)
    )
    assert compute_max_shape_error(spark, dataset_dir) <= 75
    runs_df = learning.route_shape_inference(spark, dataset_dir)
    assert collect_tuples(runs_df, "n_fixes", "n_judged", "left_route") == [
        (3, 0, None)
    ]

"""Test the DataFrame operators against naive reference implementations."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_df
from tests.compare import assert_same_rows, query_duckdb, collect_tuples
from tramyard.analytics import network
from tramyard.analytics.arrivals import segment_travel_times
from tramyard.functions.geo import haversine_metres
from tramyard.operators import ordered
from tramyard.operators.basics import latest, prefilter_by_key_ranges
from tramyard.operators.components import connected_components
from tramyard.operators.proximity import with_grid_cell, explode_nearby_cells
from tramyard.operators.search import shortest_paths
from tramyard.plans.statements import load_statement
from tramyard.session import temporary_conf
from tramyard.sources.dataset import Dataset

hypothesis_settings = settings(
    max_examples=12, deadline=None, derandomize=True, database=None
)

keys = st.sampled_from(["a", "a", "b", None])
# Generate positive and negative timestamps near chunk boundaries.
boundary_time_strategy = st.builds(
    lambda chunk, offset: (chunk << ordered.TIME_BITS) + offset,
    st.integers(-2, 3),
    st.integers(-8, 8),
)
series_strategy = st.dictionaries(
    st.tuples(keys, boundary_time_strategy), st.none() | st.integers(-9, 9), min_size=25
)


def make_series_df(spark, values: dict):
    return make_df(
        spark, "k string, t bigint, v int", [(*key, v) for key, v in values.items()]
    )


@hypothesis_settings
@given(
    values=series_strategy,
    by=st.sampled_from([["k"], []]),
    order=st.sampled_from(["t", "~t"]),
)
def test_running_aggregates_match_window_functions(spark, values, by, order):
    df = make_series_df(spark, values)
    partition_clause = "PARTITION BY k" if by else ""
    frame_clause = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    over_clause = f"OVER ({partition_clause} ORDER BY {order}, k {frame_clause})"
    result_df = ordered.look_back(
        df,
        by,
        [order, "k"],
        ordered.TIME_BITS,
        a=ordered.last_before("v"),
        b=ordered.max_before("v"),
        c=ordered.sum_before("v"),
    )
    window_exprs = (
        f"last(v, true) {over_clause} AS a",
        f"max(v) {over_clause} AS b",
        f"sum(v) {over_clause} AS c",
    )
    assert_same_rows(result_df, df.selectExpr("*", *window_exprs))


@hypothesis_settings
@given(values=series_strategy, reach=st.sampled_from([1, 5, 40_000]))
def test_with_previous_finds_preceding_row_within_tolerance(spark, values, reach):
    result_df = ordered.with_previous(make_series_df(spark, values), ["k"], "t", reach)
    assert len(rows := collect_tuples(result_df, "k", "t", "previous.t AS p")) == len(
        values
    )
    for key, time, previous_time in rows:
        candidate_times = [
            t for k, t in values if k == key and time - reach <= t < time
        ]
        assert previous_time == max(candidate_times, default=None)


@hypothesis_settings
@given(
    history=series_strategy,
    probes=series_strategy,
    reach=st.sampled_from([1, 5, 20_000]),
)
def test_as_of_join_matches_latest_row_within_tolerance(spark, history, probes, reach):
    join_inputs = make_series_df(spark, probes).drop("v"), make_series_df(
        spark, history
    )
    joined_df = ordered.as_of_join(*join_inputs, ["k"], "t", reach)
    assert len(
        rows := collect_tuples(joined_df, "k", "t", "match.t AS m", "match.v")
    ) == len(probes)
    for key, time, match_time, value in rows:
        candidate_times = [
            t for k, t in history if key and k == key and time - reach <= t <= time
        ]
        assert (match_time, value) == (
            max(candidate_times, default=None),
            history.get((key, match_time)),
        )


@hypothesis_settings
@given(
    spans=st.lists(
        st.tuples(boundary_time_strategy, st.sampled_from([0, 0, 1, 3, 20_000])),
        min_size=12,
    ),
    gap=st.sampled_from([0, 2]),
)
def test_merge_spans_matches_sequential_interval_merge(spark, spans, gap):
    expected = []
    for start, length in sorted(spans):
        if expected and start <= expected[-1][1] + gap:
            merged_start, merged_end, count = expected.pop()
            expected.append((merged_start, max(merged_end, start + length), count + 1))
        else:
            expected.append((start, start + length, 1))
    rows = [("a", start, start + length, 1) for start, length in spans]
    spans_df = make_df(
        spark, "k string, span_start bigint, span_end bigint, n int", rows
    )
    assert (
        collect_tuples(ordered.merge_spans(spans_df, ["k"], gap, n="sum").drop("k"))
        == expected
    )


def test_latest_preserves_nulls_in_latest_row(spark):
    df = make_series_df(spark, {("a", 1): 5, ("a", 2): None, (None, 1): 7})
    assert collect_tuples(latest(df, ["k"], ["t"], ["v"])) == [(None, 7), ("a", None)]


def test_key_range_prefilter_keeps_all_matches_with_few_false_positives(spark):
    keys_df = make_df(
        spark, "id bigint", [(key,) for key in (-4000, None, 4990, 4993, 2**62)]
    )
    assert collect_tuples(
        prefilter_by_key_ranges(
            spark.range(-5000, 5000), keys_df.filter("id < 5000"), "id"
        )
    ) == [(key,) for key in (-4000, 4990, 4991, 4992, 4993)]
    assert prefilter_by_key_ranges(keys_df, keys_df, "id").count() == 4


@pytest.mark.parametrize("centre", [(43.0, 8.0), (89.998, 0.0), (0.0, 180.0)])
def test_grid_join_matches_each_nearby_pair_exactly_once(spark, centre):
    rng = random.Random(3)
    lon_spread = 180 if centre[0] > 89 else 0.01
    points = [
        (
            n,
            centre[0] - rng.uniform(0, 0.01),
            centre[1] + rng.uniform(-lon_spread, lon_spread),
        )
        for n in range(150)
    ]
    points = [(n, lat, (lon + 180) % 360 - 180) for n, lat, lon in points]
    left_df = make_df(spark, "a int, lat_a double, lon_a double", points)
    right_df = left_df.toDF("b", "lat_b", "lon_b")
    is_close = f"{haversine_metres('lat_a', 'lon_a', 'lat_b', 'lon_b')} <= 150"

    candidates_df = with_grid_cell(left_df, "lat_a", "lon_a", 150).join(
        explode_nearby_cells(right_df, "lat_b", "lon_b", 150), "cell"
    )

    expected = collect_tuples(left_df.join(right_df).filter(is_close), "a", "b")
    assert len(expected) > 2 * len(points)
    assert collect_tuples(candidates_df.filter(is_close), "a", "b") == expected


def test_connected_components_on_chain_star_and_sparse_graphs(spark):
    rng = random.Random(5)
    chain = rng.sample(range(-1000, 1000), 2000)
    edges = [(1, a, b) for a, b in pairwise(chain)] + [(2, 999, n) for n in range(500)]
    edges += [(3, rng.randrange(400), rng.randrange(400)) for _ in range(250)]

    neighbours, expected = defaultdict(set), {}
    for scope, a, b in edges:
        neighbours[scope, a].add((scope, b))
        neighbours[scope, b].add((scope, a))
    for root in sorted(neighbours):
        to_visit = [root]
        while to_visit:
            if (node := to_visit.pop()) not in expected:
                expected[node] = root[1]
                to_visit += neighbours[node]

    components_df = connected_components(
        make_df(spark, "scope int, a int, b int", edges), ["scope"]
    )
    assert collect_tuples(components_df) == sorted(
        (*node, c) for node, c in expected.items() if node[1] != c
    )


def test_connected_components_converges_on_long_chain(spark):
    edges_df = spark.range(50_000).selectExpr("id AS a", "id + 1 AS b")
    assert collect_tuples(
        connected_components(edges_df).groupBy("component").count()
    ) == [(0, 50_000)]


def test_shortest_paths_are_independent_of_links_per_pass(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    edges_df = segment_travel_times(
        dataset["trip_updates"], dataset["stop_time_updates"]
    ).selectExpr("from_stop_id AS stop_id", "to_stop_id", "median_seconds AS cost")
    paths_df = shortest_paths(
        edges_df, network.find_hub_stop(dataset["route_stops"]), links_per_pass=1
    )
    expected = query_duckdb(awkward_dir, load_statement("fastest_times_from_hub"))
    assert_same_rows(paths_df.withColumnRenamed("cost", "travel_seconds"), expected)


def test_hourly_reachability_is_independent_of_partitioning(spark, sample_dir):
    dataset = Dataset(spark, sample_dir)
    tables = (
        dataset["trip_updates"],
        dataset["stop_time_updates"],
        network.find_hub_stop(dataset["route_stops"]),
    )
    expected = query_duckdb(sample_dir, load_statement("hourly_reach_from_hub"))
    with temporary_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_same_rows(
            network.compute_hourly_reachability(dataset["feed_loads"], *tables),
            expected,
        )


def test_hourly_reachability_avoids_single_task_cogroup_search(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr("pyspark.sql.GroupedData.cogroup", None)
    dataset = Dataset(spark, awkward_dir)
    tables = (
        dataset["trip_updates"],
        dataset["stop_time_updates"],
        network.find_hub_stop(dataset["route_stops"]),
    )
    expected = query_duckdb(awkward_dir, load_statement("hourly_reach_from_hub"))
    assert_same_rows(
        network.compute_hourly_reachability(dataset["feed_loads"], *tables), expected
    )

"""Distributed shortest-path searches that iterate until convergence."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame

from tramyard.operators.basics import aggregate_by
from tramyard.session import create_scratch_dir, materialize_to_parquet

_LABEL_KEYS = ("search_id", "stop_id")


def shortest_paths(
    links: DataFrame, origins: DataFrame, links_per_pass: int = 8
) -> DataFrame:
    """Return the minimum `cost` to each `stop_id` reachable from `origins`.

    Ties are broken by the fewest `n_links`. `links` are directed edges from `stop_id` to
    `to_stop_id` with a non-negative `cost`. Each pass expands the frontier of newly improved stops
    by up to `links_per_pass` hops, with one join and one aggregation per hop.
    """
    scratch_dir = create_scratch_dir(links.sparkSession, "paths")
    links = materialize_to_parquet(links, f"{scratch_dir}/links")
    # Add zero-cost self-loops so that a pass also retains paths with fewer links.
    stops = links.selectExpr("to_stop_id AS stop_id").unionByName(origins).distinct()
    self_loops = stops.selectExpr(
        "stop_id", "stop_id AS to_stop_id", "0L AS price", "0 AS n_more"
    )
    link_edges = links.selectExpr(
        "stop_id", "to_stop_id", "cost AS price", "1 AS n_more"
    )
    edges = materialize_to_parquet(
        link_edges.unionByName(self_loops), f"{scratch_dir}/steps"
    )

    best = frontier = origins.selectExpr("stop_id", "0L AS cost", "0 AS n_links")
    min_cost_expr = "min(struct(cost + price AS cost, n_links + n_more AS n_links))"
    for n_passes in count(1):
        for _ in range(links_per_pass):
            relaxed = aggregate_by(
                frontier.join(edges, "stop_id"),
                ["to_stop_id AS stop_id"],
                way=min_cost_expr,
            )
            frontier = relaxed.select("stop_id", "way.*")
        labels = materialize_to_parquet(
            _merge_min_cost_labels(best, frontier, ["stop_id"]),
            f"{scratch_dir}/{n_passes}",
        )
        # Paths with fewer links were already expanded within this pass.
        unexpanded = labels.filter(
            f"improved AND n_links = {n_passes * links_per_pass}"
        )
        best = labels.drop("improved")
        frontier = unexpanded.drop("improved")
        if frontier.isEmpty():
            return best


def earliest_arrivals(
    stop_times: DataFrame,
    origins: DataFrame,
    run_keys: Sequence[str],
    boarding_seconds: int,
) -> DataFrame:
    """Return the minimum `travel_seconds` to each reachable `stop_id`, for a batch of searches.

    `origins` has `search_id`, `stop_id` and `travel_seconds`. `stop_times` has `search_id`, the
    `run_keys` columns, `stop_sequence`, `stop_id` and `seconds` since the search's departure time.
    Each pass finds the runs that can be boarded at newly improved stops and propagates arrival
    times to their downstream stops.
    """
    scratch_dir = create_scratch_dir(stop_times.sparkSession, "search")
    stop_times = materialize_to_parquet(stop_times, f"{scratch_dir}/calls")
    boarding_time = f"IF(seconds >= travel_seconds + {boarding_seconds}, seconds, NULL)"
    run_window = f"PARTITION BY search_id, {', '.join(run_keys)} ORDER BY stop_sequence"

    best = frontier = origins
    for n_passes in count(1):
        rides = stop_times.join(frontier, [*_LABEL_KEYS], "left").selectExpr(
            *_LABEL_KEYS,
            "seconds",
            f"min({boarding_time}) OVER ({run_window}) AS boarded",
        )
        # Reported times are not always monotonic along a run, so drop arrivals before boarding.
        arrivals = rides.filter("boarded <= seconds").selectExpr(
            *_LABEL_KEYS, "seconds AS travel_seconds"
        )
        labels = materialize_to_parquet(
            _merge_min_cost_labels(best, arrivals, _LABEL_KEYS),
            f"{scratch_dir}/{n_passes}",
        )
        best = labels.drop("improved")
        frontier = labels.filter("improved").drop("improved")
        if frontier.isEmpty():
            return best


def _merge_min_cost_labels(
    best: DataFrame, new_labels: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the minimum-cost label per key, and whether it `improved` on the one in `best`."""
    candidates = best.selectExpr("*", "false AS improved").unionByName(
        new_labels.selectExpr("*", "true AS improved")
    )
    sort_columns = ", ".join(
        column for column in candidates.columns if column not in keys
    )
    return aggregate_by(candidates, keys, label=f"min(struct({sort_columns}))").select(
        *keys, "label.*"
    )

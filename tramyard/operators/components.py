"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
depends on the logarithm of a component's size, not on its diameter, and the number of edges never
grows. Each step is an aggregation and an equi-join, so no component has to fit in a single task.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame

from tramyard.operators.basics import aggregate_by, summarize_for_join
from tramyard.session import create_scratch_dir, materialize_to_parquet

_BIDIRECTIONAL_EDGES = "stack(2, high, low, low, high) AS (node, neighbour)"


def connected_components(edges: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Label each `node` with the smallest node in its `component`, given edges from `a` to `b`.

    Edges are undirected, and components are computed separately for each value of `group_keys`.
    The result omits isolated nodes and the smallest node of each component.
    """
    scratch_dir = create_scratch_dir(edges.sparkSession, "components")
    canonical_edges = edges.filter("a <> b").selectExpr(
        *group_keys, "greatest(a, b) AS high", "least(a, b) AS low"
    )
    current_edges = materialize_to_parquet(canonical_edges, f"{scratch_dir}/0")
    for iteration in count(1):
        current_edges = materialize_to_parquet(
            _small_star(_large_star(current_edges, group_keys), group_keys),
            f"{scratch_dir}/{iteration}",
        )
        if _is_star_forest(current_edges, group_keys):
            return current_edges.selectExpr(
                *group_keys, "high AS node", "low AS component"
            )


def _large_star(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    adjacency = edges.selectExpr(*group_keys, _BIDIRECTIONAL_EDGES)
    min_neighbours = summarize_for_join(
        adjacency, [*group_keys, "node"], low="min(least(node, neighbour))"
    )
    larger_neighbours = adjacency.filter("neighbour > node").join(
        min_neighbours, [*group_keys, "node"]
    )
    return larger_neighbours.selectExpr(*group_keys, "neighbour AS high", "low")


def _small_star(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = summarize_for_join(
        edges, [*group_keys, "high"], smallest="min(low)"
    )
    return (
        edges.join(min_neighbours, [*group_keys, "high"])
        .selectExpr(
            *group_keys, "IF(low = smallest, high, low) AS high", "smallest AS low"
        )
        .distinct()
    )


def _is_star_forest(edges: DataFrame, group_keys: Sequence[str]) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    adjacency = edges.selectExpr(*group_keys, _BIDIRECTIONAL_EDGES)
    nodes = aggregate_by(
        adjacency, [*group_keys, "node"], degree="count(*)", smallest="min(neighbour)"
    )
    return nodes.filter("smallest < node AND degree > 1").isEmpty()

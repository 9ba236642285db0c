"""Load ordering per source and change detection between consecutive loads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tramyard.functions.times import epoch_seconds
from tramyard.ingest.maintenance import get_current_loads
from tramyard.operators.basics import prefilter_by_key_ranges, aggregate_by, union_all
from tramyard.operators.ordered import last_before, look_back, sum_before
from tramyard.session import materialize


def filter_to_current_loads(df: DataFrame, loads: DataFrame) -> DataFrame:
    """Filter to each source's current load without scanning the history between those loads."""
    current_loads = materialize(get_current_loads(loads))
    return prefilter_by_key_ranges(df, current_loads, "load_id").join(
        current_loads, "load_id", "semi"
    )


def detect_state_changes(
    df: DataFrame, loads: DataFrame, keys: Sequence[str], state_expr: str
) -> DataFrame:
    """Return a row whenever a key's `state_expr` struct differs between consecutive loads.

    `before` is the state in `previous_load_id` and `after` is the state in `load_id`; each is null
    if the key is absent from that load. Duplicate keys in a load resolve to the highest `oid`. Keys
    in a source's last load get a closing row with a null `load_id`. `step` increases by one per load.

    Each row is emitted for its own load and the next, so one aggregation compares all adjacent loads.
    """
    load_sequence = look_back(
        loads.select("source_id", "load_id"),
        ["source_id"],
        ["~load_id"],
        next_load_id=last_before("load_id"),
        n_later=sum_before("1"),
    ).selectExpr("* EXCEPT (n_later)", "-coalesce(n_later, 0) AS own_step")
    stacked_states = df.join(load_sequence, ["source_id", "load_id"]).selectExpr(
        "source_id",
        *keys,
        "oid",
        f"{state_expr} AS state",
        "load_id AS listed_in",
        "stack(2, true, load_id, own_step, false, next_load_id, own_step + 1) "
        "AS (is_after, compared_in, step)",
    )
    state_pairs = aggregate_by(
        stacked_states,
        ["compared_in AS load_id", "source_id", *keys, "step"],
        previous_load_id="max(listed_in) FILTER (WHERE NOT is_after)",
        before="max_by(state, oid) FILTER (WHERE NOT is_after)",
        after="max_by(state, oid) FILTER (WHERE is_after)",
    )
    return state_pairs.filter("before IS DISTINCT FROM after")


def polling_gaps(
    loads: DataFrame, run_logs: DataFrame, threshold_seconds: int = 90
) -> DataFrame:
    """Find gaps over `threshold_seconds` between committed loads and count the failed runs in each.

    Grouping runs by the previous committed load puts each load in the same group as the failed runs
    that preceded it.
    """
    attempts = aggregate_by(
        union_all([loads, run_logs.select("source_id", "load_id")]),
        ["source_id", "load_id"],
        loaded_at="max(loaded_at)",
    )
    with_previous_load = look_back(
        attempts,
        ["source_id"],
        ["load_id"],
        last_load_id=last_before("IF(loaded_at IS NULL, NULL, load_id)"),
        gap_start=last_before("loaded_at"),
    )
    gaps = aggregate_by(
        with_previous_load,
        ["last_load_id", "source_id"],
        next_load_id="max(load_id)",
        gap_start="max(gap_start)",
        gap_end="max(loaded_at)",
        gap_seconds=f"max({epoch_seconds('loaded_at')} - {epoch_seconds('gap_start')})",
        n_failed_runs="count_if(loaded_at IS NULL)",
    )
    return gaps.filter(f"gap_seconds > {threshold_seconds}").withColumnRenamed(
        "last_load_id", "load_id"
    )

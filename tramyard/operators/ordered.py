"""Skew-resistant window operations that avoid processing all of a key's rows in one task.

A window partitioned only by source, vehicle or route is bottlenecked by its largest key. These
operators split each key's rows into chunks along the sort order, process the chunks in parallel,
and carry over only the state the next chunk needs. Results match those of a regular window.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tramyard.operators.basics import aggregate_by, summarize_for_join, union_all

# A chunk spans 2 ** bits values of the sort column, which bounds its row count if the values are
# distinct: 65,536 ids, or about 4.5 hours at one-second resolution.
ID_BITS = 16
TIME_BITS = 14

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


class RunningAggregate(NamedTuple):
    """An aggregate of the expression `value` over preceding rows, ignoring nulls."""

    function: str
    value: str

    def over(self, column: str, window: str) -> str:
        ignore_nulls = ", true" if self.function == "last" else ""
        return f"{self.function}({column}{ignore_nulls}) OVER ({window} {_PRECEDING_ROWS_FRAME})"

    def of_chunk(self, column: str, order: Sequence[str]) -> str:
        if self.function != "last":
            return f"{self.function}({column})"
        sort_key = order[0] if len(order) == 1 else f"struct({', '.join(order)})"
        return f"max_by({column}, IF({column} IS NULL, NULL, {sort_key}))"


def last_before(value: str) -> RunningAggregate:
    """Return an aggregate for the last non-null `value` in the preceding rows."""
    return RunningAggregate("last", value)


def max_before(value: str) -> RunningAggregate:
    """Return an aggregate for the maximum `value` over the preceding rows."""
    return RunningAggregate("max", value)


def sum_before(value: str) -> RunningAggregate:
    """Return an aggregate for the sum of `value` over the preceding rows."""
    return RunningAggregate("sum", value)


def _window_spec(keys: Sequence[str], order: Sequence[str]) -> str:
    partition = f"PARTITION BY {', '.join(keys)} " if keys else ""
    return f"{partition}ORDER BY {', '.join(order)}"


def _chunk_id(value: str, bits: int = TIME_BITS) -> str:
    return f"shiftright({value}, {bits})"


def look_back(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk_bits: int = ID_BITS,
    /,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add aggregates over all preceding rows with the same key, or null if there are none.

    `order` lists ascending sort expressions, the first of which must be an integer; use `~x` to
    sort by `x` descending. Each chunk is aggregated to one row, a window over those rows computes
    each chunk's carry-over from earlier chunks, and that is prepended to the chunk as an extra row.
    """
    value_exprs = (f"{agg.value} AS {name}" for name, agg in aggregates.items())
    chunk_id = _chunk_id(order[0], chunk_bits)
    chunked = df.selectExpr(
        "*", f"{chunk_id} AS _chunk", "true AS _is_row", *value_exprs
    )
    chunk_keys = [*keys, "_chunk"]

    def build_window_exprs(window: str) -> list[str]:
        return [
            f"{agg.over(name, window)} AS {name}" for name, agg in aggregates.items()
        ]

    chunk_aggregates = {
        name: agg.of_chunk(name, order) for name, agg in aggregates.items()
    }
    carry_over = (
        aggregate_by(chunked, chunk_keys, **chunk_aggregates)
        .selectExpr(
            *chunk_keys,
            "false AS _is_row",
            *build_window_exprs(_window_spec(keys, ["_chunk"])),
        )
        .filter(" OR ".join(f"{name} IS NOT NULL" for name in aggregates))
    )
    return (
        union_all([chunked, carry_over])
        .selectExpr(
            *df.columns,
            "_is_row",
            *build_window_exprs(_window_spec(chunk_keys, ["_is_row", *order])),
        )
        .filter("_is_row")
        .drop("_is_row")
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    max_gap: int,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Add a `previous` struct with `order` and `columns` from the key's previous row.

    `previous` is null unless that row is within `max_gap`. `order` must be an integer column that
    is unique per key. Rows near the end of a chunk are replicated into the next chunk, which needs
    no other state, so a single shuffle is enough.
    """
    chunk_ids = f"sequence({_chunk_id(order)}, {_chunk_id(f'{order} + {max_gap}')})"
    lag_expr = f"lag(struct({', '.join([order, *columns])}))"
    return (
        df.selectExpr("*", f"explode({chunk_ids}) AS _chunk")
        .selectExpr(
            "*",
            f"{lag_expr} OVER ({_window_spec([*keys, '_chunk'], [order])}) AS _previous",
        )
        .filter(f"_chunk = {_chunk_id(order)}")
        .selectExpr(
            *df.columns,
            f"IF({order} - _previous.{order} <= {max_gap}, _previous, NULL) AS previous",
        )
    )


def forward_as_of_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    type_column: str,
    order: str,
    min_gap: int,
    max_gap: int,
    slot_bits: int = 7,
) -> DataFrame:
    """Join each row to the first event of each type that is `min_gap` to `max_gap` ahead of it.

    The event is returned as `match`. `order` must be an integer column on both sides, unique per
    key and `type_column` in `events`. Each event is the first match for one interval of `order`,
    which starts after the previous event's interval ends. Rows and intervals are equi-joined on
    slots of width `2 ** slot_bits`, so no ranking is needed afterwards.
    """
    event_fields = ", ".join(name for name in events.columns if name not in keys)
    intervals = with_previous(
        events, [*keys, type_column], order, max_gap - min_gap
    ).selectExpr(
        *keys,
        f"struct({event_fields}) AS match",
        f"greatest({order} - {max_gap}, previous.{order} - {min_gap} + 1) AS _first",
        f"{order} - {min_gap} AS _last",
    )
    slots = (
        f"sequence({_chunk_id('_first', slot_bits)}, {_chunk_id('_last', slot_bits)})"
    )
    return (
        df.selectExpr("*", f"{_chunk_id(order, slot_bits)} AS _slot")
        .join(intervals.selectExpr("*", f"explode({slots}) AS _slot"), [*keys, "_slot"])
        .filter(f"{order} BETWEEN _first AND _last")
        .select(*df.columns, "match")
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], /, max_gap: int = 0, **agg_functions: str
) -> DataFrame:
    """Merge each key's spans (`span_start`, `span_end`) that are at most `max_gap` apart.

    `agg_functions` maps each additional column to keep to `sum`, `min` or `max`. Spans are merged
    within chunks first, so the final per-key pass reads about as many rows as it returns.
    """
    aggregates = {
        "span_start": "min(span_start)",
        "span_end": "max(span_end)",
        **{name: f"{function}({name})" for name, function in agg_functions.items()},
    }

    def merge(df: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
        window = _window_spec(partition_keys, ["span_start"])
        previous_max_end = f"max(span_end) OVER ({window} {_PRECEDING_ROWS_FRAME})"
        numbered = df.selectExpr(
            "*", f"span_start > {previous_max_end} + {max_gap} AS _opens"
        ).selectExpr("*", f"count_if(_opens) OVER ({window}) AS _span")
        return aggregate_by(numbered, [*partition_keys, "_span"], **aggregates).drop(
            "_span"
        )

    chunked = spans.selectExpr("*", f"{_chunk_id('span_start')} AS _chunk")
    return merge(merge(chunked, [*keys, "_chunk"]), keys)


def as_of_join(
    df: DataFrame, history: DataFrame, keys: Sequence[str], order: str, max_gap: int
) -> DataFrame:
    """Add `match`: the latest `history` row with the same key at most `max_gap` before each row.

    `order` must be an integer column on both sides, unique per key in `history`. History is
    collected into one array per key and bucket of width `max_gap`, with at most `2 * max_gap`
    entries. Each row is then equi-joined to at most one array, and Spark's skew join optimization
    handles any hot keys.
    """
    bucket = f"floor({order} / {max_gap})"
    entry_fields = [
        order,
        *(name for name in history.columns if name not in (*keys, order)),
    ]
    bucketed_history = summarize_for_join(
        history.selectExpr("*", f"explode(array({bucket}, {bucket} + 1)) AS _stretch"),
        [*keys, "_stretch"],
        _entries=f"collect_list(struct({', '.join(entry_fields)}))",
    )
    candidates = (
        f"filter(_entries, entry -> {order} - entry.{order} BETWEEN 0 AND {max_gap})"
    )
    return (
        df.selectExpr("*", f"{bucket} AS _stretch")
        .join(bucketed_history, [*keys, "_stretch"], "left")
        .selectExpr(*df.columns, f"array_max({candidates}) AS match")
    )

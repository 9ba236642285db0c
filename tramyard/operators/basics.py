"""Common aggregation, join and union helpers."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

# Maximum factor by which the partition count is increased to use otherwise idle cores.
_MAX_SPLITS = 16


def aggregate_by(df: DataFrame, by: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by the expressions `by` and compute the named aggregate expressions."""
    agg_columns = [
        expr(f"{aggregate} AS `{name}`") for name, aggregate in aggregates.items()
    ]
    return df.groupBy(*map(expr, by)).agg(*agg_columns)


def summarize_for_join(
    df: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Aggregate like `aggregate_by`, for a result that will be joined to skewed data on `keys`.

    Spark's skew join optimization applies only if both sides come directly from a shuffle, and
    Spark omits that shuffle after an aggregation on the join keys. Also grouping by a hash of the
    keys preserves the shuffle.
    """
    group_exprs = [f"xxhash64({', '.join(keys)}) AS _hash", *keys]
    return aggregate_by(df, group_exprs, **aggregates).drop("_hash")


def latest(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the `columns` of the latest row for each key, as sorted by `order`.

    Partial aggregation keeps one row per key and task before the shuffle, so a hot key costs no
    more than any other.
    """
    latest_row = f"max_by(struct({', '.join(columns)}), struct({', '.join(order)}))"
    return summarize_for_join(df, keys, _winner=latest_row).selectExpr(
        *keys, "_winner.*"
    )


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Force a sort-merge join on the next join with `df`, when both sides grow with the history.

    Spark estimates a side's size from its columns' share of the compressed files. Keys and
    timestamps compress so well that millions of rows can fall under the broadcast threshold, and
    the driver would then have to hold them in memory.
    """
    return df.hint("merge")


def estimate_num_partitions(df: DataFrame, weight: str, weight_per_task: int) -> int:
    """Estimate the partitions needed to keep each task's total `weight` within `weight_per_task`.

    Spark sizes tasks by compressed bytes, which is a poor proxy for memory usage. Scans `df` once
    to compute the sum.
    """
    min_partitions = (df.selectExpr(f"sum({weight})").first()[0] or 1) / weight_per_task
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return math.ceil(max(min_partitions, min(min_partitions * _MAX_SPLITS, n_cores)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_children(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Left join `parents` to `children`, where `children` may be heavily skewed on `key`.

    Spark splits skewed partitions on either side of an inner join, but not on the right side of a
    left join. This therefore unions an inner join with an anti join for the unmatched parents.
    """
    unmatched_parents = parents.join(children.select(key).distinct(), key, "anti")
    return union_all([parents.join(children, key), unmatched_parents])


def prefilter_by_key_ranges(
    df: DataFrame, keys_df: DataFrame, key: str, n_ranges: int = 32
) -> DataFrame:
    """Filter `df` to a few narrow ranges of the integer `key` covering all its values in `keys_df`.

    Use this before a selective join against a long history. Unlike the join, range predicates are
    pushed down to the scan, which can then skip files by their statistics. Scans `keys_df` twice.
    """
    min_key, max_key = keys_df.selectExpr(f"min({key})", f"max({key})").first()
    if min_key is None:
        return df.filter("false")
    bucket = f"{key} DIV {(max_key - min_key) // n_ranges + 1}"
    ranges = (
        aggregate_by(keys_df, [bucket], low=f"min({key})", high=f"max({key})")
        .dropna()
        .collect()
    )
    return df.filter(" OR ".join(f"{key} BETWEEN {r.low} AND {r.high}" for r in ranges))


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with `schema` that the optimizer recognizes as empty."""
    return spark.sql(
        f"SELECT r.* FROM (SELECT CAST(NULL AS STRUCT<{schema}>) AS r) LIMIT 0"
    )

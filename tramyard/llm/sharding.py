"""Sharding by jump consistent hashing, implemented in pure Spark SQL.

See Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm" (2014). A row's shard
depends only on its key and the number of shards, so no lookup table is needed. Growing from n to m
shards moves a fraction (m - n) / m of the keys, all of them into the new shards.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    floor,
    lit,
    raise_error,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tramyard.llm.frames import with_position

# The multiplier of the published algorithm's 64-bit linear congruential generator.
_LCG_MULTIPLIER = 2862933555777941757
_LOW_32_MASK = (1 << 32) - 1

# A key jumps about ln(n) times. Even with 2 ** 31 shards, only one key in 10 ** 30 exceeds this.
_MAX_JUMPS = 96


def jump_hash(key: Column, n_shards: int) -> Column:
    """Map a 64-bit `key` to a shard from 0 to `n_shards - 1`, matching the published algorithm."""
    if not 0 < n_shards < 1 << 31:
        raise ValueError("n_shards must be a positive 32-bit integer")

    def make_state(high: Column, low: Column, shard: Column, target: Column) -> Column:
        fields = {"high": high, "low": low, "shard": shard, "target": target}
        return struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    def jump(state: Column, _: Column) -> Column:
        high, low = _next_random(state.high, state.low)
        target = (state.target + 1) * (float(1 << 31) / (shiftright(high, 1) + 1))
        return when(
            state.target < n_shards, make_state(high, low, state.target, target)
        ).otherwise(state)

    def extract_shard(state: Column) -> Column:
        max_jumps_error = raise_error("A key needs more jumps than were allowed for")
        return when(state.target < n_shards, max_jumps_error).otherwise(
            state.shard.cast("int")
        )

    initial_state = make_state(
        shiftrightunsigned(key, 32), key.bitwiseAND(_LOW_32_MASK), lit(0), lit(0)
    )
    return aggregate(
        array_repeat(lit(0), min(n_shards, _MAX_JUMPS)),
        initial_state,
        jump,
        extract_shard,
    )


def _next_random(high: Column, low: Column) -> tuple[Column, Column]:
    """Compute `x * multiplier + 1` modulo 2 ** 64 on 32-bit halves, as ANSI SQL forbids overflow."""
    multiplier_high = (_LCG_MULTIPLIER >> 32) + 1
    multiplier_low = _LCG_MULTIPLIER - (
        multiplier_high << 32
    )  # Negative, so every product fits a signed long.
    low_product = low * multiplier_low + 1
    cross_terms = (high * multiplier_low).bitwiseAND(_LOW_32_MASK) + (
        low * multiplier_high
    ).bitwiseAND(_LOW_32_MASK)
    high_with_carry = cross_terms + shiftright(low_product, 32)
    return high_with_carry.bitwiseAND(_LOW_32_MASK), low_product.bitwiseAND(
        _LOW_32_MASK
    )


def shard_for_key(key: str, n_shards: int) -> Column:
    """Return the shard for a key column, hashed as a string so type widening moves no rows."""
    return jump_hash(xxhash64(col(key).cast("string")), n_shards)


def assign_shards(
    df: DataFrame, n_shards: int, key: str = "doc_id", ties: Sequence[str] = ()
) -> DataFrame:
    """Add each row's `shard` and its `slot` within that shard.

    Slots are contiguous from 0, in a deterministic pseudorandom order. Rows with the same key,
    including null, share a shard but get distinct slots. `ties` lists tie-breaker columns for such
    rows, which make their order deterministic and reduce skew on a hot key. Existing `shard` and
    `slot` columns are replaced, and empty input gives an empty result.
    """
    sharded_df = df.withColumn("shard", shard_for_key(key, n_shards))
    return with_position(sharded_df, "shard", [key, *ties], "slot")


def find_shard_moves(
    df: DataFrame, n_shards: int, n_shards_after: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that resharding would move, with their `from_shard` and `to_shard`."""
    shard_columns = {
        "from_shard": shard_for_key(key, n_shards),
        "to_shard": shard_for_key(key, n_shards_after),
    }
    return df.withColumns(shard_columns).filter("from_shard <> to_shard")


def write_shards(
    sharded_df: DataFrame, output_path: str, slots_per_run: int = 50_000
) -> None:
    """Write the output of `assign_shards` to `shard=N` partitions, using multiple tasks per shard.

    Each file contains complete runs of `slots_per_run` consecutive slots, sorted by slot.
    """
    repartitioned_df = sharded_df.repartition(
        "shard", floor(col("slot") / slots_per_run)
    )
    repartitioned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(output_path)

"""Test jump consistent hashing against the published algorithm, and its sharding guarantees."""

import random
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.builders import make_df
from tests.compare import collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tramyard.llm import jobs
from tramyard.llm.sharding import (
    assign_shards,
    jump_hash,
    find_shard_moves,
    write_shards,
)


def reference_shard(key: int, n_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(assignments: list[tuple]) -> None:
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


@pytest.mark.parametrize("n_shards", [1, 2, 8, 9, 1000, 2**31 - 1])
def test_jump_hash_matches_published_algorithm(spark, n_shards):
    rng = random.Random(n_shards)
    random_keys = (rng.getrandbits(64) - 2**63 for _ in range(500))
    keys = sorted([0, -1, 2**63 - 1, -(2**63), *random_keys])
    keys_df = make_df(spark, "key bigint", [(key,) for key in keys])
    result_df = keys_df.withColumn("shard", jump_hash(col("key"), n_shards))
    assert collect_tuples(result_df) == [
        (key, reference_shard(key, n_shards)) for key in keys
    ]


def test_resharding_moves_rows_evenly_and_only_to_new_shards(spark):
    move_counts_df = (
        find_shard_moves(spark.range(20_000), 8, 10, key="id")
        .groupBy("to_shard")
        .count()
    )
    assert collect_tuples(move_counts_df) == [
        (8, pytest.approx(2000, rel=0.1)),
        (9, pytest.approx(2000, rel=0.1)),
    ]


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    df = spark.range(5000).selectExpr("IF(id % 3 = 0, 0, id) AS doc_id", "id")
    single_partition_df, multi_partition_df = (
        assign_shards(df.repartition(n), 8, ties=["id"]) for n in (1, 7)
    )
    assert collect_tuples(single_partition_df) == collect_tuples(multi_partition_df)
    assert_contiguous_slots(collect_tuples(single_partition_df, "shard", "slot"))


def test_shard_plan_covers_all_edge_case_rows(spark, tmp_path):
    make_documents_df(spark, EDGE_CASE_ROWS).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    plan_df = jobs.shard_plan(spark, str(tmp_path))
    contents = [(doc_id, (text or "").encode()) for doc_id, text, _ in EDGE_CASE_ROWS]

    assert Counter(
        collect_tuples(plan_df, "doc_id", "size", "text_crc32", "law")
    ) == Counter(
        (doc_id, len(content) + 1, zlib.crc32(content), "key")
        for doc_id, content in contents
    )
    assert_contiguous_slots(collect_tuples(plan_df, "shard", "slot"))
    assignments = set(collect_tuples(plan_df, "doc_id", "shard", "grown_shard"))
    assert len(assignments) == len(dict(contents))
    assert all(grown_shard in (shard, 8) for _, shard, grown_shard in assignments)


def test_written_shards_contain_all_rows(spark, tmp_path):
    assigned_df = assign_shards(spark.range(300).toDF("doc_id"), 3)
    write_shards(assigned_df, f"{tmp_path}/shards", slots_per_run=20)
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/shards"), *assigned_df.columns
    ) == collect_tuples(assigned_df)

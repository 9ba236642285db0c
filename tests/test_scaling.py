"""Test the query plan properties that let the jobs scale to much larger datasets."""

import inspect
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame

from tests.compare import collect_tuples
from tramyard.ingest.flatten import FlattenOptions
from tramyard.ingest.keys import allocate_key_blocks, build_keyed_rows
from tramyard.ingest.snapshots import group_by_load, decode_feeds
from tramyard.ingest.validation import validate_loads
from tramyard.operators import ordered
from tramyard.operators.basics import summarize_for_join, with_children
from tramyard.plans import alerts, quality, service, trips, vehicles
from tramyard.plans.catalog import JOBS
from tramyard.schemas import STOP_TIME_UPDATES
from tramyard.session import create_scratch_dir, get_shared_dir, temporary_conf
from tramyard.sources.dataset import Dataset

REPORT_JOBS = [
    name
    for name, job in JOBS.items()
    if inspect.getmodule(job) in (alerts, quality, service, trips, vehicles)
]


@pytest.fixture
def as_if_large(spark):
    """Simulate large tables: disable auto-broadcast and coalescing, and lower skew thresholds."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.maxMetadataStringLength": "10000",
    }
    with temporary_conf(spark, conf):
        yield


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_reports_avoid_forced_broadcasts_cross_joins_and_python_udfs(
    spark, awkward_dir, as_if_large, name
):
    forbidden_pattern = "Broadcast|CartesianProduct|EvalPython"
    assert not re.findall(
        forbidden_pattern, get_physical_plan(JOBS[name](spark, awkward_dir))
    )


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("alert_translations", "stop_time_update"),
        ("stop_updates_keep_absent", "informed_entity"),
        ("field_presence_profile", "description_text"),
        ("feed_version_check", "trip_update"),
        ("feed_freshness", "entity"),
        ("stop_headways", "departure_time"),
        ("route_disruption_spans", "description_text"),
    ],
)
def test_scans_prune_unused_columns(spark, sample_dir, as_if_large, name, unread):
    read_schemas = re.findall(
        r"ReadSchema: (\S+)", get_physical_plan(JOBS[name](spark, sample_dir))
    )
    assert read_schemas
    assert unread not in "".join(read_schemas)


@pytest.mark.parametrize(
    ("name", "parent_key"),
    [
        ("current_departure_board", "trip_update_id"),
        ("current_active_alerts", "alert_id"),
    ],
)
def test_current_state_jobs_push_down_key_range_filters(
    spark, sample_dir, as_if_large, name, parent_key
):
    assert f"GreaterThanOrEqual({parent_key}," in get_physical_plan(
        JOBS[name](spark, sample_dir)
    )


@pytest.mark.parametrize(
    ("name", "table", "n_shuffles"),
    [
        ("prediction_accuracy", "stop_time_updates", 5),
        ("row_violations", "feed_messages", 1),
        ("ingest_append_history", "stop_time_updates", 8),
    ],
)
def test_largest_table_is_scanned_once(
    spark, awkward_dir, as_if_large, name, table, n_shuffles
):
    plan = get_physical_plan(JOBS[name](spark, awkward_dir))
    assert len(re.findall(rf"FileScan .*/{table}\.parquet", plan)) == 1
    assert plan.count("Exchange") <= n_shuffles


def test_snapshots_are_decoded_once_and_not_shuffled_afterwards(
    spark, awkward_dir, as_if_large
):
    files_df = Dataset(spark, awkward_dir)["feed_files"]
    options = FlattenOptions()
    loads_df = validate_loads(
        decode_feeds(
            group_by_load(files_df).join(allocate_key_blocks(files_df), "load_id")
        ),
        options,
    )
    keyed_df = build_keyed_rows(loads_df.filter("accepted"), STOP_TIME_UPDATES, options)

    after_decoding, *before_decoding = get_physical_plan(keyed_df).split(
        "ArrowEvalPython"
    )

    assert len(before_decoding) == 1
    assert "Exchange" not in after_decoding


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: ordered.look_back(df, ["k"], ["t"], n=ordered.sum_before("1")),
        lambda df: ordered.with_previous(df, ["k"], "t", 300),
    ],
    ids=["look_back", "with_previous"],
)
def test_hot_key_is_distributed_across_partitions(spark, as_if_large, operator):
    result_df = operator(spark.range(200_000).selectExpr("'hot' AS k", "id * 200 AS t"))
    partition_ids_df = result_df.selectExpr(
        "spark_partition_id() AS task", f"{result_df.columns[-1]} AS value"
    )
    partition_counts = [
        n
        for _, n in collect_tuples(
            partition_ids_df.groupBy("task").agg({"value": "count"})
        )
    ]
    assert sum(partition_counts) == 199_999
    assert max(partition_counts) < 0.4 * sum(partition_counts)


@pytest.mark.parametrize(
    "join",
    [
        lambda skewed_df, unique_df: with_children(
            unique_df.select("k"), skewed_df, "k"
        ),
        lambda skewed_df, unique_df: ordered.as_of_join(
            skewed_df, unique_df, ["k"], "t", 60
        ),
        lambda skewed_df, unique_df: skewed_df.join(
            summarize_for_join(skewed_df, ["k"], n="count(*)"), "k"
        ),
    ],
    ids=["with_children", "as_of_join", "summarize_for_join"],
)
def test_aqe_splits_skewed_join_partitions(spark, as_if_large, join):
    skewed_df = spark.range(100_000).selectExpr(
        "IF(id < 1000, id, 0) AS k", "0 AS t", "hash(id) AS load"
    )
    joined_df = join(skewed_df, spark.range(1000).selectExpr("id AS k", "0 AS t"))
    assert len(joined_df.collect()) == 100_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_scratch_dir_is_under_shared_checkpoint_dir(spark):
    assert create_scratch_dir(spark, "test").startswith(
        spark.sparkContext.getCheckpointDir()
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_forward_as_of_join_distributes_hot_key_across_partitions(spark, as_if_large):
    probes_df = spark.range(20_000).selectExpr("'hot' AS k", "id * 50 AS t")
    events_df = probes_df.selectExpr("*", "t % 100 AS route")
    joined_df = ordered.forward_as_of_join(
        probes_df, events_df, ["k"], "route", "t", 120, 900
    )
    waits_df = joined_df.selectExpr(
        "spark_partition_id() AS task", "match.t - t AS wait"
    )
    assert collect_tuples(waits_df.groupBy("wait").count()) == [
        (150, 19_997),
        (200, 19_996),
    ]
    assert (
        max(n for _, n in collect_tuples(waits_df.groupBy("task").count()))
        < 0.4 * 40_000
    )

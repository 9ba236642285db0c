"""Tests that driver and per-task workloads stay bounded as historical data grows."""

import os
import re
from datetime import datetime

import pyarrow as pa
import pytest

from tests import wire
from tests.compare import collect_tuples
from tests.test_scaling import get_physical_plan
from tramyard.analytics import alerts
from tramyard.plans.catalog import JOBS
from tramyard.sources import landing
from tramyard.sources.protobuf import build_decoder


def count_tasks_at_step(monkeypatch, module, step_name: str, job) -> int:
    """Run `job`, abort it at the function `step_name`, and return that result's partition count."""
    partition_counts = []
    original_step = getattr(module, step_name)

    def count_partitions_and_abort(*args):
        partition_counts.append(original_step(*args).rdd.getNumPartitions())
        raise RuntimeError("Stopped on purpose")

    monkeypatch.setattr(module, step_name, count_partitions_and_abort)
    with pytest.raises(Exception, match="Stopped on purpose"):
        job()
    return partition_counts[0]


@pytest.mark.parametrize(("n_bytes", "n_tasks"), [(100, 4), (1 << 20, 100)])
def test_landing_partitions_exceed_core_count_only_for_large_inputs(
    spark, tmp_path, n_bytes, n_tasks
):
    listing_df = spark.range(6400).selectExpr(
        "string(id) AS place",
        f"{n_bytes}L AS n_bytes",
        "localtimestamp() AS modified_at",
    )
    files_df = landing.LandingZone(spark, str(tmp_path)).read(listing_df)
    assert files_df.rdd.getNumPartitions() == n_tasks


def test_large_batch_is_decoded_and_yielded_in_slices(spark):
    payloads = [
        wire.encode({"entity": [{"id": f"{n:02d}" * 150_000}]}) for n in range(20)
    ]
    batch = pa.array([{"trip": payload, "alert": payload} for payload in payloads])

    slices = list(build_decoder({"trip": (), "alert": ()}).func(iter([batch])))

    assert [len(rows) for rows in slices] == [2] * 10
    ids = [
        row["alert"]["entity"][0]["id"] for rows in slices for row in rows.to_pylist()
    ]
    assert ids == [f"{n:02d}" * 150_000 for n in range(20)]


@pytest.mark.parametrize("name", ["alert_delay_impact", "route_disruption_spans"])
def test_alert_routes_use_sort_merge_join_instead_of_broadcast(
    spark, awkward_dir, monkeypatch, name
):
    plans, original_on_routes = [], alerts._on_routes

    def capture_plan(listings_df, selectors_df):
        joined_df = original_on_routes(listings_df, selectors_df)
        plans.append(get_physical_plan(joined_df))
        return joined_df

    monkeypatch.setattr(alerts, "_on_routes", capture_plan)
    JOBS[name](spark, awkward_dir)
    assert re.findall(r"(\w+Join) \[alert_id#", "".join(plans)) == ["SortMergeJoin"]


def test_scan_lists_files_on_executors(spark, tmp_path):
    load_dir = tmp_path / "source_id=1/load_id=7"
    load_dir.mkdir(parents=True)
    for name in ("feed=trip.pb", "run.log", "feed=vehicle.pb.part"):
        (load_dir / name).write_bytes(b"made up")
    (load_dir / "feed=alert.pb").touch()
    # This time of day falls in the session time zone's DST gap on that date.
    os.utime(load_dir / "feed=trip.pb", ns=(0, 1_741_487_400_123_456_789))
    fetched_at = datetime(2025, 3, 9, 2, 30, 0, 123_000)

    scanned_df = landing.read_landing(spark, str(load_dir.parent))
    (load_dir / "feed=vehicle.pb.part").rename(load_dir / "feed=vehicle.pb")

    assert collect_tuples(scanned_df) == [
        (7, 1, "trip", f"file:{load_dir}/feed=trip.pb", fetched_at, b"made up")
    ]
    assert scanned_df.inputFiles() == []

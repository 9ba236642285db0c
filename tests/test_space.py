"""Test store compaction and disk space reclamation."""

import shutil
from datetime import timedelta

import pytest

from tests.builders import files, table
from tests.compare import collect_dicts, collect_tuples
from tramyard.ingest.maintenance import compact, keep_current_loads
from tramyard.plans.common import open_seeded_store
from tramyard.storage.feed_store import FeedStore
from tramyard.storage.space import reclaim_space

NO_GRACE_PERIOD = timedelta()


def get_load_ids_on_disk(store: FeedStore) -> list[tuple]:
    df = store.spark.read.parquet(
        f"{store.root}/trip_updates", recursiveFileLookup=True
    )
    return collect_tuples(df, "load_id")


def test_reclaim_space_does_not_delete_or_report_external_tables(
    spark, awkward_dir, tmp_path
):
    external_dir = shutil.copytree(awkward_dir, tmp_path / "alerts" / "given")
    paths_before = sorted(external_dir.rglob("*"))
    store = open_seeded_store(spark, str(external_dir), str(tmp_path))
    keep_current_loads(store)

    assert collect_dicts(reclaim_space(store, NO_GRACE_PERIOD).left) == []
    assert sorted(external_dir.rglob("*")) == paths_before

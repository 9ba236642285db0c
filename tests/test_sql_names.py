"""Test catalog registration of the five feed tables and the post-commit SQL scripts run on them."""

import uuid
from dataclasses import replace

import pytest

from tests.builders import files, table
from tests.compare import assert_same_rows, collect_tuples
from tramyard.plans.common import open_seeded_store
from tramyard.storage.feed_store import FeedStore


@pytest.fixture
def schema() -> str:
    return f"site_{uuid.uuid4().hex}"


@pytest.fixture
def store(spark, tmp_path) -> FeedStore:
    return FeedStore(spark, f"{tmp_path}/the store, città")


def test_seeded_history_is_queryable_by_table_name(
    spark, awkward_dir, tmp_path, schema
):
    store = open_seeded_store(spark, awkward_dir, str(tmp_path))
    store.name_tables(schema, create=True)
    assert_same_rows(spark.table(f"{schema}.alerts"), store.view().read("alerts"))

"""Test input scan counts for ingestion and maintenance. Logs and corrupt payloads are synthetic."""

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame

from tests.builders import files, table
from tests.compare import collect_tuples
from tests.test_scaling import get_physical_plan
from tramyard.storage.feed_store import FeedStore, count_rows_by_table


def with_row_counter(df: DataFrame, rows_read: Accumulator) -> DataFrame:
    """Wrap `df` so that each evaluation adds its row count to the `rows_read` accumulator."""

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def make_store(spark, folder, **tables: list[dict]) -> FeedStore:
    store = FeedStore(spark, str(folder))
    transaction = store.begin(create=True)
    for name, rows in tables.items():
        transaction.append(name, table(spark, name, rows))
    transaction.commit()
    return store


def test_count_rows_by_table_scans_each_table_once(spark, tmp_path):
    table_names = (
        "trip_updates",
        "stop_time_updates",
        "alerts",
        "entity_selectors",
        "vehicle_positions",
    )
    view = make_store(
        spark, tmp_path, **{name: [{"oid": 1}] for name in table_names}
    ).view()
    assert get_physical_plan(count_rows_by_table(view, ["load_id"])).count(
        "FileScan"
    ) == len(table_names)


def test_child_rows_are_counted_for_each_matching_parent(spark, tmp_path):
    parents = [(1, 7), (1, 8), (2, 9), (None, 7), (3, None)]
    children = [(1, 10), (1, None), (3, None), (None, 5), (4, 5)]
    store = make_store(
        spark,
        tmp_path,
        trip_updates=[{"oid": oid, "load_id": load_id} for oid, load_id in parents],
        stop_time_updates=[
            {"trip_update_id": key, "arrival_delay": delay} for key, delay in children
        ],
        alerts=[{"oid": 1, "load_id": 7, "active_start": 3}],
    )
    counts_df = count_rows_by_table(
        store.view(), ["load_id"], summed=["arrival_delay", "active_start"]
    )
    assert set(counts_df.collect()) == {
        ("alerts", 7, 1, None, 3),
        ("trip_updates", 7, 2, None, None),
        *(("trip_updates", load_id, 1, None, None) for load_id in (8, 9, None)),
        *(("stop_time_updates", load_id, 2, 10, None) for load_id in (7, 8)),
        ("stop_time_updates", None, 1, None, None),
    }

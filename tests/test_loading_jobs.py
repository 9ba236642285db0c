"""Test the raw file ingestion jobs against a file-by-file reference implementation in Python."""

from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from tests.compare import assert_same_rows, query_duckdb, collect_dicts
from tests.loading_rules import TABLE_NAMES, read_valid_loads, header_time, loads_in
from tramyard.feeds import FEEDS
from tramyard.plans import files, loading, monitors
from tramyard.plans.catalog import JOBS
from tramyard.plans.statements import load_statement
from tramyard.schemas import FEED_TABLES
from tramyard.storage.archive import FileArchive, LogArchive, Quarantine
from tramyard.storage.feed_store import FeedStore


def count_stored_rows(data_dir: str, key: str) -> dict[int, dict[str, int]]:
    row_counts = defaultdict(lambda: {f"n_{table}": 0 for table in TABLE_NAMES})
    for row in query_duckdb(data_dir, load_statement("shared/stored_rows")):
        row_counts[row[key]][f"n_{row['table_name']}"] += 1
    return row_counts


def read_with_file_positions(view, table):
    """Read a stored table, replacing its surrogate keys with positions in the source file."""

    def position_expr(partition_col: str, alias: str) -> str:
        return f"row_number() OVER (PARTITION BY {partition_col} ORDER BY oid) - 1 AS {alias}"

    parent_df = view.read(table.parent or table.name).selectExpr(
        "*", position_expr("load_id", "entity_pos")
    )
    if not table.parent:
        return parent_df.drop("oid")
    join_key = table.parent_key
    position_col = {"trip": "stop_pos", "alert": "selector_pos"}[table.feed]
    child_df = view.read(table.name).selectExpr(
        "*", position_expr(join_key, position_col)
    )
    parent_positions_df = parent_df.selectExpr(
        f"oid AS {join_key}", "load_id", "entity_pos"
    )
    return child_df.join(parent_positions_df, join_key).drop("oid", join_key)


def get_load_keys(load) -> dict:
    return {"load_id": load.load_id, "source_id": load.source_id}


@pytest.mark.parametrize("table", FEED_TABLES, ids=TABLE_NAMES)
def test_each_table_contains_rows_from_valid_loads(spark, data_dir, table):
    rows = collect_dicts(JOBS[f"load_{table.name}"](spark, data_dir))

    assert len({row.pop("oid") for row in rows} - {None}) == len(rows)
    if table.parent:
        key_pairs = {
            ((row["load_id"], row["entity_pos"]), row.pop(table.parent_key))
            for row in rows
        }
        entity_keys, parent_keys = map(set, zip(*key_pairs))
        assert len(key_pairs) == len(entity_keys) == len(parent_keys - {None})
    expected = [
        row for load in read_valid_loads(data_dir) for row in load.rows[table.name]
    ]
    assert_same_rows(rows, expected)


def test_quarantine_contains_all_files_from_rejected_loads(spark, data_dir, tmp_path):
    loads = loads_in(data_dir)
    assert_same_rows(
        files.load_quarantine(spark, data_dir, str(tmp_path)),
        [
            get_load_keys(x) | {"accepted": not x.reasons, "reasons": sorted(x.reasons)}
            for x in loads
        ],
    )
    assert_same_rows(
        Quarantine(spark, f"{tmp_path}/files").read().drop("folder"),
        [
            f | {"reasons": sorted(x.reasons)}
            for x in loads
            if x.reasons
            for f in x.files.values()
        ],
    )


def test_audit_has_one_row_per_load_and_feed(spark, data_dir):
    expected = []
    for load in loads_in(data_dir):
        first_fetched_at = min(file["fetched_at"] for file in load.files.values())
        for feed in FEEDS:
            decoded = dict.fromkeys(
                ["feed_version", "version_warning", "feed_time", "n_entities"]
            )
            if feed in load.messages:
                message = load.messages[feed]
                version = message.get("header", {}).get("version", "")
                values = version, version != "1.0", header_time(message)
                decoded = dict(zip(decoded, [*values, len(message.get("entity", []))]))
            audit_fields = {
                "feed": feed,
                "audit_hour": first_fetched_at.replace(
                    minute=0, second=0, microsecond=0
                ),
                "n_bytes": len(load.files.get(feed, {}).get("content") or b""),
                "status": load.status(feed),
            }
            expected.append(get_load_keys(load) | audit_fields | decoded)
    assert_same_rows(files.load_audit(spark, data_dir), expected)


def test_feed_decode_reports_entity_counts_per_file(spark, data_dir):
    loads_by_id = {load.load_id: load for load in loads_in(data_dir)}
    rows = collect_dicts(files.feed_decode(spark, data_dir))

    assert len(rows) == sum(len(load.files) for load in loads_by_id.values())
    for row in rows:
        load = loads_by_id[row["load_id"]]
        assert row["status"] == load.status(row["feed"])
        if row["status"] == "decoded":
            entities = load.messages[row["feed"]].get("entity", [])
            updates = [
                entity["trip_update"] for entity in entities if "trip_update" in entity
            ]
            alerts = [entity["alert"] for entity in entities if "alert" in entity]
            assert row["n_entities"] == len(entities)
            assert (row["n_trip_updates"], row["n_alerts"]) == (
                len(updates),
                len(alerts),
            )
            assert row["n_selectors"] == sum(
                len(a.get("informed_entity", [])) for a in alerts
            )
            assert row["n_vehicles"] == sum("vehicle" in entity for entity in entities)
            assert row["n_stop_updates"] == sum(
                len(u.get("stop_time_update", [])) for u in updates
            )


def test_append_preserves_history_and_is_idempotent(spark, data_dir, tmp_path):
    row_counts = count_stored_rows(data_dir, "load_id")
    existing_loads_sql = """
        SELECT load_id, l.source_id, false AS is_new,
               coalesce(sum(arrival_delay), 0)::BIGINT AS arrival_delay_sum
        FROM feed_loads l LEFT JOIN trip_updates t USING (load_id)
        LEFT JOIN stop_time_updates ON trip_update_id = t.oid GROUP BY ALL"""
    expected = [
        row | row_counts[row["load_id"]]
        for row in query_duckdb(data_dir, existing_loads_sql)
    ]
    for load in read_valid_loads(data_dir):
        total_delay = sum(
            row["arrival_delay"] for row in load.rows["stop_time_updates"]
        )
        summary_fields = {"is_new": True, "arrival_delay_sum": total_delay}
        expected.append(get_load_keys(load) | load.sizes() | summary_fields)

    for _ in range(2):
        assert_same_rows(
            loading.ingest_append_history(spark, data_dir, str(tmp_path)), expected
        )

    view = FeedStore(spark, str(tmp_path)).view()
    for table in TABLE_NAMES:
        assert view.read(table).groupBy("oid").count().filter("count > 1").isEmpty()
    assert_same_rows(
        view.read("faulty_loads").drop("accepted"),
        [
            get_load_keys(x) | {"reasons": sorted(x.reasons)}
            for x in loads_in(data_dir)
            if x.reasons
        ],
    )


def test_replace_keeps_latest_valid_load_per_source(spark, data_dir, tmp_path):
    row_counts = count_stored_rows(data_dir, "source_id")
    sources_sql = (
        "SELECT source_id FROM feed_files UNION SELECT source_id FROM feed_loads"
    )
    expected = {
        row["source_id"]: row | {"load_id": None} | row_counts[row["source_id"]]
        for row in query_duckdb(data_dir, sources_sql)
    }
    expected |= {
        load.source_id: get_load_keys(load) | load.sizes()
        for load in read_valid_loads(data_dir)
    }

    result_df = loading.ingest_replace_current(spark, data_dir, str(tmp_path))

    assert_same_rows(result_df, list(expected.values()))
    archived_df = (
        FileArchive(spark, f"{tmp_path}/files").read().drop("archive_name", "folder")
    )
    expected_files = query_duckdb(
        data_dir, "SELECT DISTINCT * FROM feed_files WHERE content NOTNULL"
    )
    assert_same_rows(archived_df, expected_files)
    logs_df = LogArchive(spark, f"{tmp_path}/logs").read().drop("folder")
    expected_logs_sql = (
        "SELECT DISTINCT *, NULL AS original FROM run_logs WHERE log_text NOTNULL"
    )
    assert_same_rows(logs_df, query_duckdb(data_dir, expected_logs_sql))


def test_restarted_stream_commits_each_valid_load_exactly_once(spark, data_dir):
    assert_same_rows(
        loading.ingest_once_restart(spark, data_dir),
        [get_load_keys(load) | load.sizes() for load in read_valid_loads(data_dir)],
    )


def test_continuous_ingestion_keeps_latest_valid_load_per_source(spark, data_dir):
    result_df = loading.ingest_continuous(spark, data_dir)
    latest_loads = {load.source_id: load for load in read_valid_loads(data_dir)}
    positions = [
        row for load in latest_loads.values() for row in load.rows["vehicle_positions"]
    ]
    assert_same_rows(
        result_df,
        [{name: row[name] for name in result_df.columns} for row in positions],
    )


def test_archive_replay_rebuilds_history(spark, data_dir, tmp_path):
    n_rows, n_loads = Counter(), Counter()
    for load in read_valid_loads(data_dir):
        for table in FEED_TABLES:
            if rows := load.rows[table.name]:
                key = (
                    table.name,
                    load.source_id,
                    header_time(load.messages[table.feed]).date(),
                )
                n_rows[key] += len(rows)
                n_loads[key] += 1
    result_df = loading.archive_replay(spark, data_dir, str(tmp_path))
    expected = [
        dict(zip(result_df.columns, [*key, n_rows[key], n_loads[key]]))
        for key in n_rows
    ]
    assert_same_rows(result_df, expected)

    view = FeedStore(spark, f"{tmp_path}/store").view()
    for table in FEED_TABLES:
        expected = [
            row for load in read_valid_loads(data_dir) for row in load.rows[table.name]
        ]
        assert_same_rows(read_with_file_positions(view, table), expected)


def test_stream_deduplicates_snapshots(spark, data_dir):
    load_ids_by_snapshot = defaultdict(set)
    for row in query_duckdb(
        data_dir, "FROM feed_files WHERE octet_length(content) > 0"
    ):
        digest = sha256(row["content"]).hexdigest()
        load_ids_by_snapshot[
            row["source_id"], row["feed"], digest, len(row["content"])
        ].add(row["load_id"])

    rows = monitors.stream_snapshot_dedup(spark, data_dir).collect()

    assert sorted(row[:4] for row in rows) == sorted(load_ids_by_snapshot)
    assert all(row.load_id in load_ids_by_snapshot[row[:4]] for row in rows)


def test_surrogate_keys_are_unique_follow_file_order_and_link_children_to_parents(
    spark, data_dir
):
    result_df = loading.surrogate_keys(spark, data_dir)
    expected = query_duckdb(
        data_dir, f"SELECT * EXCLUDE (feed) FROM ({load_statement('shared/sent_rows')})"
    )
    assert_same_rows(result_df.drop("oid", "parent_oid"), expected)

    rows = sorted(result_df.collect())
    oids = {row[:4]: row.oid for row in rows}
    parent_tables = {table.name: table.parent for table in FEED_TABLES}
    for row, next_row in zip(rows, rows[1:]):
        assert row.table_name != next_row.table_name or row.oid < next_row.oid
    for row in rows:
        assert row.parent_oid == oids.get(
            (parent_tables[row.table_name], *row[1:3], -1)
        )

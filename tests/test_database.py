"""Tests for database export and load, using an embedded, in-process Derby database."""

from contextlib import closing
from dataclasses import replace
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError

from tests.builders import files, make_df, table
from tests.compare import collect_tuples
from tramyard.sources.database import (
    Connection,
    Database,
    embedded_database,
    export_tables,
    read_table,
)

SCHEMA = "oid bigint, note string, speed double, seen timestamp_ntz"


@pytest.fixture
def database(spark):
    with embedded_database(spark, "transit") as db:
        yield db


@pytest.fixture
def connection(spark, database):
    with closing(Connection(spark, database)) as conn:
        yield conn


def make_oid_df(spark, *oids: int):
    return make_df(spark, "oid bigint", [(oid,) for oid in oids])


def test_export_preserves_values_and_overwrites_existing_rows(spark, database):
    rows = [
        (-(2**62), None, None, None),
        (1, "", 0.0, datetime(1970, 1, 1)),
        (2, " padded  ", 41.900001525878906, datetime(2025, 3, 9, 2, 30)),
        (2**62, "🚋" * 4000, -1.0, datetime(9999, 12, 31, 23, 59, 59)),
    ]
    export_tables(spark, {"notes": make_df(spark, SCHEMA, rows[:1] * 3)}, database)
    export_tables(spark, {"notes": make_df(spark, SCHEMA, rows)}, database)

    assert (
        collect_tuples(read_table(spark, replace(database, connections=3), "notes"))
        == rows
    )


def test_export_preserves_other_tables_and_constraints(spark, database, connection):
    connection.ensure_schema()
    connection.execute('CREATE TABLE transit.parents ("oid" BIGINT PRIMARY KEY)')
    connection.execute(
        'CREATE TABLE transit.children ("oid" BIGINT REFERENCES transit.parents)'
    )
    export_tables(spark, {"timetable": make_oid_df(spark, 9)}, database)

    for oid in (1, 2):
        export_tables(
            spark,
            dict.fromkeys(["parents", "children"], make_oid_df(spark, oid)),
            database,
        )
    with pytest.raises(Py4JJavaError, match="foreign key"):
        export_tables(
            spark,
            {"parents": make_oid_df(spark, 3), "children": make_oid_df(spark, 4)},
            database,
        )

    rows_by_table = {
        name: collect_tuples(read_table(spark, database, name))
        for name in connection.tables()
    }
    assert rows_by_table == {"parents": [(2,)], "children": [(2,)], "timetable": [(9,)]}


def test_feed_tables_are_swapped_in_with_key_and_length_constraints(
    spark, database, connection, monkeypatch
):
    original_execute = Connection.execute
    statements = []

    def record_and_execute(conn: Connection, sql: str) -> None:
        statements.append(sql)
        original_execute(conn, sql)

    monkeypatch.setattr(Connection, "execute", record_and_execute)
    for oid in (1, 2):
        rows = {
            "alerts": [{"oid": oid, "cause": "🚋" * 20, "effect": ""}],
            "entity_selectors": [{"oid": 5, "alert_id": oid}],
        }
        export_tables(
            spark, {name: table(spark, name, rows[name]) for name in rows}, database
        )

    exported_df = read_table(spark, database, "alerts")
    assert collect_tuples(exported_df, "oid", "cause", "effect", "url") == [
        (2, "🚋" * 20, "", None)
    ]
    assert connection.tables() == set(rows)
    assert not [sql for sql in statements if sql.startswith(("INSERT", "DELETE"))]
    invalid_inserts = {
        "duplicate key": 'alerts ("oid") VALUES (2)',
        "foreign key": 'entity_selectors ("oid", "alert_id") VALUES (6, 1)',
        "truncation": f"""alerts ("oid", "cause") VALUES (3, '{"🚋" * 21}')""",
    }
    for expected_error, insert in invalid_inserts.items():
        with pytest.raises(Py4JJavaError, match=expected_error):
            connection.execute(f"INSERT INTO transit.{insert}")


def test_duplicate_rows_from_task_retry_are_not_published(spark, database, monkeypatch):
    count_rows = Connection.number
    duplicated_tables = []

    def count_after_duplicating_once(connection: Connection, sql: str) -> int:
        if not duplicated_tables:
            duplicated_tables.append(sql.split()[-1])
            connection.execute(
                f"INSERT INTO {duplicated_tables[0]} SELECT * FROM {duplicated_tables[0]}"
            )
        return count_rows(connection, sql)

    monkeypatch.setattr(Connection, "number", count_after_duplicating_once)
    export_tables(spark, {"numbers": make_oid_df(spark, 1, 2)}, database)

    assert collect_tuples(read_table(spark, database, "numbers")) == [(1,), (2,)]


def test_rejects_sql_injection_in_schema_name():
    with pytest.raises(ValueError, match="plain schema name"):
        Database("jdbc:derby:memory:unused", "transit; DROP TABLE alerts")

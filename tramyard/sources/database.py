"""Export tables to a relational database over JDBC, and read them back."""

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote, urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tramyard.locations import Location
from tramyard.schemas import FEED_TABLES, FeedTable
from tramyard.session import is_local, run_concurrently, create_scratch_dir

_MAX_STAGING_ATTEMPTS = 3

_FEED_TABLES_BY_NAME = {table.name: table for table in FEED_TABLES}
_SQL_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE PRECISION",
    "timestamp_ntz": "TIMESTAMP",
}

# Primary key name prefix that identifies tables created by an export.
_INTERNAL_KEY_PREFIX = "tramyard_"

# Derby's defaults are tuned for small transactions, not bulk inserts.
_DERBY_TUNING = {
    "derby.storage.rowLocking": "false",
    "derby.storage.logBufferSize": str(1 << 20),
    "derby.storage.logSwitchInterval": str(1 << 26),
    "derby.storage.checkpointInterval": str(1 << 27),
    "derby.storage.fileSyncTransactionLog": "true",
}


@dataclass(frozen=True)
class Database:
    """JDBC settings for a database schema. `connections` caps the connections opened per table.

    `properties` are passed to the JDBC driver unchanged; use them for credentials.
    """

    url: str
    schema: str
    connections: int = 8
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z]\w*", self.schema, re.ASCII):
            raise ValueError(f"Not a plain schema name: {self.schema!r}")

    def options(self, table: str) -> dict[str, str]:
        return {
            "batchsize": "10000",
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.properties,
            "url": self.url,
            "dbtable": f"{self.schema}.{table}",
        }


def build_call_statement(schema: str, procedure: str, interval: str) -> str:
    """Build a stored procedure `CALL` with an interval argument, defaulting to `schema`.

    The interval is an untyped literal, so the procedure may declare it as text or as an interval.
    """
    if not re.fullmatch(r"([A-Za-z]\w*\.)?[A-Za-z]\w*", procedure, re.ASCII):
        raise ValueError(f"Not a plain procedure name: {procedure!r}")
    if not re.fullmatch(r"[\w :.+-]+", interval, re.ASCII):
        raise ValueError(f"Not a plain interval: {interval!r}")
    qualified_name = procedure if "." in procedure else f"{schema}.{procedure}"
    return f"CALL {qualified_name}('{interval}')"


class Connection:
    """A single driver-side JDBC connection for statements that do not move data through Spark."""

    def __init__(self, spark: SparkSession, database: Database):
        properties = spark._jvm.java.util.Properties()
        for key, value in database.properties.items():
            properties.setProperty(key, value)
        self._jdbc = spark._jvm.java.sql.DriverManager.getConnection(
            database.url, properties
        )
        self.spark = spark
        self.database = database
        self._schema = database.schema
        self._is_derby = database.url.startswith("jdbc:derby:")

    def close(self) -> None:
        self._jdbc.close()

    def execute(self, sql: str) -> None:
        with closing(self._jdbc.createStatement()) as statement:
            statement.execute(sql)

    def number(self, sql: str) -> int:
        """Run a scalar query and return its value as an integer, or 0 if it is null."""
        with closing(self._jdbc.createStatement()) as statement:
            result_set = statement.executeQuery(sql)
            result_set.next()
            return result_set.getLong(1)

    def ensure_schema(self) -> None:
        schemas = self._jdbc.getMetaData().getSchemas(
            None, self._as_stored(self._schema)
        )
        if self._schema.lower() not in _collect_names(schemas, "TABLE_SCHEM"):
            self.execute(f"CREATE SCHEMA {self._schema}")

    def tables(self) -> set[str]:
        result_set = self._jdbc.getMetaData().getTables(
            None, self._as_stored(self._schema), "%", None
        )
        return _collect_names(result_set, "TABLE_NAME")

    def is_own(self, table: str) -> bool:
        """Return whether an export created `table`, based on its primary key name."""
        identifiers = map(self._as_stored, (self._schema, table))
        pk_names = _collect_names(
            self._jdbc.getMetaData().getPrimaryKeys(None, *identifiers), "PK_NAME"
        )
        return any(name.startswith(_INTERNAL_KEY_PREFIX) for name in pk_names)

    def create(self, name: str, definition: FeedTable, *constraints: str) -> None:
        """Create a table with the column widths in `definition` and the given key constraints."""
        column_defs = []
        for column in definition.columns:
            # Derby counts UTF-16 code units, and rejects the nulls that Spark writes to a VARCHAR.
            template, units_per_char = (
                ("CLOB({})", 2) if self._is_derby else ("VARCHAR({})", 1)
            )
            sql_type = (
                template.format(units_per_char * column.width)
                if column.width
                else _SQL_TYPES[column.type]
            )
            column_defs.append(
                f'"{column.name}" {sql_type}' + " NOT NULL" * (not column_defs)
            )
        self.execute(
            f"CREATE TABLE {self._schema}.{name} ({', '.join([*column_defs, *constraints])})"
        )

    def copy(self, source: str, target: str, columns: Sequence[str]) -> None:
        column_list = ", ".join(f'"{column}"' for column in columns)
        select_sql = f"SELECT {column_list} FROM {self._schema}.{source}"
        self.execute(
            f"INSERT INTO {self._schema}.{target} ({column_list}) {select_sql}"
        )

    def rename(self, table: str, new_name: str) -> None:
        template = (
            "RENAME TABLE {} TO {}" if self._is_derby else "ALTER TABLE {} RENAME TO {}"
        )
        self.execute(template.format(f"{self._schema}.{table}", new_name))

    @contextmanager
    def transaction(self) -> Iterator[None]:
        self._jdbc.setAutoCommit(False)
        try:
            yield
            self._jdbc.commit()
        finally:
            self._jdbc.rollback()
            self._jdbc.setAutoCommit(True)

    def _as_stored(self, name: str) -> str:
        stores_upper_case = self._jdbc.getMetaData().storesUpperCaseIdentifiers()
        return name.upper() if stores_upper_case else name.lower()


def _collect_names(result_set, column: str) -> set[str]:
    with closing(result_set):
        return {
            result_set.getString(column).lower() for _ in iter(result_set.next, False)
        }


def export_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], database: Database
) -> None:
    """Atomically overwrite the named database tables with the given DataFrames.

    Executors write staging tables in parallel, and one transaction renames them into place, so each
    row is written once. The five feed tables get their column widths and key constraints. If any
    target was not created by an export, all existing targets are emptied and reloaded instead,
    which preserves their indexes and grants. List parent tables before child tables, so that
    foreign key constraints hold throughout.
    """
    with closing(Connection(spark, database)) as connection:
        with staged(
            connection, tables, _FEED_TABLES_BY_NAME
        ) as staging_tables, connection.transaction():
            for table in (
                staging_tables[name].table
                for name in tables
                if name in _FEED_TABLES_BY_NAME
            ):
                primary_key = (
                    f'CONSTRAINT {_INTERNAL_KEY_PREFIX}{table} PRIMARY KEY ("oid")'
                )
                connection.execute(
                    f"ALTER TABLE {database.schema}.{table} ADD {primary_key}"
                )
            existing_tables = [name for name in tables if name in connection.tables()]
            clear_command = (
                "DROP TABLE"
                if all(map(connection.is_own, existing_tables))
                else "DELETE FROM"
            )
            for name in reversed(existing_tables):
                connection.execute(f"{clear_command} {database.schema}.{name}")
            _publish_staging_tables(connection, tables, staging_tables)


class StagingTable(NamedTuple):
    """The name and row count of a staging table."""

    table: str
    n_rows: int


@contextmanager
def staged(
    connection: Connection,
    tables: Mapping[str, DataFrame],
    definitions: Mapping[str, FeedTable],
) -> Iterator[dict[str, StagingTable]]:
    """Write each DataFrame to a staging table, and drop any remaining staging tables on exit."""
    database = connection.database
    suffix = uuid.uuid4().hex[:12]
    staging_names = {name: f"{name}_{suffix}" for name in tables}
    connection.ensure_schema()
    try:
        for name in tables.keys() & definitions.keys():
            connection.create(staging_names[name], definitions[name])
        write_actions = [
            partial(_write_staging_table, df, database, staging_names[name])
            for name, df in tables.items()
        ]
        yield dict(zip(tables, run_concurrently(connection.spark, write_actions)))
    finally:
        for name in connection.tables().intersection(staging_names.values()):
            connection.execute(f"DROP TABLE {database.schema}.{name}")


def _write_staging_table(
    rows: DataFrame, database: Database, table: str
) -> StagingTable:
    """Write `rows` to a staging table and verify the row count, retrying on a mismatch.

    A task lost just after its commit is rerun by Spark and inserts duplicate rows.
    """
    qualified_name = f"{database.schema}.{table}"
    with closing(Connection(rows.sparkSession, database)) as connection:
        for _ in range(_MAX_STAGING_ATTEMPTS):
            observation = Observation()
            observed_df = rows.coalesce(database.connections).observe(
                observation, count("*").alias("n")
            )
            observed_df.write.save(
                format="jdbc", mode="append", **database.options(table)
            )
            n_rows = connection.number(f"SELECT count(*) FROM {qualified_name}")
            if n_rows == observation.get["n"]:
                return StagingTable(table, n_rows)
            connection.execute(f"TRUNCATE TABLE {qualified_name}")
    raise RuntimeError(f"{table} does not hold as many rows as were written to it")


def _publish_staging_tables(
    connection: Connection,
    tables: Mapping[str, DataFrame],
    staging_tables: Mapping[str, StagingTable],
) -> None:
    """Copy each staging table into its target, or rename it into place if there is no target."""
    existing_tables = connection.tables()
    schema = connection.database.schema
    for name, df in tables.items():
        if name in existing_tables:
            connection.copy(staging_tables[name].table, name, df.columns)
            continue
        connection.rename(staging_tables[name].table, name)
        if (
            name in _FEED_TABLES_BY_NAME
            and (table := _FEED_TABLES_BY_NAME[name]).parent in tables
        ):
            foreign_key = (
                f'FOREIGN KEY ("{table.parent_key}") REFERENCES {schema}.{table.parent}'
            )
            if connection.is_own(table.parent):
                connection.execute(f"ALTER TABLE {schema}.{name} ADD {foreign_key}")


def read_table(
    spark: SparkSession, database: Database, table: str, partition_column: str = "oid"
) -> DataFrame:
    """Read a database table in parallel, range-partitioned on the integer `partition_column`."""
    options = database.options(table)
    if database.connections > 1:
        with closing(Connection(spark, database)) as connection:
            lower_bound, upper_bound = (
                connection.number(
                    f'SELECT {agg_func}("{partition_column}") FROM {options["dbtable"]}'
                )
                for agg_func in ("min", "max")
            )
        options |= {
            "partitionColumn": partition_column,
            "lowerBound": str(lower_bound),
            "upperBound": str(upper_bound),
        }
        options["numPartitions"] = str(database.connections)
    return spark.read.load(format="jdbc", **options)


@contextmanager
def embedded_database(spark: SparkSession, schema: str) -> Iterator[Database]:
    """Yield a temporary embedded Derby database for testing exports in local mode."""
    if not is_local(spark):
        raise ValueError("Executors cannot reach an embedded database; pass a real one")
    db_dir = unquote(
        urlparse(Location(spark, create_scratch_dir(spark, "database")).uri()).path
    )
    settings = {**_DERBY_TUNING, "derby.stream.error.file": f"{db_dir}/derby.log"}
    system_properties = spark._jvm.java.lang.System.getProperties()
    added_keys = [
        key
        for key, value in settings.items()
        if system_properties.putIfAbsent(key, value) is None
    ]
    url = f"jdbc:derby:{db_dir}/data"
    try:
        # Derby serializes writes to the same table, so more connections are slower.
        yield Database(f"{url};create=true", schema, connections=1)
    finally:
        # Derby raises an exception on a successful shutdown.
        with suppress(Py4JJavaError):
            Connection(spark, Database(f"{url};shutdown=true", schema))
        for key in added_keys:
            system_properties.remove(key)

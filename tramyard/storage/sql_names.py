"""Register the five feed tables as views in the Spark catalog so they can be queried with SQL.

Each table's view selects from one shared base view, which unions the committed parts of all five
tables. A commit redefines only the base view, so all views update atomically and never expose a
partial load. Spark prunes the four tables that a query does not reference, and predicate pushdown
and column pruning work as usual.
"""

import re
from collections.abc import Iterator

from pyspark.sql import SparkSession

from tramyard.functions.fields import literal
from tramyard.schemas import FEED_TABLES, FeedTable
from tramyard.storage.table_set import ADOPTED, MissingTableError, View

_ALL_ROWS_VIEW = "committed_feed_rows"
_VIEW_NAMES = (_ALL_ROWS_VIEW, *(table.name for table in FEED_TABLES))


class NameTakenError(RuntimeError):
    """A feed table's name is already used by another catalog object, which was left unchanged."""


class CatalogViews:
    """Manages one store's views in a `schema` of the session catalog."""

    def __init__(self, spark: SparkSession, schema: str):
        if not re.fullmatch(r"[A-Za-z]\w*", schema, re.ASCII):
            raise ValueError(f"Not a plain schema name: {schema!r}")
        self._spark = spark
        self._schema = schema

    def attach(self, view: View, create_missing: bool) -> None:
        """Point the catalog views at `view`. Missing views raise unless `create_missing` is set."""
        missing = [name for name in _VIEW_NAMES if not self._exists(name)]
        if conflicts := [
            n for n in _VIEW_NAMES if n not in missing and not self._is_of(view, n)
        ]:
            raise NameTakenError(
                f"In {self._schema}, {', '.join(conflicts)} is not of this store"
            )
        if missing and not create_missing:
            raise MissingTableError(
                f"{self._schema} lacks the tables {', '.join(missing)}, and creating tables is off"
            )
        if missing:
            location = literal((view.table_set.root / "site_tables").qualified())
            self._spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self._schema} LOCATION {location}"
            )
        self.follow(view)
        for name in missing:
            filtered_source = (
                f"{self._schema}.{_ALL_ROWS_VIEW} WHERE table_name = '{name}'"
            )
            query = (
                _build_all_rows_query(view)
                if name == _ALL_ROWS_VIEW
                else f"SELECT {name}.* FROM {filtered_source}"
            )
            comment = literal(_build_view_comment(view))
            self._spark.sql(
                f"CREATE VIEW {self._schema}.{name} COMMENT {comment} AS {query}"
            )

    def follow(self, view: View) -> None:
        """Point the base view at `view` if it exists in this catalog and belongs to this store."""
        if self._exists(_ALL_ROWS_VIEW) and self._is_of(view, _ALL_ROWS_VIEW):
            self._spark.sql(
                f"ALTER VIEW {self._schema}.{_ALL_ROWS_VIEW} AS {_build_all_rows_query(view)}"
            )

    def _exists(self, name: str) -> bool:
        return self._spark.catalog.tableExists(f"{self._schema}.{name}")

    def _is_of(self, view: View, name: str) -> bool:
        return self._spark.catalog.getTable(
            f"{self._schema}.{name}"
        ).description == _build_view_comment(view)


def _build_view_comment(view: View) -> str:
    return f"Committed rows of the feed store {view.table_set.root.qualified()}"


def _build_all_rows_query(view: View) -> str:
    """Build a query returning `table_name` and each row as a struct named after its table."""
    branches = []
    for table in FEED_TABLES:
        row_expr = f"struct({', '.join(table.column_names)})"
        branches += [
            f"{_build_union_branch(table, row_expr)} FROM parquet.`{path}`"
            for path in _paths(view, table)
        ]
    return (
        " UNION ALL ".join(branches)
        or f"{_build_union_branch(FEED_TABLES[0], 'NULL')} WHERE false"
    )


def _build_union_branch(table: FeedTable, row_expr: str) -> str:
    columns = (
        f"CAST({row_expr if other is table else 'NULL'} AS STRUCT<{other.schema}>) AS {other.name}"
        for other in FEED_TABLES
    )
    return f"SELECT '{table.name}' AS table_name, {', '.join(columns)}"


def _paths(view: View, table: FeedTable) -> Iterator[str]:
    """Yield globs matching exactly the table's directories, escaped for use inside backticks."""

    def escape_path(path: str) -> str:
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path).replace("`", "``")

    parts = view.parts(table.name)
    if ADOPTED in parts:
        yield from map(escape_path, view.adopted[table.name])
    if managed_parts := [escape_path(part) for part in parts if part != ADOPTED]:
        yield f"{escape_path((view.table_set.root / table.name).qualified())}/{{{','.join(managed_parts)}}}"

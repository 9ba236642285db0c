"""Post-load routines written in Spark SQL. Built-in scripts are in `sql/`."""

from collections.abc import Callable
from pathlib import Path

from pyspark.errors import ParseException
from pyspark.sql import SparkSession
from pyspark.sql.functions import expr

from tramyard.functions.fields import literal
from tramyard.storage.feed_store import FeedStore

BUILTIN_SQL_DIR = Path(__file__).with_name("sql")


def make_sql_routine(
    path: str, schema: str, commit_number: int
) -> Callable[[FeedStore, str], None]:
    """Create a routine that runs the local SQL file `path` with `schema` as the current schema.

    The file runs as the body of a Spark SQL script, so it may use variables, conditions and loops.
    It receives the parameters `:interval` (an interval-typed value) and `:commit_number`.
    Each call runs in its own session, so config changes and temporary views do not leak.
    """

    def run_script(store: FeedStore, interval: str) -> None:
        body = Path(path).read_text(encoding="utf-8")
        session = _clone_session(store.spark)
        session.catalog.setCurrentDatabase(schema)
        args = {
            "interval": expr(f"INTERVAL {literal(interval)}"),
            "commit_number": commit_number,
        }
        try:
            session.sql(f"BEGIN {body}\n; END", args)
        except ParseException:
            # Safe to retry, as nothing has run yet. The script may already end with a semicolon.
            session.sql(f"BEGIN {body}\nEND", args)

    run_script.__name__ = Path(path).name
    return run_script


def _clone_session(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session

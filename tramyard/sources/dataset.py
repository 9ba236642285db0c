"""A directory of Parquet tables, read with their declared schemas."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tramyard.schemas import SCHEMAS
from tramyard.storage.feed_store import FeedStore
from tramyard.storage.table_set import View
from tramyard.storage.timetable import TIMETABLE_SCHEMAS, Timetable


class Dataset:
    """Look up the tables in a directory by name: `Dataset(spark, folder)["trip_updates"]`.

    Each table is stored at `<folder>/<name>.parquet`, as a single file or a directory. If `folder`
    is the root of a feed store, the store's tables are read from the store instead, all as of the
    same commit. The same applies to a timetable that has been loaded there.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder.rstrip("/")
        self._stored = FeedStore(spark, folder).view()

    def paths(self, table: str) -> list[str]:
        """Return the paths that contain the table's data files."""
        view = self._view_with(table)
        return view.folders(table) if view else [f"{self._folder}/{table}.parquet"]

    def __getitem__(self, table: str) -> DataFrame:
        if view := self._view_with(table):
            return view.read(table)
        return self._spark.read.schema(SCHEMAS[table]).parquet(*self.paths(table))

    def _view_with(self, table: str) -> View | None:
        view = self._timetable if table in TIMETABLE_SCHEMAS else self._stored
        return view if table in view.tables else None

    @cached_property
    def _timetable(self) -> View:
        return Timetable(self._spark, self._folder).view()

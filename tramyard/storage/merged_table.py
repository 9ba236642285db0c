"""A merge-on-read Parquet table."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from tramyard.storage.compaction import find_parts_to_compact
from tramyard.storage.table_set import KEEP_COMMITS, Change, TableSet

_TABLE_NAME = "rows"


class MergeOnReadTable:
    """A table where merges only append rows, and row versions are resolved at read time.

    `resolve` reduces any set of row versions to their merged result, and must be associative and
    commutative. It is applied to each incoming batch, during compaction, and to the full table on
    read.

    `bucket_by` is an expression that is constant across all versions of a row. Choose one with low
    cardinality within a batch, such as a date. Its values are hashed into `n_buckets`, which must
    not change for the lifetime of the table.

    No other job can write while a stream is merging into the table, so compaction also runs inline
    every `compact_every` merges.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        resolve: Callable[[DataFrame], DataFrame] = lambda df: df,
        bucket_by: str = "0",
        n_buckets: int = 256,
        compact_every: int = 120,
    ):
        self._tables = TableSet(spark, root, {_TABLE_NAME: schema})
        self._resolve = resolve
        self._compact_every = compact_every
        self._bucket = f"pmod(xxhash64({bucket_by}), {n_buckets})"

    def read(self) -> DataFrame:
        return self._resolve(self.versions())

    def versions(self, near: DataFrame | None = None) -> DataFrame:
        """Read unresolved row versions, optionally pruned to the buckets that `near` hashes to."""
        view = self._tables.begin(create=True).base
        if near is None:
            return view.read(_TABLE_NAME)
        buckets = near.selectExpr(f"string({self._bucket})").distinct().collect()
        return view.read(
            _TABLE_NAME, view.parts(_TABLE_NAME, lambda bucket: (bucket,) in buckets)
        )

    def last_batch_id(self) -> int | None:
        """Return the most recently committed `batch_id`, if any."""
        return self._tables.view().counters.get("batch_id")

    def merge(self, batch_df: DataFrame, batch_id: int | None = None) -> None:
        """Atomically append the row versions in `batch_df`.

        Pass the stream's `batch_id` if a replay would double count: it is committed with the rows,
        and a replay of the last batch is skipped. An earlier ID means that the stream lost its
        checkpoint, so it raises an error rather than silently skipping new data.
        """
        change = self._tables.begin(create=True)
        if batch_id is not None:
            last_batch_id = change.counters.get("batch_id", -1)
            if batch_id == last_batch_id:
                return
            if batch_id < last_batch_id:
                raise ValueError(
                    f"{self._tables.root} is at batch {last_batch_id}, past {batch_id}"
                )
            change.counters["batch_id"] = batch_id
        n_merges = change.counters["n_merges"] = change.counters.get("n_merges", 0) + 1
        self._replace(change, [], self._resolve(batch_df))
        if n_merges % self._compact_every == 0:
            self.compact()

    def compact(self) -> None:
        """Rewrite each bucket that has multiple parts as a single part of resolved rows."""
        change = self._tables.begin(create=True)
        if parts := find_parts_to_compact(change.base.parts(_TABLE_NAME)):
            self._replace(
                change, parts, self._resolve(change.base.read(_TABLE_NAME, parts))
            )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        change = self._tables.begin(create=True)
        self._replace(change, change.base.parts(_TABLE_NAME), df)

    def _replace(self, change: Change, parts: Iterable[str], df: DataFrame) -> None:
        change.drop(_TABLE_NAME, parts)
        change.append(_TABLE_NAME, df, self._bucket)
        change.commit()
        self._tables.free_space(KEEP_COMMITS)

"""Ingestion from a stream of files."""

import threading

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tramyard.ingest.job import decide_overdue, ingest, open_targets
from tramyard.ingest.journal import Run, journaled
from tramyard.ingest.loader import LoadResult
from tramyard.ingest.settings import Settings
from tramyard.session import cached
from tramyard.sources.landing import split_logs
from tramyard.storage.feed_store import FeedStore
from tramyard.streaming.base import StreamJob


class IngestStream(StreamJob):
    """Runs the ingestion job on every micro-batch of files, as part of `run` if one is given.

    A load's files may arrive in different batches, in any order, and across restarts. Early files
    are staged in the store in the same commit as the rest of the batch. The store tracks which
    loads are finalized, so retrying a batch after a crash is idempotent.
    """

    def __init__(
        self, store: FeedStore, settings: Settings, folder: str, run: Run | None = None
    ):
        super().__init__(store.spark, folder)
        self.store = store
        self.settings = settings
        self._run = run
        self._one_writer = threading.Lock()

    def writer(self, files: DataFrame) -> DataStreamWriter:
        self.store.ensure_tables(self.settings.create_tables)
        return files.writeStream.foreachBatch(self._ingest)

    def keep_polling(self, files: DataFrame) -> StreamingQuery:
        """Start a long-running query that polls for new files at the configured interval."""
        return self.start(files, poll_seconds=self.settings.poll_seconds)

    def decide_overdue(self) -> None:
        """Finalize timed-out loads. Needed because Spark triggers no batch without new files."""
        with self._one_writer:
            decide_overdue(self.store, self.settings, self._run)

    def _ingest(self, landed_files: DataFrame, _batch_id: int) -> None:
        with self._one_writer, cached(landed_files):
            batch = split_logs(landed_files)
            ingest(
                self.store,
                self.settings,
                *batch,
                wait_for_feeds=True,
                run=self._run,
                cache=False
            )


def ingest_stream(
    store: FeedStore,
    settings: Settings,
    files: DataFrame,
    folder: str,
    poll_forever: bool = False,
) -> LoadResult:
    """Ingest a stream of `feed_files` as one journaled run and return the committed totals.

    Checkpoints go under `folder`. Stops after the available files unless `poll_forever` is set.
    """
    open_targets(store, settings)
    with journaled(store) as run:
        job = IngestStream(store, settings, folder, run)
        query = job.keep_polling(files) if poll_forever else job.start(files)
        try:
            while not query.awaitTermination(settings.poll_seconds):
                job.decide_overdue()
        finally:
            query.stop()
        job.decide_overdue()
    return run.totals

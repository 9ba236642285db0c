"""Replay stored tables through a streaming job, for backfills or testing on historical data."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from tramyard.locations import Location
from tramyard.session import run_concurrently, create_scratch_dir
from tramyard.streaming.base import StreamJob


class StreamReplay:
    """Replays all rows of `tables` as file streams, split into batches called deliveries.

    By default rows are hash-partitioned into deliveries by `key`, so they arrive in arbitrary
    order. Pass the SQL expression `delivery_expr` to assign each row's delivery number explicitly.
    """

    def __init__(
        self,
        tables: Sequence[DataFrame],
        key: Sequence[str] = (),
        n_deliveries: int = 3,
        delivery_expr: str | None = None,
    ):
        spark = tables[0].sparkSession
        self._folders = [
            Location(spark, create_scratch_dir(spark, "replay")) for _ in tables
        ]
        self._n_deliveries = n_deliveries
        delivery_expr = (
            delivery_expr or f"pmod(xxhash64({', '.join(key)}), {n_deliveries})"
        )
        self.streams, write_tasks = [], []
        for table, folder in zip(tables, self._folders):
            writer = table.selectExpr(
                "*", f"{delivery_expr} AS delivery"
            ).write.partitionBy("delivery")
            write_tasks.append(partial(writer.parquet, str(folder / "outbox")))
            (folder / "inbox").make()
            reader = spark.readStream.schema(table.schema)
            self.streams.append(
                reader.parquet(str(folder / "inbox"), recursiveFileLookup=True)
            )
        run_concurrently(spark, write_tasks)

    def deliver(self, index: int) -> None:
        """Move the delivery with the given zero-based index into the stream source directories."""
        for folder in self._folders:
            staged_partition = folder / "outbox" / f"delivery={index}"
            if staged_partition.exists():
                staged_partition.move_to(folder / "inbox" / str(index))

    def run(self, job: StreamJob) -> None:
        """After each delivery, restart `job` from its checkpoint and wait for it to finish."""
        for index in range(self._n_deliveries):
            self.deliver(index)
            job.start(*self.streams).awaitTermination()

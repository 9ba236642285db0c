"""Shared support for streaming jobs: checkpointing, triggers and deduplication."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tramyard.session import is_local, temporary_conf

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

# Used unless the session sets a provider. Keeps state on disk and checkpoints only the changelog.
_ROCKSDB_STATE_CONF = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

_DEDUP_SALT_BUCKETS = 64


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and its output table, if any, under `folder`.

    When restarted with the same folder, it resumes from the checkpoint without double counting.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.progress_folder = f"{folder}/progress"
        self.table_folder = f"{folder}/table"

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and return a writer configured with its sink."""

    def start(
        self, *streams: DataFrame, poll_seconds: float | None = None
    ) -> StreamingQuery:
        """Process all available data and stop, or trigger every `poll_seconds` if it is set."""
        writer = self.writer(*streams).option(
            "checkpointLocation", self.progress_folder
        )
        if poll_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{int(poll_seconds * 1000)} milliseconds"
            )
        with temporary_conf(self.spark, _get_state_store_conf(self.spark)):
            return writer.start()


def _get_state_store_conf(spark: SparkSession) -> dict[str, str]:
    conf = (
        {}
        if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None)
        else dict(_ROCKSDB_STATE_CONF)
    )
    if is_local(spark):
        # Every state partition writes files in every batch, so use one per core in local mode.
        conf["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return conf


def deduplicate_stream(
    stream: DataFrame, key: Sequence[str], forget: bool = False
) -> DataFrame:
    """Keep the first row for each `key`. If `forget` is set, the watermark expires key state.

    Spark's streaming deduplication shuffles all duplicates of a key to one task. To avoid skew,
    rows are first deduplicated on a salted key, so that task receives at most one row per salt
    bucket for each key.
    """
    df = stream.selectExpr(
        "*", f"spark_partition_id() % {_DEDUP_SALT_BUCKETS} AS _lane"
    )
    for columns in ([*key, "_lane"], [*key]):
        drop_duplicates = (
            df.dropDuplicatesWithinWatermark if forget else df.dropDuplicates
        )
        df = drop_duplicates(columns)
    return df.drop("_lane")

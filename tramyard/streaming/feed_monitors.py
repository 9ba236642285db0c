"""Streaming jobs that monitor incoming feed files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tramyard.feeds import FEEDS
from tramyard.functions.fields import matching_labels
from tramyard.functions.times import epoch_seconds
from tramyard.operators.basics import aggregate_by
from tramyard.schemas import SCHEMAS
from tramyard.storage.merged_table import MergeOnReadTable
from tramyard.streaming.base import StreamJob, deduplicate_stream


class SnapshotDeduplicator(StreamJob):
    """Deduplicates snapshots by source, feed and content hash, writing the first occurrence.

    State holds hashes rather than content and by default never expires. If `state_ttl` is set to an
    interval such as '2 days', duplicates fetched further apart than that may be written again.
    """

    def __init__(self, spark: SparkSession, folder: str, state_ttl: str | None = None):
        super().__init__(spark, folder)
        self.remember = state_ttl

    def writer(self, files: DataFrame) -> DataStreamWriter:
        snapshots = files.filter("length(content) > 0").selectExpr(
            "*",
            "sha2(content, 256) AS sha256",
            "bigint(length(content)) AS n_bytes",
            f"timestamp_seconds({epoch_seconds('fetched_at')}) AS event_time",
        )
        if self.remember:
            snapshots = snapshots.withWatermark("event_time", self.remember)
        deduplicated = deduplicate_stream(
            snapshots, ["source_id", "feed", "sha256"], forget=bool(self.remember)
        )
        sink = deduplicated.drop("event_time").writeStream.format("parquet")
        return sink.option("path", self.table_folder)

    def read(self) -> DataFrame:
        schema = f"{SCHEMAS['feed_files']}, sha256 string, n_bytes bigint"
        return self.spark.read.schema(schema).parquet(self.table_folder)


class LoadCompleteness(StreamJob):
    """Tracks when each feed of a load first arrived with non-empty content.

    All state lives in the output table, so feeds may arrive arbitrarily late.
    """

    def __init__(self, spark: SparkSession, folder: str, late_after: int = 60):
        super().__init__(spark, folder)
        self.late_after = late_after
        arrivals_ddl = ", ".join(f"{feed}_at timestamp_ntz" for feed in FEEDS)
        schema = f"load_id bigint, source_id bigint, {arrivals_ddl}"
        self.table = MergeOnReadTable(spark, self.table_folder, schema, self._combine)

    def writer(self, files: DataFrame) -> DataStreamWriter:
        arrival_exprs = (
            f"IF(feed = '{feed}' AND length(content) > 0, fetched_at, NULL) AS {feed}_at"
            for feed in FEEDS
        )
        arrivals = files.selectExpr("load_id", "source_id", *arrival_exprs)
        return arrivals.writeStream.foreachBatch(self.table.merge)

    @staticmethod
    def _combine(versions: DataFrame) -> DataFrame:
        first_arrival_aggs = {f"{feed}_at": f"min({feed}_at)" for feed in FEEDS}
        return aggregate_by(
            versions, ["load_id"], source_id="min(source_id)", **first_arrival_aggs
        )

    def read(self) -> DataFrame:
        """Return each load's status: 'incomplete', 'late' (feeds too far apart) or 'complete'."""
        arrival_columns = ", ".join(f"{feed}_at" for feed in FEEDS)
        missing_feeds = matching_labels(
            {feed: f"{feed}_at IS NULL" for feed in sorted(FEEDS)}
        )
        is_late = f"greatest({arrival_columns}) - least({arrival_columns}) > INTERVAL {self.late_after} SECONDS"
        return self.table.read().selectExpr(
            "load_id",
            "source_id",
            f"""CASE WHEN size({missing_feeds}) > 0 THEN 'incomplete'
                     WHEN {is_late} THEN 'late'
                     ELSE 'complete' END AS status""",
            f"{missing_feeds} AS missing_feeds",
            f"least({arrival_columns}) AS first_fetched_at",
            f"greatest({arrival_columns}) AS last_fetched_at",
        )

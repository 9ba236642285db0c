"""Streaming job that maintains a registry of alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tramyard.analytics.alerts import ALERT_KEY
from tramyard.operators.basics import aggregate_by
from tramyard.storage.merged_table import MergeOnReadTable
from tramyard.streaming.base import StreamJob

_ALERT_CONTENT_COLUMNS = ("cause", "effect", "active_end", "header_text", "feed_time")


class AlertRegistry(StreamJob):
    """Maintains one row per alert: its first and last load, occurrence count and latest content.

    Incoming rows share the registry's schema, so a single aggregation merges any mix of the two.
    Rows are ordered by load ID, not arrival order, so late data never overwrites newer content.
    """

    _SCHEMA = (
        "source_id bigint, id_entity bigint, first_load_id bigint, last_load_id bigint, "
        "n_listings bigint, cause string, effect string, active_end bigint, header_text string, "
        "feed_time timestamp_ntz, oid bigint"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = MergeOnReadTable(
            spark, self.table_folder, self._SCHEMA, self._combine
        )

    def writer(self, alerts: DataFrame) -> DataStreamWriter:
        occurrences = alerts.filter("id_entity IS NOT NULL").selectExpr(
            *ALERT_KEY,
            "load_id AS first_load_id",
            "load_id AS last_load_id",
            "1L AS n_listings",
            *_ALERT_CONTENT_COLUMNS,
            "oid",
        )
        return occurrences.writeStream.foreachBatch(self.table.merge)

    @staticmethod
    def _combine(versions: DataFrame) -> DataFrame:
        return aggregate_by(
            versions,
            ALERT_KEY,
            first_load_id="min(first_load_id)",
            last_load_id="max(last_load_id)",
            n_listings="sum(n_listings)",
            newest=f"max_by(struct({', '.join(_ALERT_CONTENT_COLUMNS)}, oid), struct(last_load_id, oid))",
        ).selectExpr("* EXCEPT (newest)", "newest.*")

    def read(self) -> DataFrame:
        return self.table.read().drop("oid")

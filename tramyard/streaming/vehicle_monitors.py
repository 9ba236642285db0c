"""Streaming jobs that monitor vehicles. Rows with no header time (event time) are dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from tramyard.analytics.arrivals import HAS_RUN_KEY, RUN_KEY
from tramyard.analytics.vehicles import VEHICLE_KEY
from tramyard.functions.times import EPOCH, epoch_seconds, from_epoch_seconds
from tramyard.operators.basics import aggregate_by
from tramyard.operators.ordered import merge_spans
from tramyard.storage.merged_table import MergeOnReadTable
from tramyard.streaming.base import StreamJob

_FEED_TIME_SECONDS = epoch_seconds("feed_time")


class VehicleSessions(StreamJob):
    """Sessionizes each vehicle's reports, splitting on gaps longer than `max_gap` seconds.

    A late report can merge two sessions of any age, but a watermarked session window would drop
    it. Each batch therefore writes partial sessions, which are merged when the table is compacted
    or read.
    """

    _SCHEMA = (
        "source_id bigint, vehicle_id string, span_start bigint, span_end bigint, "
        "n_reports bigint, n_in_service bigint"
    )

    def __init__(self, spark: SparkSession, folder: str, max_gap: int = 300):
        super().__init__(spark, folder)
        self.max_gap = max_gap
        self.table = MergeOnReadTable(
            spark, self.table_folder, self._SCHEMA, self._sessions
        )

    def writer(self, positions: DataFrame) -> DataStreamWriter:
        reports = positions.filter(
            f"vehicle_id <> '' AND feed_time > {EPOCH}"
        ).selectExpr(
            *VEHICLE_KEY,
            f"{_FEED_TIME_SECONDS} AS second",
            "trip_id <> '' AS in_service",
        )
        return reports.writeStream.foreachBatch(self._update)

    def _update(self, reports: DataFrame, batch_id: int) -> None:
        # Reports in the same time bucket of max_gap seconds always belong to the same session.
        partial_sessions = aggregate_by(
            reports,
            [*VEHICLE_KEY, f"second DIV {self.max_gap} AS stretch"],
            span_start="min(second)",
            span_end="max(second)",
            n_reports="count(*)",
            n_in_service="count_if(in_service)",
        )
        self.table.merge(partial_sessions, batch_id)

    def _sessions(self, partial_sessions: DataFrame) -> DataFrame:
        return merge_spans(
            partial_sessions,
            VEHICLE_KEY,
            self.max_gap,
            n_reports="sum",
            n_in_service="sum",
        )

    def read(self) -> DataFrame:
        return self.table.read().selectExpr(
            *VEHICLE_KEY,
            f"{from_epoch_seconds('span_start')} AS started_at",
            f"{from_epoch_seconds('span_end')} AS ended_at",
            "n_reports",
            "n_in_service",
        )


class TripVehicleMatches(StreamJob):
    """Joins each trip update to the vehicle positions of the same run within `max_lag` seconds.

    The join key includes a time bucket, which limits comparisons to a few minutes of a run and
    spreads a busy run across tasks to avoid skew. By default join state never expires. Setting
    `lateness` to an interval such as '2 hours' adds a watermark that drops late rows and evicts
    old state.
    """

    _SCHEMA = (
        "trip_oid bigint, position_oid bigint, source_id bigint, trip_id string, "
        "lag_seconds bigint, same_vehicle boolean"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_lag: int = 30,
        lateness: str | None = None,
    ):
        super().__init__(spark, folder)
        self.max_lag = max_lag
        self.lateness = lateness

    def writer(self, trip_updates: DataFrame, positions: DataFrame) -> DataStreamWriter:
        lag_interval = f"INTERVAL {self.max_lag} SECONDS"
        join_conditions = [
            *(f"t.{column} = p.{column}" for column in (*RUN_KEY, "slot")),
            f"p.event_time >= t.event_time - {lag_interval}",
            f"p.event_time <= t.event_time + {lag_interval}",
        ]
        bucketed_updates = self._in_slots(trip_updates, self.max_lag).alias("t")
        bucketed_positions = self._in_slots(positions, 0).alias("p")
        joined = bucketed_updates.join(
            bucketed_positions, expr(" AND ".join(join_conditions))
        )
        matches = joined.selectExpr(
            "t.oid AS trip_oid",
            "p.oid AS position_oid",
            "t.source_id",
            "t.trip_id",
            "unix_seconds(p.event_time) - unix_seconds(t.event_time) AS lag_seconds",
            "t.vehicle_id = p.vehicle_id AS same_vehicle",
        )
        return matches.writeStream.format("parquet").option("path", self.table_folder)

    def _in_slots(self, df: DataFrame, tolerance_seconds: int) -> DataFrame:
        """Explode each row that has a run key into every time bucket within `tolerance_seconds`."""
        bucket_seconds = 4 * max(self.max_lag, 1)
        first_bucket, last_bucket = (
            f"floor(({_FEED_TIME_SECONDS} {sign} {tolerance_seconds}) / {bucket_seconds})"
            for sign in "-+"
        )
        bucketed = df.filter(f"{HAS_RUN_KEY} AND feed_time > {EPOCH}").selectExpr(
            "oid",
            *RUN_KEY,
            "nullif(vehicle_id, '') AS vehicle_id",
            f"timestamp_seconds({_FEED_TIME_SECONDS}) AS event_time",
            f"explode(sequence({first_bucket}, {last_bucket})) AS slot",
        )
        return (
            bucketed.withWatermark("event_time", self.lateness)
            if self.lateness
            else bucketed
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(self._SCHEMA).parquet(self.table_folder)

"""Latest-state tables, maintained by upserting new loads."""

from pyspark.sql import DataFrame, SparkSession

from tramyard.analytics.arrivals import STOP_CALL_KEY, PREDICTION_ORDER, get_predictions
from tramyard.analytics.vehicles import HAS_VALID_POSITION, VEHICLE_KEY
from tramyard.functions.times import MAX_EPOCH_SECONDS
from tramyard.ingest.flatten import FlattenOptions, flatten
from tramyard.operators.basics import latest
from tramyard.schemas import VEHICLE_POSITIONS
from tramyard.storage.merged_table import MergeOnReadTable


class LastPositions:
    """The latest valid position per vehicle, with the `action` applied by the most recent merge.

    Nearly every vehicle reports in every batch, so each merge overwrites the whole table.
    """

    _POSITION = ("feed_time", "load_id", "position_latitude", "position_longitude")
    _SCHEMA = (
        "source_id bigint, vehicle_id string, action string, feed_time timestamp_ntz, "
        "load_id bigint, position_latitude double, position_longitude double"
    )

    def __init__(self, spark: SparkSession, folder: str):
        self._table = MergeOnReadTable(spark, folder, self._SCHEMA)

    def read(self) -> DataFrame:
        return self._table.read()

    def merge_stored(self, positions: DataFrame) -> None:
        """Upsert rows from the `vehicle_positions` table."""
        self._merge(positions, ["feed_time", "oid"])

    def merge_messages(self, messages: DataFrame) -> None:
        """Upsert positions from decoded vehicle feed snapshots that have a valid header time."""
        valid_messages = messages.filter(
            f"header_time BETWEEN 1 AND {MAX_EPOCH_SECONDS}"
        )
        positions = flatten(
            valid_messages, VEHICLE_POSITIONS, FlattenOptions(keep_absent=True)
        )
        self._merge(positions, ["feed_time", "load_id", "entity_pos"])

    def _merge(self, positions: DataFrame, order_by: list[str]) -> None:
        valid_positions = positions.filter(f"vehicle_id <> '' AND {HAS_VALID_POSITION}")
        incoming = latest(valid_positions, VEHICLE_KEY, order_by, self._POSITION)
        self._table.overwrite(self._keep_newer(self.read(), incoming))

    def _keep_newer(self, existing: DataFrame, incoming: DataFrame) -> DataFrame:
        position = f"struct({', '.join(self._POSITION)})"
        joined = existing.selectExpr(*VEHICLE_KEY, f"{position} AS old").join(
            incoming.selectExpr(*VEHICLE_KEY, f"{position} AS new"),
            [*VEHICLE_KEY],
            "full",
        )
        action = """CASE WHEN old IS NULL THEN 'inserted'
                         WHEN new.feed_time > old.feed_time THEN 'updated'
                         ELSE 'unchanged' END"""
        return joined.selectExpr(
            *VEHICLE_KEY,
            f"{action} AS action",
            f"IF({action} = 'unchanged', old, new) AS kept",
        ).select(*VEHICLE_KEY, "action", "kept.*")


class StopPredictions:
    """The latest predicted arrival per trip run and stop sequence.

    Rows are deduplicated to their latest version, so batches may be replayed or out of order.
    """

    _DETAILS = ("route_id", "stop_id", "arrival_delay", "feed_time", "oid")
    _SCHEMA = (
        "source_id bigint, trip_id string, trip_start_date string, stop_sequence bigint, "
        "route_id string, stop_id string, arrival_time bigint, arrival_delay int, "
        "feed_time timestamp_ntz, oid bigint"
    )

    def __init__(self, spark: SparkSession, folder: str):
        self._table = MergeOnReadTable(
            spark, folder, self._SCHEMA, self._newest, "trip_start_date"
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("oid")

    def merge(self, trip_updates: DataFrame, stop_updates: DataFrame) -> None:
        """Upsert the predictions from `trip_updates` and their matching `stop_updates`."""
        self._table.merge(get_predictions(trip_updates, stop_updates))

    def _newest(self, versions: DataFrame) -> DataFrame:
        return latest(
            versions, STOP_CALL_KEY, PREDICTION_ORDER, ["arrival_time", *self._DETAILS]
        )

"""The static timetable, stored alongside the feed tables and fully overwritten on each load."""

from pyspark.sql import SparkSession

from tramyard.schemas import SCHEMAS
from tramyard.storage.table_set import TableSet

TIMETABLE_SCHEMAS = {
    **{name: SCHEMAS[name] for name in ("routes", "stops", "route_stops")},
    "trips": "trip_id string, route_id string, service_id string",
    "stop_times": (
        "trip_id string, route_id string, stop_sequence bigint, stop_id string, "
        "arrival_seconds bigint, departure_seconds bigint, offset_seconds bigint"
    ),
    "set_aside_records": "file_name string, reason string, record string",
}


class Timetable(TableSet):
    """The timetable tables under the store or data directory `root`, committed atomically.

    Times in `stop_times` are seconds since midnight of the service day, and `offset_seconds` is
    relative to the trip's earliest time. `set_aside_records` holds the last load's rejected records.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, f"{root.rstrip('/')}/timetable", TIMETABLE_SCHEMAS)

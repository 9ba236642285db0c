"""Helpers for building test data."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests import wire
from tramyard.schemas import SCHEMAS

NOON = datetime(2025, 3, 10, 12)


def to_epoch_seconds(timestamp: datetime) -> int:
    return (timestamp - datetime(1970, 1, 1)) // timedelta(seconds=1)


def after_noon(offset: float) -> datetime:
    """Return the timestamp `offset` seconds after `NOON`."""
    return NOON + timedelta(seconds=offset)


def _to_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named table's schema. Columns missing from a row are null."""
    return spark.createDataFrame(_to_arrow_table(SCHEMAS[name], rows), SCHEMAS[name])


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        _to_arrow_table(schema, [dict(zip(columns, row)) for row in rows]), schema
    )


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(SCHEMAS[name], rows), path)


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write every table to `folder` as Parquet and return the path. Omitted tables are empty."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def make_trip_entity(entity_id: str = "1", delays: tuple = (60,), **fields) -> dict:
    """Build a trip entity with one stop per delay, merging `fields` into its trip descriptor."""
    stops = [
        {
            "stop_sequence": sequence,
            "stop_id": f"S{sequence}",
            "arrival": {"delay": delay, "time": 1000 * sequence},
        }
        for sequence, delay in enumerate(delays, 1)
    ]
    descriptor = {"trip_id": "T1", "route_id": "R1", "start_date": "20250310", **fields}
    return {
        "id": entity_id,
        "trip_update": {"trip": descriptor, "stop_time_update": stops},
    }


def make_alert_entity(entity_id: str = "2", **fields) -> dict:
    defaults = {
        "active_period": [{"start": 10}],
        "informed_entity": [{"route_id": "R1"}],
    }
    return {"id": entity_id, "alert": defaults | fields}


def make_vehicle_entity(entity_id: str = "3", latitude: float = 43.0) -> dict:
    return {
        "id": entity_id,
        "vehicle": {
            "trip": {"trip_id": "T1", "start_date": "20250310"},
            "vehicle": {"id": "V1"},
            "position": {"latitude": latitude, "longitude": 8.5},
        },
    }


def messages(
    load_id: int, source_id: int = 1, at: datetime = NOON, **feeds: list
) -> list[dict]:
    """Build the `feed_messages` rows for a valid load. `feeds` overrides the entities per feed."""
    entities_by_feed = {
        "trip": [make_trip_entity()],
        "alert": [make_alert_entity()],
        "vehicle": [make_vehicle_entity()],
    } | feeds
    load = {"load_id": load_id, "source_id": source_id, "fetched_at": at}
    return [
        load
        | {
            "feed": feed,
            "feed_version": "1.0",
            "header_time": to_epoch_seconds(at),
            "entity": entities,
        }
        for feed, entities in entities_by_feed.items()
    ]


def to_feed_file_row(message: dict) -> dict:
    """Encode a `feed_messages` row as the equivalent `feed_files` row."""
    header = {"version": message["feed_version"], "time": message["header_time"]}
    content = wire.encode({"header": header, "entity": message["entity"]})
    return message | {"path": f"/feeds/{message['feed']}.pb", "content": content}


def files(
    load_id: int, source_id: int = 1, at: datetime = NOON, **feeds: list
) -> list[dict]:
    """Build the same load as `messages`, as `feed_files` rows in the order trip, alert, vehicle."""
    return [
        to_feed_file_row(message)
        for message in messages(load_id, source_id, at, **feeds)
    ]

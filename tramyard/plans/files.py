"""Jobs that scan, decode, archive, audit and quarantine raw files."""

from pyspark.sql import DataFrame, SparkSession

from tramyard.ingest import validation
from tramyard.ingest.flatten import FlattenOptions
from tramyard.ingest.snapshots import group_by_load, decode_feeds
from tramyard.session import cached, create_scratch_dir, materialize_to_parquet
from tramyard.sources.dataset import Dataset
from tramyard.sources.landing import read_landing, write_landing
from tramyard.sources.protobuf import decode
from tramyard.storage.archive import (
    HOURLY_PARTITION_TEMPLATE,
    AuditArchive,
    FileArchive,
    LogArchive,
    Quarantine,
)


def _size_and_digest_exprs(column: str) -> list[str]:
    return [
        f"bigint(octet_length({column})) AS n_bytes",
        f"sha2({column}, 256) AS sha256",
    ]


def feed_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the snapshots to a landing directory, scan it, and return file sizes and digests."""
    landing_dir = output or create_scratch_dir(spark, "landing")
    write_landing(Dataset(spark, data_dir)["feed_files"], landing_dir)
    files = read_landing(spark, landing_dir)
    return files.selectExpr(
        "load_id", "feed", "source_id", *_size_and_digest_exprs("content")
    )


def feed_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every file, even from invalid loads, and count entities and child records by type."""
    files = Dataset(spark, data_dir)["feed_files"].dropDuplicates(["load_id", "feed"])
    arrays_to_count = {
        "n_trip_updates": "array_compact(entity.trip_update)",
        "n_stop_updates": "flatten(array_compact(entity.trip_update.stop_time_update))",
        "n_alerts": "array_compact(entity.alert)",
        "n_selectors": "flatten(array_compact(entity.alert.informed_entity))",
        "n_vehicles": "array_compact(entity.vehicle)",
    }
    return decode(files).selectExpr(
        "load_id",
        "feed",
        "source_id",
        "status",
        "feed_version",
        "header_time",
        "n_entities",
        *(
            f"bigint(array_size({array_expr})) AS {name}"
            for name, array_expr in arrays_to_count.items()
        ),
    )


def raw_archive(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    template: str = HOURLY_PARTITION_TEMPLATE,
) -> DataFrame:
    """Archive every fetched file unchanged, and list the archive's contents."""
    archive = FileArchive(spark, output or create_scratch_dir(spark, "files"), template)
    archive.add(Dataset(spark, data_dir)["feed_files"])
    return archive.read().selectExpr(
        "load_id",
        "feed",
        "source_id",
        "folder",
        "archive_name",
        *_size_and_digest_exprs("content"),
    )


def log_archive(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    template: str = HOURLY_PARTITION_TEMPLATE,
) -> DataFrame:
    """Archive every run's log unchanged, and list the archive's contents."""
    archive = LogArchive(spark, output or create_scratch_dir(spark, "logs"), template)
    archive.add(Dataset(spark, data_dir)["run_logs"])
    return archive.read().selectExpr(
        "load_id",
        "source_id",
        "folder",
        "log_name",
        *_size_and_digest_exprs("log_text"),
    )


def load_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write audit records by hour for each load's feeds, including missing or corrupt feeds."""
    audit = AuditArchive(spark, output or create_scratch_dir(spark, "audit"))
    loads = decode_feeds(
        group_by_load(Dataset(spark, data_dir)["feed_files"]), with_entities=False
    )
    audit.add(validation.build_audit_rows(loads))
    return audit.read().drop("folder")


def load_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate every load, and quarantine the files of rejected loads along with the reasons.

    Returns each load with its 'feed:fault' rejection reasons; a load with none is accepted.
    """
    output_dir = output or create_scratch_dir(spark, "quarantine")
    decoded = decode_feeds(group_by_load(Dataset(spark, data_dir)["feed_files"]))
    validated = validation.validate_loads(decoded, FlattenOptions())
    with cached(
        validated.select("load_id", "source_id", "accepted", "reasons", "files")
    ) as loads:
        Quarantine(spark, f"{output_dir}/files").add(
            validation.get_rejected_files(loads)
        )
        return materialize_to_parquet(loads.drop("files"), f"{output_dir}/verdicts")

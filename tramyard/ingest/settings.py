"""Ingestion settings."""

import tomllib
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path
from pkgutil import resolve_name

from tramyard.ingest.flatten import FlattenOptions
from tramyard.sources.database import Database, build_call_statement
from tramyard.storage.archive import HOURLY_PARTITION_TEMPLATE
from tramyard.storage.compaction import TARGET_FILE_BYTES
from tramyard.storage.feed_store import FeedStore

# Post-commit hook, called with the store and the configured interval.
Routine = Callable[[FeedStore, str], object]


@dataclass(frozen=True)
class Settings:
    """Settings for load processing and auxiliary outputs. Outputs with no folder set are skipped.

    create_tables: create missing tables instead of raising an error.
    replace: keep only each source's latest load instead of its full history.
    drop_bad_rows: drop only the invalid rows instead of rejecting the whole load.
    flatten: options for mapping fields to columns.
    catalog_schema: optional Spark catalog schema that exposes the five feed tables to SQL.
    routines, scripts, interval: post-commit functions and SQL files, and their interval argument.
    file_archive, log_archive, audit, quarantine: folders of the time-partitioned tables.
    folder_template: their partition path template, made of %Y %m %d %H %M %S %f and literal text.
    database: optional database to export the feed tables to after each commit.
    procedures: stored procedures in that database, called with the interval after a commit.
    run_log_archive: log archive folder for runs that have no store.
    move_landed_to: optional folder to move landed files to once they are loaded and archived.
    timetable_folder: folder where the static timetable's text files are published.
    wait_at_most: timeout interval after which a pending load is processed without its missing feeds.
    poll_seconds: delay between polls for new files in continuous mode.
    files_per_batch: approximate number of landed files loaded per commit.
    parallel_writes: number of tables written concurrently.
    target_file_bytes: target file size for compaction.
    compact_after: number of parts at which a continuous job auto-compacts a partition.
    """

    create_tables: bool = False
    replace: bool = False
    drop_bad_rows: bool = False
    flatten: FlattenOptions = FlattenOptions()
    catalog_schema: str | None = None
    routines: tuple[Routine, ...] = ()
    scripts: tuple[str, ...] = ()
    interval: str = "7 days"
    file_archive: str | None = None
    log_archive: str | None = None
    audit: str | None = None
    quarantine: str | None = None
    folder_template: str = HOURLY_PARTITION_TEMPLATE
    database: Database | None = None
    procedures: tuple[str, ...] = ()
    run_log_archive: str | None = None
    move_landed_to: str | None = None
    timetable_folder: str | None = None
    wait_at_most: str | None = None
    poll_seconds: float = 30
    files_per_batch: int = 100_000
    parallel_writes: int = 10
    target_file_bytes: int = TARGET_FILE_BYTES
    compact_after: int | None = None

    def __post_init__(self) -> None:
        if self.scripts and not self.catalog_schema:
            raise ValueError(
                "Scripts read the tables by name, so they need catalog_schema"
            )
        if self.move_landed_to and not self.file_archive:
            raise ValueError(
                "Only archived files are moved, so move_landed_to needs file_archive"
            )
        if self.procedures and not self.database:
            raise ValueError(
                "Procedures run in the database, so they need the setting database"
            )
        for procedure in self.procedures:
            build_call_statement(self.database.schema, procedure, self.interval)

    @classmethod
    def from_toml(cls, path: str) -> "Settings":
        """Load settings from a TOML file keyed by field name, with routines as 'module:function'."""
        config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        config["flatten"] = FlattenOptions(**config.get("flatten", {}))
        config["routines"] = tuple(map(resolve_name, config.get("routines", ())))
        config["scripts"] = tuple(config.get("scripts", ()))
        config["procedures"] = tuple(config.get("procedures", ()))
        config["database"] = (
            Database(**config["database"]) if "database" in config else None
        )
        return cls(**config)

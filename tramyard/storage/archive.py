"""Append-only, time-partitioned tables for raw files, run logs, audits and quarantined loads.

Payloads are stored as Parquet rows rather than as individual files. Otherwise a year of polling
would produce millions of small files per source, and identical file names would collide.
"""

from collections.abc import Iterator
from datetime import datetime, timedelta
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession

from tramyard.functions.fields import file_stem
from tramyard.functions.times import epoch_seconds, format_time_template
from tramyard.locations import Location
from tramyard.operators.basics import empty_dataframe, aggregate_by
from tramyard.schemas import SCHEMAS

HOURLY_PARTITION_TEMPLATE = "%Y/%m/%d/%H"

# Partition column names for template segments that are a single directive, from coarse to fine.
_PARTITION_COLUMN_BY_DIRECTIVE = {
    "%Y": "year",
    "%m": "month",
    "%d": "day",
    "%H": "hour",
    "%M": "minute",
    "%S": "second",
}


class Archive:
    """A table deduplicated on `key` and partitioned by formatting `time_column` with `template`.

    Each template segment is a partition column, so the default produces paths such as
    `year=2025/month=03/day=14/hour=09`. Subclasses define the schema, key and time column.
    """

    schema: str
    key: tuple[str, ...]
    time_column: str

    def __init__(
        self, spark: SparkSession, root: str, template: str = HOURLY_PARTITION_TEMPLATE
    ):
        segments = [segment for segment in template.split("/") if segment]
        if not segments:
            raise ValueError("The folder template is empty")
        self.spark = spark
        self.root = Location(spark, root)
        self._levels: dict[str, str] = {}
        for depth, segment in enumerate(segments, 1):
            name = _PARTITION_COLUMN_BY_DIRECTIVE.get(segment)
            self._levels[
                name if name and name not in self._levels else f"level{depth}"
            ] = segment
        common_prefix = takewhile(
            lambda pair: pair[0] == pair[1],
            zip(segments, _PARTITION_COLUMN_BY_DIRECTIVE),
        )
        self._calendar = [
            _PARTITION_COLUMN_BY_DIRECTIVE[directive] for directive, _ in common_prefix
        ]

    def add(
        self, df: DataFrame, time_range: tuple[datetime, datetime] | None = None
    ) -> None:
        """Append rows whose key is not yet archived. Idempotent, even after a crash.

        Passing the rows' minimum and maximum time as `time_range` saves a scan of `df`.
        """
        columns = empty_dataframe(self.spark, self.schema).columns
        new_df = df.selectExpr(*columns).dropDuplicates([*self.key])
        if self.root.names():
            start, end = (
                time_range
                or df.selectExpr(
                    f"min({self.time_column})", f"max({self.time_column})"
                ).first()
            )
            if start is None:
                return
            new_df = new_df.join(self.read(start, end), [*self.key], "anti")
        partition_exprs = (
            f"{format_time_template(segment, self.time_column)} AS {name}"
            for name, segment in self._levels.items()
        )
        (
            new_df.selectExpr(*columns, *partition_exprs)
            .hint("rebalance", *self._levels)
            .write.parquet(str(self.root), mode="append", partitionBy=[*self._levels])
        )

    def read(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read the rows from `start` to `end` (inclusive, UTC), adding a `folder` column.

        Partition pruning applies to the leading template segments that follow the order year,
        month, day and so on. Pruned directories are neither listed nor read.
        """
        lower, upper = (
            _calendar(bound)[: len(self._calendar)] if bound else []
            for bound in (start, end)
        )
        schema = ", ".join([self.schema, *(f"{name} string" for name in self._levels)])
        if self.root.names() and (
            partition_dirs := list(_iter_partition_dirs(self.root, lower, upper))
        ):
            reader = self.spark.read.schema(schema).option("basePath", str(self.root))
            df = reader.parquet(*partition_dirs)
        else:
            df = empty_dataframe(self.spark, schema)

        for comparison, bound in ((">=", start), ("<=", end)):
            if bound:
                df = df.filter(
                    f"{self.time_column} {comparison} TIMESTAMP_NTZ '{bound}'"
                )
                prefix = "".join(_calendar(bound)[: len(self._calendar)])
                df = df.filter(
                    f"concat({', '.join(self._calendar)}) {comparison} '{prefix}'"
                )
        partition_columns = ", ".join(self._levels)
        return df.selectExpr(
            f"* EXCEPT ({partition_columns})",
            f"concat_ws('/', {partition_columns}) AS folder",
        )

    def stretches(
        self,
        window: timedelta,
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> list[tuple[datetime, datetime]]:
        """Return the min and max time of each non-empty tumbling `window` in the range, sorted."""
        time_column = self.time_column
        window_seconds = int(window.total_seconds())
        ranges_df = aggregate_by(
            self.read(start, end),
            [f"{epoch_seconds(time_column)} DIV {window_seconds}"],
            earliest=f"min({time_column})",
            latest=f"max({time_column})",
        )
        return sorted((row.earliest, row.latest) for row in ranges_df.collect())


def _iter_partition_dirs(
    directory: Location, lower: list[str], upper: list[str]
) -> Iterator[str]:
    """Yield the fewest directories covering partitions `lower` to `upper`; [] means unbounded."""
    if not lower and not upper:
        yield str(directory)
        return
    for name in directory.names():
        value = [name.partition("=")[2]]
        if lower[:1] <= value <= (upper[:1] or value):
            child_bounds = (
                bound[1:] if bound[:1] == value else [] for bound in (lower, upper)
            )
            yield from _iter_partition_dirs(directory / name, *child_bounds)


def _calendar(timestamp: datetime) -> list[str]:
    return [
        f"{timestamp.year:04d}",
        *(f"{part:02d}" for part in timestamp.timetuple()[1:6]),
    ]


class FileArchive(Archive):
    """Archive of the raw bytes of every fetched file, under a name that includes its fetch time."""

    schema = f"{SCHEMAS['feed_files']}, archive_name string"
    # A feed refetched for the same load, e.g. after an empty download, counts as a new file.
    key = ("load_id", "feed", "path", "fetched_at")
    time_column = "fetched_at"

    def add(self, df: DataFrame) -> None:
        """Archive files with non-null content, including empty and corrupt ones."""
        suffix_expr = format_time_template("_%Y%m%d_%H%M%S.pb", "fetched_at")
        name_expr = f"concat({file_stem('path')}, {suffix_expr}) AS archive_name"
        super().add(df.filter("content IS NOT NULL").selectExpr("*", name_expr))


class LogArchive(Archive):
    """Archive of run logs by file name. Non-UTF-8 logs also keep their raw bytes in `original`."""

    schema = f"{SCHEMAS['run_logs']}, original binary"
    # SQL expression for the raw bytes of the log file.
    content = "coalesce(original, binary(log_text))"
    key = ("load_id", "log_name", "closed_at")
    time_column = "closed_at"

    def add(self, df: DataFrame) -> None:
        """Archive logs with non-null text, including empty and truncated ones."""
        if "original" not in df.columns:
            df = df.selectExpr("*", "binary(NULL) AS original")
        super().add(df.filter("log_text IS NOT NULL"))


class AuditArchive(Archive):
    """Archive of audit records that summarize each feed of each load."""

    schema = (
        "load_id bigint, feed string, source_id bigint, audit_hour timestamp_ntz, n_bytes bigint, "
        "status string, feed_version string, version_warning boolean, feed_time timestamp_ntz, "
        "n_entities bigint"
    )
    # A feed that was missing on one attempt and arrived later gets a row for each status.
    key = ("load_id", "feed", "status")
    time_column = "audit_hour"


class Quarantine(Archive):
    """Archive of all files from rejected loads, each with its load's rejection reasons."""

    schema = f"{SCHEMAS['feed_files']}, reasons array<string>"
    key = ("load_id", "feed")
    time_column = "fetched_at"

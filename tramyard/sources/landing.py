"""The landing zone, where pollers write one file per snapshot.

    <root>/source_id=<n>/load_id=<n>/feed=<trip|alert|vehicle>/<name>.pb
    <root>/source_id=<n>/load_id=<n>/<name>.log

The slashes after the load ID may be replaced by dots, as in `load_id=7.feed=trip.snapshot.pb`. This
avoids creating directories for each load, which makes polling cheaper. Pollers write to a temporary
name and rename to `.pb` or `.log` once the file is complete.
"""

import math
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tramyard.feeds import FEEDS
from tramyard.functions.fields import literal
from tramyard.functions.times import EPOCH
from tramyard.locations import Location
from tramyard.session import materialize, temporary_conf
from tramyard.sources.listing import list_tree

# Also used as the `feed` value of log files.
LOG_EXTENSION = "log"

_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_READ_OPTIONS = {"pathGlobFilter": "*.pb", "recursiveFileLookup": "true"}
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LANDING_PATH_PATTERN = (
    r"/source_id=(-?\d+)/load_id=(-?\d+)[/.]"
    rf"(?:feed=({'|'.join(FEEDS)})(?:[/.][^/]*)?\.pb|[^/]*\.{LOG_EXTENSION})$"
)

# By default, Spark ignores files more than a week older than the newest file it has read.
_UNLIMITED_FILE_AGE = "3650000d"

# Target input size per task. While cores are idle, each file counts as at least its open cost.
_BYTES_PER_TASK = 64 << 20
_FILE_OPEN_COST_BYTES = 256 << 10
_BYTES_PER_BATCH = 8 << 20

# A file's relative path, plus the size and mtime (microseconds) that tasks use to detect changes.
_MODIFIED_AT_MICROS = f"bigint(CAST(modified_at - {EPOCH} AS DECIMAL(19, 6)) * 1000000)"
_FILE_STATE_COLUMNS = "place", f"array(n_bytes, {_MODIFIED_AT_MICROS}) AS state"


class LandingZone:
    """A landing directory that is listed, read and cleared on executors, including empty files.

    Clearing moves files to the same relative path under `move_to`, a separate directory on the same
    file system. Nothing is deleted or overwritten, so empty directories are left behind.
    """

    def __init__(self, spark: SparkSession, root: str, move_to: str | None = None):
        self._root = Location(spark, root)
        self._move_to = Location(spark, move_to).uri() if move_to else None
        if move_to and f"{self._move_to}/".startswith(f"{self._root.uri()}/"):
            raise ValueError(f"{move_to} lies in the landing folder")

    def files(self) -> DataFrame:
        """List snapshot and log files with their load, source, feed and `list_tree` columns.

        Hidden files and files that do not match the layout are skipped.
        """
        visible_df = list_tree(self._root).filter("NOT place RLIKE '/[._]'")
        paths_df = visible_df.selectExpr(
            "*", f"{literal(self._root.qualified())} || place AS path"
        )
        return _parse_path_columns(paths_df, *visible_df.columns)

    def read(self, listing_df: DataFrame) -> DataFrame:
        """Add each file's `content`, dropping files that have changed since they were listed."""
        root_uri = self._root.uri()

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, base_path = fs.FileSystem.from_uri(root_uri)
            for batch in batches:
                start, contents, buffered_bytes = 0, [], 0
                for end, file in enumerate(batch["listed"].to_pylist(), 1):
                    info = filesystem.get_file_info(base_path + file["place"])
                    content = None
                    if (
                        info.is_file
                        and [info.size, info.mtime_ns // 1000] == file["state"]
                    ):
                        with filesystem.open_input_stream(
                            info.path, compression=None
                        ) as stream:
                            content = stream.read()
                    contents.append(content)
                    buffered_bytes += len(content or b"")
                    if buffered_bytes >= _BYTES_PER_BATCH or end == len(batch):
                        chunk = batch[start:end].drop_columns("listed")
                        yield chunk.append_column(
                            "content", pa.array(contents, pa.binary())
                        )
                        start, contents, buffered_bytes = end, [], 0

        totals_df = listing_df.selectExpr(
            "sum(n_bytes)", f"sum(greatest(n_bytes, {_FILE_OPEN_COST_BYTES}))"
        )
        tasks_by_size, tasks_by_cost = (
            math.ceil((total or 1) / _BYTES_PER_TASK) for total in totals_df.first()
        )
        # More tasks than cores would not open files faster, and each adds driver overhead per pass.
        n_cores = listing_df.sparkSession.sparkContext.defaultParallelism
        repartitioned_df = listing_df.repartition(
            max(tasks_by_size, min(tasks_by_cost, n_cores)), "place"
        )
        file_state_expr = f"struct({', '.join(_FILE_STATE_COLUMNS)}) AS listed"
        schema = ", ".join([*map(" ".join, listing_df.dtypes), "content binary"])
        files_df = repartitioned_df.selectExpr("*", file_state_expr).mapInArrow(
            read_files, schema
        )
        return files_df.filter("content IS NOT NULL")

    def clear(self, listing_df: DataFrame) -> int:
        """Move the files that are unchanged since they were listed, and return the number moved.

        A retried task skips files that have already been moved.
        """
        uris = self._root.uri(), self._move_to

        def move_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            (filesystem, source_base), (_, target_base) = map(
                fs.FileSystem.from_uri, uris
            )
            n_moved = 0
            for file in (file for batch in batches for file in batch.to_pylist()):
                info = filesystem.get_file_info(source_base + file["place"])
                if info.is_file and [info.size, info.mtime_ns // 1000] == file["state"]:
                    target = target_base + file["place"]
                    if filesystem.get_file_info(target).type != fs.FileType.NotFound:
                        target += f".{uuid.uuid4().hex}"
                    filesystem.create_dir(target.rpartition("/")[0])
                    filesystem.move(info.path, target)
                    n_moved += 1
            yield pa.record_batch({"n": [n_moved]})

        n_tasks = listing_df.sparkSession.sparkContext.defaultParallelism
        repartitioned_df = listing_df.selectExpr(*_FILE_STATE_COLUMNS).repartition(
            n_tasks, "place"
        )
        return (
            repartitioned_df.mapInArrow(move_files, "n bigint")
            .selectExpr("sum(n)")
            .first()[0]
            or 0
        )


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """Read each non-empty `.pb` file as a `feed_files` row, with its mtime as `fetched_at`.

    `path` is the landing root, or a subdirectory to read a single source or load. Files that do not
    match the layout are skipped. The directory is listed once, on the executors, and files that
    change afterwards are excluded. File systems that PyArrow cannot open fall back to Spark's
    built-in reader, which collects every file name on the driver.
    """
    root = Location(spark, path)
    try:
        fs.FileSystem.from_uri(root.uri())
    except (pa.ArrowException, OSError):
        return _read_binary_files(spark, path)
    if not root.exists():
        # Let Spark expand a glob pattern or report the missing directory.
        return _read_binary_files(spark, path)

    landing = LandingZone(spark, path)
    listing_df = materialize(
        landing.files().filter(f"feed <> '{LOG_EXTENSION}' AND n_bytes > 0")
    )
    # Truncate to milliseconds to match Spark's readers, since this time is part of the archive key.
    time_expr = "modified_at - make_dt_interval(0, 0, 0, extract(SECOND FROM modified_at) % 0.001)"
    id_columns = "load_id", "source_id", "feed", "path"
    return landing.read(listing_df).selectExpr(
        *id_columns, f"{time_expr} AS fetched_at", "content"
    )


def _read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    # Cap listing parallelism: Spark defaults to one task per directory, and each load has its own.
    parallelism = spark.conf.get(
        _LISTING_PARALLELISM_KEY, str(4 * spark.sparkContext.defaultParallelism)
    )
    with temporary_conf(spark, {_LISTING_PARALLELISM_KEY: parallelism}):
        return _to_feed_files(
            spark.read.load(path, "binaryFile", _SCHEMA, **_READ_OPTIONS)
        )


def stream_landing(
    spark: SparkSession, path: str, files_per_batch: int = 100_000
) -> DataFrame:
    """Stream the same rows as `read_landing`, emitting each path once regardless of file age."""
    options = _READ_OPTIONS | {
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": _UNLIMITED_FILE_AGE,
    }
    return _to_feed_files(spark.readStream.load(path, "binaryFile", _SCHEMA, **options))


def split_logs(landed_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed files into `feed_files` rows and `run_logs` rows.

    If a log is not valid UTF-8, invalid bytes become U+FFFD and `original` keeps the raw content.
    """
    logs_df = landed_df.filter(f"feed = '{LOG_EXTENSION}'").selectExpr(
        "load_id",
        "source_id",
        "substring_index(path, '/', -1) AS log_name",
        "fetched_at AS closed_at",
        "make_valid_utf8(string(content)) AS log_text",
        "IF(is_valid_utf8(string(content)), NULL, content) AS original",
    )
    return landed_df.filter(f"feed <> '{LOG_EXTENSION}'"), logs_df


def _to_feed_files(files_df: DataFrame) -> DataFrame:
    time_expr = f"{EPOCH} + unix_micros(modificationTime) * INTERVAL '0.000001' SECOND"
    return _parse_path_columns(files_df, f"{time_expr} AS fetched_at", "content")


def _parse_path_columns(files_df: DataFrame, *columns: str) -> DataFrame:
    """Select the load, source and feed parsed from `path`, followed by `path` and `columns`."""
    source, load, feed = (
        f"regexp_extract(path, r'{_LANDING_PATH_PATTERN}', {group})"
        for group in (1, 2, 3)
    )
    return files_df.selectExpr(
        f"try_cast({load} AS BIGINT) AS load_id",
        f"try_cast({source} AS BIGINT) AS source_id",
        f"coalesce(nullif({feed}, ''), '{LOG_EXTENSION}') AS feed",
        "path",
        *columns,
    ).filter("load_id IS NOT NULL AND source_id IS NOT NULL")


def write_landing(files_df: DataFrame, root: str) -> None:
    """Write non-empty snapshots as individual files, e.g. to export archived ones to other tools.

    Executors write the files. Retries are idempotent, writing the same bytes to the same paths.
    """
    root_dir = Location(files_df.sparkSession, root)
    root_dir.make()
    root_uri = root_dir.uri()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(root_uri)
        temp_name = f"_attempt-{TaskContext.get().taskAttemptId()}"
        for batch in batches:
            for subdir, content in zip(batch["place"].to_pylist(), batch["content"]):
                filesystem.create_dir(f"{base_path}/{subdir}")
                with filesystem.open_output_stream(
                    f"{base_path}/{subdir}/{temp_name}"
                ) as stream:
                    stream.write(content.as_buffer())
                filesystem.move(
                    f"{base_path}/{subdir}/{temp_name}",
                    f"{base_path}/{subdir}/snapshot.pb",
                )
            yield batch.select(["place"])

    subdir_expr = "format_string('source_id=%d/load_id=%d/feed=%s', source_id, load_id, feed) AS place"
    snapshots_df = files_df.filter("length(content) > 0").selectExpr(
        subdir_expr, "content"
    )
    written_df = snapshots_df.dropDuplicates(["place"]).mapInArrow(
        write_files, "place string"
    )
    written_df.write.save(format="noop", mode="append")

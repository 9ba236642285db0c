"""Helpers for direct file I/O from tasks, on a file system shared by all executors."""

import string
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from tramyard.locations import Location

_BUFFER_BYTES = 1 << 20


def create_empty_folder(spark: SparkSession, folder: str) -> str:
    """Create `folder`, which must be missing or empty, and return its URI for tasks to use."""
    location = Location(spark, folder)
    if location.names():
        raise FileExistsError(f"{folder} is not empty")
    location.make()
    return location.uri()


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the URI of each `file` under `folder`, partitioned by size, without reading contents."""
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    return listing.selectExpr("_metadata.file_path AS file")


def repartition_by_file(files: DataFrame, name: str) -> DataFrame:
    """Repartition a one-row-per-file table, which is so small it would otherwise run in one task."""
    return files.repartitionByRange(max(files.count(), 1), name)


def open_file(uri: str) -> pa.NativeFile:
    # Spark leaves non-ASCII characters unescaped in the file URIs that it lists.
    fs, path = FileSystem.from_uri(quote(uri, safe=string.punctuation))
    return fs.open_input_file(path)


@contextmanager
def published(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so a task can safely fail or run twice.

    A failed attempt deletes its temporary file. One left by a lost executor remains, but is
    excluded from listings.
    """
    fs, folder = FileSystem.from_uri(folder_uri)
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    sink = fs.open_output_stream(temp_path, compression=None, buffer_size=_BUFFER_BYTES)
    try:
        with sink:
            yield sink
    except BaseException:
        with suppress(OSError):
            fs.delete_file(temp_path)
        raise
    fs.move(temp_path, f"{folder}/{name}")

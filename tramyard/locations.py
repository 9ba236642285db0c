"""Lightweight metadata operations on the Hadoop file system that Spark is configured to use."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import SparkSession


class Location:
    """A file or folder path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._text = path.rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self._text}/{name}")

    @property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @property
    def _system(self):
        return self._path.getFileSystem(
            self.spark.sparkContext._jsc.hadoopConfiguration()
        )

    def qualified(self) -> str:
        """Return the fully qualified path with its scheme, which is consistent across nodes."""
        return self._system.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """List this folder's non-hidden entries, or return an empty list if it does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def n_bytes(self) -> int:
        """Return the total size of this file or folder in bytes, without opening any files."""
        return self._system.getContentSummary(self._path).getLength()

    def modified_at(self) -> datetime:
        mtime_ms = self._system.getFileStatus(self._path).getModificationTime()
        return datetime.fromtimestamp(mtime_ms / 1000, UTC)

    def make(self) -> None:
        self._system.mkdirs(self._path)

    def make_temporary(self) -> None:
        """Create this folder, which must not exist, and mark it for deletion on application exit."""
        if self.exists():
            raise FileExistsError(self._text)
        self.make()
        self._system.deleteOnExit(self._path)

    def move_to(self, target: "Location") -> None:
        """Rename to `target`, which must not exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(str(target))

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Atomically create this file, which must not exist, by renaming a temporary file."""
        parent = Location(self.spark, self._text.rpartition("/")[0])
        temp_file = parent / f"_draft-{uuid.uuid4().hex}"
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)


class OwnedFolders:
    """Tracks the folders written by this run, which are the only ones it may delete."""

    def __init__(self) -> None:
        self._folders: dict[str, Location] = {}

    def add(self, folder: Location) -> None:
        self._folders[str(folder)] = folder

    def paths(self) -> set[str]:
        return set(self._folders)

    def remove(self, path: str) -> None:
        """Delete the folder at `path` if this run wrote it; otherwise do nothing."""
        folder = self._folders.pop(path, None)
        if folder is not None:
            folder._system.delete(folder._path, True)

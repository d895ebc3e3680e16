"""File utilities for any Hadoop-compatible file system that Spark can access."""

import threading
import uuid

from pyspark.sql import SparkSession

# On a local file system, rename overwrites an existing file, so serialize renames across threads.
_RENAME_LOCK = threading.Lock()


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI, which resolves the same way in every process and library."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, path = _get_fs_and_path(spark, directory)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether the file or directory exists."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file into a string."""
    fs, path = _get_fs_and_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_marker(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small marker file. Raise `FileExistsError` if it already exists.

    Mutual exclusion between concurrent processes depends on the file system's rename semantics.
    """
    fs, path = _get_fs_and_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    with _RENAME_LOCK:
        if fs.exists(path) or not fs.rename(temp_path, path):
            fs.delete(temp_path, False)
            raise FileExistsError(location)


def try_move(spark: SparkSession, location: str, new_location: str) -> bool:
    """Move a file or directory. Return False if the move fails or would cross file systems."""
    (source_fs, source), (target_fs, target) = _get_fs_and_path(
        spark, location
    ), _get_fs_and_path(spark, new_location)
    return (
        source_fs.getUri().equals(target_fs.getUri())
        and source_fs.mkdirs(target.getParent())
        and source_fs.rename(source, target)
    )


class TemporaryFolder:
    """A uniquely named temporary directory, deleted by `remove` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        self.location = f"{parent}/funnelhouse-{uuid.uuid4().hex}"
        self._filesystem, self._path = _get_fs_and_path(spark, self.location)
        self._filesystem.mkdirs(self._path)
        self._filesystem.deleteOnExit(self._path)

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._filesystem.delete(self._path, True)
        self._filesystem.cancelDeleteOnExit(self._path)

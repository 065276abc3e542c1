"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified, escaped URI."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in the absolute path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def require_path(spark: SparkSession, path: str, description: str) -> str:
    """Return `path`, or raise FileNotFoundError if it does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"No {description} at {path}")
    return path


def names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted names of the files and folders matching a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or []]


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file with the same guarantees as `create`."""
    create(spark, path, [text.encode()])


def create(spark: SparkSession, path: str, chunks: Iterable[bytes]) -> None:
    """Create a file atomically. Raise FileExistsError if the path already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.pending")
    stream = fs.create(temp_path, False)
    try:
        for chunk in chunks:
            stream.write(chunk)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        fs.delete(temp_path, False)
        raise FileExistsError(f"{path} was created by another writer")


def replace(spark: SparkSession, source_path: str, path: str) -> None:
    """Rename a fully written file to `path`, overwriting any existing file."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    fs, hadoop_path = _get_fs_and_path(spark, path)
    source, target = map(fs.makeQualified, (hadoop.Path(source_path), hadoop_path))
    if fs.isDirectory(target):
        raise FileExistsError(f"{path} is a folder")
    if target.toUri().getScheme() == "file":
        # Use the raw file system: a checksum sidecar can't be renamed atomically with its file.
        fs = hadoop.FileSystem.getLocal(fs.getConf()).getRawFileSystem()
    elif fs.exists(target):
        overwrite = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        overwrite[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(target.toUri(), fs.getConf())
        return context.rename(source, target, overwrite)
    if not fs.rename(source, target):
        raise OSError(f"Could not write {path}")


class TempFolder:
    """A uniquely named temporary folder under `parent`, deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
        self._system, self._location = _get_fs_and_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)

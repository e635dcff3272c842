"""Folder operations on any Hadoop-compatible file system (local, HDFS or an object store)."""

import uuid

from pyspark.sql import SparkSession

# Writer options that force a _SUCCESS marker, even if the cluster configuration disables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Writer options for long-lived Parquet data. Zstandard compresses text much better than Spark's default codec.
PARQUET_COMPRESSION_OPTIONS = {"compression": "zstd"}


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def has_success_marker(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/_SUCCESS")


def write_success_marker(spark: SparkSession, folder: str) -> None:
    file_system, marker_path = _resolve_path(spark, f"{folder}/_SUCCESS")
    file_system.createNewFile(marker_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if the folder does not exist."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def create_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder if needed and return its fully qualified URI. Raises `FileExistsError` if it is not empty."""
    if list_folder(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    file_system, hadoop_path = _resolve_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    return qualify_path(spark, folder)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a URI with scheme and host, so that it resolves identically on every node."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, source: str, target: str) -> None:
    file_system, source_path = _resolve_path(spark, source)
    if exists(spark, target) or not file_system.rename(
        source_path, _resolve_path(spark, target)[1]
    ):
        raise OSError(f"could not rename {source} to {target}")


class TemporaryFolder:
    """A uniquely named temporary folder under `parent`, deleted on `remove` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent}/civiclake-{label}-{uuid.uuid4().hex}"
        self._file_system, self._location = _resolve_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._file_system.cancelDeleteOnExit(self._location)
        self._file_system.delete(self._location, True)

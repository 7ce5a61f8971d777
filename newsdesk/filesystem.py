"""File system operations that DataFrame readers and writers do not provide.

These use the session's Hadoop FileSystem API, so they work on any storage that Spark supports.
"""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_own_folders: set[str] = set()


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, which may be relative or lack a scheme."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def folder_size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of the files under a folder, without opening them."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {folder}")


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder within one file system."""
    fs, source_path = get_fs_and_path(spark, source)
    if not fs.rename(source_path, get_fs_and_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def register_unique_folder(prefix: str) -> str:
    """Append a UUID to `prefix` and register the resulting path as owned by this run."""
    folder = f"{prefix}-{uuid.uuid4().hex}"
    _own_folders.add(folder)
    return folder


def remove_registered_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder returned by `register_unique_folder` in this run; ignore any other path."""
    if folder in _own_folders:
        fs, hadoop_path = get_fs_and_path(spark, folder)
        fs.delete(hadoop_path, True)
        _own_folders.discard(folder)

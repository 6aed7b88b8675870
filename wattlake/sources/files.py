"""File utilities built on the Hadoop FileSystem API, for local, HDFS and object store paths."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# A local rename can overwrite its target, so the existence check and the rename must run under one lock.
_rename_lock = threading.Lock()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark scans report it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Return the sorted names of the entries in a folder that start with ``prefix``."""
    return [
        entry.getPath().getName()
        for entry in _list_sorted_entries(spark, folder, prefix)
    ]


def get_last_entry_name(spark: SparkSession, folder: str, prefix: str) -> str | None:
    """Return the last name from ``list_names``, if any, without fetching the others from the JVM."""
    entries = _list_sorted_entries(spark, folder, prefix)
    return entries[-1].getPath().getName() if entries else None


def _list_sorted_entries(spark: SparkSession, folder: str, prefix: str):
    fs, pattern = _get_fs_and_path(spark, f"{folder}/{prefix}*")
    return fs.globStatus(pattern) or []


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read an entire small file into memory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file. An existing file is never overwritten."""
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    rename(spark, temp_path, path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, raising ``FileExistsError`` if the target already exists."""
    fs, target_path = _get_fs_and_path(spark, target)
    with _rename_lock:
        if fs.exists(target_path):
            raise FileExistsError(target)
        fs.mkdirs(target_path.getParent())
        if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
            raise (
                FileExistsError(target)
                if fs.exists(target_path)
                else OSError(f"could not rename {source}")
            )


def create_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/wattlake-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def passing_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique temporary folder path, and delete the folder when the context exits."""
    path = f"{parent}/passing-{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        remove_owned_folder(spark, path)


def remove_owned_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Use only for uniquely named folders that the caller created in this run."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)

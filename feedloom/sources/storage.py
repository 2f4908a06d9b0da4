"""Files that Python code reads and writes where Spark does.

Spark resolves a path without scheme on the cluster's default file system, and names the same
store in ways that other clients don't know (``s3a://bucket``, ``file:/folder``).
``qualified`` gives a path its full address on the driver; ``open_store`` turns an address
into a client and a path inside tasks.
"""

from __future__ import annotations

import posixpath
import re
import uuid

from pyarrow import fs
from pyspark.sql import SparkSession


def qualified(spark: SparkSession, path: str) -> str:
    """The full address of ``path``, with the scheme of the default file system if it has none."""
    if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:/", path):
        return path
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    found = hadoop.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(found).toString()


def open_store(address: str) -> tuple[fs.FileSystem, str]:
    """The client and the path within it for a full address; a bare path is a local one."""
    local = re.match(r"file:/+(.*)", address)
    if local:
        return fs.LocalFileSystem(), "/" + local[1]
    if "://" not in address:
        return fs.LocalFileSystem(), address
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", address))


class NewFile:
    """A binary file that appears under its name only when it is complete.

    A task that is repeated, or runs twice at once, replaces the file with an equal one.
    """

    def __init__(self, address: str):
        self.store, self.path = open_store(address)
        folder, name = posixpath.split(self.path)
        self.part = posixpath.join(folder, f".{name}.{uuid.uuid4().hex}")
        self.store.create_dir(folder, recursive=True)

    def __enter__(self):
        self.stream = self.store.open_output_stream(self.part)
        return self.stream

    def __exit__(self, kind, *_):
        self.stream.close()
        if kind is None:
            self.store.move(self.part, self.path)
        else:
            self.store.delete_file(self.part)


def _hadoop(spark: SparkSession, path: str):
    """Spark's own client for a path, which reaches every store that Spark reads."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Addresses of the files and folders that fit a pattern with ``*``, in order."""
    store, path = _hadoop(spark, pattern)
    return sorted(status.getPath().toString() for status in store.globStatus(path) or [])


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the calling run made itself."""
    store, path = _hadoop(spark, folder)
    store.delete(path, True)

"""File system utilities for any Hadoop-compatible file system that Spark can access."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def _get_java_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, class_name)


def _resolve_filesystem(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its file system scheme."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """The names of a folder's entries; none if the folder does not exist."""
    fs, hadoop_path = _resolve_filesystem(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch the listing from the JVM as a single "{path,path}" string to avoid one Py4J call per path.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = _get_java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    return f",{listing[1:-1]}".split(f",{fs.makeQualified(hadoop_path).toString()}/")[
        1:
    ]


def walk(
    spark: SparkSession, folder: str, prefix: str = ""
) -> Iterator[tuple[str, int, int]]:
    """Recursively yield each file's relative path, size in bytes and modification time in milliseconds.

    Unlike Spark's own listing, this includes files whose names start with ``_`` or ``.``. Such folders are skipped.
    """
    fs, hadoop_path = _resolve_filesystem(spark, f"{folder}/{prefix}")
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        entry = entries.next()
        name = entry.getPath().getName()
        if not entry.isDirectory():
            yield prefix + name, entry.getLen(), entry.getModificationTime()
        elif not name.startswith(("_", ".")):
            yield from walk(spark, folder, f"{prefix}{name}/")


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file or of all files under a folder, or 0 if the path does not exist."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    fs.create(hadoop_path, False).close()


class ManagedFolder:
    """A folder created and owned by this object. It must not exist yet, and no other library code can delete it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._file_system, self._location = _resolve_filesystem(spark, path)
        self._markers: list[JavaObject] = []
        if self._file_system.exists(self._location):
            raise FileExistsError(path)
        self._file_system.mkdirs(self._location)

    def mark(self, suffix: str) -> None:
        """Create an empty marker file next to the folder, using the folder's name plus ``suffix``."""
        marker = self._location.suffix(suffix)
        self._file_system.create(marker, False).close()
        self._markers.append(marker)

    def remove(self) -> None:
        """Delete the marker files, then recursively delete the folder."""
        for hadoop_path in (*self._markers, self._location):
            self._file_system.delete(hadoop_path, True)


class TemporaryFolder(ManagedFolder):
    """A temporary folder under ``parent`` that is deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/scratch-{uuid.uuid4().hex}")
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        super().remove()
        self._file_system.cancelDeleteOnExit(self._location)

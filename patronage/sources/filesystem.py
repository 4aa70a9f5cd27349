"""Small-file I/O and folder listings on any storage available to the session, via the Hadoop FileSystem API."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import closing
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class NewFolder:
    """An output folder that must not exist yet. Only these can be deleted, which protects pre-existing data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._storage, self._location = _resolve_hadoop_path(spark, path)
        if self._storage.exists(self._location):
            raise FileExistsError(path)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._storage.delete(self._location, True)
        self._storage.cancelDeleteOnExit(self._location)


class TemporaryFolder(NewFolder):
    """A new, uniquely named folder in ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}")
        self._storage.mkdirs(self._location)
        self._storage.deleteOnExit(self._location)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files in a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. It must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    with closing(fs.create(temp_path)) as stream:
        stream.write(bytearray(text.encode()))
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def rename_files(spark: SparkSession, folder: str, renames: Mapping[str, str]) -> None:
    """Rename files within a folder. The target names must not already exist."""
    for name, new_name in renames.items():
        (fs, source), (_, target) = _resolve_hadoop_path(
            spark, f"{folder}/{name}"
        ), _resolve_hadoop_path(spark, f"{folder}/{new_name}")
        if fs.exists(target) or not fs.rename(source, target):
            raise OSError(f"Cannot rename {name} to {new_name} in {folder}.")


def _get_java_class(spark: SparkSession, class_name: str) -> JavaObject:
    return getattr(spark._jvm, class_name)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

"""Path utilities for any file system that Spark can read."""

import re
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession


class FileListing(Sequence[str]):
    """Paths sorted by name and fetched lazily from the JVM."""

    def __init__(self, statuses: Sequence[Any]) -> None:
        self._statuses = statuses
        self._count = len(statuses)

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, index: int) -> str:
        return self._statuses[range(self._count)[index]].getPath().toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark treats every input path as a glob."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def list_files(spark: SparkSession, directory: str, pattern: str) -> FileListing:
    """List the paths under ``directory`` that match a glob pattern."""
    file_system, glob = _resolve_hadoop_path(
        spark, f"{escape_glob(directory)}/{pattern}"
    )
    return FileListing(file_system.globStatus(glob) or [])


def has_files(spark: SparkSession, directory: str, pattern: str = "[^_.]*") -> bool:
    """Return whether any directory entry matches; by default, any that Spark would read."""
    return bool(list_files(spark, directory, pattern))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file rather than a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as it appears in listings."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def move_into(spark: SparkSession, path: str, directory: str) -> None:
    """Move a file or directory into ``directory``, creating it if needed."""
    file_system, source = _resolve_hadoop_path(spark, path)
    _, target = _resolve_hadoop_path(spark, f"{directory}/{source.getName()}")
    if not (
        file_system.mkdirs(target.getParent()) and file_system.rename(source, target)
    ):
        raise OSError(f"cannot move {path} into {directory}")


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path``, since PySpark has no file system API."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

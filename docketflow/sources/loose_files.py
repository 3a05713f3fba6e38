"""Distributed listing and reading of directory trees with many small files.

Spark's built-in file sources hold every file status in a single process and skip empty or hidden
files. This module builds the listing as a DataFrame instead, with one job per directory level. An
unreadable file or directory produces a row with an ``error`` rather than failing the job.
"""

import os
import re
import stat
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from docketflow.session import checkpoint
from docketflow.sources.files import qualify_path

_ENTRY_SCHEMA = pa.schema(
    {
        "raw_path": pa.binary(),
        "is_folder": pa.bool_(),
        "size_bytes": pa.int64(),
        "modified_ns": pa.int64(),
        "content": pa.binary(),
        "error": pa.string(),
        "path": pa.string(),
    }
)

_FOLDERS_PER_TASK, _NAMES_PER_TASK = 256, 50_000
# Estimated cost of opening a file, expressed as the equivalent number of bytes read.
_OPEN_COST_BYTES = 64 << 10
_BYTES_PER_TASK = 128 << 20
# A task flushes its buffered rows as a record batch when it reaches either threshold.
_BATCH_ROWS, _BATCH_BYTES = 10_000, 16 << 20
# Spark and Arrow require a row, and the batch it completes, to stay under 2 GiB.
_MAX_FILE_BYTES = (2 << 30) - 2 * _BATCH_BYTES


class _FileEntry(NamedTuple):
    raw_path: bytes
    is_folder: bool = False
    size_bytes: int | None = None
    modified_ns: int | None = None
    content: bytes | None = None
    error: str | None = None


@dataclass(frozen=True)
class FileTree:
    """The directory tree under ``root``, on a ``pyarrow`` file system all executors can access."""

    spark: SparkSession
    file_system: FileSystem
    root: str
    ignored_folders: Sequence[str] = ()

    @classmethod
    def at(
        cls, spark: SparkSession, folder: str, ignoring: Iterable[str] = ()
    ) -> "FileTree":
        """Create a tree from a Spark path on a local mount, HDFS or an object store.

        Subdirectories listed in ``ignoring`` are not traversed.
        """
        uri = qualify_path(spark, folder)
        uri_match = re.fullmatch(r"(\w+):(?://([^/]*))?(.*)", uri, re.DOTALL)
        scheme, authority, uri_path = uri_match.groups("")
        scheme = "s3" if scheme == "s3a" else scheme
        file_system, root = FileSystem.from_uri(
            f"{scheme}://{authority}{quote(uri_path)}"
        )
        prefix = f"{uri.rstrip('/')}/"
        paths = (qualify_path(spark, path) for path in ignoring)
        subdirs = (
            path.removeprefix(prefix) for path in paths if path.startswith(prefix)
        )
        return cls(
            spark, file_system, root, [f"{root.rstrip('/')}/{path}" for path in subdirs]
        )

    def files(self) -> DataFrame:
        """List ``path``, ``size_bytes`` and ``modified_ns`` for all files, even empty or hidden.

        ``raw_path`` holds the path as bytes; ``path`` hex-escapes any invalid UTF-8. Entries that
        could not be listed have an ``error`` and no size. Directory symlinks are not followed.
        Each level's directories are distributed across tasks. A local file system needs one stat
        call per file, so files are repartitioned first to avoid skew from large directories.
        """
        root = self.file_system.get_file_info(self.root)
        if root.type == FileType.NotFound:
            raise FileNotFoundError(self.root)
        table = pa.Table.from_batches(
            _to_record_batches(_to_file_entries([root])), _ENTRY_SCHEMA
        )
        levels = [self.spark.createDataFrame(table)]
        should_traverse = col("is_folder") & ~col("path").isin(*self.ignored_folders)
        while count := (dirs_df := levels[-1].where(should_traverse)).count():
            levels.append(
                checkpoint(self._each(dirs_df, _list, count, count / _FOLDERS_PER_TASK))
            )
        files_df = reduce(lambda acc, df: acc.union(df), levels).where("NOT is_folder")
        if isinstance(self.file_system, LocalFileSystem):
            count = files_df.count()
            files_df = checkpoint(
                self._each(files_df, _stat_file, count, count / _NAMES_PER_TASK)
            )
        return files_df

    def read(self, files_df: DataFrame) -> DataFrame:
        """Load ``content`` for rows from :meth:`files`, setting ``error`` if a read fails.

        Both are null for a file deleted since the listing. A file whose size has changed gets its
        new size and modification time. Reads are partitioned by file count and total size,
        regardless of directory.
        """
        count, total_bytes = files_df.agg(F.count("*"), F.sum("size_bytes")).first()
        target_tasks = ((total_bytes or 0) + count * _OPEN_COST_BYTES) / _BYTES_PER_TASK
        return self._each(files_df, _read, count, target_tasks)

    def _each(
        self,
        df: DataFrame,
        step: Callable[[FileSystem, _FileEntry], Iterable[_FileEntry]],
        count: int,
        target_tasks: float,
    ) -> DataFrame:
        """Flat-map ``step`` over entries on the executors, passing through those with an error."""
        file_system = self.file_system

        def process_entry(entry: _FileEntry) -> Iterator[_FileEntry]:
            try:
                yield from [entry] if entry.error else step(file_system, entry)
            except OSError as exc:
                yield entry._replace(
                    is_folder=False, error=f"{type(exc).__name__}: {exc}"
                )

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            inputs = (
                _FileEntry(**row) for batch in batches for row in batch.to_pylist()
            )
            return _to_record_batches(
                result for entry in inputs for result in process_entry(entry)
            )

        num_tasks = min(
            count, max(self.spark.sparkContext.defaultParallelism, ceil(target_tasks))
        )
        partitioned_df = df.select(*_FileEntry._fields).repartition(
            max(1, num_tasks), "raw_path"
        )
        return partitioned_df.mapInArrow(
            process_partition, from_arrow_schema(_ENTRY_SCHEMA)
        )


def _list(file_system: FileSystem, folder: _FileEntry) -> Iterator[_FileEntry]:
    """List a directory non-recursively. Local listings are streamed and omit size and mtime."""
    if not isinstance(file_system, LocalFileSystem):
        selector = FileSelector(folder.raw_path.decode(), allow_not_found=True)
        yield from _to_file_entries(file_system.get_file_info(selector))
        return
    try:
        with os.scandir(folder.raw_path) as entries:
            yield from (
                _FileEntry(e.path, e.is_dir(follow_symlinks=False)) for e in entries
            )
    except FileNotFoundError:
        return


def _stat_file(file_system: FileSystem, file: _FileEntry) -> Iterator[_FileEntry]:
    """Yield the entry with its size and mtime. Skip missing and special files (pipes, devices)."""
    if not isinstance(file_system, LocalFileSystem):
        yield from _to_file_entries([file_system.get_file_info(file.raw_path.decode())])
        return
    try:
        file_stat = os.stat(file.raw_path)
    except FileNotFoundError:
        return
    if stat.S_ISREG(file_stat.st_mode):
        yield file._replace(
            size_bytes=file_stat.st_size, modified_ns=file_stat.st_mtime_ns
        )


def _read(file_system: FileSystem, file: _FileEntry) -> list[_FileEntry]:
    if file.size_bytes > _MAX_FILE_BYTES:
        return [
            file._replace(error=f"a row cannot hold more than {_MAX_FILE_BYTES} bytes")
        ]
    try:
        content = _content(file_system, file.raw_path)
    except FileNotFoundError:
        return [file]
    if len(content) != file.size_bytes:
        file = next(_stat_file(file_system, file), file)
    return [file._replace(size_bytes=len(content), content=content)]


def _content(file_system: FileSystem, path: bytes) -> bytes:
    is_local = isinstance(file_system, LocalFileSystem)
    with (
        open(path, "rb") if is_local else file_system.open_input_file(path.decode())
    ) as file:
        return file.read()


def _to_file_entries(file_infos: Iterable[FileInfo]) -> Iterator[_FileEntry]:
    for info in file_infos:
        if info.type in (FileType.File, FileType.Directory):
            yield _FileEntry(
                info.path.encode(), not info.is_file, info.size, info.mtime_ns
            )


def _to_record_batches(entries: Iterable[_FileEntry]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for entry in entries:
        buffer.append((*entry, entry.raw_path.decode(errors="backslashreplace")))
        buffered_bytes += len(entry.content or b"")
        if len(buffer) >= _BATCH_ROWS or buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_struct_array(
                pa.array(buffer, pa.struct(_ENTRY_SCHEMA))
            )
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_struct_array(
            pa.array(buffer, pa.struct(_ENTRY_SCHEMA))
        )

"""Output tables with idempotent writes that remain readable across job failures and retries.

Each write creates a ``commit=<number>~<label>`` directory of plain Parquet, which is committed once
Spark writes its ``_SUCCESS`` marker. Data is never overwritten or deleted. The label acts as an
idempotency key: a write is skipped if its label is already committed, so steps are safe to replay.
Concurrent writers to the same table are not supported.
"""

import itertools
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.types import StructType

from docketflow.operators.bloom import prefilter_by_keys
from docketflow.operators.ranges import build_range_predicate
from docketflow.sources.files import (
    has_files,
    is_file,
    list_files,
    escape_glob,
    move_into,
)

_LABEL_PATTERN = r"[\w-]+"
_COMMIT_PATTERN = re.compile(rf"(.*/commit=(\d+)~({_LABEL_PATTERN}))")


def get_state_dir(out_dir: str, job_name: str) -> str:
    """Return a job's private state directory, so that jobs can share an output directory."""
    return f"{out_dir}/state/{job_name}"


def append_new(
    df: DataFrame, path: str, keys: Sequence[str], partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append rows whose key is not yet in a plain Parquet table, and return the full table."""
    spark = df.sparkSession

    def read_target() -> DataFrame:
        return (
            spark.read.schema(df.schema).parquet(escape_glob(path)).select(*df.columns)
        )

    new_df = df
    if has_files(spark, path):
        new_df = df.join(read_target().select(*keys), list(keys), "left_anti").select(
            *df.columns
        )
    if partition_by:
        # Rebalance to write few files per partition while letting AQE split skewed partitions.
        new_df = new_df.hint("rebalance", *partition_by)
    new_df.write.mode("append").partitionBy(*partition_by).parquet(path)
    return read_target()


def publish_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the current :class:`Snapshot` version at ``path`` and read it back."""
    return Snapshot(df.sparkSession, path).write(df)


class _Commit(NamedTuple):
    number: int
    label: str
    path: str

    @classmethod
    def at(cls, path: str) -> "_Commit":
        commit_dir, number, label = _COMMIT_PATTERN.match(path).groups()
        return cls(int(number), label, commit_dir)


class _CommittedTable:
    """A table stored as a directory of commits. Reading an empty table requires a ``schema``."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = schema

    def labels(self) -> list[str]:
        """Return the labels of completed commits, oldest first."""
        return [commit.label for commit in self._commits()]

    def write(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Commit ``df`` unless ``label`` is already committed, and read that commit back."""
        return self.spark.read.schema(df.schema).parquet(
            escape_glob(self.write_folder(df, label))
        )

    def write_folder(
        self, df: DataFrame, label: str | None = None, partition_by: Sequence[str] = ()
    ) -> str:
        """Commit ``df`` unless ``label`` is already committed, and return the commit path."""
        if existing_commits := label and self._commits(_validate_label(label)):
            return existing_commits[0].path
        return self._commit(
            df, self._next_number(), label or uuid.uuid4().hex, partition_by
        ).path

    def _commit(
        self, df: DataFrame, number: int, label: str, partition_by: Sequence[str] = ()
    ) -> _Commit:
        path = f"{self.path}/commit={number:08d}~{_validate_label(label)}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(*partition_by).parquet(path)
        return _Commit(number, label, path)

    def _next_number(self) -> int:
        """Return the next commit number, counting incomplete writes so no directory is reused."""
        if commit_dirs := self._folders():
            return _Commit.at(commit_dirs[-1]).number + 1
        if has_files(self.spark, self.path):
            # Spark ignores top-level files once a directory also has partition subdirectories.
            raise ValueError(
                f"{self.path} already holds another table; choose another output"
            )
        return 1

    def _commits(self, label_glob: str = "*") -> list[_Commit]:
        markers = list_files(self.spark, self.path, f"commit=*~{label_glob}/_SUCCESS")
        return sorted(map(_Commit.at, markers))

    def _newest_first(self) -> Iterator[_Commit]:
        """Lazily iterate over completed commits, newest first, so that stopping early is cheap."""
        return filter(self._is_finished, map(_Commit.at, reversed(self._folders())))

    def _folders(self) -> Sequence[str]:
        return list_files(self.spark, self.path, "commit=*")

    def _is_finished(self, commit: _Commit) -> bool:
        return is_file(self.spark, f"{commit.path}/_SUCCESS")

    def _load(self, commits: Sequence[_Commit]) -> DataFrame:
        if not commits and self.schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        reader = (
            self.spark.read
            if self.schema is None
            else self.spark.read.schema(self.schema)
        )
        df = reader.parquet(*(escape_glob(commit.path) for commit in commits))
        # The filter marks the relation as empty, which lets the optimizer eliminate joins with it.
        return df if commits else df.filter("false")


class AppendOnlyTable(_CommittedTable):
    """A table where each write appends rows."""

    def read(self, labels: Collection[str] | None = None) -> DataFrame:
        """Read all rows, or only those committed under the given labels."""
        selected = None if labels is None else set(labels)
        return self._load(
            [c for c in self._commits() if selected is None or c.label in selected]
        )

    def write_series(
        self, label: str, parts: Iterable[tuple[str, DataFrame]]
    ) -> DataFrame:
        """Commit each part in order under ``label`` plus its suffix, and read them all back.

        Already committed parts are skipped. The directory is listed up front rather than once per
        part. ``parts`` must not be empty.
        """
        existing = {
            commit.label: commit
            for commit in self._commits(f"{_validate_label(label)}*")
        }
        numbers = itertools.count(self._next_number())
        commits = []
        for suffix, df in parts:
            part_label = label + suffix
            commits.append(
                existing.get(part_label) or self._commit(df, next(numbers), part_label)
            )
        paths = (escape_glob(commit.path) for commit in commits)
        return self.spark.read.schema(df.schema).parquet(*paths)

    def next_label(self, prefix: str) -> str:
        """Return the first uncommitted label among ``<prefix>-1``, ``<prefix>-2`` and so on.

        A job that uses this label for its writes, and writes to this table last, resumes an
        interrupted run if there is one and otherwise starts a new run.
        """
        used = {
            commit.label for commit in self._commits(f"{_validate_label(prefix)}-*")
        }
        return next(
            label for n in itertools.count(1) if (label := f"{prefix}-{n}") not in used
        )


class Snapshot(_CommittedTable):
    """A table where each write replaces the full contents.

    Previous versions are archived in the ``_earlier`` subdirectory, which Parquet readers ignore,
    so reading the table path directly returns the current version.
    """

    def write(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Replace the current version with ``df`` unless it has this ``label``; read it back."""
        written_df = super().write(df, label)
        current_path = self._commits()[-1].path
        for path in list_files(self.spark, self.path, "commit=*"):
            if path != current_path:
                move_into(self.spark, path, f"{self.path}/_earlier")
        return written_df

    def read(self) -> DataFrame:
        """Read the latest committed snapshot."""
        return self._load(self._commits()[-1:])


class KeyedTable(_CommittedTable):
    """A merge-on-read table with one row per key, where each write stores only changed rows.

    The last column in ``keys`` must be a non-null integer. Files are sorted by it so that lookups
    can skip most of the table using Parquet statistics. When a generation has more than
    ``compact_every`` commits, they are compacted into one commit of the next generation. Read and
    write amplification therefore grow only logarithmically with the number of writes.
    """

    _MERGE = re.compile(r"compacted-(?P<generation>\d+)-from-(?P<first>\d+)")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | str | None = None,
        compact_every: int = 15,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.compact_every = compact_every

    def write(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Upsert ``df``, which must have unique keys, and read the written rows back."""
        sort_key = self.keys[-1]
        written_df = super().write(df.sortWithinPartitions(sort_key), label)
        for generation in itertools.count():
            active = self._live_commits()
            if list(active.values()).count(generation) <= self.compact_every:
                return written_df
            to_compact = [commit for commit, gen in active.items() if gen <= generation]
            compacted_df = self._newest(self._versions(to_compact)).orderBy(sort_key)
            first_number = (
                max((c.number for c in active.keys() - to_compact), default=0) + 1
            )
            super().write(
                compacted_df, f"compacted-{generation + 1}-from-{first_number}"
            )

    def follow(
        self, source: AppendOnlyTable, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``transform`` to the unprocessed commits of ``source`` and upsert the result."""
        offsets = (
            commit.label.partition("through-")[2] for commit in self._newest_first()
        )
        offset = int(next(filter(None, offsets), 0))
        if new := list(
            itertools.takewhile(lambda c: c.number > offset, source._newest_first())
        ):
            self.write(transform(source._load(new)), f"through-{new[0].number}")

    def read(self) -> DataFrame:
        """Read the latest row for each key."""
        active = list(self._live_commits())
        base_df = self._load(active[:1])
        if len(active) <= 1:
            return base_df
        updates_df = (
            self._load(active[1:])
            if len(active) == 2
            else self._newest(self._versions(active[1:]))
        )
        unchanged_df = base_df.join(updates_df, self.keys, "left_anti")
        return unchanged_df.unionByName(updates_df).select(*base_df.columns)

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Read the latest row for each key in ``keys_df``, which is evaluated multiple times.

        Only key ranges near those keys are scanned, and few non-matching rows are shuffled.
        """
        active = list(self._live_commits())
        if not active:
            return self._load(active)
        pruned_df = self._versions(active).filter(
            build_range_predicate(keys_df, self.keys[-1])
        )
        candidates_df = self._newest(prefilter_by_keys(pruned_df, keys_df, self.keys))
        return candidates_df.join(
            keys_df.select(*self.keys).distinct(), self.keys, "left_semi"
        )

    def _versions(self, commits: Sequence[_Commit]) -> DataFrame:
        return self._load(commits).withColumn("_file", col("_metadata.file_path"))

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        """Keep the latest row per key. Zero-padded commit numbers sort ``_file`` in write order."""
        value_columns = [
            name for name in versions_df.columns if name not in (*self.keys, "_file")
        ]
        if not value_columns:
            return versions_df.select(*self.keys).distinct()
        latest_row = max_by(struct(*value_columns), "_file").alias("row")
        return (
            versions_df.groupBy(*self.keys).agg(latest_row).select(*self.keys, "row.*")
        )

    def _live_commits(self) -> dict[_Commit, int]:
        """Map each commit not superseded by compaction to its generation, oldest first."""
        commit_dirs, active = self._folders(), {}
        index = len(commit_dirs)
        while (index := index - 1) >= 0:
            commit = _Commit.at(commit_dirs[index])
            if not self._is_finished(commit):
                continue
            compaction = self._MERGE.fullmatch(commit.label)
            active[commit] = int(compaction["generation"]) if compaction else 0
            if compaction:
                first_number = int(compaction["first"])
                index = bisect_left(
                    commit_dirs, first_number, key=lambda p: _Commit.at(p).number
                )
        return dict(reversed(active.items()))


def _validate_label(label: str) -> str:
    if not re.fullmatch(_LABEL_PATTERN, label):
        raise ValueError(
            f"a label may hold only letters, digits, '_' and '-': {label!r}"
        )
    return label

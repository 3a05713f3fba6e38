"""Skew-tolerant prefix scans (running aggregates) over ordered groups.

A window function sorts each group in one task, which fails when one account, run or item holds a
large share of a table. :func:`with_running_scans` first estimates the size of the largest group. If
it fits in one task, a regular window is used. Otherwise the table is range-partitioned into even
slices, which are scanned in parallel, and each slice's final values are carried into the next. Both
strategies return the same rows.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from docketflow.functions.columns import ColumnOrName, as_column
from docketflow.session import checkpoint, max_group_rows, shared_folder

# Approximate number of rows sampled from a group that is exactly at the per-task row limit.
_PROBES_PER_FULL_GROUP = 100


@dataclass(frozen=True)
class Scan:
    """Specification of a running value, created by one of the factory functions below.

    ``aggregate`` is the cumulative aggregate; if None, the scan returns the previous row's value.
    ``merge`` combines the nullable carry-over from earlier slices with the slice-local result.
    """

    value: Column
    aggregate: Callable[[Column], Column] | None
    merge: Callable[[Column, Column], Column]


def position() -> Scan:
    """Return a scan for the 1-based row number within the group, as a 64-bit integer."""
    return total(lit(1))


def total(value: ColumnOrName) -> Scan:
    """Return a scan for the cumulative sum, including the current row."""
    return Scan(as_column(value), F.sum, lambda acc, x: coalesce(acc + x, acc, x))


def running_max(value: ColumnOrName) -> Scan:
    """Return a scan for the running maximum, including the current row."""
    return Scan(as_column(value), F.max, greatest)


def latest(value: ColumnOrName) -> Scan:
    """Return a scan for the last non-null value, including the current row (forward fill)."""
    return Scan(
        as_column(value), lambda col: last(col, True), lambda acc, x: coalesce(x, acc)
    )


def previous_value(value: ColumnOrName) -> Scan:
    """Return a scan for the previous row's value (lag); null for the first row of a group."""
    # Wrap in a struct to distinguish a null value from a missing previous row.
    wrapped = struct(as_column(value).alias("value"))
    return Scan(wrapped, None, lambda acc, x: coalesce(x, acc)["value"])


def with_running_scans(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **scans: Scan
) -> DataFrame:
    """Add one column per scan, partitioned by ``keys`` and sorted by ``order_by`` ascending.

    ``order_by`` must uniquely identify each row within its group.
    """
    return order_groups(rows, keys, order_by).scan(**scans).rows()


def order_groups(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> "OrderedGroups":
    """Prepare ``rows`` for chained scans, where later scans may use the results of earlier ones."""
    # Require the shared folder on both paths, so a job does not start failing when a group grows.
    shared_folder(rows.sparkSession)
    num_slices = _estimate_slice_count(rows, keys, order_by)
    if not num_slices:
        return OrderedGroups(rows, keys, order_by, sliced=False)
    partitioned = rows.repartitionByRange(num_slices, *keys, *order_by)
    return OrderedGroups(
        partitioned.withColumn("_slice", spark_partition_id()),
        keys,
        order_by,
        sliced=True,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """A DataFrame with grouping keys and a sort order, created by :func:`order_groups`."""

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    sliced: bool

    def scan(self, **scans: Scan) -> "OrderedGroups":
        """Add one column per scan."""
        if self.sliced:
            return replace(self, frame=self._scan_slices(scans))
        group_window = Window.partitionBy(*self.keys).orderBy(*self.order)
        columns = {
            name: s.merge(lit(None), _scan_over_window(s, group_window))
            for name, s in scans.items()
        }
        return replace(self, frame=self.frame.withColumns(columns))

    def rows(self) -> DataFrame:
        """Return the DataFrame with all scan result columns."""
        return self.frame.drop("_slice")

    def _scan_slices(self, scans: dict[str, Scan]) -> DataFrame:
        slice_window = Window.partitionBy(*self.keys, "_slice").orderBy(*self.order)
        results = struct(
            *(_scan_over_window(s, slice_window).alias(n) for n, s in scans.items())
        )
        # Range boundaries are sampled, so checkpoint to pin them before the data is read twice.
        partials = checkpoint(self.frame.withColumn("_local", results))
        join_condition = (F.col("_slice") == F.col("_into")) & (
            struct(*self.keys) == F.col("_group")
        )
        # Safe to broadcast: at most one row per slice, regardless of table size.
        joined = partials.join(
            broadcast(self._carries(partials, scans)), join_condition, "left"
        )
        merged = {
            n: s.merge(F.col("_carry")[n], F.col("_local")[n]) for n, s in scans.items()
        }
        return joined.withColumns(merged).drop("_local", "_into", "_group", "_carry")

    def _carries(self, partials: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        """Compute each slice's carry-over. Only its last group can extend into the next slice."""
        final_values = [
            (F.col("_local")[n] if s.aggregate else s.value).alias(n)
            for n, s in scans.items()
        ]
        last_row = max_by(
            struct(struct(*self.keys).alias("_group"), *final_values),
            struct(*self.keys, *self.order),
        )
        slice_ends = (
            partials.groupBy("_slice")
            .agg(last_row.alias("end"))
            .select("_slice", "end.*")
        )
        carry_window = Window.partitionBy("_group").orderBy("_slice")
        carry_columns = [
            (
                _scan_over_window(replace(s, value=F.col(n)), carry_window)
                if s.aggregate
                else F.col(n)
            ).alias(n)
            for n, s in scans.items()
        ]
        return slice_ends.select(
            lead("_slice").over(Window.orderBy("_slice")).alias("_into"),
            "_group",
            struct(*carry_columns).alias("_carry"),
        )


def has_group_larger_than(rows: DataFrame, keys: Sequence[str], limit: int) -> bool:
    """Return whether any group has more than ``limit`` rows."""
    return not rows.groupBy(*keys).count().filter(F.col("count") > limit).isEmpty()


def _scan_over_window(scan: Scan, window: WindowSpec) -> Column:
    if scan.aggregate is None:
        return lag(scan.value).over(window)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return scan.aggregate(scan.value).over(cumulative_window)


def _estimate_slice_count(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> int:
    """Estimate the slices needed for each to fit in one task, or 0 if every group already fits.

    The estimate never affects results. Rows are sampled by hash rather than with ``sample``: Spark
    can push that filter down below deduplication and JSON parsing, so the estimate costs little
    more than a table scan.
    """
    max_rows = max_group_rows(rows.sparkSession)
    stride = max(1, max_rows // _PROBES_PER_FULL_GROUP)
    sampled = rows.filter(pmod(xxhash64(*order_by), lit(stride)) == 0)
    max_count, sample_size = (
        sampled.groupBy(*keys).count().agg(F.max("count"), F.sum("count")).first()
    )
    if (max_count or 0) <= max_rows // stride:
        return 0
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, math.ceil(sample_size / _PROBES_PER_FULL_GROUP))

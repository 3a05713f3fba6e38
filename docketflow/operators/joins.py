"""Skew-tolerant joins that stay parallel and avoid per-group Cartesian products on hot keys."""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_size,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    explode_outer,
    isnotnull,
    length,
    lit,
    negative,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from docketflow.functions.columns import coalesce_false
from docketflow.operators.ordered import latest, running_max, with_running_scans, total
from docketflow.session import checkpoint, max_group_rows, shared_folder

_Join = Callable[[DataFrame, DataFrame], DataFrame]

# Maximum number of changes or intervals per group to collect into an array and join to each row.
_SMALL_GROUP_MAX_ROWS = 32

# Hash buckets per shuffle partition for hot key detection. With several per partition, a bucket is
# unlikely to exceed the average partition size by chance.
_BUCKETS_PER_PARTITION = 4

# The offset makes all coordinates positive; the maximum long represents an unbounded end.
_COORDINATE_OFFSET = 1 << 62
_MAX_COORDINATE = (1 << 63) - 1


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a ``lookup`` table with few rows per key.

    Spark broadcasts the table if it is small enough and otherwise splits skewed partitions.
    Splitting requires both sides to come directly from a shuffle, which is not the case for a table
    just aggregated by ``keys``. Adding a hash of the keys to the join keys forces that shuffle.
    """
    key_hash = xxhash64(*keys)
    left = rows.withColumn("_route", key_hash)
    right = lookup.withColumn("_route", key_hash)
    return left.join(right, [*keys, "_route"], how).drop("_route")


def join_aggregated(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run an inner :func:`join_lookup` against a wide table just aggregated by exactly ``keys``.

    Non-skewed keys reuse the aggregation's partitioning. Only hot keys incur the second shuffle of
    ``lookup`` that lets Spark split them. The result does not depend on which keys are hot.
    """
    hot_keys = _find_hot_keys(rows.select(*keys).dropna())
    # Filter each column separately to allow predicate pushdown to the table scan where possible.
    is_hot = reduce(
        and_, (col(key).isin([row[key] for row in hot_keys]) for key in keys)
    )
    non_skewed = rows.filter(~is_hot).join(lookup.filter(~is_hot), list(keys))
    return non_skewed.unionByName(
        join_lookup(rows.filter(is_hot), lookup.filter(is_hot), keys, "inner")
    )


def mark_latest(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``is_latest``, true for each group's last row. ``order_by`` must be unique per group."""
    sort_key = struct(*order_by)
    max_sort_keys = rows.groupBy(*keys).agg(F.max(sort_key).alias("_last"))
    is_latest = (sort_key == col("_last")).alias("is_latest")
    return join_lookup(rows, max_sort_keys, keys).select(*rows.columns, is_latest)


def join_as_of(
    rows: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    at: str,
    row_id: str,
    value: str,
) -> DataFrame:
    """Add the ``value`` of the group's latest change at or before each row, or null if none exists.

    Both sides have ``keys`` and the ordering column ``at``. ``changes`` holds one non-null value
    per group and ``at``; ``row_id`` identifies a row. Groups with few changes join them to each row
    as a small array. For the other groups, both sides are unioned and forward-filled.
    """

    def join_via_array(rows: DataFrame, changes: DataFrame) -> DataFrame:
        prior_changes = F.filter("_listed", lambda change: change[at] <= col(at))
        joined = _with_collected_matches(rows, changes, keys, [at, value])
        return joined.withColumn(value, array_max(prior_changes)[value]).drop("_listed")

    def join_via_forward_fill(rows: DataFrame, changes: DataFrame) -> DataFrame:
        tagged_changes = changes.select(*keys, at, value, lit(False).alias("_is_row"))
        tagged_rows = rows.withColumn("_is_row", lit(True))
        timeline = tagged_rows.unionByName(tagged_changes, allowMissingColumns=True)
        filled = with_running_scans(
            timeline, keys, [at, "_is_row", row_id], **{value: latest(value)}
        )
        return filled.filter("_is_row").drop("_is_row")

    return _join_by_group_size(
        rows, changes, keys, join_via_array, join_via_forward_fill
    )


def join_covering_intervals(
    points: DataFrame, spans: DataFrame, keys: Sequence[str], point_id: str
) -> DataFrame:
    """For each point, count its group's intervals that contain it and take their maximum ``value``.

    ``points`` has ``keys``, ``point_id`` and an integer ``at``. ``spans`` has ``keys``, ``value``
    and the half-open interval ``[start, end)``, where a null ``end`` means unbounded. The result
    has one row per point, with ``keys``, ``point_id``, ``covering`` and ``value``.

    Groups with few intervals join them to each point as a small array; the rest use a sweep line.
    """

    def contains_point(span: Column) -> Column:
        return (span["start"] <= col("at")) & ~coalesce_false(span["end"] <= col("at"))

    def join_via_array(points: DataFrame, spans: DataFrame) -> DataFrame:
        values = F.filter("_listed", contains_point)["value"]
        return _with_collected_matches(
            points, spans, keys, ["start", "end", "value"]
        ).select(
            *keys,
            point_id,
            zeroifnull(array_size(values)).cast("bigint").alias("covering"),
            array_max(values).alias("value"),
        )

    join_via_sweep = partial(_sweep_interval_join, keys=keys, point_id=point_id)
    return _join_by_group_size(points, spans, keys, join_via_array, join_via_sweep)


def _find_hot_keys(keys: DataFrame) -> list[Row]:
    """Return the keys whose row count exceeds the average shuffle partition size.

    There are always fewer such keys than partitions. Rows are counted by hash bucket first, then by
    key only within oversized buckets, if there are any.
    """
    num_partitions = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = pmod(xxhash64(*keys.columns), lit(num_partitions * _BUCKETS_PER_PARTITION))
    bucket_sizes = dict(keys.groupBy(bucket).count().collect())
    threshold = sum(bucket_sizes.values()) / num_partitions
    candidates = keys.filter(
        bucket.isin(
            [bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold]
        )
    )
    return (
        candidates.groupBy(*keys.columns)
        .count()
        .filter(col("count") > threshold)
        .collect()
    )


def _join_by_group_size(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    join_small_groups: _Join,
    join_large_groups: _Join,
) -> DataFrame:
    """Join each group using the strategy that suits its row count in ``lookup``."""
    shared_folder(rows.sparkSession)
    threshold = min(_SMALL_GROUP_MAX_ROWS, max_group_rows(rows.sparkSession))
    large_group_keys = (
        lookup.groupBy(*keys).count().filter(col("count") > threshold).select(*keys)
    )
    if large_group_keys.isEmpty():
        return join_small_groups(rows, lookup)
    rows, lookup, large_group_keys = map(checkpoint, (rows, lookup, large_group_keys))
    small_group_inputs, large_group_inputs = (
        [join_lookup(side, large_group_keys, keys, how) for side in (rows, lookup)]
        for how in ("anti", "semi")
    )
    return join_small_groups(*small_group_inputs).unionByName(
        join_large_groups(*large_group_inputs)
    )


def _with_collected_matches(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``_listed``, an array of ``columns`` from each row's few matches in ``lookup``."""
    collected = lookup.groupBy(*keys).agg(
        collect_list(struct(*columns)).alias("_listed")
    )
    return join_lookup(rows, collected, keys)


def _sweep_interval_join(
    points: DataFrame, spans: DataFrame, keys: Sequence[str], point_id: str
) -> DataFrame:
    """Compute :func:`join_covering_intervals` for groups with any number of intervals.

    Each interval is split where the most significant differing bit of its endpoints flips. This
    yields a suffix of one power-of-two cell and a prefix of the next. Containment in a suffix or
    prefix is a one-sided comparison, so a running sum and maximum give the result. Each point
    probes one cell per cell size used by its group, at most 63, regardless of the interval count.
    """
    start = col("start") + _COORDINATE_OFFSET
    end = coalesce(col("end") + _COORDINATE_OFFSET, lit(_MAX_COORDINATE))
    level = length(F.bin(start.bitwiseXOR(end))) - 1
    spans = spans.filter(start < end).withColumn("level", level)

    cell = call_function("shiftright", col("place"), col("level"))
    # Prefixes fall in odd cells and are scanned in reverse, starting just before their end.
    is_prefix_cell = col("cell") % 2 == 1
    segments = (
        spans.withColumn("place", explode(array(start, end)))
        .withColumn("cell", cell)
        .groupBy(
            *keys,
            "level",
            "cell",
            when(is_prefix_cell, 1 - end).otherwise(start).alias("along"),
        )
        .agg(count("*").alias("covering"), F.max("value").alias("value"))
    )
    levels = spans.groupBy(*keys).agg(collect_set("level").alias("levels"))
    probes = (
        join_lookup(points, levels, keys)
        .withColumn("level", explode_outer("levels"))
        .withColumn("place", col("at") + _COORDINATE_OFFSET)
        .withColumn("cell", cell)
        .withColumn(
            "along", when(is_prefix_cell, negative("place")).otherwise(col("place"))
        )
        .select(*keys, "level", "cell", "along", point_id)
    )
    # A segment has a null point id, so it sorts before any points on its boundary.
    scanned = with_running_scans(
        probes.unionByName(segments, allowMissingColumns=True),
        [*keys, "level", "cell"],
        ["along", point_id],
        covering=total("covering"),
        value=running_max("value"),
    )
    return (
        scanned.filter(isnotnull(point_id))
        .groupBy(*keys, point_id)
        .agg(
            zeroifnull(F.sum("covering")).alias("covering"),
            F.max("value").alias("value"),
        )
    )
